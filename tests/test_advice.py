"""Rule and advice cases worked by hand, both sides of thresholds, and report reconciliation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import advice as A
from fleetscope.operators import inventory as I
from fleetscope.operators import node_types
from fleetscope.operators import reports as RP
from fleetscope.operators import utilization as U
from fleetscope.plans import advice as jobs
from tests.factories import AS_OF, AS_OF_MS, cluster, clusters, frame

HOUR = 3_600_000


def _ids(df, col="rule_id"):
    return sorted(r[col] for r in df.collect())


CLOUDS = {"aws": {"aws_attributes": {"availability": "ON_DEMAND"}}, "azure": {"azure_attributes": {"availability": "ON_DEMAND_AZURE"}},
          "gcp": {"gcp_attributes": {"use_preemptible_executors": False}}, "unknown": {}}

# cloud, type, category, vCPUs, GPUs, type to move to
SPECS = [
    ("aws", "M5.XLARGE", "general_purpose", 4, None, None),
    ("aws", "t4g.large", "general_purpose", 2, None, None),
    ("aws", "m7g.metal", "general_purpose", 64, None, None),
    ("aws", "c6i.12xlarge", "compute_optimized", 48, None, None),
    ("aws", "r6i.2xlarge", "memory_optimized", 8, None, None),
    ("aws", "i3.xlarge", "storage_optimized", 4, None, "i4i.xlarge"),
    ("aws", "d2.8xlarge", "storage_optimized", 32, None, "d3.8xlarge"),
    ("aws", "m4.10xlarge", "general_purpose", 40, None, None),
    ("aws", "p3.16xlarge", "gpu", 64, 8, None),
    ("aws", "g4dn.12xlarge", "gpu", 48, 4, "g5.12xlarge"),
    ("aws", "g5.xlarge", "gpu", 4, 1, None),
    ("azure", "Standard_DS3_v2", "general_purpose", 4, None, "Standard_D4s_v5"),
    ("azure", "Standard_D12_v2", "memory_optimized", 4, None, "Standard_D4s_v5"),
    ("azure", "Standard_D8s_v3", "general_purpose", 8, None, "Standard_D8s_v5"),
    ("azure", "Standard_D4a_v4", "general_purpose", 4, None, None),
    ("azure", "Standard_E16s_v3", "memory_optimized", 16, None, "Standard_E16s_v5"),
    ("azure", "Standard_F8s_v2", "compute_optimized", 8, None, None),
    ("azure", "Standard_L8s_v2", "storage_optimized", 8, None, None),
    ("azure", "Standard_M64", "memory_optimized", 64, None, None),
    ("azure", "Standard_NC24", "gpu", 24, 4, None),
    ("azure", "Standard_NC6s_v3", "gpu", 6, 1, None),
    ("azure", "Standard_NC64as_T4_v3", "gpu", 64, 4, None),
    ("azure", "Standard_ND40rs_v2", "gpu", 40, 8, None),
    ("gcp", "n2-highcpu-8", "compute_optimized", 8, None, None),
    ("gcp", "n2-highmem-8", "memory_optimized", 8, None, None),
    ("gcp", "n1-standard-8", "general_purpose", 8, None, "n2-standard-8"),
    ("gcp", "m1-ultramem-40", "memory_optimized", 40, None, None),
    ("gcp", "c2-standard-30", "compute_optimized", 30, None, None),
    ("gcp", "a2-highgpu-1g", "gpu", 12, 1, None),
    ("gcp", "g2-standard-12", "gpu", 12, 1, None),
    ("aws", "Standard_D8s_v3", "unknown", None, None, None),
    ("azure", "m5.xlarge", "unknown", None, None, None),
    ("unknown", "m5.xlarge", "unknown", None, None, None),
    ("aws", "ondemand.small", "unknown", None, None, None),
    ("gcp", "custom-node-x1", "unknown", None, None, None),
    ("aws", "", "unknown", None, None, None),
    ("aws", None, "unknown", None, None, None),
]


def test_node_type_facts(spark):
    df = clusters(spark, *(cluster(cluster_id=str(i), list_pos=i, node_type_id=t, driver_node_type_id=t, **CLOUDS[cloud])
                           for i, (cloud, t, *_) in enumerate(SPECS)))
    got = {(r.cloud, r.node_type_id): (r.category, r.vcpus, r.gpu_count, r.successor) for r in node_types.node_type_catalog(df).collect()}
    assert got == {(cloud, t): tuple(rest) for cloud, t, *rest in SPECS}


# Published vCPUs and GPUs of the GPU series.
GPU_SIZES = {
    "aws": {"p2.8xlarge": (32, 8), "p3.2xlarge": (8, 1), "p3.16xlarge": (64, 8), "p3dn.24xlarge": (96, 8), "p4d.24xlarge": (96, 8), "p5.48xlarge": (192, 8), "g3s.xlarge": (4, 1), "g3.16xlarge": (64, 4),
            "g4dn.8xlarge": (32, 1), "g4dn.12xlarge": (48, 4), "g4dn.metal": (96, 8), "g4ad.4xlarge": (16, 1), "g4ad.16xlarge": (64, 4), "g5.16xlarge": (64, 1), "g5.48xlarge": (192, 8), "g5g.16xlarge": (64, 2),
            "g6.xlarge": (4, 1), "g6.24xlarge": (96, 4), "g6e.48xlarge": (192, 8)},
    "azure": {"Standard_NC6": (6, 1), "Standard_NC24r": (24, 4), "Standard_NC12s_v2": (12, 2), "Standard_NC24rs_v3": (24, 4), "Standard_NC4as_T4_v3": (4, 1), "Standard_NC16as_T4_v3": (16, 1),
              "Standard_NC64as_T4_v3": (64, 4), "Standard_NC24ads_A100_v4": (24, 1), "Standard_NC96ads_A100_v4": (96, 4), "Standard_NC40ads_H100_v5": (40, 1), "Standard_NC80adis_H100_v5": (80, 2),
              "Standard_ND24rs": (24, 4), "Standard_ND40rs_v2": (40, 8), "Standard_ND96asr_v4": (96, 8), "Standard_ND96amsr_A100_v4": (96, 8), "Standard_ND96isr_H100_v5": (96, 8),
              "Standard_ND96isr_MI300X_v5": (96, 8), "Standard_NV12": (12, 2), "Standard_NV24s_v2": (24, 4), "Standard_NV12s_v3": (12, 1), "Standard_NV48s_v3": (48, 4), "Standard_NV32as_v4": (32, 1),
              "Standard_NV6ads_A10_v5": (6, 1), "Standard_NV36ads_A10_v5": (36, 1), "Standard_NV72ads_A10_v5": (72, 2)},
    "gcp": {"a2-highgpu-1g": (12, 1), "a2-highgpu-8g": (96, 8), "a2-megagpu-16g": (96, 16), "a2-ultragpu-4g": (48, 4), "a3-highgpu-8g": (208, 8), "a3-megagpu-8g": (208, 8), "a3-ultragpu-8g": (224, 8),
            "g2-standard-4": (4, 1), "g2-standard-24": (24, 2), "g2-standard-32": (32, 1), "g2-standard-96": (96, 8)},
}


def test_gpu_sizes_are_as_published(spark):
    sizes = [(cloud, name, *facts) for cloud, types in GPU_SIZES.items() for name, facts in types.items()]
    df = clusters(spark, *(cluster(cluster_id=str(i), list_pos=i, node_type_id=name, driver_node_type_id=name, **CLOUDS[cloud]) for i, (cloud, name, *_) in enumerate(sizes)))
    rows = node_types.node_type_catalog(df).collect()
    assert sorted((r.cloud, r.node_type_id, r.vcpus, r.gpu_count) for r in rows) == sorted(sizes)
    assert {r.category for r in rows} == {"gpu"}
    legacy = {r.node_type_id for r in rows if r.legacy}
    assert "Standard_NC24rs_v3" in legacy and not legacy & {"Standard_NC4as_T4_v3", "Standard_NC24ads_A100_v4", "g5.48xlarge"}


def test_node_type_findings(spark):
    def found(**kw):
        return {r.rule_id: r.suggested_node_type for r in node_types.node_type_report(clusters(spark, cluster(**CLOUDS["aws"], **kw))).collect()}

    assert found() == {}
    assert found(node_type_id="i3.xlarge", driver_node_type_id="i3.xlarge") == {"R10.3": "i4i.xlarge"}
    assert found(driver_node_type_id="m6g.8xlarge") == {"R10.1": "m6g.2xlarge"}
    assert found(driver_node_type_id="m6g.4xlarge") == {}
    assert found(driver_node_type_id="c6g.2xlarge") == {"R10.4": "m6g.2xlarge"}
    assert found(driver_node_type_id="who.knows") == {}
    assert found(num_workers=2, node_type_id="m6g.8xlarge", driver_node_type_id=None) == {"R10.5": None}
    assert found(node_type_id="g5.xlarge", driver_node_type_id=None) == {"R10.2": None}


def test_oversized_and_optimization_examples(spark):
    df = clusters(spark, cluster(num_workers=20, autotermination_minutes=0))
    o = A.oversized_clusters(df).collect()[0]
    assert (o.daily_dbu, o.recommended_workers, o.dbu_saved_per_day, o.usd_saved_per_month) == (168, 10, 80, 360.0)
    s = A.optimization_summary(df).collect()[0]
    assert (s.recommendations, s.potential_savings_usd, s.underutilized, s.oversized) == (2, 415.8, 1, 1)


def test_idle_detection(spark):
    df = clusters(spark,
                  cluster(cluster_id="two-hours", last_activity_time=AS_OF_MS - 2 * HOUR),
                  cluster(cluster_id="five-minutes", last_activity_time=AS_OF_MS - 5 * 60_000, list_pos=2),
                  cluster(cluster_id="stopped", state="TERMINATED", last_activity_time=AS_OF_MS - 5 * HOUR,
                          list_pos=3),
                  cluster(cluster_id="no-times", list_pos=4))
    got = A.idle_clusters(df, AS_OF).collect()
    assert [r.cluster_id for r in got] == ["two-hours"] and got[0].idle_minutes >= 119
    assert got[0].wasted_dbu == 10.0 and got[0].action == "stop"


def test_general_rules_fire_on_both_sides(spark):
    df = clusters(spark,
                  cluster(cluster_id="r21", autotermination_minutes=0),
                  cluster(cluster_id="r22", state="TERMINATED", num_workers=15, list_pos=2),
                  cluster(cluster_id="healthy", autotermination_minutes=60, start_time=AS_OF_MS - HOUR // 2,
                          list_pos=3),
                  cluster(cluster_id="long", start_time=AS_OF_MS - 80 * HOUR, list_pos=4),
                  cluster(cluster_id="medium", start_time=AS_OF_MS - 25 * HOUR, list_pos=5),
                  cluster(cluster_id="old", spark_version="12.2.x-scala2.12", list_pos=6),
                  cluster(cluster_id="weird", spark_version="x12.2", list_pos=7),
                  cluster(cluster_id="null-state", state=None, autotermination_minutes=0, list_pos=8))
    got = {(r.cluster_id, r.rule_id): r.severity for r in A.general_advice(df, AS_OF).collect()}
    assert got == {("r21", "R2.1"): "high", ("r22", "R2.2"): "medium", ("long", "R2.3"): "high",
                   ("medium", "R2.3"): "medium", ("old", "R2.5"): "low"}


def test_efficiency_examples(spark):
    rows = [(50.0, 4, 10.0), (25.0, 4, 10.0), (5.0, 0, 10.0), (100.0, 4, 0.0), (200.0, 4, 10.0), (0.0, 0, 0.0)]
    df = frame(spark, "cluster_utilization", [
        {"cluster_id": f"c{i}", "metric_date": dt.date(2026, 11, 1), "actual_dbu": a, "worker_count": w,
         "uptime_hours": h} for i, (a, w, h) in enumerate(rows)])
    got = {r.cluster_id: r.score for r in U.efficiency_scores(df).collect()}
    assert [got[f"c{i}"] for i in range(6)] == [100.0, 50.0, 50.0, 0.0, 100.0, 0.0]


def test_fleet_summary_examples(spark):
    df = clusters(spark, cluster(cluster_id="a", num_workers=4), cluster(cluster_id="b", num_workers=2, list_pos=2),
                  cluster(cluster_id="c", state="TERMINATED", list_pos=3),
                  cluster(cluster_id="d", state="PENDING", list_pos=4))
    s = I.fleet_summary(df).collect()[0]
    assert (s.total_clusters, s.running_clusters, s.total_workers) == (4, 2, 6)
    auto = clusters(spark, cluster(num_workers=0, autoscale={"min_workers": 2, "max_workers": 10}))
    assert I.fleet_summary(auto).collect()[0].total_workers == 6
    empty = I.fleet_summary(clusters(spark)).collect()[0]
    assert (empty.total_clusters, empty.total_dbu_per_hour) == (0, 0.0)


def test_summary_examples(spark):
    df = clusters(spark,
                  cluster(cluster_id="up", start_time=AS_OF_MS - HOUR),
                  cluster(cluster_id="down", state="TERMINATED", start_time=AS_OF_MS - HOUR, list_pos=2),
                  cluster(cluster_id="nostart", list_pos=3),
                  cluster(cluster_id="auto", autoscale={"min_workers": 2, "max_workers": 8}, list_pos=4),
                  cluster(cluster_id="blank", cluster_name="", state="running", list_pos=5))
    got = {r.cluster_id: r for r in I.cluster_summary(df, AS_OF).collect()}
    assert (got["up"].uptime_minutes, got["down"].uptime_minutes, got["nostart"].uptime_minutes) == (60, 0, 0)
    assert (got["up"].estimated_dbu_per_hour, got["auto"].estimated_dbu_per_hour,
            got["down"].estimated_dbu_per_hour) == (5.0, 6.0, 0.0)
    assert (got["blank"].cluster_name, got["blank"].state) == ("Unnamed Cluster", "UNKNOWN")


def test_termination_reason_text(spark):
    df = clusters(spark,
                  cluster(cluster_id="code", termination_reason={"code": "USER_REQUEST", "type": None,
                                                                 "parameters": None}),
                  cluster(cluster_id="none", list_pos=2),
                  cluster(cluster_id="full", list_pos=3, termination_reason={
                      "code": "INACTIVITY", "type": "SUCCESS", "parameters": {"b": "2", "a": "1"}}))
    got = {r.cluster_id: r.termination_reason for r in I.cluster_detail(df, AS_OF).collect()}
    assert got == {"code": "USER_REQUEST", "none": None, "full": "INACTIVITY - SUCCESS - a=1 - b=2"}


def test_classification(spark):
    df = clusters(spark, *[cluster(cluster_id=s or "null", cluster_source=s, list_pos=i)
                           for i, s in enumerate(["PIPELINE_MAINTENANCE", "UI", "API", None, "job"])])
    got = {r.cluster_id: r.cluster_type for r in I.classify_clusters(df).collect()}
    assert got == {"PIPELINE_MAINTENANCE": "PIPELINE", "UI": "INTERACTIVE", "API": "INTERACTIVE",
                   "null": "INTERACTIVE", "job": "INTERACTIVE"}


def test_list_clusters_orders_running_first_and_limits(spark):
    rows = [cluster(cluster_id=f"c{i}", cluster_name=f"n{i}", state="TERMINATED" if i % 2 else "RUNNING",
                    list_pos=i) for i in range(10)]
    got = I.list_clusters(clusters(spark, *rows), AS_OF, limit=3).collect()
    assert [r.cluster_id for r in got] == ["c0", "c2", "c4"]


def test_rank_report_matches_a_window_ranking(spark, sf001):
    from pyspark.sql import Window
    cl = jobs._clusters(spark, sf001)
    ranked = {(r.report, r.cluster_id): r.rank for r in RP.rank_report(RP.report_findings(cl)).collect()}
    rows = RP.flagged(RP.report_findings(cl)).select(
        "report", "cluster_id", "list_pos",
        F.when(F.col("report") == "spark_config", F.size("findings").cast("double"))
        .otherwise(F.col("capped_savings")).alias("v"))
    w = Window.partitionBy("report").orderBy(F.desc("v"), "list_pos", "cluster_id")
    expected = {(r.report, r.cluster_id): r.rn for r in rows.withColumn("rn", F.row_number().over(w)).collect()}
    assert ranked == expected


def test_segments_add_up(spark, sf001):
    seg = jobs.segment_advice(spark, sf001)
    counts = jobs.segment_counts(spark, sf001).collect()
    sources = {r.source: r.n for r in seg.groupBy("source", "cluster_id").count().groupBy("source").agg(
        F.count("*").alias("n")).collect()}
    for (src, st), total in {(r.source, r.segment_type): 0 for r in counts}.items():
        assert sum(r.rows for r in counts if r.source == src and r.segment_type == st) == sources[src]


def test_policy_details_agree_with_flat_attributes(spark, sf001):
    from fleetscope.plans import inventory as inv
    details = {r.policy_id: r for r in inv.policy_details(spark, sf001).collect()}
    flat = inv.policy_attributes(spark, sf001).collect()
    by_policy = {}
    for r in flat:
        by_policy.setdefault(r.policy_id, {})[r.path] = r.constraint_json
    assert len(details) == 40
    for pid, d in details.items():
        assert dict(d.definition) == by_policy.get(pid, {})
        assert d.attributes == len(by_policy.get(pid, {}))


def test_next_in_group_matches_lead_across_buckets(spark):
    from pyspark.sql import Window
    from fleetscope.functions.ranking import next_in_group
    rows = [(i, f"id{i}", (None if i % 7 == 0 else f"g{i % 3}")) for i in range(0, 400, 3)]
    df = spark.createDataFrame(rows, "pos BIGINT, id STRING, g STRING")
    got = {r.id: r.next for r in next_in_group(df, ["g"], "pos", "id", bucket_width=10).collect()}
    w = Window.partitionBy("g").orderBy("pos")
    expected = {r.id: r.n for r in df.withColumn("n", F.lead("id").over(w)).collect()}
    assert got == expected


def test_selection_and_no_issue_ranking(spark, sf001):
    from fleetscope.plans import inventory as inv
    from fleetscope.plans import telemetry as tel
    ids = [r.cluster_id for r in jobs.cost_report(spark, sf001).select("cluster_id").distinct().limit(3).collect()]
    assert {r.cluster_id for r in jobs.cost_report(spark, sf001, cluster_ids=ids).collect()} == set(ids)
    every = jobs.rank_report(spark, sf001, include_no_issues=True)
    flagged = jobs.rank_report(spark, sf001)
    n_clusters = inv.cluster_summary(spark, sf001).count()
    assert every.count() == 3 * n_clusters and flagged.count() < every.count()
    running = inv.list_clusters(spark, sf001, state="RUNNING").collect()
    assert running and all(r.state == "RUNNING" for r in running)
    monitored = {r.cluster_id for r in tel.monitored_only(spark, sf001).collect()}
    pick = sorted(monitored)[:1]
    assert {r.cluster_id for r in tel.monitored_only(spark, sf001, cluster_ids=pick).collect()} == set(pick)


def test_union_of_workspaces(spark):
    local = clusters(spark, cluster(cluster_id="a"), cluster(cluster_id="b", list_pos=2))
    east = clusters(spark, cluster(cluster_id="a", list_pos=3))
    west = clusters(spark, cluster(cluster_id="c", list_pos=4))
    out = I.union_workspaces(local, {"east": ("https://east.example.com//", east),
                                     "west": ("https://west.example.com", west)}).collect()
    got = sorted(((r.cluster_id, r.workspace_name, r.workspace_url) for r in out), key=repr)
    assert got == sorted([("a", None, None), ("a", "east", "https://east.example.com"), ("b", None, None),
                          ("c", "west", "https://west.example.com")], key=repr)


def test_write_node_metrics_round_trip(spark, sf0001, tmp_path):
    from fleetscope.sources import store, upkeep
    from fleetscope.sources.tables import read_metrics
    rows = read_metrics(spark, sf0001)
    root = str(tmp_path / "t")
    upkeep.write_node_metrics(rows, root, "b1")
    upkeep.write_node_metrics(rows, root, "b1")
    back = store.read_store(spark, root).select(*rows.columns)
    assert back.count() == rows.count() and back.exceptAll(rows).count() == 0


def test_cluster_search_parameters(spark):
    df = clusters(spark,
                  cluster(cluster_id="0101-AbC", policy_id="P1"),
                  cluster(cluster_id="0102-xyz", policy_id="P2", list_pos=2),
                  cluster(cluster_id="0103-abd", state="TERMINATED", policy_id="P1", list_pos=3))

    def ids(**kw):
        return sorted(r.cluster_id for r in I.cluster_search(df, **kw).collect())

    assert ids() == ["0101-AbC", "0102-xyz", "0103-abd"]
    assert ids(cluster_ids=[]) == ids()
    assert ids(search="ab") == ["0101-AbC", "0103-abd"]
    assert ids(search="AB", state="RUNNING") == ["0101-AbC"]
    assert ids(policy_id="P1") == ["0101-AbC", "0103-abd"]
    assert ids(cluster_ids=["0102-xyz", "missing"]) == ["0102-xyz"]
    assert ids(state="running") == []


def test_timeline_example(spark):
    from fleetscope.operators import timeline as TL
    at = dt.datetime(2026, 11, 7, 23, 30)
    rows = [
        {"cluster_id": "c1", "start_time": at, "instance_id": "i-002", "driver": False, "node_type": "i3.xlarge",
         "cpu_user_percent": 60.0, "cpu_system_percent": 5.0, "cpu_wait_percent": 2.0, "mem_used_percent": 80.0,
         "network_sent_bytes": 512, "network_received_bytes": 1024},
        {"cluster_id": "c1", "start_time": at, "instance_id": "i-001", "driver": True, "node_type": "i3.xlarge",
         "cpu_user_percent": 45.5, "cpu_system_percent": 10.2, "cpu_wait_percent": 1.0, "mem_used_percent": 72.3,
         "network_sent_bytes": 1024, "network_received_bytes": 2048},
    ]
    window = TL.timeline_window(frame(spark, "node_timeline", rows), AS_OF)
    point = TL.timeline_series(window).collect()
    assert len(point) == 1
    assert (point[0].cpu_user, point[0].cpu_system, point[0].net_sent) == (52.75, 7.6, 1536)
    nodes = TL.current_nodes(window).collect()
    assert [(n.instance_id, n.driver) for n in nodes] == [("i-001", True), ("i-002", False)]


def _sample(node, ts, **measures):
    # made-up telemetry sample for the test
    row = {"cluster_id": "c1", "instance_id": node, "is_driver": node == "drv", "node_type": "m5.xlarge", "ts": ts}
    row.update(measures)
    return row


def test_threshold_alert_example(spark):
    from fleetscope.operators import telemetry as T
    at = dt.datetime(2026, 11, 7, 23, 58)
    rows = frame(spark, "node_metrics", [_sample("w1", at, cpu_user_percent=70.0, cpu_system_percent=10.0,
                                                 mem_used_percent=90.5, disk_used_percent=95.0)])
    got = {(r.alert_type, r.value, r.threshold) for r in T.threshold_alerts(T.latest_per_node(rows, AS_OF)).collect()}
    assert got == {("high_memory", 90.5, 90.0), ("high_disk", 95.0, 90.0)}


def test_active_node_boundary(spark):
    from fleetscope.operators import telemetry as T
    newest = dt.datetime(2026, 11, 7, 23, 50)
    rows = frame(spark, "node_metrics", [
        _sample("drv", newest, cpu_user_percent=50.0, mem_used_percent=40.0),
        _sample("w1", newest - dt.timedelta(minutes=2), cpu_user_percent=30.0, mem_used_percent=60.0)])
    status = T.live_status(rows, AS_OF).collect()[0]
    snapshot = T.cluster_snapshot(rows, AS_OF).collect()[0]
    assert (status.node_count, status.is_stale) == (1, True)
    assert (snapshot.node_count, snapshot.worker_count, snapshot.has_driver) == (2, 1, True)
