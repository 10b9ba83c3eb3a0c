"""Policy constraints, recommended settings, job segments and collected utilisation, worked by hand."""

import datetime as dt
import json

from fleetscope.operators import compliance, node_types, policies, recommendations, reports, utilization
from tests.factories import cluster, clusters, frame


def test_policy_constraints(spark):
    definition = {
        "spark_conf.spark.sql.adaptive.enabled": {"type": "fixed", "value": True}, "spark_conf.missing": {"type": "fixed", "value": "x"},
        "num_workers": {"type": "range", "minValue": 2, "maxValue": 4}, "autotermination_minutes": {"type": "range", "maxValue": 60},
        "node_type_id": {"type": "allowlist", "values": ["m6g.2xlarge", "m6g.xlarge"]}, "cluster_name": {"type": "range", "minValue": 1},
        "aws_attributes.availability": {"type": "fixed", "value": "SPOT"}, "driver_node_type_id": {"type": "allowlist"}, "spark_version": {"type": "regex", "pattern": "x"},
        "spark_conf": {"type": "fixed", "value": "x"}, "init_scripts": {"type": "fixed", "value": "x"}, "no_such_column": {"type": "fixed", "value": "x"}, "aws_attributes.nope": {"type": "fixed", "value": "x"}}
    rules = frame(spark, "policies", [{"policy_id": "P", "definition": json.dumps(definition)}, {"policy_id": "Q", "definition": "{} x"}])
    fleet = clusters(spark, cluster(cluster_id="a", policy_id="P", spark_conf={"spark.sql.adaptive.enabled": "true"}), cluster(cluster_id="b", policy_id="Q"),
                     cluster(cluster_id="c", policy_id="p"), cluster(cluster_id="d"))
    got = {(r.cluster_id, r.path): (r.actual, r.problem) for r in compliance.policy_compliance(fleet, rules).collect()}
    assert got == {("a", "spark_conf.missing"): (None, "missing"), ("a", "autotermination_minutes"): ("120", "mismatch"),
                   ("a", "cluster_name"): ("orders exploration", "mismatch"), ("a", "aws_attributes.availability"): (None, "missing")}


def test_policy_definitions_are_read_strictly(spark):
    texts = [' {"a": {"type": "fixed"}} ', '{"a": {"type": "fixed"}} more', '{"a": {"type": "x"}, "a": {"type": "range"}}', "[1]", '{"a": ', "", None]
    df = frame(spark, "policies", [{"policy_id": str(i), "definition": t} for i, t in enumerate(texts)])
    assert sorted((r.policy_id, r.path, r.constraint_type) for r in policies.policy_attributes(df).collect()) == [("0", "a", "fixed"), ("2", "a", "range")]


def test_recommended_settings(spark):
    def advised(**kw):
        return {(r.rule_id, r.setting): (r.current_value, r.recommended_value)
                for r in recommendations.recommended_settings(clusters(spark, cluster(cluster_source="PIPELINE", **kw))).collect()}

    assert advised(num_workers=2) == {}
    assert advised() == {("R9.6", "autoscale"): (None, "1-4")}
    assert advised(autoscale={"min_workers": 4, "max_workers": 6}) == {("R9.2", "num_workers"): ("4", "6"), ("R9.2", "autoscale"): ("4-6", "2-12")}
    assert advised(autoscale={"min_workers": 2, "max_workers": 13}) == {("R9.1", "autoscale"): ("2-13", "4-7")}
    assert advised(num_workers=2, autotermination_minutes=0) == {("R9.7", "autotermination_minutes"): ("0", "60-120")}
    memory = {"spark.driver.memory": "2g", "spark.executor.memory": "16G", "spark.sql.shuffle.partitions": " 5 "}
    assert advised(num_workers=2, spark_conf=memory) == {("R7.8", "spark.driver.memory"): ("2g", "16G"), ("R7.5", "spark.sql.shuffle.partitions"): (" 5 ", "200")}


def test_every_report_has_totals_and_every_recommendation_its_target(spark):
    none = reports.report_totals(reports.report_findings(clusters(spark))).collect()
    assert sorted(tuple(r) for r in none) == [("autoscaling", 0, 0, 0, None), ("cost", 0, 0, 0, None), ("spark_config", 0, 0, 0, None)]
    always_on = recommendations.job_advice_segments(clusters(spark, cluster(autotermination_minutes=0))).collect()
    assert [(r.kind, r.target_cluster_id) for r in always_on] == [("always_on", "0412-093000-orders01")]


def test_node_type_views_agree_with_the_report(spark):
    aws = {"aws_attributes": {"availability": "ON_DEMAND"}}
    fleet = clusters(spark, cluster(cluster_id="a", node_type_id="i3.xlarge", driver_node_type_id="i3.8xlarge", **aws),
                     cluster(cluster_id="b", node_type_id="g5.xlarge", driver_node_type_id=None, list_pos=2, **aws), cluster(cluster_id="c", list_pos=3, **aws))
    views = {(r["view"], r.cluster_id, r.name): r.value for r in reports.all_views(node_types.node_type_findings(fleet), ("node_types",)).collect()}
    assert views["totals", None, "clusters"] == 2 and views["totals", None, "findings"] == node_types.node_type_report(fleet).count() == 3
    assert views["totals", None, "feature_clusters"] == 1
    assert views["rank", "b", "rank"] == 1 and views["rank", "a", "rank"] == 2
    assert views["severity_counts", "b", "high_count"] == 1 and views["facets", None, "severity:low"] == 1


def test_collected_utilization(spark):
    at = lambda minute, second=0: dt.datetime(2026, 11, 1, 10, minute, second)
    reading = lambda node, ts, c="a": {"cluster_id": c, "instance_id": node, "is_driver": False, "ts": ts}
    rows = [reading("n1", at(0)), reading("n1", at(0, 15)), reading("n1", at(0)), reading("n2", at(0)), reading("n1", at(1)), reading("n1", at(5), "b")]
    bill = lambda c, quantity, day=1: {"usage_date": dt.date(2026, 11, day), "usage_quantity": quantity, "usage_metadata": {"cluster_id": c, "job_id": None, "warehouse_id": None}}
    usage = frame(spark, "billing_usage", [bill("a", 0.03), bill("a", None), bill("a", -0.01), bill("a", 9.0, 2), bill("z", 1.0), {"usage_date": dt.date(2026, 11, 1), "usage_quantity": 5.0}])
    got = {r.cluster_id: r for r in utilization.collected_utilization(frame(spark, "node_metrics", rows), usage).collect()}
    assert sorted(got) == ["a", "b"]
    assert (got["a"].uptime_hours, got["a"].potential_dbu, got["a"].actual_dbu) == (2 / 60, 3 / 60, 0.02)
    assert abs(got["a"].efficiency_score - 40) < 1e-9 and got["a"].is_underutilized and not got["a"].is_oversized
    assert got["b"].actual_dbu == 0 and got["b"].is_oversized
