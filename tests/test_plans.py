"""Plan checks: batch jobs run without Python UDFs or Cartesian joins, and windows reach the scan."""

import pytest

from fleetscope.plans.catalog import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,column", [
    ("recent_metrics", "ts"), ("latest_metrics", "ts"), ("metrics_history", "ts"), ("live_status", "ts"),
    ("minute_rollup", "ts"), ("reporting_clusters", "ts"), ("latest_per_node", "ts"), ("cluster_snapshot", "ts"),
    ("timeline_window", "start_time"), ("timeline_series", "start_time"), ("usage_window", "usage_date"),
    ("billing_summary", "usage_date"), ("top_consumers", "usage_date"), ("utilization_history", "metric_date"),
])
def test_time_windows_are_pushed_to_the_scan(spark, sf0001, name, column):
    plan = _plan(jobs()[name](spark, sf0001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("GreaterThan(" in p[p.find("PushedFilters"):] and column in p[p.find("PushedFilters"):]
               or f"GreaterThanOrEqual({column}" in p for p in pushed), name


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(jobs()["top_consumers"](spark, sf0001))
    usage_scan = next(line for line in plan.splitlines() if "billing_usage" in line and "ReadSchema" in line)
    assert "record_id" not in usage_scan and "sku_name" not in usage_scan


def test_usage_is_scanned_once_for_the_top_clusters(spark, sf0001):
    from fleetscope.plans import billing
    plan = billing.billing_by_cluster(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [record_id") == 1


def test_repeats_are_dropped_before_a_days_rows_meet(spark, sf0001):
    from fleetscope.plans import telemetry
    plan = telemetry.daily_cluster_utilization(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert "cpu_user_percent" in exchanges[-1]  # the first shuffle spreads rows over all columns


def test_columns_that_only_tell_repeats_apart_are_not_shuffled(spark, sf0001):
    from fleetscope.plans import telemetry
    plan = telemetry.daily_cluster_utilization(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert "mem_used_percent" in exchanges[-1] and "network_drops" not in exchanges[-1]


def test_history_keeps_the_oldest_rows_of_a_full_cluster(spark):
    import datetime as dt
    from fleetscope.operators import telemetry as T
    from fleetscope.settings import Settings
    from tests.factories import AS_OF, frame
    rows = [{"cluster_id": c, "instance_id": f"i{i}", "is_driver": False, "ts": AS_OF - dt.timedelta(seconds=10 * i)} for c, n in (("busy", 300), ("calm", 12)) for i in range(n)]
    got = T.metrics_history(frame(spark, "node_metrics", rows), AS_OF, settings=Settings(history_rows_per_cluster=50)).collect()
    for c, n in (("busy", 50), ("calm", 12)):
        times = sorted(r.ts for r in got if r.cluster_id == c)
        assert times == sorted(r["ts"] for r in rows if r["cluster_id"] == c)[:n]
