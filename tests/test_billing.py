import datetime as dt


from fleetscope.operators import billing as B
from fleetscope.plans import billing as jobs
from tests.factories import AS_OF, clusters, cluster, frame

def _usage(spark, rows):
    out = []
    for i, (cid, day, qty) in enumerate(rows):
        out.append({
            "record_id": f"r{i}",
            "usage_date": day,
            "usage_quantity": qty,
            "usage_metadata": None if cid is None else {"cluster_id": cid, "job_id": None, "warehouse_id": None},
            "sku_name": "JOBS", "usage_unit": "DBU",
        })
    return frame(spark, "billing_usage", out)


def test_cost_rounds_on_exact_binary_value(spark):
    rows = B.usage_window(_usage(spark, [("c1", dt.date(2026, 11, 1), 1500.5)]), AS_OF)
    got = B.billing_summary(rows, AS_OF).collect()[0]
    assert got.total_dbu == 1500.5
    assert got.total_cost == 225.07


def test_empty_usage(spark):
    rows = B.usage_window(_usage(spark, []), AS_OF)
    s = B.billing_summary(rows, AS_OF).collect()[0]
    assert (s.total_dbu, s.total_cost) == (0.0, 0.0)
    assert (s.period_start, s.period_end) == (dt.date(2026, 10, 9), dt.date(2026, 11, 8))
    assert B.billing_trend(rows).count() == 0
    assert B.top_consumers(rows, clusters(spark)).count() == 0


def test_trend_three_days(spark):
    rows = B.usage_window(_usage(spark, [
        ("c1", dt.date(2026, 11, 1), 100.0), ("c1", dt.date(2026, 11, 2), 200.0),
        ("c2", dt.date(2026, 11, 3), 150.0)]), AS_OF)
    got = B.billing_trend(rows).collect()
    assert len(got) == 3 and got[1].cost == 30.0


def test_top_consumers_share_before_limit(spark):
    rows = B.usage_window(_usage(spark, [
        ("c1", dt.date(2026, 11, 1), 600.0), ("c2", dt.date(2026, 11, 1), 400.0),
        (None, dt.date(2026, 11, 1), 999.0)]), AS_OF)
    got = B.top_consumers(rows, clusters(spark)).collect()
    assert [(r.cluster_id, r.percentage, r.cluster_name) for r in got] == [("c1", 60.0, None), ("c2", 40.0, None)]
    one = B.top_consumers(rows, clusters(spark), limit=1).collect()
    assert [(r.cluster_id, r.percentage) for r in one] == [("c1", 60.0)]


def test_window_bounds_and_nulls(spark):
    rows = B.usage_window(_usage(spark, [
        ("c1", dt.date(2026, 10, 8), 1.0), ("c1", dt.date(2026, 10, 9), 2.0),
        ("c1", dt.date(2026, 11, 20), 4.0), ("c2", dt.date(2026, 11, 1), None),
        ("c2", dt.date(2026, 11, 1), -1.5)]), AS_OF)
    by = {r.cluster_id: r for r in B.billing_by_cluster(rows, clusters(spark, cluster(cluster_id="c1", cluster_name="one"))).collect()}
    assert by["c1"].total_dbu == 6.0 and by["c1"].cluster_name == "one"
    assert by["c2"].total_dbu == -1.5 and by["c2"].cluster_name is None


def test_billing_parts_add_up(spark, sf001):
    total = jobs.billing_summary(spark, sf001).collect()[0].total_dbu
    trend = sum(r.total_dbu for r in jobs.billing_trend(spark, sf001).collect())
    by_cluster = sum(r.total_dbu for r in jobs.billing_by_cluster(spark, sf001, limit=100).collect())
    assert abs(total - trend) < 1e-6
    assert by_cluster <= total + 1e-6


def test_totals_ignore_partitioning(spark, sf001):
    from fleetscope.sources.tables import read_usage
    rows = B.usage_window(read_usage(spark, sf001), AS_OF)
    a = B.billing_summary(rows, AS_OF).collect()[0].total_dbu
    b = B.billing_summary(rows.repartition(7, "record_id"), AS_OF).collect()[0].total_dbu
    assert a == b
