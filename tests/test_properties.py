"""Properties: rounding agrees with Python on arbitrary doubles; results ignore input partitioning."""

from hypothesis import given, settings
from hypothesis import strategies as st

from fleetscope.functions.rounding import exact_round
from fleetscope.operators import advice as A
from fleetscope.operators import telemetry as T
from fleetscope.sources.tables import read_clusters, read_metrics
from tests.compare import assert_same_rows, spark_rows
from tests.factories import AS_OF


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False),
                min_size=50, max_size=200),
       st.integers(min_value=0, max_value=3))
def test_exact_round_matches_python(spark, values, places):
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r.r for r in df.select(exact_round("x", places).alias("r")).collect()]
    for v, r in zip(values, got):
        assert r == round(v, places)


def test_price_rounding_on_a_grid(spark):
    df = spark.range(-20000, 20000).selectExpr("id / 100 * 0.15 AS x")
    got = df.select("x", exact_round("x", 2).alias("r")).collect()
    assert all(r.r == round(r.x, 2) for r in got)


def _same(a, b):
    assert_same_rows(spark_rows(a), spark_rows(b), a.columns)


def test_telemetry_results_ignore_partitioning(spark, sf001):
    metrics = read_metrics(spark, sf001)
    shuffled = metrics.repartition(13, "ts")
    _same(T.live_status(metrics, AS_OF), T.live_status(shuffled, AS_OF))
    _same(T.minute_rollup(metrics, AS_OF), T.minute_rollup(shuffled, AS_OF))
    _same(T.latest_per_node(metrics, AS_OF), T.latest_per_node(shuffled, AS_OF))
    _same(T.cluster_snapshot(metrics, AS_OF), T.cluster_snapshot(shuffled, AS_OF))


def test_advice_results_ignore_partitioning(spark, sf001):
    clusters = read_clusters(spark, sf001)
    shuffled = clusters.repartition(11, "state")
    _same(A.user_consolidation(clusters), A.user_consolidation(shuffled))
    _same(A.job_recommendations(clusters), A.job_recommendations(shuffled))
    _same(A.similar_clusters(clusters), A.similar_clusters(shuffled))
