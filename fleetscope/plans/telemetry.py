"""Named telemetry jobs: live status, windows, rollups, alerts and longer-range analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import alerts as AL
from fleetscope.operators import analytics as AN
from fleetscope.operators import failure_model as FM
from fleetscope.operators import telemetry as T
from fleetscope.operators import timeline as TL
from fleetscope.plans._common import only, prepare, selected
from fleetscope.settings import DEFAULT, Settings
from fleetscope.sources.tables import read_clusters, read_metrics, read_table, read_timeline


def _latest(spark: SparkSession, tables_dir: str, as_of, settings: Settings) -> DataFrame:
    return T.latest_per_node(read_metrics(spark, tables_dir), as_of, settings=settings)


def recent_metrics(spark: SparkSession, tables_dir: str, as_of=None, cluster_id: str | None = None,
                   minutes: int | None = None,
                   settings: Settings = DEFAULT) -> DataFrame:
    """Raw telemetry rows of the last five minutes for the whole fleet."""
    as_of = prepare(spark, as_of)
    return T.recent_metrics(only(read_metrics(spark, tables_dir), "cluster_id", cluster_id), as_of, minutes, settings)


def reporting_clusters(spark: SparkSession, tables_dir: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    """Clusters that reported in the last fifteen minutes."""
    as_of = prepare(spark, as_of)
    return T.reporting_clusters(read_metrics(spark, tables_dir), as_of, settings=settings)


def latest_metrics(spark: SparkSession, tables_dir: str, as_of=None, cluster_id: str | None = None,
                   settings: Settings = DEFAULT) -> DataFrame:
    """Per cluster, the newest 200 rows of the last five minutes."""
    as_of = prepare(spark, as_of)
    return T.latest_metrics(only(read_metrics(spark, tables_dir), "cluster_id", cluster_id), as_of, settings)


def metrics_history(spark: SparkSession, tables_dir: str, as_of=None, cluster_id: str | None = None,
                    minutes: int | None = None,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Per cluster, the oldest 5,000 rows of the last hour."""
    as_of = prepare(spark, as_of)
    return T.metrics_history(only(read_metrics(spark, tables_dir), "cluster_id", cluster_id), as_of, minutes, settings)


def latest_per_node(spark: SparkSession, tables_dir: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    """Each node's newest row of the last five minutes."""
    as_of = prepare(spark, as_of)
    return _latest(spark, tables_dir, as_of, settings)


def threshold_alerts(spark: SparkSession, tables_dir: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    """CPU, memory and disk alerts on each node's latest recent row."""
    as_of = prepare(spark, as_of)
    return T.threshold_alerts(_latest(spark, tables_dir, as_of, settings), settings=settings)


def live_status(spark: SparkSession, tables_dir: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    """Per cluster live node count, last sample, CPU, memory and staleness."""
    as_of = prepare(spark, as_of)
    return T.live_status(read_metrics(spark, tables_dir), as_of, settings)


def cluster_snapshot(spark: SparkSession, tables_dir: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    """Per cluster snapshot from each node's latest row."""
    as_of = prepare(spark, as_of)
    return T.cluster_snapshot(read_metrics(spark, tables_dir), as_of, settings)


def live_overview(spark: SparkSession, tables_dir: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    """One headline row for the live dashboard."""
    as_of = prepare(spark, as_of)
    metrics = read_metrics(spark, tables_dir)
    status = T.live_status(metrics, as_of, settings)
    alerts = T.threshold_alerts(T.latest_per_node(metrics, as_of, settings=settings), settings=settings)
    return T.live_overview(status, alerts)


def minute_rollup(spark: SparkSession, tables_dir: str, as_of=None, cluster_id: str | None = None,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Per cluster and minute of the last hour, mean gauges and summed counters."""
    as_of = prepare(spark, as_of)
    return T.minute_rollup(only(read_metrics(spark, tables_dir), "cluster_id", cluster_id), as_of, settings=settings)


def recent_cpu_bands(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Each node's last twelve samples with banded CPU."""
    prepare(spark)
    return T.recent_cpu_bands(read_metrics(spark, tables_dir), settings=settings)


def label_nodes(spark: SparkSession, tables_dir: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    """Driver or numbered worker label for each live node."""
    as_of = prepare(spark, as_of)
    return T.label_nodes(_latest(spark, tables_dir, as_of, settings))


def monitored_only(spark: SparkSession, tables_dir: str, as_of=None, cluster_ids=(),
                   settings: Settings = DEFAULT) -> DataFrame:
    """Inventory rows of clusters that currently report telemetry (all of them, or a selection)."""
    as_of = prepare(spark, as_of)
    return T.monitored_only(selected(read_clusters(spark, tables_dir), cluster_ids), read_metrics(spark, tables_dir),
                            as_of, settings)


def straggler_nodes(spark: SparkSession, tables_dir: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    """Idle workers in busy clusters, a sign of data skew."""
    as_of = prepare(spark, as_of)
    return T.straggler_nodes(_latest(spark, tables_dir, as_of, settings))


def node_metrics_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, clusters, oldest and newest sample and span of the telemetry table."""
    prepare(spark)
    return T.node_metrics_stats(read_metrics(spark, tables_dir))


def timeline_window(spark: SparkSession, tables_dir: str, as_of=None, minutes: int = 60,
                    cluster_id: str | None = None) -> DataFrame:
    """Platform node timeline rows of the last hour."""
    as_of = prepare(spark, as_of)
    return TL.timeline_window(only(read_timeline(spark, tables_dir), "cluster_id", cluster_id), as_of, minutes)


def timeline_series(spark: SparkSession, tables_dir: str, as_of=None, minutes: int = 60,
                    cluster_id: str | None = None) -> DataFrame:
    """Per cluster and timeline timestamp: mean CPU and memory, summed network bytes."""
    as_of = prepare(spark, as_of)
    rows = only(read_timeline(spark, tables_dir), "cluster_id", cluster_id)
    return TL.timeline_series(TL.timeline_window(rows, as_of, minutes))


def current_nodes(spark: SparkSession, tables_dir: str, as_of=None, minutes: int = 60,
                  cluster_id: str | None = None) -> DataFrame:
    """Nodes present at each cluster's latest timeline timestamp."""
    as_of = prepare(spark, as_of)
    rows = only(read_timeline(spark, tables_dir), "cluster_id", cluster_id)
    return TL.current_nodes(TL.timeline_window(rows, as_of, minutes))


def node_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reporting sessions of each node, split at gaps over five minutes."""
    prepare(spark)
    return AN.node_sessions(read_metrics(spark, tables_dir))


def daily_cluster_utilization(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Daily nodes, samples, node hours, CPU and memory per cluster."""
    prepare(spark)
    return AN.daily_cluster_utilization(read_metrics(spark, tables_dir), settings)


def cpu_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster minutes whose CPU departs sharply from the preceding hour."""
    prepare(spark)
    return AN.cpu_anomalies(read_metrics(spark, tables_dir))


def capacity_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Linear trend of daily peak memory and days until full."""
    as_of = prepare(spark, as_of)
    return AN.capacity_forecast(read_metrics(spark, tables_dir), as_of)


def approx_distinct_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct nodes per cluster and day."""
    prepare(spark)
    return AN.approx_distinct_nodes(read_metrics(spark, tables_dir))


def approx_cpu_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate CPU median, p95 and p99 per cluster."""
    prepare(spark)
    return AN.approx_cpu_percentiles(read_metrics(spark, tables_dir))


def alert_recurrence(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Threshold alerts recurring on the same weekday."""
    prepare(spark)
    return AN.alert_recurrence(read_metrics(spark, tables_dir), settings=settings)


def proactive_alert_episodes(spark: SparkSession, tables_dir: str, table: str = "node_metrics") -> DataFrame:
    """Episodes of eight proactive node alerts, with fire and resolve times."""
    prepare(spark)
    return AL.proactive_alert_episodes(read_table(spark, tables_dir, table))


def failure_precursor_model(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Failure risk of each reporting driver, from a model of what precedes running out of memory or hanging."""
    as_of = prepare(spark, as_of)
    return FM.failure_precursor_model(read_table(spark, tables_dir, "driver_metrics"), read_table(spark, tables_dir, "driver_terminations"), as_of)
