"""Live telemetry jobs over the wide per-node table: windows, latest rows, status, alerts.

Time windows are plain comparisons with timestamp literals, so they reach the
Parquet scan as pushed filters; on the date-partitioned store a matching
``metric_date`` bound is added as well, which prunes whole partitions.

Per-node "latest row" selections are aggregates (``min_by`` over a total
ordering key), not windows, so a cluster that sends a third of all rows is
reduced map-side instead of being sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions import columns as C
from fleetscope.functions.instants import epoch_micros, to_utc, ts_lit, ts_minus
from fleetscope.functions.rounding import exact_round_sql
from fleetscope.settings import DEFAULT, Settings

METRIC_COLUMNS = schemas.NODE_METRIC_NAMES
REST_COLUMNS = [c for c in METRIC_COLUMNS if c not in ("cluster_id", "instance_id", "ts")]


def time_window(df: DataFrame, as_of, seconds: float, lower_strict: bool = True, upper: bool = True,
                ts: str = "ts") -> DataFrame:
    """Rows with ``as_of - seconds < ts <= as_of`` (or ``>=`` when not strict).

    When the frame carries the ``metric_date`` partition column the date range
    is added too, so the scan skips partitions outside the window.
    """
    lo = ts_minus(as_of, seconds)
    cond = (F.col(ts) > lo) if lower_strict else (F.col(ts) >= lo)
    if upper:
        cond = cond & (F.col(ts) <= ts_lit(as_of))
    if "metric_date" in df.columns:
        lo_date = (to_utc(as_of) - dt.timedelta(seconds=seconds)).date()
        cond = cond & (F.col("metric_date") >= F.lit(lo_date))
        if upper:
            cond = cond & (F.col("metric_date") <= F.lit(to_utc(as_of).date()))
    return df.where(cond)


def recent_metrics(metrics: DataFrame, as_of, minutes: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Raw rows of the last ``minutes`` minutes (inclusive both ends), whole fleet."""
    minutes = settings.recent_minutes if minutes is None else minutes
    if not 0 < minutes <= settings.hot_window_minutes:
        raise ValueError(f"minutes must be between 1 and {settings.hot_window_minutes}")
    return time_window(metrics, as_of, minutes * 60, lower_strict=False).select(*METRIC_COLUMNS)


def reporting_clusters(metrics: DataFrame, as_of, minutes: int | None = None,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Distinct clusters with a sample in the last ``minutes`` minutes."""
    minutes = settings.hot_window_minutes if minutes is None else minutes
    return time_window(metrics, as_of, minutes * 60, lower_strict=False).select("cluster_id").distinct()


def _order_rest(descending_ts: bool) -> list[Column]:
    ts = F.col("ts").desc() if descending_ts else F.col("ts").asc()
    return [ts, F.col("instance_id").asc()] + [F.col(c).asc_nulls_first() for c in REST_COLUMNS]


def _top_rows(rows: DataFrame, n: int, descending_ts: bool) -> DataFrame:
    """First ``n`` rows per cluster under a total order, numbered ``rn``.

    Up to 1,000 rows, ``row_number() <= n`` is planned with a limit per partition
    ahead of the shuffle, so at most ``n`` rows per cluster leave each map task.
    """
    w = Window.partitionBy("cluster_id").orderBy(*_order_rest(descending_ts))
    return rows.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n).select(
        *METRIC_COLUMNS, F.col("rn").cast("int").alias("rn"))


def latest_metrics(metrics: DataFrame, as_of, settings: Settings = DEFAULT) -> DataFrame:
    """Per cluster, the newest 200 rows of the last five minutes (not one per node)."""
    rows = time_window(metrics, as_of, settings.recent_minutes * 60)
    return _top_rows(rows, settings.latest_rows_per_cluster, descending_ts=True)


def metrics_history(metrics: DataFrame, as_of, minutes: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Per cluster, the oldest 5,000 rows inside the last ``minutes`` minutes."""
    minutes = settings.history_minutes if minutes is None else minutes
    if not 1 <= minutes <= 1440:
        raise ValueError("minutes must be between 1 and 1440")
    rows = time_window(metrics, as_of, minutes * 60)
    limit = settings.history_rows_per_cluster
    # the minute in which a cluster's count reaches the limit bounds what has to be sorted
    minute = F.date_trunc("minute", "ts")
    before = Window.partitionBy("cluster_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    full = (rows.groupBy("cluster_id", minute.alias("minute")).agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(before))
            .where(F.col("before") >= limit).groupBy(F.col("cluster_id").alias("full_id")).agg(F.min("minute").alias("full_at")))
    rows = rows.join(full, F.col("cluster_id") == F.col("full_id"), "left").where(F.col("full_at").isNull() | (minute < F.col("full_at")))
    return _top_rows(rows, limit, descending_ts=False)


def newest_rows(rows: DataFrame, keys: list, *others: Column) -> DataFrame:
    """The newest row of each group by ``keys`` (cluster and instance among them), with further aggregates.

    Ties on ``ts`` go to the row first in ascending order of the other columns
    (nulls first): ``min_by`` over the key (-ts, other columns) is a total order.
    """
    key = F.struct(F.lit(0) - F.unix_micros("ts"), *[F.col(c) for c in REST_COLUMNS])
    carried = [c for c in METRIC_COLUMNS if c not in ("cluster_id", "instance_id")]
    picked = rows.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in carried]), key).alias("r"), *others)
    return picked.select("*", *[F.col("r").getField(c).alias(c) for c in carried]).drop("r")


def latest_per_node(metrics: DataFrame, as_of, minutes: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """The newest row of each (cluster, instance) in the last ``minutes`` minutes."""
    minutes = settings.recent_minutes if minutes is None else minutes
    rows = time_window(metrics, as_of, minutes * 60)
    return newest_rows(rows, ["cluster_id", "instance_id"]).select(*METRIC_COLUMNS)


def threshold_alerts(latest: DataFrame, cpu: float | None = None, mem: float | None = None,
                     disk: float | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Up to three alerts per node's latest row; strict comparisons before rounding."""
    cpu = settings.cpu_alert if cpu is None else cpu
    mem = settings.mem_alert if mem is None else mem
    disk = settings.disk_alert if disk is None else disk

    def alert(kind: str, value: str, limit: float) -> str:
        return (f"CASE WHEN {value} > {float(limit)!r}D THEN named_struct('alert_type', '{kind}', "
                f"'value', {exact_round_sql(value, 1)}, 'threshold', {float(limit)!r}D) END")

    alerts = F.expr("array_compact(array(" + ", ".join([
        alert("high_cpu", C.NODE_CPU_SQL, cpu),
        alert("high_memory", "mem_used_percent", mem),
        alert("high_disk", "disk_used_percent", disk),
    ]) + "))")
    return latest.select("cluster_id", "instance_id", "ts", "is_driver", F.inline(alerts))


def _nonzero_round(c: str, places: int) -> Column:
    return F.expr(f"CASE WHEN {c} IS NULL OR {c} = 0D THEN CAST(NULL AS DOUBLE) ELSE {exact_round_sql(c, places)} END")


def live_status(metrics: DataFrame, as_of, settings: Settings = DEFAULT) -> DataFrame:
    """Per cluster: active nodes, last sample, CPU and memory from per-node peaks, staleness.

    A node is active when its newest sample is strictly within two minutes of its
    cluster's newest. Per-node peaks are one partial aggregate; the cluster's
    newest sample is a window over the per-node rows (one row per node).
    """
    rows = time_window(metrics, as_of, settings.live_window_minutes * 60)
    per_node = rows.groupBy("cluster_id", "instance_id").agg(
        F.max("ts").alias("latest_ts"),
        F.max("cpu_user_percent").alias("cpu_user"),
        F.max("cpu_system_percent").alias("cpu_sys"),
        F.max("mem_used_percent").alias("mem_used"),
    )
    lag = settings.active_node_lag_minutes * 60
    cluster_max = F.max("latest_ts").over(Window.partitionBy("cluster_id"))
    active = per_node.withColumn("max_ts", cluster_max).where(
        F.col("latest_ts") > F.col("max_ts") - F.expr(f"INTERVAL {lag} SECONDS"))
    cpu = F.coalesce("cpu_user", F.lit(0.0)) + F.coalesce("cpu_sys", F.lit(0.0))
    agg = active.groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("int").alias("node_count"),
        F.max("latest_ts").alias("last_seen"),
        F.avg(cpu).alias("avg_cpu"),
        F.max(cpu).alias("max_cpu"),
        F.avg("mem_used").alias("avg_mem"),
        F.max("mem_used").alias("max_mem"),
    )
    age_us = F.lit(epoch_micros(as_of)) - F.unix_micros("last_seen")
    return agg.select(
        "cluster_id", "node_count", "last_seen",
        _nonzero_round("avg_cpu", 1).alias("avg_cpu"),
        _nonzero_round("max_cpu", 1).alias("max_cpu"),
        _nonzero_round("avg_mem", 1).alias("avg_mem"),
        _nonzero_round("max_mem", 1).alias("max_mem"),
        (age_us > F.lit(settings.stale_after_seconds * 1_000_000)).alias("is_stale"),
    )


def cluster_snapshot(metrics: DataFrame, as_of, settings: Settings = DEFAULT) -> DataFrame:
    """Per cluster, from each node's latest row within two minutes (inclusive) of the cluster's newest."""
    rows = time_window(metrics, as_of, settings.live_window_minutes * 60)
    cpu = C.node_cpu()
    mem0 = F.coalesce(F.col("mem_used_percent"), F.lit(0.0))
    per_node = rows.groupBy("cluster_id", "instance_id").agg(
        F.max_by(F.struct("ts", cpu.alias("cpu"), mem0.alias("mem"),
                          F.coalesce(F.col("load_1m"), F.lit(0.0)).alias("load"), F.col("is_driver")),
                 F.struct("ts", cpu, mem0)).alias("r"))
    per_node = per_node.select("cluster_id", "instance_id", "r.*")
    lag = settings.active_node_lag_minutes * 60
    active = per_node.withColumn("max_ts", F.max("ts").over(Window.partitionBy("cluster_id"))).where(
        F.col("ts") >= F.col("max_ts") - F.expr(f"INTERVAL {lag} SECONDS"))
    return active.groupBy("cluster_id").agg(
        F.count(F.lit(1)).cast("int").alias("node_count"),
        F.count_if(~F.col("is_driver")).cast("int").alias("worker_count"),
        F.bool_or("is_driver").alias("has_driver"),
        F.avg("cpu").alias("avg_cpu"),
        F.max("cpu").alias("max_cpu"),
        F.avg("mem").alias("avg_mem"),
        F.max("mem").alias("max_mem"),
        F.max("load").alias("max_load_1m"),
    )


def live_overview(status: DataFrame, alerts: DataFrame) -> DataFrame:
    """One headline row: clusters, nodes, unweighted mean cluster CPU and alert count."""
    alert_count = alerts.agg(F.count(F.lit(1))).scalar()
    return status.agg(
        F.count(F.lit(1)).alias("clusters"),
        F.coalesce(F.sum("node_count"), F.lit(0)).cast("long").alias("nodes"),
        F.avg(F.coalesce(F.col("avg_cpu"), F.lit(0.0))).alias("avg_cpu"),
    ).select("clusters", "nodes", "avg_cpu", alert_count.alias("alerts"))


GAUGES = ["disk_used_percent", "disk_io_time_ms", "load_1m", "load_5m", "load_15m", "mem_swap_percent",
          "inodes_used_percent"]
COUNTERS = ["disk_ops_read", "disk_ops_write", "network_sent_bytes", "network_received_bytes", "network_errors",
            "network_drops", "paging_in", "paging_out", "process_count"]


def rollup_aggregates() -> list[Column]:
    return (
        [F.avg(c).alias(f"avg_{c}") for c in GAUGES]
        + [F.sum(c).cast("long").alias(f"sum_{c}") for c in COUNTERS]
        + [F.count(F.lit(1)).alias("samples")]
    )


def minute_rollup(metrics: DataFrame, as_of, minutes: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Per cluster and UTC minute of the window: mean gauges and summed counters, nulls skipped."""
    minutes = settings.history_minutes if minutes is None else minutes
    rows = time_window(metrics, as_of, minutes * 60)
    return rows.groupBy("cluster_id", F.date_trunc("minute", "ts").alias("minute")).agg(*rollup_aggregates())


def recent_cpu_bands(metrics: DataFrame, n: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Each node's last ``n`` samples in time order with CPU banded at 20/40/60/80."""
    n = settings.sparkline_samples if n is None else n
    order = [F.col("ts").desc()] + [F.col(c).asc_nulls_first() for c in REST_COLUMNS]
    node = Window.partitionBy("cluster_id", "instance_id")
    top = metrics.withColumn("_rn", F.row_number().over(node.orderBy(*order))).where(F.col("_rn") <= n)
    top = top.withColumn("_kept", F.count(F.lit(1)).over(node))
    cpu = C.node_cpu()
    band = (F.when(cpu > 80, 4).when(cpu > 60, 3).when(cpu > 40, 2).when(cpu > 20, 1).otherwise(0))
    return top.select(
        "cluster_id", "instance_id",
        (F.col("_kept") - F.col("_rn") + 1).cast("int").alias("seq"),
        "ts", cpu.alias("cpu"), band.cast("int").alias("band"))


def label_nodes(latest: DataFrame) -> DataFrame:
    """'Driver', or 'Worker N' numbering a cluster's other nodes by instance id."""
    w = Window.partitionBy("cluster_id", "is_driver").orderBy("instance_id")
    return latest.select(
        "cluster_id", "instance_id",
        F.when(F.col("is_driver"), F.lit("Driver"))
        .otherwise(F.concat(F.lit("Worker "), F.row_number().over(w).cast("string"))).alias("label"))


def monitored_only(clusters: DataFrame, metrics: DataFrame, as_of, settings: Settings = DEFAULT) -> DataFrame:
    """Inventory rows of clusters reporting telemetry in the live window."""
    live = time_window(metrics, as_of, settings.live_window_minutes * 60).select("cluster_id").distinct()
    return clusters.join(live, "cluster_id", "left_semi").select(
        "cluster_id", C.display_name().alias("cluster_name"), "state")


def straggler_nodes(latest: DataFrame, busy: float = 60.0, idle: float = 10.0) -> DataFrame:
    """Workers below ``idle`` CPU in clusters whose mean node CPU is above ``busy``."""
    cpu = C.node_cpu()
    rows = latest.select("cluster_id", "instance_id", "is_driver", cpu.alias("cpu"))
    means = rows.groupBy("cluster_id").agg(F.avg("cpu").alias("cluster_avg_cpu")).where(
        F.col("cluster_avg_cpu") > busy)
    return rows.where(~F.col("is_driver") & (F.col("cpu") < idle)).join(means, "cluster_id").select(
        "cluster_id", "instance_id", "cpu", "cluster_avg_cpu")


def node_metrics_stats(metrics: DataFrame) -> DataFrame:
    """Rows, distinct clusters, oldest and newest sample and span in days."""
    agg = metrics.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("cluster_id").alias("clusters"),
        F.min("ts").alias("oldest"),
        F.max("ts").alias("newest"),
    )
    span = (F.unix_micros("newest") - F.unix_micros("oldest")) / F.lit(86400.0 * 1_000_000)
    whole = F.floor(span)
    return agg.select("total_rows", "clusters", "oldest", "newest",
                      F.when(span - whole >= 0.5, whole + 1).otherwise(whole).cast("long").alias("span_days"))
