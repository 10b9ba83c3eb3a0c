"""Jobs over the platform's per-minute node timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.instants import ts_minus
from fleetscope.functions.rounding import exact_round

TIMELINE_COLUMNS = ["cluster_id", "start_time", "instance_id", "driver", "node_type", "cpu_user_percent",
                    "cpu_system_percent", "cpu_wait_percent", "mem_used_percent", "network_sent_bytes",
                    "network_received_bytes"]


def timeline_window(timeline: DataFrame, as_of, minutes: int = 60) -> DataFrame:
    """Every timeline row with ``start_time >= as_of - minutes`` (no upper bound)."""
    if not 5 <= minutes <= 360:
        raise ValueError("minutes must be between 5 and 360")
    return timeline.where(F.col("start_time") >= ts_minus(as_of, minutes * 60)).select(*TIMELINE_COLUMNS)


def timeline_series(window_rows: DataFrame) -> DataFrame:
    """Per cluster and timestamp: mean CPU parts and memory (null as 0), summed network bytes."""
    def mean0(c: str):
        return F.avg(F.coalesce(F.col(c), F.lit(0.0)))

    agg = window_rows.groupBy("cluster_id", "start_time").agg(
        mean0("cpu_user_percent").alias("u"),
        mean0("cpu_system_percent").alias("s"),
        mean0("cpu_wait_percent").alias("w"),
        mean0("mem_used_percent").alias("m"),
        F.sum(F.coalesce(F.col("network_sent_bytes"), F.lit(0))).cast("long").alias("net_sent"),
        F.sum(F.coalesce(F.col("network_received_bytes"), F.lit(0))).cast("long").alias("net_received"),
    )
    return agg.select(
        "cluster_id", "start_time",
        exact_round("u", 2).alias("cpu_user"),
        exact_round("s", 2).alias("cpu_system"),
        exact_round("w", 2).alias("cpu_wait"),
        exact_round("u + s", 2).alias("cpu_total"),
        exact_round("m", 2).alias("mem_used"),
        "net_sent", "net_received",
    ).orderBy("cluster_id", "start_time")


def current_nodes(window_rows: DataFrame) -> DataFrame:
    """All rows at each cluster's latest timestamp, with defaults; driver first, then instance id.

    The latest timestamp per cluster is a partial aggregate joined back on
    (cluster, timestamp), so a busy cluster's rows are spread over many keys
    instead of one window partition.
    """
    latest = window_rows.groupBy("cluster_id").agg(F.max("start_time").alias("start_time"))
    rows = window_rows.join(latest, ["cluster_id", "start_time"], "inner")

    def zero2(c: str):
        return exact_round(f"coalesce({c}, 0D)", 2)

    return rows.select(
        "cluster_id", "start_time",
        F.coalesce("instance_id", F.lit("unknown")).alias("instance_id"),
        F.coalesce("driver", F.lit(False)).alias("driver"),
        F.coalesce("node_type", F.lit("unknown")).alias("node_type"),
        zero2("cpu_user_percent").alias("cpu_user"),
        zero2("cpu_system_percent").alias("cpu_system"),
        zero2("cpu_wait_percent").alias("cpu_wait"),
        zero2("mem_used_percent").alias("mem_used"),
    ).orderBy("cluster_id", F.col("driver").desc(), "instance_id")
