"""Proactive alert episodes: eight node-level rules evaluated over each node's readings.

An episode is a run of consecutive firing readings of one rule on one node:
``fired_at`` is its first reading, ``resolved_at`` the first later reading on
which the rule no longer fires (null while it still fires), ``peak_value`` the
largest measured value during the episode.

Plan: one scan; repeated deliveries are dropped and the cluster's mean of each minute
is taken on one partitioning by cluster and minute, which spreads a busy cluster over its
minutes. All other windows (lags, runs, episode numbering) share a partitioning by
node and one sort, so none holds more than one node's readings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.columns import NODE_CPU_SQL


@dataclass(frozen=True)
class AlertRule:
    alert_type: str
    severity: str
    value: str       # SQL of the measured value reported with the alert
    condition: str   # SQL over the reading and its window helpers
    sustained_minutes: int = 0


# The columns that the rules and episodes read.
READING = ["is_driver", "ts", "cpu_user_percent", "cpu_system_percent", "mem_used_percent", "disk_used_percent", "disk_io_time_ms",
           "inodes_used_percent", "network_errors", "network_drops", "paging_out"]

RULES = [
    AlertRule("oom_approaching", "critical", "mem_used_percent",
              "mem_used_percent > 85 AND mem_used_percent > _mem_prev1 AND _mem_prev1 > _mem_prev2"),
    AlertRule("disk_full", "critical", "disk_used_percent",
              "disk_used_percent > 90 OR try_divide(disk_used_percent - _disk_prev1, _minutes_since_prev) > 5"),
    AlertRule("cpu_saturated", "warning", "_cpu", "_cpu > 90", sustained_minutes=5),
    AlertRule("swap_storm", "critical", "CAST(paging_out AS DOUBLE)", "paging_out > 1000"),
    AlertRule("network_degraded", "warning", "CAST(coalesce(network_errors, 0) + coalesce(network_drops, 0) AS DOUBLE)",
              "network_errors > 0 OR network_drops > 100"),
    AlertRule("straggler", "warning", "_cpu", "NOT is_driver AND _cpu < 10 AND _cluster_minute_cpu > 60"),
    AlertRule("disk_io_bottleneck", "warning", "disk_io_time_ms", "disk_io_time_ms > 500", sustained_minutes=5),
    AlertRule("inode_exhaustion", "critical", "inodes_used_percent", "inodes_used_percent > 95"),
]


def proactive_alert_episodes(metrics: DataFrame, rules: list[AlertRule] | None = None) -> DataFrame:
    """One row per alert episode: node, rule, severity, fire and resolve times, peak value, readings."""
    rules = rules or RULES
    node = ["cluster_id", "instance_id"]
    rows = (
        metrics.select(*node, *READING)
        .withColumn("_minute", F.date_trunc("minute", "ts"))
        .repartition("cluster_id", "_minute")
        .dropDuplicates()
        .withColumn("_cpu", F.expr(f"CASE WHEN coalesce(cpu_user_percent, cpu_system_percent) IS NOT NULL THEN {NODE_CPU_SQL} END"))
        .withColumn("_cluster_minute_cpu", F.avg("_cpu").over(Window.partitionBy("cluster_id", "_minute")))
    )
    order = [F.col("ts")] + [F.col(c).asc_nulls_first() for c in READING if c != "ts"]
    w = Window.partitionBy(*node).orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "*",
        F.lag("mem_used_percent", 1).over(w).alias("_mem_prev1"),
        F.lag("mem_used_percent", 2).over(w).alias("_mem_prev2"),
        F.lag("disk_used_percent", 1).over(w).alias("_disk_prev1"),
        ((F.unix_micros("ts") - F.unix_micros(F.lag("ts", 1).over(w))) / F.lit(60_000_000.0)).alias(
            "_minutes_since_prev"),
        F.lead("ts", 1).over(w).alias("_next_ts"),
    )
    # raw conditions, then runs of consecutive breaches for the sustained rules
    rows = rows.select("*", *[F.expr(f"coalesce({r.condition}, false)").alias(f"_b{i}") for i, r in enumerate(rules)])
    run_starts = []
    for i, r in enumerate(rules):
        if r.sustained_minutes:
            start = F.col(f"_b{i}") & ~F.coalesce(F.lag(f"_b{i}", 1).over(w), F.lit(False))
            run_starts.append(F.max(F.when(start, F.col("ts"))).over(running).alias(f"_run{i}"))
    rows = rows.select("*", *run_starts)
    fires = []
    for i, r in enumerate(rules):
        if r.sustained_minutes:
            held = F.unix_micros("ts") - F.unix_micros(f"_run{i}") >= F.lit(r.sustained_minutes * 60_000_000)
            fires.append((F.col(f"_b{i}") & held).alias(f"_f{i}"))
        else:
            fires.append(F.col(f"_b{i}").alias(f"_f{i}"))
    rows = rows.select("*", *fires)
    episode_ids = [
        F.sum((F.col(f"_f{i}") & ~F.coalesce(F.lag(f"_f{i}", 1).over(w), F.lit(False))).cast("int"))
        .over(running).alias(f"_e{i}")
        for i in range(len(rules))
    ]
    rows = rows.select("*", *episode_ids)
    firing = F.array_compact(F.array(*[
        F.when(F.col(f"_f{i}"), F.struct(
            F.lit(r.alert_type).alias("alert_type"), F.lit(r.severity).alias("severity"),
            F.col(f"_e{i}").alias("episode"), F.expr(r.value).cast("double").alias("value")))
        for i, r in enumerate(rules)]))
    flat = rows.select(*node, "is_driver", "ts", "_next_ts", F.inline(firing))
    return flat.groupBy(*node, "alert_type", "severity", "episode").agg(
        F.min("ts").alias("fired_at"),
        F.max_by("_next_ts", "ts").alias("resolved_at"),
        F.max("value").alias("peak_value"),
        F.count(F.lit(1)).alias("readings"),
        F.bool_or("is_driver").alias("is_driver"),
    ).select(*node, "alert_type", "severity", "fired_at", "resolved_at", "peak_value", "readings", "is_driver")
