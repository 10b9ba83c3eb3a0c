"""Daily utilisation jobs: history with defaults, efficiency scores, moving averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.instants import days_before
from fleetscope.operators.billing import dbu_sum
from fleetscope.settings import DEFAULT, Settings

UTILIZATION_COLUMNS = [
    "cluster_id", "cluster_name", "metric_date", "cluster_type", "worker_count", "potential_dbu_per_hour",
    "actual_dbu", "uptime_hours", "efficiency_score", "job_run_count", "unique_users", "is_oversized",
    "is_underutilized",
]


def utilization_history(util: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows of the last ``days`` days; missing measures become 0 and flags false.

    Counts of job runs and users stay null: absent is not zero there.
    Flags are read as booleans, never from text.
    """
    if not 1 <= days <= 90:
        raise ValueError("days must be between 1 and 90")
    start = days_before(as_of, days)
    zero = {"worker_count": F.lit(0), "potential_dbu_per_hour": F.lit(0.0), "actual_dbu": F.lit(0.0),
            "uptime_hours": F.lit(0.0), "efficiency_score": F.lit(0.0),
            "is_oversized": F.lit(False), "is_underutilized": F.lit(False)}
    return util.where(F.col("metric_date") >= F.lit(start)).select(
        *[F.coalesce(F.col(c), zero[c]).alias(c) if c in zero else F.col(c) for c in UTILIZATION_COLUMNS]
    )


def efficiency_score() -> F.Column:
    """min(100, DBU / ((workers + 1) * hours) * 100); 0 when the denominator is not positive."""
    dbu = F.coalesce(F.col("actual_dbu"), F.lit(0.0))
    workers = F.coalesce(F.col("worker_count"), F.lit(0)).cast("double")
    hours = F.coalesce(F.col("uptime_hours"), F.lit(0.0))
    denom = (workers + 1.0) * hours
    return F.when(denom > 0, F.least(F.lit(100.0), dbu / denom * 100.0)).otherwise(F.lit(0.0))


def efficiency_scores(util: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Score every daily row (the driver node counts) and flag oversized and underutilised days."""
    scored = util.select("cluster_id", "metric_date", efficiency_score().alias("score"))
    return scored.select(
        "cluster_id",
        "metric_date",
        "score",
        (F.col("score") < settings.efficiency_oversized).alias("is_oversized"),
        (F.col("score") < settings.efficiency_underutilized).alias("is_underutilized"),
    )


def utilization_moving_average(util: DataFrame, window_days: int = 7) -> DataFrame:
    """Mean of the daily efficiency score over the trailing ``window_days`` calendar days."""
    # a cluster has one row per day, so partitioning by cluster bounds every group; the
    # de-duplication, the daily mean and the trailing window then share one shuffle
    daily = util.repartition("cluster_id").dropDuplicates().groupBy("cluster_id", "metric_date").agg(
        F.avg("efficiency_score").alias("daily_score"))
    day_no = F.unix_date(F.col("metric_date"))
    w = Window.partitionBy("cluster_id").orderBy(day_no).rangeBetween(-(window_days - 1), 0)
    return daily.select(
        "cluster_id",
        "metric_date",
        "daily_score",
        F.avg("daily_score").over(w).alias("score_7d"),
        F.count("daily_score").over(w).cast("int").alias("days_used"),
    )


COLLECTED_SCHEMA = ("cluster_id STRING, metric_date DATE, uptime_hours DOUBLE, potential_dbu DOUBLE, actual_dbu DOUBLE, efficiency_score DOUBLE, "
                    "is_oversized BOOLEAN, is_underutilized BOOLEAN")
COLLECTED_COLUMNS = [column.split()[0] for column in COLLECTED_SCHEMA.split(", ")]


def collected_utilization(metrics: DataFrame, usage: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per cluster and UTC day of telemetry, the DBU billed against one DBU per reporting node and hour.

    Nodes are counted per minute first, so that a busy cluster spreads over its minutes
    and repeated readings change nothing.
    """
    minutes = metrics.groupBy("cluster_id", F.date_trunc("minute", "ts").alias("minute")).agg(F.count_distinct("instance_id").alias("nodes"))
    days = minutes.groupBy("cluster_id", F.to_date("minute").alias("metric_date")).agg(
        (F.count("*") / 60).alias("uptime_hours"), (F.sum("nodes") / 60).alias("potential_dbu"))
    billed = usage.groupBy(F.col("usage_metadata.cluster_id").alias("billed_id"), "usage_date").agg(dbu_sum().cast("double").alias("billed"))
    score = F.least(F.col("actual_dbu") / F.col("potential_dbu") * 100, F.lit(100.0))
    return (days.join(billed, (F.col("cluster_id") == F.col("billed_id")) & (F.col("metric_date") == F.col("usage_date")), "left")
            .select("cluster_id", "metric_date", "uptime_hours", "potential_dbu", F.coalesce("billed", F.lit(0.0)).alias("actual_dbu"))
            .withColumn("efficiency_score", score)
            .withColumns({"is_oversized": F.col("efficiency_score") < settings.efficiency_oversized,
                          "is_underutilized": F.col("efficiency_score") < settings.efficiency_underutilized}))
