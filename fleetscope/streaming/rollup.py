"""Per-cluster one-minute telemetry rollups as a stateful stream, late rows included.

Spark keeps the open minutes as state. Rows may be up to two hours late: once the newest row seen
is two hours past a minute, the minute is final, leaves the state and is appended to the table of
minutes, once. So that the last minutes of a quiet fleet are closed too, the stream also
reads a clock: a folder of instants up to which all telemetry has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.functions.instants import ts_lit, ts_minus
from fleetscope.operators.telemetry import COUNTERS, GAUGES, rollup_aggregates
from fleetscope.sources.files import path_exists
from fleetscope.streaming.common import trigger_spec

ROLLUP_SCHEMA = ("cluster_id STRING, minute TIMESTAMP, " + ", ".join(f"avg_{g} DOUBLE" for g in GAUGES) + ", "
                 + ", ".join(f"sum_{c} BIGINT" for c in COUNTERS) + ", samples BIGINT")
LATE_HOURS = 2


def _clock(root: str) -> str:
    return f"{root.rstrip('/')}/clock"


def _minutes(root: str) -> str:
    return f"{root.rstrip('/')}/minutes"


def tick(spark: SparkSession, root: str, arrived_until=None) -> None:
    """Tell the stream that all rows up to ``arrived_until`` have arrived, which closes the minutes before it."""
    instant = F.lit(None).cast("timestamp") if arrived_until is None else ts_lit(arrived_until) + F.expr(f"INTERVAL {LATE_HOURS * 60 + 1} MINUTES")
    spark.range(1).select(instant.alias("ts")).where("ts IS NOT NULL").write.mode("append").parquet(_clock(root))


def start_minute_rollup(rows: DataFrame, root: str, checkpoint: str, as_of=None, trigger_seconds: int = 30,
                        available_now: bool = False, retention_days: int = 7) -> StreamingQuery:
    """Rows more than ``retention_days`` before ``as_of`` (without it: before each batch's own time) are ignored."""
    spark = rows.sparkSession
    if not path_exists(spark, _clock(root)):
        tick(spark, root)  # a stream needs its folder
    oldest = F.current_timestamp() - F.expr(f"INTERVAL {retention_days} DAYS") if as_of is None else ts_minus(as_of, retention_days * 86400)
    clock = spark.readStream.schema("ts TIMESTAMP").parquet(_clock(root))
    minutes = (rows.where(F.col("ts") >= oldest).unionByName(clock, allowMissingColumns=True).withWatermark("ts", f"{LATE_HOURS} hours")
               .groupBy("cluster_id", F.window("ts", "1 minute")).agg(*rollup_aggregates()))
    return (
        minutes.withColumn("minute", F.col("window.start")).drop("window").writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_spec(trigger_seconds, available_now))
        .start(_minutes(root))
    )


def read_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The final minutes, each of them once (the clock's own minutes have no cluster)."""
    if not path_exists(spark, _minutes(root)):
        return spark.createDataFrame([], ROLLUP_SCHEMA)
    return spark.read.schema(ROLLUP_SCHEMA).parquet(_minutes(root)).where("cluster_id IS NOT NULL")
