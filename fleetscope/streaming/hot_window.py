"""A sliding window of the most recent telemetry rows, evicted by event time.

The window is a table partitioned by minute. A micro-batch adds its rows that are still inside the
window and touches nothing else. Eviction follows event time, not arrival: a late row inside
the window is kept, and an old row is left out however recently it arrived. Minutes stay for
one more window after they leave it, for readers that are under way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope import schemas
from fleetscope.streaming.common import MinuteFolders, trigger_spec

def _minute():
    return F.expr("unix_micros(ts) DIV 60000000")


def read_window(spark: SparkSession, root: str, minutes: int = 15) -> DataFrame:
    """The rows less than ``minutes`` older than the newest one."""
    folders = MinuteFolders(root, schemas.NODE_METRICS)
    last = folders.newest(spark) or 0
    rows = folders.read(spark, last - minutes)
    newest = rows.where(F.col("minute") == last).agg(F.max("ts")).scalar()
    return rows.where(F.col("ts") > newest - F.expr(f"INTERVAL {minutes} MINUTES")).select(*schemas.NODE_METRIC_NAMES)


def start_hot_window(rows: DataFrame, root: str, checkpoint: str, minutes: int = 15, trigger_seconds: int = 30,
                     available_now: bool = False) -> StreamingQuery:
    folders = MinuteFolders(root, schemas.NODE_METRICS)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        seen = [m for m in (batch.agg(F.max(_minute())).first()[0], folders.newest(spark)) if m is not None]
        if seen:
            batch = batch.select(*schemas.NODE_METRIC_NAMES).withColumn("minute", _minute())
            folders.write(batch.where(F.col("minute") >= max(seen) - minutes), epoch)
            folders.evict(spark, max(seen) - 2 * minutes)

    return (
        rows.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_spec(trigger_seconds, available_now))
        .start()
    )
