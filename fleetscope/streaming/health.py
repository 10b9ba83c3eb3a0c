"""Live cluster status and threshold alerts kept current while telemetry streams in.

Each micro-batch appends its rows to the telemetry store and reduces them to one row per node and
minute: the newest sample and the peaks. Such rows can be merged, so status and alerts come from
the few of the last half hour, not from the raw samples. They are written to per-epoch
folders, overwritten if the batch is replayed. Staleness depends on the reading time, so it is
derived when the status is read, not stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope import schemas
from fleetscope.functions.instants import epoch_micros, to_utc
from fleetscope.operators import telemetry as T
from fleetscope.settings import DEFAULT, Settings
from fleetscope.sources import store
from fleetscope.streaming.common import EpochFolders, MinuteFolders, epochs, stream_id, trigger_spec


PEAKS = ("cpu_user_percent", "cpu_system_percent", "mem_used_percent")
NODE_MINUTES = schemas.NODE_METRICS + "".join(f", peak_{c} DOUBLE" for c in PEAKS)


def node_minutes(rows: DataFrame) -> DataFrame:
    """Each node's newest row and peaks per minute; a whole minute itself counts to the one before it."""
    minute = F.expr("(unix_micros(ts) + 59999999) DIV 60000000").alias("minute")
    newest = T.newest_rows(rows, ["cluster_id", "instance_id", minute], *(F.max(c).alias(f"peak_{c}") for c in PEAKS))
    return newest.select(*schemas.NODE_METRIC_NAMES, *(f"peak_{c}" for c in PEAKS), "minute")


def start_health(rows: DataFrame, root: str, checkpoint: str, as_of=None, settings: Settings = DEFAULT,
                 trigger_seconds: int = 15, available_now: bool = False) -> StreamingQuery:
    """Without ``as_of``, each micro-batch is judged at the time it runs.

    The peaks of the minute in which the half hour began count as a whole.
    """
    base, stream = root.rstrip("/"), stream_id(checkpoint)
    results = [EpochFolders(f"{base}/status"), EpochFolders(f"{base}/alerts")]
    recent = MinuteFolders(f"{base}/recent", NODE_MINUTES)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        spark, now = batch.sparkSession, to_utc(as_of)
        rows_ = batch.withColumn("payload_id", F.lit(None).cast("string")).withColumn("metric_date", F.to_date("ts"))
        store.append_batch(rows_.hint("rebalance", "metric_date"), f"{base}/telemetry", f"{stream}-{epoch:012d}")
        since = epoch_micros(now) // 60_000_000 - settings.live_window_minutes
        recent.write(node_minutes(T.time_window(batch, now, settings.live_window_minutes * 60)), epoch)
        kept = recent.read(spark, since)
        peaks = kept.select("cluster_id", "instance_id", "ts", *(F.col(f"peak_{c}").alias(c) for c in PEAKS))
        status = T.live_status(peaks, now, settings).drop("is_stale")
        alerts = T.threshold_alerts(T.latest_per_node(kept, now, settings=settings), settings=settings)
        for folders, rows in zip(results, (status, alerts)):
            folders.write(rows, epoch)
            folders.remove_before(spark, epoch - 1)
        recent.evict(spark, since - settings.live_window_minutes)

    return (
        rows.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_spec(trigger_seconds, available_now))
        .start()
    )


def read_status(spark: SparkSession, root: str, as_of, settings: Settings = DEFAULT) -> DataFrame:
    """The newest status with staleness judged against ``as_of`` now."""
    folder = f"{root.rstrip('/')}/status"
    found = epochs(spark, folder)
    if not found:
        raise ValueError("no status has been written yet")
    status = spark.read.parquet(f"{folder}/epoch={found[-1]}")
    age = F.lit(epoch_micros(as_of)) - F.unix_micros("last_seen")
    return status.withColumn("is_stale", age > F.lit(settings.stale_after_seconds * 1_000_000))


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{root.rstrip('/')}/alerts"
    found = epochs(spark, folder)
    if not found:
        raise ValueError("no alerts have been written yet")
    return spark.read.parquet(f"{folder}/epoch={found[-1]}")
