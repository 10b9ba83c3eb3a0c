"""Named streaming and upkeep jobs over the node metrics table.

Each streaming job runs until the available input is drained and returns what
its sink holds. By default the drain uses an ``availableNow`` trigger; with
``continuous=True`` the query runs on its processing-time trigger (30 s for
the archive, rollup and ingest, 15 s for health) and is drained and stopped
once everything available has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions.instants import fixed_as_of
from fleetscope.plans._common import prepare
from fleetscope.session import work_dir
from fleetscope.settings import DEFAULT, Settings
from fleetscope.sources import store, upkeep
from fleetscope.sources.tables import read_metrics
from fleetscope.streaming import archive, health, hot_window, rollup
from fleetscope.streaming.common import drain, table_stream


def node_metrics_stream_archive(spark: SparkSession, tables_dir: str, path: str | None = None,
                                trigger_seconds: int = 30, continuous: bool = False) -> DataFrame:
    """Archive the node metrics stream to date-partitioned Parquet; return the archive's rows."""
    prepare(spark)
    out = path or work_dir(spark, "archive")
    q = archive.start_archive(table_stream(spark, tables_dir, "node_metrics"), out, f"{out}_checkpoint",
                              trigger_seconds, available_now=not continuous)
    drain(q)
    return spark.read.parquet(out).select(*schemas.NODE_METRIC_NAMES, "metric_date")


def stream_hot_window(spark: SparkSession, tables_dir: str, root: str | None = None, minutes: int = 15,
                      trigger_seconds: int = 30, continuous: bool = False) -> DataFrame:
    """Keep the last fifteen minutes of telemetry (by event time); return the window's rows."""
    prepare(spark)
    out = root or work_dir(spark, "hot-window")
    q = hot_window.start_hot_window(table_stream(spark, tables_dir, "node_metrics"), out, f"{out}_checkpoint",
                                    minutes, trigger_seconds, available_now=not continuous)
    drain(q)
    return hot_window.read_window(spark, out)


def stream_minute_rollup(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None,
                         trigger_seconds: int = 30, continuous: bool = False) -> DataFrame:
    """Maintain one-minute rollups of the telemetry stream; return every minute's rollup."""
    prepare(spark)
    as_of = fixed_as_of(spark, as_of)
    out = root or work_dir(spark, "minute-rollup")

    def run() -> None:
        drain(rollup.start_minute_rollup(table_stream(spark, tables_dir, "node_metrics"), out, f"{out}_checkpoint", as_of,
                                         trigger_seconds, available_now=not continuous))

    run()
    rollup.tick(spark, out, read_metrics(spark, tables_dir).agg(F.max("ts")).first()[0])
    run()  # nothing more will arrive, so the minutes that are still open close
    return rollup.read_rollup(spark, out)


def stream_health(spark: SparkSession, tables_dir: str, as_of=None, root: str | None = None,
                  settings: Settings = DEFAULT, trigger_seconds: int = 15, continuous: bool = False) -> DataFrame:
    """Keep live status and alerts current while telemetry streams in; return the final status."""
    prepare(spark)
    as_of = fixed_as_of(spark, as_of)
    out = root or work_dir(spark, "health")
    q = health.start_health(table_stream(spark, tables_dir, "node_metrics"), out, f"{out}_checkpoint", as_of,
                            settings, trigger_seconds, available_now=not continuous)
    drain(q)
    return health.read_status(spark, out, as_of, settings).select(
        "cluster_id", "node_count", "last_seen", "avg_cpu", "max_cpu", "avg_mem", "max_mem", "is_stale")


def _imported_store(spark: SparkSession, tables_dir: str, purpose: str) -> str:
    root = work_dir(spark, purpose)
    upkeep.import_rows(read_metrics(spark, tables_dir), root)
    return root


def retention_purge(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Load the telemetry into a store, drop rows past retention, and report removed and kept rows."""
    as_of = prepare(spark, as_of)
    root = _imported_store(spark, tables_dir, "retention")
    return upkeep.apply_retention(spark, root, as_of, days)


def compact_node_metrics(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Compact a node metrics store into fewer, sorted files; return the compacted rows."""
    prepare(spark)
    target = root or _imported_store(spark, tables_dir, "compaction")
    upkeep.compact(spark, target)
    return store.read_store(spark, target).select(*schemas.NODE_METRIC_NAMES)
