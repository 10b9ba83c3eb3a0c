"""Table upkeep for the node metrics store: retention and compaction, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.instants import to_utc, ts_minus
from fleetscope.sources import store

COMPACTED = "compacted"  # the batch that holds a day's compacted rows


def write_node_metrics(rows: DataFrame, root: str, batch_id: str) -> None:
    """Append wide node rows to the node metrics table at ``root``, creating it if absent.

    Rows without a ``payload_id`` or ``metric_date`` get a null id and the UTC
    date of ``ts``. Writing the same ``batch_id`` again replaces that batch.
    """
    import_rows(rows, root, batch_id)


def import_rows(rows: DataFrame, root: str, batch_id: str = "import") -> None:
    """Load an exported node metrics table into a store (idempotent for a given batch id)."""
    out = rows
    if "payload_id" not in out.columns:
        out = out.withColumn("payload_id", F.lit(None).cast("string"))
    if "metric_date" not in out.columns:
        out = out.withColumn("metric_date", F.to_date("ts"))
    cols = [c.split(" ")[0] for c in store.table_schema().split(", ") if not c.startswith(("batch_id", "source_batch"))]
    store.append_batch(out.select(*cols), root, batch_id)


def apply_retention(spark: SparkSession, root: str, as_of, days: int = 7) -> DataFrame:
    """Drop the rows older than ``days`` days from the store; return removed and kept counts.

    Days before the cutoff's day are dropped whole, and only the cutoff's day is rewritten; younger days are
    neither read nor written, their rows are counted from the file footers. Rows without a
    time never expire.
    """
    old, cutoff = store.read_store(spark, root), ts_minus(as_of, days * 86400)
    cutoff_day = (to_utc(as_of) - dt.timedelta(days=days)).date()
    expired = F.coalesce(F.col("ts") < cutoff, F.lit(False))
    gone = {day: None for day in store.days(spark, root) if day < cutoff_day.isoformat()}
    store.replace_days(spark, root, gone | {cutoff_day.isoformat(): lambda rows: rows.where(~expired)})
    day = F.coalesce("metric_date", F.lit(dt.date(9999, 12, 31)))
    split = old.where(day == cutoff_day).groupBy(expired.alias("expired")).agg(F.count("*").alias("n"))
    whole = old.where(day != cutoff_day).groupBy((day < cutoff_day).alias("expired")).agg(F.count("*").alias("n"))
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")
    return split.unionByName(whole).agg(total(F.col("expired")).alias("rows_removed"), total(~F.col("expired")).alias("rows_kept"))


def compact(spark: SparkSession, root: str, target_rows_per_file: int = 5_000_000, loose_files: int = 10) -> list[str]:
    """Rewrite badly packed days into fewer, larger files sorted by cluster and time; return these days.

    A day is left alone once it was compacted, until more than ``loose_files`` files have come since.
    Rows keep every value; only their files and order change. They are range-partitioned on (day,
    cluster, time) into about one task per ``target_rows_per_file`` rows, a count that the file footers
    answer, so a busy day is written by many tasks.
    """
    packed = lambda batches: COMPACTED in batches and sum(n for b, n in batches.items() if b != COMPACTED) <= loose_files
    chosen = sorted(day for day, batches in store.days(spark, root).items() if batches and not packed(batches))
    keys = ["metric_date", "cluster_id", "ts"]

    def arrange(rows: DataFrame) -> DataFrame:
        return rows.repartitionByRange(max(1, -(-rows.count() // target_rows_per_file)), *keys).sortWithinPartitions("metric_date", "version", "batch_id", *keys[1:])

    if chosen:
        store.replace_days(spark, root, dict.fromkeys(chosen, lambda rows: rows.withColumn("batch_id", F.lit(COMPACTED))), arrange)
    return chosen
