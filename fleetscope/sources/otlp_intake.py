"""OTLP payload intake: parse, quarantine, and append to the node metrics table exactly once.

Used by the batch job and, per micro-batch, by the streaming job. A ledger notes which
copy of each payload id every batch took in: of several copies the one received first
counts, whenever it arrives. Readers join the ledger, so a later copy that was stored
before is superseded without being rewritten, and a batch that runs again under the same
id only replaces its own files.

A batch asks the ledger only about its own payloads. Their ids are sent to where the ledger is
read, so what a batch shuffles does not grow with the history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators import otlp as O
from fleetscope.sources import store
from fleetscope.sources.files import path_exists

QUARANTINE_SCHEMA = "payload_id STRING, received_at TIMESTAMP, body_chars INT, batch_id STRING"
MOST_IDS = 1_000_000  # a batch with more payloads than this meets the ledger in a shuffle
LEDGER_SCHEMA = "payload_id STRING, received_at TIMESTAMP, body_hash LONG, batch_id STRING"


def _read(spark, table_root: str, folder: str, schema: str) -> DataFrame:
    path = f"{table_root.rstrip('/')}/{folder}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _write(rows: DataFrame, table_root: str, folder: str, batch_id: str) -> None:
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(f"{table_root.rstrip('/')}/{folder}"))


def counted_copies(ledger: DataFrame) -> DataFrame:
    """The batch (``counted_in``) that holds the first-received copy of each payload id."""
    order = F.struct("received_at", "body_hash", "batch_id")
    return ledger.groupBy(F.col("payload_id").alias("counted_id")).agg(F.min(order).alias("first")).select(
        "counted_id", "first.received_at", "first.body_hash", F.col("first.batch_id").alias("counted_in"))


def _known_copies(payloads: DataFrame, table_root: str, batch_id: str) -> DataFrame:
    """The counted copies of these payloads' ids among all other batches."""
    ledger = _read(payloads.sparkSession, table_root, "_ledger", LEDGER_SCHEMA).where(F.col("batch_id") != batch_id)
    ids = payloads.select("payload_id").distinct()
    return counted_copies(ledger.join(F.broadcast(ids) if ids.count() <= MOST_IDS else ids, "payload_id", "left_semi"))


def ingest(payloads: DataFrame, table_root: str, batch_id: str) -> None:
    """Parse ``payloads`` and append new node rows and new rejects under ``batch_id``."""
    known = _known_copies(payloads, table_root, batch_id)
    copies = O.distinct_payloads(payloads).withColumn("body_hash", F.xxhash64("body"))
    earlier = (F.col("counted_id") == copies["payload_id"]) & (F.struct(known["received_at"], known["body_hash"]) <= F.struct(copies["received_at"], copies["body_hash"]))
    # de-duplicated, classified payloads feed the quarantine, the rows and the ledger: compute once
    classified = O.classify(copies.join(known, earlier, "left_anti")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(O.rejects(classified), table_root, "_quarantine", batch_id)
        store.append_batch(O.node_rows(O.otlp_points(classified)).select(*O.INGEST_COLUMNS), table_root, batch_id)
        _write(classified.select("payload_id", "received_at", "body_hash"), table_root, "_ledger", batch_id)
    finally:
        classified.unpersist()


def _counted(spark, rows: DataFrame, table_root: str, batch: str) -> DataFrame:
    copies = counted_copies(_read(spark, table_root, "_ledger", LEDGER_SCHEMA)).select("counted_id", "counted_in")
    return rows.join(copies, (F.col("payload_id") == F.col("counted_id")) & (F.col(batch) == F.col("counted_in")), "left_semi")


def read_quarantine(spark, table_root: str) -> DataFrame:
    """Rejected payloads whose first-received copy cannot be parsed."""
    return _counted(spark, _read(spark, table_root, "_quarantine", QUARANTINE_SCHEMA), table_root, "batch_id")


def ingested_rows(spark, table_root: str) -> DataFrame:
    """The table's rows with the ingest columns (payload id first, date last)."""
    return _counted(spark, store.read_store(spark, table_root), table_root, "source_batch").select(*O.INGEST_COLUMNS)


def ingest_files(spark, folder: str, table_root: str, batch_id: str) -> None:
    """Take in a folder of text files, plain or gzip, with one payload per line.

    Every line is a payload of its own, also where lines are equal. Loading a folder again
    under the same ``batch_id`` replaces what it gave before.
    """
    lines = spark.read.text(folder).select(
        F.concat_ws("-", F.lit(batch_id), F.monotonically_increasing_id()).alias("payload_id"),
        F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("body"))
    ingest(lines, table_root, batch_id)
