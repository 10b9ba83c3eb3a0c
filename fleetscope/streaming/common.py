"""Stream sources and the run/drain helper shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope import schemas
from fleetscope.sources.files import complete_folders, file_system, is_file
from fleetscope.sources.tables import table_path


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of table ``name`` in ``tables_dir``.

    The table may be a single ``<name>.parquet`` file beside other tables, or a folder
    ``<name>.parquet/`` or ``<name>/`` that producers keep dropping files into.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(spark, tables_dir, name)
    if is_file(spark, path):  # a file stream reads folders
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def drain(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query cleanly."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def trigger_spec(seconds: int | None, available_now: bool) -> dict:
    if available_now:
        return {"availableNow": True}
    return {"processingTime": f"{seconds} seconds"}


def stream_id(checkpoint: str) -> str:
    """A name for the stream's batches that is the same after a restart and differs between streams."""
    return f"stream-{hashlib.sha256(checkpoint.rstrip('/').encode()).hexdigest()[:12]}"


def epochs(spark: SparkSession, root: str) -> list[int]:
    """The epochs whose result folders (``epoch=N``) in ``root`` are complete, in order."""
    return sorted(int(name.partition("=")[2]) for name in complete_folders(spark, root) if name.startswith("epoch="))


class EpochFolders:
    """The result folders that one run of a stream writes to ``root``, an epoch each.

    A folder goes once it is no longer needed: when a batch starts, the one before it has been
    committed and will not be replayed, so only the newest earlier result is kept.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.written: list[int] = []

    def path(self, epoch: int) -> str:
        return f"{self.root}/epoch={epoch}"

    def write(self, rows: DataFrame, epoch: int) -> None:
        rows.write.mode("overwrite").parquet(self.path(epoch))
        if epoch not in self.written:
            self.written.append(epoch)

    def remove_before(self, spark: SparkSession, epoch: int) -> None:
        for old in [e for e in self.written if e < epoch]:
            fs, p = file_system(spark, self.path(old))
            fs.delete(p, True)
            self.written.remove(old)


class MinuteFolders:
    """A table of recent rows by minute and micro-batch, ``minute=<minutes since 1970>/batch=<epoch>``.

    Rows carry the ``minute`` that they belong to. A micro-batch writes only its own folders, and again
    the same ones when it is replayed. What has left the window is not read, and is removed if this run wrote it.
    """

    def __init__(self, root: str, schema: str):
        self.root, self.schema = root.rstrip("/"), f"{schema}, minute LONG, batch LONG"
        self.written: set[str] = set()

    def _folders(self, spark: SparkSession) -> list[tuple[int, str]]:
        fs, p = file_system(spark, f"{self.root}/minute=*/batch=*")
        paths = [s.getPath() for s in fs.globStatus(p) or []]
        return sorted((int(path.getParent().getName().partition("=")[2]), str(path.toString())) for path in paths)

    def newest(self, spark: SparkSession) -> int | None:
        return max((minute for minute, _ in self._folders(spark)), default=None)

    def write(self, rows: DataFrame, epoch: int) -> None:
        (rows.withColumn("batch", F.lit(epoch)).repartition("minute").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("minute", "batch").parquet(self.root))
        self.written |= {path for _, path in self._folders(rows.sparkSession) if path.endswith(f"/batch={epoch}")}

    def read(self, spark: SparkSession, since: int) -> DataFrame:
        if not self._folders(spark):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.root).where(F.col("minute") >= since)

    def evict(self, spark: SparkSession, before: int) -> None:
        for minute, path in self._folders(spark):
            if minute < before and path in self.written:
                fs, p = file_system(spark, path)
                fs.delete(p, True)
                self.written.remove(path)
