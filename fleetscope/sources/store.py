"""The node metrics table: Parquet by day, with idempotent appends and atomic replacement of days.

Layout under a table root::

    <root>/data/metric_date=<day>/version=<v>/batch_id=<batch>/part-*.parquet
    <root>/_versions/<n>/part-*      which version of each replaced day is in force

* **Append** writes one batch into the version in force of its days, with dynamic partition
  overwrite. Re-running a batch with the same id replaces exactly the files that it wrote.
* **Replacement** (retention, compaction) writes new versions of single days and puts them in force
  with one commit; other days are neither read nor written. An interrupted replacement leaves
  the old versions in force. Batches appended meanwhile are carried over, by the replacement
  or by their writer. Old versions stay for a separate clean-up (``stale_versions``).
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.sources.files import complete_folders, file_system, path_exists

NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a date


def _data(root: str) -> str:
    return f"{root.rstrip('/')}/data"


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def day_versions(spark: SparkSession, root: str) -> dict[str, int]:
    """The version in force of every day that was ever replaced; other days have version 0."""
    done = complete_folders(spark, _commits(root))
    return dict((day, int(v)) for day, v in spark.read.csv(f"{_commits(root)}/{done[-1]}", schema="day STRING, version LONG").collect()) if done else {}


def _in_force(versions: dict[str, int]) -> Column:
    day = F.coalesce(F.col("metric_date").cast("string"), F.lit(NO_DAY))
    listed = F.create_map(*(F.lit(x) for item in versions.items() for x in item)) if versions else None
    return F.lit(0).cast("long") if listed is None else F.coalesce(F.try_element_at(listed, day), F.lit(0)).cast("long")


def table_schema(with_payload: bool = True) -> str:
    cols = (["payload_id STRING"] if with_payload else []) + [schemas.NODE_METRICS]
    return ", ".join(cols) + ", source_batch STRING, metric_date DATE, batch_id STRING"


def read_store(spark: SparkSession, root: str, with_payload: bool = True) -> DataFrame:
    """The table's rows (empty, typed, when nothing was written yet)."""
    ddl = table_schema(with_payload)
    if not path_exists(spark, _data(root)):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(f"{ddl}, version LONG").parquet(_data(root)).where(F.col("version") == _in_force(day_versions(spark, root))).drop("version")


def _write(rows: DataFrame, root: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("metric_date", "version", "batch_id").parquet(_data(root)))


def append_batch(rows: DataFrame, root: str, batch_id: str) -> None:
    """Append one batch, idempotently: a re-run of ``batch_id`` replaces its own files only.

    ``source_batch`` keeps the batch's name when a compaction merges its files with others.
    Days that were replaced meanwhile without having seen this batch get its rows again.
    """
    spark = rows.sparkSession
    out = rows.withColumns({"batch_id": F.lit(batch_id), "source_batch": F.lit(batch_id)})
    before = day_versions(spark, root)
    _write(out.withColumn("version", _in_force(before)), root)
    while (now := day_versions(spark, root)) != before:
        seen = read_store(spark, root).where(F.col("source_batch") == batch_id).select(F.col("metric_date").alias("seen")).distinct()
        out = out.where(_in_force(before) != _in_force(now)).join(seen, F.col("metric_date").eqNullSafe(F.col("seen")), "left_anti")
        _write(out.withColumn("version", _in_force(now)), root)
        before = now


def days(spark: SparkSession, root: str) -> dict[str, dict[str, int]]:
    """Per day (as in its folder name) the number of files of each batch in force."""
    fs, p = file_system(spark, _data(root))
    versions, found = day_versions(spark, root), {}
    for day in fs.listStatus(p) if fs.exists(p) else []:
        name = day.getPath().getName().partition("=")[2]
        if day.isDirectory() and name:
            _, current = file_system(spark, f"{_data(root)}/metric_date={name}/version={versions.get(name, 0)}")
            batches = fs.listStatus(current) if fs.exists(current) else []
            found[name] = {b.getPath().getName().partition("=")[2]: fs.getContentSummary(b.getPath()).getFileCount() for b in batches}
    return found


def replace_days(spark: SparkSession, root: str, change: dict[str, Callable[[DataFrame], DataFrame] | None], arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Replace the rows of each day in ``change`` by what its function makes of them (None: by nothing).

    Days with the same function are read and written together, dealt out and sorted by ``arrange``. All
    days switch to their new version at once.
    """
    versions, new = day_versions(spark, root), time.time_ns() // 1_000_000

    def read(folders: Iterable[str]) -> DataFrame:
        reader = spark.read.schema(f"{table_schema()}, version LONG").option("basePath", _data(root))
        return reader.parquet(*(f"{_data(root)}/{f}" for f in folders)).withColumn("version", F.lit(new))

    def batches() -> dict[str, set[str]]:
        held = days(spark, root)
        return {day: {f"metric_date={day}/version={versions.get(day, 0)}/batch_id={b}" for b in held.get(day, ())} for day, fn in change.items() if fn}

    done = batches()
    for fn in {fn for fn in change.values() if fn}:
        if folders := sorted(f for day, some in done.items() if change[day] is fn for f in some):
            _write(arrange(fn(read(folders))), root)
    while late := {f for day, folders in batches().items() for f in folders - done[day]}:
        _write(read(sorted(late)), root)
        done = {day: folders | {f for f in late if f.startswith(f"metric_date={day}/")} for day, folders in done.items()}
    number = len(complete_folders(spark, _commits(root))) + 1
    lines = spark.createDataFrame(list((versions | dict.fromkeys(change, new)).items()), "day STRING, version LONG")
    lines.coalesce(1).write.mode("errorifexists").csv(f"{_commits(root)}/{number:010d}")


def file_count(spark: SparkSession, root: str) -> int:
    """Number of data files in force."""
    return sum(n for batches in days(spark, root).values() for n in batches.values())


def stale_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of replaced versions, for an operator's clean-up once no reader needs them."""
    fs, p = file_system(spark, f"{_data(root)}/metric_date=*/version=*")
    versions = day_versions(spark, root)
    found = [str(s.getPath().toString()) for s in fs.globStatus(p) or []]
    parts = {f: [x.partition("=")[2] for x in f.split("/")[-2:]] for f in found}
    return sorted(f for f, (day, version) in parts.items() if int(version) != versions.get(day, 0))
