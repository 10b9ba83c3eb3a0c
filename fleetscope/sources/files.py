"""Questions to the file system behind a path, whichever one that is."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as its object."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose write job has committed, sorted."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and fs.exists(done(s.getPath(), "_SUCCESS")))
