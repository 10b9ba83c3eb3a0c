"""Typed scans of the fleet tables.

Each table is one Parquet dataset (a file or a folder) named after the table in
a tables directory. Readers declare the schema, so Spark prunes columns at the
scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope import schemas
from fleetscope.sources.files import path_exists


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """``<name>.parquet`` (a file or a folder) where it exists, else the folder ``<name>``."""
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    return candidate if path_exists(spark, candidate) else f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(spark, tables_dir, name))


def read_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "clusters")


def read_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "policies")


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cluster_events")


def read_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "billing_usage")


def read_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cluster_utilization")


def read_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "node_timeline")


def read_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "node_metrics")


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "otlp_payloads")
