"""Cluster event log jobs: normalised events and the newest events per cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.instants import ts_lit
from fleetscope.settings import DEFAULT, Settings


def events_normalized(events: DataFrame, as_of) -> DataFrame:
    """Missing time becomes ``as_of``, missing type UNKNOWN, missing details ``{}``."""
    return events.select(
        "cluster_id",
        F.coalesce(F.timestamp_millis("timestamp"), ts_lit(as_of)).alias("event_time"),
        F.coalesce("type", F.lit("UNKNOWN")).alias("type"),
        F.coalesce("details", F.lit("{}")).alias("details"),
    )


def recent_events(normalized: DataFrame, limit: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Each cluster's newest ``limit`` events, numbered, with how many were returned.

    ``row_number() <= limit`` lets Spark insert a per-partition group limit
    before the shuffle, so a cluster with millions of events sends only its
    top rows from each map task.
    """
    limit = settings.events_limit if limit is None else limit
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    order = Window.partitionBy("cluster_id").orderBy(
        F.col("event_time").desc(), F.col("type").asc(), F.col("details").asc())
    top = normalized.withColumn("rn", F.row_number().over(order)).where(F.col("rn") <= limit)
    counted = top.withColumn("total_count", F.count(F.lit(1)).over(Window.partitionBy("cluster_id")))
    return counted.select(
        "cluster_id",
        F.col("rn").cast("int").alias("rn"),
        "event_time",
        "type",
        "details",
        F.col("total_count").cast("int").alias("total_count"),
    )
