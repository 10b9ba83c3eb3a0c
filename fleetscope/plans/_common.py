"""Shared preamble of the named jobs: a UTC session and the analysis instant."""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetscope.functions.instants import session_as_of
from fleetscope.session import ensure_utc


def prepare(spark: SparkSession, as_of=None):
    ensure_utc(spark)
    return session_as_of(spark, as_of)


def only(df, column: str, value):
    """Restrict to one id when given (pushed down to the scan); all ids otherwise."""
    from pyspark.sql import functions as F
    return df if value is None else df.where(F.col(column) == F.lit(value))


def selected(df, cluster_ids=()):
    """Restrict to a set of cluster ids when one is given; an empty selection means all."""
    from pyspark.sql import functions as F
    ids = list(cluster_ids or ())
    return df.where(F.col("cluster_id").isin(ids)) if ids else df
