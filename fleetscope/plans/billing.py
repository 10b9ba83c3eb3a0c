"""Named billing jobs over a tables directory.

Each job reads the tables it needs from ``tables_dir`` and returns a lazy
DataFrame; nothing is collected. ``as_of`` defaults to the session's pinned
instant (see :mod:`fleetscope.settings`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import billing as B
from fleetscope.plans._common import prepare
from fleetscope.settings import DEFAULT, Settings
from fleetscope.sources.tables import read_clusters, read_usage


def usage_window(spark: SparkSession, tables_dir: str, as_of=None, days: int | None = None,
                 settings: Settings = DEFAULT) -> DataFrame:
    """Billing records of the last 30 days that belong to a cluster."""
    as_of = prepare(spark, as_of)
    return B.usage_window(read_usage(spark, tables_dir), as_of, days, settings)


def usage_with_names(spark: SparkSession, tables_dir: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    """Windowed billing records with the cluster's name (null when not in the inventory)."""
    rows = usage_window(spark, tables_dir, as_of, settings=settings)
    named = B.with_cluster_names(rows, read_clusters(spark, tables_dir))
    return named.select("record_id", "cluster_id", "cluster_name", "usage_date", "usage_quantity")


def billing_summary(spark: SparkSession, tables_dir: str, as_of=None, days: int | None = None,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Total DBU and cost of the window with the period it covers."""
    as_of = prepare(spark, as_of)
    rows = B.usage_window(read_usage(spark, tables_dir), as_of, days, settings)
    return B.billing_summary(rows, as_of, days, settings)


def billing_trend(spark: SparkSession, tables_dir: str, as_of=None, days: int | None = None,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Daily DBU and cost over the window."""
    rows = usage_window(spark, tables_dir, as_of, days, settings)
    return B.billing_trend(rows, settings)


def billing_by_cluster(spark: SparkSession, tables_dir: str, as_of=None, days: int | None = None,
                       limit: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """The 50 clusters with the most DBU in the window, with cost, dates and names."""
    rows = usage_window(spark, tables_dir, as_of, days, settings)
    return B.billing_by_cluster(rows, read_clusters(spark, tables_dir), limit, settings)


def top_consumers(spark: SparkSession, tables_dir: str, as_of=None, days: int | None = None,
                  limit: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """The ten clusters that used the most, with cost and share of the window total."""
    rows = usage_window(spark, tables_dir, as_of, days, settings)
    return B.top_consumers(rows, read_clusters(spark, tables_dir), limit, settings)


def cost_rollup(spark: SparkSession, tables_dir: str, as_of=None, days: int | None = None,
                settings: Settings = DEFAULT) -> DataFrame:
    """Window DBU and cost by creator, cluster type and team tag, with a grand total."""
    rows = usage_window(spark, tables_dir, as_of, days, settings)
    return B.cost_rollup(rows, read_clusters(spark, tables_dir), settings)


def weekly_cost_growth(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Week-over-week DBU growth per cluster over the whole billing history."""
    prepare(spark)
    return B.weekly_cost_growth(read_usage(spark, tables_dir))


def budget_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each team's DBU of a month passed that of the month before."""
    prepare(spark)
    return B.budget_alerts(read_usage(spark, tables_dir), read_clusters(spark, tables_dir))
