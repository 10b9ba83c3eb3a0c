"""Billing jobs: windowed usage, totals, daily trend, top consumers and roll-ups.

DBU quantities are summed as decimals and cast back, so totals do not depend on
row order or partitioning and a grand total taken from per-cluster sums equals
the sum over raw rows exactly. Money is DBU x price, rounded on the exact binary
value (see :mod:`fleetscope.functions.rounding`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import columns as C
from fleetscope.functions.instants import days_before
from fleetscope.functions.rounding import exact_round, exact_round_sql
from fleetscope.settings import DEFAULT, Settings

_DEC = "decimal(38,12)"


def dbu_sum(c: Column | str = "usage_quantity") -> Column:
    """Order-independent DBU sum; nulls are skipped, negatives count."""
    return F.sum(C.col(c).cast(_DEC))


def cost(c: str, settings: Settings = DEFAULT) -> Column:
    """DBU (a column name or SQL text) priced and rounded to cents on the exact value."""
    return exact_round(f"({c}) * {settings.dbu_price_usd!r}D", 2)


def usage_window(usage: DataFrame, as_of, days: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Cluster usage of the last ``days`` days (inclusive, so days + 1 dates).

    Rows without a cluster id (warehouse or job usage) are dropped. The date
    bound is a plain literal, so it reaches the Parquet scan as a pushed filter.
    """
    days = settings.usage_days if days is None else days
    if not 1 <= days <= 90:
        raise ValueError("days must be between 1 and 90")
    start = days_before(as_of, days)
    return (
        usage.where((F.col("usage_date") >= F.lit(start)) & F.col("usage_metadata.cluster_id").isNotNull())
        .select(
            "record_id",
            F.col("usage_metadata.cluster_id").alias("cluster_id"),
            "usage_date",
            "usage_quantity",
        )
    )


def with_cluster_names(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Left join on the exact id, which is unique in the inventory; unmatched names stay null."""
    return rows.join(clusters.select("cluster_id", "cluster_name"), "cluster_id", "left")


def per_cluster_usage(window_rows: DataFrame) -> DataFrame:
    return window_rows.groupBy("cluster_id").agg(
        F.coalesce(dbu_sum(), F.lit(0).cast(_DEC)).alias("dbu_dec"),
        F.min("usage_date").alias("first_date"),
        F.max("usage_date").alias("last_date"),
    )


def billing_summary(window_rows: DataFrame, as_of, days: int | None = None,
                    settings: Settings = DEFAULT) -> DataFrame:
    """One row: total DBU and cost of the window, with the dates it covers."""
    days = settings.usage_days if days is None else days
    agg = window_rows.agg(
        F.coalesce(dbu_sum(), F.lit(0).cast(_DEC)).cast("double").alias("total_dbu"),
        F.min("usage_date").alias("first"),
        F.max("usage_date").alias("last"),
    )
    return agg.select(
        "total_dbu",
        cost("total_dbu", settings).alias("total_cost"),
        F.coalesce("first", F.lit(days_before(as_of, days))).alias("period_start"),
        F.coalesce("last", F.lit(days_before(as_of, 0))).alias("period_end"),
        F.lit("USD").alias("currency"),
    )


def billing_trend(window_rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """DBU and cost per usage date present, ascending; gaps are not filled."""
    return (
        window_rows.groupBy("usage_date")
        .agg(F.coalesce(dbu_sum(), F.lit(0).cast(_DEC)).cast("double").alias("total_dbu"))
        .select("usage_date", "total_dbu", cost("total_dbu", settings).alias("cost"))
        .orderBy("usage_date")
    )


def billing_by_cluster(window_rows: DataFrame, clusters: DataFrame, limit: int | None = None,
                       settings: Settings = DEFAULT) -> DataFrame:
    """The ``limit`` clusters with the most DBU, with cost, dates and names."""
    limit = settings.billing_by_cluster_limit if limit is None else limit
    if not 1 <= limit <= 100:
        raise ValueError("limit must be between 1 and 100")
    top = (
        per_cluster_usage(window_rows)
        .orderBy(F.desc("dbu_dec"), F.asc("cluster_id"))
        .limit(limit)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("dbu_dec"), F.asc("cluster_id"))))
    named = with_cluster_names(ranked, clusters)
    return named.select(
        F.col("rank").cast("int").alias("rank"),
        "cluster_id",
        "cluster_name",
        F.col("dbu_dec").cast("double").alias("total_dbu"),
        cost("CAST(dbu_dec AS DOUBLE)", settings).alias("cost"),
        "first_date",
        "last_date",
    ).orderBy("rank")


def top_consumers(window_rows: DataFrame, clusters: DataFrame, limit: int | None = None,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Top clusters by DBU with cost and their share of the whole window.

    The share's denominator is the DBU of every window row, taken before the
    limit; it is derived from the per-cluster sums (exact in decimal), so the
    usage table is scanned once.
    """
    limit = settings.top_consumers_limit if limit is None else limit
    if not 1 <= limit <= 20:
        raise ValueError("limit must be between 1 and 20")
    per_cluster = per_cluster_usage(window_rows)
    grand = per_cluster.agg(F.sum("dbu_dec").cast("double")).scalar()
    top = per_cluster.orderBy(F.desc("dbu_dec"), F.asc("cluster_id")).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("dbu_dec"), F.asc("cluster_id"))))
    total_dbu = F.col("dbu_dec").cast("double")
    share = F.expr("CASE WHEN grand_total > 0 THEN "
                   + exact_round_sql("CAST(dbu_dec AS DOUBLE) / grand_total * 100.0D", 1) + " ELSE 0.0D END")
    return (
        with_cluster_names(ranked.withColumn("grand_total", grand), clusters)
        .select(
            F.col("rank").cast("int").alias("rank"),
            "cluster_id",
            "cluster_name",
            total_dbu.alias("total_dbu"),
            cost("CAST(dbu_dec AS DOUBLE)", settings).alias("cost"),
            share.alias("percentage"),
        )
        .orderBy("rank")
    )


def cost_rollup(window_rows: DataFrame, clusters: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """DBU and cost by creator, cluster type and team tag, plus a grand total.

    Usage is first reduced to one row per cluster (map-side partial sums), so the
    join to the inventory moves one row per cluster, not one per record. The
    three dimensions then come from a single grouping-sets aggregate.
    """
    per_cluster = window_rows.groupBy("cluster_id").agg(dbu_sum().alias("dbu_dec"))
    dims = (
        clusters.select(
            "cluster_id",
            "list_pos",
            F.col("creator_user_name").alias("creator"),
            C.cluster_type().alias("cluster_type"),
            F.col("custom_tags").getItem("team").alias("team"),
        )
        .groupBy("cluster_id")
        .agg(*[F.max_by(c, "list_pos").alias(c) for c in ("creator", "cluster_type", "team")])
    )
    joined = per_cluster.join(dims, "cluster_id", "left")
    rolled = joined.groupingSets(
        [["creator"], ["cluster_type"], ["team"], []], "creator", "cluster_type", "team"
    ).agg(F.grouping_id().alias("gid"), F.sum("dbu_dec").alias("dbu_dec"))
    # grouping_id has a 1 bit for each column rolled away: creator=4, type=2, team=1
    dimension = (
        F.when(F.col("gid") == 3, F.lit("creator"))
        .when(F.col("gid") == 5, F.lit("cluster_type"))
        .when(F.col("gid") == 6, F.lit("team"))
        .otherwise(F.lit("total"))
    )
    value = (
        F.when(F.col("gid") == 3, F.col("creator"))
        .when(F.col("gid") == 5, F.col("cluster_type"))
        .when(F.col("gid") == 6, F.col("team"))
    )
    total = "CAST(coalesce(dbu_dec, 0) AS DOUBLE)"
    return rolled.select(
        dimension.alias("dimension"),
        value.alias("value"),
        F.expr(total).alias("total_dbu"),
        cost(total, settings).alias("cost"),
    )


def weekly_cost_growth(usage: DataFrame) -> DataFrame:
    """Week-over-week DBU per cluster over all dates (weeks start on Monday).

    The previous week is found with an equi-join on (cluster, week - 7 days)
    rather than ``lag``, so a missing week reads as 0 rather than borrowing an
    older week.
    """
    rows = usage.where(F.col("usage_metadata.cluster_id").isNotNull()).select(
        F.col("usage_metadata.cluster_id").alias("cluster_id"),
        F.date_trunc("week", F.col("usage_date").cast("timestamp")).cast("date").alias("week"),
        "usage_quantity",
    )
    weekly = rows.groupBy("cluster_id", "week").agg(dbu_sum().alias("dbu_dec"))
    prev = weekly.select(
        "cluster_id",
        F.date_add("week", 7).alias("week"),
        F.col("dbu_dec").alias("prev_dec"),
    )
    joined = weekly.join(prev, ["cluster_id", "week"], "left")
    dbu = F.coalesce(F.col("dbu_dec"), F.lit(0).cast(_DEC)).cast("double")
    prev_dbu = F.coalesce(F.col("prev_dec"), F.lit(0).cast(_DEC)).cast("double")
    growth = F.expr("CASE WHEN prev_dbu > 0 THEN "
                    + exact_round_sql("(dbu - prev_dbu) / prev_dbu * 100.0D", 1) + " END")
    return joined.select("cluster_id", "week", dbu.alias("dbu"), prev_dbu.alias("prev_dbu")).select(
        "*", growth.alias("growth_pct"))


def budget_alerts(usage: DataFrame, clusters: DataFrame) -> DataFrame:
    """The day on which each team's DBU of a month passed its budget, the DBU of the month before.

    The team is the cluster's ``team`` tag; usage of untagged and unknown clusters is one team, null.
    Usage is first summed per cluster and day, so a busy cluster is small when it meets its tag. Later
    days of a month never change its alert.
    """
    daily = usage.where("usage_metadata.cluster_id IS NOT NULL").groupBy(F.col("usage_metadata.cluster_id").alias("cluster_id"), "usage_date").agg(dbu_sum().alias("dbu"))
    teams = clusters.select("cluster_id", F.try_element_at("custom_tags", F.lit("team")).alias("team"))
    by_team = (daily.join(teams, "cluster_id", "left").groupBy("team", F.trunc("usage_date", "month").alias("month"), "usage_date").agg(F.sum("dbu").cast(_DEC).alias("dbu"))
               .withColumn("to_date", F.sum("dbu").over(Window.partitionBy("team", "month").orderBy("usage_date"))))
    budgets = by_team.groupBy(F.col("team").alias("funded"), F.add_months("month", 1).alias("next_month")).agg(F.sum("dbu").alias("budget")).where("budget > 0")
    over = by_team.join(budgets, F.col("team").eqNullSafe(F.col("funded")) & (F.col("month") == F.col("next_month"))).where("to_date > budget")
    return over.groupBy("team", "month").agg(F.min("usage_date").alias("exceeded_on"), F.min_by("to_date", "usage_date").cast("double").alias("dbu_to_date"),
                                             F.any_value("budget").cast("double").alias("budget_dbu"))
