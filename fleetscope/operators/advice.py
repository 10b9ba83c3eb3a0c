"""Advice jobs: idle clusters, general rules, sizing, consolidation and schedules.

Every job is a scan of the inventory plus projections; rule sets use the "rule
array" pattern (``inline`` over an array of conditional structs), so one pass
emits all findings without a UDF. Groupings that can be skewed (creators,
configurations) are reduced with partial aggregates or per-partition group
limits before they shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import columns as C
from fleetscope.functions.instants import epoch_micros, ts_lit
from fleetscope.functions.ranking import next_in_group
from fleetscope.functions.rounding import exact_round, round_half_up_int
from fleetscope.operators import rules as R
from fleetscope.settings import DEFAULT, Settings


def _ms(as_of) -> int:
    return epoch_micros(as_of) // 1000


def _set(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != 0)


def idle_clusters(clusters: DataFrame, as_of, minutes: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Running clusters idle for at least ``minutes`` whole minutes, with the DBU they waste."""
    minutes = settings.idle_minutes if minutes is None else minutes
    last = F.when(_set("last_activity_time"), F.col("last_activity_time")).when(
        _set("start_time"), F.col("start_time"))
    idle = F.floor((F.lit(_ms(as_of)) - F.col("_last")) / F.lit(60000)).cast("long")
    rows = (
        clusters.where(C.state_is("RUNNING"))
        .withColumn("_last", last)
        .where(F.col("_last").isNotNull())
        .withColumn("idle_minutes", idle)
        .where(F.col("idle_minutes") >= minutes)
    )
    return rows.select(
        "cluster_id",
        C.display_name().alias("cluster_name"),
        "idle_minutes",
        exact_round(f"(({C.WORKERS_EXACT_SQL}) + 1.0D) * idle_minutes / 60.0D", 2).alias("wasted_dbu"),
        F.when(C.never_terminates(), F.lit("enable_auto_termination")).otherwise(F.lit("stop")).alias("action"),
    )


def idle_cost_alerts(idle: DataFrame, k: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """The ``k`` idle clusters wasting the most money, ranked."""
    k = settings.idle_top_k if k is None else k
    priced = idle.select(
        "cluster_id", "idle_minutes",
        exact_round(f"wasted_dbu * {settings.dbu_price_usd!r}D", 2).alias("wasted_usd"))
    order = [F.col("wasted_usd").desc(), F.col("cluster_id").asc()]
    top = priced.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "cluster_id", "idle_minutes", "wasted_usd",
    )


def auto_stop_plan(clusters: DataFrame, activity: DataFrame, as_of, settings: Settings = DEFAULT) -> DataFrame:
    """Stop running clusters none of whose nodes has been busy for ``idle_minutes``; silence alone proves nothing.

    One row per running cluster that sent samples: when it was last seen and last busy, and
    whether to ``stop`` it, ``keep`` it, or leave it because its state is ``unknown``.
    """
    busy = F.expr(C.NODE_CPU_SQL) >= settings.busy_cpu
    seen = activity.where(F.col("ts") <= ts_lit(as_of)).groupBy("cluster_id").agg(
        F.max("ts").alias("last_seen"), F.coalesce(F.max(F.when(busy, F.col("ts"))), F.min("ts")).alias("idle_since"))
    age = lambda c: F.lit(epoch_micros(as_of)) - F.unix_micros(c)
    idle = F.floor(age("idle_since") / 60_000_000).cast("long")
    action = (F.when(age("last_seen") > settings.stale_after_seconds * 1_000_000, "unknown").when(F.col("idle_minutes") >= settings.idle_minutes, "stop").otherwise("keep"))
    running = clusters.where(C.state_is("RUNNING")).select("cluster_id")
    return seen.join(running, "cluster_id", "left_semi").withColumn("idle_minutes", idle).withColumn("action", action)


def explode_findings(df: DataFrame, keep: list[str], rules: list[R.Rule]) -> DataFrame:
    """One row per fired rule: ``inline`` over the compacted rule array."""
    return df.select(*keep, F.inline(F.expr(R.rule_array_sql(rules))))


def general_rules(as_of) -> list[R.Rule]:
    hours = f"(({_ms(as_of)}L - start_time) / 3600000.0D)"
    major = "substring_index(spark_version, '.', 1)"
    return [
        R.Rule("R2.1", f"state = 'RUNNING' AND {C.NO_TERM_SQL}", {"severity": "'high'"}),
        R.Rule("R2.2", "autoscale IS NULL AND num_workers >= 10", {"severity": "'medium'"}),
        R.Rule("R2.3", f"state = 'RUNNING' AND start_time IS NOT NULL AND start_time <> 0 AND {hours} > 24",
               {"severity": f"CASE WHEN {hours} >= 72 THEN 'high' ELSE 'medium' END"}),
        R.Rule("R2.4", "autoscale IS NOT NULL AND autoscale.max_workers - autoscale.min_workers > 20",
               {"severity": "'low'"}),
        R.Rule("R2.5", f"{major} RLIKE '^[0-9]+$' AND try_cast({major} AS DECIMAL(38,0)) < 13",
               {"severity": "'low'"}),
    ]


def general_advice(clusters: DataFrame, as_of) -> DataFrame:
    """Five general rules (R2.1-R2.5), one row per finding with its severity."""
    return explode_findings(clusters, ["cluster_id"], general_rules(as_of))


def oversized_clusters(clusters: DataFrame, min_workers: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Clusters of any state with at least ``min_workers`` workers, and the saving from halving them."""
    min_workers = settings.oversized_min_workers if min_workers is None else min_workers
    if min_workers < 1:
        raise ValueError("min_workers must be at least 1")
    w = C.nominal_workers()
    rows = clusters.select("cluster_id", w.alias("workers")).where(F.col("workers") >= min_workers)
    rec = F.greatest(F.lit(2), F.floor(F.col("workers") / 2).cast("int"))
    saved = ((F.col("workers") - F.col("recommended_workers")) * 8).cast("long")
    return rows.select(
        "cluster_id",
        "workers",
        F.lit(50.0).alias("efficiency_score"),
        ((F.col("workers") + 1) * 8).cast("long").alias("daily_dbu"),
        rec.cast("int").alias("recommended_workers"),
    ).select(
        "*",
        saved.alias("dbu_saved_per_day"),
    ).select(
        "*",
        exact_round(f"dbu_saved_per_day * 30 * {settings.dbu_price_usd!r}D", 2).alias("usd_saved_per_month"),
    )


def always_on_clusters(clusters: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Running clusters that never auto-terminate, with monthly cost and the saving from job compute."""
    w = C.nominal_workers()
    rows = clusters.where(C.state_is("RUNNING") & C.never_terminates()).select(
        "cluster_id", "list_pos", w.alias("workers")).where(F.col("workers") >= 2)
    monthly = exact_round(f"(workers + 1) * 24 * 30 * {settings.dbu_price_usd!r}D", 2)
    return rows.select(
        "cluster_id", "list_pos", "workers", monthly.alias("monthly_cost_usd"),
    ).select(
        "cluster_id",
        "workers",
        "monthly_cost_usd",
        round_half_up_int("monthly_cost_usd * 0.7D").alias("estimated_savings_usd"),
        F.col("cluster_id").alias("target_cluster_id"),
        "list_pos",
    )


def user_consolidation(clusters: DataFrame) -> DataFrame:
    """Per creator with three or more clusters, a source and target to consolidate onto.

    The first two running and the first terminated cluster of each creator come
    from a ``row_number() <= 2`` window, which Spark limits per partition before
    the shuffle; counts come from a partial aggregate. Neither collects a
    creator's clusters, so a huge 'unknown' creator stays cheap.
    """
    creator = F.when(F.col("creator_user_name").isNull() | (F.col("creator_user_name") == ""),
                     F.lit("unknown")).otherwise(F.col("creator_user_name"))
    base = clusters.select(
        creator.alias("creator"), "cluster_id", "list_pos",
        F.when(C.state_is("RUNNING"), F.lit("R")).when(C.state_is("TERMINATED"), F.lit("T")).alias("cls"),
    )
    counts = base.groupBy("creator").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("cls") == "R").alias("n_running"),
        F.count_if(F.col("cls") == "T").alias("n_terminated"),
        F.min("list_pos").alias("first_pos"),
    ).where(F.col("n") >= 3)
    firsts = (
        base.where(F.col("cls").isNotNull())
        .withColumn("rn", F.row_number().over(Window.partitionBy("creator", "cls").orderBy("list_pos")))
        .where(F.col("rn") <= 2)
        .groupBy("creator")
        .agg(
            F.max(F.when((F.col("cls") == "R") & (F.col("rn") == 1), F.col("cluster_id"))).alias("r1"),
            F.max(F.when((F.col("cls") == "R") & (F.col("rn") == 2), F.col("cluster_id"))).alias("r2"),
            F.max(F.when((F.col("cls") == "T") & (F.col("rn") == 1), F.col("cluster_id"))).alias("t1"),
        )
    )
    j = counts.join(firsts, "creator", "left")
    many = F.col("n_running") >= 2
    cleanup = (F.col("n_running") == 1) & (F.col("n_terminated") >= 1)
    return j.where(many | cleanup).select(
        "creator",
        F.when(many, F.col("r1")).otherwise(F.col("t1")).alias("source_cluster_id"),
        F.when(many, F.col("r2")).otherwise(F.col("r1")).alias("target_cluster_id"),
        F.when(many, F.col("n_running")).otherwise(F.col("n_terminated")).cast("int").alias("job_count"),
        "first_pos",
    )


def _interactive_candidates(clusters: DataFrame) -> DataFrame:
    return clusters.where((C.cluster_type() == "INTERACTIVE") & (C.nominal_workers() >= 4)).select(
        "cluster_id", "list_pos", "node_type_id", "spark_version")


def similar_clusters(clusters: DataFrame) -> DataFrame:
    """Each large interactive cluster paired with the next one sharing node type and runtime.

    "Next" is by listing position within the (node type, runtime) group, null
    matching null. The pairing is a bucketed next-in-group, so a configuration
    shared by a large part of the fleet is not sorted in one task.
    """
    cands = _interactive_candidates(clusters)
    paired = next_in_group(cands, ["node_type_id", "spark_version"], "list_pos", "cluster_id", "target_cluster_id")
    return paired.where(F.col("target_cluster_id").isNotNull()).select(
        F.col("cluster_id").alias("source_cluster_id"),
        "target_cluster_id",
        F.lit(2).alias("job_count"),
        F.col("list_pos").alias("source_pos"),
    )


def job_recommendations(clusters: DataFrame) -> DataFrame:
    """Ordered, capped job-compute advice: consolidation, then always-on, then similar pairs.

    Up to 5 consolidation rows (by each creator's first listing), then up to 3
    always-on rows; only if those are fewer than 5 are similar pairs added
    (sources among the first 6 candidates) up to 8 rows. Each part is limited
    before it is combined, so the global ordering window sees at most 14 rows.
    """
    consolidate = user_consolidation(clusters).orderBy("first_pos").limit(5).select(
        F.lit(1).alias("part"), F.col("first_pos").alias("ord"), F.lit("consolidate").alias("kind"),
        "source_cluster_id", "target_cluster_id", "job_count")
    always = always_on_clusters(clusters).orderBy("list_pos").limit(3).select(
        F.lit(2).alias("part"), F.col("list_pos").alias("ord"), F.lit("always_on").alias("kind"),
        F.col("cluster_id").alias("source_cluster_id"), "target_cluster_id", F.lit(1).alias("job_count"))
    first_six = _interactive_candidates(clusters).orderBy("list_pos").limit(6).select("cluster_id")
    similar = (
        similar_clusters(clusters)
        .join(F.broadcast(first_six), F.col("source_cluster_id") == F.col("cluster_id"), "left_semi")
        .select(F.lit(3).alias("part"), F.col("source_pos").alias("ord"), F.lit("similar").alias("kind"),
                "source_cluster_id", "target_cluster_id", "job_count")
    )
    head = consolidate.unionByName(always)
    head_rows = head.agg(F.count(F.lit(1))).scalar()
    combined = head.unionByName(similar).where((F.col("part") < 3) | (head_rows < 5))
    ordered = combined.withColumn("position", F.row_number().over(Window.orderBy("part", "ord")))
    return ordered.where(F.col("position") <= 8).select(
        F.col("position").cast("int").alias("position"), "kind", "source_cluster_id", "target_cluster_id",
        F.col("job_count").cast("int").alias("job_count"))


def schedule_advice(clusters: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Estimated daily idle minutes from termination settings; recommends 60 minutes."""
    w = C.nominal_workers()
    at = F.col("autotermination_minutes")
    rows = clusters.where(C.state_is("RUNNING", "TERMINATED") & (w >= 2))
    rule = F.when(C.never_terminates(), F.lit("R6.1")).when(at > 120, F.lit("R6.2"))
    idle = F.when(C.never_terminates(), F.lit(120)).when(at > 120, at - 60)
    return rows.select(
        "cluster_id",
        rule.alias("rule_id"),
        idle.cast("int").alias("idle_minutes_per_day"),
        F.lit(60).alias("recommended_autotermination_minutes"),
        F.array(*[F.lit(h) for h in settings.peak_hours]).alias("peak_hours"),
        "cluster_name",
    ).where(F.col("rule_id").isNotNull())


def optimization_summary(clusters: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Fleet-wide recommendation counts and estimated monthly savings."""
    running = C.state_is("RUNNING")
    w = C.nominal_workers()
    price = settings.dbu_price_usd
    term_usd = (w + 1) * 2 * F.lit(price) * 30
    size_usd = (w + 1) * 8 * 30 * F.lit(0.3) * F.lit(price)
    savings = F.when(C.never_terminates(), term_usd).otherwise(F.lit(0.0)) + F.when(
        w >= 10, size_usd).otherwise(F.lit(0.0))
    recs = F.when(C.never_terminates(), F.lit(1)).otherwise(F.lit(0)) + F.when(w >= 10, F.lit(1)).otherwise(F.lit(0))
    agg = clusters.agg(
        F.count(F.lit(1)).alias("total_clusters"),
        F.coalesce(F.sum(F.when(running, recs)), F.lit(0)).cast("long").alias("recommendations"),
        F.count_if(running & (w >= 10)).alias("underutilized"),
        F.count_if(running & (w >= 20)).alias("oversized"),
        F.coalesce(F.sum(F.when(running, savings).cast("decimal(38,12)")), F.lit(0).cast("decimal(38,12)"))
        .cast("double").alias("_savings"),
    )
    return agg.select("total_clusters", "recommendations", "underutilized", "oversized",
                      exact_round("_savings", 2).alias("potential_savings_usd"))


def consolidation_candidates(clusters: DataFrame) -> DataFrame:
    """Groups of running clusters of different users sharing one configuration."""
    creator = F.when(F.col("creator_user_name") == "", F.lit(None)).otherwise(F.col("creator_user_name"))
    rows = clusters.where(
        C.state_is("RUNNING") & F.col("node_type_id").isNotNull() & F.col("spark_version").isNotNull()
    ).select("node_type_id", "spark_version", C.nominal_workers().alias("workers"),
             creator.alias("creator"), (C.nominal_workers_exact() + 1.0).alias("dbu"))
    groups = rows.groupBy("node_type_id", "spark_version", "workers").agg(
        F.count(F.lit(1)).alias("clusters"),
        F.count_distinct("creator").alias("creators"),
        F.sum("dbu").alias("dbu_per_hour"),
    )
    return groups.where(F.col("creators") >= 2)
