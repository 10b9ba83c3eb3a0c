"""Views over the advice reports: counts, totals, facets, segments, filters, ranks.

The three configuration reports (Spark settings, cost, autoscaling) are kept
per cluster as arrays of findings, so per-cluster counts are ``size(filter())``
on the array and need no shuffle; only fleet totals and facets aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import columns as C
from fleetscope.functions.ranking import global_row_number
from fleetscope.functions.rounding import exact_round_sql
from fleetscope.operators import rules as R

REPORTS = ("spark_config", "cost", "autoscaling")


# Fragments of instance type names per worker category, by cloud; the first category that fits counts.
WORKER_CATEGORIES = {
    "aws": {"memory_optimized": "r5 r6i r6g r7i r7g x1 x2", "compute_optimized": "c5 c6i c6g c7i c7g", "general_purpose": "m5 m6i m6g m7i m7g",
            "gpu": "p3 p4 p5 g4 g5 g6", "storage_optimized": "i3 i4i d2 d3 h1"},
    "azure": {"memory_optimized": "Standard_E Standard_M", "compute_optimized": "Standard_F", "general_purpose": "Standard_D Standard_A",
              "gpu": "Standard_NC Standard_ND Standard_NV", "storage_optimized": "Standard_L"},
    "gcp": {"memory_optimized": "n2-highmem n2d-highmem m1- m2- m3-", "compute_optimized": "c2- c2d- c3- h3-", "general_purpose": "n1- n2-standard n2d-standard e2-",
            "gpu": "a2- g2-", "storage_optimized": "n2-"},
}

SPOT_SQL = (f"(coalesce(aws_attributes.availability IN ('{R.SPOT_AWS[0]}', '{R.SPOT_AWS[1]}'), false) "
            f"OR coalesce(azure_attributes.availability IN ('{R.SPOT_AZURE[0]}', '{R.SPOT_AZURE[1]}'), false) "
            f"OR coalesce(gcp_attributes.use_preemptible_executors, false))")


def _normalized(rules, cls: str, savings: str | None) -> str:
    saving = f"CAST(f.{savings} AS DOUBLE)" if savings else "CAST(NULL AS DOUBLE)"
    return (f"transform({R.rule_array_sql(rules)}, f -> named_struct('rule_id', f.rule_id, "
            f"'severity', f.severity, 'class', f.{cls}, 'savings', {saving}))")


def report_findings(clusters: DataFrame) -> DataFrame:
    """One row per (report, cluster): its findings as an array of (rule_id, severity, class, savings).

    Built from one scan of the inventory: each cluster row yields three report
    rows through ``inline``; all rules of the three reports are one projection.
    """
    cfg = _normalized(R.spark_config_rules(), "impact", None)
    cost = _normalized(R.cost_rules(), "category", "savings_percent")
    auto = _normalized(R.autoscaling_rules(), "issue_type", "savings_percent")
    cost_cap = R.capped_sql("c", "savings", "90.0D", "0.0D")
    auto_cap = exact_round_sql(R.capped_sql("a", "savings", "80.0D", "0.0D"), 1)
    arrays = R.prepare(clusters).select(
        "cluster_id", "list_pos", F.expr(cfg).alias("s"), F.expr(cost).alias("c"), F.expr(auto).alias("a"),
        F.expr(C.PHOTON_SQL).alias("photon"), F.expr(SPOT_SQL).alias("spot"),
        F.expr("autoscale IS NOT NULL").alias("auto"))
    per_report = F.expr(
        "array("
        "named_struct('report', 'spark_config', 'findings', s, 'capped_savings', CAST(NULL AS DOUBLE), "
        "'uses_feature', photon), "
        f"named_struct('report', 'cost', 'findings', c, 'capped_savings', {cost_cap}, 'uses_feature', spot), "
        f"named_struct('report', 'autoscaling', 'findings', a, 'capped_savings', {auto_cap}, 'uses_feature', auto))")
    return arrays.select("cluster_id", "list_pos", F.inline(per_report))


def flagged(findings: DataFrame) -> DataFrame:
    return findings.where(F.size("findings") > 0)


def report_severity_counts(findings: DataFrame) -> DataFrame:
    """High and medium findings per (report, cluster) with at least one finding."""
    def count_sev(sev: str) -> Column:
        return F.size(F.filter("findings", lambda f: f.getField("severity") == sev)).cast("int")

    return flagged(findings).select(
        "report", "cluster_id",
        count_sev("high").alias("high_count"),
        count_sev("medium").alias("medium_count"),
        F.size("findings").cast("int").alias("findings"),
    )


def report_totals(findings: DataFrame, reports: tuple[str, ...] = REPORTS) -> DataFrame:
    """Per report: clusters flagged, findings, flagged clusters using the feature, mean capped savings.

    Every one of ``reports`` has a row, also without findings or clusters.
    """
    names = findings.sparkSession.createDataFrame([(r,) for r in reports], "report STRING")
    found = F.coalesce(F.size("findings") > 0, F.lit(False))
    return findings.unionByName(names, allowMissingColumns=True).groupBy("report").agg(
        F.count_if(found).alias("clusters"),
        F.coalesce(F.sum(F.when(found, F.size("findings"))), F.lit(0)).cast("long").alias("findings"),
        F.count_if(found & F.col("uses_feature")).alias("feature_clusters"),
        F.avg(F.when(found, F.col("capped_savings"))).alias("avg_capped_savings"),
    )


def flat_findings(findings: DataFrame) -> DataFrame:
    return findings.select("report", "cluster_id", "list_pos", "capped_savings", F.inline("findings"))


def finding_facets(findings: DataFrame) -> DataFrame:
    """Findings per report by severity and by class (impact, category or issue type)."""
    flat = flat_findings(findings)
    facets = flat.select(
        "report",
        F.inline(F.array(
            F.struct(F.lit("severity").alias("facet"), F.col("severity").alias("value")),
            F.struct(F.lit("class").alias("facet"), F.col("class").alias("value")),
        )),
    )
    return facets.groupBy("report", "facet", "value").agg(F.count(F.lit(1)).alias("findings"))


def filter_report(report_rows: DataFrame, field: str, value: str) -> DataFrame:
    """Clusters of a flat report having any finding whose ``field`` equals ``value``, with capped savings."""
    hits = report_rows.where(F.col(field) == F.lit(value))
    return hits.groupBy("cluster_id").agg(F.max("capped_savings").alias("capped_savings"))


def rank_report(findings: DataFrame, include_no_issues: bool = False) -> DataFrame:
    """Clusters of each report in its default order: finding count (spark_config) or capped savings.

    With ``include_no_issues`` clusters without findings are ranked too (their
    sort value is 0). Ties go to the earlier-listed cluster. Ranks come from a distributed global
    numbering, not a per-report window, so a report of millions of clusters is
    not sorted in one task.
    """
    rows = (findings if include_no_issues else flagged(findings)).select(
        "report", "cluster_id", "list_pos",
        F.when(F.col("report") == "spark_config", F.size("findings").cast("double"))
        .otherwise(F.coalesce(F.col("capped_savings"), F.lit(0.0))).alias("sort_value"),
    )
    ranked = global_row_number(rows, ["report"], [F.col("sort_value").desc(), F.col("list_pos").asc(),
                                                  F.col("cluster_id").asc()], name="rank")
    return ranked.select("report", "cluster_id", "sort_value", "rank")


def segment_advice(oversized: DataFrame, schedule: DataFrame) -> DataFrame:
    """Label sizing and schedule advice rows with the segments used to filter them."""
    size = oversized.select(
        F.lit("oversized").alias("source"), "cluster_id", F.lit("size").alias("segment_type"),
        F.when(F.col("workers") >= 20, F.lit("oversized"))
        .when(F.col("workers") >= 10, F.lit("underutilized")).alias("segment"),
    ).where(F.col("segment").isNotNull())
    idle = F.col("idle_minutes_per_day")
    name = F.lower(F.coalesce(F.col("cluster_name"), F.lit("")))
    sched = schedule.select(
        F.lit("schedule").alias("source"), "cluster_id",
        F.inline(F.array(
            F.struct(F.lit("termination").alias("segment_type"),
                     F.when(F.col("rule_id") == "R6.1", F.lit("none")).otherwise(F.lit("configured")).alias("segment")),
            F.struct(F.lit("idle").alias("segment_type"),
                     F.when(idle > 120, F.lit("high")).when(idle >= 60, F.lit("medium"))
                     .otherwise(F.lit("low")).alias("segment")),
            F.struct(F.lit("name").alias("segment_type"),
                     F.when(name.startswith("dlt-"), F.lit("dlt")).when(name.startswith("job-"), F.lit("job"))
                     .otherwise(F.lit("other")).alias("segment")),
        )),
    )
    return size.unionByName(sched)


def segment_counts(segments: DataFrame) -> DataFrame:
    """Advice rows per (source, segment type, segment)."""
    return segments.groupBy("source", "segment_type", "segment").agg(F.count(F.lit(1)).alias("rows"))


def all_views(findings: DataFrame, reports: tuple[str, ...]) -> DataFrame:
    """Severity counts, totals, facets and ranks of reports in one long table.

    ``view`` is severity_counts, totals, facets or rank; ``cluster_id`` is null in the fleet-wide ones.
    """
    nobody = F.lit(None).cast("string").alias("cluster_id")

    def long(df: DataFrame, view: str, cluster, columns: list[str]) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns))
        return df.select("report", F.lit(view).alias("view"), cluster, F.inline(pairs))

    facets = finding_facets(findings).select("report", F.lit("facets").alias("view"), nobody, F.concat_ws(":", "facet", "value").alias("name"),
                                             F.col("findings").cast("double").alias("value"))
    return (long(report_severity_counts(findings), "severity_counts", F.col("cluster_id"), ["high_count", "medium_count", "findings"])
            .unionByName(long(report_totals(findings, reports), "totals", nobody, ["clusters", "findings", "feature_clusters", "avg_capped_savings"]))
            .unionByName(facets)
            .unionByName(long(rank_report(findings), "rank", F.col("cluster_id"), ["rank", "sort_value"])))


def worker_category() -> Column:
    """The worker category that a cluster's ``node_type_id`` belongs to by its name."""
    def fits(fragments: str) -> str:
        return "(" + " OR ".join(f"contains(lower(node_type_id), '{f.lower()}')" for f in fragments.split()) + ")"

    by_cloud = {cloud: "CASE " + " ".join(f"WHEN {fits(f)} THEN '{name}'" for name, f in categories.items()) + " END" for cloud, categories in WORKER_CATEGORIES.items()}
    return F.expr(f"coalesce(CASE {C.CLOUD_SQL} WHEN 'azure' THEN {by_cloud['azure']} WHEN 'gcp' THEN {by_cloud['gcp']} ELSE {by_cloud['aws']} END, 'unknown')")


def advice_breakdown(clusters: DataFrame, segments: DataFrame) -> DataFrame:
    """Clusters by worker category, and job-compute recommendations by target and reason segment."""
    facets = segments.select(F.inline(F.array(*(F.struct(F.lit(name).alias("facet"), F.col(f"{name}_segment").alias("value")) for name in ("target", "reason")))))
    categories = clusters.select(F.lit("worker_category").alias("facet"), worker_category().alias("value"))
    return facets.where("value IS NOT NULL").unionByName(categories).groupBy("facet", "value").agg(F.count("*").alias("rows"))


def spot_details(clusters: DataFrame) -> DataFrame:
    """How each cluster buys its machines, beside its cost findings. Only its own cloud's attributes count."""
    def of(cloud: str, value: str) -> str:
        return f"CASE WHEN _cloud = '{cloud}' THEN {value} END"

    spot = (f"coalesce(CASE _cloud WHEN 'aws' THEN aws_attributes.availability IN {R.SPOT_AWS} WHEN 'azure' THEN azure_attributes.availability IN {R.SPOT_AZURE} "
            "WHEN 'gcp' THEN gcp_attributes.use_preemptible_executors END, false)")
    return R.prepare(clusters).withColumn("_findings", F.expr(R.rule_array_sql(R.cost_rules()))).select(
        "cluster_id", F.col("_cloud").alias("cloud"), F.expr(spot).alias("uses_spot"), F.expr(of("aws", "aws_attributes.spot_bid_price_percent")).alias("spot_bid_price"),
        F.expr(f"coalesce({of('aws', 'aws_attributes.first_on_demand')}, {of('azure', 'azure_attributes.first_on_demand')})").alias("first_on_demand"),
        F.expr(of("aws", "aws_attributes.zone_id")).alias("availability_zone"), F.expr(of("aws", "aws_attributes.ebs_volume_type")).alias("ebs_volume_type"),
        F.size("_findings").cast("long").alias("findings"), F.expr(R.capped_sql("_findings", "savings_percent", "90", "0")).cast("int").alias("capped_savings"))
