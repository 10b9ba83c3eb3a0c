"""Named advice jobs: idle and sizing advice, configuration audits and their views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import advice as A
from fleetscope.operators import node_types, recommendations
from fleetscope.operators import reports as RP
from fleetscope.operators import rules as R
from fleetscope.plans._common import prepare, selected
from fleetscope.settings import DEFAULT, Settings
from fleetscope.sources.tables import read_clusters, read_table


def _clusters(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """The inventory, optionally restricted to selected clusters (an empty selection means all)."""
    return selected(read_clusters(spark, tables_dir), cluster_ids)


def idle_clusters(spark: SparkSession, tables_dir: str, cluster_ids=(), as_of=None, minutes: int | None = None,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Running clusters idle for 30+ minutes and the DBU they waste, largest first."""
    as_of = prepare(spark, as_of)
    return A.idle_clusters(_clusters(spark, tables_dir, cluster_ids), as_of, minutes, settings).orderBy(
        "wasted_dbu", ascending=False)


def idle_cost_alerts(spark: SparkSession, tables_dir: str, cluster_ids=(), as_of=None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """The ten idle running clusters wasting the most money."""
    as_of = prepare(spark, as_of)
    return A.idle_cost_alerts(A.idle_clusters(_clusters(spark, tables_dir, cluster_ids), as_of, settings=settings),
                              settings=settings)


def general_advice(spark: SparkSession, tables_dir: str, cluster_ids=(), as_of=None) -> DataFrame:
    """Five general configuration rules, one row per finding."""
    as_of = prepare(spark, as_of)
    return A.general_advice(_clusters(spark, tables_dir, cluster_ids), as_of)


def oversized_clusters(spark: SparkSession, tables_dir: str, cluster_ids=(), min_workers: int | None = None,
                       settings: Settings = DEFAULT) -> DataFrame:
    """Clusters with 10+ workers and the saving from halving them."""
    prepare(spark)
    return A.oversized_clusters(_clusters(spark, tables_dir, cluster_ids), min_workers, settings)


def user_consolidation(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Per creator with 3+ clusters, a cluster to consolidate onto."""
    prepare(spark)
    return A.user_consolidation(_clusters(spark, tables_dir, cluster_ids)).drop("first_pos")


def always_on_clusters(spark: SparkSession, tables_dir: str, cluster_ids=(),
                       settings: Settings = DEFAULT) -> DataFrame:
    """Always-on running clusters with monthly cost and savings from job compute."""
    prepare(spark)
    return A.always_on_clusters(_clusters(spark, tables_dir, cluster_ids), settings).drop("list_pos")


def similar_clusters(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Pairs of large interactive clusters that share node type and runtime."""
    prepare(spark)
    return A.similar_clusters(_clusters(spark, tables_dir, cluster_ids)).drop("source_pos")


def job_recommendations(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """The ordered, capped list of job-compute recommendations."""
    prepare(spark)
    return A.job_recommendations(_clusters(spark, tables_dir, cluster_ids))


def schedule_advice(spark: SparkSession, tables_dir: str, cluster_ids=(),
                    settings: Settings = DEFAULT) -> DataFrame:
    """Daily idle estimate from termination settings; recommends 60 minutes."""
    prepare(spark)
    return A.schedule_advice(_clusters(spark, tables_dir, cluster_ids), settings).drop("cluster_name")


def optimization_summary(spark: SparkSession, tables_dir: str, cluster_ids=(),
                         settings: Settings = DEFAULT) -> DataFrame:
    """Fleet-wide recommendation counts and monthly savings."""
    prepare(spark)
    return A.optimization_summary(_clusters(spark, tables_dir, cluster_ids), settings)


def consolidation_candidates(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Running clusters of different users sharing one configuration."""
    prepare(spark)
    return A.consolidation_candidates(_clusters(spark, tables_dir, cluster_ids))


def spark_config_report(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Ten Spark configuration rules, one row per finding."""
    prepare(spark)
    report = R.spark_config_report(_clusters(spark, tables_dir, cluster_ids))
    return report.select("cluster_id", "rule_id", "impact", "severity")


def cost_report(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Nine cost rules with savings percent and a capped total."""
    prepare(spark)
    return R.cost_report(_clusters(spark, tables_dir, cluster_ids)).drop("list_pos")


def autoscaling_report(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Eight autoscaling rules with savings percent and a capped total."""
    prepare(spark)
    return R.autoscaling_report(_clusters(spark, tables_dir, cluster_ids)).drop("list_pos")


def node_type_catalog(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Every cloud and instance type in the fleet with category, vCPUs, GPUs and generation."""
    prepare(spark)
    return node_types.node_type_catalog(_clusters(spark, tables_dir, cluster_ids))


def node_type_report(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Six node-type rules with savings percent and a capped total."""
    prepare(spark)
    return node_types.node_type_report(_clusters(spark, tables_dir, cluster_ids)).drop("list_pos")


def report_severity_counts(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """High and medium findings per report and cluster."""
    prepare(spark)
    return RP.report_severity_counts(RP.report_findings(_clusters(spark, tables_dir, cluster_ids)))


def report_totals(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Headline totals per advice report."""
    prepare(spark)
    return RP.report_totals(RP.report_findings(_clusters(spark, tables_dir, cluster_ids)))


def finding_facets(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Findings per report by severity and by class."""
    prepare(spark)
    return RP.finding_facets(RP.report_findings(_clusters(spark, tables_dir, cluster_ids)))


def rank_report(spark: SparkSession, tables_dir: str, cluster_ids=(), include_no_issues: bool = False) -> DataFrame:
    """Clusters of each report ranked by its default order (clusters without findings on request)."""
    prepare(spark)
    return RP.rank_report(RP.report_findings(_clusters(spark, tables_dir, cluster_ids)), include_no_issues)


def filter_report(spark: SparkSession, tables_dir: str, cluster_ids=(), field: str = "severity",
                  value: str = "high") -> DataFrame:
    """Clusters of the cost report with a high-severity finding."""
    prepare(spark)
    rows = R.cost_report(_clusters(spark, tables_dir, cluster_ids))
    return RP.filter_report(rows, field, value).select("cluster_id", "capped_savings")


def segment_advice(spark: SparkSession, tables_dir: str, cluster_ids=(),
                   settings: Settings = DEFAULT) -> DataFrame:
    """Sizing and schedule advice rows labelled with their segments."""
    prepare(spark)
    clusters = _clusters(spark, tables_dir, cluster_ids)
    return RP.segment_advice(A.oversized_clusters(clusters, settings=settings),
                             A.schedule_advice(clusters, settings))


def segment_counts(spark: SparkSession, tables_dir: str, cluster_ids=(),
                   settings: Settings = DEFAULT) -> DataFrame:
    """Advice rows in each segment."""
    return RP.segment_counts(segment_advice(spark, tables_dir, cluster_ids, settings=settings))


def node_type_report_views(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """The node type report's severity counts, totals, facets and ranking as (view, cluster, name, value) rows."""
    prepare(spark)
    return RP.all_views(node_types.node_type_findings(_clusters(spark, tables_dir, cluster_ids)), ("node_types",))


def recommended_settings(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Every Spark and autoscaling finding as the setting to change, its present and its recommended value."""
    prepare(spark)
    return recommendations.recommended_settings(_clusters(spark, tables_dir, cluster_ids))


def job_advice_segments(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Every job-compute recommendation with its target and reason segments."""
    prepare(spark)
    return recommendations.job_advice_segments(_clusters(spark, tables_dir, cluster_ids))


def recommended_cost_settings(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Every finding of the cost report as the setting to change, its present and its recommended value."""
    prepare(spark)
    return recommendations.recommended_settings(_clusters(spark, tables_dir, cluster_ids), R.cost_rules())


def spot_details(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Spot use, bid price, on-demand nodes, zone and volume type of every cluster, beside its cost findings."""
    prepare(spark)
    return RP.spot_details(_clusters(spark, tables_dir, cluster_ids))


def advice_breakdown(spark: SparkSession, tables_dir: str, cluster_ids=()) -> DataFrame:
    """Clusters by worker category and job-compute recommendations by target and reason."""
    prepare(spark)
    clusters = _clusters(spark, tables_dir, cluster_ids)
    return RP.advice_breakdown(clusters, recommendations.job_advice_segments(clusters))


def auto_stop_plan(spark: SparkSession, tables_dir: str, as_of=None, settings: Settings = DEFAULT) -> DataFrame:
    """Which running clusters to stop because none of their nodes has been busy for half an hour."""
    as_of = prepare(spark, as_of)
    return A.auto_stop_plan(read_clusters(spark, tables_dir), read_table(spark, tables_dir, "activity_metrics"), as_of, settings)
