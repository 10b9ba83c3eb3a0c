"""What to do about findings: the setting to change and its new value, and the segments of job advice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators import advice as A
from fleetscope.operators import rules as R

LOW, HIGH = "coalesce(autoscale.min_workers, 0)", "coalesce(autoscale.max_workers, 0)"
AUTOSCALE = "concat_ws('-', {}, {})".format

# Rule -> (setting, its present value, value to set), the values as SQL text.
# A setting that starts with "spark." is read from the cluster's Spark configuration.
CHANGES = {
    "R7.1": [(R.AQE, None, "'true'")],
    "R7.2": [(R.AQE_COALESCE, None, "'true'")],
    "R7.3": [(R.AQE_SKEW, None, "'true'")],
    "R7.4": [(R.SHUFFLE_PARTITIONS, None, "'200'")],
    "R7.5": [(R.SHUFFLE_PARTITIONS, None, "'200'")],
    "R7.6": [(R.BROADCAST_THRESHOLD, None, "'10485760'")],
    "R7.7": [("spark_version", "spark_version", "'14.3.x-photon-scala2.12'")],
    "R7.8": [(R.DRIVER_MEMORY, None, f"try_element_at(spark_conf, '{R.EXECUTOR_MEMORY}')")],
    "R7.9": [(R.DELTA_AUTO_OPTIMIZE, None, "'true'")],
    "R7.10": [(R.DYNAMIC_ALLOCATION, None, "'true'")],
    "R8.1": [("aws_attributes.availability", "aws_attributes.availability", "'SPOT_WITH_FALLBACK'"), ("aws_attributes.first_on_demand", "aws_attributes.first_on_demand", "'1'")],
    "R8.2": [("aws_attributes.first_on_demand", "aws_attributes.first_on_demand", "'1'")],
    "R8.3": [("aws_attributes.ebs_volume_type", "aws_attributes.ebs_volume_type", "'THROUGHPUT_OPTIMIZED_HDD'")],
    "R8.4": [("azure_attributes.availability", "azure_attributes.availability", "'SPOT_WITH_FALLBACK_AZURE'"), ("azure_attributes.first_on_demand", "azure_attributes.first_on_demand", "'1'")],
    "R8.5": [("gcp_attributes.use_preemptible_executors", "gcp_attributes.use_preemptible_executors", "'true'")],
    "R8.6": [("node_type_id", "node_type_id", "'r5, r6i, c5, c6i'")],
    "R8.7": [("node_type_id", "node_type_id", "'4xlarge, 8xlarge'")],
    "R8.8": [("autoscale.min_workers", "autoscale.min_workers", "'1-2'")],
    "R8.9": [("autoscale", "range", AUTOSCALE("1", "_w"))],
    "R9.1": [("autoscale", "range", AUTOSCALE(f"{LOW} + ({HIGH} - {LOW}) DIV 4", f"{LOW} + ({HIGH} - {LOW}) DIV 2"))],
    "R9.2": [("num_workers", "num_workers", HIGH), ("autoscale", "range", AUTOSCALE(f"{LOW} DIV 2", f"2 * {HIGH}"))],
    "R9.3": [("autoscale.min_workers", "autoscale.min_workers", "'1-2'")],
    "R9.4": [("autoscale.min_workers", "autoscale.min_workers", "'1'")],
    "R9.5": [("autoscale.min_workers", "autoscale.min_workers", "'0'")],
    "R9.6": [("autoscale", "range", AUTOSCALE("1", "num_workers"))],
    "R9.7": [("autotermination_minutes", "autotermination_minutes", "'60-120'")],
    "R9.8": [("autotermination_minutes", "autotermination_minutes", "'60-120'")],
}
PRESENT_RANGE = "concat(autoscale.min_workers, '-', autoscale.max_workers)"


def recommended_settings(clusters: DataFrame, rules: list[R.Rule] | None = None) -> DataFrame:
    """Every finding of ``rules`` (the Spark and autoscaling audits) as a setting, its present and its recommended value."""
    changes = []
    for rule in R.spark_config_rules() + R.autoscaling_rules() if rules is None else rules:
        for setting, present, value in CHANGES[rule.rule_id]:
            current = f"try_element_at(spark_conf, '{setting}')" if present is None else PRESENT_RANGE if present == "range" else present
            changes.append(R.Rule(rule.rule_id, rule.condition, {
                "setting": f"'{setting}'", "current_value": f"CAST({current} AS STRING)", "recommended_value": f"CAST({value} AS STRING)"}))
    return R.prepare(clusters).select("cluster_id", F.inline(F.expr(R.rule_array_sql(changes))))


def job_advice_segments(clusters: DataFrame) -> DataFrame:
    """Every job-compute recommendation of the fleet with the segments used to filter them."""
    states = clusters.select(F.col("cluster_id").alias("known_id"), "state")
    consolidate = A.user_consolidation(clusters).join(states, F.col("source_cluster_id") == F.col("known_id"), "left").select(
        F.lit("consolidate").alias("kind"), "source_cluster_id", "target_cluster_id", F.lit("existing").alias("target_segment"),
        F.when(F.col("state") == "TERMINATED", "consolidation").alias("reason_segment"))
    always = A.always_on_clusters(clusters).select(
        F.lit("always_on").alias("kind"), F.col("cluster_id").alias("source_cluster_id"), "target_cluster_id",
        F.lit("serverless").alias("target_segment"), F.lit("no-autoterminate").alias("reason_segment"))
    similar = A.similar_clusters(clusters).select(
        F.lit("similar").alias("kind"), "source_cluster_id", "target_cluster_id", F.lit("existing").alias("target_segment"), F.lit("similar").alias("reason_segment"))
    return consolidate.unionByName(always).unionByName(similar)
