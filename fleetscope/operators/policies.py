"""Cluster policy jobs: listings, flattened definitions and policy membership.

Policies are a small dimension; joins against the inventory are plain equi-joins
and Spark's size-checked broadcast (or AQE at run time) picks the strategy.
Membership counts are aggregated on the inventory side first, so a policy used
by millions of clusters is reduced map-side before it meets the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import columns as C
from fleetscope.functions.json import json_object
from fleetscope.operators.inventory import cluster_summary_expr


def policy_name() -> F.Column:
    return C.display_name("name", "Unnamed Policy")


def list_policies(policies: DataFrame) -> DataFrame:
    """One row per policy with defaulted name and flag and a creation timestamp, by name."""
    return policies.select(
        "policy_id",
        policy_name().alias("name"),
        F.coalesce("is_default", F.lit(False)).alias("is_default"),
        F.timestamp_millis("created_at_timestamp").alias("created_at"),
        "creator_user_name",
        "description",
    ).orderBy("name", "policy_id")


def policy_attributes(policies: DataFrame) -> DataFrame:
    """One row per constrained attribute path of each policy definition.

    The definition is parsed as a JSON object into a map of VARIANT values, so
    each constraint keeps its JSON type: ``hidden`` counts only when it is a
    real boolean. Null, empty, invalid or non-object definitions give no rows.
    """
    parsed = policies.select(
        "policy_id",
        json_object(F.col("definition")).alias("attrs"),
    )
    flat = parsed.select("policy_id", F.explode("attrs").alias("path", "constraint"))
    hidden = F.variant_get("constraint", "$.hidden", "variant")
    is_bool = F.schema_of_variant(hidden) == F.lit("BOOLEAN")
    return flat.select(
        "policy_id",
        "path",
        F.try_variant_get("constraint", "$.type", "string").alias("constraint_type"),
        F.when(is_bool, F.try_variant_get("constraint", "$.hidden", "boolean")).otherwise(F.lit(False)).alias("hidden"),
        F.to_json("constraint").alias("constraint_json"),
    )


def policy_details(policies: DataFrame) -> DataFrame:
    """One row per policy with its definition as a map of attribute path to constraint JSON.

    Null, empty, invalid or non-object definitions give an empty map.
    """
    parsed = json_object(F.col("definition"))
    as_text = F.transform_values(parsed, lambda _, v: F.to_json(v))
    return policies.select(
        "policy_id",
        policy_name().alias("name"),
        "description",
        F.coalesce(as_text, F.create_map().cast("map<string,string>")).alias("constraints"),
        F.coalesce(F.size(parsed), F.lit(0)).cast("int").alias("attributes"),
    ).select("policy_id", "name", "description", F.col("constraints").alias("definition"),
             F.when(F.col("attributes") < 0, 0).otherwise(F.col("attributes")).cast("int").alias("attributes"))


def policies_in_use(policies: DataFrame, clusters: DataFrame, cluster_ids=()) -> DataFrame:
    """Policies used by at least one selected cluster (empty selection means all)."""
    users = clusters
    if cluster_ids:
        users = users.where(F.col("cluster_id").isin(list(cluster_ids)))
    used = users.select("policy_id").where(F.col("policy_id").isNotNull()).distinct()
    return policies.join(used, "policy_id", "left_semi").select("policy_id", policy_name().alias("name"))


def policy_usage(policies: DataFrame, clusters: DataFrame) -> DataFrame:
    """Clusters and running clusters governed by each policy; 0 when unused."""
    counts = clusters.where(F.col("policy_id").isNotNull()).groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("cluster_count"),
        F.count_if(C.state_is("RUNNING")).alias("running_count"),
    )
    return policies.join(counts, "policy_id", "left").select(
        "policy_id",
        policy_name().alias("name"),
        F.coalesce("cluster_count", F.lit(0).cast("long")).alias("cluster_count"),
        F.coalesce("running_count", F.lit(0).cast("long")).alias("running_count"),
    )


def policy_members(policies: DataFrame, clusters: DataFrame, as_of) -> DataFrame:
    """Flat (policy, member cluster) rows with the member's summary fields."""
    members = clusters.select(
        "policy_id",
        *[cluster_summary_expr(c, as_of) for c in
          ("cluster_id", "cluster_name", "state", "uptime_minutes", "estimated_dbu_per_hour")],
    )
    return members.join(policies.select("policy_id"), "policy_id", "inner").select(
        "policy_id", "cluster_id", "cluster_name", "state", "uptime_minutes", "estimated_dbu_per_hour")


def clusters_with_policy_names(clusters: DataFrame, policies: DataFrame) -> DataFrame:
    """Every cluster with its policy's name; null without a (known) policy."""
    names = policies.select("policy_id", policy_name().alias("policy_name"))
    return clusters.select("cluster_id", "policy_id").join(names, "policy_id", "left").select(
        "cluster_id", "policy_id", "policy_name")


def clusters_without_policy(clusters: DataFrame, policies: DataFrame) -> DataFrame:
    """Clusters with no policy ('none') or a policy id that matches none ('unknown_policy')."""
    known = policies.select("policy_id", F.lit(True).alias("_known"))
    rows = clusters.select("cluster_id", "policy_id", "state").join(known, "policy_id", "left")
    missing = F.col("policy_id").isNull() | (F.col("policy_id") == "")
    reason = F.when(missing, F.lit("none")).when(F.col("_known").isNull(), F.lit("unknown_policy"))
    return rows.select("cluster_id", "policy_id", "state", reason.alias("reason")).where(F.col("reason").isNotNull())
