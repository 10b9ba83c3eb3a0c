"""Clusters against the constraints of their policies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.operators.policies import policy_attributes


def _settings(clusters: DataFrame) -> tuple[F.Column, F.Column]:
    """The cluster's settings by path as text, and whether ``path`` names a single value at all.

    A path is a column, or a column and a struct field or map key behind the first dot.
    """
    single, maps, values = [], [], []
    for field in clusters.schema:
        if isinstance(field.dataType, T.MapType):
            maps.append(field.name)
            entries = F.expr(f"transform(map_entries({field.name}), e -> named_struct('key', concat('{field.name}.', e.key), 'value', CAST(e.value AS STRING)))")
            values.append(F.coalesce(entries, F.array().cast("array<struct<key: string, value: string>>")))
        elif isinstance(field.dataType, T.StructType):
            inner = [f.name for f in field.dataType if not isinstance(f.dataType, (T.MapType, T.StructType, T.ArrayType))]
            single += [f"{field.name}.{name}" for name in inner]
        elif not isinstance(field.dataType, T.ArrayType):
            single.append(field.name)
    values.append(F.array(*(F.struct(F.lit(path).alias("key"), F.col(path).cast("string").alias("value")) for path in single)))
    path = F.col("path")
    known = path.isin(single)
    for name in maps:
        known = known | path.startswith(f"{name}.")
    return F.map_from_entries(F.concat(*values)), known


def policy_compliance(clusters: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per constraint of its policy that a cluster does not meet.

    A policy's constraints travel as one array, so each cluster joins one row however many
    constraints it has to meet.
    """
    constraint = F.try_parse_json("constraint_json")
    rules = policy_attributes(policies).where(F.col("constraint_type").isin("fixed", "allowlist", "range")).select(
        "policy_id", F.struct(
            "path", "constraint_type", F.try_variant_get(constraint, "$.value", "string").alias("value"),
            F.try_variant_get(constraint, "$.values", "array<string>").alias("values"),
            F.try_variant_get(constraint, "$.minValue", "double").alias("low"), F.try_variant_get(constraint, "$.maxValue", "double").alias("high")).alias("rule"))
    by_policy = rules.groupBy("policy_id").agg(F.collect_list("rule").alias("rules"))
    settings, known = _settings(clusters)
    checked = (clusters.select("cluster_id", "policy_id", settings.alias("settings")).join(by_policy, "policy_id")
               .select("cluster_id", "policy_id", "settings", F.inline("rules")).where(known)
               .withColumn("actual", F.try_element_at("settings", F.col("path"))))
    number = F.expr("try_cast(actual AS DOUBLE)")
    met = (F.when(F.col("constraint_type") == "fixed", F.col("value").isNull() | (F.col("actual") == F.col("value")))
           .when(F.col("constraint_type") == "allowlist", F.col("values").isNull() | F.array_contains("values", F.col("actual")))
           .otherwise(number.isNotNull() & (F.col("low").isNull() | (number >= F.col("low"))) & (F.col("high").isNull() | (number <= F.col("high")))))
    return checked.where(~F.coalesce(met, F.lit(False))).select(
        "cluster_id", "policy_id", "path", "constraint_type", "actual", F.when(F.col("actual").isNull(), "missing").otherwise("mismatch").alias("problem"))
