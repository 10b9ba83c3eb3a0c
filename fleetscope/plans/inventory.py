"""Named inventory, event, policy and utilisation jobs over a tables directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.operators import compliance
from fleetscope.operators import events as E
from fleetscope.operators import inventory as I
from fleetscope.operators import policies as P
from fleetscope.operators import utilization as U
from fleetscope.operators import workspaces
from fleetscope.plans._common import only, prepare
from fleetscope.session import work_dir
from fleetscope.settings import DEFAULT, Settings
from fleetscope.sources.tables import (read_clusters, read_events, read_metrics, read_policies, read_table, read_usage,
                                       read_utilization)


def cluster_summary(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One summary row per cluster: normalised name, state, source, uptime, hourly DBU."""
    as_of = prepare(spark, as_of)
    return I.cluster_summary(read_clusters(spark, tables_dir), as_of)


def cluster_detail(spark: SparkSession, tables_dir: str, as_of=None, cluster_id: str | None = None) -> DataFrame:
    """The summary plus configuration maps, termination reason and cloud (one cluster or all)."""
    as_of = prepare(spark, as_of)
    return I.cluster_detail(only(read_clusters(spark, tables_dir), "cluster_id", cluster_id), as_of)


def cluster_search(spark: SparkSession, tables_dir: str, cluster_ids=(), state: str | None = "RUNNING",
                   policy_id: str | None = None, search: str | None = "A") -> DataFrame:
    """Running clusters whose id contains 'a' in any case (the default search)."""
    prepare(spark)
    return I.cluster_search(read_clusters(spark, tables_dir), cluster_ids, state, policy_id, search)


def classify_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload type, cloud, Photon use and nominal workers per cluster."""
    prepare(spark)
    return I.classify_clusters(read_clusters(spark, tables_dir))


def list_clusters(spark: SparkSession, tables_dir: str, as_of=None, limit: int | None = None,
                  state: str | None = None, cluster_ids=(), settings: Settings = DEFAULT) -> DataFrame:
    """The first 100 clusters by state rank, then name (optionally one state or a selection)."""
    as_of = prepare(spark, as_of)
    return I.list_clusters(read_clusters(spark, tables_dir), as_of, limit, state, cluster_ids, settings=settings)


def fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet counts by state, running workers and running hourly DBU."""
    prepare(spark)
    return I.fleet_summary(read_clusters(spark, tables_dir))


def workspace_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet inventory re-assembled from its workspaces, with normalised URLs."""
    prepare(spark)
    return I.workspace_union(read_clusters(spark, tables_dir))


def events_normalized(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Cluster events with defaults for missing time, type and details."""
    as_of = prepare(spark, as_of)
    return E.events_normalized(read_events(spark, tables_dir), as_of)


def recent_events(spark: SparkSession, tables_dir: str, as_of=None, limit: int | None = None,
                  settings: Settings = DEFAULT, cluster_id: str | None = None) -> DataFrame:
    """Each cluster's 50 newest events (one cluster or all)."""
    as_of = prepare(spark, as_of)
    events = only(read_events(spark, tables_dir), "cluster_id", cluster_id)
    return E.recent_events(E.events_normalized(events, as_of), limit, settings)


def list_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies with defaulted name and flag, by name."""
    prepare(spark)
    return P.list_policies(read_policies(spark, tables_dir))


def policy_attributes(spark: SparkSession, tables_dir: str, policy_id: str | None = None) -> DataFrame:
    """One row per constrained attribute path of every policy (or of one)."""
    prepare(spark)
    return P.policy_attributes(only(read_policies(spark, tables_dir), "policy_id", policy_id))


def policy_details(spark: SparkSession, tables_dir: str, policy_id: str | None = None) -> DataFrame:
    """Each policy with its parsed definition (attribute path -> constraint JSON)."""
    prepare(spark)
    return P.policy_details(only(read_policies(spark, tables_dir), "policy_id", policy_id))


def policies_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policies used by at least one cluster."""
    prepare(spark)
    return P.policies_in_use(read_policies(spark, tables_dir), read_clusters(spark, tables_dir))


def policy_usage(spark: SparkSession, tables_dir: str, policy_id: str | None = None) -> DataFrame:
    """Member and running-member counts per policy, unused policies included (one policy or all)."""
    prepare(spark)
    return P.policy_usage(only(read_policies(spark, tables_dir), "policy_id", policy_id),
                          only(read_clusters(spark, tables_dir), "policy_id", policy_id))


def policy_members(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each policy's member clusters with their summary fields."""
    as_of = prepare(spark, as_of)
    return P.policy_members(read_policies(spark, tables_dir), read_clusters(spark, tables_dir), as_of)


def clusters_with_policy_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cluster with its policy's name."""
    prepare(spark)
    return P.clusters_with_policy_names(read_clusters(spark, tables_dir), read_policies(spark, tables_dir))


def clusters_without_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters with no policy or a policy that no longer exists."""
    prepare(spark)
    return P.clusters_without_policy(read_clusters(spark, tables_dir), read_policies(spark, tables_dir))


def utilization_history(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30,
                        cluster_id: str | None = None) -> DataFrame:
    """Daily utilisation rows of the last 30 days with defaults (one cluster or all)."""
    as_of = prepare(spark, as_of)
    return U.utilization_history(only(read_utilization(spark, tables_dir), "cluster_id", cluster_id), as_of, days)


def efficiency_scores(spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Efficiency score and flags for every daily utilisation row."""
    prepare(spark)
    return U.efficiency_scores(read_utilization(spark, tables_dir), settings)


def utilization_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving average of each cluster's daily efficiency score."""
    prepare(spark)
    return U.utilization_moving_average(read_utilization(spark, tables_dir))


def policy_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cluster setting that breaks a constraint of the cluster's policy."""
    prepare(spark)
    return compliance.policy_compliance(read_clusters(spark, tables_dir), read_policies(spark, tables_dir))


def collect_utilization(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Compute each cluster's daily efficiency, store it as a table partitioned by day and return its rows.

    Days that the table at ``path`` has already are replaced, others stay.
    """
    prepare(spark)
    out = path or work_dir(spark, "utilization")
    U.collected_utilization(read_metrics(spark, tables_dir), read_usage(spark, tables_dir)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("metric_date").parquet(out)
    return spark.read.schema(U.COLLECTED_SCHEMA).parquet(out).select(*U.COLLECTED_COLUMNS)


def workspace_inventory_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current clusters of every workspace from its listing pages; failing workspaces are marked."""
    prepare(spark)
    return workspaces.workspace_inventory(read_table(spark, tables_dir, "workspace_listings"))


def failed_workspaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workspaces whose newest listing failed, with the reason and the time of the last good one."""
    prepare(spark)
    return workspaces.failed_workspaces(read_table(spark, tables_dir, "workspace_listings"))


def cluster_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which configuration every listed cluster had from when to when."""
    prepare(spark)
    return workspaces.cluster_history(read_table(spark, tables_dir, "workspace_listings"))
