"""Inventory jobs: per-cluster summaries, classification, search, listing, fleet totals.

All of these are narrow projections over the cluster snapshot, so they run as
one scan and whole-stage-codegen projection; only ordering and totals shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions import columns as C
from fleetscope.functions.instants import epoch_micros
from fleetscope.settings import DEFAULT, STATES, Settings

SUMMARY_COLUMNS = [
    "cluster_id", "cluster_name", "state", "cluster_source", "creator_user_name", "policy_id",
    "spark_version", "node_type_id", "driver_node_type_id", "num_workers", "min_workers",
    "max_workers", "autotermination_minutes", "start_time", "uptime_minutes", "estimated_dbu_per_hour",
]


def _as_of_ms(as_of) -> int:
    return epoch_micros(as_of) // 1000


def uptime_minutes_sql(as_of) -> str:
    """Whole minutes since start for clusters that are up; 0 otherwise."""
    return (f"CASE WHEN coalesce(state IN ('RUNNING', 'RESIZING', 'RESTARTING'), false) "
            f"AND start_time IS NOT NULL AND start_time <> 0 "
            f"THEN CAST(floor(({_as_of_ms(as_of)}L - start_time) / 60000.0D) AS BIGINT) ELSE 0L END")


def uptime_minutes(as_of) -> F.Column:
    return F.expr(uptime_minutes_sql(as_of))


ESTIMATED_DBU_SQL = (f"CASE WHEN coalesce(state IN ('RUNNING', 'RESIZING'), false) "
                     f"THEN ({C.WORKERS_EXACT_SQL}) + 1.0D ELSE 0.0D END")


def estimated_dbu_per_hour() -> F.Column:
    return F.expr(ESTIMATED_DBU_SQL)


def cluster_summary(clusters: DataFrame, as_of) -> DataFrame:
    """One row per cluster with normalised name, state and source, uptime and hourly DBU."""
    return clusters.select(*[cluster_summary_expr(c, as_of) for c in SUMMARY_COLUMNS])


def termination_text() -> F.Column:
    """Code, type and sorted key=value parameters joined with ' - '; null with no parts."""
    reason = F.col("termination_reason")
    params = F.transform(
        F.array_sort(F.coalesce(F.map_entries(reason.getField("parameters")),
                                F.array().cast("array<struct<key:string,value:string>>"))),
        lambda e: F.concat(e.getField("key"), F.lit("="), F.coalesce(e.getField("value"), F.lit(""))),
    )
    head = F.array_compact(F.array(
        F.nullif(reason.getField("code"), F.lit("")),
        F.nullif(reason.getField("type"), F.lit("")),
    ))
    parts = F.concat(head, params)
    return F.when(reason.isNull() | (F.size(parts) == 0), F.lit(None).cast("string")).otherwise(
        F.array_join(parts, " - ")
    )


def cluster_detail(clusters: DataFrame, as_of) -> DataFrame:
    """The summary plus configuration maps, termination reason text and cloud."""
    empty_map = F.create_map().cast("map<string,string>")
    return clusters.select(
        *[cluster_summary_expr(c, as_of) for c in SUMMARY_COLUMNS],
        termination_text().alias("termination_reason"),
        F.coalesce("spark_conf", empty_map).alias("spark_conf"),
        F.coalesce("custom_tags", empty_map).alias("custom_tags"),
        F.coalesce("spark_env_vars", empty_map).alias("spark_env_vars"),
        F.coalesce("init_scripts", F.array().cast("array<string>")).alias("init_scripts"),
        C.cloud().alias("cloud"),
        "workspace_name",
    )


def cluster_summary_expr(name: str, as_of) -> F.Column:
    """The expression for one summary column, for use inside a wider select."""
    builders = {
        "cluster_name": C.display_name,
        "state": C.normalized_state,
        "cluster_source": C.normalized_source,
        "min_workers": C.min_workers,
        "max_workers": C.max_workers,
        "start_time": lambda: C.epoch_ms_to_ts("start_time"),
        "uptime_minutes": lambda: uptime_minutes(as_of),
        "estimated_dbu_per_hour": estimated_dbu_per_hour,
    }
    build = builders.get(name)
    return (build() if build else F.col(name)).alias(name)


def classify_clusters(clusters: DataFrame) -> DataFrame:
    """Workload type, cloud, Photon use and nominal worker count per cluster."""
    return clusters.select(
        "cluster_id",
        C.cluster_type().alias("cluster_type"),
        C.cloud().alias("cloud"),
        C.is_photon().alias("is_photon"),
        C.nominal_workers().alias("workers"),
    )


def cluster_search(clusters: DataFrame, cluster_ids=(), state: str | None = None,
                   policy_id: str | None = None, search: str | None = None) -> DataFrame:
    """Filter by id set (empty means all), exact state, exact policy and an id substring (any case)."""
    cond = F.lit(True)
    if cluster_ids:
        cond = cond & F.col("cluster_id").isin(list(cluster_ids))
    if state is not None:
        cond = cond & (F.col("state") == F.lit(state))
    if policy_id is not None:
        cond = cond & (F.col("policy_id") == F.lit(policy_id))
    if search:
        cond = cond & F.lower(F.col("cluster_id")).contains(search.lower())
    return clusters.where(cond).select("cluster_id", "state", "policy_id")


def state_rank() -> F.Column:
    rank = F.lit(len(STATES) - 1)
    for i, s in reversed(list(enumerate(STATES))):
        rank = F.when(F.col("state") == F.lit(s), F.lit(i)).otherwise(rank)
    return rank


def list_clusters(clusters: DataFrame, as_of, limit: int | None = None, state: str | None = None,
                  cluster_ids=(), settings: Settings = DEFAULT) -> DataFrame:
    """Summaries ordered by state rank, then name (code point order), then listing position."""
    limit = settings.list_limit if limit is None else limit
    if not 1 <= limit <= 500:
        raise ValueError("limit must be between 1 and 500")
    rows = clusters
    if cluster_ids:
        rows = rows.where(F.col("cluster_id").isin(list(cluster_ids)))
    summary = rows.select(
        "cluster_id", "list_pos",
        *[cluster_summary_expr(c, as_of) for c in ("cluster_name", "state", "estimated_dbu_per_hour", "uptime_minutes")],
    )
    if state is not None:
        summary = summary.where(F.col("state") == F.lit(state))
    top = summary.withColumn("_rank", state_rank()).orderBy(
        F.col("_rank"), F.col("cluster_name"), F.col("list_pos")).limit(limit)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy("_rank", "cluster_name", "list_pos")).cast("int"))
    return ranked.select("rank", "cluster_id", "cluster_name", "state", "estimated_dbu_per_hour",
                         "uptime_minutes").orderBy("rank")


def fleet_summary(clusters: DataFrame) -> DataFrame:
    """Counts by state plus running workers and running hourly DBU; zeros when empty."""
    running = C.state_is("RUNNING")
    nw = F.col("num_workers")
    workers = (
        F.when(nw.isNotNull() & (nw != 0), nw)
        .when(C.is_autoscaling(), C.nominal_workers())
        .otherwise(F.lit(0))
    ).cast("long")
    return clusters.agg(
        F.count(F.lit(1)).alias("total_clusters"),
        F.count_if(running).alias("running_clusters"),
        F.count_if(C.state_is("PENDING")).alias("pending_clusters"),
        F.count_if(C.state_is("TERMINATED")).alias("terminated_clusters"),
        F.coalesce(F.sum(F.when(running, workers)), F.lit(0).cast("long")).alias("total_workers"),
        F.coalesce(F.sum(F.when(running, C.nominal_workers_exact() + 1.0)), F.lit(0.0)).alias("total_dbu_per_hour"),
    )


def normalize_workspace_url() -> F.Column:
    """Drop every trailing slash."""
    return F.regexp_replace(F.col("workspace_url"), "/+$", "")


def union_workspaces(local: DataFrame, remotes: dict[str, tuple[str, DataFrame]] | None = None) -> DataFrame:
    """Union-all of per-workspace inventories, each tagged with its name and URL.

    ``remotes`` maps a workspace name to (url, inventory). Local rows keep null
    tags. There is no deduplication: an id seen in two workspaces stays twice.
    """
    out = local.withColumn("workspace_name", F.lit(None).cast("string")).withColumn(
        "workspace_url", F.lit(None).cast("string"))
    for name, (url, frame) in (remotes or {}).items():
        tagged = frame.withColumn("workspace_name", F.lit(name)).withColumn(
            "workspace_url", F.regexp_replace(F.lit(url), "/+$", ""))
        out = out.unionByName(tagged, allowMissingColumns=True)
    return out


def workspace_union(clusters: DataFrame) -> DataFrame:
    """Re-assemble an exported fleet from its local and remote parts.

    The local inventory is the rows with no workspace; the remote rows keep
    their workspace name and get a normalised URL. The parts are split with
    filters and put back with ``unionByName``; no names are collected.
    """
    local = clusters.where(F.col("workspace_name").isNull()).select("cluster_id")
    remote = clusters.where(F.col("workspace_name").isNotNull()).select(
        "cluster_id", "workspace_name", normalize_workspace_url().alias("workspace_url"))
    return union_workspaces(local).unionByName(remote).select("cluster_id", "workspace_name", "workspace_url")
