"""Cluster inventories from raw listing pages, workspace by workspace.

A listing is fetched page by page, and pages fail: they are fetched again, cut off or lost. A
poll of a workspace counts only when all its pages can be read. Every step groups or joins by
workspace and poll, so a broken workspace costs the others nothing: it is reported
with the reason, and their rows are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.json import is_json_object

POLL = ["workspace_url", "polled_at"]
CONFIGURATION = ["node_type_id", "spark_version", "num_workers", "min_workers", "max_workers", "autotermination_minutes"]
INVENTORY = ["cluster_id", "cluster_name", "creator_user_name", "state", *CONFIGURATION]
BODY = ("clusters ARRAY<STRUCT<cluster_id: STRING, cluster_name: STRING, creator_user_name: STRING, state: STRING, node_type_id: STRING, spark_version: STRING, "
        "num_workers: INT, autoscale: STRUCT<min_workers: INT, max_workers: INT>, autotermination_minutes: INT>>, next_page_token STRING")


def pages(listings: DataFrame) -> DataFrame:
    """One row per fetched page: ``good``, whether it ``ends`` the listing, its status and its ``body``.

    Of several good copies the last attempt counts, then the greatest body. Trailing slashes of
    the workspace's address do not matter.
    """
    clusters = F.expr("schema_of_variant(variant_get(try_parse_json(body), '$.clusters'))")
    good = (F.col("status") == 200) & is_json_object(F.col("body")) & (clusters.isNull() | clusters.startswith("ARRAY") | (clusters == "VOID"))
    copy = F.when(F.coalesce(good, F.lit(False)), F.struct("attempt", "body"))
    found = (listings.where("page >= 1").withColumn("workspace_url", F.regexp_replace("workspace_url", "/+$", "")).groupBy(*POLL, "page")
             .agg(F.max(copy).alias("copy"), F.max_by("status", "attempt").alias("status"), F.max("workspace_name").alias("workspace_name")))
    token = F.get_json_object("copy.body", "$.next_page_token")
    return found.select(*POLL, "page", "workspace_name", "status", F.col("copy").isNotNull().alias("good"), (F.col("copy").isNotNull() & (F.coalesce(token, F.lit("")) == "")).alias("ends"),
                        F.col("copy.body").alias("body"))


def polls(found: DataFrame) -> DataFrame:
    """One row per poll: its last page, whether it succeeded, and the reason if it did not."""
    numbered = found.select(*POLL, "page", "workspace_name", "status", "good", F.min(F.when(F.col("ends"), F.col("page"))).over(Window.partitionBy(*POLL)).alias("last_page"))
    bad = ~F.col("good") & (F.col("last_page").isNull() | (F.col("page") <= F.col("last_page")))
    summed = numbered.groupBy(*POLL).agg(F.max("workspace_name").alias("workspace_name"), F.max("last_page").alias("last_page"), F.min_by(F.struct("page", "status"), F.when(bad, F.col("page"))).alias("bad"),
                                         F.count_if(F.col("good") & (F.col("page") <= F.col("last_page"))).alias("read"))
    succeeded = F.coalesce(F.col("read") == F.col("last_page"), F.lit(False))
    reason = (F.when(succeeded, None).when(F.col("bad").isNull(), "pages are missing").when(F.col("bad.status") == 200, F.concat(F.lit("page "), "bad.page", F.lit(" cannot be read")))
              .otherwise(F.concat(F.lit("page "), "bad.page", F.lit(" was answered with status "), F.coalesce(F.col("bad.status").cast("string"), F.lit("none")))))
    return summed.select(*POLL, "workspace_name", "last_page", succeeded.alias("succeeded"), reason.alias("reason"))


def newest(all_polls: DataFrame) -> DataFrame:
    """Each workspace's newest poll."""
    rest = [c for c in all_polls.columns if c != "workspace_url"]
    return all_polls.groupBy("workspace_url").agg(F.max_by(F.struct(*rest), "polled_at").alias("p")).select("workspace_url", "p.*")


def listed_clusters(found: DataFrame, wanted: DataFrame) -> DataFrame:
    """The clusters of the successful polls in ``wanted``, each once, as in its first place in the listing."""
    read = found.select(*POLL, "page", "body").join(wanted.where("succeeded").select(*POLL, "last_page"), POLL).where(F.col("page") <= F.col("last_page"))
    listed = read.select(*POLL, "page", F.posexplode(F.from_json("body", BODY)["clusters"]).alias("place", "c")).where("c.cluster_id IS NOT NULL")
    fields = [F.col("c.autoscale." + name) if name in ("min_workers", "max_workers") else F.col("c." + name) for name in INVENTORY[1:]]
    row = F.struct(*(value.alias(name) for name, value in zip(INVENTORY[1:], fields)))
    return listed.groupBy(*POLL, F.col("c.cluster_id").alias("cluster_id")).agg(F.min_by(row, F.struct("page", "place")).alias("row")).select(*POLL, "cluster_id", "row.*")


def workspace_inventory(listings: DataFrame) -> DataFrame:
    """The clusters of every workspace's newest poll; a workspace that failed or is empty has one row without a cluster."""
    found = pages(listings)
    last = newest(polls(found))
    return last.join(listed_clusters(found, last), POLL, "left").select(
        "workspace_url", "workspace_name", "polled_at", F.when(F.col("succeeded"), "ok").otherwise("error").alias("poll_status"), *INVENTORY)


def failed_workspaces(listings: DataFrame) -> DataFrame:
    """The workspaces whose newest poll failed, why, and when one last succeeded."""
    all_polls = polls(pages(listings))
    good = all_polls.where("succeeded").groupBy(F.col("workspace_url").alias("known")).agg(F.max("polled_at").alias("last_success"))
    return newest(all_polls).where("NOT succeeded").join(good, F.col("workspace_url") == F.col("known"), "left").select("workspace_url", "workspace_name", "polled_at", "reason", "last_success")


def cluster_history(listings: DataFrame) -> DataFrame:
    """Which configuration each cluster had from when to when, over all successful polls.

    A row ends at the workspace's next successful poll that lists the cluster otherwise or not at
    all; ``valid_to`` is null while it still holds.
    """
    found = pages(listings)
    by_time = Window.partitionBy("workspace_url").orderBy("polled_at")
    good = polls(found).where("succeeded").select(*POLL, "succeeded", "last_page", F.row_number().over(by_time).alias("nth"), F.lead("polled_at").over(by_time).alias("next_poll"))
    seen = listed_clusters(found, good).join(good.select(*POLL, "nth", "next_poll"), POLL).withColumn("configuration", F.struct(*CONFIGURATION))
    cluster = Window.partitionBy("workspace_url", "cluster_id").orderBy("nth")
    follows = (F.lag("nth").over(cluster) == F.col("nth") - 1) & F.lag("configuration").over(cluster).eqNullSafe(F.col("configuration"))
    runs = seen.withColumn("starts", (~F.coalesce(follows, F.lit(False))).cast("int")).withColumn("run", F.sum("starts").over(cluster))
    return runs.groupBy("workspace_url", "cluster_id", "run").agg(F.min("polled_at").alias("valid_from"), F.max_by("next_poll", "nth").alias("valid_to"), F.any_value("configuration").alias("c")).select(
        "workspace_url", "cluster_id", "valid_from", "valid_to", "c.*")
