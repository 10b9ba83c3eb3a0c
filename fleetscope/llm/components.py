"""Connected components of a link table, by distributed star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Cut the lineage: write ``df`` to the cluster's shared checkpoint folder and read it back."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, rows: int = 200_000) -> DataFrame:
    """A narrow, saved ``df`` marked for broadcast when it has at most ``rows`` rows; beyond that, joins shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Connect each node's neighbours to the least id around it.

    The large star moves neighbours above a node, the small star those below it; every
    output edge (a, b) has a > b. The large star may repeat edges, but never has more than before.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy(F.col("a").alias("centre")).agg(F.least(F.min("b"), F.col("centre")).alias("least"))
    joined = edges.join(least, F.col("a") == F.col("centre"))
    if large:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = joined.where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select(F.col("centre").alias("a"), F.col("least").alias("b"))).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a lesser node, or only edges to greater ones."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("all")).where("up > 1 OR (up = 1 AND all > 1)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected links in the first two columns of ``links``.

    Returns ``id`` and ``component`` (the least id that can be reached) for every id that
    has a link to another id. Self-links, repeated links and nulls are ignored.
    Large and small stars alternate until the edges are one star per component; a hub
    with very many links only costs rows in proportion to its links.
    """
    a, b = links.columns[:2]
    edges = saved(links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    while not _are_stars(edges):
        edges = saved(_star(_star(edges, large=True), large=False))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def least_linked(size: int, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1 with some links, each given in both directions: the first node that links lead to."""
    least = np.arange(size)
    while len(rows):
        new = least.copy()
        np.minimum.at(new, rows, least[others])
        new = new[new]
        if (new == least).all():
            break
        least = new
    return least


def least_reached(linked: np.ndarray) -> np.ndarray:
    """For a small symmetric matrix of links: the first row that links lead to, for each row."""
    return least_linked(len(linked), *np.nonzero(linked))
