"""Scores of a stated set of query vectors against all vectors, in blocks.

Vectors become integers, so that scores are exact and equal on every machine. Queries and
rows are dealt into blocks by a hash, and every block of queries meets every block of
rows in one task, which returns no more than each query's leading rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.components import saved

QUERY_BLOCK = 1024
ROW_BLOCK = 16384
CHUNK = 128  # queries of a block that are scored at once

USABLE = ("vec_id IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")


def whole_vectors(vectors: DataFrame, scale: int, *others: Column) -> DataFrame:
    """``row`` (a number of its own), ``id``, ``size``, ``vector`` (each component times ``scale``, rounded down) and ``others``.

    Rows without an id and vectors that are null, empty or hold null or non-finite components are left out.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return saved(vectors.where(F.coalesce(F.expr(USABLE), F.lit(False)))
                 .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").alias("id"), F.size("embedding").alias("size"), whole.alias("vector"), *others))


def block_counts(queries: DataFrame, rows: DataFrame) -> tuple[int, int]:
    """How many blocks of queries and of rows there are."""
    return max(1, -(-queries.count() // QUERY_BLOCK)), max(1, -(-rows.count() // ROW_BLOCK))


def in_blocks(queries: DataFrame, rows: DataFrame, blocks: tuple[int, int], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
              together: tuple[str, ...] = ("size",)) -> DataFrame:
    """``compare`` each block of ``queries`` with each block of ``rows`` of equal ``together`` columns.

    Both sides need a ``row`` number, by which they are dealt, and arrive with all their columns; rows are
    sorted by ``id``. Rows that have a ``query_block`` already meet only that block of queries.
    """
    own = [F.pmod(F.xxhash64("row"), F.lit(n)) for n in blocks]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks]
    renewed = queries.select(*(F.col(c).alias(c) for c in queries.columns))  # both sides may stem from one table
    left = renewed.withColumn("query_block", own[0]).withColumn("row_block", every[1])
    right = rows.withColumn("row_block", own[1])
    if "query_block" not in rows.columns:
        right = right.withColumn("query_block", every[0])
    keys = [*together, "query_block", "row_block"]

    def matched(a: pa.Table, b: pa.Table) -> pa.Table:
        return compare(a, b.sort_by([("id", "ascending"), ("row", "ascending")])) if len(a) and len(b) else pa.table({})

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(matched, schema)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]).reshape(len(column), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of vectors of whole or half numbers, exact as long as they stay below 2**51."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float32 if largest < 2 ** 22 else np.float64
    return a.astype(kind) @ b.astype(kind).T


def scored(queries: pa.Table, vectors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Scores of the queries with all vectors, some queries at a time; a query's score with its own row is -inf."""
    wanted, own = matrix(queries.column("vector")), queries.column("row").to_numpy()
    for first in range(0, len(own), CHUNK):
        part = slice(first, first + CHUNK)
        scores = products(wanted[part], vectors)
        scores[own[part, None] == rows[None, :]] = -np.inf
        yield part, scores


def leading(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (query, row) of each query's ``k`` greatest finite scores; of equal ones the first rows."""
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    query, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((row, -scores[query, row], query))
    query, row = query[order], row[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], row[rank < k]
