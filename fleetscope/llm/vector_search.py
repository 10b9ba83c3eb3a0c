"""Exact nearest vectors by inner product, with a file of vector approximations.

Every component is rounded to one of 256 cells, a byte. From the cells alone, each score is known
within bounds. A first scan of the cells finds, for each query, a score that its k best rows
surely reach; a second scan lists the rows whose upper bound reaches it. Only these are read
in full and scored exactly, and of each block of them only a query's k best are returned. Where a cell holds
a single whole number the bounds meet, and nearly nothing but the answer is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.llm.components import saved
from fleetscope.llm.tables import read_corpus_table
from fleetscope.llm.vector_blocks import block_counts, in_blocks, leading, matrix, scored, whole_vectors

CELLS = 256


def approximate(vectors: DataFrame, low: int, width: int) -> DataFrame:
    """``row``, ``id``, ``size`` and, in ``cells``, a byte per component: the cell of ``width`` whole numbers that it lies in."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            cells = ((lists.flatten().to_numpy() - low) // width).astype(np.uint8)
            offsets = (lists.offsets.to_numpy() - lists.offsets[0].as_py()).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(cells)])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("row", "id", "size")), packed], names=["row", "id", "size", "cells"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("row", "id", "size", "vector").mapInArrow(pack, f"row long, id {kind}, size int, cells binary")


def cell_middles(cells: pa.ChunkedArray, low: int, width: int) -> np.ndarray:
    flat = np.frombuffer(b"".join(cells.to_pylist()), np.uint8).reshape(len(cells), -1)
    return low + flat.astype(np.float64) * width + (width - 1) / 2


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, cells: int = CELLS) -> DataFrame:
    """The ``k`` rows of greatest inner product with each row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` selects.

    Components count as whole numbers: times ``scale``, rounded down. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``; equal scores rank by ``vec_id``. A row is never its own
    neighbour, but rows that repeat it are; a query with fewer than ``k`` others gets them all.
    Only vectors of one length are compared. Rows without an id and vectors that are null,
    empty or hold null or non-finite components take no part. Other columns are ignored.
    """
    rows = whole_vectors(vectors, scale, F.coalesce(is_query, F.lit(False)).alias("is_query"))
    queries = rows.where("is_query").drop("is_query")
    low, high = rows.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    if low is None:
        low = high = 0
    width = -(-(high - low + 1) // cells)
    coded = saved(approximate(rows, low, width))
    blocks = block_counts(queries, rows)

    def bounds(asked: pa.Table, block: pa.Table):
        """Scores with the middles of the cells, and how far the true ones may lie from them."""
        error = np.abs(matrix(asked.column("vector"))).sum(axis=1) * (width - 1) / 2
        for part, middle in scored(asked, cell_middles(block.column("cells"), low, width), block.column("row").to_numpy()):
            yield part, middle, error[part, None]

    def surely_reached(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        for part, middle, error in bounds(asked, block):
            query, place = leading(middle, k)
            found.append((asked.column("row").to_numpy()[part][query], (middle - error)[query, place].astype(np.float64)))
        return pa.table({"query": np.concatenate([q for q, _ in found]), "lower": np.concatenate([s for _, s in found])})

    best = Window.partitionBy("query").orderBy(F.desc("lower"))
    reached = (in_blocks(queries, coded, blocks, surely_reached, "query long, lower double").withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k)
               .groupBy("query").agg(F.when(F.count("*") == k, F.min("lower")).alias("reached")))
    asking = saved(queries.join(reached, F.col("row") == F.col("query"), "left").select("row", "id", "size", "vector", F.coalesce("reached", F.lit(float("-inf"))).alias("reached")))

    def open_rows(asked: pa.Table, block: pa.Table) -> pa.Table:
        least, wanted = asked.column("reached").to_numpy(), np.zeros(len(block), bool)
        for part, middle, error in bounds(asked, block):
            wanted |= (middle + error >= least[part, None]).any(axis=0)
        to_read = block.filter(pa.array(wanted))
        return pa.table({"open": to_read.column("row"), "query_block": np.full(len(to_read), asked.column("query_block")[0].as_py())})

    to_read = in_blocks(asking, coded, blocks, open_rows, "open long, query_block long")
    return _ranked(asking, rows.drop("is_query").join(to_read, F.col("row") == F.col("open")).drop("open"), blocks, k)


def _ranked(queries: DataFrame, rows: DataFrame, blocks: tuple[int, int], k: int) -> DataFrame:
    """Rank the rows that were read in full for each block of queries by their exact scores."""
    kind = rows.schema["id"].dataType.simpleString()

    def exact(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        for part, scores in scored(asked, matrix(block.column("vector")), block.column("row").to_numpy()):
            query, place = leading(scores, k)
            found.append(pa.table({"query": asked.column("row").to_numpy()[part][query], "query_id": asked.column("id").slice(part.start, len(scores)).take(pa.array(query)),
                                   "vec_id": block.column("id").take(pa.array(place)), "score": scores[query, place].astype(np.int64)}))
        return pa.concat_tables(found)

    scores = in_blocks(queries, rows, blocks, exact, f"query long, query_id {kind}, vec_id {kind}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth."""
    return nearest_vectors(read_corpus_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
