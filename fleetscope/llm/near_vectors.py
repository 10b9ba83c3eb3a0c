"""Near-duplicate embeddings by randomly rotated binary codes.

Vectors of one label meet in buckets: several tables of signs of random projections, with
so many tables that a pair at the wanted cosine shares no bucket in 1 of 10,000 cases. In a
bucket, each vector is also known by its code, the signs of its randomly rotated
components, and by a correction factor. These give an unbiased estimate of the cosine
with any other vector and a bound on its error; only pairs whose bound reaches the wanted
cosine are computed exactly, in double precision. Large buckets are dealt out in pairs of
blocks, and blocks return counts and one link per vector to its group, never pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.components import connected_components, least_reached, saved
from fleetscope.llm.tables import read_corpus_table

BLOCK = 1024  # vectors of one block; a task compares two blocks at most
MISSED = 1e-4  # greatest chance that a pair at the wanted cosine shares no bucket
ERROR_WIDTH = 5.0  # standard errors in an estimate's bound


def table_layout(vectors: int, cosine: float) -> tuple[int, int]:
    """Signs per bucket key, so that an even spread fills buckets with about two blocks, and tables."""
    signs = max(0, math.ceil(math.log2(max(vectors, 1) / (2 * BLOCK))))
    agree = (1 - math.acos(cosine) / math.pi) ** signs
    return signs, 1 if signs == 0 else math.ceil(math.log(MISSED) / math.log1p(-agree))


def bucket_keys(units: np.ndarray, signs: int, tables: int) -> np.ndarray:
    """Bucket of each unit vector in each table (rows x tables)."""
    if signs == 0:
        return np.zeros((len(units), tables), np.int64)
    planes = np.random.default_rng(units.shape[1]).normal(size=(units.shape[1], tables * signs))
    return ((units @ planes) > 0).reshape(len(units), tables, signs) @ (1 << np.arange(signs, dtype=np.int64))


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(size + 1).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def binary_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (+1 or -1 over the root of the size) of rotated unit vectors, and their
    correction factors: the inner product of each vector with its own code."""
    codes = np.where(rotated >= 0, 1.0, -1.0) / math.sqrt(rotated.shape[1])
    return codes, (codes * rotated).sum(axis=1)


def estimated_cosines(codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased estimates of the cosine of each coded with each rotated vector, and a bound on each row's error."""
    error = ERROR_WIDTH * np.sqrt((1 - np.minimum(factors, 1) ** 2) / factors ** 2 / max(rotated.shape[1] - 1, 1))
    return (codes / factors[:, None]).astype(np.float32) @ rotated.T.astype(np.float32), error


def linked_matrix(units: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs of unit vectors reach the cosine; exact where the estimates leave it open."""
    rotated = units @ rotation(units.shape[1])
    estimate, error = estimated_cosines(*binary_codes(rotated), rotated)
    possible = estimate >= (cosine - error)[:, None]
    linked = np.zeros_like(possible)
    for i in np.flatnonzero(possible.sum(axis=1) > 1):
        others = np.flatnonzero(possible[i])
        linked[i, others] = units[others] @ units[i] >= cosine
    linked |= linked.T  # one direction is enough to have found a pair
    np.fill_diagonal(linked, False)
    return linked


def _unit_vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def find_near_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link the vectors (``vec_id``, ``embedding``, ``label``) of equal label and size whose cosine is ``cosine`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the least id that links lead to, itself included) and ``kept`` (true for
    that least id). Vectors without a label, and those that are null, empty, zero or hold
    null or non-finite components, link with nothing. A repeated row counts as another
    vector. Other columns are ignored.
    """
    id_type = vectors.schema["vec_id"].dataType
    usable = F.expr("label IS NOT NULL AND embedding IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x != 0)"
                    " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    rows = vectors.select(F.col("vec_id").alias("id"), "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"),
                          F.xxhash64("embedding", "label").alias("h1"), F.xxhash64(F.lit(1), "label", "embedding").alias("h2"))
    distinct = saved(rows.where("usable").groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
                                                                  F.first("embedding").alias("embedding")))
    signs, tables = table_layout(distinct.count(), cosine)
    keyed_schema = T.StructType([*distinct.select("h1", "h2", "id", "copies", "label", "embedding").schema, T.StructField("keys", T.ArrayType(T.LongType()))])

    def assign(batches):
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                keys = bucket_keys(_unit_vectors(part.column("embedding")), signs, tables)
                lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * tables, pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=keyed_schema.names)

    bucket = ["label", "width", "table", "key"]
    members = (saved(distinct.select(keyed_schema.names[:-1]).mapInArrow(assign, keyed_schema))
               .select("h1", "id", "copies", "label", "embedding", F.size("embedding").alias("width"), F.posexplode("keys").alias("table", "key")))
    blocks = saved(members.groupBy(bucket).agg(F.count("*").alias("size")).where("size > 1")
                   .select(*bucket, F.ceil(F.col("size") / BLOCK).alias("blocks")))
    dealt = (members.join(blocks, bucket).withColumn("block", F.pmod(F.xxhash64("h1"), "blocks"))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other", "width", "h1"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        units = _unit_vectors(table.column("embedding").chunk(0))
        number = table.column("table")[0].as_py()
        linked = linked_matrix(units, cosine)
        reached = least_reached(linked)
        if table.column("low")[0].as_py() != table.column("high")[0].as_py():
            linked &= block[:, None] != block[None, :]
        keys = bucket_keys(units, signs, tables)
        for earlier in range(number):  # a pair counts in the first table that brings it together
            linked &= keys[:, None, earlier] != keys[None, :, earlier]
        links = linked @ copies
        told = (links > 0) | (reached != np.arange(len(ids)))
        return pa.table({"id": table.column("id").filter(pa.array(told)), "links": links[told].astype(np.int64),
                         "reached": table.column("id").take(pa.array(reached[told]))})

    found_schema = T.StructType([T.StructField("id", id_type), T.StructField("links", T.LongType()), T.StructField("reached", id_type)])
    found = saved(dealt.groupBy("label", "table", "key", "low", "high", F.size("embedding")).applyInArrow(compare, found_schema))
    counts = found.groupBy(F.col("id").alias("counted")).agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "reached")).withColumnRenamed("id", "linked")
    groups = saved(distinct.join(counts, F.col("id") == F.col("counted"), "left").join(components, F.col("id") == F.col("linked"), "left")
                   .select(F.col("h1").alias("g1"), F.col("h2").alias("g2"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                           F.coalesce("component", "id").alias("component")))
    return (rows.drop("embedding", "label").join(groups, F.col("usable") & (F.col("h1") == F.col("g1")) & (F.col("h2") == F.col("g2")), "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"), (F.col("id") == F.coalesce("component", "id")).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return find_near_vectors(read_corpus_table(spark, tables_dir, "embeddings"))
