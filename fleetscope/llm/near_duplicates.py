"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Every text becomes its set of distinct five-word shingles (64-bit hashes) and a
   SetSketch of it. Texts with equal sets are one group from here on.
2. Texts that agree in a band of registers are candidates. In each such bucket
   every text is compared with one centre only: the text with the most copies.
3. Candidates whose sketches make the wanted similarity unlikely are dropped by a
   joint likelihood estimate; the rest is confirmed on the full sets.
4. What the centres left open is settled exactly: texts of one bucket that are still in
   different components are compared with each other. In large buckets, texts with too
   many shingles of their own are first proven to be alone, a second centre is tried, and
   those that still stand outside the bucket's main component are compared with all others in
   blocks that return only what is linked.

No step lists all pairs of a bucket, so thousands of copies of a text cost rows in
proportion to their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm import setsketch
from fleetscope.llm.components import broadcast_if_small, connected_components, least_linked, saved
from fleetscope.llm.tables import read_documents, text_id
from fleetscope.llm.textbatch import (U64, TextSlice, lower_ascii, mix, span_hashes, text_slices, window_hashes,
                                      windows_within, word_spans)

SHINGLE_WORDS = 5
LARGE_BUCKET = 64  # larger buckets' open cases go through the proof of step 4 first
BLOCK = 512  # members of a large bucket that are compared in one task with as many others
ESTIMATE_SLACK = 4.5  # standard errors by which an estimate may fall short of the wanted similarity


def shingle_sets(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, and where each row's begin.

    A text of fewer than five words has its whole word sequence as its only shingle, and
    a text without words has none.
    """
    data = lower_ascii(piece.data)
    starts, ends, first_word = word_spans(piece)
    words = span_hashes(data, starts, ends)
    at, bounds = windows_within(first_word, SHINGLE_WORDS)
    hashes = window_hashes(words, SHINGLE_WORDS)[at] if len(at) else np.empty(0, U64)
    counts = np.diff(first_word)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        whole = [window_hashes(words[first_word[i]:first_word[i + 1]], counts[i])[0] for i in short]
        hashes = np.insert(hashes, bounds[short], np.array(whole, U64))
        bounds = bounds + np.concatenate([[0], np.cumsum(np.isin(np.arange(piece.rows), short))])
    for i in range(piece.rows):
        hashes[bounds[i]:bounds[i + 1]].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    new[heads] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return hashes[new], kept[bounds]


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``id``, set size ``n``, a 128-bit identity of the set (``h1``, ``h2``) and its sketch (``bands``)."""
    schema = T.StructType([T.StructField("id", docs.schema["doc_id"].dataType), T.StructField("n", T.LongType()), T.StructField("h1", T.LongType()),
                           T.StructField("h2", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                hashes, bounds = shingle_sets(piece)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                sums = np.zeros((2, piece.rows), U64)
                bands = np.zeros((piece.rows, setsketch.BANDS), np.int64)
                if len(filled):
                    heads = bounds[filled]
                    sums[0, filled] = np.add.reduceat(mix(hashes), heads)
                    sums[1, filled] = np.add.reduceat(mix(hashes ^ U64(0x5BD1E995)), heads)
                    bands[filled] = setsketch.band_values(setsketch.registers(hashes, np.append(heads, len(hashes))))
                lists = pa.ListArray.from_arrays(np.arange(piece.rows + 1, dtype=np.int32) * setsketch.BANDS, pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(piece.first_row, piece.rows), pa.array(sizes),
                                                  *(pa.array(x.view(np.int64)) for x in sums), lists], names=schema.names)

    return docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(sketch, schema)


def _full_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` (sorted hashes) of the documents in ``wanted``."""
    schema = T.StructType([T.StructField("id", docs.schema["doc_id"].dataType), T.StructField("shingles", T.ArrayType(T.LongType()))])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                hashes, bounds = shingle_sets(piece)
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(piece.first_row, piece.rows), lists], names=schema.names)

    ids = broadcast_if_small(saved(wanted.select("id").distinct()))
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
    return saved(texts.mapInArrow(sets, schema))


def _likely(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Drop pairs (``a``, ``b``) whose sketches put them far below the wanted similarity."""
    wanted = percent / 100
    least = wanted - ESTIMATE_SLACK * (wanted * (1 - wanted) / setsketch.REGISTERS) ** 0.5
    side = [texts.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("bands").alias(f"bands_{x}")) for x in "ab"]
    schema = pairs.select("a", "b").schema

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sketch = [batch.column(f"bands_{x}").flatten().to_numpy().view(np.uint16).reshape(batch.num_rows, -1) for x in "ab"]
                size = [batch.column(f"n_{x}").to_numpy() for x in "ab"]
                likely = setsketch.estimated_similarity(*sketch, *size) >= least
                yield batch.select(["a", "b"]).filter(pa.array(likely))

    near_in_size = (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent)
    return pairs.join(side[0], "a").join(side[1], "b").where(near_in_size).mapInArrow(estimate, schema)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    schema = pairs.select("a", "b").schema

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("set_a"), batch.column("set_b")
            linked = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                x, y = a[i].values.to_numpy(), b[i].values.to_numpy()
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                linked[i] = 100 * shared >= percent * (len(both) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    side = [sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab"]
    return pairs.join(side[0], "a").join(side[1], "b").mapInArrow(confirm, schema)


def _links(docs: DataFrame, texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    likely = saved(_likely(pairs, texts, percent))
    ids = likely.select(F.explode(F.array("a", "b")).alias("id"))
    return saved(_confirmed(likely, _full_sets(docs, ids), percent))


def _with_centres(members: DataFrame, weight: str) -> DataFrame:
    """Pairs of each bucket member with the bucket's centre, the member of greatest ``weight``."""
    centres = saved(members.groupBy("band", "value").agg(F.count("*").alias("size"), F.max_by("id", weight).alias("centre"))
                    .where("size > 1").drop("size"))
    return (members.join(centres, ["band", "value"]).where("id != centre")
            .select(F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")).distinct())


def _labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members with their component so far, in buckets that hold several components."""
    known = components.withColumnRenamed("id", "known")
    members = members.drop("component").join(known, F.col("id") == F.col("known"), "left").withColumn("component", F.coalesce("component", "id")).drop("known")
    several = (members.groupBy("band", "value").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where("size > 2 AND low != high").select("band", "value", "size"))
    return saved(members.drop("size").join(several, ["band", "value"]))


def _across(members: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket in different components that their sizes leave possible."""
    a, b = members.alias("x"), members.alias("y")
    return (a.join(b, [F.col("x.band") == F.col("y.band"), F.col("x.value") == F.col("y.value"), F.col("x.id") > F.col("y.id"),
                       F.col("x.component") != F.col("y.component"), F.col("x.n") * 100 >= F.col("y.n") * percent, F.col("y.n") * 100 >= F.col("x.n") * percent])
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def _possible(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Count the shingles that each member of a large bucket has to itself and drop the members
    that therefore cannot be similar enough to any other. ``shared`` is the part of the other shingles."""
    own = (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("texts"), F.min("id").alias("owner"))
           .where("texts = 1").groupBy("owner").agg(F.count("*").alias("own")))
    smallest = members.groupBy("band", "value").agg(F.min("n").alias("smallest"))
    shared = F.col("n") - F.coalesce("own", F.lit(0))
    return saved(members.join(own, F.col("id") == F.col("owner"), "left").join(smallest, ["band", "value"])
                 .where(shared * 100 >= (F.greatest("smallest", shared) + F.col("n") - shared) * percent)
                 .withColumn("shared", shared / F.col("n")).drop("smallest", "owner", "own"))


def shared_counts(left: pa.Array, right: pa.Array, columns: int = 2048) -> np.ndarray:
    """How many hashes each of the sets in ``left`` has in common with each in ``right``."""
    values = [np.asarray(side.flatten()) for side in (left, right)]
    rows = [np.repeat(np.arange(len(side)), side.value_lengths().to_numpy()) for side in (left, right)]
    common = np.intersect1d(*values)
    total = np.zeros((len(left), len(right)), np.float32)
    places = [np.searchsorted(common, v) for v in values]
    for first in range(0, len(common), columns):
        held = []
        for side, value, row, place in zip((left, right), values, rows, places):
            part = np.flatnonzero((place >= first) & (place < min(first + columns, len(common))))
            part = part[common[place[part]] == value[part]]
            held.append(np.zeros((len(side), columns), np.float32))
            held[-1][row[part], place[part] - first] = 1
        total += held[0] @ held[1].T
    return total


def _linked_in_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare the members of each large bucket that are outside its main component with all others, on their full sets.

    Nearly all members of a large bucket tend to be in one component by now, and these need no
    comparison with each other. The two sides meet in blocks, which return at most one row per
    member: the member and the first one that links across components lead to.
    """
    bucket = ["band", "value"]
    main = (members.groupBy(*bucket, "component").agg(F.count("*").alias("members")).groupBy(*bucket)
            .agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.sum("members").alias("size"), (F.sum("members") - F.max("members")).alias("outside")))
    sized = members.select(*bucket, "id", "component").join(saved(main), bucket).withColumns(
        {"outside_blocks": F.ceil(F.col("outside") / BLOCK), "blocks": F.ceil(F.col("size") / BLOCK), "nth": F.xxhash64("id")})
    every = "sequence(0L, {} - 1)".format
    own = lambda blocks: F.pmod("nth", blocks)
    sides = (sized.where("component != main").withColumns({"outside_block": own("outside_blocks"), "block": F.explode(F.expr(every("blocks")))}),
             sized.withColumns({"outside_block": F.explode(F.expr(every("outside_blocks"))), "block": own("blocks")}))
    key = [*bucket, "outside_block", "block"]
    left, right = (side.select(*(F.col(c).alias(c) for c in key), F.col("id").alias("id"), F.xxhash64("component").alias("component"))
                   .join(sets.select(F.col("id").alias("set_id"), F.col("shingles").alias("shingles")), F.col("id") == F.col("set_id")).drop("set_id") for side in sides)

    def compare(outside: pa.Table, block: pa.Table) -> pa.Table:
        if not len(outside) or not len(block):
            return pa.table({})
        tables = [t.combine_chunks() for t in (outside, block)]
        sizes, components = ([t.column(c).chunk(0) for t in tables] for c in ("shingles", "component"))
        n = [s.value_lengths().to_numpy().astype(np.int64) for s in sizes]
        linked = shared_counts(*sizes).astype(np.int64) * (100 + percent) >= percent * (n[0][:, None] + n[1][None, :])
        linked &= np.asarray(components[0])[:, None] != np.asarray(components[1])[None, :]
        a, b = np.nonzero(linked)
        ids = pa.concat_arrays([t.column("id").chunk(0) for t in tables])
        reached = least_linked(len(ids), np.concatenate([a, b + len(outside)]), np.concatenate([b + len(outside), a]))
        told = np.flatnonzero(reached != np.arange(len(ids)))
        return pa.table({"a": ids.take(pa.array(told)), "b": ids.take(pa.array(reached[told]))})

    id_type = members.schema["id"].dataType
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)]))


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """The result of ``find_near_duplicates`` with the number of ``rows`` of each id."""
    rows = saved(sketch_documents(docs))
    texts = saved(rows.where("n > 0").groupBy("h1", "h2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n").alias("n"),
                                                              F.first("bands").alias("bands")))
    members = texts.select("id", "n", "copies", F.posexplode("bands").alias("band", "value"))
    components = connected_components(_links(docs, texts, _with_centres(members, "copies"), percent))
    undecided = _labelled(members.drop("copies"), components)
    links = components  # stands for all links so far, with one row per text
    large = undecided.where(F.col("size") > LARGE_BUCKET)
    if not large.isEmpty():
        sets = _full_sets(docs, large)
        large = _possible(large, sets, percent)
        components = connected_components(links.union(_confirmed(_with_centres(large, "shared"), sets, percent)))
        links = components.union(_linked_in_blocks(_labelled(large, components), sets, percent))
    small = undecided.where(F.col("size") <= LARGE_BUCKET)
    if not small.isEmpty():
        links = links.union(_links(docs, texts, _across(small, percent), percent))
    components = connected_components(links).withColumnRenamed("id", "linked")
    groups = saved(texts.join(components, F.col("id") == F.col("linked"), "left")
                   .select(F.col("h1").alias("g1"), F.col("h2").alias("g2"), F.coalesce("component", "id").alias("component")))
    found = rows.join(groups, (F.col("h1") == F.col("g1")) & (F.col("h2") == F.col("g2")) & (F.col("n") > 0), "left")
    return (found.groupBy(F.col("id").alias("doc_id")).agg(F.max("n").alias("n_shingles"), F.min(F.coalesce("component", "id")).alias("component_id"),
                                                            F.count("*").alias("rows"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def find_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per ``doc_id``: ``n_shingles``, ``component_id`` (the least id that
    links lead to, itself included) and ``kept`` (true for that least id). Documents
    without words, or with a null text, have no shingles and stand alone. Rows that repeat
    an id count as one document with the links of all its texts. Other columns are ignored.
    """
    return _grouped(docs, percent).drop("rows")


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates, one with the least id; the columns stay.

    Each text is judged by itself, also where its id is missing or stands for other texts
    too. Texts without words are dropped only where a row repeats both id and text.
    """
    texts = _grouped(docs.select(text_id(docs).alias("doc_id"), "text"), percent)
    judged = saved(texts.where("NOT kept OR rows > 1").select(F.col("doc_id").alias("judged_id"), "kept"))
    single = docs.join(judged, text_id(docs) == judged["judged_id"], "left_anti")
    repeated = judged.where("kept")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, text_id(docs) == repeated["judged_id"], "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, linked from 85% similarity on."""
    return find_near_duplicates(read_documents(spark, tables_dir), percent=85)
