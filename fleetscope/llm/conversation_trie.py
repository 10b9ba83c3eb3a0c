"""The prefix trie of a set of conversations, for sharing the work on common beginnings.

Every distinct beginning is a node. Most turns lie beyond the point where a conversation
still has company, and their nodes follow from the conversation alone. The rest,
written as paths of turn digests, is range-partitioned and sorted, so that each shard holds one
stretch of the trie and builds it with a stack of open nodes. Only what neighbouring
shards have in common, the trie of their splitter paths, can reach beyond a shard. It is
small and sent to all shards; they give partial counts for these nodes, which are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.components import broadcast_if_small, saved

DIGEST = 32  # characters of a turn's digest in a path
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
COLUMNS = ("conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def common_turns(a: str, b: str) -> int:
    """How many turns two paths have in common from their start."""
    n = 0
    while n < len(a) and a[n:n + DIGEST] == b[n:n + DIGEST]:
        n += DIGEST
    return n // DIGEST


def path_key(path: str) -> str:
    return hashlib.md5(path.encode()).hexdigest()


class Node:
    """An open node of a shard; ``before`` and ``after`` tell whether it reaches into the neighbouring shards."""

    def __init__(self, depth: int, chars: int, before: bool, after: bool):
        self.depth, self.chars, self.before, self.after = depth, chars, before, after
        self.least = None
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0
        self.has_child, self.ends, self.finished = False, None, []

    def add(self, conv_id: int, n_convs: int) -> None:
        self.least = conv_id if self.least is None else min(self.least, conv_id)
        self.n_convs += n_convs


def shard_nodes(rows: Iterator[tuple], left: str | None, right: str | None) -> Iterator[tuple]:
    """Nodes of a shard from its sorted ``(conv_id, path, chars, continues)`` rows.

    ``left`` and ``right`` are the paths that the shard has in common with its neighbours (null: it has
    none). Yields COLUMNS and, for nodes on these paths, the key of their path; ``parent_conv_id`` is
    null and followed by the parent's key where the parent is such a node.
    """
    root = Node(0, 0, left is not None, right is not None)
    stack, previous, last = [root], "", None

    def close(node: Node) -> Iterator[tuple]:
        if not node.has_child and not node.after:
            node.n_leaves = 1
        node.saved_tokens += (node.n_convs - (not node.before)) * node.chars
        shared = node.before or node.after
        for row in node.finished:
            yield (*row[:2], node.least, *row[3:])
        ends = None if shared else node.ends.hexdigest() if node.ends else NO_ENDS
        row = (node.least, node.depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved_tokens, ends,
               path_key(previous[:node.depth * DIGEST]) if shared else None)
        if not stack:
            yield (*row, None)
            return
        parent = stack[-1]
        parent.add(node.least, node.n_convs)
        parent.has_child = True
        parent.n_children += not node.before
        parent.n_leaves += node.n_leaves
        parent.saved_tokens += node.saved_tokens
        if parent.before or parent.after:
            yield (*row, path_key(previous[:parent.depth * DIGEST]))
        else:
            parent.finished.append((*row, None))

    for conv_id, path, chars, continues in rows:
        common = common_turns(previous, path)
        while len(stack) > common + 1:
            yield from close(stack.pop())
        for depth in range(common + 1, len(path) // DIGEST + 1):
            turn, parent = slice((depth - 1) * DIGEST, depth * DIGEST), stack[-1]
            before, after = (bool(on) and neighbour[turn] == path[turn] for on, neighbour in ((parent.before, left), (parent.after, right)))
            stack.append(Node(depth, chars[depth - 1], before, after))
        previous, last = path, stack[-1]
        last.add(conv_id, 1)
        if continues:  # alone from here on: one child, one leaf
            last.has_child, last.n_children, last.n_leaves = True, last.n_children + 1, last.n_leaves + 1
        elif not (last.before or last.after):
            if last.ends:
                last.ends.update(b",")
            else:
                last.ends = hashlib.sha256()
            last.ends.update(str(conv_id).encode())
    while last and stack:
        yield from close(stack.pop())


def _digests_of_ends(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Key and digest of the conversations that end at each key, from sorted ``(key, conv_id)`` rows."""
    for key, group in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256(str(next(group)[1]).encode())
        for _, conv_id in group:
            digest.update(f",{conv_id}".encode())
        yield key, digest.hexdigest()


def _tuples(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in names))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 10_000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def sorted_shards(turns: DataFrame, spans: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation, ``conv_id, path, chars, continues, shard``, range-partitioned and sorted by path and id.

    Paths end with the first turn that no other conversation has in its place.
    """
    company = F.when(F.col("depth") <= F.coalesce("alone_from", "depth"), F.struct("depth", "digest", "chars"))
    paths = (turns.join(spans, "conv_id").groupBy("conv_id").agg(F.array_sort(F.collect_list(company)).alias("turns"), F.any_value(F.col("last") > F.col("alone_from")).alias("continues"))
             .select("conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns.chars").alias("chars"), F.coalesce("continues", F.lit(False)).alias("continues")))
    turnless = members.join(spans, "conv_id", "left_anti").select("conv_id", F.lit("").alias("path"), F.expr("cast(array() AS array<int>)").alias("chars"), F.lit(False).alias("continues"))
    return saved(saved(paths.unionByName(turnless)).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").withColumn("shard", F.spark_partition_id()))


def splitter_paths(shards: DataFrame) -> dict[int, tuple[str | None, str | None]]:
    """What each shard's paths have in common with the shard before and after it; two paths per shard are looked at."""
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    common = [None, *(b.first[:common_turns(a.last, b.first) * DIGEST] for a, b in zip(ends, ends[1:])), None]
    return {row.shard: (common[i], common[i + 1]) for i, row in enumerate(ends)}


def prefix_trie(conversations: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of ``conversations`` (``conv_id, turn, role, text``), one row each.

    Turns are ordered by ``turn``, nulls first, then by role and text; null roles and texts are empty
    ones. ``members`` (``conv_id``) may name further conversations, without turns. Rows without a
    ``conv_id`` are left out, and other columns ignored. Repeated rows are turns of their own.

    Returns ``conv_id`` (the least of the conversations that begin like this), ``depth``,
    ``parent_conv_id`` (the parent's; null for the root, which has no turns), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes from here down, itself included), ``saved_tokens`` (characters that need
    not be read again when every node's last text is read once, from here down) and
    ``ends_sha256`` (of the ascending, comma-joined ids of the conversations that end here).
    Without conversations there are no nodes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), role, text)
    turns = saved(conversations.where("conv_id IS NOT NULL").select("conv_id", F.row_number().over(place).alias("depth"), F.md5(F.concat_ws(":", F.length(role), role, text)).alias("digest"),
                                                                   F.length(text).alias("chars")))
    alone = (turns.groupBy("depth", "digest").agg(F.count("*").alias("n"), F.min("conv_id").alias("alone_id")).where("n = 1")
             .groupBy("alone_id").agg(F.min("depth").alias("alone_from")))
    spans = saved(turns.groupBy("conv_id").agg(F.max("depth").alias("last")).join(alone, F.col("conv_id") == F.col("alone_id"), "left").drop("alone_id"))
    everyone = turns.select("conv_id") if members is None else members.where("conv_id IS NOT NULL").select("conv_id")
    shards = sorted_shards(turns, spans, everyone.distinct())
    splitters = splitter_paths(shards)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    kinds = [id_type, "int", id_type, *["long"] * 4, "string", "string", "string"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            if first.num_rows:
                ids = first.schema.field("conv_id").type
                types = [ids, pa.int32(), ids, *[pa.int64()] * 4, *[pa.string()] * 3]
                rows = _tuples(chain([first], batches), ["conv_id", "path", "chars", "continues"])
                yield from _batches(shard_nodes(rows, *splitters[first.column("shard")[0].as_py()]), pa.schema(zip((*COLUMNS, "key", "parent_key"), types)))

    nodes = saved(shards.mapInArrow(build, ", ".join(f"{c} {t}" for c, t in zip((*COLUMNS, "key", "parent_key"), kinds))))
    shared = saved(nodes.where("key IS NOT NULL").groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), *(F.sum(c).alias(c) for c in SUMS),
                                                                     F.any_value("parent_key").alias("parent_key")))
    keys = broadcast_if_small(shared.select("key"))
    ending = (shards.where("NOT continues").select(F.md5("path").alias("key"), "conv_id").join(keys, "key", "left_semi").repartition("key").sortWithinPartitions("key", "conv_id"))
    digests = ending.mapInArrow(lambda batches: _batches(_digests_of_ends(_tuples(batches, ["key", "conv_id"])), pa.schema([("ended", pa.string()), ("ends_sha256", pa.string())])),
                                "ended string, ends_sha256 string")
    summed = shared.join(digests, F.col("key") == F.col("ended"), "left").select("conv_id", "depth", F.lit(None).cast(id_type).alias("parent_conv_id"), *SUMS,
                                                                                F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"), "parent_key")
    parents = broadcast_if_small(shared.select(F.col("key").alias("of"), F.col("conv_id").alias("shared_parent")))
    in_company = (nodes.where("key IS NULL").drop("key").unionByName(summed).join(parents, F.col("parent_key") == F.col("of"), "left")
                  .withColumn("parent_conv_id", F.coalesce("shared_parent", "parent_conv_id")).select(*COLUMNS))
    is_last = F.col("depth") == F.col("last")
    by_itself = turns.join(spans, "conv_id").where("depth > alone_from").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"), F.when(is_last, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), F.when(is_last, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NO_ENDS).alias("ends_sha256"))
    return in_company.unionByName(by_itself).withColumn("depth", F.col("depth").cast("long"))
