"""Hard negatives for contrastive training, mined by a sorted shuffle.

A hard negative of an anchor is a row of another label that scores nearly as high as one of the
anchor's positives. Two scans in blocks reduce the scores to what can matter: first each
anchor's best rows of its own label, then the first rows of other labels below each of these.
They are shuffled by anchor and sorted by anchor, falling score and id, so a task sees an
anchor's rows as a stream: a positive opens a window of scores, and rows that fall into open
windows are given out at once. No anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.components import saved
from fleetscope.llm.vector_blocks import block_counts, in_blocks, leading, matrix, scored, whole_vectors

RESULT = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def first_below(scores: np.ndarray, positives: list[np.ndarray], allowed: np.ndarray, share: tuple[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (anchor, row) of the first ``k`` allowed rows in the window of any of each anchor's positive scores.

    A window reaches from ``share[0]`` to ``share[1]`` percent of the positive score, both included.
    """
    anchor_of = np.repeat(np.arange(len(positives)), [len(p) for p in positives])
    wanted = np.concatenate(positives)
    low, high = -(-share[0] * wanted // 100), share[1] * wanted // 100
    widest = np.full((2, len(positives)), np.inf)
    np.minimum.at(widest[0], anchor_of, low)
    np.minimum.at(widest[1], anchor_of, -high)
    anchor, row = np.nonzero(allowed & (scores >= widest[0][:, None]) & (scores <= -widest[1][:, None]))
    value = scores[anchor, row].astype(np.int64)
    order = np.lexsort((row, -value, anchor))
    anchor, row, value = anchor[order], row[order], value[order]
    span = 2 * int(max(np.abs(value).max(initial=0), np.abs(wanted).max(initial=0))) + 2  # keeps anchors apart in one sorted key
    first = np.searchsorted(anchor * span - value, anchor_of * span - high)
    place = (first[:, None] + np.arange(k)).ravel()
    inside = place < len(anchor)
    place, anchor_of, low = place[inside], np.repeat(anchor_of, k)[inside], np.repeat(low, k)[inside]
    place = np.unique(place[(anchor[place] == anchor_of) & (value[place] >= low)])
    return anchor[place], row[place]


def open_windows(batches: Iterator[pa.RecordBatch], share: tuple[int, int], k: int) -> Iterator[pa.RecordBatch]:
    """The result from a stream of rows sorted by anchor, falling score (positives first) and id."""
    current, windows = None, []
    for batch in batches:
        found = []
        for anchor, anchor_id, score, negative, row_id in zip(*(batch.column(c).to_pylist() for c in ("anchor", "anchor_id", "score", "negative", "id"))):
            if anchor != current:
                current, windows = anchor, []
            if not negative:
                windows.append([row_id, score, 0])
                continue
            for window in windows:
                if window[2] < k and share[0] * window[1] <= 100 * score <= share[1] * window[1]:
                    window[2] += 1
                    found.append((anchor_id, window[0], window[2], row_id, window[1], score))
        kind = batch.schema.field("id").type
        types = (kind, kind, pa.int32(), kind, pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in found], t) for i, t in enumerate(types)], names=RESULT)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, share: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) that ``is_anchor`` selects.

    Scores are inner products of whole numbers: components times ``scale``, rounded down. An anchor's
    positives are its first ``positives`` other rows of the same label, and each gives the first
    ``negatives`` rows of other labels that score between ``share`` percent of it; higher scores
    come first, equal ones by ``vec_id``. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``; a positive without such rows has none.
    Rows without an id or a label and vectors that are null, empty or hold null or non-finite components
    take no part, and only vectors of one length are compared. Repeated rows count
    as further rows. Other columns are ignored.
    """
    rows = whole_vectors(vectors.where("label IS NOT NULL"), scale, F.xxhash64("label").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    kind = rows.schema["id"].dataType.simpleString()
    blocks = block_counts(anchors, rows)
    found_schema = f"anchor long, score long, id {kind}, row long"

    def told(asked: pa.Table, block: pa.Table, anchor: np.ndarray, row: np.ndarray, scores: np.ndarray) -> pa.Table:
        return pa.table({"anchor": asked.column("row").to_numpy()[anchor], "score": scores.astype(np.int64), "id": block.column("id").take(pa.array(row)),
                         "row": block.column("row").take(pa.array(row))})

    def same_label(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        for part, scores in scored(asked, matrix(block.column("vector")), block.column("row").to_numpy()):
            anchor, row = leading(scores, positives)
            found.append(told(asked, block, anchor + part.start, row, scores[anchor, row]))
        return pa.concat_tables(found)

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id", "row")
    near = saved(in_blocks(anchors, rows, blocks, same_label, found_schema, together=("size", "label"))
                 .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= positives).drop("nth"))
    known = near.groupBy(F.col("anchor").alias("of")).agg(F.collect_list("score").alias("positive_scores"))
    asking = saved(anchors.join(known, F.col("row") == F.col("of")).drop("of"))

    def other_labels(asked: pa.Table, block: pa.Table) -> pa.Table:
        own, labels, reached, found = asked.column("label").to_numpy(), block.column("label").to_numpy(), asked.column("positive_scores").to_pylist(), []
        for part, scores in scored(asked, matrix(block.column("vector")), block.column("row").to_numpy()):
            anchor, row = first_below(scores, [np.array(p) for p in reached[part]], own[part, None] != labels[None, :], share, negatives)
            found.append(told(asked, block, anchor + part.start, row, scores[anchor, row]))
        return pa.concat_tables(found)

    below = in_blocks(asking, rows, blocks, other_labels, found_schema)
    merged = near.withColumn("negative", F.lit(False)).unionByName(below.withColumn("negative", F.lit(True)))
    names = asking.select(F.col("row").alias("of"), F.col("id").alias("anchor_id"))
    stream = (merged.join(names, F.col("anchor") == F.col("of")).select("anchor", "anchor_id", "score", "negative", "id", "row")
              .repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id", "row"))
    schema = f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long"

    return stream.mapInArrow(lambda batches: open_windows(batches, share, negatives), schema)
