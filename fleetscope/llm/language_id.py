"""Language identification with a small byte convolutional network.

The network reads fixed-length windows of lower-cased UTF-8 bytes. Filters of
several widths slide over a window, each keeps its strongest response (max
pooling), and a softmax layer turns the pooled responses into language
probabilities. It is trained in numpy on a bounded sample of labelled windows and
applied to every window of every text; a text's probabilities are the
length-weighted mean over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.tables import read_documents
from fleetscope.llm.textbatch import text_slices

UNDETERMINED = "und"
WINDOW = 256  # bytes per window
WIDTHS = (2, 3, 4)  # filter widths in bytes
FILTERS = 8  # filters of each width


@dataclass
class ByteConvNet:
    """filters[i] has shape (width, 256, FILTERS): one row of weights per byte value and position."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray


def _padded(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Bytes past a window's length become 0, and so do the bytes that wide filters read beyond its end."""
    out = np.zeros((len(windows), windows.shape[1] + max(WIDTHS) - 1), np.uint8)
    out[:, :windows.shape[1]] = np.where(np.arange(windows.shape[1]) < lengths[:, None], windows, 0)
    return out


def train(windows: np.ndarray, lengths: np.ndarray, labels: list[str], epochs: int = 8, batch: int = 64,
          rate: float = 0.01, seed: int = 7) -> ByteConvNet:
    """Fit the network to labelled windows (uint8, one row each) by Adam on the cross-entropy.

    Languages weigh the same however many windows they have, and half of the
    windows are shortened at random in each epoch so that short texts are learned too.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    weight = len(y) / (len(languages) * np.bincount(y)[y])
    pooled_size = FILTERS * len(WIDTHS)
    params = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    params += [rng.normal(0, 0.1, (pooled_size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    positions = np.arange(windows.shape[1])
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(order), batch):
            pick = order[at:at + batch]
            short = np.where(rng.random(len(pick)) < 0.5, rng.integers(8, windows.shape[1] + 1, len(pick)), windows.shape[1])
            data = _padded(windows[pick], np.minimum(lengths[pick], short))
            rows = np.arange(len(pick))[:, None]
            pooled, best = [], []
            for w, table in zip(WIDTHS, params):
                response = sum(table[k][data[:, k:k + len(positions)]] for k in range(w))
                best.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, best[-1][:, None, :], axis=1)[:, 0])
            hidden = np.tanh(np.concatenate(pooled, axis=1))
            logits = hidden @ params[-2] + params[-1]
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(pick)), y[pick]] -= 1
            p *= (weight[pick] / len(pick))[:, None]
            back = (p @ params[-2].T) * (1 - hidden ** 2)
            grads = [np.zeros_like(t) for t in params[:-2]] + [hidden.T @ p, p.sum(axis=0)]
            for i, w in enumerate(WIDTHS):
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                for k in range(w):
                    np.add.at(grads[i][k], (data[rows, best[i] + k], np.arange(FILTERS)[None, :]), part)
            step += 1
            pace = rate * 0.5 * (1 + np.cos(np.pi * epoch / epochs))
            for j, g in enumerate(grads):
                first[j] = 0.9 * first[j] + 0.1 * g
                second[j] = 0.999 * second[j] + 0.001 * g * g
                params[j] = params[j] - pace * (first[j] / (1 - 0.9 ** step)) / (np.sqrt(second[j] / (1 - 0.999 ** step)) + 1e-8)
    return ByteConvNet(languages, [p.astype(np.float32) for p in params[:-2]],
                       params[-2].astype(np.float32), params[-1].astype(np.float32))


class _Scorer:
    """Applies a network to many windows at once.

    A filter's response is a sum over its byte positions, so the sums for all byte
    pairs are tabulated first and each window position needs half the look-ups.
    """

    def __init__(self, net: ByteConvNet):
        self.net = net
        self.tables = []
        for w, table in zip(WIDTHS, net.filters):
            steps = []
            for k in range(0, w, 2):
                if k + 1 < w:
                    steps.append((k, True, (table[k][:, None, :] + table[k + 1][None, :, :]).reshape(65536, FILTERS)))
                else:
                    steps.append((k, False, table[k]))
            self.tables.append(steps)

    def probabilities(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, chunk: int = 128) -> np.ndarray:
        out = np.empty((len(starts), len(self.net.languages)), np.float32)
        tail = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
        views = np.lib.stride_tricks.sliding_window_view(tail, WINDOW)
        for at in range(0, len(starts), chunk):
            size = int(lengths[at:at + chunk].max())
            window = _padded(views[starts[at:at + chunk], :size], lengths[at:at + chunk])
            pairs = window[:, :-1].astype(np.int32) * 256 + window[:, 1:]
            pooled = []
            for steps in self.tables:
                response = None
                for k, paired, table in steps:
                    part = table.take((pairs if paired else window)[:, k:k + size], axis=0)
                    response = part if response is None else np.add(response, part, out=response)
                while half := response.shape[1] // 2:  # by halves: long contiguous runs are much faster than .max(axis=1)
                    odd = response[:, 2 * half:]
                    response = np.maximum(response[:, :half], response[:, half:2 * half])
                    if odd.shape[1]:
                        np.maximum(response[:, :1], odd, out=response[:, :1])
                pooled.append(response[:, 0])
            logits = np.tanh(np.concatenate(pooled, axis=1)) @ self.net.weights + self.net.bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            out[at:at + chunk] = p / p.sum(axis=1, keepdims=True)
        return out


def score_texts(scorer: _Scorer, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and probability of each text; texts without a letter get ``und`` and 0."""
    lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    best = np.zeros(len(texts), np.int64)
    score = np.zeros(len(texts))
    for piece in text_slices(pc.utf8_lower(texts)):
        sizes = np.diff(piece.bounds)
        counts = -(-sizes // WINDOW)
        row = np.repeat(np.arange(piece.rows), counts)
        if not len(row):
            continue
        nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = piece.bounds[row] + nth * WINDOW
        lengths = np.minimum(WINDOW, piece.bounds[row + 1] - starts)
        order = np.argsort(lengths, kind="stable")  # windows of like length share a chunk
        p = np.empty((len(row), len(scorer.net.languages)))
        p[order] = scorer.probabilities(piece.data, starts[order], lengths[order])
        filled = np.flatnonzero(counts)
        mean = np.add.reduceat(p * lengths[:, None], (np.cumsum(counts) - counts)[filled]) / sizes[filled, None]
        best[piece.first_row + filled] = mean.argmax(axis=1)
        score[piece.first_row + filled] = mean.max(axis=1)
    names = [scorer.net.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
    return names, np.where(lettered, np.clip(score, 0, 1), 0.0)


def held_out(id_column: Column) -> Column:
    """The quarter of documents that is kept from training: crc32 of the id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_sample(docs: DataFrame, per_language: int = 900, max_languages: int | None = None) -> list[tuple[str, bytes]]:
    """One window at a hashed position from about ``per_language`` labelled texts of each language.

    A text is taken when the hash of its id falls under its language's sampling rate, so the
    driver gets about ``per_language`` windows for each label however large the corpus is. With
    ``max_languages``, only that many labels are learned, the most frequent ones.
    """
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    counts = (counts.limit(max_languages) if max_languages else counts).collect()
    if not counts:
        return []
    rate = F.create_map(*(F.lit(x) for r in counts for x in (r["lang"], per_language / r["count"])))[F.col("lang")]
    text, key = F.col("text"), F.xxhash64(F.col("doc_id"), F.lit("window"))
    at = F.pmod(key, F.greatest(F.length(text) - WINDOW, F.lit(1)).cast("long")).cast("int") + 1
    windows = (labelled.where((F.pmod(key, F.lit(1 << 40)) < rate * (1 << 40)) & text.rlike(r"\p{L}"))
               .select("lang", F.encode(F.lower(F.substring(text, at, F.lit(WINDOW))), "utf-8").alias("data")))
    return sorted((r.lang, bytes(r.data[:WINDOW])) for r in windows.collect())


def fit(docs: DataFrame, **bounds: int) -> ByteConvNet | None:
    """Train on a bounded sample of ``docs``; None when no row is labelled."""
    sample = training_sample(docs, **bounds)
    if not sample:
        return None
    windows = np.frombuffer(b"".join(data.ljust(WINDOW, b"\0") for _, data in sample), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.array([len(data) for _, data in sample]), [lang for lang, _ in sample])


def identify_languages(docs: DataFrame, net: ByteConvNet | None = None) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, one row per input row.
    Only the text is an input of a prediction. Texts that are null or have no letter
    get ``und`` with score 0; so does every text when there is no labelled row to learn
    from. Repeated rows are scored alike. Other columns of ``docs`` are ignored.
    """
    net = net or fit(docs)
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("held_out", T.BooleanType()),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    if net is None:
        return rows.select("doc_id", "held_out", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(net)
        for batch in batches:
            names, scores = score_texts(scorer, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "held_out", "lang_pred", "score"])

    return rows.mapInArrow(score, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language and confidence of every document."""
    return identify_languages(read_documents(spark, tables_dir))


def keep_known_languages(docs: DataFrame, min_lead: float = 0.05) -> DataFrame:
    """``docs`` without the texts that look like none of the labelled languages; the columns stay.

    A text goes when it is null, has no letter, or leaves all languages about equally likely: its best
    one has to pass an even share by ``min_lead`` of what is left to certainty. A text in a
    language without labels stays where it resembles a labelled one. Where
    ``lang`` is missing, the prediction takes its place. Without any label, texts with
    letters stay as they are.
    """
    net = fit(docs)
    if net is None:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))

    even = 1 / len(net.languages)
    least = even + min_lead * (1 - even) - 1e-6

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(net)
        for batch in batches:
            names, scores = score_texts(scorer, batch.column("text"))
            place = batch.schema.get_field_index("lang")
            filled = batch.set_column(place, batch.schema.field(place), pc.coalesce(batch.column(place), pa.array(names, batch.column(place).type)))
            yield filled.filter(pa.array((np.array(names) != UNDETERMINED) & (scores >= least)))

    return docs.mapInArrow(keep, docs.schema)
