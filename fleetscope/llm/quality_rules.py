"""Quality rules per document and per host.

Rules look at one document at a time, but bad hosts show in their sum: a site whose
pages mostly fail is junk, and so are those of its pages that happen to pass.
Failures are counted per host, each host's failure rate is shrunk towards the rate
that is usual in the corpus (a beta prior fitted to all hosts, so that a host with a few
pages is not judged by chance), and the host's verdict is joined back to its documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.components import saved
from fleetscope.llm.tables import read_documents
from fleetscope.llm.textbatch import U64, TextSlice, mix, span_hashes, text_slices, window_hashes, windows_within, word_spans

WINDOW_WORDS = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys equal another key of the same row, and which of them equal an earlier one."""
    keyed = mix(keys + rows.astype(U64) * U64(0x9E3779B97F4A7C15))
    order = np.argsort(keyed, kind="stable")
    same = keyed[order][1:] == keyed[order][:-1]
    later, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return any_other, later


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])


def measure(piece: TextSlice) -> list[np.ndarray]:
    """The MEASURES of each row of a slice."""
    data, rows = piece.data, np.arange(piece.rows)
    starts, ends, first_word = word_spans(piece)
    steps = np.zeros(len(data) + 1, np.int8)
    steps[starts] += 1
    steps[ends] -= 1
    in_word = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    continuation = (data & 0xC0) == 0x80

    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([piece.bounds[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_rows = np.searchsorted(piece.bounds, line_starts, "right") - 1
    next_break = np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)]
    line_ends = np.minimum(next_break, piece.bounds[line_rows + 1])
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_rows = line_starts[worded], line_ends[worded], line_rows[worded]
    _, again = _repeated(span_hashes(data, line_starts, line_ends), line_rows)

    at, bounds = windows_within(first_word, WINDOW_WORDS)
    covered = np.zeros(len(starts), bool)
    if len(at):
        windows = window_hashes(span_hashes(data, starts, ends), WINDOW_WORDS)[at]
        twice, _ = _repeated(windows, np.repeat(rows, np.diff(bounds)))
        for k in range(WINDOW_WORDS):
            covered[at[twice] + k] = True
    return [np.diff(first_word), _per_row(in_word & ~continuation, piece.bounds), _per_row(_SYMBOL[data], piece.bounds),
            np.bincount(line_rows[again], minlength=piece.rows), _per_row(covered, first_word)]


def measure_documents(docs: DataFrame) -> DataFrame:
    """``id``, ``source`` and the measures of every whole text (a null text has no words)."""
    rows = docs.select(F.col("doc_id").alias("id"), F.col("source").cast("string").alias("source"), "text")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                columns = [batch.column(c).slice(piece.first_row, piece.rows) for c in ("id", "source")]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(m, pa.int64()) for m in measure(piece)], names=["id", "source", *MEASURES])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, source string, " + ", ".join(f"{m} long" for m in MEASURES))


def host_of(source: Column) -> Column:
    """The host of a web address, without ``www.``; other sources count as hosts themselves."""
    return F.regexp_replace(F.lower(F.trim(source)), r"^[a-z][a-z0-9+.-]*://(?:[^/@]*@)?(?:www\.)?([^/:?#]+).*$", "$1")


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """Per ``host``: documents, failures, and the failure rate shrunk towards that of all hosts.

    The beta prior has the mean of the hosts' rates and, by the method of moments, the
    spread between hosts that chance within hosts does not explain. Every host counts once in both,
    so that one large bad host says little about the small ones.
    """
    hosts = saved(measured.where(F.col("host").isNotNull()).groupBy("host").agg(F.count("*").alias("documents"), F.count_if("base_failed").alias("failures")))
    rate = F.col("failures") / F.col("documents")
    sums = hosts.agg(F.sum(rate).alias("rates"), F.count("*").alias("hosts"), F.var_pop(rate).alias("spread"), F.avg(1 / F.col("documents")).alias("chance")).first()
    if not sums.hosts:
        return hosts.withColumn("rate", F.lit(0.0))
    mean = (sums.rates + 0.5) / (sums.hosts + 1)
    binomial = mean * (1 - mean)
    between = max(sums.spread - binomial * sums.chance, binomial / 1000)
    weight = max(binomial / between - 1, 1.0)
    return hosts.withColumn("rate", (F.col("failures") + mean * weight) / (F.col("documents") + weight))


def apply_quality_rules(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, max_host_rate: float = 0.5) -> DataFrame:
    """Judge every document by its own text and by its host.

    Returns one row per input row: ``doc_id``, the measures ``n_words``, ``word_chars``
    (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that repeat an
    earlier line) and ``n_repeat_words`` (words in five-word runs that occur twice), then
    ``base_failed`` (too few words, or too many repeated ones), ``kept`` (passed, and on a host
    whose shrunk failure rate is at most ``max_host_rate``), ``host`` and ``host_rate``.
    Documents without a source are judged by their text alone. Other columns are ignored.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    measured = saved(measure_documents(docs)).withColumn("host", host_of(F.col("source"))).withColumn("base_failed", failed)
    hosts = host_failure_rates(measured).select(F.col("host").alias("judged"), F.col("rate").alias("host_rate"))
    return (measured.join(hosts, F.col("host") == F.col("judged"), "left")
            .select(F.col("id").alias("doc_id"), *MEASURES, "base_failed",
                    (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept"), "host", "host_rate"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return apply_quality_rules(read_documents(spark, tables_dir))
