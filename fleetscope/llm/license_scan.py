"""Licence notices in texts, by patience alignment.

A notice is rarely copied to the letter. Words that occur once in a passage and once in the
notice are anchors; the longest run of anchors in the same order is kept, and the
gaps between them are aligned the same way. The part of the notice's words that find a
partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fleetscope.llm.license_texts import notices
from fleetscope.llm.tables import read_documents

WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
# Every notice has one of these words; texts and passages without any are skipped.
CUE = r"(?i)licen[cs]e|rights|permission|redistribution|unencumbered|commons|\bcc0?\b"
_CUE = re.compile(CUE)


def longest_rising(values: Sequence[int]) -> list[int]:
    """Positions of a longest strictly rising subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(values)
    for i, value in enumerate(values):
        at = bisect_left(tails, value)
        before[i] = ends[at - 1] if at else -1
        tails[at:at + 1] = [value]
        ends[at:at + 1] = [i]
    found = []
    i = ends[-1] if ends else -1
    while i >= 0:
        found.append(i)
        i = before[i]
    return found[::-1]


def align(text: Sequence[str], notice: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of equal words (position in ``text``, position in ``notice``), rising in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [((0, len(text), 0, len(notice)), False, False)]  # with whether an aligned word stands before and after
    while gaps:
        (a, a_end, b, b_end), tied, tied_after = gaps.pop()
        while tied and a < a_end and b < b_end and text[a] == notice[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while tied_after and a < a_end and b < b_end and text[a_end - 1] == notice[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        counts, noticed = Counter(text[a:a_end]), Counter(notice[b:b_end])
        place = {w: i for i, w in enumerate(text[a:a_end], a) if counts[w] == 1}
        anchors = [(place[w], i) for i, w in enumerate(notice[b:b_end], b) if noticed[w] == 1 and w in place]
        kept = [anchors[i] for i in longest_rising([x for x, _ in anchors])]
        pairs += kept
        for i in range(len(kept) + 1 if kept else 0):
            x, y = kept[i - 1] if i else (a - 1, b - 1)
            x_end, y_end = kept[i] if i < len(kept) else (a_end, b_end)
            gaps.append(((x + 1, x_end, y + 1, y_end), i > 0 or tied, i < len(kept) or tied_after))
    return sorted(pairs)


def passages(words: Sequence[str], cues: Sequence[int], reach: int) -> list[tuple[int, int]]:
    """Where a notice may stand: around cues within ``reach`` of each other, and around each
    cue alone, without its repetitions (a notice given twice has no unique words)."""
    found = []
    first = 0
    for last in range(len(cues)):
        if last + 1 == len(cues) or cues[last + 1] - cues[first] > reach:
            found.append((cues[first] - reach, cues[last] + reach + 1))
            first = last + 1
    places: dict[str, list[int]] = {}
    for i in cues:
        places.setdefault(words[i], [-1]).append(i)
    for same in places.values():
        for before, i, after in zip(same, same[1:], [*same[2:], len(words)]):
            found.append((max(before + 1, i - reach), min(after, i + reach + 1)))
    return list(dict.fromkeys((max(0, a), min(len(words), b)) for a, b in found))


class NoticeFinder:
    def __init__(self, known: list[tuple[str, str]], coverage: float):
        self.known = [(name, [w.lower() for w in WORD.findall(text)]) for name, text in known]
        self.coverage = coverage

    def find(self, text: str) -> list[dict]:
        """The notices in a text, none overlapping: of competing ones, the one with most aligned words."""
        spans = [m.span() for m in WORD.finditer(text)]
        words = [text[a:b].lower() for a, b in spans]
        cues = [i for i, w in enumerate(words) if _CUE.search(w)]
        present = set(words)
        found = []
        for name, notice in self.known if cues else []:
            if sum(w in present for w in notice) < self.coverage * len(notice):
                continue
            for start, end in passages(words, cues, len(notice) + len(notice) // 4):
                pairs = align(words[start:end], notice)
                if len(pairs) >= self.coverage * len(notice) and pairs[-1][0] - pairs[0][0] < 2 * len(notice):
                    found.append((len(pairs), len(pairs) / len(notice), name, spans[start + pairs[0][0]][0], spans[start + pairs[-1][0]][1]))
        kept: list[dict] = []
        for _, covered, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
            if not any(start < k["end"] and k["start"] < end for k in kept):
                kept.append({"license": name, "start": start, "end": end, "coverage": covered})
        return sorted(kept, key=lambda k: k["start"])


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None, coverage: float = 0.85) -> DataFrame:
    """Find known licence notices in every whole text.

    Returns ``doc_id`` and ``notices``, one row per input row: for each notice its SPDX identifier
    ``license``, ``start`` and ``end`` in characters, and the ``coverage``, at least as given. Texts
    that are null or hold no notice get an empty list. Other columns of ``docs`` are ignored.
    """
    rows = docs.select("doc_id", "text")
    known = notices() if known is None else known
    item = pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(known, coverage)
        for batch in batches:
            texts = batch.column("text")
            hinted = pc.fill_null(pc.match_substring_regex(texts, CUE), False).to_pylist()
            found = [finder.find(texts[i].as_py()) if hint else [] for i, hint in enumerate(hinted)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(item))], names=["doc_id", "notices"])

    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                 "notices array<struct<license: string, start: int, end: int, coverage: double>>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_documents(spark, tables_dir))
