"""A table of distinct words and their token ids, kept by each Python worker across its tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, repeat

import numpy as np

MAX_WORDS = 1_000_000  # by default, a fuller table starts anew, which only costs time

_kept: dict[str, WordTable] = {}


def kept_table(name: str, make: Callable[[], WordTable]) -> WordTable:
    """This worker's table called ``name``, made when it is first asked for."""
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


class WordTable:
    """Looks up the ids of word lists; words not seen yet are tokenized together by ``tokenize``."""

    def __init__(self, tokenize: Callable[[list[bytes]], Sequence[Sequence[int]]], max_words: int = MAX_WORDS):
        self.tokenize = tokenize
        self.max_words = max_words
        self._clear()

    def _clear(self) -> None:
        self.places: dict[bytes, int] = {}
        self.flat = np.empty(1 << 16, np.int32)
        self.starts = np.zeros(1 << 14, np.int64)
        self.used = 0

    def _learn(self, new: list[bytes]) -> None:
        found = self.tokenize(new)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        first = len(self.places)
        self.places.update(zip(new, range(first, first + len(new))))
        while len(self.starts) <= len(self.places):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        self.starts[first + 1:len(self.places) + 1] = self.used + np.cumsum(sizes)
        total = int(sizes.sum())
        while len(self.flat) < self.used + total:
            self.flat = np.concatenate([self.flat, np.empty_like(self.flat)])
        self.flat[self.used:self.used + total] = np.fromiter(chain.from_iterable(found), np.int32, total)
        self.used += total

    def ids(self, rows: list[list[bytes]], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all rows in order, each row closed by ``end_id``, and the bounds of the rows."""
        if len(self.places) > self.max_words:
            self._clear()
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        words = list(chain.from_iterable(rows))
        place = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(place < 0)
        if len(unknown):
            new = [words[i] for i in unknown.tolist()]
            self._learn(list(dict.fromkeys(new)))
            place[unknown] = np.fromiter(map(self.places.__getitem__, new), np.int64, len(new))
        sizes = self.starts[place + 1] - self.starts[place]
        word_ends = np.concatenate([[0], np.cumsum(sizes)])
        row_ends = word_ends[np.cumsum(counts)]
        source = np.arange(word_ends[-1]) + np.repeat(self.starts[place] - word_ends[:-1], sizes)
        bounds = np.concatenate([[0], row_ends + np.arange(1, len(rows) + 1)])
        return np.insert(self.flat[source], row_ends, end_id), bounds
