"""Patched frame-of-reference packing of token ids.

Ids are packed in blocks of 256. A block stores its least id, and the differences to it at
the width that fits 90% of them; the bits that do not fit go to an exception list. The
index of block starts lets a reader unpack only the blocks that it needs.

Layout, little-endian: number of ids (uint32), number of exceptions (uint32); per block the
start of its packed words (uint32), the start of its exceptions (uint32), its least id
(uint32) and width (uint8); the packed words (uint64); per exception its place in the block
(uint8) and the bits above the width (uint32).
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
FIT = 0.9  # part of a block's ids that the packed width must fit
_LANES = 64  # this many values fill whole 64-bit words at any width
_INDEX = np.dtype([("words", "<u4"), ("exceptions", "<u4"), ("least", "<u4"), ("width", "u1")])
_EXCEPTION = np.dtype([("place", "u1"), ("high", "<u4")])


def _bits(values: np.ndarray) -> np.ndarray:
    """Number of bits that each value needs."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 values below 2**width as rows of ``width`` words."""
    words = np.zeros((len(values), width), np.uint64)
    for i in range(_LANES):
        word, shift = divmod(i * width, 64)
        words[:, word] |= values[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= values[:, i] >> np.uint64(64 - shift)
    return words


def _unpack(words: np.ndarray, width: int) -> np.ndarray:
    values = np.empty((len(words), _LANES), np.uint64)
    for i in range(_LANES):
        word, shift = divmod(i * width, 64)
        values[:, i] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            values[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    return values & np.uint64((1 << width) - 1)


def pack_ids(ids: np.ndarray) -> bytes:
    """Pack ids below 2**32."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.empty(blocks * BLOCK, np.uint64)
    padded[:len(ids)] = ids
    padded[len(ids):] = ids[-1] if len(ids) else 0
    padded = padded.reshape(blocks, BLOCK)
    index = np.zeros(blocks, _INDEX)
    if blocks:
        index["least"] = padded.min(axis=1)
        padded -= index["least"][:, None]
        at = int(FIT * (BLOCK - 1))
        index["width"] = _bits(np.partition(padded, at, axis=1)[:, at])
    high = padded >> index["width"][:, None].astype(np.uint64)
    block, place = np.nonzero(high)
    exceptions = np.zeros(len(block), _EXCEPTION)
    exceptions["place"], exceptions["high"] = place, high[block, place]
    index["exceptions"] = np.searchsorted(block, np.arange(blocks))
    sizes = index["width"].astype(np.int64) * (BLOCK // _LANES)
    starts = np.cumsum(sizes) - sizes
    index["words"] = starts
    words = np.zeros(int(sizes.sum()), "<u8")
    for width in np.unique(index["width"]):
        if width:
            rows = np.flatnonzero(index["width"] == width)
            low = padded[rows] & np.uint64((1 << int(width)) - 1)
            packed = _pack(low.reshape(-1, _LANES), int(width)).reshape(len(rows), -1)
            words[starts[rows][:, None] + np.arange(packed.shape[1])] = packed
    return np.array([len(ids), len(exceptions)], "<u4").tobytes() + index.tobytes() + words.tobytes() + exceptions.tobytes()


def unpack_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` (all by default); other blocks are not unpacked."""
    count, n_exceptions = np.frombuffer(data, "<u4", 2)
    stop = int(count) if stop is None else min(stop, int(count))
    if start >= stop:
        return np.empty(0, np.uint32)
    index = np.frombuffer(data, _INDEX, -(-int(count) // BLOCK), 8)
    exceptions = np.frombuffer(data, _EXCEPTION, int(n_exceptions), len(data) - int(n_exceptions) * _EXCEPTION.itemsize)
    offset = 8 + index.nbytes
    words = np.frombuffer(data, "<u8", (len(data) - exceptions.nbytes - offset) // 8, offset)
    first, last = start // BLOCK, -(-stop // BLOCK)
    ends = np.append(index["exceptions"], n_exceptions)
    wanted = index[first:last]
    values = np.zeros((len(wanted), BLOCK), np.uint64)
    for width in np.unique(wanted["width"]):
        if width:
            rows = np.flatnonzero(wanted["width"] == width)
            packed = words[wanted["words"][rows].astype(np.int64)[:, None] + np.arange(int(width) * (BLOCK // _LANES))]
            values[rows] = _unpack(packed.reshape(-1, int(width)), int(width)).reshape(len(rows), BLOCK)
    patches = exceptions[ends[first]:ends[last]]
    block = np.repeat(np.arange(len(wanted)), np.diff(ends[first:last + 1].astype(np.int64)))
    values[block, patches["place"]] |= patches["high"].astype(np.uint64) << wanted["width"][block].astype(np.uint64)
    values += wanted["least"][:, None]
    return values.ravel()[start - first * BLOCK:stop - first * BLOCK].astype(np.uint32)
