"""Token files: all documents' ids in ascending order of their ids, packed and indexed.

Documents are range-partitioned by id and tokenized where they are written. A file is a
Parquet table whose rows are segments: the ids of some whole documents in patched
frame-of-reference blocks, with the documents' ids and lengths beside them. Spark's
committer writes them, so a lost executor leaves no half-written file, and they can lie
in any store that Spark reaches.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetscope.llm.packing import pack_ids, unpack_ids
from fleetscope.llm.tables import read_documents, tokenizer_file
from fleetscope.llm.textbatch import TextSlice, lower_ascii, text_slices
from fleetscope.llm.wordtable import WordTable, kept_table
from fleetscope.session import work_dir


_LETTER = np.zeros(256, bool)
_LETTER[list(string.ascii_letters.encode())] = True
_MARK = np.zeros(256, bool)
_MARK[list(string.punctuation.encode())] = True


@lru_cache(maxsize=1)
def _load(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


@lru_cache(maxsize=1)
def _word_splitter(path: str) -> Callable[[TextSlice], list[list[bytes]]]:
    """The words of each row of a slice, brought to fewer distinct forms that have the same ids.

    Punctuation behind a letter becomes a word of its own, and capitals become small, so "Word", "word,"
    and "word." need one entry of a word table. Each step is left out for tokenizers whose ids it would change.
    """
    tokenizer = _load(path)

    def same_ids(one: list[str], other: list[str]) -> bool:
        return tokenizer.encode(" ".join(one), add_special_tokens=False).ids == tokenizer.encode(" ".join(other), add_special_tokens=False).ids

    marked = [(mark, end) for mark in string.punctuation for end in ("", "s", "-")]
    cuts = same_ids([f"ab{mark}{end}" for mark, end in marked], [f"ab {mark}{end}" for mark, end in marked])
    folds = same_ids(list(string.ascii_uppercase), list(string.ascii_lowercase)) and same_ids(["THE", "Word'S"], ["the", "word's"])
    added = [re.escape(token.content.encode()) for token in tokenizer.get_added_tokens_decoder().values()]
    raw = re.compile(b"|".join(added), re.IGNORECASE) if added else None  # looked for in the text as it is written

    def split(piece: TextSlice) -> list[list[bytes]]:
        data, bounds = piece.data, piece.bounds
        free = np.ones(len(data), bool)
        for found in raw.finditer(data) if raw else ():
            free[found.start():found.end()] = False
        if folds:  # a letter before other than ASCII may form one character with it
            free_capital = free.copy()
            free_capital[:-1] &= data[1:] < 128
            data = np.where(free_capital, lower_ascii(data), data)
        if cuts:
            places = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]] & free[:-1]) + 1
            data, bounds = np.insert(data, places, ord(" ")), bounds + np.searchsorted(places, bounds)
        text = data.tobytes()
        return [text[a:b].split() for a, b in zip(bounds[:-1], bounds[1:])]

    return split


def _word_tokenizer(path: str):
    """Ids of single words. Only for tokenizers that split at white space and drop it."""
    tokenizer = _load(path)
    if tokenizer.encode("a b\n c", add_special_tokens=False).ids != [i for w in "abc" for i in tokenizer.encode(w, add_special_tokens=False).ids]:
        raise ValueError("this tokenizer does not treat words apart")

    def tokenize(words: list[bytes]) -> list[list[int]]:
        found: list[list[int]] = []
        for first in range(0, len(words), 5000):  # one text of many words is faster than many texts
            text = [w.decode() for w in words[first:first + 5000]]
            encoded = tokenizer.encode(" ".join(text), add_special_tokens=False)
            starts = np.cumsum([0] + [len(w) + 1 for w in text])
            bounds = np.searchsorted([start for start, _ in encoded.offsets], starts).tolist()
            ids = encoded.ids
            found += [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        return found

    return tokenize


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize every whole text, close it with ``end_id`` and write all ids to the folder ``path``.

    A null or empty text has the end id only. Rows that repeat an id follow each other. An empty table
    gives files without segments. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept_table(tokenizer_path, lambda: WordTable(_word_tokenizer(tokenizer_path)))
        split = _word_splitter(tokenizer_path)
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for piece in text_slices(batch.column("text")):
                ids, bounds = table.ids(split(piece), end_id)
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard], pa.int32()), "segment": pa.array([number], pa.int32()), "before": pa.array([before], pa.int64()), "n_tokens": pa.array([len(ids)], pa.int64()),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, piece.rows], pa.int32()), batch.column("doc_id").slice(piece.first_row, piece.rows)),
                    "lengths": pa.array([np.diff(bounds)], pa.list_(pa.int64())), "packed": pa.array([pack_ids(ids)], pa.binary())})
                number, before = number + 1, before + len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    (ordered.mapInArrow(segments, f"shard int, segment int, before long, n_tokens long, doc_ids array<{id_type}>, lengths array<long>, packed binary")
     .write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The segments of the token files at ``path`` with ``start``, the number of ids in all segments before.

    Segments know how many ids come before them in their shard, so only the shards' totals, a row each,
    are added up and sent to where the segments are read.
    """
    files = spark.read.parquet(path)
    across = Window.orderBy("first_shard").rowsBetween(Window.unboundedPreceding, -1)  # a row for each shard
    shards = (files.groupBy(F.col("shard").alias("first_shard")).agg(F.sum("n_tokens").alias("total"))
              .select("first_shard", F.coalesce(F.sum("total").over(across), F.lit(0)).alias("ahead")))
    return files.join(F.broadcast(shards), F.col("shard") == F.col("first_shard")).withColumn("start", F.col("ahead") + F.col("before"))


def unpack_documents(segments: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (number of ids before it) and ``ids`` of each document in token files."""
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                bounds = np.concatenate([[0], np.cumsum(batch.column("lengths")[i].values.to_numpy())])
                ids = unpack_ids(batch.column("packed")[i].as_py())
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_ids")[i].values, "start": pa.array(bounds[:-1] + batch.column("start")[i].as_py()),
                                                  "ids": pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids.astype(np.int64)))})

    return segments.select("doc_ids", "lengths", "packed", "start").mapInArrow(unpack, f"doc_id {id_type}, start long, ids array<long>")


def checksum_documents(segments: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian 32-bit integers) of each document."""
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                lengths = batch.column("lengths")[i].values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                data = memoryview(unpack_ids(batch.column("packed")[i].as_py()).astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_ids")[i].values, "start": pa.array(bounds[:-1] + batch.column("start")[i].as_py()),
                                                  "n_tokens": pa.array(lengths), "ids_crc32": pa.array(sums, pa.int64())})

    return segments.select("doc_ids", "lengths", "packed", "start").mapInArrow(check, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write token files of all documents to the shared work folder and checksum them as read back."""
    path = work_dir(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), path, tokenizer_path or tokenizer_file("word_bpe_49k.json"), end_id)
    return checksum_documents(read_token_files(spark, path))
