"""SentencePiece encoding and decoding by a table of distinct chunks.

The model's pieces never continue past a white-space marker, so a text can be cut before
each run of markers and every chunk be segmented by itself. Corpora repeat their words:
each task segments every distinct chunk once and joins the ids back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetscope.llm.tables import read_documents, tokenizer_file
from fleetscope.llm.textbatch import text_slices
from fleetscope.llm.wordtable import WordTable

MARKER = "▁"
TABLE_CHUNKS = 100_000  # distinct chunks that a task remembers before it starts anew; bounds its memory
_CHUNK = re.compile(b" +[^ ]*")


def load_model(path: str) -> SentencePieceProcessor:
    """Load a model whose chunks can be segmented apart; others are refused."""
    model = SentencePieceProcessor(model_file=path)
    if any(MARKER in model.id_to_piece(i).lstrip(MARKER) for i in range(model.get_piece_size())):
        raise ValueError("this model has pieces that continue past a white-space marker")
    if model.encode("a  b ", out_type=str) != model.encode("a", out_type=str) + model.encode(" b", out_type=str) + model.encode("", out_type=str) + [MARKER]:
        raise ValueError("this model rewrites white space")
    return model


def chunks(text: bytes) -> list[bytes]:
    """The chunks of a UTF-8 text, each without its first marker (the library adds one in front)."""
    if not text:
        return []
    text = text.replace(MARKER.encode(), b" ")
    if b"  " in text or text[:1] == b" " or text[-1:] == b" ":
        return [c[1:] for c in _CHUNK.findall(b" " + text)]
    return text.split(b" ")


def encode_slices(texts: pa.Array, table: WordTable, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, ids and row bounds of some rows at a time; ``end_id`` closes each row."""
    for piece in text_slices(texts):
        data = piece.data.tobytes()
        rows = [chunks(data[a:b]) for a, b in zip(piece.bounds[:-1], piece.bounds[1:])]
        yield piece.first_row, *table.ids(rows, end_id)


def _segmenter(model: SentencePieceProcessor):
    lone = [model.piece_to_id(MARKER)]  # the library gives an empty text no marker

    def segment(words: list[bytes]) -> list[list[int]]:
        return [ids if word else lone for word, ids in zip(words, model.encode([w.decode() for w in words], num_threads=1))]

    return segment


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``doc_id``, ``ids`` (with the end id, and no start id) and ``decoded``, the text
    that the ids stand for, one row per input row. A null or empty text has the end id only.
    Other columns of ``docs`` are ignored.
    """
    rows = docs.select("doc_id", "text")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        table = WordTable(_segmenter(model), TABLE_CHUNKS)
        for batch in batches:
            for first, ids, bounds in encode_slices(batch.column("text"), table, model.eos_id()):
                decoded = model.decode([ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(bounds) - 1),
                                                  pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids)), pa.array(decoded, pa.string())],
                                                 names=["doc_id", "ids", "decoded"])

    return rows.mapInArrow(convert, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of ids, and digests of the ids and of the decoded text, of all documents."""
    coded = encode_and_decode(read_documents(spark, tables_dir), model_path or tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
