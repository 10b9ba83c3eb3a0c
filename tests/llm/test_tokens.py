import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from fleetscope.llm import pieces, token_files, wordtable
from fleetscope.llm.packing import pack_ids, unpack_ids
from fleetscope.llm.tables import tokenizer_file
from fleetscope.llm.textbatch import text_slices

TEXTS = [None, "", " ", "  two  spaces  ", "trailing ", "▁a▁▁b ▁", "\n\n a\tb ", "é\U0001f600 ß\x00x 漢字", "a<|endoftext|>b <|endoftext|>", "</s> <s> <0x0A>",
         "ΟΔΟΣ. ΣΑΣ", "x\x1cy\x85z\xa0w", "é ́a", "Plain words, repeated words; plain words.", "long " * 60_000, "x" * 3000]


def table_of(documents):
    rows = list(enumerate(TEXTS)) + [(3, TEXTS[3])]
    return documents(*rows).withColumns({"ids": F.lit("clash"), "start": F.lit(0), "shard": F.lit(0)}), rows


def test_pieces_equal_the_library(documents):
    docs, rows = table_of(documents)
    path = tokenizer_file("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = pieces.encode_and_decode(docs, path).collect()
    assert len(found) == len(rows)
    for r in found:
        want = model.encode(TEXTS[r.doc_id] or "", add_eos=True)
        assert r.ids == want
        assert r.decoded == model.decode(want)


def test_full_word_table_starts_anew():
    table = wordtable.WordTable(lambda words: [[len(w)] * len(w) for w in words], max_words=3)
    for _ in range(3):
        assert len(table.places) in (0, 5)
        ids, bounds = table.ids([[b"a", b"ccc"], [], [b"bb", b"a", b"dddd", b""]], 9)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [[1, 3, 3, 3, 9], [9], [2, 2, 1, 4, 4, 4, 4, 9]]


def test_token_files_round_trip(spark, documents, tmp_path):
    docs, rows = table_of(documents)
    path = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "tokens"), path, end_id=2)
    segments = token_files.read_token_files(spark, str(tmp_path / "tokens"))
    tokenizer = Tokenizer.from_file(path)
    want, start = [], 0
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, ids))
        start += len(ids)
    assert sorted((r.doc_id, r.start, r.ids) for r in token_files.unpack_documents(segments).collect()) == want
    assert sorted(tuple(r) for r in token_files.checksum_documents(segments).collect()) == [
        (i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, at, ids in want]


def test_word_forms_share_entries_and_keep_their_ids(tmp_path):
    # Made up: forms of words, and characters and special tokens that must stay as they are.
    texts = ["Word word, WORD. word word... (Word)", "IT'S it's, don't, DON'T! l'A a's'S-x", "H\u0331A, h\u0331a Y\u030a. E\u0301, a=\u0338b É, İI. ẞ,", "",
             "A<|endoftext|>B, <|ENDOFTEXT|>, a<|endoftext|>, <|EndOfText|>", "x_y a1,B2. A", ", a", "e.g. A,b;C U.S.A."]
    path = tokenizer_file("word_bpe_49k.json")
    cased, joined = str(tmp_path / "cased.json"), str(tmp_path / "joined.json")
    other = Tokenizer.from_file(path)
    other.normalizer = normalizers.NFC()
    other.save(cased)
    other.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    other.save(joined)
    entries = []
    for name in (path, cased, joined):
        tokenizer = Tokenizer.from_file(name)
        table = wordtable.WordTable(token_files._word_tokenizer(name))
        for piece in text_slices(pa.array(texts)):
            rows = token_files._word_splitter(name)(piece)
            ids, bounds = table.ids(rows, 2)
            assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [tokenizer.encode(text, add_special_tokens=False).ids + [2] for text in texts]
            entries.append(len(set(rows[0])))
    assert entries == [6, 8, 6]  # word , . ... (word) / Word word WORD , . ... (Word ) / whole words


def test_empty_table(spark, documents, tmp_path):
    none = documents((1, "x")).limit(0)
    assert pieces.encode_and_decode(none, tokenizer_file("piece_bpe_32k.model")).count() == 0
    token_files.write_token_files(none, str(tmp_path / "none"), tokenizer_file("word_bpe_49k.json"), 2)
    assert token_files.checksum_documents(token_files.read_token_files(spark, str(tmp_path / "none"))).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=900), st.data())
def test_packing_round_trip(values, data):
    ids = np.array(values, np.uint32)
    packed = pack_ids(ids)
    assert (unpack_ids(packed) == ids).all() and len(unpack_ids(packed)) == len(ids)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(0, len(ids) + 5))
    assert unpack_ids(packed, start, stop).tolist() == ids[start:stop].tolist()


def test_outliers_do_not_widen_a_block():
    ids = np.arange(2560, dtype=np.uint32) % 16 + 40_000
    outliers = ids.copy()
    outliers[::100] = 4_000_000_000
    assert len(pack_ids(ids)) < 2560 * 0.6
    assert len(pack_ids(outliers)) < len(pack_ids(ids)) + 26 * 5 + 1
