import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import language_id

# Made-up syllables for two invented languages.
SYLLABLES = {"aa": ["ka", "to", "mi", "ré"], "bb": ["schu", "wen", "ing", "ßt"]}


def sentence(lang, words, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(3)
    return [(i, sentence(lang, rng.randint(3, 60), rng), lang) for i, lang in enumerate(["aa", "bb"] * 150)]


def test_held_out_accuracy_and_odd_texts(documents, labelled):
    rng = random.Random(5)
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 + 3 = 15!", "aa"), (1003, sentence("bb", 20_000, rng), None),
           (1004, labelled[0][1], None), (1004, labelled[0][1], None)]
    docs = documents(*labelled, *odd).withColumn("lang_pred", F.lit("clash")).withColumn("score", F.lit(9))
    rows = language_id.identify_languages(docs).collect()
    assert len(rows) == len(labelled) + len(odd)
    got = {r.doc_id: r for r in rows}
    right = [got[i].lang_pred == lang for i, _, lang in labelled if got[i].held_out]
    assert np.mean(right) > 0.95
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, *_ in labelled)
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (1000, 1001, 1002))
    assert got[1003].lang_pred == "bb"
    assert got[1004].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in rows)


def test_held_out_rows_do_not_teach(documents, labelled):
    wrong = [(i, text, "zz" if zlib.crc32(str(i).encode()) % 4 == 2 else lang) for i, text, lang in labelled]
    assert {r.lang_pred for r in language_id.identify_languages(documents(*wrong)).collect()} == {"aa", "bb"}


def test_without_labels_or_rows(documents):
    assert [tuple(r) for r in language_id.identify_languages(documents((1, "some words"))).collect()] == [(1, False, "und", 0.0)]
    assert language_id.identify_languages(documents((1, "x")).limit(0)).count() == 0


def test_pooling_matches_direct_convolution(labelled):
    """The tabulated scorer gives what sliding the filters byte by byte gives."""
    texts = [text.lower().encode()[:language_id.WINDOW] for _, text, _ in labelled[:40]]
    lengths = np.array([len(t) for t in texts])
    windows = np.frombuffer(b"".join(t.ljust(language_id.WINDOW, b"\0") for t in texts), np.uint8).reshape(len(texts), -1)
    net = language_id.train(windows, lengths, [lang for *_, lang in labelled[:40]], epochs=1)
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.cumsum(lengths) - lengths
    got = language_id._Scorer(net).probabilities(data, starts, lengths, chunk=1)
    for text, row in zip(texts, got):
        pooled = []
        for width, table in zip(language_id.WIDTHS, net.filters):
            padded = list(text) + [0] * width
            pooled.append(np.max([sum(table[k][padded[i + k]] for k in range(width)) for i in range(len(text))], axis=0))
        logits = np.tanh(np.concatenate(pooled)) @ net.weights + net.bias
        want = np.exp(logits) / np.exp(logits).sum()
        assert np.allclose(row, want, atol=1e-4)
