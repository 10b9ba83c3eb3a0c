import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetscope.llm import mixing


def corpus(sizes):
    """Documents of one to seven words; sizes[source] of them in each source."""
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i, " ".join(["word"] * (i % 7 + 1)), None, source))
            i += 1
    return rows


def test_power_meets_its_target():
    shares = [(math.log(1000), 1), (math.log(100), 3), (math.log(10), 2)]
    for limit in (1.5, 4, 50):
        assert mixing.repetition(shares, mixing.mixing_power(shares, max_repeats=limit)) == pytest.approx(limit)
    assert mixing.mixing_power(shares, max_repeats=1000) == 0
    assert mixing.entropy(shares, mixing.mixing_power(shares, target_entropy=1.5)) == pytest.approx(1.5)
    assert mixing.mixing_power(shares, target_entropy=9) == 0
    assert mixing.mixing_power(shares, target_entropy=0.1) == pytest.approx(1)


def test_every_document_is_used_and_small_sources_are_repeated(documents):
    rows = corpus({"big": 900, "middle": 200, "small": 40})
    mixed = mixing.mix_sources(documents(*rows), max_repeats=3.0).collect()
    uses = Counter(r.doc_id for r in mixed)
    assert set(uses) == {i for i, *_ in rows}
    have, drawn = Counter(), Counter()
    for i, text, _, source in rows:
        have[source] += len(text.split())
    for r in mixed:
        drawn[r.source] += r.tokens
    power = math.log(drawn["small"] / drawn["big"]) / math.log(have["small"] / have["big"])
    for source in have:  # shares follow the power, to within a document
        assert drawn[source] / drawn["big"] == pytest.approx((have[source] / have["big"]) ** power, abs=8 / drawn["big"])
    assert drawn["big"] == have["big"] and drawn["small"] == pytest.approx(3 * have["small"], abs=7)
    orders = defaultdict(list)
    for r in sorted(mixed, key=lambda r: r.position):
        orders[r.source, r["pass"]].append(r.doc_id)
    assert sorted(orders["small", 0]) == sorted(orders["small", 1]) and orders["small", 0] != orders["small", 1]
    first_half = Counter(r.source for r in mixed if r.position < 0.5)
    assert all(abs(first_half[s] / sum(r.source == s for r in mixed) - 0.5) < 0.1 for s in have)


def test_budget_is_met(documents):
    rows = corpus({"big": 900, "small": 100})
    mixed = mixing.mix_sources(documents(*rows), target_entropy=0.6, budget=1000).collect()
    tokens = Counter()
    for r in mixed:
        tokens[r.source] += r.tokens
    shares = [n / sum(tokens.values()) for n in tokens.values()]
    assert 1000 <= sum(tokens.values()) <= 1014
    assert -sum(p * math.log(p) for p in shares) == pytest.approx(0.6, abs=0.02)


def test_odd_rows(documents):
    rows = [(1, None, None, None), (2, "", None, ""), (3, "a b", None, None), (4, "a", None, "s"), (4, "a", None, "s")]
    docs = documents(*rows).withColumns({"tokens": F.lit("clash"), "pass": F.lit(1), "mixed_id": F.lit(1)})
    assert {r.doc_id for r in mixing.mix_sources(docs).collect()} == {1, 2, 3, 4}
    repeated = mixing.repeat_documents(docs, max_repeats=1.0)
    assert repeated.columns == docs.columns
    assert sorted(r.doc_id for r in repeated.collect()) == [1, 2, 3, 4, 4]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_documents_without_an_id_are_mixed_too(documents):
    rows = [(None, "a b", None, "s"), (None, "c d e", None, None), (1, "f", None, "s")]
    repeated = mixing.repeat_documents(documents(*rows), max_repeats=1.0)
    assert sorted(r.text for r in repeated.collect()) == ["a b", "c d e", "f"]
