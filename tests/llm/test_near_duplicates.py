import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import near_duplicates, setsketch
from fleetscope.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def least_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def by_all_pairs(rows, percent):
    sets = {}
    for i, text, *_ in rows:
        sets[i] = shingles(text)
    ids = [i for i in sets if sets[i]]
    links = [(a, b) for a in ids for b in ids if a < b
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in least_reachable(sets, links).items()}


def edited(words, edits, rng):
    words = list(words)
    for at in rng.sample(range(len(words)), edits):
        words[at] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("percent,large,block", [(80, 64, 512), (80, 10 ** 6, 512), (80, 3, 512), (85, 64, 20)])
def test_matches_all_pairs(documents, monkeypatch, percent, large, block):
    """A large family of edited copies around the threshold, smaller ones, and unrelated texts."""
    monkeypatch.setattr(near_duplicates, "LARGE_BUCKET", large)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = rng.choices(vocabulary, k=140)
    texts = [edited(base, rng.randint(0, 6), rng) for _ in range(160)]
    for _ in range(25):
        small = rng.choices(vocabulary, k=rng.randint(6, 300))
        texts += [edited(small, rng.randint(0, max(1, len(small) // 60)), rng) for _ in range(4)]
    texts += [None, "", " \t\n", "one two", "ONE  two", "one two three", "a b c d e", "a b c d e", "É b c d e", "é b c d e",
              "x " * 5000, "x " * 9000, " ".join(rng.choices(vocabulary, k=30_000))]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = documents(*rows).withColumns({"id": F.lit(1), "n": F.lit("clash"), "bands": F.lit(0), "component": F.lit(0)})
    found = near_duplicates.find_near_duplicates(docs, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == by_all_pairs(rows, percent)
    assert len(found) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_and_missing_rows(documents):
    rows = [(2, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (3, "g")]
    found = near_duplicates.find_near_duplicates(documents(*rows)).collect()
    assert {tuple(r) for r in found} == {(1, 2, 1, True), (2, 2, 1, False), (3, 1, 3, True)} and len(found) == 3
    assert near_duplicates.find_near_duplicates(documents((1, "x")).limit(0)).count() == 0


def test_dropping_keeps_one_row_of_each_group(documents):
    """Repeated rows, an id with two texts of which one is a copy, and missing ids."""
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (2, "g h i j k l"), (3, "g h i j k l"), (4, "m"), (4, "m"),
            (None, "n o p q r"), (None, "n o p q r"), (None, "s t u"), (5, None), (5, None), (6, None)]
    docs = documents(*rows)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted(
        [(1, "a b c d e f"), (2, "g h i j k l"), (4, "m"), (None, "n o p q r"), (None, "s t u"), (5, None), (6, None)], key=str)


def test_dropping_in_large_families(documents):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(140)]
    rows = [(i, edited(base, rng.randint(0, 6), rng)) for i in range(160)]
    left = near_duplicates.drop_near_duplicates(documents(*rows)).collect()
    assert {r.doc_id for r in left} == {component for _, component in by_all_pairs(rows, 80).values()} and len(left) < 160


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95])
def test_sketches_estimate_similarity_and_merge(similarity):
    rng = np.random.default_rng(9)
    size, pairs = 2000, 60
    shared = round(2 * size * similarity / (1 + similarity))
    truth = shared / (2 * size - shared)
    sketches = []
    for _ in range(pairs):
        pool = rng.integers(0, 1 << 63, 2 * size - shared, np.uint64)
        a, b = pool[:size], pool[size - shared:]
        one = [setsketch.registers(x, np.array([0, len(x)])) for x in (a, b, pool)]
        assert (setsketch.merged(one[0], one[1]) == one[2]).all()
        sketches.append(one)
    a, b = (np.concatenate([s[k] for s in sketches]) for k in (0, 1))
    got = setsketch.estimated_similarity(a, b, np.full(pairs, size), np.full(pairs, size))
    assert abs(got.mean() - truth) < 0.02
    assert got.std() < 1.5 * (truth * (1 - truth) / setsketch.REGISTERS) ** 0.5


def test_components_of_chains_hubs_and_repeats(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 130)] + [(i, 999) for i in range(200, 260)] + [(5, 5), (7, 6), (6, 7), (7, 6)]
    links += [(rng.randint(2000, 2100), rng.randint(2000, 2100)) for _ in range(60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {r.id: r.component for r in found} == least_reachable(linked, [x for x in links if x[0] != x[1]])
    assert len(found) == len(linked)
