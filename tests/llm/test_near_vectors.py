import numpy as np
from pyspark.sql import functions as F

from fleetscope.llm import near_vectors
from tests.llm.test_near_duplicates import least_reachable

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_all_pairs(rows, cosine):
    usable = {i: np.array(v, np.float64) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    labels = {i: (label, len(v or [])) for i, v, label in rows}
    links = [(a, b) for a in usable for b in usable if a < b and labels[a] == labels[b]
             and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= cosine]
    counts = {i: sum(i in link for link in links) for i in labels}
    return {i: (counts[i], c) for i, c in least_reachable(labels, links).items()}


def made_up_vectors(rng, size=24):
    rows = []
    for label, families in ((0, 12), (1, 6), (None, 2)):
        for _ in range(families):
            base = rng.normal(size=size)
            for _ in range(rng.integers(1, 14)):
                rows.append((base + rng.normal(size=size) * rng.uniform(0, 0.5), label))
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    odd = [None, [], [0.0] * size, [1.0] * (size - 1) + [float("nan")], [1.0] * (size - 1) + [None], [float("inf")] * size, [1.0, 2.0], [2.0, 4.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    return rows + [(2000 + i, rows[0][1], 0) for i in range(5)]


def test_matches_all_pairs(spark, monkeypatch):
    """Also with blocks so small that buckets are dealt out in many pairs of blocks and tables."""
    rows = made_up_vectors(np.random.default_rng(2))
    want = by_all_pairs(rows, 0.93)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({"id": F.lit(1), "key": F.lit("x"), "links": F.lit(0)})
    for block in (1024, 8):
        monkeypatch.setattr(near_vectors, "BLOCK", block)
        found = near_vectors.find_near_vectors(table).collect()
        assert len(found) == len(rows)
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(3)
    units = rng.normal(size=(400, 64))
    units[200:] = units[:200] + 0.3 * units[200:]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rotated = units @ near_vectors.rotation(64)
    estimate, error = near_vectors.estimated_cosines(*near_vectors.binary_codes(rotated), rotated)
    off = estimate - units @ units.T
    np.fill_diagonal(off, 0)
    assert abs(off.mean()) < 0.002
    assert abs(off[np.arange(200), np.arange(200) + 200].mean()) < 0.02
    assert (np.abs(off) <= error[:, None]).mean() > 0.9999


def test_empty_table(spark):
    assert near_vectors.find_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
