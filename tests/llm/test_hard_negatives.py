import numpy as np
from pyspark.sql import functions as F

from fleetscope.llm import hard_negatives, vector_blocks

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_sorting(rows, every, positives=5, negatives=3):
    """Hard negatives from the sorted list of all scores of each anchor."""
    usable = [(i, np.floor(np.array(v, np.float64) * 256).astype(np.int64), label) for i, v, label in rows
              if i is not None and label is not None and v and None not in v and np.isfinite(v).all()]
    found = []
    for at, (anchor, v, label) in enumerate(usable):
        if anchor % every:
            continue
        others = sorted((-int(v @ w), i, other) for place, (i, w, other) in enumerate(usable) if place != at and len(w) == len(v))
        for positive, positive_id, _ in [x for x in others if x[2] == label][:positives]:
            fitting = [(i, -s) for s, i, other in others if other != label and -50 * positive <= -100 * s <= -95 * positive][:negatives]
            found += [(anchor, positive_id, rank, i, -positive, score) for rank, (i, score) in enumerate(fitting, 1)]
    return sorted(found)


def made_up_vectors(rng, size=12):
    rows = []
    for _ in range(25):
        base = rng.normal(size=size) * 0.3
        rows += [(base + rng.normal(size=size) * rng.uniform(0, 0.2), int(rng.integers(0, 3))) for _ in range(12)]
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    rows += [(400 + i, rows[10][1], 7) for i in range(40)]  # equal vectors of one label
    odd = [None, [], [0.0] * size, [float("nan")] * size, [None] * size, [1.0, 2.0]]
    return rows + [(500 + 10 * i, v, 0) for i, v in enumerate(odd)] + [(600, rows[0][1], None), (None, rows[0][1], 1), rows[20], (0, [-x for x in rows[0][1]], 9)]


def test_equals_sorting_all_scores(spark, monkeypatch):
    rows = made_up_vectors(np.random.default_rng(5))
    monkeypatch.setattr(vector_blocks, "QUERY_BLOCK", 16)
    monkeypatch.setattr(vector_blocks, "ROW_BLOCK", 150)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({"id": F.lit("x"), "row": F.lit(1), "anchor": F.lit(2)})
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = by_sorting(rows, 10)
    assert want and sorted(tuple(r) for r in found) == want


def test_one_label_has_no_negatives(spark):
    rows = spark.createDataFrame([(i, [1.0, i / 10], 1) for i in range(10)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows, F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0
