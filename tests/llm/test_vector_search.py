import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.llm import vector_blocks, vector_search

SCHEMA = "vec_id long, embedding array<float>"


def by_sorting(rows, k, scale, every):
    """The nearest rows of each query, found by sorting all scores."""
    usable = [(i, np.floor(np.array(v, np.float64) * scale).astype(np.int64)) for i, v in rows
              if i is not None and v and None not in v and np.isfinite(v).all()]
    found = []
    for at, (query, v) in enumerate(usable):
        if query % every == 0:
            others = sorted((-int(v @ w), i) for place, (i, w) in enumerate(usable) if place != at and len(w) == len(v))
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(others[:k], 1)]
    return sorted(found)


def made_up_vectors(rng, size=16):
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=size) * 0.3]) for i in range(300)]
    rows += [(400 + i, [float(np.float32(x + rng.normal() * 0.01)) for x in rows[20][1]]) for i in range(60)]  # one large family
    rows += [(500 + i, rows[40][1]) for i in range(50)] + [rows[60]] * 2
    return rows + [(1000, None), (1020, []), (1040, [0.0] * size), (1060, [float("nan")] * size), (1080, [None] * size), (None, [1.0] * size), (1100, [1.0, 2.0]), (1101, [2.0, 1.0])]


@pytest.mark.parametrize("cells", [256, 5])
def test_equals_sorting_all_scores(spark, monkeypatch, cells):
    rows = made_up_vectors(np.random.default_rng(4))
    monkeypatch.setattr(vector_blocks, "QUERY_BLOCK", 16)
    monkeypatch.setattr(vector_blocks, "ROW_BLOCK", 200)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({"id": F.lit("x"), "row": F.lit(1), "score": F.lit(None)})
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=7, cells=cells).collect()
    assert sorted(tuple(r) for r in found) == by_sorting(rows, 7, 64, 20)


def test_fewer_rows_than_wanted_and_none(spark):
    few = spark.createDataFrame([(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])], SCHEMA)
    assert [tuple(r) for r in vector_search.nearest_vectors(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 3072), (0, 2, 2, -4096)]
    assert vector_search.nearest_vectors(few.limit(0), F.lit(True)).count() == 0
