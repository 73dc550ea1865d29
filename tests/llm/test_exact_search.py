"""Exact search against a plain comparison of all pairs."""

import numpy as np
import pytest

from clickwise.llm import exact_search


def plain_search(rows, k):
    usable = [(i, np.floor(np.array(v, np.float64) * 256).astype(int)) for i, v in rows
              if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for n, (i, q) in enumerate(usable):
        if i % 50 == 0:
            scores = sorted((-int(q @ v), j) for m, (j, v) in enumerate(usable) if m != n)
            found += [(i, r, j, -s) for r, (s, j) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("n,width,block_rows", [(400, 16, 1 << 14), (400, 16, 60), (4, 3, 2)])
def test_search_matches_plain_comparison(spark, n, width, block_rows):
    rng = np.random.default_rng(n)
    vectors = rng.normal(size=(n, width)) * rng.choice([0.1, 1], size=width)
    vectors[rng.random(n) < 0.3] = vectors[0]  # many equal vectors, so many ties
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(n + 1, None), (50 * n, [None] * width), (50 * n + 50, [float("nan")] * width), (n + 2, [float("inf")] * width), rows[1]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    # Many separate tasks, as on a cluster; small tables would otherwise end up in one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = exact_search.search(table, table.filter("vec_id % 50 = 0"), 5, block_rows=block_rows, query_rows=3).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(tuple(r) for r in found) == plain_search(rows, 5)


def test_unlikely_rows_are_not_scored_in_full():
    rng = np.random.default_rng(1)
    centres = rng.integers(-100, 100, size=(40, 64))
    values = centres[rng.integers(0, 40, 4000)] + rng.integers(-15, 15, size=(4000, 64))
    index = exact_search.ImpactIndex(values)
    for query, near in zip(values[:20], index.candidates(values[:20], 5)):
        scores = values @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(near) and len(near) < len(values) / 2


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert exact_search.search(table, table).count() == 0
