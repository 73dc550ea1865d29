"""The best entries of score matrices."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from clickwise.operators import scoring


@pytest.mark.parametrize("k", [None, 1, 7, 5000])
def test_best_entries_equal_a_full_sort(k):
    rng = np.random.default_rng(3)
    scores = np.vstack([rng.normal(size=3000), np.zeros(3000), rng.integers(0, 4, 3000) + rng.normal(size=3000) * 1e-11,
                        np.where(rng.random(3000) < 0.999, -np.inf, 1.0)])
    rows, columns, picked = scoring.best_entries(scores, k)
    rounded = np.round(scores, 9)
    for r in range(len(scores)):
        want = np.argsort(-rounded[r], kind="stable")[:k]
        got = columns[rows == r]
        assert np.array_equal(got if k else np.sort(got), want if k else np.arange(3000))
        assert np.array_equal(picked[rows == r], rounded[r][got])


def test_all_pairs_are_returned_in_small_tasks(spark, monkeypatch):
    monkeypatch.setattr(scoring, "ALL_PAIRS_SIDE", 5)
    vectors = np.random.default_rng(4).normal(size=(23, 3))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "cid bigint, vector array<double>")
    pairs = scoring.top_k_scores(table.withColumnRenamed("cid", "qkey"), table, None, metric="dot")
    got = {(r.qkey, r.cid): r.score for r in pairs.collect()}
    assert len(got) == 23 * 23
    assert all(abs(s - vectors[a] @ vectors[b]) < 1e-8 for (a, b), s in got.items())


def test_item_vectors_are_copied_once():
    vectors = np.random.default_rng(3).random((4000, 200))
    lists = [None if i == 7 else v for i, v in enumerate(vectors)]
    column = pa.chunked_array([pa.array(lists[:1500]), pa.array(lists[1500:])])
    order = np.random.default_rng(4).permutation(len(vectors))
    tracemalloc.start()
    got = scoring._normalize(scoring._matrix(column, 200, order))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    vectors[7] = 0
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.allclose(got, (vectors / np.where(lengths > 0, lengths, 1))[order])
    assert peak < 1.6 * vectors.nbytes
