"""Recommenders and evaluation runs against NumPy brute force and report properties."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.operators import embedding, models, recommend
from clickwise.plans import jobs


def _data(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _brute_force(requests, vectors, k, seen):
    vecs = {cid: np.array(v, dtype=float) for cid, v in vectors}
    width = len(next(iter(vecs.values())))
    out = {}
    for eid, prev in requests:
        known = sorted({c for c in prev if c in vecs})
        profile = np.mean([vecs[c] for c in known], axis=0) if known else np.zeros(width)
        scores = []
        for cid, v in sorted(vecs.items()):
            d = np.linalg.norm(profile) * np.linalg.norm(v)
            s = round(float(profile @ v / d), 9) if d > 0 else 0.0
            if cid in prev:
                if seen == "drop":
                    continue
                if seen == "mask":
                    s = -10.0
            scores.append((-s, cid))
        out[eid] = [(cid, -s) for s, cid in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("seen", ["mask", "drop", "keep"])
@pytest.mark.parametrize("profiles", ["dense", "sparse"])
def test_content_recommend_matches_brute_force(spark, seen, profiles):
    # Made-up vectors: ties, a zero vector, negative entries; histories with repeats,
    # an item without a vector and an empty history.
    vectors = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [1.0, 1.0, 0.0]), (4, [0.0, 0.0, 0.0]),
               (5, [1.0, 0.0, 0.0]), (6, [-1.0, 0.5, 2.0]), (7, [0.0, 0.0, 1.0])]
    requests = [("a", [1, 1, 2]), ("b", []), ("c", [99, 6]), ("d", [4]), ("e", [3, 7, 5, 1]), ("f", [2])]
    v = spark.createDataFrame(vectors, "cid bigint, vector array<double>")
    r = spark.createDataFrame([(e, p) for e, p in requests], "eid string, prev_resp array<bigint>")
    got = recommend.content_recommend(r, v, 4, seen, profiles=profiles).collect()
    want = _brute_force(requests, vectors, 4, seen)
    have = {}
    for row in sorted(got, key=lambda x: (x.eid, x.rank)):
        have.setdefault(row.eid, []).append((row.cid, row.score))
    assert set(have) == set(want)
    for eid, items in want.items():
        assert [c for c, _ in have[eid]] == [c for c, _ in items]
        assert np.allclose([s for _, s in have[eid]], [s for _, s in items])


def test_collect_and_unfold_round_trip(spark):
    recs = spark.createDataFrame([("a", 5, 0.9, 1), ("a", 3, 0.5, 2), ("b", 1, 0.0, 1)],
                                 "eid string, cid bigint, score double, rank int")
    back = recommend.unfold_recommendations(recommend.collect_recommendations(recs))
    assert sorted(map(tuple, back.select("eid", "cid", "score", "rank").collect())) == \
        sorted(map(tuple, recs.collect()))


def test_hybrid_model_beats_majority(spark):
    from test_models_and_sampling import SMALL, _planted_pairs
    pairs = _planted_pairs(spark)
    train = pairs.where(F.xxhash64("eid") % 4 != 0)
    held_out = pairs.where(F.xxhash64("eid") % 4 == 0)
    model = models.fit_click_model(train, SMALL, seed=1, id_width=32)
    scored = model.score(held_out).toPandas()
    assert scored["probability"].between(0, 1).all()
    accuracy = ((scored["probability"] > 0.5).astype(float) == scored["label"]).mean()
    assert accuracy > max(scored["label"].mean(), 1 - scored["label"].mean())


def test_embedding_failures_are_kept_apart(spark):
    class FlakyEncoder:
        """Fails on texts containing 'fail'; otherwise a fixed-width hashing encoder."""

        def __init__(self):
            self.inner = embedding.HashingEncoder(8)

        def encode(self, texts):
            if any(t is None or "fail" in t for t in texts):
                raise ValueError("cannot embed")
            return self.inner.encode(texts)

    # Made-up item texts; two of them make the test encoder fail.
    texts = spark.createDataFrame([(1, "good text"), (2, "please fail"), (3, None), (4, "more text")],
                                  "cid bigint, text string")
    good, bad = embedding.split_embeddings(embedding.embed_texts(texts, FlakyEncoder, partitions=2,
                                                                 batch_size=4))
    assert sorted(r.cid for r in good.collect()) == [1, 4]
    assert sorted(r.cid for r in bad.collect()) == [2, 3]
    assert all(len(r.vector) == 8 for r in good.collect())


def _check_report(report):
    rows = report.toPandas()
    for (_, segment), group in rows.groupby(["model", "segment"]):
        group = group.sort_values("k")
        for column in ("recall", "hit_rate", "coverage"):
            values = group[column].fillna(0).to_numpy()
            assert np.all(np.diff(values) >= -1e-12), (segment, column)
    assert set(rows["segment"]) <= {"all", "warm"}


@pytest.mark.parametrize("name", ["factorization_evaluation_run", "click_model_evaluation_run",
                                  "tfidf_evaluation_run"])
def test_evaluation_runs_never_lose_recall_with_larger_k(spark, name):
    _check_report(getattr(jobs, name)(spark, _data("sf0.01")))


def test_model_comparison_stacks_the_content_reports(spark):
    folder = _data("sf0.01")
    stacked = jobs.model_comparison(spark, folder)
    parts = [jobs.onehot_evaluation_run(spark, folder), jobs.tfidf_evaluation_run(spark, folder),
             jobs.embedding_evaluation_run(spark, folder)]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert sorted(map(tuple, stacked.collect())) == sorted(map(tuple, union.collect()))
    assert set(r.model for r in stacked.select("model").distinct().collect()) == {"onehot", "tfidf", "embedding"}


def test_pairs_scored_by_an_external_predictor(spark):
    from test_models_and_sampling import _planted_pairs
    pairs = _planted_pairs(spark).limit(50)

    def make_predict_fn():
        weights = np.array([1.0, -1.0, 0.5, 0.5, -0.5, -0.5], dtype=np.float32)

        def predict(x):
            return 1.0 / (1.0 + np.exp(-(x @ weights)))
        return predict

    got = models.score_pairs_with(pairs, make_predict_fn, 2, 4, batch_size=8).toPandas().set_index("eid")
    rows = pairs.toPandas()
    assert len(got) == len(rows)
    weights = np.array([1.0, -1.0, 0.5, 0.5, -0.5, -0.5], dtype=np.float32)
    for _, r in rows.iterrows():
        x = np.concatenate([r["user_vector"], r["item_vector"]]).astype(np.float32)
        want = 1.0 / (1.0 + np.exp(-(x @ weights)))
        assert abs(got.loc[r["eid"], "probability"] - float(want)) < 1e-6


def _factor_table(spark):
    # Made-up factors: a zero vector, a tie and a negative direction.
    users = [(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [-1.0, 1.0])]
    items = [(10, [1.0, 0.0]), (11, [2.0, 0.0]), (12, [0.0, 1.0]), (13, [-1.0, -1.0]), (14, [0.0, 0.0])]
    rows = [("user", u, f) for u, f in users] + [("item", i, f) for i, f in items]
    return spark.createDataFrame(rows, "side string, id bigint, factors array<double>"), dict(users), dict(items)


@pytest.mark.parametrize("metric", ["cosine", "dot"])
def test_factor_recommend_matches_brute_force(spark, metric):
    from clickwise.operators import factorization
    factors, users, items = _factor_table(spark)
    requests = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 3), ("e", 9)], "eid string, uid bigint")
    got = factorization.factor_recommend(requests, factors, 3, metric).collect()
    have = {}
    for r in sorted(got, key=lambda r: (r.eid, r.rank)):
        have.setdefault(r.eid, []).append((r.cid, r.score))
    assert set(have) == {"a", "b", "c", "d"}
    for eid, uid in [("a", 1), ("b", 2), ("c", 3), ("d", 3)]:
        u = np.array(users[uid])
        scores = []
        for cid, v in items.items():
            v = np.array(v)
            if metric == "dot":
                s = float(u @ v)
            else:
                d = np.linalg.norm(u) * np.linalg.norm(v)
                s = float(u @ v / d) if d > 0 else 0.0
            scores.append((-round(s, 9), cid))
        want = [cid for _, cid in sorted(scores)[:3]]
        assert [c for c, _ in have[eid]] == want


def test_cold_start_picks_smallest_hashes(spark):
    import hashlib
    from clickwise.operators import factorization
    factors, _, _ = _factor_table(spark)
    requests = spark.createDataFrame([("a", 1), ("x", 7), ("y", 8)], "eid string, uid bigint")
    cids = spark.range(40).select(F.col("id").alias("cid"))
    got = factorization.cold_start_recommend(requests, factors, cids, 5, 42).collect()
    assert {r.eid for r in got} == {"x", "y"}
    for eid in ("x", "y"):
        want = sorted(range(40), key=lambda c: (hashlib.md5(f"42:{eid}:{c}".encode()).hexdigest(), c))[:5]
        have = [r.cid for r in sorted((r for r in got if r.eid == eid), key=lambda r: r.rank)]
        assert have == want
        assert all(r.score == 0.0 for r in got)


def test_predictions_are_factor_dot_products(spark):
    from clickwise.operators import factorization
    factors, users, items = _factor_table(spark)
    pairs = spark.createDataFrame([(1, 10), (3, 13), (2, 12), (9, 10)], "uid bigint, cid bigint")
    got = {(r.uid, r.cid): r.prediction for r in factorization.predict_ratings(factors, pairs).collect()}
    assert set(got) == {(1, 10), (3, 13), (2, 12)}
    for (u, c), value in got.items():
        assert value == pytest.approx(float(np.dot(users[u], items[c])))


def test_fitted_factor_lists_and_cold_starts_cover_every_request(spark):
    folder = _data("odd")
    p = jobs.pipeline(spark, folder, n_test=150)
    warm = jobs.factor_recommend(spark, folder, n_test=150)
    cold = jobs.cold_start_recommend(spark, folder, n_test=150)
    requests = p.requests().select("eid")
    assert warm.select("eid").distinct().join(cold.select("eid").distinct(), "eid").count() == 0
    served = warm.unionByName(cold)
    k = min(200, p.catalog_cids().count())
    counts = served.groupBy("eid").agg(F.count("*").alias("n"), F.max("rank").alias("top"))
    assert counts.count() <= requests.count()
    assert counts.where((F.col("n") != F.col("top")) | (F.col("n") > k)).count() == 0
    assert cold.groupBy("eid").count().where(F.col("count") != k).count() == 0
    report = jobs.random_baseline_mse(spark, folder, n_test=150).first()
    assert report["model_mse"] < report["random_mse"]


def test_metrics_from_prefix_and_list_histories_agree(spark):
    from clickwise.operators import metrics
    p = jobs.pipeline(spark, _data("odd"))
    requests = p.requests()
    recs = p.content_recommendations("onehot")
    # A subset of requests (every other browser) keeps the suffix structure.
    for reqs in (requests, requests.where(F.col("uid") % 2 == 0)):
        a = metrics.request_metrics(reqs, recs, (1, 5, 50), histories="prefix").collect()
        b = metrics.request_metrics(reqs, recs, (1, 5, 50), histories="lists").collect()
        norm = lambda rows: sorted((r.eid, r.k, r.num_correct, None if r.avg_position is None
                                    else round(r.avg_position, 9), round(r.rr, 9), r.future_len) for r in rows)
        assert norm(a) == norm(b)


def _pooled_neighbours(history, lists, n):
    """Plain version: stack the lists, drop seen neighbours, take the first n, keep a neighbour's last row."""
    stacked = [(-sim, i, c, src) for i, (src, c, sim) in enumerate(
        ((src, c, sim) for src in history for c, sim in lists.get(src, [])), 1)]
    first = sorted(row for row in stacked if row[2] not in history)[:n]
    return {c: (-sim, src, i) for sim, i, c, src in first}


@pytest.mark.parametrize("histories", ["lists", "prefix"])
def test_neighbour_pooling_matches_plain_version(spark, histories):
    rng = random.Random(3)
    lists = {c: [(d, rng.choice([0.5, 0.6, 0.9])) for d in rng.sample(range(30), rng.choice([1, 4]))] for c in range(25)}
    lists = {c: sorted(found, key=lambda x: (-x[1], x[0])) for c, found in lists.items()}
    requests = []
    for uid, length in enumerate([1, 2, 9, 40]):
        items = [rng.randrange(30) for _ in range(length)]
        requests += [(f"{uid}_{i}", uid, items[i], items[:i]) for i in range(length)]
    found = recommend.neighbour_recommend(
        spark.createDataFrame(requests, "eid string, uid bigint, cid bigint, prev_resp array<bigint>"),
        spark.createDataFrame([(c, d, s, r) for c, found in lists.items() for r, (d, s) in enumerate(found, 1)],
                              "cid bigint, neighbour bigint, similarity double, rank int"), 3, histories=histories)
    got = {}
    for row in found.collect():
        got.setdefault(row.eid, {})[row.cid] = (row.sim, row.src, row.source_rank)
    want = {eid: _pooled_neighbours(history, lists, 3) for eid, _, _, history in requests}
    assert got == {eid: rows for eid, rows in want.items() if rows}
