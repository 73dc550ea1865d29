"""Learned models, sampling, sketches and streams: brute force, held-out accuracy and properties."""

import dataclasses
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickwise.operators import catalog, factorization, metrics, models, sampling, towers
from clickwise.plans import jobs
from clickwise.session import fresh_path
from clickwise.streaming import clicks as streaming


def _data(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


SMALL = towers.Settings(width=4, user_layer=8, item_layer=8, dropout=0.1, learning_rate=0.02)


def _planted_pairs(spark, n_users=40, n_items=30, seed=7):
    """Two browser groups and two item groups; clicks happen only within a group."""
    rng = np.random.default_rng(seed)
    rows = []
    eid = 0
    for u in range(n_users):
        g = u % 2
        user_vec = [1.0, 0.0] if g == 0 else [0.0, 1.0]
        for i in range(n_items):
            h = i % 2
            item_vec = [float(x) for x in rng.normal(size=4) * 0.1 + (np.array([1, 1, 0, 0]) if h == 0 else np.array([0, 0, 1, 1]))]
            if rng.random() < 0.5:
                rows.append((f"e{eid}", u, i, user_vec, item_vec, 1.0 if g == h else 0.0))
                eid += 1
    return spark.createDataFrame(rows, "eid string, uid bigint, cid bigint, user_vector array<double>, "
                                       "item_vector array<double>, label double")


def test_click_model_learns_planted_groups(spark):
    pairs = _planted_pairs(spark)
    train = pairs.where(F.xxhash64("eid") % 4 != 0)
    held_out = pairs.where(F.xxhash64("eid") % 4 == 0)
    model = models.fit_click_model(train, SMALL, seed=1)
    scored = model.score(held_out).toPandas()
    accuracy = ((scored["probability"] > 0.5).astype(float) == scored["label"]).mean()
    majority = max(scored["label"].mean(), 1 - scored["label"].mean())
    assert accuracy > majority
    within = scored[scored["label"] == 1]["probability"].mean()
    across = scored[scored["label"] == 0]["probability"].mean()
    assert within > across


def test_model_recommend_equals_brute_force_scoring(spark):
    pairs = _planted_pairs(spark)
    model = models.fit_click_model(pairs, SMALL, seed=1)
    users = pairs.select("uid", F.col("user_vector").alias("vector")).dropDuplicates(["uid"])
    items = pairs.select("cid", F.col("item_vector").alias("vector")).dropDuplicates(["cid"])
    requests = users.select(F.concat(F.lit("r"), F.col("uid").cast("string")).alias("eid"), "uid")
    got = models.model_recommend(requests, model, users, items, k=7).toPandas()
    every = (users.select("uid", F.col("vector").alias("user_vector"))
             .crossJoin(items.select("cid", F.col("vector").alias("item_vector")))
             .select(F.lit("x").alias("eid"), "uid", "cid", "user_vector", "item_vector",
                     F.lit(0.0).alias("label")))
    brute = model.score(every).toPandas()
    brute["score"] = brute["probability"].round(9)
    for uid, group in brute.groupby("uid"):
        want = group.sort_values(["score", "cid"], ascending=[False, True]).head(7)
        have = got[got["eid"] == f"r{uid}"].sort_values("rank")
        assert list(have["cid"]) == list(want["cid"])
        assert np.allclose(have["score"], want["score"], atol=1e-7)


def test_training_history_keeps_the_lowest_validation_loss(spark):
    pairs = _planted_pairs(spark)
    train = pairs.where(F.xxhash64("eid") % 4 != 0)
    val = pairs.where(F.xxhash64("eid") % 4 == 0)
    table, model = models.training_history(train, val, SMALL, patience=3)
    rows = table.orderBy("epoch").collect()
    assert [r.epoch for r in rows] == list(range(1, len(rows) + 1))
    best = min(rows, key=lambda r: (r.val_loss, r.epoch))
    assert [r.epoch for r in rows if r.best] == [best.epoch]
    assert len(rows) == best.epoch + 3
    # The kept parameters are those of the best epoch.
    assert abs(metrics.loss_and_accuracy(model.score(val)).first()["loss"] - best.val_loss) < 1e-6


def test_settings_change_the_fit(spark):
    pairs = _planted_pairs(spark, 10, 10)
    data = towers.prepare(pairs.select(F.col("user_vector").alias("user"), F.col("item_vector").alias("item"), "label", F.lit(False).alias("held")))

    def loss(**changed):
        net = towers.Towers(2, 4, dataclasses.replace(SMALL, **changed))
        flat = net.initial(1)
        for epoch in range(2):
            flat, _ = towers.run_epoch(data, net, flat, epoch)
        return towers.run_epoch(data, net, flat, 2)[1]["train_loss"]
    usual = loss()
    assert usual == loss()
    assert all(loss(**{name: value}) != usual for name, value in
               {"width": 8, "user_layer": 9, "item_layer": 9, "dropout": 0.5, "l2": 0.1, "learning_rate": 0.001}.items())


def test_gradient_matches_differences():
    rng = np.random.default_rng(2)
    net = towers.Towers(3, 4, dataclasses.replace(SMALL, dropout=0.0))
    flat, users, items, labels = net.initial(1), rng.normal(size=(6, 3)), rng.normal(size=(6, 4)), np.array([0, 1, 1, 0, 1, 0.0])

    def loss(p):
        z = net.logits(p, users, items)
        return (np.logaddexp(0, z) - labels * z).mean()
    slope = net.gradient(flat, [users, items], labels, rng)
    for i in range(0, len(flat), 7):
        step = np.zeros_like(flat)
        step[i] = 1e-6
        assert abs((loss(flat + step) - loss(flat - step)) / 2e-6 - slope[i]) < 1e-6


@pytest.mark.parametrize("id_width", [0, 4])
def test_loaded_model_scores_like_the_saved_one(spark, scratch, id_width):
    pairs = _planted_pairs(spark, 10, 10)
    _, model = models.training_history(pairs, pairs, SMALL, patience=1, id_width=id_width)
    model.save(spark, scratch)
    odd = pairs.unionByName(spark.createDataFrame([("x", 999, 999, None, [1.0, None], 0.0)], pairs.schema))
    want, got = (m.score(odd).orderBy("eid").collect() for m in (model, models.load_click_model(spark, scratch)))
    assert want == got and all(0 <= r.probability <= 1 for r in got)


def test_tuning_reports_every_trial_with_one_best(spark):
    pairs = _planted_pairs(spark)
    train = pairs.where(F.xxhash64("eid") % 4 != 0)
    val = pairs.where(F.xxhash64("eid") % 4 == 0)
    table, best = models.tune_click_model(train, val, trials=2, seed=42)
    rows = table.collect()
    assert len(rows) == 2 and sum(r.best for r in rows) == 1
    for r in rows:
        s = __import__("json").loads(r.settings)
        for name, (lo, hi) in models.SEARCH_SPACE.items():
            assert lo <= s[name] <= hi


def test_factorization_beats_random_and_loss_does_not_rise(spark):
    ratings = jobs.rating_matrix(spark, _data("sf0.01"), n_test=1400)
    factors, history = factorization.factorize_ratings(ratings, rank=5, max_iter=6, reg=0.01, seed=42)
    mse = [r.train_mse for r in history.orderBy("iteration").collect()]
    assert all(b <= a + 1e-9 for a, b in zip(mse, mse[1:]))
    preds = factorization.predict_ratings(factors, ratings)
    report = metrics.random_baseline_mse(ratings, preds).first()
    assert report["model_mse"] < report["random_mse"]


def test_negatives_with_replacement_avoid_positives(spark):
    positives = spark.createDataFrame([(f"p{i}", i % 5, i % 7) for i in range(20)], "eid string, uid bigint, cid bigint")
    cids = spark.range(10).select(F.col("id").alias("cid"))
    out = sampling.negative_samples(positives, cids, 1.5, seed=3).collect()
    assert len(out) == 30
    pos = {(r.uid, r.cid) for r in positives.collect()}
    assert all((r.uid, r.cid) not in pos and r.label == 0 for r in out)
    assert all(r.eid == f"{r.uid}_{r.cid}_nad" for r in out)
    assert len({r.draw_id for r in out}) == 30


def test_negatives_fail_when_every_pair_is_positive(spark):
    positives = spark.createDataFrame([("a", 1, 1), ("b", 1, 2)], "eid string, uid bigint, cid bigint")
    cids = spark.createDataFrame([(1,), (2,)], "cid bigint")
    with pytest.raises(ValueError):
        sampling.negative_samples(positives, cids, 1.0)


def test_negatives_exact_are_distinct_and_exact(spark):
    positives = spark.createDataFrame([(f"p{i}", i % 4, i % 3) for i in range(8)], "eid string, uid bigint, cid bigint")
    cids = spark.range(6).select(F.col("id").alias("cid"))
    out = sampling.negatives_exact(positives, cids, 2.0, seed=5).collect()
    pos = {(r.uid, r.cid) for r in positives.collect()}
    pairs = [(r.uid, r.cid) for r in out]
    assert len(pairs) == 16 and len(set(pairs)) == 16
    assert not set(pairs) & pos
    with pytest.raises(ValueError):
        sampling.negatives_exact(positives, cids, 10.0, seed=5)


def test_catalog_merge_is_order_independent_and_idempotent(spark):
    export = jobs.pipeline(spark, _data("odd")).raw("catalog_items")
    parts = [export.where(F.pmod(F.xxhash64("ItemId", "Exported"), F.lit(3)) == b) for b in range(3)]
    one = catalog.merge_catalog(None, export)
    table = None
    for b in (2, 0, 1, 0, 2):
        table = catalog.merge_catalog(table, parts[b])
    cols = ["ItemId", "Heading", "Category", "Exported"]
    assert sorted(map(tuple, one.select(cols).collect())) == sorted(map(tuple, table.select(cols).collect()))
    assert table.count() == export.select("ItemId").distinct().count()


def test_stream_restart_gives_no_loss_and_no_repeats(spark):
    base = fresh_path(spark, "stream-test")
    source = os.path.join(_data("odd"), "page_events.parquet")
    first = streaming.run_clean_events(spark, source, f"{base}/sink", f"{base}/checkpoint").count()
    again = streaming.run_clean_events(spark, source, f"{base}/sink", f"{base}/checkpoint").count()
    assert first == again == jobs.clean_click_events(spark, _data("odd")).count()


@pytest.mark.parametrize("n", [0, 1, 7, 150, 499, 500, 505])
def test_first_in_hash_order_matches_a_full_sort(spark, n):
    import hashlib
    from clickwise.operators import splits
    df = spark.range(500).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("eid"))
    got = [r.eid for r in splits.first_in_hash_order(df, n, seed=42).orderBy("_p").collect()]
    keys = [f"k{i}" for i in range(500)]
    want = sorted(keys, key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))[:n]
    assert got == want


def test_click_model_beats_the_majority_class_and_keeps_the_given_sizes(spark):
    sizes = {"n_test": 1400, "n_train": 900, "n_val": 300}
    scores = jobs.fit_click_model(spark, _data("sf0.01"), **sizes)
    assert scores.filter("label = 1").count() == 300
    assert jobs.loss_and_accuracy(spark, _data("sf0.01"), **sizes).first()["accuracy"] > 0.5


@pytest.mark.parametrize("name", ["fit_click_model", "fit_hybrid_model", "tune_click_model", "training_history", "model_recommend",
                                  "factor_recommend", "factorize_ratings", "negatives_exact", "hybrid_model_evaluation_run"])
def test_learned_jobs_are_empty_without_development_rows(spark, name):
    assert getattr(jobs, name)(spark, _data("odd")).isEmpty()


def test_factorization_without_development_rows_serves_cold_start_lists(spark):
    report = jobs.factorization_evaluation_run(spark, _data("odd")).filter("segment = 'all' and k = 10").first()
    assert report["requests"] == jobs.build_requests(spark, _data("odd")).count()
    assert report["coverage"] is not None
