"""Text features and classification metrics against brute-force Python on built rows."""

import math

import numpy as np
import pytest
import regex

from clickwise.functions.html import visible_text
from clickwise.operators import catalog, features, metrics


def test_visible_text_of_html(spark):
    # Made-up HTML bodies exercising comments, code, entities and broken markup.
    rows = [
        ("a", "<p>Hej <b>verden</b></p>"),
        ("b", "<!-- hidden -->x<script>var a = '<p>';</script>y<style>p{}</style>z"),
        ("c", "&amp;amp; &#233; &#x41; &copy; &nosuch; &lt;tag&gt;"),
        ("d", "<a href=\"x>y\">link</a> tail <unclosed"),
        ("e", "line one\n  <br/>line two\t"),
        ("f", "<script>never closed"),
        ("g", None),
        ("h", "emoji \U0001F600 and é"),
    ]
    df = spark.createDataFrame(rows, "id string, html string")
    got = dict(df.select("id", visible_text(df["html"]).alias("t")).collect())
    assert got["a"] == "Hej verden"
    assert got["b"] == "xyz"
    assert got["c"] == "&amp; é A © &nosuch; <tag>"
    assert got["d"] == "link tail <unclosed"
    assert got["e"] == "line one\n  line two\t"
    assert got["f"] == ""
    assert got["g"] is None
    assert got["h"] == "emoji \U0001F600 and é"


def test_item_text_prints_nulls_as_nan(spark):
    rows = [(1, "slug", None, "Sport", "Head", None, "<p>Body &amp; more</p>")]
    items = spark.createDataFrame(
        rows, "cid bigint, ItemName string, TemplateName string, Subject string, Heading string, "
              "Teaser string, Text string")
    text = catalog.item_text(items).first()["text"]
    assert text == ("ItemName: slug\nTemplateName: nan\nSubject: Sport\nHeading: Head\n"
                    "Teaser: nan\nText: Body & more")


def _tfidf_brute_force(texts, stop_words, max_features):
    pattern = regex.compile(r"[\p{L}\p{N}_]{2,}")
    stop = set(stop_words)
    counts = {cid: {} for cid, _ in texts}
    for cid, text in texts:
        for term in pattern.findall(text.lower()):
            if term in stop:
                continue
            counts[cid][term] = counts[cid].get(term, 0) + 1
    totals, df = {}, {}
    for c in counts.values():
        for term, n in c.items():
            totals[term] = totals.get(term, 0) + n
            df[term] = df.get(term, 0) + 1
    vocab = sorted(sorted(totals, key=lambda t: t), key=lambda t: -totals[t])[:max_features]
    n_items = len(texts)
    out = {}
    for cid, c in counts.items():
        w = {t: c[t] * (math.log((1 + n_items) / (1 + df[t])) + 1) for t in vocab if c.get(t, 0) > 0}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for t, v in w.items():
            out[(cid, t)] = v / norm if norm > 0 else 0.0
    return out


def test_item_tfidf_matches_brute_force(spark):
    # Made-up item texts with Danish letters, digits, underscores and one-letter words.
    texts = [
        (1, "Gode nyheder om Fodbold og fodbold i Århus 2024"),
        (2, "the THE The a b_c snake_case ørred Ørred æble"),
        (3, "nan\nItemName: nan"),
        (4, ""),
        (5, "fodbold håndbold HÅNDBOLD x 12 12 12"),
    ]
    stop = ["the", "og", " om", "ÆBLE"]
    t = spark.createDataFrame(texts, "cid bigint, text string")
    s = spark.createDataFrame([(w,) for w in stop], "word string")
    for max_features in (3, 1000):
        weights, _ = features.item_tfidf(t, s, max_features)
        got = {(r.cid, r.term): r.weight for r in weights.collect()}
        want = _tfidf_brute_force(texts, stop, max_features)
        assert set(got) == set(want)
        for key, value in want.items():
            assert got[key] == pytest.approx(value, abs=1e-12)


def test_normalize_vectors_modes(spark):
    rows = [(1, [1.0, -3.0]), (2, [0.0, 0.0]), (3, [2.0, -2.0]), (4, [3.0, 4.0])]
    df = spark.createDataFrame(rows, "cid bigint, vector array<double>")
    for method in ("none", "sum", "l2"):
        got = {r.cid: r.vector for r in features.normalize_vectors(df, method).collect()}
        for cid, v in rows:
            v = np.array(v)
            if method == "none":
                want = v
            else:
                d = v.sum() if method == "sum" else np.linalg.norm(v)
                want = v / d if d != 0 else np.zeros_like(v)
            assert np.allclose(got[cid], want)
    with pytest.raises(ValueError):
        features.normalize_vectors(df, "max")


def _report_brute_force(pairs):
    y = [int(label) for label, _ in pairs]
    p = [1 if prob > 0.5 else 0 for _, prob in pairs]
    out = {}
    for cls in (0, 1):
        tp = sum(1 for a, b in zip(y, p) if a == cls and b == cls)
        pred = sum(1 for b in p if b == cls)
        true = sum(1 for a in y if a == cls)
        precision = tp / pred if pred else 0.0
        recall = tp / true if true else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        out[str(cls)] = (precision, recall, f1, true)
    n = len(y)
    out["accuracy"] = (None, None, sum(1 for a, b in zip(y, p) if a == b) / n, n)
    out["macro avg"] = tuple((out["0"][i] + out["1"][i]) / 2 for i in range(3)) + (n,)
    out["weighted avg"] = tuple((out["0"][i] * out["0"][3] + out["1"][i] * out["1"][3]) / n
                                for i in range(3)) + (n,)
    return out


@pytest.mark.parametrize("pairs", [
    [(1, 0.9), (0, 0.2), (1, 0.5), (0, 0.51), (1, 0.7), (0, 0.0), (1, 1.0)],
    [(1, 0.1), (0, 0.2), (0, 0.3)],
])
def test_classification_report_matches_brute_force(spark, pairs):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in pairs], "label double, probability double")
    got = {r.row: (r.precision, r.recall, r.f1, r.support) for r in metrics.classification_report(df).collect()}
    want = _report_brute_force(pairs)
    assert set(got) == set(want)
    for row, values in want.items():
        for g, w in zip(got[row], values):
            assert g == pytest.approx(w) if w is not None else g is None


def test_loss_and_accuracy_matches_brute_force(spark):
    pairs = [(1.0, 0.9), (0.0, 0.5), (1.0, 0.5), (0.0, 0.0), (1.0, 1.0), (0.4, 0.3)]
    df = spark.createDataFrame(pairs, "label double, probability double")
    r = metrics.loss_and_accuracy(df).first()
    eps = 1e-7
    losses = []
    for y, p in pairs:
        q = min(max(p, eps), 1 - eps)
        losses.append(-(y * math.log(q) + (1 - y) * math.log(1 - q)))
    acc = sum(1 for y, p in pairs if (1.0 if p > 0.5 else 0.0) == y) / len(pairs)
    assert r["rows"] == len(pairs)
    assert r["loss"] == pytest.approx(sum(losses) / len(losses))
    assert r["accuracy"] == pytest.approx(acc)


@pytest.mark.parametrize("model", ["tfidf", "embedding"])
def test_sparse_and_dense_profiles_give_the_same_lists(spark, model):
    import os
    from clickwise.operators import recommend
    from clickwise.plans import jobs
    p = jobs.pipeline(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    requests, vectors = p.requests(), p.vectors(model)
    cols = ["eid", "rank", "cid", "score"]
    sparse = recommend.content_recommend(requests, vectors, 20, "mask", profiles="sparse").select(cols)
    dense = recommend.content_recommend(requests, vectors, 20, "mask", profiles="dense").select(cols)
    a = sorted((r.eid, r.rank, r.cid, round(r.score, 6)) for r in sparse.collect())
    b = sorted((r.eid, r.rank, r.cid, round(r.score, 6)) for r in dense.collect())
    assert a == b


@pytest.mark.parametrize("model", ["onehot", "embedding"])
def test_prefix_and_list_histories_give_the_same_lists(spark, model):
    import os
    from clickwise.operators import recommend
    from clickwise.plans import jobs
    p = jobs.pipeline(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    requests, vectors = p.requests(), p.vectors(model)
    cols = ["eid", "rank", "cid", "score"]
    for seen in ("mask", "drop"):
        prefix = recommend.content_recommend(requests, vectors, 30, seen, histories="prefix").select(cols)
        lists = recommend.content_recommend(requests, vectors, 30, seen, histories="lists").select(cols)
        a = sorted((r.eid, r.rank, r.cid, round(r.score, 6)) for r in prefix.collect())
        b = sorted((r.eid, r.rank, r.cid, round(r.score, 6)) for r in lists.collect())
        assert a == b
