"""Jobs that follow the data over days and weeks, against plain versions on small made-up rows."""

import datetime as dt
import random

import numpy as np

from clickwise.operators import embedding, encoding, history, metrics, popularity, recommend
from clickwise.sources.tables import append_rows, appended_rows

DAY = dt.date(2024, 3, 1)


def _clicks(spark, seed=1, n=300):
    rng = random.Random(seed)
    rows = [(dt.datetime.combine(DAY, dt.time(5)) + dt.timedelta(hours=rng.randrange(24 * 12)), rng.choice(["u1", "U1", "x ", "é", None]),
             rng.choice(["a", "b", "c", "d", "A", None])) for _ in range(n)]
    return rows, spark.createDataFrame(rows, "EventTimestamp timestamp_ntz, UserId string, ContentItemId string")


def test_popularity_counts_only_earlier_days(spark):
    rows, clean = _clicks(spark)
    codes = encoding.encode_ids(clean)
    cids = {r.value: r.code for r in codes.collect() if r.kind == "item"}
    catalog = spark.createDataFrame([(cids[i],) for i in "abcA"] + [(99,)], "cid bigint")
    table = popularity.item_popularity(clean, codes, catalog)
    counts = {(r.Date, r.ContentItemId): r for r in table.collect()}
    assert sum(r.clicks for r in counts.values()) == sum(item is not None for _, _, item in rows)
    for (day, item), r in counts.items():
        assert r.clicks == sum(t.date() == day and i == item for t, _, i in rows) and r.cid == cids[item]
        before = sorted((-o.clicks, o.cid) for (d, i), o in counts.items() if d == day and i != "d")
        assert r.rank == (None if item == "d" else before.index((-r.clicks, r.cid)) + 1)

    requests = [(f"r{d}{len(seen)}", DAY + dt.timedelta(days=d), seen) for d in (0, 4, 11) for seen in ([], [cids["a"]], [cids["b"], 5000, cids["b"]])]
    found = popularity.popularity_recommend(spark.createDataFrame(requests, "eid string, Date date, prev_resp array<bigint>"), table, catalog, 3)
    got = {}
    for r in found.orderBy("eid", "rank").collect():
        got.setdefault(r.eid, []).append((r.cid, r.score))
    names = {c: i for i, c in cids.items()}
    for eid, day, seen in requests:
        scores = {c.cid: -10 if c.cid in seen else sum(i == names.get(c.cid, 'unclicked') and t.date() < day for t, _, i in rows) for c in catalog.collect()}
        assert got[eid] == sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:3]


def test_ids_stay_the_same_when_days_are_added(spark, scratch):
    rows, clean = _clicks(spark, 2, 60)
    codes, free = {}, {"user": 0, "item": 0}
    for day in sorted({t.date() for t, _, _ in rows}):
        for kind, at in (("user", 1), ("item", 2)):
            for value in sorted({r[at] for r in rows if r[0].date() == day and r[at] is not None}):
                if (kind, value) not in codes:
                    codes[kind, value], free[kind] = (free[kind], day), free[kind] + 1
    read = lambda table: {(r.kind, r.value): (r.code, r.first_date) for r in table.collect()}
    assert read(encoding.new_ids(clean)) == codes
    middle = str(DAY + dt.timedelta(days=5))
    for part in (clean.where(f"EventTimestamp < '{middle}'"), clean.where(f"EventTimestamp >= '{middle}'"), clean):
        table = append_rows(encoding.new_ids(part, appended_rows(spark, scratch)), scratch)
    assert read(table) == codes and table.count() == len(codes)


def test_weekly_requests_and_reports_match_a_replay(spark):
    rng = random.Random(4)
    rows = sorted({(u, rng.randrange(8), DAY + dt.timedelta(days=rng.randrange(30))) for u in range(5) for _ in range(3 * u + 1)})
    requests = history.weekly_requests(spark.createDataFrame(rows, "uid bigint, cid bigint, Date date")).checkpoint()
    monday = lambda day: day - dt.timedelta(days=day.weekday())
    want = {}
    for u, week in {(u, monday(d)) for u, _, d in rows}:
        own = sorted((d, c) for v, c, d in rows if v == u)
        want[u, week] = [c for d, c in own if monday(d) < week], [c for d, c in own if monday(d) == week]
    assert {(r.uid, r.week): (r.prev_resp, r.future_resp) for r in requests.collect()} == want

    vectors = {c: np.random.default_rng(c).normal(size=3) for c in range(7)}
    recs = recommend.content_recommend(requests, spark.createDataFrame([(c, v.tolist()) for c, v in vectors.items()], "cid bigint, vector array<double>"),
                                       4, "mask", histories="prefix").checkpoint()
    found = metrics.request_metrics(requests, recs, (2, 4)).join(requests.select("eid", "week"), "eid")
    report = metrics.with_empty_segments(metrics.evaluation_report(found, recs, "m", (2, 4), by="week").drop("model"), (2, 4), by="week")
    got = {(r.week, r.segment, r.k): r for r in report.collect()}
    weeks = {week for _, week in want}
    assert set(got) == {(w, s, k) for w in weeks for s in ("all", "warm") for k in (2, 4)}
    for (week, segment, k), row in got.items():
        hits = total = n = 0
        for (_, w), (seen, future) in want.items():
            if w == week and (seen or segment == "all"):
                known = {c for c in seen if c in vectors}
                profile = np.mean([vectors[c] for c in known], axis=0) if known else np.zeros(3)
                score = {c: -10 if c in seen else round(float(profile @ v / (np.linalg.norm(profile) * np.linalg.norm(v) or 1)), 9) for c, v in vectors.items()}
                top = sorted(score, key=lambda c: (-score[c], c))[:k]
                hits, total, n = hits + sum(c in top for c in future), total + len(future), n + 1
        assert row.requests == n and (row.recall is None if not n else abs(row.recall - hits / total) < 1e-9)
        assert row.precision is None if not n else abs(row.precision - hits / (n * k)) < 1e-9


def test_only_outdated_vectors_are_embedded_again(spark):
    time = lambda hour: dt.datetime(2024, 3, 1, hour)
    saved = spark.createDataFrame(
        [("kept", "m", [1.0] * 8, time(5)), ("kept", "m", [1.0] * 8, time(5)), ("same time", "m", [1.0] * 8, time(4)), ("stale", "m", [1.0] * 8, time(3)),
         ("invalid", "m", None, time(9)), ("invalid", "m", [1.0], time(9))], "ItemId string, model string, vector array<float>, embedded_at timestamp")
    names = ["kept", "same time", "stale", "invalid", "missing", "fails"]
    items = spark.createDataFrame([(i, name, time(4)) for i, name in enumerate(names)], "cid bigint, ItemId string, Exported timestamp_ntz")
    texts = spark.createDataFrame([(i, None if name == "fails" else name) for i, name in enumerate(names)], "cid bigint, text string")
    status = embedding.vector_status(saved, items)
    assert {r.ItemId: r.status for r in status.collect()} == {"kept": "kept", "same time": "kept", "stale": "stale", "invalid": "invalid",
                                                              "missing": "missing", "fails": "missing"}
    new = embedding.refresh_vectors(saved, status, texts, "m2", lambda: embedding.HashingEncoder(8)).checkpoint()
    assert {r.ItemId: r.error is None for r in new.collect()} == {"stale": True, "invalid": True, "missing": True, "fails": False}
    again = embedding.vector_status(saved.unionByName(new.where("error is null").drop("error")), items)
    assert {r.ItemId for r in again.collect() if r.status != "kept"} == {"fails"}


def test_coverage_counts_full_lists(spark):
    requests = spark.createDataFrame([("a", []), ("b", [1]), ("c", [1])], "eid string, prev_resp array<bigint>")
    recs = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("b", 1)], "eid string, cid bigint")
    assert {(r.segment, r.k): (r.requests, r.full) for r in metrics.request_coverage(requests, recs, (1, 2)).collect()} == {
        ("all", 1): (3, 2), ("all", 2): (3, 1), ("warm", 1): (2, 1), ("warm", 2): (2, 0)}
    assert metrics.request_coverage(requests.limit(0), recs, (1,)).first()["share"] is None
