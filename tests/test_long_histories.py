"""Jobs over browsers with very long histories and catalogs of many items: same rows, work in proportion to the input."""

import datetime

import numpy as np
import pytest

from clickwise.operators import features, history


@pytest.fixture(scope="module")
def requests(spark):
    # Made-up clicks: one browser with 400 rows and repeats, 20 with a few.
    rng, day = np.random.default_rng(1), datetime.date(2024, 3, 1)
    clicks = {(0 if i < 500 else int(rng.integers(1, 21)), int(rng.integers(60)), day + datetime.timedelta(int(rng.integers(12)))) for i in range(600)}
    rows = [(f"{u}_{c}_{d}", u, c, d) for u, c, d in clicks]
    return history.build_requests(spark.createDataFrame(rows, "eid string, uid bigint, cid bigint, Date date")).checkpoint()


def test_mean_profiles_from_running_sums(spark, requests):
    vectors = {c: np.random.default_rng(c).normal(size=5) for c in range(50)}
    table = spark.createDataFrame([(c, v.tolist()) for c, v in vectors.items()], "cid bigint, vector array<double>")
    got = {r.eid: r.profile for r in features.mean_profile(requests, table, histories="prefix").collect()}
    rows = requests.collect()
    assert len(got) == len(rows)
    for r in rows:
        seen = [vectors[c] for c in set(r.prev_resp) if c in vectors]
        assert np.allclose(got[r.eid], np.mean(seen, axis=0) if seen else np.zeros(5))


def test_event_history_of_a_busy_browser_in_shares(spark):
    # Made-up events: one browser with 50 rows, some without an item, and one with a single row.
    start = datetime.datetime(2024, 3, 1)
    rows = [("busy", None if i % 7 == 0 else f"item{i % 9}", start + datetime.timedelta(minutes=i // 2)) for i in range(50)]
    rows = sorted(set(rows), key=lambda r: (r[2], r[1] or "")) + [("new", "item1", start)]
    events = spark.createDataFrame(rows, "UserId string, ContentItemId string, EventTimestamp timestamp")
    got = sorted((r.UserId, len(r["items"]), r.RecId, r["items"]) for r in history.event_history(events, share=8).collect())
    want = []
    for at, (user, item, time) in enumerate(rows):
        earlier = [r[1] for r in rows[:at] if r[0] == user and r[1]]
        want.append((user, len(earlier), "_".join(x for x in (user, item, str(time)) if x), earlier))
    assert got == sorted(want)
