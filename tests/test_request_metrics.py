"""Long recommendation lists stay in tasks."""

import pytest

from clickwise.operators import metrics


@pytest.mark.parametrize("histories", ["lists", "prefix"])
def test_recommendation_lists_are_not_broadcast(spark, scratch, capfd, histories):
    # Equal lists make small files, which Spark would take for a small table.
    spark.range(300).selectExpr("cast(id as string) eid", "explode(sequence(1L, 50L)) cid").selectExpr(
        "*", "cast(cid as int) rank").write.parquet(f"{scratch}/recs")
    spark.range(300).selectExpr("cast(id as string) eid", "id uid", "array(7L) prev_resp", "array(3L, 99L) future_resp").write.parquet(f"{scratch}/requests")
    found = metrics.request_metrics(spark.read.parquet(f"{scratch}/requests"), spark.read.parquet(f"{scratch}/recs"), (2, 10), histories)
    capfd.readouterr()
    found.explain()
    for sent in capfd.readouterr().out.split("BroadcastExchange")[1:]:
        assert "Aggregate" in sent.split("Scan")[0]  # sums per request, not lists
    assert {(r.k, r.num_correct, r.avg_position) for r in found.collect()} == {(2, 0, None), (10, 1, 3.0)}
