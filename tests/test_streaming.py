"""Streams that arrive late, out of order and twice."""

import os

import pytest
from pyspark.sql import functions as F

from clickwise.operators.events import CLEAN_COLUMNS, clean_click_events
from clickwise.plans.pipeline import Pipeline
from clickwise.sources import schemas
from clickwise.streaming import clicks


def rows(df):
    return sorted(map(repr, df.collect()))


def test_any_batch_order_gives_the_batch_result(spark, data_root, scratch):
    events = spark.read.schema(schemas.PAGE_EVENTS).parquet(os.path.join(data_root, "sf0.001", "page_events.parquet"))
    cuts = events.approxQuantile("event_timestamp", [0.25, 0.5, 0.75], 0)
    part = sum((F.col("event_timestamp") > c).cast("int") for c in cuts)
    source = f"{scratch}/source"
    for i in (3, 0, 2, 1):  # the latest part first; each later batch also repeats some earlier rows
        again = events.where((part == 3) & (F.pmod("event_timestamp", F.lit(5)) == i))
        events.where(part == i).unionByName(again).coalesce(1).write.mode("append").parquet(source)
        clean = clicks.run_clean_events(spark, source, f"{scratch}/clean", f"{scratch}/clean-progress", files_per_trigger=1)
        daily = clicks.run_daily_engagement(spark, source, f"{scratch}/daily", f"{scratch}/daily-progress", files_per_trigger=1)
    expected = clean_click_events(events).select(*CLEAN_COLUMNS)
    assert rows(clean.select(*CLEAN_COLUMNS)) == rows(expected)
    totals = expected.groupBy("UserId", "ContentItemId", F.to_date("EventTimestamp").alias("Date")).agg(
        F.count(F.lit(1)).alias("clicks"), F.coalesce(F.sum("EngagementTimeMsec"), F.lit(0.0)).alias("engagement_ms"))
    assert rows(daily) == rows(totals)
    before = clean.count()
    clicks.append_new_events(clean.limit(5), 0, f"{scratch}/clean")
    assert clicks.read_clean_table(spark, f"{scratch}/clean").count() == before


@pytest.mark.parametrize("change", [lambda df: df.drop("geo"), lambda df: df.withColumn("event_timestamp", F.col("event_timestamp").cast("string"))])
def test_an_export_with_another_schema_is_refused(spark, data_root, scratch, change):
    change(spark.read.parquet(os.path.join(data_root, "odd", "page_events.parquet")).limit(5)).write.parquet(f"{scratch}/page_events.parquet")
    with pytest.raises(ValueError, match="declared schema"):
        Pipeline(spark, scratch).page_events()
