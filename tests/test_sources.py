"""Readers and writers: exact round trips through the exchange formats."""

import os

from pyspark.sql import functions as F

from clickwise.plans import jobs
from clickwise.session import fresh_path
from clickwise.sources import readers
from clickwise.sources.tables import load_table, save_table


def _data(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


# Microsecond timestamps and untrimmed text, so the file holds the table exactly.
CSV_WRITE = dict(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                 timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")


def _rows(df):
    return sorted(map(lambda r: tuple(r), df.collect()), key=repr)


def test_catalog_csv_with_multiline_html_round_trips(spark):
    catalog = jobs.pipeline(spark, _data("odd")).raw("catalog_items")
    assert catalog.where(F.col("Text").contains("\n")).count() > 0
    path = fresh_path(spark, "catalog-csv")
    catalog.write.options(multiLine=True, **CSV_WRITE).csv(path)
    back = readers.read_catalog(spark, path, fmt="csv")
    assert _rows(back) == _rows(catalog)


def test_click_export_csv_round_trips(spark):
    export = jobs.pipeline(spark, _data("odd")).raw("click_export")
    path = fresh_path(spark, "click-csv")
    export.write.options(**CSV_WRITE).csv(path)
    back = readers.read_click_export(spark, path, fmt="csv")
    # CSV cannot tell an empty string from a missing value; both read back as null.
    want = export.select(*[F.when(F.col(c) != "", F.col(c)) if t == "string" else F.col(c)
                           for c, t in export.dtypes])
    assert _rows(back) == _rows(want)


def test_wide_vectors_round_trip_by_name(spark):
    vectors = jobs.item_vectors(spark, _data("sf0.01")).select("cid", "vector")
    path = fresh_path(spark, "wide-vectors")
    readers.write_wide_vectors(vectors, path, prefix="d")
    back = readers.read_wide_vectors(spark, path, prefix="d")
    assert _rows(back) == _rows(vectors)


def test_missing_stop_word_list_gives_no_words(spark):
    words = readers.read_stop_words(spark, fresh_path(spark, "no-such-list"))
    assert words.count() == 0


def test_saved_table_is_committed_and_reloaded(spark):
    path = fresh_path(spark, "saved")
    assert load_table(spark, path) is None
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    save_table(df, path)
    assert _rows(load_table(spark, path)) == _rows(df)


def test_event_positions_across_several_files(spark):
    from clickwise.operators import events
    source = os.path.join(_data("sf0.001"), "page_events.parquet")
    single = events.event_params(readers.read_page_events(spark, source))
    path = fresh_path(spark, "split-export")
    raw = readers.read_page_events(spark, source)
    n = raw.count()
    # Three files whose path order is the original row order.
    with_pos = events.file_positions(raw)
    for i, (lo, hi) in enumerate([(0, 100), (100, 450), (450, n)]):
        (with_pos.where((F.col("row_number") >= lo) & (F.col("row_number") < hi)).orderBy("row_number")
         .drop("row_number").coalesce(1).write.parquet(f"{path}/part={i}"))
    parts = readers.read_page_events(spark, f"{path}/part=*")
    assert len(parts.inputFiles()) == 3
    several = events.event_params(parts)
    assert _rows(several) == _rows(single)


def test_replayed_micro_batch_does_not_double_count(spark):
    from clickwise.streaming import clicks as streaming
    clean = jobs.clean_click_events(spark, _data("odd"))
    table = fresh_path(spark, "daily-table")
    first, second = clean.randomSplit([0.5, 0.5], seed=3)
    streaming.merge_daily_batch(first, 0, table)
    streaming.merge_daily_batch(second, 1, table)
    streaming.merge_daily_batch(second, 1, table)
    streaming.merge_daily_batch(first, 0, table)
    got = streaming.read_daily_table(spark, table)
    want = (clean.groupBy("UserId", "ContentItemId", F.to_date("EventTimestamp").alias("Date"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.coalesce(F.sum("EngagementTimeMsec"), F.lit(0.0)).alias("engagement_ms")))
    cols = ["UserId", "ContentItemId", "Date", "clicks", "engagement_ms"]
    round_ = lambda rows: sorted(((r[0], r[1], r[2], r[3], round(r[4], 6)) for r in rows), key=repr)
    assert round_(got.select(cols).collect()) == round_(want.select(cols).collect())


def test_uncommitted_write_is_never_reused(spark):
    from clickwise.plans.cache import load_or_build
    folder = fresh_path(spark, "cache")
    built = []

    def build():
        built.append(1)
        return spark.range(3)

    first = load_or_build(spark, folder, "t", build, {"p": 1})
    again = load_or_build(spark, folder, "t", build, {"p": 1})
    assert len(built) == 1 and _rows(first) == _rows(again)
    other = load_or_build(spark, folder, "t", build, {"p": 2})
    assert len(built) == 2 and other.count() == 3
    # A write that stopped before its commit marker: data files without a marker.
    partial = fresh_path(spark, "partial")
    spark.range(2).write.parquet(f"{partial}/attempt=0")
    assert load_table(spark, partial) is None
