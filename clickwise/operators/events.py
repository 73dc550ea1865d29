"""Cleaning of the nested analytics export and the flat click export."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.events import (DEFAULT_PARAM_KEYS, empty_to_null, event_time,
                                        key_repeated, param_text, parse_export_time, user_key)

CLICK_EVENT = "page_click_op"

CLEAN_COLUMNS = ["EventTimestamp", "UserId", "ContentItemId", "EngagementTimeMsec",
                 "PageTitle", "PageLocation", "PageReferrer", "City", "Region",
                 "Country", "DeviceLang", "DeviceOS"]

CONTEXT_TEXT_COLUMNS = ["PageTitle", "PageLocation", "PageReferrer", "City", "Region",
                        "Country", "DeviceLang", "DeviceOS"]


def _clean_projection() -> list:
    params = F.col("event_params")
    return [
        event_time(F.col("event_timestamp")).alias("EventTimestamp"),
        empty_to_null(user_key(F.col("hashed_user_pseudo_id"))).alias("UserId"),
        empty_to_null(param_text(params, "label")).alias("ContentItemId"),
        empty_to_null(param_text(params, "engagement_time_msec")).try_cast("double")
        .alias("EngagementTimeMsec"),
        empty_to_null(param_text(params, "page_title")).alias("PageTitle"),
        empty_to_null(param_text(params, "page_location")).alias("PageLocation"),
        empty_to_null(param_text(params, "page_referrer")).alias("PageReferrer"),
        empty_to_null(F.col("geo.city")).alias("City"),
        empty_to_null(F.col("geo.region")).alias("Region"),
        empty_to_null(F.col("geo.country")).alias("Country"),
        empty_to_null(F.col("device.language")).alias("DeviceLang"),
        empty_to_null(F.col("device.operating_system")).alias("DeviceOS"),
    ]


def is_click(event_name_col="event_name", user_col="hashed_user_pseudo_id"):
    """Exact event name (case and spaces matter) and a consenting browser."""
    return (F.col(event_name_col) == CLICK_EVENT) & F.col(user_col).isNotNull()


def flatten_clicks(page_events: DataFrame) -> DataFrame:
    """Click rows of the export as the twelve clean columns, repeats kept."""
    return page_events.where(is_click()).select(*_clean_projection())


def clean_click_events(page_events: DataFrame) -> DataFrame:
    """Distinct clean click events; exact re-deliveries collapse.

    The filter on event name and browser id reaches the Parquet scan, and
    only the nested fields used are read.
    """
    return flatten_clicks(page_events).distinct()


# Up to this many input files, the per-file offsets are broadcast (one short
# row per file); beyond it they are joined like any table.
OFFSET_BROADCAST_FILES = 100_000


def file_positions(page_events: DataFrame) -> DataFrame:
    """Add ``row_number``: the 0-based position of each event in its export.

    Files are taken in path order and rows in Parquet row order. Each row's
    position is its file's offset (rows in earlier files) plus its row index
    in the file: one small aggregate of rows per file, no sort of the events.
    """
    with_meta = page_events.select("*", F.col("_metadata.file_path").alias("_file"),
                                   F.col("_metadata.row_index").alias("_row_index"))
    n_files = len(page_events.inputFiles())
    if n_files <= 1:
        return with_meta.withColumn("row_number", F.col("_row_index")).drop("_file", "_row_index")
    counts = with_meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per input file, so a window over all of them is small.
    offsets = counts.select("_file", F.coalesce(F.sum("_rows").over(
        Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    if n_files <= OFFSET_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return (with_meta.join(offsets, "_file")
            .withColumn("row_number", F.col("_offset") + F.col("_row_index"))
            .drop("_file", "_row_index", "_offset"))


def event_params(page_events: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per event and key with the parameter's text (null if absent)."""
    keys = keys or DEFAULT_PARAM_KEYS
    numbered = file_positions(page_events.select("event_params"))
    pairs = F.array(*[F.struct(F.lit(k).alias("key"), param_text(F.col("event_params"), k)
                               .alias("value")) for k in keys])
    return (numbered.select("row_number", F.inline(pairs))
            .select(F.col("row_number").cast("bigint"), "key", "value"))


def classify_export_rows(page_events: DataFrame) -> DataFrame:
    """Every export row with the first drop reason that applies, and flags.

    Reasons: other_event, no_user, duplicate (same twelve clean columns as
    an earlier kept row, by file position), kept.
    """
    numbered = file_positions(page_events)
    clicks = F.col("event_name") == CLICK_EVENT
    clean = numbered.select(
        "row_number", "event_name", "hashed_user_pseudo_id", "event_params",
        *_clean_projection(),
        param_text(F.col("event_params"), "engagement_time_msec").alias("_engagement_text"),
    )
    first_copy = Window.partitionBy(*CLEAN_COLUMNS).orderBy("row_number")
    kept_candidates = clean.where(clicks & F.col("hashed_user_pseudo_id").isNotNull()) \
        .withColumn("_copy", F.row_number().over(first_copy))
    others = clean.where(~(clicks & F.col("hashed_user_pseudo_id").isNotNull())) \
        .withColumn("_copy", F.lit(None).cast("int"))
    rows = kept_candidates.unionByName(others)
    reason = (F.when(~clicks | F.col("event_name").isNull(), "other_event")
              .when(F.col("hashed_user_pseudo_id").isNull(), "no_user")
              .when(F.col("_copy") > 1, "duplicate")
              .otherwise("kept"))
    return rows.select(
        "row_number", reason.alias("reason"), *CLEAN_COLUMNS,
        F.col("ContentItemId").isNull().alias("no_item"),
        (F.col("_engagement_text").isNotNull() & (F.col("_engagement_text") != "")
         & F.col("EngagementTimeMsec").isNull()).alias("bad_engagement"),
        key_repeated(F.col("event_params")).alias("repeated_key"),
        "event_name",
    )


def export_validation_counts(classified: DataFrame) -> DataFrame:
    """Row counts per drop reason, plus flag counts among kept rows."""
    kept = F.col("reason") == "kept"
    totals = classified.agg(
        *[F.count_if(F.col("reason") == r).alias(r)
          for r in ("other_event", "no_user", "duplicate", "kept")],
        *[F.count_if(kept & F.col(f)).alias(f) for f in ("no_item", "bad_engagement", "repeated_key")],
    )
    names = ["other_event", "no_user", "duplicate", "kept", "no_item", "bad_engagement", "repeated_key"]
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("reason"), F.col(n).cast("bigint").alias("rows")) for n in names])))


def parse_click_export(click_export: DataFrame) -> DataFrame:
    """Typed rows of the flat export; ``valid`` is false when time is unparseable."""
    parsed = parse_export_time(F.col("EventTimestamp"))
    text_cols = ["UserId", "ContentItemId", *CONTEXT_TEXT_COLUMNS]
    return click_export.select(
        parsed.alias("EventTimestamp"),
        F.to_date(parsed).alias("Date"),
        *[empty_to_null(F.col(c)).alias(c) for c in text_cols[:2]],
        F.col("EngagementTimeMsec"),
        *[empty_to_null(F.col(c)).alias(c) for c in text_cols[2:]],
        parsed.isNotNull().alias("valid"),
    )


def dedup_click_export(parsed: DataFrame) -> DataFrame:
    """One row per (UserId, ContentItemId, EventTimestamp) of valid rows."""
    return parsed.where("valid").select("UserId", "ContentItemId", "EventTimestamp").distinct()


def click_export_events(parsed: DataFrame) -> DataFrame:
    """Valid flat-export rows as distinct clean events (twelve columns)."""
    return parsed.where("valid").select(*CLEAN_COLUMNS).distinct()
