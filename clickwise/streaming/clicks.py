"""Continuous click cleaning and daily engagement totals.

The export is read as a file stream. Clean columns are the same stateless
expressions as the batch job. Events may arrive in any order and again much
later, so each micro-batch is compared with the events already stored for the
days it touches, however old, and only new ones are added. Progress lives in
the checkpoint folder, and each table's commit names the last batch it holds:
a replayed batch is recognised and changes nothing.

* clean events go to an append-only table with one folder per batch;
* daily totals are merged from each batch's new events. Only the days touched
  by a batch are rewritten.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.operators.events import CLEAN_COLUMNS, flatten_clicks
from clickwise.sources import schemas
from clickwise.sources.tables import commit, committed


def stream_source_path(path: str) -> str:
    """A path the file stream accepts: a folder, or a glob naming exactly one file."""
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        head, name = os.path.split(path)
        stem = name[: -len(".parquet")]
        if stem:
            return os.path.join(head, f"{stem[:-1]}[{stem[-1]}].parquet")
    return path


def read_event_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.PAGE_EVENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_source_path(path))


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    """All clean events stored so far."""
    record = committed(spark, table)
    folders = sorted(set(record["meta"]["batches"].values())) if record else []
    if not folders:
        return spark.createDataFrame([], schemas.CLEAN_EVENTS)
    return spark.read.schema(schemas.CLEAN_EVENTS).parquet(*folders)


def append_new_events(batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Store a micro-batch's events that the table lacks; return them as stored.

    A batch that is stored already is returned from the table, unchanged.
    """
    spark = batch.sparkSession
    record = committed(spark, table)
    batches = dict(record["meta"]["batches"]) if record else {}
    if str(batch_id) not in batches:
        rows = batch.dropDuplicates(CLEAN_COLUMNS).select(*CLEAN_COLUMNS)
        # Stage the batch: it is read once for its days and once for the comparison.
        staged = f"{table}/staged={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(staged)
        rows = spark.read.schema(schemas.CLEAN_EVENTS).parquet(staged)
        day = F.to_date("EventTimestamp")
        days = rows.select(day.alias("day")).distinct()
        stored = read_clean_table(spark, table).withColumn("day", day).join(days, "day", "left_semi").drop("day")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in CLEAN_COLUMNS]
        location = f"{table}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rows.alias("new").join(stored.alias("old"), same, "left_anti").write.parquet(location)
        batches[str(batch_id)] = location
        commit(spark, table, location, {"batches": batches})
    return spark.read.schema(schemas.CLEAN_EVENTS).parquet(batches[str(batch_id)])


def process_available(spark: SparkSession, source: str, checkpoint: str, files_per_trigger: int | None,
                      handle: Callable[[DataFrame, int], object]) -> None:
    """Hand every micro-batch that is waiting to ``handle``, as clean click events."""
    query = (flatten_clicks(read_event_stream(spark, source, files_per_trigger)).writeStream
             .foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_clean_events(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available into the append-only table; return the table."""
    process_available(spark, source, checkpoint, files_per_trigger,
                      lambda batch, batch_id: append_new_events(batch, batch_id, sink))
    return read_clean_table(spark, sink)


DAILY_KEYS = ["UserId", "ContentItemId", "Date"]


def _daily_location(spark: SparkSession, table: str) -> dict:
    record = committed(spark, table)
    return record["meta"] if record else {"batch_id": -1, "days": {}}


def read_daily_table(spark: SparkSession, table: str) -> DataFrame:
    """Current content of a daily totals table (union of its day folders)."""
    state = _daily_location(spark, table)
    locations = sorted(set(state["days"].values()))
    schema = "UserId string, ContentItemId string, Date date, clicks bigint, engagement_ms double"
    if not locations:
        return spark.createDataFrame([], schema)
    # Each folder holds several days; keep only the days it is current for.
    current = spark.createDataFrame(list(state["days"].items()), "day string, loc string")
    with_loc = [spark.read.parquet(loc).withColumn("_loc", F.lit(loc)) for loc in locations]
    merged = with_loc[0]
    for f in with_loc[1:]:
        merged = merged.unionByName(f)
    return (merged.join(F.broadcast(current), (F.col("_loc") == F.col("loc"))
                        & (F.date_format("Date", "yyyy-MM-dd") == F.col("day")), "left_semi")
            .drop("_loc").select("UserId", "ContentItemId", "Date", "clicks", "engagement_ms"))


def merge_daily_batch(batch: DataFrame, batch_id: int, table: str) -> None:
    """Merge one micro-batch of clean events into the daily totals table.

    Idempotent per batch id: a batch at or below the committed id is a
    replay and changes nothing. Only the days present in the batch are
    rewritten, into a fresh folder, then the table's day map is committed.
    """
    spark = batch.sparkSession
    state = _daily_location(spark, table)
    if batch_id <= state["batch_id"]:
        return
    sums = (batch.groupBy("UserId", "ContentItemId", F.to_date("EventTimestamp").alias("Date"))
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.coalesce(F.sum("EngagementTimeMsec"), F.lit(0.0)).alias("engagement_ms")))
    days = [r[0].isoformat() for r in sums.select("Date").distinct().collect() if r[0] is not None]
    if not days:
        commit(spark, table, state.get("last_location", ""), {**state, "batch_id": batch_id})
        return
    current = read_daily_table(spark, table).where(F.date_format("Date", "yyyy-MM-dd").isin(days))
    merged = (current.unionByName(sums.select("UserId", "ContentItemId", "Date",
                                              F.col("clicks").cast("bigint"), "engagement_ms"))
              .groupBy(*DAILY_KEYS).agg(F.sum("clicks").cast("bigint").alias("clicks"),
                                        F.sum("engagement_ms").alias("engagement_ms")))
    location = f"{table}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("errorifexists").parquet(location)
    new_days = dict(state["days"])
    new_days.update({d: location for d in days})
    commit(spark, table, location, {"batch_id": batch_id, "days": new_days, "last_location": location,
                                    "committed_at": time.time()})


def run_daily_engagement(spark: SparkSession, source: str, table: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily totals current from the event stream; return the table.

    The events counted so far are kept in a table beside it.
    """
    process_available(spark, source, checkpoint, files_per_trigger, lambda batch, batch_id: merge_daily_batch(
        append_new_events(batch, batch_id, f"{table}-events"), batch_id, table))
    return read_daily_table(spark, table)
