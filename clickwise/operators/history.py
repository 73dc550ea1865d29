"""Per-browser histories: earlier and later items of each request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.functions.ordering import with_global_position


def build_requests(test_rows: DataFrame) -> DataFrame:
    """One request per test interaction with ``prev_resp`` and ``future_resp``.

    Within a browser, rows are ordered by (Date, cid). Each browser's
    ordered item list is aggregated once (partial lists combine before the
    shuffle) and joined back to its rows; each row slices the list at its
    own position: earlier items go to ``prev_resp``, this and later items
    to ``future_resp``. The join is on uid, so adaptive execution splits
    the rows of a very active browser over several tasks instead of one
    window partition holding them all.
    """
    lists = test_rows.groupBy("uid").agg(
        F.array_sort(F.collect_list(F.struct("Date", "cid"))).alias("_all"))
    rows = test_rows.select("eid", "uid", "cid", "Date").join(lists, "uid")
    pos = F.array_position("_all", F.struct("Date", "cid"))
    items = F.transform("_all", lambda s: s["cid"])
    return rows.select(
        "eid", "uid", "cid", "Date",
        F.slice(items, F.lit(1), (pos - 1).cast("int")).alias("prev_resp"),
        F.slice(items, pos.cast("int"), (F.size("_all") - pos + 1).cast("int")).alias("future_resp"))


def weekly_requests(interactions: DataFrame) -> DataFrame:
    """One request per browser and week (from Monday) in which it has a row.

    ``prev_resp`` lists the items of all earlier weeks, ``future_resp`` those of
    the week, both by (Date, cid) with repeats. The earlier lists of a browser
    are prefixes of one sequence.
    """
    rows = interactions.select("uid", "cid", "Date", F.date_trunc("week", "Date").cast("date").alias("week"))
    lists = rows.groupBy("uid").agg(F.array_sort(F.collect_list(F.struct("Date", "cid"))).alias("_all"))
    earlier = Window.partitionBy("uid").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    weeks = rows.groupBy("uid", "week").agg(F.count(F.lit(1)).cast("int").alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("int"))
    items = F.transform("_all", lambda s: s["cid"])
    return weeks.join(lists, "uid").select(
        F.concat_ws("_", "uid", "week").alias("eid"), "uid", "week",
        F.slice(items, F.lit(1), F.col("_before")).alias("prev_resp"),
        F.slice(items, F.col("_before") + 1, F.col("_n")).alias("future_resp"))


def warm_requests(requests: DataFrame) -> DataFrame:
    """Requests whose browser has at least one earlier test item."""
    return requests.where(F.size("prev_resp") > 0)


def event_history(events: DataFrame, share: int = 512) -> DataFrame:
    """Each browser's earlier raw item ids at event-time grain (older form).

    Rows are ordered by (EventTimestamp, ContentItemId nulls first) within
    a browser; ``items`` lists the strictly earlier non-null item ids. No two
    rows of a browser may have the same time and item. The ordered list of a
    browser is built once and cut into shares of ``share`` rows, which are
    dealt to tasks, each with the list up to its end: the result of a very
    active browser is long, and no task writes all of it.
    """
    key = F.struct("EventTimestamp", F.col("ContentItemId").isNotNull().alias("_has"), "ContentItemId")
    lists = events.groupBy("UserId").agg(F.array_sort(F.collect_list(key)).alias("_all"))
    ids = lambda keys: F.transform(F.filter(keys, lambda s: s["_has"]), lambda s: s["ContentItemId"])
    shares = (lists.withColumn("_from", F.explode(F.sequence(F.lit(0), F.size("_all") - 1, F.lit(share))))
              .select("UserId", "_from", ids(F.slice("_all", F.lit(1), F.col("_from"))).alias("_before"),
                      F.slice("_all", F.col("_from") + 1, F.lit(share)).alias("_own"))
              .repartition(int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")), "UserId", "_from"))
    rows = shares.select("UserId", "_before", "_own", F.posexplode("_own").alias("_i", "_key"))
    return rows.select(
        F.concat_ws("_", "UserId", "_key.ContentItemId", F.col("_key.EventTimestamp").cast("string"))
        .alias("RecId"),
        "UserId", F.concat("_before", ids(F.slice("_own", F.lit(1), F.col("_i")))).alias("items"))


def slice_requests(requests: DataFrame, offset: int = 0, length: int = 5000) -> DataFrame:
    """Rows ``offset+1 .. offset+length`` of requests ordered by browser and day.

    ``position`` is the 1-based row number in (uid, Date, cid, eid) order.
    """
    numbered = with_global_position(requests, ["uid", "Date", "cid", "eid"], "_p")
    return (numbered.where((F.col("_p") >= offset) & (F.col("_p") < offset + length))
            .select((F.col("_p") + 1).alias("position"), "eid", "uid", "Date"))
