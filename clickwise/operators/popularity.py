"""Clicks per item and day, and the most clicked items as a baseline recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.encoding import dictionary
from clickwise.operators.scoring import top_k_scores


def item_popularity(clean: DataFrame, codes: DataFrame, catalog_cids: DataFrame) -> DataFrame:
    """Clicks per (Date, ContentItemId), with the item's ``cid`` and its rank among the day's catalog items.

    Every clean click counts. Ties in rank go to the lower cid; items outside
    the catalog have no rank.
    """
    clicks = clean.where(F.col("ContentItemId").isNotNull()).groupBy(
        F.to_date("EventTimestamp").alias("Date"), "ContentItemId").agg(F.count(F.lit(1)).alias("clicks"))
    known = catalog_cids.select("cid", F.lit(True).alias("_known"))
    rows = clicks.join(dictionary(codes, "item", "ContentItemId", "cid"), "ContentItemId").join(known, "cid", "left")
    place = F.row_number().over(Window.partitionBy("Date", "_known").orderBy(F.desc("clicks"), F.asc("cid")))
    return rows.select("Date", "ContentItemId", "cid", "clicks", F.when(F.col("_known"), place).alias("rank"))


def clicks_before(popularity: DataFrame, catalog_cids: DataFrame, dates: list) -> DataFrame:
    """Columns Date, cid, total: each catalog item's clicks on all days before each of ``dates``."""
    asked = catalog_cids.select("cid", F.explode(F.array(*[F.lit(d) for d in dates])).alias("Date"), F.lit(0).cast("bigint").alias("clicks"), F.lit(True).alias("_asked"))
    day = F.datediff("Date", F.lit("1970-01-01"))
    earlier = Window.partitionBy("cid").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    both = asked.unionByName(popularity.select("cid", "Date", "clicks", F.lit(False).alias("_asked"))).withColumn("_day", day)
    return (both.withColumn("total", F.coalesce(F.sum("clicks").over(earlier), F.lit(0))).where("_asked").select("Date", "cid", "total"))


def popularity_recommend(requests: DataFrame, popularity: DataFrame, catalog_cids: DataFrame, k: int = 200) -> DataFrame:
    """Top ``k`` catalog items per request by clicks before its Date; items of its history score -10.

    All requests of one Date share one ranking of the catalog, and those with
    the same Date and distinct history one list. Returns ``eid, cid, score, rank``.
    """
    dates = [r["Date"] for r in requests.select("Date").distinct().collect()]  # one value per calendar day
    if not dates:
        return requests.sparkSession.createDataFrame([], "eid string, cid bigint, score double, rank int")
    totals = clicks_before(popularity, catalog_cids, dates)
    seen = F.array_sort(F.array_distinct(F.filter("prev_resp", lambda c: c.isNotNull())))
    keyed = requests.select("eid", "Date", seen.alias("seen")).withColumn(
        "qkey", F.concat_ws(":", F.col("Date").cast("string"), F.md5(F.array_join("seen", ",")))).checkpoint()
    queries = keyed.groupBy("qkey").agg(F.any_value("seen").alias("seen"), F.any_value("Date").cast("string").alias("part")).select(
        "qkey", "part", "seen", F.array(F.lit(1.0)).alias("vector"))
    items = totals.select("cid", F.col("Date").cast("string").alias("part"), F.array(F.col("total").cast("double")).alias("vector"))
    ranked = top_k_scores(queries, items, k, metric="dot", seen="mask")
    return keyed.select("eid", "qkey").join(ranked, "qkey").select("eid", "cid", "score", F.col("rank").cast("int").alias("rank"))
