"""From clean clicks to model-ready interaction tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.events import interaction_key, primary_language, referrer_domain
from clickwise.operators.encoding import bucket_columns, dictionary

CONTEXT_COLUMNS = ["Region", "Country", "DeviceLang", "DeviceOS", "PageReferrerDomain"]

# Bucket sizes of the context columns (values kept before 'other').
BUCKET_SIZES = {"PageReferrerDomain": 10, "DeviceLang": 10, "Country": 30, "Region": 30}

FEATURE_COLUMNS = ["uid", "cid", "EventTimestamp", "Date", "EngagementTimeMsec",
                   "Region", "Country", "DeviceLang", "DeviceOS", "PageReferrerDomain"]


def attach_ids(clean: DataFrame, codes: DataFrame) -> DataFrame:
    """Add ``uid`` and ``cid`` codes; a null item gets cid -1.

    Plain equi-joins: adaptive execution broadcasts a small dictionary and
    splits the partition of a hot browser when the dictionary is large.
    """
    users = dictionary(codes, "user", "UserId", "uid")
    items = dictionary(codes, "item", "ContentItemId", "cid")
    return (clean.where(F.col("UserId").isNotNull())
            .join(users, "UserId", "inner")
            .join(items, "ContentItemId", "left")
            .withColumn("cid", F.coalesce(F.col("cid"), F.lit(-1).cast("bigint"))))


def event_features(clean: DataFrame, codes: DataFrame,
                   bucket_sizes: dict[str, int] | None = None) -> DataFrame:
    """Clean clicks with codes, day and bucketed context columns."""
    sizes = bucket_sizes or BUCKET_SIZES
    rows = attach_ids(clean, codes).select(
        "uid", "cid", "EventTimestamp", F.to_date("EventTimestamp").alias("Date"),
        "EngagementTimeMsec", "Region", "Country",
        primary_language(F.col("DeviceLang")).alias("DeviceLang"), "DeviceOS",
        referrer_domain(F.col("PageReferrer")).alias("PageReferrerDomain"))
    return bucket_columns(rows, sizes).select(*FEATURE_COLUMNS)


def min_support(df: DataFrame, key: str, minimum: int = 2) -> DataFrame:
    """Keep rows whose ``key`` has at least ``minimum`` rows.

    Counts are partially aggregated before the shuffle; the semi join is
    split by adaptive execution when one key is hot.
    """
    supported = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") >= minimum).select(key))
    return df.join(supported, key, "left_semi")


def minmax_scale(df: DataFrame, column: str, out: str | None = None) -> DataFrame:
    """(x - min) / (max - min) over the table; 0 when all values are equal.

    The two bounds come from one global aggregate (a single row); callers
    pass a materialized table so it is not recomputed.
    """
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return df.withColumn(out or column, F.lit(None).cast("double"))
    scaled = F.coalesce(F.try_divide(F.col(column) - F.lit(lo), F.lit(hi - lo)), F.lit(0.0))
    return df.withColumn(out or column, F.when(F.col(column).isNotNull(), scaled))


def _daily_groups(features: DataFrame, extra_aggs: list | None = None) -> DataFrame:
    grouped = features.groupBy("uid", "cid", "Date").agg(
        F.coalesce(F.sum("EngagementTimeMsec"), F.lit(0.0)).alias("_sum"), *(extra_aggs or []))
    grouped = grouped.withColumn("_x", F.log1p("_sum"))
    grouped = min_support(grouped.checkpoint(eager=True), "uid", 2).checkpoint(eager=True)
    return min_support(grouped, "cid", 2).checkpoint(eager=True)


def daily_interactions(features: DataFrame) -> DataFrame:
    """One scaled engagement row per (uid, cid, Date), after support filtering."""
    groups = minmax_scale(_daily_groups(features), "_x", "engagement_time")
    return groups.select(
        interaction_key(F.col("uid"), F.col("cid"), F.col("Date")).alias("eid"),
        "uid", "cid", "Date", "engagement_time", F.lit(1).alias("click"))


def interaction_context(features: DataFrame) -> DataFrame:
    """Per interaction: scaled engagement and each context column's first value.

    A column's value comes from the group's earliest event where it is
    non-null (ties by value): the minimum of (time, value) structs.
    """
    firsts = [F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("EventTimestamp"), F.col(c))))
              .getField(c).alias(c) for c in CONTEXT_COLUMNS]
    groups = minmax_scale(_daily_groups(features, firsts), "_x", "EngagementTimeMsec")
    return groups.select(
        interaction_key(F.col("uid"), F.col("cid"), F.col("Date")).alias("eid"),
        "uid", "cid", "Date", "EngagementTimeMsec", *CONTEXT_COLUMNS)


def engagement_histogram(interactions: DataFrame, column: str = "engagement_time",
                         bins: int = 100) -> DataFrame:
    """Counts over ``bins`` equal-width bins of [min, max]; the last bin is closed."""
    spark = interactions.sparkSession
    lo, hi = interactions.agg(F.min(column), F.max(column)).first()
    if lo is None:
        lo = hi = 0.0
    width = F.lit((hi - lo) / float(bins))
    lo, hi = F.lit(lo), F.lit(hi)
    index = F.when(hi == lo, F.lit(0)).otherwise(
        F.least(F.floor((F.col(column) - lo) / width), F.lit(bins - 1))).cast("int")
    counts = (interactions.where(F.col(column).isNotNull())
              .groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("rows")))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin",
                    (lo + F.col("bin") * width).alias("lower"),
                    F.when(F.col("bin") == bins - 1, hi)
                    .otherwise(lo + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))
