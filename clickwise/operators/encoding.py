"""Dense id dictionaries and rare-value bucketing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.ordering import with_global_position

OTHER = "other"


def encode_ids(clean: DataFrame, user_col: str = "UserId", item_col: str = "ContentItemId") -> DataFrame:
    """Dictionaries ``(kind, value, code)`` for browsers ('user') and items ('item').

    Codes run 0..n-1 per kind in ascending code-point order of the value
    (Spark compares strings by UTF-8 bytes, which is code-point order).
    Nulls are not listed. Numbering is distributed: range partitioning on
    (kind, value) plus per-partition offsets.
    """
    values = (clean.select(F.lit("user").alias("kind"), F.col(user_col).alias("value"))
              .unionByName(clean.select(F.lit("item").alias("kind"), F.col(item_col).alias("value")))
              .where(F.col("value").isNotNull())
              .distinct())
    numbered = with_global_position(values, ["kind", "value"], "_pos")
    # One row per kind: the position where that kind starts.
    starts = numbered.groupBy("kind").agg(F.min("_pos").alias("_start"))
    return (numbered.join(F.broadcast(starts), "kind")
            .select("kind", "value", (F.col("_pos") - F.col("_start")).alias("code")))


def new_ids(clean: DataFrame, known: DataFrame | None = None, user_col: str = "UserId", item_col: str = "ContentItemId") -> DataFrame:
    """Codes for values that ``known`` lacks: ``(kind, value, code, first_date)``.

    Values are taken up in order of the first day on which they occur, then of
    their text, and get the next free codes of their kind. So days can be added
    one by one or together, and adding a day again gives no rows.
    """
    day = F.to_date("EventTimestamp").alias("_day")
    values = (clean.select(F.lit("user").alias("kind"), F.col(user_col).alias("value"), day)
              .unionByName(clean.select(F.lit("item").alias("kind"), F.col(item_col).alias("value"), day))
              .where(F.col("value").isNotNull()).groupBy("kind", "value").agg(F.min("_day").alias("first_date")))
    if known is not None:
        values = values.join(known.select("kind", "value"), ["kind", "value"], "left_anti")
    numbered = with_global_position(values, ["kind", "first_date", "value"], "_pos")
    starts = numbered.groupBy("kind").agg(F.min("_pos").alias("_start"))
    if known is not None:
        taken = known.groupBy("kind").agg((F.max("code") + 1).alias("_free"))
        starts = starts.join(taken, "kind", "left").select("kind", (F.col("_start") - F.coalesce("_free", F.lit(0))).alias("_start"))
    return numbered.join(F.broadcast(starts), "kind").select("kind", "value", (F.col("_pos") - F.col("_start")).alias("code"), "first_date")


def dictionary(codes: DataFrame, kind: str, value_name: str, code_name: str) -> DataFrame:
    """One kind of :func:`encode_ids` as a two-column lookup table."""
    return codes.where(F.col("kind") == kind).select(
        F.col("value").alias(value_name), F.col("code").alias(code_name))


def top_values(df: DataFrame, column: str, n: int) -> DataFrame:
    """The ``n`` most frequent non-null values of ``column`` (ties by value).

    The candidate list is the distinct values; only ``n`` rows come out,
    so the result is a proven small broadcast side.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc(column)).limit(n).select(
        F.col(column).alias("_kept"))


def bucket_rare(df: DataFrame, column: str, n: int, out: str | None = None) -> DataFrame:
    """Keep the ``n`` most frequent values of ``column``; others and nulls become 'other'."""
    kept = top_values(df, column, n)
    out = out or column
    joined = df.join(F.broadcast(kept), F.col(column) == F.col("_kept"), "left")
    return joined.withColumn(out, F.when(F.col("_kept").isNotNull(), F.col(column))
                             .otherwise(F.lit(OTHER))).drop("_kept")


def bucket_columns(df: DataFrame, sizes: dict[str, int]) -> DataFrame:
    """Bucket several columns at once (one counting pass for all of them).

    Counts of (column, value) come from one aggregation; each column keeps
    its ``sizes[column]`` most frequent non-null values (ties by value).
    The kept lists hold at most ``sum(sizes)`` rows and are broadcast.
    """
    columns = list(sizes)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).alias("_value"))
                                for c in columns]))
    counts = (df.select(pairs.alias("_p")).select("_p._column", "_p._value")
              .where(F.col("_value").isNotNull())
              .groupBy("_column", "_value").agg(F.count(F.lit(1)).alias("_n")))
    from pyspark.sql import Window
    ranked = counts.withColumn("_r", F.row_number().over(
        Window.partitionBy("_column").orderBy(F.desc("_n"), F.asc("_value"))))
    limits = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(sizes[c]))])
    kept = ranked.where(F.col("_r") <= limits[F.col("_column")]) \
        .select("_column", "_value").checkpoint(eager=True)
    out = df
    for c in columns:
        side = kept.where(F.col("_column") == c).select(F.col("_value").alias(f"_kept_{c}"))
        out = (out.join(F.broadcast(side), F.col(c) == F.col(f"_kept_{c}"), "left")
               .withColumn(c, F.when(F.col(f"_kept_{c}").isNotNull(), F.col(c))
                           .otherwise(F.lit(OTHER)))
               .drop(f"_kept_{c}"))
    return out


def bucket_report(df: DataFrame, column: str = "Country", n: int = 30) -> DataFrame:
    """Per distinct value (null included): its bucket and its row count."""
    kept = top_values(df, column, n)
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return (counts.join(F.broadcast(kept), F.col("value") == F.col("_kept"), "left")
            .select("value",
                    F.when(F.col("_kept").isNotNull(), F.col("value")).otherwise(F.lit(OTHER))
                    .alias("bucketed"),
                    "rows"))
