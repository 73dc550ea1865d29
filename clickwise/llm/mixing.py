"""Mix sources to target weights.

Each source's share of all tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are) and normalised. The exponent is bisected
until the mixture meets a limit on repetition or a target entropy. A source
is then read in passes; each pass is a permutation of its documents by a
seeded hash. Whole passes come first, and the last one stops when the
source's token budget is used up. The budget's end is a hash value, found on
token sums of 4,096 blocks a source and then exactly within one block, so
texts are never shuffled and a large source is never in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import fresh_path

BLOCKS = 4096
BISECTIONS = 12


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")), F.lit(0)).cast("long")


def place(seed: int, turn: Column, key: Column) -> Column:
    """A document's place in a pass over its source, from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), turn, key), 11) / F.lit(float(1 << 53))


def bisect_exponent(totals: DataFrame, repetition_limit: float | None, entropy: float | None) -> float:
    """The largest exponent whose mixture is flat enough without breaking the limit.

    ``repetition_limit``: how many times more often than the largest source a
    small one may be read; the flattest mixture within it is taken.
    ``entropy``: target in nats instead. ``totals`` has a share per source.
    """
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        # One pass over the totals tries seven exponents, which is three bisections.
        tries = [low + (high - low) * i / 8 for i in range(1, 8)]
        power = [F.pow("share", F.lit(a)) for a in tries]
        got = totals.agg(F.min("share").alias("least"), F.max("share").alias("most"),
                         *[F.sum(p).alias(f"z{i}") for i, p in enumerate(power)],
                         *[F.sum(p * F.log("share")).alias(f"e{i}") for i, p in enumerate(power)]).first()
        if got["least"] is None:
            return 1.0
        if entropy is None:
            fits = [(got["most"] / got["least"]) ** (1 - a) <= (repetition_limit or 1.0) for a in tries]
        else:
            fits = [math.log(got[f"z{i}"]) - a * got[f"e{i}"] / got[f"z{i}"] <= entropy for i, a in enumerate(tries)]
        first = fits.index(True) if True in fits else len(tries)
        low, high = ([low, *tries][first], [*tries, high][first])
        if high - low < 1e-9:
            break
    return high


def mix_sources(docs: DataFrame, source_column: str = "source", id_column: str = "doc_id", text_column: str = "text",
                repetition_limit: float = 2.0, entropy: float | None = None, budget: float | None = None,
                tokens: Column | None = None, seed: int = 0) -> DataFrame:
    """Return the mixture: rows of ``docs``, repeated or left out as the weights ask.

    Added columns: mix_turn (0 for a document's first copy), mix_position (0 to
    1; every stretch of the order holds all sources at their weights),
    mix_weight (the source's share of the mixture) and mix_tokens.
    Without a ``budget`` of tokens the mixture is as long as it takes to read
    every document at least once. A null source is a source of its own.
    Sources without any token are read once and weigh nothing. Repeated rows
    share their place. An empty table gives no rows. The added names replace
    columns of the same name.
    """
    spark = docs.sparkSession
    root = fresh_path(spark, "mixing")
    count = word_count(F.col(text_column)) if tokens is None else tokens
    docs = docs.drop("mix_turn", "mix_position", "mix_weight", "mix_tokens")
    docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"),
                count.alias("tokens")).write.parquet(f"{root}/sizes")
    sizes = spark.read.parquet(f"{root}/sizes")
    totals = sizes.groupBy("source").agg(F.sum("tokens").alias("held")).withColumn(
        "share", F.col("held") / F.sum("held").over(Window.partitionBy()))
    totals.write.parquet(f"{root}/totals")
    totals = spark.read.parquet(f"{root}/totals")
    full = totals.filter("held > 0")
    alpha = bisect_exponent(full, repetition_limit, entropy)
    z, most = full.agg(F.sum(F.pow("share", F.lit(alpha))), F.max(F.col("held") / F.pow("share", F.lit(alpha)))).first()
    wanted = budget if budget is not None else (most or 0) * (z or 1)
    quotas = totals.select(
        "source", F.when(F.col("held") > 0, F.pow("share", F.lit(alpha)) / F.lit(z or 1.0)).otherwise(0.0).alias("weight"), "held")
    quotas = quotas.withColumn("reads", F.when(F.col("held") > 0, F.round(F.col("weight") * wanted / F.col("held"), 9)).otherwise(1.0))
    quotas = quotas.select("source", "weight", "reads", F.floor("reads").alias("whole"),
                           ((F.col("reads") - F.floor("reads")) * F.col("held")).alias("rest"))
    quotas.write.parquet(f"{root}/quotas")
    quotas = spark.read.parquet(f"{root}/quotas")
    ends = last_pass_ends(sizes, quotas, seed)
    plan = quotas.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left").select(
        F.col("source").alias("_source"), "weight", "reads", "whole", F.coalesce("end", F.lit(0.0)).alias("end"))
    plan.write.parquet(f"{root}/plan")
    plan = spark.read.parquet(f"{root}/plan")
    # The documents' own columns stay in one struct until the end, where no name can clash with the plan's.
    held = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_doc"), F.col(source_column).cast("string").alias("_own_source"),
                       F.col(id_column).alias("_id"), count.alias("_tokens"))
    key = F.col("_id")
    joined = held.join(plan, F.col("_own_source").eqNullSafe(F.col("_source")))
    copies = F.col("whole") + F.when(place(seed, F.col("whole"), key) < F.col("end"), 1).otherwise(0)
    out = joined.withColumn("_copies", copies).filter("_copies > 0").withColumn(
        "mix_turn", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1)))
    return out.select("_doc.*", "mix_turn",
                      F.least(F.lit(1.0), (F.col("mix_turn") + place(seed, F.col("mix_turn"), key)) / F.col("reads")).alias("mix_position"),
                      F.col("weight").alias("mix_weight"), F.col("_tokens").alias("mix_tokens"))


def last_pass_ends(sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Where each source's last, partial pass stops: end_source, end (a place between 0 and 1)."""
    partial = quotas.filter("rest > 0").select(F.col("source").alias("end_source"), "whole", "rest")
    rows = sizes.join(partial, F.col("source").eqNullSafe(F.col("end_source"))).select(
        "end_source", "rest", "tokens", place(seed, F.col("whole"), F.col("id")).alias("at"))
    rows = rows.withColumn("block", F.floor(F.col("at") * BLOCKS))
    blocks = rows.groupBy("end_source", "rest", "block").agg(F.sum("tokens").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("end_source").orderBy("block"))
    edge = blocks.withColumn("upto", upto).filter((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("n") < F.col("rest")))
    edge = edge.select(F.col("end_source").alias("s"), F.col("block").alias("b"), (F.col("upto") - F.col("n")).alias("before"))
    inside = rows.join(edge, F.col("end_source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    reached = F.col("before") + F.sum("tokens").over(Window.partitionBy("end_source", "block").orderBy("at"))
    # The document that crosses the budget is the first one left out.
    return inside.withColumn("reached", reached).groupBy("end_source").agg(F.coalesce(
        F.min(F.when(F.col("reached") > F.col("rest"), F.col("at"))), (F.max("block") + 1) / F.lit(float(BLOCKS))).alias("end"))
