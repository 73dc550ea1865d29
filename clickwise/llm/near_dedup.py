"""Near-duplicate documents through an inverted join on MinHash coordinates.

Each distinct set of word shingles gets a signature of 64 minima and is
posted under every (coordinate, minimum) pair. Two sets are candidates when
at least 36 coordinates collide; at a similarity of 0.8 about 51 do, and
fewer than 36 about once in 100,000 pairs. Such a pair must share one of
either set's 29 rarest postings, so only those are merged. Postings that
occur once take up places among the rarest and match nothing, which skips
most documents, and postings that very many documents share come last and
are hardly ever merged.

A posting list of up to 8 sets gives its pairs. In a longer list, blocks of
signatures are compared and only the best-matching spanning links leave the
task, so a group of n copies gives about n links instead of n * n / 2. What
these links leave apart is then compared with the whole list, set by set.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.components import connected_components
from clickwise.llm.words import mix, pieces, shingles, words
from clickwise.session import fresh_path, ship_package

COORDINATES = 64
MATCHES = 36
SHORT_LIST = 8
BLOCK = 1024
SET_BLOCK = 512


def distinct_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin."""
    hashes, _, row = shingles(words(column), width, whole=True)
    at = np.searchsorted(row, np.arange(len(column) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.cumsum([0, *map(len, sets)])


def set_ids(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A 64-bit id of each set; equal for equal sets."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values, 5), dtype=np.uint64)])
    return mix(total[at[1:]] - total[at[:-1]], 6).view(np.int64)


def signatures(width: int):
    """Map documents (id, text) to doc_id, n_shingles, set_id and postings (null without shingles)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values, at = distinct_shingles(batch.column("text"), width)
            full = np.flatnonzero(np.diff(at))
            out = np.zeros((len(full), COORDINATES), np.uint64)
            for k in range(COORDINATES if len(full) else 0):
                a, b = (int(x) for x in mix(np.array([2 * k, 2 * k + 1], np.uint64), 9))
                out[:, k] = mix(np.minimum.reduceat((values ^ np.uint64(a)) * np.uint64(b | 1), at[full]), k)
            ends = np.cumsum([0, *np.where(np.diff(at) > 0, COORDINATES, 0)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(at)), pa.array(set_ids(values, at)), lists],
                ["doc_id", "n_shingles", "set_id", "postings"])
    return run


def full_sets(width: int):
    """Map documents to set_id and the set itself, as the bytes of sorted 64-bit hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            values, at = distinct_shingles(batch.column("text"), width)
            sets = [values[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(set_ids(values, at)), pa.array(sets, pa.binary())], ["set_id", "members"])
    return run


def confirmed(percent: int):
    """Keep pairs whose sets share at least ``percent`` per cent of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("left_set"), batch.column("right_set"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                good.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
    return run


def matches(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many coordinates agree, for each row of x with each row of y."""
    found = np.zeros((len(x), len(y)), np.uint8)
    for k in range(x.shape[1]):
        found += x[:, k, None] == y[None, :, k]
    return found


def spanning_links(block: pd.DataFrame) -> pd.DataFrame:
    """The strongest links that span the block's sets, where enough coordinates collide."""
    block = block.drop_duplicates("set_id")
    ids, n = block["set_id"].to_numpy(), len(block)
    same = matches(*[np.stack(block["postings"].to_numpy())] * 2)
    best, parent, left = np.zeros(n, np.int16), np.zeros(n, np.int64), np.ones(n, bool)
    links, at = [], 0
    for _ in range(n - 1):
        left[at] = False
        better = left & (same[at] > best)
        best[better], parent[better] = same[at][better], at
        at = int(np.argmax(np.where(left, best, -1)))
        if best[at] >= MATCHES:
            links.append((ids[parent[at]], ids[at]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def links_across(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Confirmed links between sets that are still apart and the others of their list, one per component at most."""
    apart, rest = block[block["apart"]], block[~block["apart"]]
    sets = [np.frombuffer(x, np.uint64) for x in rest["members"]]
    values = np.concatenate([*sets, np.zeros(0, np.uint64)])
    sizes = np.array([len(x) for x in sets], np.int64)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
    ids, components, links = rest["set_id"].to_numpy(), rest["component"].to_numpy(), []
    for set_id, component, own in zip(apart["set_id"], apart["component"], apart["members"], strict=True):
        own = np.frombuffer(own, np.uint64)
        low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        hits = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
        shared = np.bincount(owner[hits], minlength=len(sets))
        good = np.flatnonzero((100 * shared >= percent * (len(own) + sizes - shared)) & (components != component))
        links += [(set_id, ids[good[i]]) for i in np.unique(components[good], return_index=True)[1]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of distinct ``width``-word shingles
    share at least ``percent`` per cent of their union. A shorter text is one
    shingle. component_id is the smallest id that links reach; that document
    is kept. A null or empty text has no shingles and links with nothing.
    Repeated rows link with each other. An empty table gives no rows. Other
    columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    root = fresh_path(spark, "near-dedup")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = saved(docs.mapInArrow(signatures(width), "doc_id long, n_shingles long, set_id long, postings array<long>"), "signatures")
    sets = saved(signed.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("postings").alias("postings")), "sets")

    postings = sets.select("set_id", F.explode("postings").alias("posting"))
    shared = saved(postings.groupBy("posting").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "shared")
    own = Window.partitionBy("set_id")
    rarest = (postings.join(shared, "posting")
              .withColumn("place", F.row_number().over(own.orderBy("n", "posting")) + COORDINATES - F.count(F.lit(1)).over(own))
              .filter(F.col("place") <= COORDINATES - MATCHES + 1).select("posting", "set_id"))
    rarest = saved(rarest, "rarest")
    lists = rarest.groupBy("posting").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("x"),
                                          F.min("set_id").alias("pivot")).filter("n > 1")
    lists = saved(lists.groupBy("n", "x", "pivot").agg(F.min("posting").alias("posting")), "lists")

    short = rarest.join(lists.filter(F.col("n") <= SHORT_LIST), "posting").groupBy("posting").agg(
        F.array_sort(F.collect_list("set_id")).alias("all"))  # at most SHORT_LIST sets
    short = short.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b")).filter("a < b")
    long_lists = rarest.join(lists.filter(F.col("n") > SHORT_LIST), "posting")
    signature = sets.select("set_id", "postings")
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = long_lists.withColumn("turn", F.explode(F.array(F.lit(1), F.lit(2)))).filter((F.col("turn") == 1) | (blocks > 1)).withColumn(
        "block", F.when(F.col("set_id") == F.col("pivot"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(
            F.array(F.pmod(F.xxhash64("set_id", "turn"), blocks))))
    dealt = dealt.withColumn("block", F.explode("block")).join(signature, "set_id")
    spanning = dealt.groupBy("posting", "turn", "block").applyInPandas(
        lambda block: spanning_links(block), "a long, b long")
    pairs = saved(short.union(spanning.select(F.least("a", "b"), F.greatest("a", "b"))).distinct(), "pairs")

    wanted = rarest.join(lists.select("posting"), "posting").select("set_id").distinct().join(sets, "set_id").select("doc_id").distinct()
    whole = saved(docs.join(wanted, "doc_id").mapInArrow(full_sets(width), "set_id long, members binary").dropDuplicates(["set_id"]), "members")

    both = pairs.join(whole.toDF("a", "left_set"), "a").join(whole.toDF("b", "right_set"), "b")
    links = saved(both.select("a", "b", "left_set", "right_set").mapInArrow(confirmed(percent), "a long, b long"), "links")
    groups = connected_components(links)
    if not long_lists.isEmpty():
        named = long_lists.join(groups, F.col("set_id") == F.col("node"), "left").select(
            "posting", "n", "set_id", F.coalesce("component", "set_id").alias("component"))
        main = named.groupBy("posting", "component").agg(F.count(F.lit(1)).alias("size")).groupBy("posting").agg(
            F.max(F.struct("size", "component")).getField("component").alias("main"))
        named = named.join(main, "posting").withColumn("apart", F.col("component") != F.col("main"))
        strays = named.filter("apart").groupBy("posting").agg(F.count(F.lit(1)).alias("strays"))
        named = saved(named.join(strays, "posting").join(whole, "set_id"), "apart")
        rows, columns = F.ceil(F.col("strays") / SET_BLOCK), F.ceil(F.col("n") / SET_BLOCK)
        every = lambda count: F.sequence(F.lit(0).cast("long"), count - 1)
        asking = named.filter("apart").withColumn("row", F.pmod(F.xxhash64("set_id"), rows)).withColumn("column", F.explode(every(columns)))
        asked = named.withColumn("apart", F.lit(False)).withColumn("column", F.pmod(F.xxhash64("set_id"), columns)).withColumn(
            "row", F.explode(every(rows)))
        more = asking.unionByName(asked).groupBy("posting", "row", "column").applyInPandas(
            lambda block: links_across(block, percent), "a long, b long")
        found = saved(more, "more-links")
        if not found.isEmpty():
            groups = connected_components(links.union(found))

    named = sets.join(groups, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    first = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(first, "component").select("set_id", "component_id")
    return signed.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
