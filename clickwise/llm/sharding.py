"""Contiguous shards of near-equal size that keep equal texts together.

Groups of equal texts are atomic and ordered by a 64-bit hash of the text.
The smallest capacity with which the ordered groups fit into the wanted
number of shards is found by binary search, each try packing greedily. The
search runs on summaries of at most ``PIECES`` rows: stretches of groups
that could still hold a cut are summarised again more finely until the
capacity is exact. The cuts then become hash values, so each row knows its
shard without a join, however many rows share its text.

Only DataFrame operations touch the rows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import fresh_path

PIECES = 1 << 16
CELL_BITS = 16


def group_ends(rows: DataFrame) -> DataFrame:
    """Running size at the end of each group, in key order: key, size, end."""
    groups = rows.groupBy("key").agg(F.sum("size").alias("size")).withColumn(
        "cell", F.shiftright("key", 64 - CELL_BITS))
    cells = groups.groupBy("cell").agg(F.sum("size").alias("cell_size"))
    # At most 2**CELL_BITS rows, whatever the input: one window and a broadcast can hold them.
    before = cells.select("cell", (F.sum("cell_size").over(Window.orderBy("cell")) - F.col("cell_size")).alias("before"))
    running = F.sum("size").over(Window.partitionBy("cell").orderBy("key"))
    return groups.join(F.broadcast(before), "cell").select("key", "size", (running + F.col("before")).alias("end"))


class Boundaries:
    """Known group boundaries; ``counts`` tells how many groups lie between two neighbours."""

    def __init__(self, ends: list[int], counts: list[int]):
        self.ends, self.counts, self.total = ends, counts, ends[-1]

    def pack(self, capacity: int, shards: int, hopeful: bool = False) -> tuple[bool, list[int]]:
        """Fill shards greedily: whether all fits, and where each shard ends.

        ``hopeful``: within a stretch of several groups a cut may lie anywhere,
        which gives a limit that no packing of the single groups can pass.
        """
        at, cuts = 0, []
        for _ in range(shards):
            i = bisect_right(self.ends, at + capacity)
            reached = self.ends[i - 1] if i else 0
            if hopeful and i < len(self.ends) and self.counts[i] > 1:
                reached = at + capacity
            at = max(at, reached)
            cuts.append(at)
        return at >= self.total, cuts

    def smallest(self, shards: int, least: int, hopeful: bool) -> int:
        low, high = least, self.total
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.pack(middle, shards, hopeful)[0] else (middle + 1, high)
        return low

    def balanced(self, capacity: int, shards: int) -> list[int]:
        """Cuts within the capacity that lie as close to equal shares of the rest as groups allow."""
        latest, to = [], self.total
        for _ in range(shards - 1):
            i = bisect_left(self.ends, to - capacity)
            to = self.ends[i] if to > capacity else 0
            latest.append(to)
        at, cuts = 0, []
        for left, need in zip(range(shards, 1, -1), reversed(latest), strict=True):
            wish = at + (self.total - at) / left
            low = max(bisect_right(self.ends, at), bisect_left(self.ends, need))
            high = bisect_right(self.ends, at + capacity) - 1
            i = min(max(bisect_left(self.ends, wish), low), high)
            if i > low and wish - self.ends[i - 1] < self.ends[i] - wish:
                i -= 1
            at = self.ends[i] if low <= high else at
            cuts.append(at)
        return cuts


def summarise(ends: DataFrame, ranges: list[tuple[int, int]], width: int) -> list[tuple[int, int]]:
    """(end, number of groups) of pieces about ``width`` wide within the given ranges."""
    starts = F.array(*[F.lit(a).cast("long") for a, _ in ranges])
    stops = F.array(*[F.lit(b).cast("long") for _, b in ranges])
    number = F.size(F.filter(starts, lambda a: a < F.col("end")))
    rows = (ends.withColumn("range", number).filter((number > 0) & (F.col("end") <= F.get(stops, number - 1)))
            .groupBy("range", F.floor((F.col("end") - 1) / width).alias("piece"))
            .agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("n")).select("end", "n").collect())
    return sorted((r["end"], r["n"]) for r in rows)


def minimax_cuts(ends: DataFrame, shards: int) -> tuple[int, list[int]]:
    """The smallest feasible capacity and the running sizes at which to cut."""
    total, least = ends.agg(F.max("end"), F.max("size")).first()
    if not total:
        return 0, []
    width = -(-total // PIECES)
    known = Boundaries(*map(list, zip(*summarise(ends, [(0, total)], width), strict=True)))
    while True:
        low = known.smallest(shards, least, hopeful=True)
        high = known.smallest(shards, least, hopeful=False)
        if low == high:
            return high, known.balanced(high, shards)
        first, last = known.pack(low, shards)[1], known.pack(high, shards, hopeful=True)[1]
        open_ = sorted({i for a, b in zip(first, last, strict=True)
                        for i in range(bisect_left(known.ends, a), min(bisect_left(known.ends, b), len(known.ends) - 1) + 1)
                        if known.counts[i] > 1})
        ranges: list[tuple[int, int]] = []
        for i in open_:
            a, b = known.ends[i - 1] if i else 0, known.ends[i]
            if ranges and ranges[-1][1] == a:
                ranges[-1] = (ranges[-1][0], b)
            else:
                ranges.append((a, b))
        # Always narrower than before, so that groups next to a very large one come apart too.
        width = max(1, min(width // 2, sum(b - a for a, b in ranges) // PIECES))
        kept = [x for i, x in enumerate(zip(known.ends, known.counts, strict=True)) if i not in set(open_)]
        known = Boundaries(*map(list, zip(*sorted(kept + summarise(ends, ranges, width)), strict=True)))


def shard_number(rows: DataFrame, shards: int, key: Column | None = None) -> Column:
    """An expression that gives a row's shard from its key (by default the column key).

    ``rows`` holds a key (equal for rows that must stay together) and a
    positive size; it is read once. A group larger than an equal share gets a
    shard of its own and the others share the rest evenly. With fewer groups
    than shards the last shards stay empty.
    """
    spark, path = rows.sparkSession, fresh_path(rows.sparkSession, "shard-ends")
    group_ends(rows).write.parquet(path)
    ends = spark.read.parquet(path)
    _, cuts = minimax_cuts(ends, shards)
    if not cuts:
        return F.lit(0)
    keys = {r["end"]: r["key"] for r in ends.filter(F.col("end").isin(cuts)).collect()}
    return F.size(F.filter(F.array(*[F.lit(keys[c]).cast("long") for c in cuts]), lambda k: k < (F.col("key") if key is None else key)))


def with_slots(placed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Number the rows of each shard 0, 1, 2 ... without gaps, in many tasks a shard."""
    placed = placed.withColumn("part", F.pmod(F.xxhash64(id_column, "key"), F.lit(1 << 10)))
    parts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    # 1024 rows a shard at most.
    before = parts.select("shard", "part", (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy(id_column, "key"))
    return (placed.withColumn("own", own).join(F.broadcast(before), ["shard", "part"])
            .withColumn("slot", F.col("before") + F.col("own") - 1).drop("part", "own", "before"))


def text_sizes(docs: DataFrame, text_column: str) -> tuple[Column, Column]:
    """Size (UTF-8 bytes plus 8) and group key of a document."""
    text = F.coalesce(docs[text_column], F.lit(""))
    return (F.octet_length(text) + 8).cast("long"), F.xxhash64(text)


def shard_documents(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    Size is the text's UTF-8 bytes plus 8. A null text has no bytes, the
    checksum 0 and is grouped with empty texts. Repeated rows each get a slot.
    An empty table gives no rows. Other columns of ``docs`` are not read.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "shard-sizes")
    size, key = text_sizes(docs, text_column)
    docs.select(F.col(id_column).alias("doc_id"), size.alias("size"),
                F.crc32(F.coalesce(text_column, F.lit("")).cast("binary")).alias("text_crc32"), key.alias("key")).write.parquet(path)
    rows = spark.read.parquet(path)
    return with_slots(rows.withColumn("shard", shard_number(rows, shards))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def assign_shards(docs: DataFrame, shards: int = 24, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` and its shard, which replaces a column of that name. Texts are not shuffled."""
    size, key = text_sizes(docs, text_column)
    number = shard_number(docs.select(size.alias("size"), key.alias("key")), shards, key)
    return docs.withColumn("shard", number)
