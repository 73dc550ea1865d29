"""Remove long byte strings that occur more than once in a corpus.

Every start of a 200-byte string belongs to an anchor, the smallest hashed
32-byte string inside it, so equal strings have equal anchors at the same
place. Consecutive starts with one anchor form a stretch. Stretches whose
anchor occurs once cannot repeat, and stretches that occur twice as a whole
repeat fully; only their hashes travel. The others, mostly where a repeated
passage begins or ends, go to shards by anchor. Each shard builds a suffix
array by Larsson-Sadakane refinement and takes common prefixes as Kasai's
algorithm does. An anchor with very many different stretches is spread over
several shards, whose sorted strings are then merged by key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.words import byte_buffer, mix, pieces, powers
from clickwise.session import fresh_path, ship_package

LENGTH = 200
ANCHOR = 32
STRETCHES = 2000
SHARD_BYTES = 1 << 20
_BASE, _INVERSE = 0xA0761D6478BD642F, pow(0xA0761D6478BD642F, -1, 1 << 64)
_VALUES = mix(np.arange(256, dtype=np.uint64), 3)


class RollingHash:
    """64-bit hashes of any substrings of a buffer."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * powers(np.uint64(_BASE), len(data)), out=self.total[1:])
        self.back = powers(np.uint64(_INVERSE), len(data) + 1)

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[begin]) * self.back[begin])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map documents to doc_id, anchor, start, shape (place of the anchor and number of starts) and content hash."""
    for batch in pieces(batches):
        data, offsets = byte_buffer(batch.column("text"))
        if len(data) < LENGTH:
            continue
        rolling = RollingHash(data)
        at = np.arange(len(data) - ANCHOR + 1)
        anchors = rolling.of(at, at + ANCHOR)
        packed = (anchors & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        chosen = (sliding_minimum(packed, LENGTH - ANCHOR + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(chosen)]
        start = np.flatnonzero(np.arange(len(chosen)) + LENGTH <= offsets[row + 1])
        if not len(start):
            continue
        new = np.ones(len(start), bool)
        new[1:] = (chosen[start[1:]] != chosen[start[:-1]]) | (row[start[1:]] != row[start[:-1]])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(start)))
        begin = start[first]
        anchor = chosen[begin]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(row[begin])), pa.array(anchors[anchor].view(np.int64)),
            pa.array(begin - offsets[row[begin]]), pa.array((anchor - begin) * 1000 + count),
            pa.array(rolling.of(begin, begin + count + LENGTH - 1).view(np.int64))],
            ["doc_id", "anchor", "start", "shape", "content"])


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of each position by the ``length`` bytes that follow; equal strings share a rank.

    Sorted by 8 bytes first; then groups that are still equal are refined by
    the rank of what follows, which doubles the sorted length each time.
    """
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for j in range(8):
        key = (key << np.uint64(8)) | padded[j:j + n]
    order, rank, known = np.argsort(key, kind="stable"), np.zeros(n + length, np.int64), 8
    key = key[order]
    group = np.zeros(n, np.int64)
    while True:
        fresh = np.ones(len(order), bool)
        fresh[1:] = key[1:] != key[:-1]
        heads = np.flatnonzero(fresh)
        sizes = np.diff(np.append(heads, len(order)))
        within = np.arange(len(order)) - np.flatnonzero(np.r_[True, group[1:] != group[:-1]])[
            np.cumsum(np.r_[True, group[1:] != group[:-1]]) - 1] if len(order) else group
        rank[order] = np.repeat((group + within)[heads], sizes)
        order = order[np.repeat(sizes > 1, sizes)]
        if known >= length or not len(order):
            return rank[:n]
        step = min(known, length - known)
        group = rank[order]
        key = group * (n + 1) + np.where(order + step < n, rank[np.minimum(order + step, n)], 0)
        by = np.argsort(key, kind="stable")
        order, key, group, known = order[by], key[by], group[by], known + step


def common_prefixes(data: np.ndarray, at: np.ndarray, other: np.ndarray, most: int) -> np.ndarray:
    """Length of the common prefix, up to ``most``, of the suffixes at ``at`` (ascending) and ``other``.

    Where both move on by one byte the prefix is one shorter, so only the last
    of such a run is compared byte by byte.
    """
    last = np.ones(len(at), bool)
    last[:-1] = (at[1:] != at[:-1] + 1) | (other[1:] != other[:-1] + 1)
    padded, ends = np.concatenate([data, np.zeros(most, np.uint8)]), np.flatnonzero(last)
    length, going = np.zeros(len(ends), np.int64), np.arange(len(ends))
    for j in range(most):
        going = going[padded[at[ends[going]] + j] == padded[other[ends[going]] + j]]
        if not len(going):
            break
        length[going] += 1
    run = np.searchsorted(ends, np.arange(len(at)))
    # The next difference at or after each place of the run, else what follows its last place.
    stop = at[ends][run] + length[run]
    differs = np.flatnonzero(data[at] != data[other])
    following = np.searchsorted(differs, np.arange(len(at)))
    near = np.append(differs, len(at))[following]
    inside = near <= ends[run]
    stop = np.where(inside, at[np.minimum(near, len(at) - 1)], stop)
    return np.minimum(stop - at, most)


def repeated_starts(texts: list[bytes], counts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the first ``counts`` places of each text: (text, place, whether its string occurs at another such place)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes, counts = np.array([len(t) for t in texts]), np.array(counts)
    begins = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = begins[text] + place
    order = np.argsort(suffix_ranks(data, LENGTH)[at], kind="stable")
    before = np.full(len(at), -1)
    before[order[1:]] = order[:-1]
    has = np.flatnonzero(before >= 0)
    same = has[common_prefixes(data, at[has], at[before[has]], LENGTH) >= LENGTH]
    found = np.zeros(len(at), bool)
    found[same] = True
    found[before[same]] = True
    return text, place, found


def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map sorted stretches with their bytes to runs of repeated starts, and to keys of strings to merge.

    Rows have (anchor, shape, content), a first place and a number of places.
    Where an anchor has several shards, each different string has a row of its
    own with its hash as ``key``.
    """
    def results(rows: list[tuple]) -> pa.RecordBatch:
        text, place, found = repeated_starts([r[4] for r in rows], [r[1] % 1000 for r in rows])
        split = np.array([r[5] > 1 for r in rows])[text]
        data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
        sizes = np.array([len(r[4]) for r in rows])
        at = (np.cumsum(sizes) - sizes)[text] + place
        head = np.flatnonzero(found & ~(np.r_[False, found[:-1]] & np.r_[False, text[1:] == text[:-1]]))
        tail = np.flatnonzero(found & ~(np.r_[found[1:], False] & np.r_[text[1:] == text[:-1], False]))
        ask = np.flatnonzero(split)
        keys = RollingHash(data).of(at[ask], at[ask] + LENGTH).view(np.int64) if len(ask) else np.zeros(0, np.int64)
        # A string found twice here needs no more proof; one row of it is enough for the other shards.
        alone = ~found[ask]
        alone[np.unique(keys, return_index=True)[1]] = True
        ask, keys = ask[alone], keys[alone]
        rows_of = np.concatenate([text[head], text[ask]])
        columns = [pa.array([r[i] for r in rows], pa.int64()).take(pa.array(rows_of)) for i in range(3)]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(np.concatenate([place[head], place[ask]])),
             pa.array(np.concatenate([tail - head + 1, np.ones(len(ask), np.int64)])),
             pa.array(np.concatenate([np.zeros(len(head), np.int64), keys]), mask=np.arange(len(rows_of)) < len(head))],
            ["anchor", "shape", "content", "first", "count", "key"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "shape", "content", "shard", "bytes", "shards")), strict=True):
            if size > SHARD_BYTES and (row[0], row[3]) != (held[-1][0], held[-1][3]):
                yield results(held)
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    if held:
        yield results(held)


def cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted stretches out of each document's bytes."""
    for batch in pieces(batches):
        data, offsets = byte_buffer(batch.column("text"))
        raw, wanted = data.tobytes(), batch.column("wanted")
        which = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
        flat = wanted.flatten()
        begin = flat.field("start").to_numpy() + offsets[which]
        end = begin + flat.field("shape").to_numpy() % 1000 + LENGTH - 1
        yield pa.RecordBatch.from_arrays(
            [flat.field(c) for c in ("anchor", "shape", "content")]
            + [pa.array([raw[a:b] for a, b in zip(begin, end, strict=True)], pa.binary())], ["anchor", "shape", "content", "bytes"])


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each document's repeated strings: kept bytes and the removed spans."""
    for batch in pieces(batches):
        data, offsets = byte_buffer(batch.column("text"))
        kept, spans = [], []
        for i, runs in enumerate(batch.column("runs").to_pylist()):
            own, at, cut = data[offsets[i]:offsets[i + 1]].tobytes(), 0, []
            for a, n in sorted((r["start"], r["count"]) for r in runs or ()):
                b = a + n + LENGTH - 1
                if cut and a <= cut[-1]["end"]:
                    cut[-1]["end"] = max(cut[-1]["end"], b)
                else:
                    cut.append({"begin": a, "end": b})
            parts = []
            for span in cut:
                parts.append(own[at:span["begin"]])
                at = span["end"]
            kept.append(b"".join([*parts, own[at:]]))
            spans.append(cut)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
            ["doc_id", "n_bytes", "kept", "removed"])


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, kept (binary) and removed (spans begin, end).

    Each byte covered by a 200-byte string that starts anywhere else too, in
    the same document or another, is removed. Strings are judged on the input.
    A null text is empty. ``id_column`` must identify a row: of rows that
    share an id, each loses what any of them would. An empty table gives no
    rows. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    root = fresh_path(spark, "repeated-bytes")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = docs.mapInArrow(stretches, "doc_id long, anchor long, start long, shape long, content long")
    content = F.xxhash64("shape", "content")
    anchors = saved(found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), (F.min(content) != F.max(content)).alias("open"))
                    .filter("n > 1").select("anchor", "open"), "anchors")
    shared = saved(found.join(anchors, "anchor"), "shared")

    kinds = shared.filter("open").groupBy("anchor", "shape", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("at"))
    kinds = saved(kinds, "kinds")
    shards = kinds.groupBy("anchor").agg(F.ceil(F.count(F.lit(1)) / STRETCHES).alias("shards"))
    wanted = kinds.groupBy("at.doc_id").agg(F.collect_list(F.struct("at.start", "anchor", "shape", "content")).alias("wanted"))
    cut = docs.join(wanted, "doc_id").select("text", "wanted").mapInArrow(
        cut_stretches, "anchor long, shape long, content long, bytes binary").dropDuplicates(["anchor", "shape", "content"])
    cut = cut.join(shards, "anchor").withColumn("shard", F.pmod("content", "shards"))
    searched = saved(cut.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(
        search_shards, "anchor long, shape long, content long, first long, count long, key long"), "searched")
    across = searched.filter("key is not null")
    twice = across.groupBy("anchor", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor", "key")
    merged = across.join(twice, ["anchor", "key"]).select("anchor", "shape", "content", "first", "count")
    partly = searched.filter("key is null").drop("key").unionByName(merged)

    whole = kinds.filter("n > 1").select("anchor", "shape", "content")
    same = ["anchor", "shape", "content"]
    runs = shared.filter("not open").select("doc_id", "start", (F.col("shape") % 1000).alias("count")).unionByName(
        shared.filter("open").join(whole, same).select("doc_id", "start", (F.col("shape") % 1000).alias("count"))).unionByName(
        shared.filter("open").join(partly, same).select("doc_id", (F.col("start") + F.col("first")).alias("start"), "count"))
    runs = runs.groupBy("doc_id").agg(F.collect_set(F.struct("start", "count")).alias("runs"))
    return docs.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        remove_spans, "doc_id long, n_bytes long, kept binary, removed array<struct<begin: long, end: long>>")
