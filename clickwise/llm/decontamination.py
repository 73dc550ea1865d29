"""Find passages of benchmark items in documents.

Around every word shingle that a document shares with the benchmark, windows
as long as the item in question slide over the text and get SimHash
fingerprints. Five blocks of each fingerprint are looked up in tables of the
items whose block differs in at most three bits. By the pigeonhole principle
that finds every item within 19 bits, which covers weighted similarities of
0.8 with a margin of three standard deviations. An exact weighted similarity
of the shingle sets then decides. An item's shingle weighs one divided by the
number of different item texts that contain it, so phrases shared by many
items count less. A passage's other shingles weigh what the item's own do on
average, so an edit counts the same however often the item is listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.llm.words import Words, pieces, shingles, words
from clickwise.session import ship_package

RADIUS = 19
BLOCK_BITS = (13, 13, 13, 13, 12)
ITEMS_AT_ONCE = 10_000
BIT = np.arange(64, dtype=np.uint64)


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """64-bit SimHash values from summed bit votes, one row each."""
    return ((sums > 0).astype(np.uint64) << BIT).sum(axis=1, dtype=np.uint64)


def votes(hashes: np.ndarray) -> np.ndarray:
    """Running sums of the shingles' votes for the 64 bits."""
    signs = ((hashes[:, None] >> BIT) & np.uint64(1)).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])


def item_shingles(width: int):
    """Map item texts to their different shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            hashes, _, row = shingles(words(batch.column("text")), width, whole=True)
            own = [np.unique(hashes[a:b]) for a, b in pairwise(np.searchsorted(row, np.arange(len(batch) + 1)))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(own).view(np.int64))], ["shingle"])
    return run


class ItemIndex:
    """Shingles and fingerprints of some benchmark items."""

    def __init__(self, ids: list[int], texts: list[str | None], width: int, common: dict[int, int]):
        """``common``: number of different item texts with a shingle, where several have it."""
        found = words(pa.array(texts, pa.string()))
        hashes, _, row = shingles(found, width, whole=True)
        self.ids, self.width = ids, width
        self.sets = {i: np.unique(hashes[row == i]) for i in np.unique(row)}
        self.known = np.unique(np.concatenate([*self.sets.values(), np.zeros(0, np.uint64)]))
        self.weights = 1.0 / np.array([common.get(h, 1) for h in self.known.view(np.int64).tolist()])
        sizes, self.by_size = np.diff(found.first), defaultdict(list)
        lengths = defaultdict(set)
        for i, own in self.sets.items():
            self.by_size[int(sizes[i])].append(int(i))
            for s in np.searchsorted(self.known, own):
                lengths[int(s)].add(int(sizes[i]))
        self.lengths = [sorted(lengths[s]) for s in range(len(self.known))]
        self.prints = {n: np.concatenate([fingerprints(votes(hashes[row == i])[-1:]) for i in items])
                       for n, items in self.by_size.items()}
        # For each size and block: the items near a block's value, filled in when the value is first asked for.
        self.tables = {n: [{} for _ in BLOCK_BITS] for n in self.prints}

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each shingle among the benchmark's, or -1."""
        if not len(self.known):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, -1)

    def near(self, size: int, value: int) -> np.ndarray:
        """Items of one size within RADIUS bits of a fingerprint."""
        prints, found, shift = self.prints[size], np.zeros(len(self.prints[size]), bool), 0
        for table, bits in zip(self.tables[size], BLOCK_BITS, strict=True):
            block = (value >> shift) & ((1 << bits) - 1)
            if block not in table:
                own = (prints >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
                table[block] = np.bitwise_count(own ^ np.uint64(block)) <= RADIUS // len(BLOCK_BITS)
            found |= table[block]
            shift += bits
        return np.flatnonzero(found & (np.bitwise_count(prints ^ np.uint64(value)) <= RADIUS))

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weight of the shared shingles divided by the weight of all."""
        own, window = self.sets[item], np.unique(window)
        weights = self.weights[np.searchsorted(self.known, own)]
        both = np.isin(own, window, assume_unique=True)
        foreign = (len(window) - both.sum()) * weights.mean()
        return float(weights[both].sum() / (weights.sum() + foreign))

    def passages(self, hashes: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, float]]:
        """(item, first shingle, number of shingles, similarity) of each passage in one document."""
        at = self.places(hashes)
        hits = np.flatnonzero(at >= 0)
        by_length = defaultdict(list)
        for hit in hits:
            for n in self.lengths[at[hit]]:
                by_length[n].append(hit)
        if not by_length:
            return
        total = votes(hashes)
        for length, own_hits in by_length.items():
            m = min(max(length - self.width + 1, 1), len(hashes))
            starts = np.unique(np.clip(np.array(own_hits)[:, None] - np.arange(m), 0, len(hashes) - m))
            prints = fingerprints(total[starts + m] - total[starts])
            candidates = defaultdict(list)
            for start, value in zip(starts.tolist(), prints.tolist(), strict=True):
                for i in self.near(length, value):
                    candidates[int(i)].append(((value ^ int(self.prints[length][i])).bit_count(), start))
            for i, tries in candidates.items():
                item, taken = self.by_size[length][i], []
                for _, start in sorted(tries):
                    if all(abs(start - t) >= m for t in taken) and (
                            s := self.similarity(item, hashes[start:start + m])) >= threshold:
                        taken.append(start)
                        yield item, start, m, s


def scan(index: ItemIndex, threshold: float):
    """Map documents (doc_id, text) to the passages found in them."""
    def spans(found: Words, first: int, start: int, m: int, last: int) -> tuple[int, int]:
        a, b = first + start, min(first + start + m + index.width - 2, last)
        return int(found.start[a]), int(found.end[b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = words(batch.column("text"))
            hashes, at, row = shingles(found, index.width, whole=True)
            out = []
            for r in np.unique(row[index.places(hashes) >= 0]):
                a, b = np.searchsorted(row, [r, r + 1])
                base = found.start[found.first[r]]
                for item, start, m, s in index.passages(hashes[a:b], threshold):
                    begin, end = spans(found, found.first[r], start, m, found.first[r + 1] - 1)
                    out.append((batch.column("doc_id")[int(r)].as_py(), index.ids[item], start, begin - int(base), end - int(base), s))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in out], t) for i, t in enumerate([pa.int64()] * 5 + [pa.float64()])],
                ["doc_id", "item_id", "first_word", "begin", "end", "similarity"])
    return run


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", width: int = 5,
                       threshold: float = 0.8) -> DataFrame:
    """One row per passage: doc_id, item_id, first_word, begin, end, similarity.

    begin and end are byte offsets from the document's first word. Documents
    without a passage have no row. Null and empty texts match nothing. A text
    or item of fewer than ``width`` words is compared as a whole. Repeated
    documents and items give repeated rows. The benchmark is sent to the tasks
    in parts of at most 10,000 items, each compared with all documents. Other
    columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).alias("text"))
    # Counted over the whole benchmark, so that its size and repeated items change no verdict.
    counts = items.select("text").distinct().mapInArrow(item_shingles(width), "shingle long").groupBy("shingle").count()
    common = dict(counts.filter("count > 1").toArrow().to_pandas().itertuples(index=False, name=None))
    parts, found = -(-items.count() // (ITEMS_AT_ONCE // 2)) or 1, None
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        index = ItemIndex([r["id"] for r in own], [r["text"] for r in own], width, common)
        rows = docs.mapInArrow(scan(index, threshold),
                               "doc_id long, item_id long, first_word long, begin long, end long, similarity double")
        found = rows if found is None else found.unionByName(rows)
    return found
