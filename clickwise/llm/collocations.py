"""Phrases whose words occur together far more often than apart.

Phrases of all lengths are counted in the same passes over the texts. The
corpus is cut into shards that are read in turn, again and again. Words are
counted from the first shard on; a longer phrase joins in as soon as both
phrases that it extends by one word have been seen often enough, and leaves
after every shard was read once since then. So its count is exact, and rare
combinations are never counted.

Which phrases are frequent so far is kept in a table of fixed size: one byte for
each hash of a phrase, the step since which it is frequent. Phrases that share a
hash with a frequent one are counted in vain; no phrase is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.words import byte_buffer, mix, pieces, words
from clickwise.session import fresh_path, ship_package

_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_BLANKS = _ENDS.copy()
_BLANKS[list(b" \t")] = True
_FACTOR = 0xD6E8FEB86659FD93
NEVER = 255
BATCH_BYTES = 1 << 21
COUNTS = "key binary, start int, n long, lang string, word string"


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    """Place of each phrase (one row of word ids) in a table of ``size`` entries, a power of two."""
    total = np.zeros(len(keys), np.uint64)
    for j in range(keys.shape[1]):
        total += keys[:, j] * np.uint64(pow(_FACTOR, j + 1, 1 << 64))
    return (mix(total, keys.shape[1]) & np.uint64(size - 1)).astype(np.int64)


def _short_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Languages and texts in portions of some 2 MB; a longer text is cut where a piece ends."""
    for batch in pieces(batches, limit=BATCH_BYTES):
        lang, text = batch.column("lang"), batch.column("text")
        if len(batch) == 1 and len(data := byte_buffer(text)[0]) > BATCH_BYTES:
            ends = np.flatnonzero(_ENDS[data])
            cuts = ends[np.searchsorted(ends, np.arange(BATCH_BYTES, ends[-1], BATCH_BYTES))] if len(ends) else []
            for part in np.split(data, np.unique(cuts)):
                yield lang, pa.array([part.tobytes()], pa.large_binary())
        else:
            yield lang, text


def _groups(keys: np.ndarray, order_by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different row of ``keys`` stands and how often it occurs; rows that meet in sorted order are merged."""
    order = np.argsort(order_by)
    ranked = keys[order]
    first = np.flatnonzero(np.concatenate([[True], (ranked[1:] != ranked[:-1]).any(axis=1)])) if len(order) else order
    return order[first], np.diff(np.append(first, len(order)))


def _binary(keys: np.ndarray) -> pa.Array:
    width = 8 * keys.shape[1]
    ends = np.arange(len(keys) + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(keys))])


def _counter(sent, step: int, shards: int, longest: int):
    """A function that counts the phrases due in this step; see :data:`COUNTS` for its rows."""
    def rows(keys, start, n, lang=None, word=None):
        none = pa.nulls(len(keys), pa.string())
        return pa.RecordBatch.from_arrays([_binary(keys), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int64)), lang or none, word or none],
                                          ["key", "start", "n", "lang", "word"])

    def count(batches):
        since = sent.value
        for lang, text in _short_rows(batches):
            found, (data, _) = words(text, _BLANKS), byte_buffer(text)
            lang = lang.dictionary_encode()
            salts = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in lang.dictionary.to_pylist()], np.uint64)
            code = lang.indices.to_numpy(zero_copy_only=False)[found.row]
            ids = mix(found.hashes ^ salts[code])
            piece = np.cumsum(_ENDS[data])[found.start] + found.row
            if step < shards:
                at, n = _groups(ids[:, None], ids)
                low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8).tobytes()
                names = [low[s:e].decode() for s, e in zip(found.start[at].tolist(), found.end[at].tolist())]
                yield rows(ids[at, None], np.zeros(len(at)), n, lang.dictionary.take(pa.array(code[at])), pa.array(names, pa.string()))
                # The empty word stands for all words of a language.
                yield rows(mix(salts)[:, None], np.zeros(len(salts)), np.bincount(code, minlength=len(salts)), lang.dictionary, pa.array([""] * len(salts)))
            reached = since[_slots(ids[:, None], len(since))]
            for length in range(2, longest + 1):
                many = max(len(ids) - length + 1, 0)
                if not many:
                    break
                start = np.maximum(reached[:many], reached[1:many + 1])
                due = np.flatnonzero((piece[:many] == piece[length - 1:]) & (start <= step) & (start + np.int64(shards) > step))
                keys = np.stack([ids[due + j] for j in range(length)], axis=1)
                at, n = _groups(keys, _slots(keys, 1 << 62))
                yield rows(keys[at], start[due[at]], n)
                if length < longest:
                    # A phrase's entry may be older than those of its parts, if it shares it with another phrase.
                    known, reached = np.flatnonzero(start != NEVER), start
                    entries = _slots(np.stack([ids[known + j] for j in range(length)], axis=1), len(since))
                    reached[known] = np.maximum(start[known], since[entries])
    return count


def _newly_frequent(frequent: DataFrame, size: int) -> np.ndarray:
    """The table entries of phrases. 64 of them travel as one number, so at most ``size`` / 64 rows reach the driver."""
    def place(batches):
        for batch in batches:
            keys = batch.column("key")
            widths = np.diff(np.frombuffer(keys.buffers()[1], np.int32)[keys.offset:keys.offset + len(keys) + 1])
            for width in np.unique(widths):
                same = keys.filter(pa.array(widths == width)).to_pylist()
                yield pa.RecordBatch.from_pydict({"slot": _slots(np.frombuffer(b"".join(same), np.uint64).reshape(-1, width // 8), size)})

    packed = frequent.select("key").mapInArrow(place, "slot long").groupBy(F.expr("slot >> 6").alias("block")).agg(
        F.bit_or(F.expr("1L << cast(slot & 63 as int)")).alias("bits")).toArrow()
    blocks, bits = (packed.column(c).to_numpy() for c in ("block", "bits"))
    row, bit = np.nonzero((bits[:, None] >> np.arange(64)) & 1)
    return blocks[row] * 64 + bit


def phrase_counts(docs: DataFrame, least: int = 30, longest: int = 4, shards: int = 2, size: int = 1 << 25) -> DataFrame:
    """Columns key, n, lang, word: every phrase of up to ``longest`` words that occurs ``least`` times in its language.

    ``docs``: lang, text. A key is the 64-bit ids of the phrase's words, end to
    end. Only single words have lang and word; the word '' counts all words of
    its language. ``size``: bytes of the table of frequent phrases, which every
    task holds; with many more frequent phrases than that, rare ones are counted
    too, which costs time only.
    """
    spark, root = docs.sparkSession, fresh_path(docs.sparkSession, "phrases")
    ship_package(spark)
    docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard")).write.partitionBy(
        "shard").parquet(f"{root}/texts")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{root}/texts")
    since, latest, step, counts = np.full(size, NEVER, np.uint8), 0, 0, None
    while step < latest + shards:
        sent = spark.sparkContext.broadcast(since)
        counted = texts.filter(F.col("shard") == step % shards).select("lang", "text").mapInArrow(_counter(sent, step, shards, longest), COUNTS)
        if counts is not None:
            counted = counted.unionByName(counts.filter("not whole").drop("whole"))
        whole, path = F.col("start") + shards <= step + 1, f"{root}/counts/step={step}"
        # A key fixes start, lang and word; as grouping columns they leave sums only, which Spark adds up in a hash table.
        counted.groupBy("key", "start", "lang", "word").agg(F.sum("n").alias("n")).select(
            "key", "start", "n", "lang", "word", whole.alias("whole")).filter(~F.col("whole") | (F.col("n") >= least)).write.partitionBy("whole").parquet(path)
        counts = spark.read.schema(f"{COUNTS}, whole boolean").parquet(path)
        slots = _newly_frequent(counts.filter((F.col("n") >= least) & (F.length("key") < 8 * longest)), size)
        sent.destroy()
        slots, since, step = slots[since[slots] == NEVER], since.copy(), step + 1
        if len(slots):
            since[slots], latest = step, step
    return spark.read.schema(f"{COUNTS}, step int, whole boolean").parquet(f"{root}/counts").filter("whole").select("key", "n", "lang", "word")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, most: int = 2000, inside: int = 80, **options) -> DataFrame:
    """The ``most`` closest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase has 2 to ``longest`` words, occurs a >= ``least`` times and is cut
    in two parts, which occur l and r times, where 2,000,000 * a / (l + r) is
    smallest; that is its score, n all words of the language. A phrase is left
    out if a longer one that contains it occurs ``inside`` percent as often or
    more. Texts are read with A-Z as a-z; phrases don't cross ``.,;:!?`` or line
    ends. A null text is empty, a null lang 'und'; repeated rows count each time.
    Ties in score go to the more frequent phrase, then to the first in byte order.
    """
    known = phrase_counts(docs, least, longest, **options)
    phrases = known.filter(F.length("key") > 8).select("key", F.col("n").alias("a"), F.expr("cast(length(key) / 8 as int)").alias("size"))
    parts = known.select(F.col("key").alias("part"), "n")
    cuts = phrases.select("key", "a", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "key", "a", "k", F.expr("substring(key, 1, 8 * k)").alias("left"), F.expr("substring(key, 8 * k + 1)").alias("right"))
    cuts = cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right").withColumn(
        "score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
    scored = cuts.groupBy("key", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")).select("key", "a", "cut.*")
    within = phrases.filter("size > 2").select("a", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(0, size - m), i -> substring(key, 8 * i + 1, 8 * m))))")).alias("key"))
    longer = within.groupBy("key").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, "key", "left").filter(
        f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {inside}").drop("longer")
    names = known.filter("word is not null").select(F.col("key").alias("id"), "lang", "word", "n")
    kept = kept.withColumn("id", F.substring("key", 1, 8)).join(names.select("id", "lang"), "id").drop("id")
    order = [F.desc("score"), F.desc("a")]
    # Phrases that tie with the last one stay until their words are known.
    first = kept.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("place") <= most)
    spelt = first.select("key", F.posexplode(F.expr("transform(sequence(0, cast(length(key) / 8 as int) - 1), i -> substring(key, 8 * i + 1, 8))")).alias(
        "i", "id")).join(names.select("id", "word"), "id").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("i", "word"))).alias("words"))
    full = first.join(spelt, "key").withColumn("phrase", F.array_join("words.word", " ")).join(
        names.filter("word = ''").select("lang", "n"), "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long")
    return full.withColumn("rank", rank).filter(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
