"""User and item feature vectors, seen-item lists and mean profiles."""

from __future__ import annotations

import logging

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.ordering import with_global_position
from clickwise.functions.vectors import norm, scale, vector_sum
from clickwise.operators.interactions import CONTEXT_COLUMNS

log = logging.getLogger(__name__)

ONE_HOT_COLUMNS = ["TemplateName", "Category", "Subject"]

# Terms: runs of two or more Unicode letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def one_hot(df: DataFrame, key: str, columns: list[str], drop_first: bool = False) -> DataFrame:
    """0/1 vectors over the sorted levels of ``columns``.

    Levels are the distinct non-null values of each column, ordered by
    column (in the given order) then value; with ``drop_first`` the first
    level of each column is left out. Returns ``key, features, vector``;
    ``features`` names each level 'Column_value' and is the same list on
    every row. A null or dropped level contributes zeros.
    """
    order = {c: i for i, c in enumerate(columns)}
    pairs = F.explode(F.array(*[F.struct(F.lit(order[c]).alias("_ci"), F.lit(c).alias("_column"),
                                         F.col(c).cast("string").alias("_value"))
                                for c in columns]))
    long = df.select(key, pairs.alias("_p")).select(key, "_p.*").where(F.col("_value").isNotNull())
    levels = long.select("_ci", "_column", "_value").distinct()
    if drop_first:
        firsts = levels.groupBy("_ci").agg(F.min("_value").alias("_first"))
        levels = levels.join(F.broadcast(firsts), "_ci") \
            .where(F.col("_value") != F.col("_first")).drop("_first")
    numbered = with_global_position(levels, ["_ci", "_value"], "_idx")
    # The level names are the feature schema: one short string per level.
    names = [r.name for r in numbered.select(
        F.concat_ws("_", "_column", "_value").alias("name"), "_idx").orderBy("_idx").collect()]
    features = F.array(*[F.lit(x) for x in names]).cast("array<string>")
    held = (long.join(numbered.select("_column", "_value", "_idx"), ["_column", "_value"])
            .groupBy(key).agg(F.collect_set("_idx").alias("_held")))
    held_ids = F.coalesce(F.col("_held"), F.array().cast("array<bigint>"))
    vector = F.transform(F.sequence(F.lit(0), F.lit(len(names) - 1)), lambda i: F.when(
        F.array_contains(held_ids, i.cast("bigint")), F.lit(1.0)).otherwise(F.lit(0.0))) \
        if names else F.array().cast("array<double>")
    return (df.select(key).distinct().join(held, key, "left")
            .select(key, features.alias("features"), vector.alias("vector")))


def item_one_hot(items: DataFrame) -> DataFrame:
    """Template, category and subject dummies per item, first level of each dropped."""
    return one_hot(items, "cid", ONE_HOT_COLUMNS, drop_first=True)


def first_context(interaction_context: DataFrame) -> DataFrame:
    """Per uid, each context column's first non-null value in eid string order."""
    firsts = [F.min(F.when(F.col(c).isNotNull(), F.struct(F.col("eid"), F.col(c)))).getField(c).alias(c)
              for c in CONTEXT_COLUMNS]
    return interaction_context.groupBy("uid").agg(*firsts)


def user_context_vectors(interaction_context: DataFrame) -> DataFrame:
    """One 0/1 vector per uid over all levels of its first context values."""
    return one_hot(first_context(interaction_context), "uid", CONTEXT_COLUMNS, drop_first=False)


def item_terms(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Term counts per item: lower-cased runs of word characters, stop words removed."""
    terms = texts.select("cid", F.explode(F.regexp_extract_all(
        F.lower(F.col("text")), F.lit(TERM_PATTERN), 0)).alias("term"))
    counts = terms.groupBy("cid", "term").agg(F.count(F.lit(1)).alias("tf"))
    return counts.join(stop_words.select(F.col("word").alias("term")), "term", "left_anti")


def tfidf_vocabulary(counts: DataFrame, max_features: int = 1000) -> DataFrame:
    """The ``max_features`` terms of highest total count (ties by term), numbered alphabetically."""
    totals = counts.groupBy("term").agg(F.sum("tf").alias("_total"), F.count(F.lit(1)).alias("df"))
    kept = totals.orderBy(F.desc("_total"), F.asc("term")).limit(max_features)
    return with_global_position(kept.select("term", "df"), ["term"], "index")


def item_tfidf(texts: DataFrame, stop_words: DataFrame, max_features: int = 1000,
               vocabulary: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """TF-IDF weights ``(cid, term, weight)`` and the vocabulary ``(term, df, index)``.

    weight = count x (ln((1 + N) / (1 + df)) + 1) with N items; each item's
    weights are divided by their Euclidean norm. Only positive counts appear.
    """
    counts = item_terms(texts, stop_words)
    vocab = vocabulary if vocabulary is not None else tfidf_vocabulary(counts, max_features)
    n_items = texts.count()
    raw = (counts.join(F.broadcast(vocab.select("term", "df")), "term")
           .withColumn("_w", F.col("tf") * (F.log((1.0 + n_items) / (1.0 + F.col("df"))) + 1.0)))
    norms = raw.groupBy("cid").agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    weights = raw.join(norms, "cid").select(
        "cid", "term", F.when(F.col("_norm") > 0, F.col("_w") / F.col("_norm"))
        .otherwise(F.lit(0.0)).alias("weight"))
    return weights, vocab


def dense_tfidf(weights: DataFrame, vocabulary: DataFrame, items: DataFrame) -> DataFrame:
    """TF-IDF as ``(cid, vector)`` over the vocabulary in index order; absent terms are 0."""
    size = vocabulary.count()
    entries = (weights.join(F.broadcast(vocabulary.select("term", "index")), "term")
               .groupBy("cid").agg(F.map_from_entries(F.collect_list(F.struct(
                   "index", "weight"))).alias("_m")))
    vector = F.transform(F.sequence(F.lit(0), F.lit(size - 1)) if size > 0 else F.array().cast("array<int>"),
                         lambda i: F.coalesce(F.col("_m")[i.cast("bigint")], F.lit(0.0)))
    return items.select("cid").join(entries, "cid", "left").select(
        "cid", F.when(F.col("_m").isNotNull(), vector)
        .otherwise(F.array_repeat(F.lit(0.0), size)).alias("vector"))


def latest_vectors(embeddings: DataFrame) -> DataFrame:
    """One valid vector per ItemId, with its ``embedded_at`` and ``model``.

    Valid: not null, of the most common length, without null entries.
    Per ItemId the latest embedded_at wins, ties by model descending.
    """
    valid = embeddings.where(F.col("vector").isNotNull()
                             & ~F.exists("vector", lambda v: v.isNull()))
    lengths = valid.groupBy(F.size("vector").alias("_len")).agg(F.count(F.lit(1)).alias("_n"))
    common = lengths.orderBy(F.desc("_n"), F.asc("_len")).limit(1)
    valid = valid.join(F.broadcast(common.select("_len")), F.size("vector") == F.col("_len"), "left_semi")
    best = valid.groupBy("ItemId").agg(F.max(F.struct("embedded_at", "model", "vector")).alias("_b"))
    return best.select("ItemId", "_b.*")


def item_vectors(embeddings: DataFrame, items: DataFrame) -> DataFrame:
    """The valid vector (see :func:`latest_vectors`) of each of ``items``: ``cid, model, vector``."""
    return latest_vectors(embeddings).join(items.select("ItemId", "cid"), "ItemId").select(
        "cid", "model", F.col("vector").cast("array<double>").alias("vector"))


def normalize_vectors(vectors: DataFrame, method: str | None = "none") -> DataFrame:
    """Rescale vectors: 'none', 'sum' (signed row sum) or 'l2' (Euclidean norm)."""
    if method is None or method == "none":
        return vectors.select("cid", "vector")
    if method == "sum":
        divisor = vector_sum(F.col("vector"))
    elif method == "l2":
        divisor = norm(F.col("vector"))
    else:
        raise ValueError(f"unknown normalization {method!r}; use 'none', 'sum' or 'l2'")
    return vectors.select("cid", scale(F.col("vector"), divisor).alias("vector"))


def seen_matrix(requests: DataFrame, catalog_cids: DataFrame) -> DataFrame:
    """Distinct catalog items of each request's history, as ``(eid, cid)``."""
    seen = requests.select("eid", F.explode(F.array_distinct("prev_resp")).alias("cid"))
    return seen.join(catalog_cids.select("cid"), "cid", "left_semi").select("eid", "cid")


def seen_sets(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per request, the sorted distinct history items that have a vector.

    ``set_key`` (the ids joined by ',') identifies the set: requests with
    the same set share one profile and one score list.
    """
    seen = seen_matrix(requests, vectors)
    sets = seen.groupBy("eid").agg(F.array_sort(F.collect_list("cid")).alias("seen"))
    return (requests.select("eid").join(sets, "eid", "left")
            .withColumn("seen", F.coalesce("seen", F.array().cast("array<bigint>")))
            .withColumn("set_key", F.array_join("seen", ",")))


def set_profiles(sets: DataFrame, vectors: DataFrame) -> DataFrame:
    """Mean vector of each distinct seen set; the empty set gets zeros.

    The mean is MLlib's Summarizer, a partial aggregate: memory per set is
    one vector, however long the history.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    distinct_sets = sets.select("set_key", "seen").dropDuplicates(["set_key"])
    members = distinct_sets.select("set_key", F.explode("seen").alias("cid")).join(
        vectors.select("cid", array_to_vector("vector").alias("_v")), "cid")
    means = (members.groupBy("set_key").agg(Summarizer.mean(F.col("_v")).alias("_m"))
             .select("set_key", vector_to_array("_m").alias("_m")))
    return (distinct_sets.join(means, "set_key", "left")
            .select("set_key", "seen",
                    F.coalesce(F.col("_m"), F.array_repeat(F.lit(0.0), width)).alias("profile")))


def sparse_set_profiles(sets: DataFrame, vectors: DataFrame) -> DataFrame:
    """Mean vector of each distinct seen set, as its non-zero ``indices`` and ``values``.

    Only non-zero vector entries are joined and summed, per (set, index),
    with partial sums before the shuffle; one-hot and TF-IDF items carry a
    few non-zero entries out of hundreds, so this costs the summed set
    sizes times those few entries instead of times the full width. The
    empty set gets empty lists (the zero vector).
    """
    distinct_sets = sets.select("set_key", "seen").dropDuplicates(["set_key"])
    members = distinct_sets.select("set_key", F.explode("seen").alias("cid"))
    entries = vectors.select("cid", F.posexplode("vector").alias("idx", "val")).where(F.col("val") != 0)
    sums = (members.join(entries, "cid").groupBy("set_key", "idx").agg(F.sum("val").alias("_s")))
    lists = sums.groupBy("set_key").agg(F.array_sort(F.collect_list(F.struct("idx", "_s"))).alias("_e"))
    size = F.size("seen").cast("double")
    return distinct_sets.join(lists, "set_key", "left").select(
        "set_key", "seen",
        F.coalesce(F.transform("_e", lambda e: e["idx"]), F.array().cast("array<int>")).alias("indices"),
        F.coalesce(F.transform("_e", lambda e: e["_s"] / size), F.array().cast("array<double>"))
        .alias("values"))


def vector_density(vectors: DataFrame) -> float:
    """Average share of non-zero entries per vector (0 for an empty table)."""
    row = vectors.agg(F.avg(F.size(F.filter("vector", lambda v: v != 0))),
                      F.max(F.size("vector"))).first()
    if not row[1]:
        return 0.0
    return float(row[0] or 0.0) / float(row[1])


def prefix_profiles(requests: DataFrame, vectors: DataFrame, chunk: int = 64,
                    wanted: DataFrame | None = None) -> DataFrame:
    """Per request, the mean vector of its distinct earlier items that have a vector.

    For requests whose ``prev_resp`` lists are prefixes of one ordered
    sequence per browser (as :func:`clickwise.operators.history.build_requests`
    makes them, or any subset of those rows). Each item enters a browser's
    running sum at its first occurrence, so a profile is a prefix sum. The
    sequence is cut into chunks of ``chunk`` positions: a request adds the
    totals of the earlier chunks and the items of its own chunk up to its
    position. Work is linear in the browser's rows (times ``chunk``), not
    quadratic as with one exploded list per request.
    ``wanted`` (a table of ``eid``) limits the output to those requests;
    all requests still define the browsers' sequences.
    Returns ``eid, profile`` (zeros when nothing earlier has a vector).
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    longest = requests.groupBy("uid").agg(F.max_by("prev_resp", F.size("prev_resp")).alias("_seq"))
    firsts = (longest.select("uid", F.posexplode("_seq").alias("_i", "cid"))
              .groupBy("uid", "cid").agg((F.min("_i") + 1).alias("_f")))
    events = (firsts.join(vectors.select("cid", array_to_vector("vector").alias("_v")), "cid")
              .withColumn("_c", F.floor(F.col("_f") / chunk))).checkpoint()
    # Chunk means with their counts; a weighted mean of means is the mean
    # of all items, so vectors stay in MLlib's native aggregates throughout.
    totals = events.groupBy(F.col("uid").alias("_tu"), "_c").agg(
        Summarizer.mean(F.col("_v")).alias("_t"), F.count(F.lit(1)).cast("double").alias("_tn"))
    rows = (requests.select("eid", "uid", F.size("prev_resp").alias("_q"))
            .withColumn("_cq", F.floor(F.col("_q") / chunk)))
    if wanted is not None:
        rows = rows.join(wanted.select("eid"), "eid", "left_semi")
    starts = rows.select(F.col("uid").alias("_su"), F.col("_cq").alias("_sq")).distinct()
    before = (starts.join(totals, (F.col("_su") == F.col("_tu")) & (F.col("_c") < F.col("_sq")))
              .groupBy(F.col("_su").alias("uid"), F.col("_sq").alias("_cq"))
              .agg(Summarizer.mean(F.col("_t"), F.col("_tn")).alias("_x"), F.sum("_tn").alias("_w")))
    earlier_chunks = rows.join(before, ["uid", "_cq"]).select("eid", "_x", "_w")
    same_chunk = (rows.join(events.select(F.col("uid").alias("_eu"), "_c", "_f", "_v"),
                            (F.col("uid") == F.col("_eu")) & (F.col("_c") == F.col("_cq"))
                            & (F.col("_f") <= F.col("_q")))
                  .select("eid", F.col("_v").alias("_x"), F.lit(1.0).alias("_w")))
    means = (earlier_chunks.unionByName(same_chunk).groupBy("eid")
             .agg(Summarizer.mean(F.col("_x"), F.col("_w")).alias("_m")))
    zeros = F.array_repeat(F.lit(0.0), width)
    return rows.select("eid").join(means, "eid", "left").select(
        "eid", F.when(F.col("_m").isNotNull(), vector_to_array("_m")).otherwise(zeros).alias("profile"))


def mean_profile(requests: DataFrame, vectors: DataFrame, histories: str = "lists") -> DataFrame:
    """Per request, the mean vector of its distinct seen items with a vector.

    ``histories``: 'lists' for any requests; 'prefix' for requests whose
    histories are prefixes of one sequence per browser (built requests), whose
    profiles are running sums (see :func:`prefix_profiles`).
    """
    if histories not in ("lists", "prefix"):
        raise ValueError(f"unknown history mode {histories!r}; use 'lists' or 'prefix'")
    if histories == "prefix":
        return prefix_profiles(requests, vectors)
    sets = seen_sets(requests, vectors)
    profiles = set_profiles(sets, vectors)
    return sets.join(profiles.select("set_key", "profile"), "set_key").select("eid", "profile")
