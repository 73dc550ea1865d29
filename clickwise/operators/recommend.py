"""Content-based recommendations, item similarity and neighbour pooling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.operators.features import (prefix_profiles, seen_sets, set_profiles, sparse_set_profiles,
                                          vector_density)

# Below this share of non-zero entries, profiles are built from the
# non-zero entries only. One row per entry costs about as much as a hundred
# elements of a dense vector sum, so only very wide, very sparse vectors
# (one-hot over thousands of levels) gain.
SPARSE_DENSITY = 1.0 / 64
from clickwise.operators.scoring import top_k_scores


def content_recommend(requests: DataFrame, vectors: DataFrame, k: int = 200,
                      seen: str = "mask", metric: str = "cosine", profiles: str = "auto",
                      histories: str = "lists") -> DataFrame:
    """Top ``k`` items per request by similarity to its mean seen-item profile.

    Candidates are the items of ``vectors`` (cid, vector). Requests with
    the same distinct seen set share their profile and score list, so all
    empty-history requests are scored once. ``seen``: 'mask' (seen items
    score -10 and stay candidates), 'drop' or 'keep'. ``profiles``: 'sparse'
    builds profiles from non-zero entries only, 'dense' from whole vectors,
    'auto' picks sparse below a density of 1/64. ``histories``: 'lists'
    for any requests; 'prefix' for requests whose histories are prefixes
    of one sequence per browser (built requests), which computes profiles
    as running sums (see :func:`clickwise.operators.features.prefix_profiles`).
    Returns ``eid, cid, score, rank``.
    """
    if profiles not in ("auto", "sparse", "dense"):
        raise ValueError(f"unknown profile mode {profiles!r}; use 'auto', 'sparse' or 'dense'")
    if histories not in ("lists", "prefix"):
        raise ValueError(f"unknown history mode {histories!r}; use 'lists' or 'prefix'")
    if histories == "prefix":
        return _prefix_recommend(requests, vectors, k, seen, metric)
    sets = seen_sets(requests, vectors).checkpoint()
    if profiles == "sparse" or (profiles == "auto" and vector_density(vectors) < SPARSE_DENSITY):
        queries = sparse_set_profiles(sets, vectors).select(
            F.col("set_key").alias("qkey"), "indices", "values", "seen")
    else:
        queries = set_profiles(sets, vectors).select(
            F.col("set_key").alias("qkey"), F.col("profile").alias("vector"), "seen")
    ranked = top_k_scores(queries, vectors.select("cid", "vector"), k, metric=metric, seen=seen)
    return (sets.select("eid", F.col("set_key").alias("qkey"))
            .join(ranked, "qkey")
            .select("eid", "cid", "score", F.col("rank").cast("int").alias("rank")))


def _prefix_recommend(requests: DataFrame, vectors: DataFrame, k: int, seen: str,
                      metric: str) -> DataFrame:
    """Content recommendations with running-sum profiles.

    Requests with the same distinct history share one score list: their
    key is the MD5 of the sorted distinct history (array functions, no
    exploded rows), and one profile per key is scored.
    """
    keyed = requests.select(
        "eid", F.array_sort(F.array_distinct(F.filter("prev_resp", lambda c: c.isNotNull()))).alias("seen"))
    keyed = keyed.withColumn("qkey", F.md5(F.array_join("seen", ","))).checkpoint()
    # One representative request per distinct history; only those get profiles.
    reps = keyed.groupBy("qkey").agg(F.min("eid").alias("eid"))
    profiles = prefix_profiles(requests, vectors, wanted=reps)
    queries = (reps.join(keyed.select("eid", "seen"), "eid").join(profiles, "eid")
               .select("qkey", F.col("profile").alias("vector"), "seen"))
    ranked = top_k_scores(queries, vectors.select("cid", "vector"), k, metric=metric, seen=seen)
    return (keyed.select("eid", "qkey").join(ranked, "qkey")
            .select("eid", "cid", "score", F.col("rank").cast("int").alias("rank")))


def collect_recommendations(recs: DataFrame) -> DataFrame:
    """One row per request: ``recommended_ids`` and ``scores`` in rank order."""
    folded = recs.groupBy("eid").agg(F.sort_array(F.collect_list(F.struct("rank", "cid", "score"))).alias("_r"))
    return folded.select("eid", F.transform("_r", lambda r: r["cid"]).alias("recommended_ids"),
                         F.transform("_r", lambda r: r["score"]).alias("scores"))


def unfold_recommendations(collected: DataFrame) -> DataFrame:
    """Inverse of :func:`collect_recommendations`."""
    return collected.select("eid", F.posexplode(F.arrays_zip("recommended_ids", "scores"))).select(
        "eid", F.col("col.recommended_ids").alias("cid"), F.col("col.scores").alias("score"),
        (F.col("pos") + 1).cast("int").alias("rank"))


def item_similarity(vectors: DataFrame) -> DataFrame:
    """Cosine of every ordered pair of items, the diagonal included."""
    queries = vectors.select(F.col("cid").alias("qkey"), "vector")
    pairs = top_k_scores(queries, vectors.select("cid", "vector"), None, metric="cosine")
    return pairs.select(F.col("qkey").alias("cid_a"), F.col("cid").alias("cid_b"),
                        F.col("score").alias("similarity"))


def item_neighbours(vectors: DataFrame, n: int = 10, wanted: DataFrame | None = None) -> DataFrame:
    """The ``n`` most similar items of each wanted item, the item itself included.

    ``wanted`` is a table of ``cid`` (default: every item); an unknown cid
    is an error. Returns ``cid, neighbour, similarity, rank``.
    """
    queries = vectors.select(F.col("cid").alias("qkey"), "vector")
    if wanted is not None:
        unknown = wanted.select("cid").join(vectors.select("cid"), "cid", "left_anti")
        missing = unknown.limit(5).collect()
        if missing:
            raise KeyError(f"items without a vector: {[r.cid for r in missing]}")
        queries = queries.join(wanted.select(F.col("cid").alias("qkey")).distinct(), "qkey", "left_semi")
    ranked = top_k_scores(queries, vectors.select("cid", "vector"), n, metric="cosine")
    return ranked.select(F.col("qkey").alias("cid"), F.col("cid").alias("neighbour"),
                         F.col("score").alias("similarity"), F.col("rank").cast("int").alias("rank"))


def unknown_seeds(requests: DataFrame, catalog_cids: DataFrame) -> DataFrame:
    """``eid, cid`` of history items outside the catalog, each once."""
    seeds = requests.select("eid", F.explode("prev_resp").alias("cid"))
    return seeds.join(catalog_cids.select("cid"), "cid", "left_anti").select("eid", "cid").distinct()


def neighbour_recommend(requests: DataFrame, neighbours: DataFrame, n: int = 10,
                        catalog_cids: DataFrame | None = None, histories: str = "lists") -> DataFrame:
    """Pool the neighbour lists of each request's history items.

    Lists are stacked in history order (repeats repeated) and the stacked
    rows numbered 1.. as ``source_rank``; rows whose neighbour is in the
    history leave; the first ``n`` rows by similarity (ties by source_rank)
    are kept, and of a repeated neighbour its last such row. Empty histories
    give no rows. A history item without neighbours adds no rows. With
    ``catalog_cids``, an item outside the catalog is an error; without it,
    the request is served from its other items (see :func:`unknown_seeds`).
    ``histories``: 'lists' for any requests; 'prefix' for requests whose
    histories are prefixes of one sequence per browser (built requests), which
    stacks every browser's lists once instead of once per request.
    """
    if histories not in ("lists", "prefix"):
        raise ValueError(f"unknown history mode {histories!r}; use 'lists' or 'prefix'")
    if catalog_cids is not None:
        missing = unknown_seeds(requests, catalog_cids).limit(5).collect()
        if missing:
            raise KeyError(f"history items outside the catalog: {[r.cid for r in missing]}")
    pooled = (_pooled_by_prefix if histories == "prefix" else _pooled_by_list)(requests, neighbours, n)
    first_n = Window.partitionBy("eid").orderBy(F.desc("similarity"), F.asc("source_rank"))
    top = pooled.withColumn("_o", F.row_number().over(first_n)).where(F.col("_o") <= n)
    return (top.groupBy("eid", F.col("neighbour").alias("cid"))
            .agg(F.max_by(F.struct("similarity", "src", "source_rank"), "_o").alias("_last"))
            .select("eid", "cid", F.col("_last.similarity").alias("sim"), "_last.src", "_last.source_rank"))


def _pooled_by_list(requests: DataFrame, neighbours: DataFrame, n: int) -> DataFrame:
    """Every request's stacked rows without seen neighbours: one row per history entry and neighbour."""
    seeds = requests.select("eid", F.posexplode("prev_resp").alias("_h", "src"))
    seen = requests.select("eid", F.explode(F.array_distinct("prev_resp")).alias("neighbour"))
    lists = neighbours.select(F.col("cid").alias("src"), "neighbour", "similarity", "rank")
    numbered = F.row_number().over(Window.partitionBy("eid").orderBy("_h", "rank"))
    return seeds.join(lists, "src").withColumn("source_rank", numbered).join(seen, ["eid", "neighbour"], "left_anti")


def _pooled_by_prefix(requests: DataFrame, neighbours: DataFrame, n: int, chunk: int = 4096) -> DataFrame:
    """At least each request's first ``n`` stacked rows, from one stacking per browser.

    A stacked row of the item at position s serves the browser's requests
    from position s + 1 until its neighbour is seen itself: an interval of
    positions. The interval is cut into aligned blocks of 1, 2, 4, ...
    positions, each block keeps its first ``n`` rows, and a request reads the
    blocks that hold its position, one per size. Rows grow with a browser's
    history times its logarithm, and no task needs a whole history.
    """
    longest = requests.groupBy("uid").agg(F.max_by("prev_resp", F.size("prev_resp")).alias("_seq"))
    sequence = (longest.select("uid", F.size("_seq").alias("_len"), F.posexplode("_seq").alias("_at", "src"))
                .withColumn("_chunk", F.floor(F.col("_at") / chunk)))
    # Stacked rows before each position: within its chunk, plus all earlier chunks.
    lengths = neighbours.groupBy(F.col("cid").alias("src")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = lambda w: F.coalesce(F.sum("_rows").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sized = sequence.join(lengths, "src").checkpoint()
    chunks = sized.groupBy("uid", "_chunk").agg(F.sum("_rows").alias("_rows")).select(
        "uid", "_chunk", earlier(Window.partitionBy("uid").orderBy("_chunk")).alias("_before"))
    placed = (sized.withColumn("_within", earlier(Window.partitionBy("uid", "_chunk").orderBy("_at")))
              .join(chunks, ["uid", "_chunk"]))
    lists = neighbours.select(F.col("cid").alias("src"), "neighbour", "similarity", "rank")
    first_seen = sequence.groupBy("uid", F.col("src").alias("neighbour")).agg(F.min("_at").alias("_first"))
    stacked = (placed.join(lists, "src").join(first_seen, ["uid", "neighbour"], "left")
               .select("uid", "src", "neighbour", "similarity",
                       (F.col("_before") + F.col("_within") + F.col("rank")).cast("int").alias("source_rank"),
                       (F.col("_at") + 1).alias("_from"), (F.coalesce("_first", "_len") + 1).alias("_to"))
               .where("_from < _to"))
    blocks = (stacked.withColumn("_size", F.explode(F.expr("sequence(0, length(bin(_to)) - 1)")))
              .withColumn("_low", F.expr("(_from + (1L << _size) - 1) >> _size"))
              .withColumn("_high", F.expr("_to >> _size")).where("_low < _high")
              .withColumn("_block", F.explode(F.expr(
                  "filter(array(if(_low % 2 = 1, _low, null), if(_high % 2 = 1, _high - 1, null)), b -> b is not null)"))))
    best = Window.partitionBy("uid", "_size", "_block").orderBy(F.desc("similarity"), F.asc("source_rank"))
    kept = (blocks.withColumn("_o", F.row_number().over(best)).where(F.col("_o") <= n)
            .select("uid", "_size", "_block", "src", "neighbour", "similarity", "source_rank"))
    asked = (requests.select("eid", "uid", F.size("prev_resp").cast("long").alias("_at")).where("_at > 0")
             .withColumn("_size", F.explode(F.expr("sequence(0, length(bin(_at)) - 1)")))
             .select("eid", "uid", "_size", F.expr("_at >> _size").alias("_block")))
    return asked.join(kept, ["uid", "_size", "_block"]).drop("uid", "_size", "_block")
