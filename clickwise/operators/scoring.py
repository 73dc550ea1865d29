"""Blocked exact top-k scoring of queries against every item.

Scoring all (query, item) pairs is a matrix product. Queries are hashed
into ``g`` groups and items into ``b`` blocks; each (group, block) task
receives its query rows and its item rows through a co-grouped shuffle,
multiplies them with NumPy and emits only its best ``k`` items per query.
A final per-query ``row_number`` (planned as a window group limit) merges
blocks, where there are several. No pair is materialized as a row, nothing passes through the
driver, and the block sizes bound every task's memory.

Scores are rounded to nine places before ranking; ties go to the lower
item id in every block and in the merge, so results are exact and do
not depend on partitioning.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.session import ship_package

SEEN_SCORE = -10.0
DEFAULT_BLOCK_BYTES = 64 << 20
DEFAULT_QUERY_ROWS = 256
# Entries of one score matrix chunk inside a task (8 bytes each).
CHUNK_ENTRIES = 1 << 22
# Queries and items per task where every pair is returned.
ALL_PAIRS_SIDE = 2048


def _normalize(rows: np.ndarray) -> np.ndarray:
    """Divide rows by their Euclidean norm, in place; zero rows stay."""
    for start in range(0, len(rows), 1024):
        part = rows[start:start + 1024]
        norms = np.linalg.norm(part, axis=1, keepdims=True)
        np.divide(part, norms, out=part, where=norms > 0)
    return rows


def best_entries(scores: np.ndarray, k: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and rounded score of each row's ``k`` best entries; ties go to the lower column.

    The k-th best of some of the columns is a lower bound for the k-th best of
    all, so only the few entries above it are sorted.
    """
    n = scores.shape[1]
    if k is None or k >= n:
        rows, columns = (x.ravel() for x in np.indices(scores.shape))
    else:
        some = scores[:, ::max(1, n // math.ceil(math.sqrt(10 * k * n)))]
        place = max(some.shape[1] - k, 0)
        # Scores this close may be equal once they are rounded.
        rows, columns = np.nonzero(scores >= np.partition(some, place, axis=1)[:, place, None] - 2e-9)
    picked = np.round(scores[rows, columns], 9)
    if k is None:
        return rows, columns, picked
    order = np.lexsort((columns, -picked, rows))
    rows = rows[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[first], columns[order][first], picked[order][first]


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of every entry of a list column; null lists have none."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    return np.repeat(np.arange(len(column)), lengths), pc.list_flatten(column).to_numpy()


def _sparse_matrix(indices: pa.ChunkedArray, values: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(indices), width))
    rows, columns = _lists(indices)
    out[rows, columns] = _lists(values)[1]
    return out


def _matrix(column: pa.ChunkedArray, width: int, order: np.ndarray | None = None) -> np.ndarray:
    """The vectors of a column as rows, in the given order; each is copied once."""
    out, place, start = np.zeros((len(column), width)), np.arange(len(column)), 0
    if order is not None:
        place[order] = np.arange(len(column))
    for chunk in column.chunks if width else []:
        rows = place[start:start + len(chunk)][pc.is_valid(chunk).to_numpy(zero_copy_only=False)]
        out[rows] = pc.list_flatten(chunk).to_numpy(zero_copy_only=False).reshape(-1, width)
        start += len(chunk)
    return out


def _plan_blocks(queries: DataFrame, items: DataFrame, width: int, block_bytes: int,
                 min_query_rows: int) -> tuple[int, int]:
    """Numbers of query groups and item blocks.

    Each side is cut into pieces of about ``block_bytes`` of vectors, so a
    task holds one query piece and one item piece whatever the totals. The
    item table is copied once per query group and the queries once per item
    block, the communication cost of a blocked matrix product. Groups are
    added, down to ``min_query_rows`` queries each, until there are enough
    tasks for the cluster's cores.
    """
    row_bytes = max(width, 1) * 8 + 64
    n_items = items.count()
    n_queries = queries.count()
    blocks = max(1, math.ceil(n_items * row_bytes / block_bytes))
    cores = queries.sparkSession.sparkContext.defaultParallelism
    groups = max(math.ceil(n_queries * row_bytes / block_bytes), math.ceil(cores / blocks))
    groups = max(1, min(groups, math.ceil(n_queries / min_query_rows)))
    return groups, blocks


def _assign(queries: DataFrame, items: DataFrame, groups: int, blocks: int):
    # Fresh names on both sides: the two inputs often share lineage.
    queries = queries.select(*[F.col(c).alias(c if c in ("qkey", "part") else f"q_{c}")
                               for c in queries.columns])
    items = items.select(*[F.col(c).alias(c if c in ("cid", "part") else f"i_{c}") for c in items.columns])
    q = (queries.withColumn("_g", F.pmod(F.xxhash64("qkey"), F.lit(groups)).cast("int"))
         .withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    i = (items.withColumn("_b", F.pmod(F.xxhash64("cid"), F.lit(blocks)).cast("int"))
         .withColumn("_g", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))))
    return q, i


def top_k_scores(queries: DataFrame, items: DataFrame, k: int | None, metric: str = "cosine",
                 seen: str = "keep", transform: str | None = None,
                 block_bytes: int = DEFAULT_BLOCK_BYTES,
                 query_rows: int = DEFAULT_QUERY_ROWS) -> DataFrame:
    """Best ``k`` items per query (all items when ``k`` is None).

    ``queries``: ``qkey`` (any type), ``vector`` array<double> (or a sparse
    ``indices`` array<int> with ``values`` array<double>), optional
    ``bias`` double and, for ``seen`` 'mask' or 'drop', ``seen``
    array<bigint>. ``items``: ``cid`` bigint, ``vector``, optional ``bias``.
    ``metric`` 'cosine' (0 when either side is all zeros) or 'dot';
    ``transform`` 'sigmoid' turns the biased dot product into a
    probability. Seen items score -10 under 'mask' and leave under 'drop'.
    Returns ``qkey, cid, score, rank``.
    """
    if metric not in ("cosine", "dot"):
        raise ValueError(f"unknown similarity method {metric!r}; use 'cosine' or 'dot'")
    if seen not in ("mask", "drop", "keep"):
        raise ValueError(f"unknown seen-item mode {seen!r}; use 'mask', 'drop' or 'keep'")
    ship_package(queries.sparkSession)
    key_type = queries.schema["qkey"].dataType
    parted = "part" in queries.columns and "part" in items.columns
    sparse = "vector" not in queries.columns and "indices" in queries.columns
    q_cols = ["qkey"] + (["indices", "values"] if sparse else ["vector"]) + (["part"] if parted else [])
    q_cols += ["bias"] if "bias" in queries.columns else []
    q_cols += ["seen"] if seen != "keep" else []
    i_cols = ["cid", "vector"] + (["bias"] if "bias" in items.columns else [])
    i_cols += ["part"] if parted else []
    # Queries are usually derived (profiles, towers); one reliable checkpoint
    # keeps the planning counts and the scoring from recomputing them.
    queries, items = queries.select(*q_cols).checkpoint(), items.select(*i_cols)
    width = items.agg(F.max(F.size("vector"))).first()[0] or 0
    groups, blocks = _plan_blocks(queries, items, width, block_bytes, query_rows)
    if k is None:
        # The result of a task is its queries times its items, so both sides are cut small.
        groups, blocks = (max(n, math.ceil(side.count() / ALL_PAIRS_SIDE)) for n, side in ((groups, queries), (blocks, items)))
    q, i = _assign(queries, items, groups, blocks)

    def score_chunk(part: pa.Table, cids: np.ndarray, im: np.ndarray, ibias) -> pa.Table:
        qm = _sparse_matrix(part["q_indices"], part["q_values"], width) if sparse else _matrix(part["q_vector"], width)
        if metric == "cosine":
            qm = _normalize(qm)
        scores = qm @ im.T
        if "q_bias" in part.column_names:
            scores += pc.fill_null(part["q_bias"], 0.0).to_numpy()[:, None]
        if ibias is not None:
            scores += ibias[None, :]
        if transform == "sigmoid":
            np.exp(np.negative(scores, out=scores), out=scores)
            scores += 1.0
            np.reciprocal(scores, out=scores)
        if seen != "keep":
            rows, wanted = _lists(part["q_seen"])
            cols = np.minimum(np.searchsorted(cids, wanted), len(cids) - 1)
            hit = cids[cols] == wanted
            scores[rows[hit], cols[hit]] = SEEN_SCORE if seen == "mask" else -np.inf
        rows, columns, picked = best_entries(scores, k)
        finite = np.isfinite(picked)
        rows, columns, picked = rows[finite], columns[finite], picked[finite]
        ends = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
        return pa.table({"qkey": part["qkey"], "cids": pa.ListArray.from_arrays(ends, cids[columns]),
                         "scores": pa.ListArray.from_arrays(ends, picked)})

    def score_block(some: pa.Table, block: pa.Table) -> pa.Table:
        if not len(some) or not len(block):
            return pa.table({"qkey": some["qkey"][:0], "cids": pa.array([], pa.list_(pa.int64())), "scores": pa.array([], pa.list_(pa.float64()))})
        cids = block["cid"].to_numpy()
        order = np.argsort(cids, kind="stable")
        cids, im = cids[order], _matrix(block["i_vector"], width, order)
        if metric == "cosine":
            im = _normalize(im)
        ibias = pc.fill_null(block["i_bias"], 0.0).to_numpy()[order] if "i_bias" in block.column_names else None
        step = max(1, CHUNK_ENTRIES // len(cids))
        return pa.concat_tables([score_chunk(some.slice(s, step), cids, im, ibias) for s in range(0, len(some), step)])

    # One row per query and block, with its best items in order.
    schema = T.StructType([T.StructField("qkey", key_type), T.StructField("cids", T.ArrayType(T.LongType())),
                           T.StructField("scores", T.ArrayType(T.DoubleType()))])
    keys = ["part", "_g", "_b"] if parted else ["_g", "_b"]
    scored = q.groupBy(*keys).cogroup(i.groupBy(*keys)).applyInArrow(score_block, schema)
    entries = scored.select("qkey", F.posexplode(F.arrays_zip("cids", "scores")).alias("_at", "_e")).select(
        "qkey", F.col("_e.cids").alias("cid"), F.col("_e.scores").alias("score"), (F.col("_at") + 1).alias("rank"))
    if blocks == 1 and k is not None and not parted and queries.select("qkey").distinct().count() == queries.count():
        return entries
    scored = entries.drop("rank")
    if parted:
        scored = scored.dropDuplicates(["qkey", "cid"])
    ranking = Window.partitionBy("qkey").orderBy(F.desc("score"), F.asc("cid"))
    ranked = scored.withColumn("rank", F.row_number().over(ranking))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("qkey", "cid", "score", "rank")


def hash_order_top_k(queries: DataFrame, items: DataFrame, k: int, seed,
                     query_rows: int = DEFAULT_QUERY_ROWS, block_rows: int = 1 << 20) -> DataFrame:
    """Per query, the ``k`` items with the smallest MD5 of 'seed:qkey:cid'.

    ``queries``: ``qkey`` string; ``items``: ``cid`` bigint. Blocked like
    :func:`top_k_scores`; hashes are computed inside each task and only the
    ``k`` smallest per query and block leave it. Returns qkey, cid, rank.
    """
    ship_package(queries.sparkSession)
    groups = max(1, math.ceil(queries.count() / query_rows))
    blocks = max(1, math.ceil(items.count() / block_rows))
    q, i = _assign(queries.select("qkey"), items.select("cid"), groups, blocks)
    prefix = f"{seed}:"

    def pick(qpdf: pd.DataFrame, ipdf: pd.DataFrame) -> pd.DataFrame:
        if len(qpdf) == 0 or len(ipdf) == 0:
            return pd.DataFrame({"qkey": pd.Series([], dtype=object), "cid": pd.Series([], dtype="int64"),
                                 "h": pd.Series([], dtype=object)})
        cids = np.sort(ipdf["cid"].to_numpy(dtype=np.int64))
        suffixes = [f":{c}".encode() for c in cids]
        take = min(k, len(cids))
        keys, picked, hashes = [], [], []
        for key in qpdf["qkey"].values:
            head = f"{prefix}{key}".encode()
            digests = np.array([hashlib.md5(head + s).hexdigest() for s in suffixes])
            order = np.lexsort((cids, digests))[:take]
            keys.extend([key] * take)
            picked.append(cids[order])
            hashes.append(digests[order])
        return pd.DataFrame({"qkey": keys, "cid": np.concatenate(picked), "h": np.concatenate(hashes)})

    schema = "qkey string, cid bigint, h string"
    drawn = q.groupBy("_g", "_b").cogroup(i.groupBy("_g", "_b")).applyInPandas(pick, schema)
    ranking = Window.partitionBy("qkey").orderBy("h", "cid")
    return (drawn.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
            .select("qkey", "cid", "rank"))
