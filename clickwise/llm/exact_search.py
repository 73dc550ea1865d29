"""Exact top-k search by inner product over an impact-ordered index.

Each block of vectors has an index of postings: for every dimension, the vectors
in order of their value there, cut into segments of similar value. A query adds
up segments in descending order of the most that they can change a score. What
is left can then move no score by more than a known amount, so only vectors that
may still be among the best are scored in full. All scores are integers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickwise.session import ship_package

# Postings of one dimension whose values have the same multiple of this share a segment.
LEVEL = 12
# Queries that read the postings together.
TOGETHER = 64


def integers(vectors: pd.Series, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, missing ones as 0."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = np.floor(np.asarray(v, np.float64) * scale)
    return out


class ImpactIndex:
    """Postings of a block of integer vectors, by dimension and segment."""

    def __init__(self, values: np.ndarray):
        self.values, (self.rows, self.width) = values, values.shape
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(values.T, self.order, axis=1)
        dims, begins, ends = [], [], []
        for j, column in enumerate(self.sorted):
            cuts = np.flatnonzero(np.diff(column // LEVEL)) + 1
            begins.append(np.concatenate([[0], cuts]))
            ends.append(np.concatenate([cuts, [self.rows]]))
            dims.append(np.full(len(cuts) + 1, j))
        self.dim, self.begin, self.end = np.concatenate(dims), np.concatenate(begins), np.concatenate(ends)
        # The largest size of a value in each segment.
        self.peak = np.maximum(np.abs(self.sorted[self.dim, self.begin]), np.abs(self.sorted[self.dim, self.end - 1]))

    def candidates(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, rows that include its ``k`` best and all that tie with them.

        The queries share one order of segments, by the most that each can add
        to any of their scores. The part of a row's product that is still unread
        is at most the query's length times the length of the row's unread part.
        """
        impact = np.abs(queries).max(axis=0)[self.dim] * self.peak
        by_impact = np.argsort(-impact, kind="stable")
        unread = self.rows * self.width - np.cumsum((self.end - self.begin)[by_impact])
        score, rest = np.zeros((self.rows, len(queries)), np.int64), (self.values ** 2).sum(axis=1)
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        at, left = 0, self.rows * self.width
        while True:
            # A proof is tried each time that the unread postings have halved.
            to = int(np.searchsorted(-unread, -(left // 2))) + 1
            for s in by_impact[at:to].tolist():
                j, rows, values = self.dim[s], self.order[self.dim[s], self.begin[s]:self.end[s]], self.sorted[self.dim[s], self.begin[s]:self.end[s]]
                score[rows] += values[:, None] * queries[:, j]
                rest[rows] -= values ** 2
            at, left = to, int(unread[to - 1])
            # Half a point more than the bound covers rounding; scores are whole numbers.
            slack = np.sqrt(rest)[:, None] * lengths * (1 + 1e-9) + 0.5 * (left > 0)
            least = np.partition(score - slack, -k, axis=0)[-k] if self.rows > k else np.full(len(queries), -np.inf)
            possible = score + slack >= least
            if np.count_nonzero(possible) * self.width <= left * len(queries) or not left:
                return [np.flatnonzero(column) for column in possible.T]


def search(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
           scale: int = 256, block_rows: int = 1 << 14, query_rows: int = 1 << 9) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each query: query_id, rank, vec_id, score.

    Components x count as floor(``scale`` * x). Ties go to the smaller id.
    Vectors that are null or hold null or non-finite components take no part;
    a shorter vector counts as continued with zeros. A query finds every row
    but itself: one row with its id and its vector. Equal queries are answered
    once; two queries with one id and different vectors each get their list.
    Scores must fit 63 bits. Blocks of vectors and groups of queries meet in
    tasks of bounded size, and each task passes on ``k`` rows per query.
    """
    ship_package(vectors.sparkSession)
    usable = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))

    def rows(df: DataFrame) -> DataFrame:
        found = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v")).filter("id is not null").filter(usable)
        # Equal rows get equal numbers, so they meet in the same block.
        return found.withColumn("key", F.xxhash64("id", "v"))

    stored, asked = rows(vectors), rows(queries).dropDuplicates(["id", "key"])
    count, width = stored.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    blocks, groups = max(1, math.ceil(count / block_rows)), max(1, math.ceil(asked.count() / query_rows))
    width = max(width or 0, asked.agg(F.max(F.size("v"))).first()[0] or 0)

    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        # Both sides need numbers of one type, since Spark deals an int and an equal long to different tasks.
        return df.withColumn(own, F.pmod("key", F.lit(parts)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def best(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(stored):
            stored = stored.sort_values("id", kind="stable")
            ids, keys = stored["id"].to_numpy(), stored["key"].to_numpy()
            index = ImpactIndex(integers(stored["v"], width, scale))
            wanted = integers(asked["v"], width, scale)
            possible = [rows for i in range(0, len(wanted), TOGETHER) for rows in index.candidates(wanted[i:i + TOGETHER], k + 1)]
            for query_id, key, query, near in zip(asked["id"], asked["key"], wanted, possible):
                own = np.flatnonzero((ids[near] == query_id) & (keys[near] == key))[:1]
                near = np.delete(near, own)
                scores = index.values[near] @ query
                top = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "key": key, "vec_id": ids[near[top]], "score": scores[top]}))
        return pd.concat(found) if found else pd.DataFrame({c: np.zeros(0, np.int64) for c in ("query_id", "key", "vec_id", "score")})

    left = spread(asked, "g", groups, "b", blocks).groupBy("g", "b")
    right = spread(stored, "b", blocks, "g", groups).groupBy("g", "b")
    found = left.cogroup(right).applyInPandas(best, "query_id long, key long, vec_id long, score long")
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
