"""Ranking, rating and classification metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.functions.hashing import unit_uniform

DEFAULT_KS = (10, 20, 50, 100, 200)
METRIC_COLUMNS = ["model", "segment", "k", "requests", "precision", "recall", "mrr", "map",
                  "hit_rate", "coverage"]


def first_positions(recs: DataFrame) -> DataFrame:
    """Per request, ``_firsts``: each recommended cid with its 1-based first position.

    The list is the request's rows in rank order; a cid listed twice keeps
    its first position. Built from at most k entries per request.
    """
    ordered = recs.groupBy("eid").agg(
        F.array_sort(F.collect_list(F.struct("rank", "cid"))).alias("_r"))
    numbered = ordered.select("eid", F.array_sort(F.transform(
        "_r", lambda r, i: F.struct(r["cid"].alias("cid"), (i + 1).alias("pos")))).alias("_z"))
    firsts = F.filter("_z", lambda x, i: (i == 0) | (F.element_at(F.col("_z"), i)["cid"] != x["cid"]))
    return numbered.select("eid", firsts.alias("_firsts"))


def _future_hits(requests: DataFrame, longest: int, histories: str) -> DataFrame:
    """``(eid, pos)`` for every future entry of a request found in its list at ``pos`` (up to ``longest``).

    ``requests`` carry their lists as ``_firsts`` (see :func:`first_positions`).

    'lists': each request's future list is exploded and joined on (eid, cid).
    'prefix': the future lists are suffixes of one sequence per browser (as
    built requests are, or any subset of them); the browser's sequence is
    exploded once and each recommended item is joined to its occurrences at
    or after the request's position, so a long-lived browser costs rows in
    proportion to its recommendations, not to the square of its history.
    """
    if histories == "lists":
        future = requests.select("eid", F.explode("future_resp").alias("cid"))
        positions = requests.select("eid", F.inline("_firsts")).where(F.col("pos") <= longest)
        return future.join(positions.hint("merge"), ["eid", "cid"]).select("eid", "pos")
    start = F.size("prev_resp") + 1
    seqs = requests.groupBy("uid").agg(F.max_by(F.struct(
        "future_resp", start.alias("start")), F.size("future_resp")).alias("_s"))
    occurrences = seqs.select("uid", "_s.start", F.posexplode("_s.future_resp").alias("_i", "cid")).select(
        F.col("uid").alias("_ou"), F.col("cid").alias("_oc"), (F.col("start") + F.col("_i")).alias("_at"))
    wanted = requests.select("eid", "uid", start.alias("_from"), F.inline("_firsts")).where(F.col("pos") <= longest)
    return (wanted.hint("merge").join(occurrences, (F.col("uid") == F.col("_ou")) & (F.col("cid") == F.col("_oc"))
                        & (F.col("_at") >= F.col("_from")))
            .select("eid", "pos"))


def request_metrics(requests: DataFrame, recs: DataFrame, ks=DEFAULT_KS,
                    histories: str = "lists") -> DataFrame:
    """Per request and cut-off: hits, their mean position and reciprocal ranks.

    A hit is a ``future_resp`` entry (repeats counted) among the first k
    recommended ids; its position is the 1-based first occurrence. Requests
    without recommendations are left out (inner join). Also returns
    ``warm`` (non-empty history) for segmenting.

    Hits are equi-joins of future entries with the recommendation
    positions (see :func:`_future_hits` for the two ``histories`` forms),
    summed per request and spread over tasks by request.
    """
    if histories not in ("lists", "prefix"):
        raise ValueError(f"unknown history mode {histories!r}; use 'lists' or 'prefix'")
    ks = sorted(int(k) for k in ks)
    lists = first_positions(recs).checkpoint()
    keep = ["eid", "prev_resp", "future_resp"] + (["uid"] if histories == "prefix" else [])
    # Lists of much the same items compress to small files. Spark would take
    # them for a small table and send all of them through the driver.
    joined = requests.select(*keep).join(lists.hint("merge"), "eid")
    found = _future_hits(joined, ks[-1], histories)
    sums = found.groupBy("eid").agg(*[
        agg for k in ks for agg in (
            F.count_if(F.col("pos") <= k).alias(f"_n{k}"),
            F.sum(F.when(F.col("pos") <= k, F.col("pos").cast("double"))).alias(f"_p{k}"),
            F.sum(F.when(F.col("pos") <= k, F.lit(1.0) / F.col("pos"))).alias(f"_r{k}"))])
    per_k = F.explode(F.array(*[F.struct(
        F.lit(k).alias("k"), F.coalesce(F.col(f"_n{k}"), F.lit(0)).alias("n"),
        F.col(f"_p{k}").alias("p"), F.col(f"_r{k}").alias("r")) for k in ks]))
    rows = (joined.select("eid", (F.size("prev_resp") > 0).alias("warm"),
                          F.size("future_resp").alias("future_len"))
            .join(sums, "eid", "left")
            .select("eid", "warm", "future_len", per_k.alias("_m")))
    n_hits = F.col("_m.n")
    return rows.select(
        "eid", F.col("_m.k").cast("int").alias("k"), n_hits.cast("bigint").alias("num_correct"),
        F.when(n_hits > 0, F.col("_m.p") / n_hits).alias("avg_position"),
        F.when(n_hits > 0, F.col("_m.r") / n_hits).otherwise(F.lit(0.0)).alias("rr"),
        F.col("future_len").cast("int").alias("future_len"), "warm")


def _segments(warm):
    return F.explode(F.when(warm, F.array(F.lit("all"), F.lit("warm"))).otherwise(F.array(F.lit("all"))))


def evaluation_report(metrics: DataFrame, recs: DataFrame, model: str, ks=DEFAULT_KS, by: str | None = None) -> DataFrame:
    """Precision, recall, MRR, MAP, hit rate and coverage per segment and k.

    precision = hits / (requests x k); recall = hits / total future length;
    mrr = mean rr; map = mean of rr / future length; hit_rate = share of
    requests with a hit; coverage = distinct items ranked within k over
    distinct items in the segment's full lists. Empty denominators give null.
    ``by`` names a column of ``metrics`` whose values each get a report of
    their own.
    """
    own = [by] if by else []
    seg = metrics.select("*", _segments(F.col("warm")).alias("segment"))
    quality = seg.groupBy(*own, "segment", "k").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("num_correct").alias("_hits"),
        F.sum("future_len").alias("_future"),
        F.avg("rr").alias("mrr"),
        F.avg(F.try_divide(F.col("rr"), F.col("future_len"))).alias("map"),
        F.avg((F.col("num_correct") > 0).cast("double")).alias("hit_rate"))
    first_k = min(int(k) for k in ks)
    warm = metrics.where(F.col("k") == first_k).select("eid", "warm", *own)
    best = (recs.hint("merge").join(warm, "eid").select(*own, "cid", "rank", _segments(F.col("warm")).alias("segment"))
            .groupBy(*own, "segment", "cid").agg(F.min("rank").alias("_best")))
    cover = (best.select(*own, "segment", "_best", F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k"))
             .groupBy(*own, "segment", "k").agg(
                 F.try_divide(F.count_if(F.col("_best") <= F.col("k")).cast("double"),
                              F.count(F.lit(1)).cast("double")).alias("coverage")))
    return (quality.join(cover, [*own, "segment", "k"], "left")
            .select(*own, F.lit(model).alias("model"), "segment", F.col("k").cast("int").alias("k"),
                    F.col("requests").cast("bigint").alias("requests"),
                    F.try_divide(F.col("_hits").cast("double"), F.col("requests") * F.col("k")).alias("precision"),
                    F.try_divide(F.col("_hits").cast("double"), F.col("_future").cast("double")).alias("recall"),
                    "mrr", "map", "hit_rate", "coverage"))


def with_empty_segments(report: DataFrame, ks=DEFAULT_KS, by: str | None = None, model: str | None = None) -> DataFrame:
    """Add rows with 0 requests and null metrics for segments of a report that no request belongs to."""
    keys = [by or "model", "segment", "k"]
    groups = report.select(by).distinct() if by else report.sparkSession.createDataFrame([(model,)], "model string")
    grid = groups.select("*", F.explode(F.array(F.lit("all"), F.lit("warm"))).alias("segment")).select(
        "*", F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k"))
    return grid.join(report, keys, "left").withColumn("requests", F.coalesce("requests", F.lit(0).cast("bigint"))).select(*report.columns)


def request_coverage(requests: DataFrame, recs: DataFrame, ks=DEFAULT_KS) -> DataFrame:
    """How many requests of each segment have at least k distinct recommended items."""
    found = recs.groupBy("eid").agg(F.count_distinct("cid").alias("_items"))
    rows = requests.select("eid", (F.size("prev_resp") > 0).alias("_warm")).join(found, "eid", "left")
    counts = rows.agg(*[F.struct(F.count_if(inside).alias("requests"), *[F.count_if(inside & (F.col("_items") >= k)).alias(f"full{k}") for k in ks]).alias(name)
                        for name, inside in (("all", F.lit(True)), ("warm", F.col("_warm")))])
    flat = F.explode(F.array(*[F.struct(F.lit(name).alias("segment"), F.lit(int(k)).alias("k"), F.col(f"{name}.requests").alias("requests"),
                                        F.col(f"{name}.full{k}").alias("full")) for name in ("all", "warm") for k in ks])).alias("row")
    return counts.select(flat).select("row.*").withColumn("share", F.try_divide(F.col("full").cast("double"), F.col("requests")))


def target_position(requests: DataFrame, collected: DataFrame) -> DataFrame:
    """0-based position of each request's own item in its list, null if absent."""
    joined = requests.select("eid", "cid").join(collected, "eid")
    found = F.array_position("recommended_ids", F.col("cid"))
    return joined.select("eid", F.when(found > 0, found - 1).cast("int").alias("position"))


def position_mass(positions: DataFrame, ns=(10, 20, 50)) -> DataFrame:
    """For the N most frequent positions: total count, mean position, ratio.

    The per-position counts have one row per distinct position, at most
    the longest list length, so ranking them in one task is bounded.
    """
    counts = positions.where(F.col("position").isNotNull()).groupBy("position").agg(
        F.count(F.lit(1)).alias("_c"))
    from pyspark.sql import Window
    ranked = counts.withColumn("_r", F.row_number().over(Window.orderBy(F.desc("_c"), F.asc("position"))))
    per_n = ranked.select("*", F.explode(F.array(*[F.lit(int(n)) for n in ns])).alias("n")) \
        .where(F.col("_r") <= F.col("n"))
    out = per_n.groupBy("n").agg(F.sum("_c").cast("bigint").alias("mass"),
                                 F.avg(F.col("position").cast("double")).alias("pos"))
    wanted = positions.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(int(n)) for n in ns])).alias("n"))
    return (wanted.join(out, "n", "left")
            .select(F.col("n").cast("int").alias("n"),
                    F.coalesce("mass", F.lit(0).cast("bigint")).alias("mass"), "pos",
                    F.when(F.col("pos") != 0, F.col("mass") / F.col("pos")).alias("ratio")))


def observed_mse(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """MSE over pairs with rating above 0 that have a prediction; null when none."""
    joined = ratings.where(F.col("rating") > 0).join(predictions, ["uid", "cid"])
    return joined.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"))


def random_baseline_mse(ratings: DataFrame, predictions: DataFrame, seed: int = 42) -> DataFrame:
    """Model MSE next to the MSE of seeded uniform [0, 1) predictions."""
    joined = ratings.where(F.col("rating") > 0).join(predictions, ["uid", "cid"])
    rand = unit_uniform(seed, F.col("uid"), F.col("cid"))
    return joined.agg(F.count(F.lit(1)).alias("n"),
                      F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("model_mse"),
                      F.avg(F.pow(F.col("rating") - rand, 2)).alias("random_mse"))


def classification_report(pairs: DataFrame, label: str = "label", probability: str = "probability") -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages.

    The predicted class is 1 when the probability is above 0.5.
    """
    y = F.col(label).cast("int")
    p = (F.col(probability) > 0.5).cast("int")
    c = pairs.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                  F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))

    def prf(tp, fp, fn):
        precision = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
        recall = F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0))
        f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
        return precision, recall, f1

    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    p1, r1, f1 = prf(tp, fp, fn)
    p0, r0, f0 = prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    w = lambda a, b: F.coalesce(F.try_divide(a * s0 + b * s1, total.cast("double")), F.lit(0.0))
    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("row"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", none, none, F.try_divide((tp + tn).cast("double"), total.cast("double")), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), total),
    )
    return c.select(F.inline(rows)).select("row", "precision", "recall", "f1",
                                           F.col("support").cast("bigint").alias("support"))


def loss_and_accuracy(pairs: DataFrame, label: str = "label", probability: str = "probability",
                      eps: float = 1e-7, by: str | None = None) -> DataFrame:
    """Binary cross-entropy (probabilities clipped) and accuracy (0.5 counts as 0).

    One row, or one row per value of ``by`` when given.
    """
    y = F.col(label).cast("double")
    p = F.least(F.greatest(F.col(probability), F.lit(eps)), F.lit(1.0 - eps))
    loss = -(y * F.log(p) + (1.0 - y) * F.log(1.0 - p))
    predicted = (F.col(probability) > 0.5).cast("double")
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("loss"),
            F.avg((predicted == y).cast("double")).alias("accuracy")]
    return pairs.groupBy(by).agg(*aggs) if by else pairs.agg(*aggs)
