"""URL filter: host rules first, then a character language-model ratio.

URLs that a rule decides are the labelled examples. Two variable-order Markov
models of characters, one of accepted and one of rejected URLs, are counted
over all of them. A context that was never seen falls back to a shorter one
(Witten-Bell smoothing). A URL is accepted when the difference of its two
log-likelihoods per character reaches a threshold, which is calibrated on a
fifth of the labelled URLs that the models did not see.

Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwise.llm.exact_dedup import LOWER, UPPER
from clickwise.session import fresh_path

#: (host, path, verdict). A rule fits its host and all subdomains when the URL's path starts with its path.
DEFAULT_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
ORDER = 4
ALPHABET = 256.0
PATTERN = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null or a text without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, PATTERN, 1), UPPER, LOWER), F.regexp_extract(url, PATTERN, 2)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest fitting rule as struct(rule, verdict), or null."""
    found = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                    F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
             for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*found)


def character_runs(text: Column, order: int) -> Column:
    """For each character and the end of the text, the run of ``order`` characters before it and itself."""
    padded = F.concat(F.array_repeat(F.lit("\u0002"), order), F.filter(F.split(text, ""), lambda c: c != ""),
                      F.array(F.lit("\u0003")))
    return F.transform(F.sequence(F.lit(1), F.size(padded) - order),
                       lambda i: F.concat_ws("", F.slice(padded, i, order + 1)))


def run_scores(runs: DataFrame, order: int) -> DataFrame:
    """Log-probability difference (accepted minus rejected) of each run's last character.

    ``runs``: run, and how often labelled URLs of each kind have it (good, bad; 0 for others).
    """
    levels = runs.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(order)))).select(
        "run", "k", F.expr(f"substring(run, {order} - k + 1, k + 1)").alias("gram"),
        F.expr(f"substring(run, {order} - k + 1, k)").alias("context"), "good", "bad")
    grams = levels.groupBy("k", "context", "gram").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    contexts = grams.groupBy("k", "context").agg(
        *[F.sum(c).alias(f"{c}_all") for c in ("good", "bad")],
        *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("good", "bad")])
    known = grams.join(contexts, ["k", "context"]).drop("context")
    steps = levels.select("run", "k", "gram").join(known, ["k", "gram"]).groupBy("run").agg(
        F.array_sort(F.collect_list(F.struct("k", "good", "good_all", "good_kinds", "bad", "bad_all", "bad_kinds"))).alias("steps"))

    def probability(kind: str) -> Column:
        return F.aggregate("steps", F.lit(1 / ALPHABET), lambda p, s: F.when(
            s[f"{kind}_all"] > 0, (s[kind] + s[f"{kind}_kinds"] * p) / (s[f"{kind}_all"] + s[f"{kind}_kinds"])).otherwise(p))

    return steps.select("run", (F.log(probability("good")) - F.log(probability("bad"))).alias("difference"))


def calibrated_threshold(scores: DataFrame) -> float:
    """The score at which labelled URLs (allowed, score) separate best, by the mean of both kinds' accuracy.

    Scores are counted in steps of 0.01, so a few thousand rows remain. Among
    equal thresholds the one nearest to 0 wins. Without URLs of both kinds it is 0.
    """
    bins = scores.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(
        F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad"))
    below = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rated = bins.select(
        "bin", F.sum("good").over(everything).alias("goods"), F.sum("bad").over(everything).alias("bads"),
        F.coalesce(F.sum("good").over(below), F.lit(0)).alias("lost"), F.coalesce(F.sum("bad").over(below), F.lit(0)).alias("caught"))
    best = (rated.filter("goods > 0 and bads > 0").withColumn("accuracy", 1 - F.col("lost") / F.col("goods") + F.col("caught") / F.col("bads"))
            .orderBy(F.desc("accuracy"), F.abs("bin"), "bin").first())
    return best["bin"] / 100 if best else 0.0


def filter_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                rules: tuple[tuple[str, str, str], ...] = DEFAULT_RULES, order: int = ORDER) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block), score.

    ``score`` is null where a rule decides. Without labelled URLs all scores
    are 0 and the pages are allowed. Null URLs have an empty host and path and
    are scored as such. Repeated rows are judged alike. An empty table gives
    no rows. Other columns of ``pages`` are not read.
    """
    spark = pages.sparkSession
    root = fresh_path(spark, "url-filter")
    host, path = host_and_path(F.col(url_column))
    rows = pages.select(F.col(id_column).alias("page_id"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
    address = F.concat("host", "path")
    rows = rows.select("page_id", "host", "path", "found.rule", "found.verdict",
                       (F.col("found").isNull() | (F.pmod(F.xxhash64(address), F.lit(5)) == 0)).alias("scored"))
    runs = rows.withColumn("run", F.explode(character_runs(address, order)))
    learnt = ~F.col("scored")
    (runs.groupBy("run").agg(F.count_if(learnt & (F.col("verdict") == "allow")).alias("good"),
                             F.count_if(learnt & (F.col("verdict") == "block")).alias("bad"))
     .write.parquet(f"{root}/runs"))
    differences = run_scores(spark.read.parquet(f"{root}/runs"), order)
    (runs.filter("scored").groupBy("page_id", "host", "path", "run").agg(F.count(F.lit(1)).alias("n")).join(differences, "run")
     .groupBy("page_id", "host", "path").agg((F.sum(F.col("difference") * F.col("n")) / F.sum("n")).alias("score"))
     .write.parquet(f"{root}/scores"))
    scores = spark.read.parquet(f"{root}/scores")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("page_id", "host", "path")]
    judged = rows.alias("r").join(scores.alias("s"), same, "left").select("r.*", "s.score")
    threshold = calibrated_threshold(judged.filter("scored and verdict is not null").select(
        (F.col("verdict") == "allow").alias("allowed"), "score"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(
        "verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("score")).alias("score"))
