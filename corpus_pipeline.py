"""Turn a table of raw documents into sharded training data.

Each stage takes the session, the documents that the stage before kept, and
the folder with the other tables (labels, benchmark). Its result is written
as Parquet to the session's shared folder and read again by the next stage,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.decontamination import benchmark_passages
from clickwise.llm.mixing import mix_sources
from clickwise.llm.near_dedup import near_duplicates
from clickwise.llm.sharding import assign_shards
from clickwise.llm.toxicity import fit_toxicity, score_documents
from clickwise.session import fresh_path


def with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key of their own each, as ids can be null or repeated, and the name of its column.

    They are written, so that keys stay the same. No column of the documents has that name.
    """
    path, key = fresh_path(spark, "row-keys"), "row_key"
    while key in {c.lower() for c in docs.columns}:
        key += "_"
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), key


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that a model trained on the labelled ones finds harmless.

    Null and empty texts are harmless. Repeated rows share their fate.
    """
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_documents(docs, model, keep=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, a null id only if there is no other."""
    rows, key = with_row_keys(spark, docs)
    groups = near_duplicates(rows, id_column=key).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", key))
    kept = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(first.alias("first")).select(f"first.{key}")
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents without any passage of a benchmark item."""
    rows, key = with_row_keys(spark, docs)
    found = benchmark_passages(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), id_column=key)
    return rows.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Read every document once and those of small sources up to twice; null is a source of its own."""
    return mix_sources(docs).select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the number of one of 24 shards of near-equal size; null and empty texts are spread like others."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; an empty table gives an empty result."""
    docs, root = spark.read.parquet(f"{folder}/documents.parquet"), fresh_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
