"""Corpus jobs over a folder of Parquet tables.

Each function takes a session and a folder that holds documents, pages,
labels or benchmark tables, runs one operator over the whole table and
returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm import (collocations, conversation_trie, decontamination, exact_dedup, exact_search, html_main_text, mixing, near_dedup, repeated_bytes,
                           sharding, toxicity, url_filter)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents contain passages of benchmark items, exactly or nearly."""
    return decontamination.benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents to read, in mixed order, so that small sources are read up to twice as often as the largest."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).drop("text")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is covered by 200-byte strings that occur elsewhere too, and a hash of the rest."""
    found = repeated_bytes.remove_repeated_bytes(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.begin)").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the documents with equal texts stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, judged by its URL."""
    return url_filter.filter_urls(table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), width=4)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_main_text.main_text(table(spark, folder, "pages"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learnt from four fifths of the labels; the other fifth can measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels").filter(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """24 shards of near-equal size that keep equal texts together."""
    return sharding.shard_documents(table(spark, folder, "documents"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix tree of conversations that share opening turns, and what sharing saves in each subtree."""
    turns = conversation_trie.ordered_turns(table(spark, folder, "conversations"))
    return conversation_trie.prefix_trie(*conversation_trie.with_shared_openings(turns))


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most closely."""
    return collocations.collocations(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product with every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    return exact_search.search(vectors, vectors.filter("vec_id % 50 = 0"), 5)
