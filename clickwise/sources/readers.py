"""Readers for the raw exports, each with its declared schema.

Parquet inputs are read with the declared schema, so Catalyst prunes
nested fields and pushes filters into the scan. CSV exports (the
warehouse hand-over format) are read with the same schema; catalog HTML
bodies span lines, so CSV catalogs are read in multi-line mode.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.sources import schemas

log = logging.getLogger(__name__)


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema, fmt: str = "parquet",
          **options) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        # Text is kept as written: leading and trailing spaces are data.
        reader = reader.options(header=True, ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False, **options)
    return reader.format(fmt).load(path)


def read_page_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The nested analytics export (one row per delivered event)."""
    if fmt == "json":
        return spark.read.schema(schemas.PAGE_EVENTS).json(path)
    return _read(spark, path, schemas.PAGE_EVENTS, fmt)


def read_click_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The flat, string-typed click export."""
    return _read(spark, path, schemas.CLICK_EXPORT, fmt, multiLine=True, escape='"')


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The content catalog with typed timestamps (HTML bodies span lines)."""
    return _read(spark, path, schemas.CATALOG_ITEMS, fmt, multiLine=True, escape='"')


def read_item_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Vector deliveries for catalog items."""
    return _read(spark, path, schemas.ITEM_EMBEDDINGS)


def read_stop_words(spark: SparkSession, path: str | None, fmt: str = "parquet") -> DataFrame:
    """Distinct stop words as written; '' is dropped.

    A missing list gives an empty table and a warning, not a failure.
    """
    empty = spark.createDataFrame([], schemas.STOP_WORDS)
    if path is None:
        log.warning("no stop-word list given; no stop words are removed")
        return empty
    try:
        if fmt == "text":
            words = spark.read.text(path).withColumnRenamed("value", "word")
        else:
            words = _read(spark, path, schemas.STOP_WORDS, fmt)
        words.schema  # resolve the path now
    except Exception as exc:  # a missing file is reported by Spark as AnalysisException
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        log.warning("stop-word list %s not found; no stop words are removed", path)
        return empty
    return words.where(F.col("word").isNotNull() & (F.col("word") != "")).distinct()


def read_requests_text(spark: SparkSession, path: str) -> DataFrame:
    """Read requests written by :func:`clickwise.sources.tables.write_requests_text`."""
    from pyspark.sql import types as T
    text_schema = T.StructType([
        T.StructField("eid", T.StringType()),
        T.StructField("uid", T.LongType()),
        T.StructField("cid", T.LongType()),
        T.StructField("Date", T.DateType()),
        T.StructField("prev_resp", T.StringType()),
        T.StructField("future_resp", T.StringType()),
    ])
    raw = (spark.read.schema(text_schema)
           .options(header=True, escape='"', multiLine=False, dateFormat="yyyy-MM-dd")
           .csv(path))
    return raw.select(
        "eid", "uid", "cid", "Date",
        F.from_json("prev_resp", "array<bigint>").alias("prev_resp"),
        F.from_json("future_resp", "array<bigint>").alias("future_resp"),
    )


def read_wide_vectors(spark: SparkSession, path: str, id_col: str = "cid", prefix: str = "",
                      fmt: str = "csv") -> DataFrame:
    """A vector table stored one column per dimension, as ``(id_col, vector)``.

    Dimension columns are those named ``prefix`` plus a number; they are
    taken by name in numeric order, never by position, so stray index
    columns or a reordered header cannot shift the vector. Values are read
    as doubles.
    """
    import re
    pattern = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    header = spark.read.options(header=True).format(fmt).load(path) if fmt == "csv" \
        else spark.read.format(fmt).load(path)
    dims = sorted((int(m.group(1)), c) for c in header.columns if (m := pattern.match(c)))
    if not dims:
        raise ValueError(f"no dimension columns named {prefix!r} + number in {path}")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField(c, T.LongType() if c == id_col else
                                         (T.DoubleType() if pattern.match(c) else T.StringType()))
                           for c in header.columns])
    table = spark.read.schema(schema).options(header=True).format(fmt).load(path) if fmt == "csv" \
        else header
    return table.select(F.col(id_col).cast("bigint").alias(id_col),
                        F.array(*[F.col(c).cast("double") for _, c in dims]).alias("vector"))


def write_wide_vectors(vectors: DataFrame, path: str, id_col: str = "cid", prefix: str = "") -> None:
    """Write ``(id_col, vector)`` as CSV with one column per dimension."""
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    (vectors.select(id_col, *[F.col("vector")[i].alias(f"{prefix}{i}") for i in range(width)])
     .write.mode("errorifexists").options(header=True).csv(path))
