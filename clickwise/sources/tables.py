"""Writing derived tables.

Every write goes to a fresh attempt folder and is then published by a new
small marker file naming it; the newest marker wins. A job stopped
mid-write therefore never leaves a table that a later run would take as
complete, and nothing written by an earlier run is deleted or rewritten.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER_PREFIX = "_COMMITTED-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file that must not exist yet, atomically.

    The bytes go to a temporary name first and are renamed into place, so
    a reader sees either no file or the whole file.
    """
    fs, hpath, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise IOError(f"could not publish {path}")


def read_small_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _markers(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(hpath)]
    return sorted(n for n in names if n.startswith(MARKER_PREFIX) and not n.endswith(".tmp"))


def committed(spark: SparkSession, path: str) -> dict | None:
    """The newest commit record of a table folder, or None if never committed."""
    markers = _markers(spark, path)
    if not markers:
        return None
    return json.loads(read_small_file(spark, f"{path}/{markers[-1]}"))


def commit(spark: SparkSession, path: str, location: str, meta: dict | None = None) -> None:
    """Publish ``location`` as the current content of the table at ``path``."""
    name = f"{MARKER_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex}"
    write_new_file(spark, f"{path}/{name}",
                   json.dumps({"location": location, "meta": meta or {}}))


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
               meta: dict | None = None) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and return the table read back.

    The data lands in a fresh ``path/attempt=<id>`` folder; the table's
    marker is switched to it only after the write succeeded. Reading back
    cuts the lineage, so later stages restart from the written files
    instead of recomputing after a lost executor.
    """
    spark = df.sparkSession
    attempt = f"{path}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    commit(spark, path, attempt, meta)
    return spark.read.parquet(attempt)


def load_table(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the committed content of a table, or None when there is none."""
    record = committed(spark, path)
    if record is None or not path_exists(spark, record["location"]):
        return None
    return spark.read.parquet(record["location"])


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Add rows to the table at ``path`` without touching its files, and return the whole table.

    The rows land in a folder of their own; the new marker lists all folders.
    """
    spark, record = df.sparkSession, committed(df.sparkSession, path)
    attempt = f"{path}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(attempt)
    parts = [*(record["meta"]["parts"] if record else []), attempt]
    commit(spark, path, attempt, {"parts": parts})
    return appended_rows(spark, path)


def appended_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The table that :func:`append_rows` keeps at ``path``, or None when there is none."""
    record = committed(spark, path)
    return spark.read.option("basePath", path).parquet(*record["meta"]["parts"]).drop("attempt") if record else None


def write_requests_text(requests: DataFrame, path: str) -> None:
    """Write requests as CSV with a header; list cells become JSON arrays."""
    (requests.select(
        "eid", "uid", "cid", F.date_format("Date", "yyyy-MM-dd").alias("Date"),
        F.to_json("prev_resp").alias("prev_resp"),
        F.to_json("future_resp").alias("future_resp"))
     .write.mode("errorifexists").options(header=True, escape='"').csv(path))
