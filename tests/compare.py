"""Helpers to compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np

TABLES = ["page_events", "click_export", "catalog_items", "item_embeddings", "stop_words"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (np.floating,)):
        return _norm(float(v), places)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def rows_of(records, columns, places=6):
    out = [tuple(_norm(r[c], places) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, places=6):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, places)


def duck_rows(con, sql, columns, places=6):
    rel = con.sql(sql)
    names = rel.columns
    recs = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows_of(recs, columns, places)


def assert_same(spark_df, con, sql, places=6):
    cols, got = spark_rows(spark_df, places)
    want = duck_rows(con, sql, cols, places)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ; first: {diffs[0]}"
