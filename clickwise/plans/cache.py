"""Build-or-reuse of derived tables.

A table is stored under a path that names its parameters, the version of
its inputs (file names, sizes and modification times) and the version of
this library's code. A saved table is reused only when its commit marker
exists, so a run stopped mid-write is recomputed, never half-read.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickwise.sources.tables import committed, load_table, save_table

log = logging.getLogger(__name__)

_CODE_VERSION: str | None = None


def code_version() -> str:
    """Digest of this package's source, so changed code never reads stale tables."""
    global _CODE_VERSION
    if _CODE_VERSION is None:
        digest = hashlib.sha256()
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        for base, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if name.endswith(".py"):
                    with open(os.path.join(base, name), "rb") as fh:
                        digest.update(name.encode())
                        digest.update(fh.read())
        _CODE_VERSION = digest.hexdigest()[:16]
    return _CODE_VERSION


def input_version(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the inputs' file listing (names, sizes, modification times)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        if not fs.exists(hpath):
            entries.append(f"{path}:missing")
            continue
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def params_key(params: dict) -> str:
    return hashlib.sha256(json.dumps(params, sort_keys=True, default=str).encode()).hexdigest()[:16]


def load_or_build(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame],
                  params: dict, reuse: bool = True) -> DataFrame:
    """Return the committed table for (name, params), or build, save and return it."""
    meta = {"name": name, "params": params, "code": code_version()}
    path = f"{folder.rstrip('/')}/{name}/{params_key(meta)}"
    if reuse:
        record = committed(spark, path)
        if record is not None and record.get("meta") == json.loads(json.dumps(meta, default=str)):
            table = load_table(spark, path)
            if table is not None:
                return table
    start = time.time()
    table = save_table(build(), path, meta=json.loads(json.dumps(meta, default=str)))
    log.info("built %s in %.1fs", name, time.time() - start)
    return table
