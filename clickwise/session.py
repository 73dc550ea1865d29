"""Session settings and the shared working folder.

Jobs write their tables below the folder that the cluster names in
``spark.checkpoint.dir`` (a shared file system on a real cluster), so a
lost executor or a rerun never depends on machine-local state.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(master: str | None = None, app_name: str = "clickwise",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf.setdefault("spark.driver.memory", "8g")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the SQL settings that results depend on (UTC wall time)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session; only when the cluster names none (a local test
    session) a fresh folder is created and registered as checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
        elif spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        else:
            root = tempfile.mkdtemp(prefix="clickwise-")
            spark.sparkContext.setCheckpointDir(root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Optional session setting naming the folder for a run's stage tables and
# job outputs; by default they live below the shared checkpoint folder.
TABLES_DIR_CONF = "clickwise.tables.dir"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for a job's written tables."""
    return "/".join([checkpoint_root(spark), "clickwise", *parts])


def tables_root(spark: SparkSession) -> str:
    """Folder of stage tables: the ``clickwise.tables.dir`` setting, else a
    folder below the shared checkpoint folder."""
    chosen = spark.conf.get(TABLES_DIR_CONF, None)
    if chosen:
        checkpoint_root(spark)
        return chosen.rstrip("/")
    return work_path(spark, "tables")


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``clickwise`` importable in Python workers (once per context).

    Pandas UDFs run in executor Python processes. The package is zipped in
    memory, written to the shared folder and added with ``addPyFile``, as
    ``spark-submit --py-files`` would do; no machine-local folder is used.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = work_path(spark, "packages", uuid.uuid4().hex, "clickwise.zip")
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
