"""Session helpers: where a job may write shared intermediate and output data."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

LAKE_DIR_CONF = "spark.vitalake.lake.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder named by ``spark.checkpoint.dir`` (or set on the context) is
    used as is. Only a local-mode session without one gets a fresh folder of
    its own, since a machine-local folder is useless to a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by the cluster"
        )
    local = tempfile.mkdtemp(prefix="vitalake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def lake_dir(spark: SparkSession, source: str) -> str:
    """Return the folder for what the jobs write from the raw tables in folder ``source``.

    It lies in ``spark.vitalake.lake.dir`` when set, else in a ``lake`` folder in
    ``spark.checkpoint.dir``, so a later session finds and replaces the same output. Each
    source folder has a folder of its own.
    """
    root = spark.conf.get(LAKE_DIR_CONF, None)
    if not root:
        root = (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/") + "/lake"
    source = source.rstrip("/")
    return f"{root.rstrip('/')}/{os.path.basename(source)}-{zlib.crc32(source.encode()):08x}"


def unique_path(spark: SparkSession, prefix: str) -> str:
    """A path under the checkpoint folder that no earlier run used."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and return the written table.

    It is computed once, however often the result is read, and survives the loss
    of executors. The files go when the Python process ends, or earlier through
    ``discard``.
    """
    spark = df.sparkSession
    path = unique_path(spark, name)
    df.write.parquet(path)
    _stored[path] = spark
    stored = spark.read.schema(df.schema).parquet(path)
    stored.stored_path = path
    return stored


def discard(*stored: DataFrame) -> None:
    """Remove tables written by ``store`` that nothing will read again."""
    for df in stored:
        _remove(df.stored_path)


_stored: dict[str, SparkSession] = {}


def _remove(path: str) -> None:
    spark = _stored.pop(path, None)
    if spark is not None and spark.sparkContext._jsc is not None:
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _remove_all() -> None:
    for path in list(_stored):
        _remove(path)
