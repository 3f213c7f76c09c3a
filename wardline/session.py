"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings a job over event tables benefits from. Adaptive execution re-plans
# joins from runtime sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    folder). A local session without one gets a private folder; on a cluster
    that would be a different folder on every machine, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="wardline-ckpt-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is an existing folder."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself in this process."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def folder_entries(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, in order; hidden ones left out."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(n for n in names if not n.startswith((".", "_")))


_SHARED: ContextVar[list[DataFrame]] = ContextVar("shared frames", default=[])


def shared(df: DataFrame) -> DataFrame:
    """Mark an intermediate that feeds two branches of one plan for reuse.

    Catalyst prunes columns per branch, so two uses of one intermediate are
    planned as two different subtrees and computed twice (including their
    scans). Persisting it (memory, spilling to disk; recomputed from lineage
    if an executor is lost) makes both branches read one materialisation.
    """
    _SHARED.get().append(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def release_shared() -> None:
    """Drop the materialisations made by :func:`shared` so far, in this job only.

    Call after the results that used them have been written.
    """
    frames = _SHARED.get()
    while frames:
        frames.pop().unpersist()


@contextmanager
def own_shared() -> Iterator[None]:
    """A job whose materialisations are its own: dropped at its end, and only those."""
    token = _SHARED.set([])
    try:
        yield
    finally:
        release_shared()
        _SHARED.reset(token)
