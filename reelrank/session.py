"""Session-level helpers: the shared work folder and file-system calls.

Jobs that must materialise intermediate data (a compacted day, a new table
version, a streaming checkpoint) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so nothing is
written to a machine-local temporary directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a cluster job must not fall back to a
    machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by all executors"
        )
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/reelrank/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def delete_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder that the caller made itself in this run."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.delete(hpath, True))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` (a metadata operation on HDFS), creating parents."""
    fs, hsrc = _fs_path(spark, src)
    _, hdst = _fs_path(spark, dst)
    fs.mkdirs(hdst.getParent())
    return bool(fs.rename(hsrc, hdst))
