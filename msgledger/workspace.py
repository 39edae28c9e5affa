"""Where jobs put the tables and models they write.

Jobs write under the shared folder that the cluster names in ``spark.checkpoint.dir``, never a
machine-local temporary folder. Each run takes a fresh, uniquely named folder below it, so a job
only ever replaces paths it created itself.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A session on a local master that names none gets a scratch folder; a cluster must name one.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^]]*])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="msgledger-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder to write their tables"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/msgledger/{job}/{uuid.uuid4().hex}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")
