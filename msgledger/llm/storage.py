"""Tables that operators write once so that later steps, and lost executors, can read them again."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from msgledger.workspace import new_run_dir

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def write_once(df: DataFrame, job: str, partition_by: str | None = None) -> DataFrame:
    """``df`` written as Parquet below the cluster's shared folder, and read back."""
    path = new_run_dir(df.sparkSession, job)
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`write_once` wrote, once everything made from them is written itself."""
    for table in tables:
        jvm = table.sparkSession.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
