"""Upload bodies as a stream: the running ledger and the scored message rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgledger.operators.ledger import merge_deltas, with_month, write_parquet
from msgledger.sources import uploads as up
from msgledger.workspace import list_dirs

UPLOAD_SCHEMA = "upload_id bigint, received_at timestamp, body string"
Scorer = Callable[[DataFrame], DataFrame]


def upload_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Upload-body files arriving in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir}/batch_id={batch_id}"


def ledger_batch_writer(scorer: Scorer, out_dir: str) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch step: quarantine, status and the batch's ledger delta."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch's bodies are parsed once for its three outputs.
        bodies = up.decode_bodies(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            elements = up.decode_elements(bodies)
            # Each output of this batch id is overwritten on retry, never appended to.
            write_parquet(up.upload_rejects(bodies, elements), _batch_path(f"{out_dir}/rejects", batch_id),
                          mode="overwrite")
            write_parquet(up.upload_status(bodies), _batch_path(f"{out_dir}/status", batch_id),
                          mode="overwrite")
            scored = scorer(up.upload_messages(elements))
            delta = scored.groupBy("user_id", "ts", "category").agg(
                F.sum("amount").cast("decimal(28,2)").alias("amount"), F.count(F.lit(1)).alias("n_messages"))
            write_parquet(delta, _batch_path(f"{out_dir}/deltas", batch_id), mode="overwrite")
        finally:
            bodies.unpersist()

    return write_batch


def scored_batch_writer(scorer: Scorer, out_dir: str) -> Callable[[DataFrame, int], None]:
    """The per-micro-batch step of scoring: quarantine and one scored row per message."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        bodies = up.decode_bodies(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            elements = up.decode_elements(bodies)
            write_parquet(up.upload_rejects(bodies, elements), _batch_path(f"{out_dir}/rejects", batch_id),
                          mode="overwrite")
            scored = scorer(up.upload_messages(elements)).select(
                "upload_id", "pos", "user_id", "ts", "amount", "cluster", "category")
            write_parquet(scored, _batch_path(f"{out_dir}/scored", batch_id), mode="overwrite")
        finally:
            bodies.unpersist()

    return write_batch


def run_until_caught_up(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; restartable from ``checkpoint``."""
    query = (stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """All per-batch outputs under ``table_dir`` (empty, with ``schema``, before the first batch)."""
    if not [d for d in list_dirs(spark, table_dir) if d.startswith("batch_id=")]:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_dir).drop("batch_id")


LEDGER_DELTA_SCHEMA = "user_id string, ts timestamp, category string, amount decimal(28,2), n_messages bigint"


def merged_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ledger so far: all batch deltas summed per key. Readable between micro-batches."""
    return merge_deltas(read_batches(spark, f"{out_dir}/deltas", LEDGER_DELTA_SCHEMA))


def compact(spark: SparkSession, out_dir: str, target: str) -> DataFrame:
    """Compact all batch deltas into one month-partitioned table at ``target`` (a new path).

    The deltas stay untouched; the new table is complete once its write commits.
    """
    write_parquet(with_month(merged_ledger(spark, out_dir)), target, partition_by=["month"])
    return spark.read.parquet(target)
