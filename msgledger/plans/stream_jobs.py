"""Streaming jobs over the stored tables: the upload ledger, scored uploads, request answers.

Each job reads its table as a file stream, processes everything available in micro-batches with
a checkpoint, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from msgledger.plans.upload_jobs import stand_in_scorer
from msgledger.sources.tables import read_table, stream_source
from msgledger.streaming import requests as rq
from msgledger.streaming import uploads as us
from msgledger.workspace import new_run_dir


def stream_upload_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger kept up to date from upload bodies read as a stream."""
    out = new_run_dir(spark, "stream_ledger")
    stream = us.upload_stream(spark, *stream_source(spark, data_dir, "sms_uploads"))
    us.run_until_caught_up(stream, us.ledger_batch_writer(stand_in_scorer(spark, data_dir), out), f"{out}/checkpoint")
    return us.merged_ledger(spark, out)


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream's per-batch deltas compacted into one month-partitioned ledger table."""
    out = new_run_dir(spark, "stream_ledger")
    stream = us.upload_stream(spark, *stream_source(spark, data_dir, "sms_uploads"))
    us.run_until_caught_up(stream, us.ledger_batch_writer(stand_in_scorer(spark, data_dir), out), f"{out}/checkpoint")
    return us.compact(spark, out, f"{out}/compacted")


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scored row per uploaded message, from upload bodies read as a stream."""
    out = new_run_dir(spark, "stream_scores")
    stream = us.upload_stream(spark, *stream_source(spark, data_dir, "sms_uploads"))
    us.run_until_caught_up(stream, us.scored_batch_writer(stand_in_scorer(spark, data_dir), out), f"{out}/checkpoint")
    return us.read_batches(spark, f"{out}/scored", (
        "upload_id bigint, pos int, user_id string, ts timestamp, amount decimal(18,2), "
        "cluster int, category string"))


def stream_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary requests read as a stream and answered against the stored ledger."""
    out = new_run_dir(spark, "stream_answers")
    stream = rq.request_stream(spark, *stream_source(spark, data_dir, "summary_requests"))
    ledger = read_table(spark, data_dir, "ledger_docs")
    us.run_until_caught_up(stream, rq.answer_batch_writer(ledger, out), f"{out}/checkpoint")
    return rq.answers_so_far(spark, out)
