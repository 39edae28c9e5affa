"""Summary requests as a stream, answered against a stored ledger."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from msgledger.operators import summary as summ
from msgledger.operators.ledger import write_parquet
from msgledger.streaming.uploads import read_batches

REQUEST_SCHEMA = "request_id bigint, user_id string, timeframe string, requested_at timestamp"
ANSWER_SCHEMA = ("request_id bigint, user_id string, period string, status string, total_sms bigint, "
                 "category_amounts map<string,double>")


def request_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Summary-request files arriving in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


ANSWER_COLUMNS = ["request_id", "user_id", "period", "status", "total_sms", "category_amounts"]


def answer_batch_writer(ledger: DataFrame, out_dir: str, ledger_ts_col: str = "date") -> Callable[[DataFrame, int], None]:
    """Answer each micro-batch of requests; a retried batch overwrites its answers.

    The stored ledger's running totals are computed once, written to ``out_dir``, and shared by
    every micro-batch, so a batch costs work in proportion to its own requests.
    """
    spark = ledger.sparkSession
    running_path = f"{out_dir}/ledger_running_totals/{uuid.uuid4().hex}"
    write_parquet(summ.running_totals(summ.daily_totals(ledger, ledger_ts_col)), running_path)
    running = spark.read.parquet(running_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        answers = summ.answer_requests(batch, None, running=running)
        write_parquet(answers, f"{out_dir}/answers/batch_id={batch_id}", mode="overwrite")

    return write_batch


def answers_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every answer written, one per request_id even if a request was read twice."""
    answers = read_batches(spark, f"{out_dir}/answers", ANSWER_SCHEMA)
    return answers.dropDuplicates(["request_id"]).select(*ANSWER_COLUMNS)
