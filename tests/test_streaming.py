"""Streams equal batch; a stop and restart, or a replayed micro-batch, changes nothing."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from msgledger.operators import summary as summ
from msgledger.plans import stream_jobs
from msgledger.plans.upload_jobs import ingest, ingested_ledger, stand_in_scorer
from msgledger.sources.tables import read_table, stream_source
from msgledger.streaming import requests as rq
from msgledger.streaming import uploads as us


def _write_parts(df, key, folder, parts):
    """Rows of ``df`` spread over one file per part, as files arriving one after another."""
    bucket = F.pmod(F.xxhash64(key), F.lit(4))
    for i in parts:
        df.filter(bucket == i).coalesce(1).write.parquet(f"{folder}/part={i}")


def _file_stream(spark, folder, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_stream_ledger_survives_restart(spark, sf_small, scratch):
    base = f"{scratch}/stream-{uuid.uuid4().hex}"
    uploads = read_table(spark, sf_small, "sms_uploads")
    scorer = stand_in_scorer(spark, sf_small)
    step = us.ledger_batch_writer(scorer, f"{base}/out")
    # The stream stops after the first files, more files arrive, and it restarts from its checkpoint.
    _write_parts(uploads, "upload_id", f"{base}/in", [0, 1])
    us.run_until_caught_up(_file_stream(spark, f"{base}/in", us.UPLOAD_SCHEMA), step, f"{base}/cp")
    between = us.merged_ledger(spark, f"{base}/out").count()
    _write_parts(uploads, "upload_id", f"{base}/in", [2, 3])
    us.run_until_caught_up(_file_stream(spark, f"{base}/in", us.UPLOAD_SCHEMA), step, f"{base}/cp")
    ingest(spark, uploads, scorer, f"{base}/batch")
    expected = rows_of(ingested_ledger(spark, f"{base}/batch"))
    assert 0 < between < len(expected)
    assert rows_of(us.merged_ledger(spark, f"{base}/out")) == expected
    compacted = us.compact(spark, f"{base}/out", f"{base}/compacted")
    assert rows_of(compacted.drop("month")) == expected


def test_replayed_batch_counts_once(spark, sf_small, scratch):
    base = f"{scratch}/replay-{uuid.uuid4().hex}"
    uploads = read_table(spark, sf_small, "sms_uploads")
    scorer = stand_in_scorer(spark, sf_small)
    step = us.ledger_batch_writer(scorer, base)
    step(uploads, 0)
    once = rows_of(us.merged_ledger(spark, base))
    step(uploads, 0)
    assert rows_of(us.merged_ledger(spark, base)) == once


def test_ingest_rerun_replaces_contribution(spark, sf_small, scratch):
    base = f"{scratch}/ingest-{uuid.uuid4().hex}"
    uploads = read_table(spark, sf_small, "sms_uploads")
    scorer = stand_in_scorer(spark, sf_small)
    half = uploads.filter(F.pmod(F.col("upload_id"), F.lit(2)) == 0)
    # Half of the uploads come first with other bodies, then with their own: their contribution is replaced.
    shifted = half.withColumn("upload_id", F.col("upload_id") + 1).join(half.select("upload_id"), "upload_id", "left_anti")
    ingest(spark, shifted.unionByName(half), scorer, f"{base}/parts")
    ingest(spark, uploads, scorer, f"{base}/parts")
    ingest(spark, shifted.join(uploads, "upload_id", "left_semi"), scorer, f"{base}/parts")
    last = ingest(spark, uploads.limit(50), scorer, f"{base}/parts")
    # A small run writes its own uploads only.
    assert spark.read.parquet(last["contributions"]).select("upload_id").distinct().count() <= 50
    ingest(spark, uploads, scorer, f"{base}/parts")
    extra = shifted.join(uploads, "upload_id", "left_anti")
    ingest(spark, uploads.unionByName(extra), scorer, f"{base}/whole")
    assert rows_of(ingested_ledger(spark, f"{base}/parts")) == rows_of(ingested_ledger(spark, f"{base}/whole"))


def test_a_stopped_ingest_counts_once(spark, sf_small, scratch):
    base = f"{scratch}/stopped-{uuid.uuid4().hex}"
    uploads, scorer = read_table(spark, sf_small, "sms_uploads"), stand_in_scorer(spark, sf_small)

    def broken(messages):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        ingest(spark, uploads, broken, base)
    with pytest.raises(RuntimeError):
        ingested_ledger(spark, base)
    ingest(spark, uploads, scorer, base)
    once = rows_of(ingested_ledger(spark, base))
    change = spark.read.parquet(ingest(spark, uploads, scorer, base)["changes"])
    assert change.count() == 0 and rows_of(ingested_ledger(spark, base)) == once


def test_request_stream_equals_batch_after_restart(spark, sf_small, scratch):
    base = f"{scratch}/requests-{uuid.uuid4().hex}"
    requests = read_table(spark, sf_small, "summary_requests")
    ledger = read_table(spark, sf_small, "ledger_docs")
    step = rq.answer_batch_writer(ledger, f"{base}/out")
    for parts in ([0, 1], [2, 3]):
        _write_parts(requests, "request_id", f"{base}/in", parts)
        us.run_until_caught_up(_file_stream(spark, f"{base}/in", rq.REQUEST_SCHEMA), step, f"{base}/cp")
    # A batch processed twice is answered once per request.
    rq.answer_batch_writer(ledger, f"{base}/out")(requests, 99)
    got = rq.answers_so_far(spark, f"{base}/out")
    assert rows_of(got) == rows_of(summ.answer_requests(requests, ledger))


def test_streams_read_tables_of_many_files(spark, sf_small, scratch):
    folder = f"{scratch}/parts-{uuid.uuid4().hex}"
    for name in ("sms_uploads", "summary_requests", "ledger_docs", "cluster_labels"):
        read_table(spark, sf_small, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (stream_jobs.stream_score_uploads, stream_jobs.stream_summary_requests, stream_jobs.stream_upload_ledger):
        assert job(spark, folder).count() == job(spark, sf_small).count() > 0
    with pytest.raises(FileNotFoundError):
        stream_source(spark, folder, "phone_inbox")
