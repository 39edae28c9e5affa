"""The model jobs end to end at the smallest scale, checked by the laws their results must obey."""

from __future__ import annotations

from pyspark.sql import functions as F

from msgledger.operators.labels import category_lookup, validate_labels
from msgledger.plans import corpus_jobs, upload_jobs
from msgledger.sources.tables import read_table


def test_saved_model_ingest_keeps_per_instant_totals(spark, sf_small):
    with_model = upload_jobs.ingest_uploads_saved_model(spark, sf_small)
    stand_in = upload_jobs.ingest_uploads(spark, sf_small)
    a = with_model.groupBy("user_id", "ts").agg(F.sum("amount").alias("a"), F.sum("n_messages").alias("n"))
    b = stand_in.groupBy("user_id", "ts").agg(F.sum("amount").alias("a"), F.sum("n_messages").alias("n"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_scoring_csv_scan_infers_types(spark, sf_small):
    out = corpus_jobs.scoring_csv_scan(spark, sf_small)
    assert out.columns == ["timestamp", "sender", "content"]
    assert out.count() == read_table(spark, sf_small, "sms_corpus").count()


def test_balanced_features_laws(spark, sf_small):
    import math
    from msgledger.operators.features import BALANCED_AMOUNT_SCALE
    from msgledger.plans import inbox_jobs, text_jobs
    rows = text_jobs.balanced_features(spark, sf_small).collect()
    amounts = {r.sms_id: float(r.amount) for r in inbox_jobs.extract_amount(spark, sf_small).collect()}
    per = {}
    for r in rows:
        per.setdefault(r.sms_id, []).append((r.feature, r.value))
    assert set(per) == set(amounts)
    for sms_id, feats in per.items():
        senders = [v for f, v in feats if f.startswith("sender:")]
        assert senders == [1.0]
        log_amount = [v for f, v in feats if f == "log_amount"]
        assert len(log_amount) == 1
        assert abs(log_amount[0] - math.log1p(amounts[sms_id]) * BALANCED_AMOUNT_SCALE) < 1e-9
        words = [v for f, v in feats if f.startswith("term:")]
        norm = math.sqrt(sum(v * v for v in words))
        assert not words or norm == 0.0 or abs(norm - 1.0) < 1e-9
