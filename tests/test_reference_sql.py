"""Every job with reference SQL returns the same rows as the SQL, on clean and on odd tables."""

from __future__ import annotations

import json
import os

import pytest

from compare import assert_same, duck, sql_rows
from msgledger.plans import (corpus_jobs, inbox_jobs, label_jobs, ledger_jobs, stream_jobs,
                             text_jobs, upload_jobs)

CASES = [
    (text_jobs.tokenize_words, text_jobs.WORD_TOKENS_SQL),
    (text_jobs.tokenize_separators, text_jobs.SEPARATOR_TOKENS_SQL),
    (text_jobs.remove_stop_words, text_jobs.STOP_WORD_FREE_TOKENS_SQL),
    (text_jobs.term_vocabulary, text_jobs.VOCABULARY_SQL),
    (text_jobs.term_counts, text_jobs.TERM_COUNTS_SQL),
    (text_jobs.tfidf_weights, text_jobs.TFIDF_WEIGHTS_SQL),
    (text_jobs.sender_index, text_jobs.SENDER_RANKS_SQL),
    (corpus_jobs.null_profile_corpus, corpus_jobs.CORPUS_NULL_PROFILE_SQL),
    (corpus_jobs.null_profile_prepared, corpus_jobs.PREPARED_NULL_PROFILE_SQL),
    (corpus_jobs.null_fill_content, corpus_jobs.FILLED_CORPUS_SQL),
    (corpus_jobs.transaction_filter, corpus_jobs.TRANSACTION_ROWS_SQL),
    (corpus_jobs.transaction_filter_any_case, corpus_jobs.TRANSACTION_ROWS_ANY_CASE_SQL),
    (corpus_jobs.transaction_export, corpus_jobs.TRANSACTION_EXPORT_SQL),
    (corpus_jobs.corpus_csv_roundtrip, corpus_jobs.CORPUS_ROUNDTRIP_SQL),
    (corpus_jobs.parse_corpus_times, corpus_jobs.CORPUS_TIMES_SQL),
    (inbox_jobs.extract_amount, inbox_jobs.AMOUNT_SQL),
    (inbox_jobs.extract_amount_corrected, inbox_jobs.CORRECTED_AMOUNT_SQL),
    (inbox_jobs.decode_inbox_times, inbox_jobs.INBOX_TIMES_SQL),
    (inbox_jobs.score_fixed_centres, inbox_jobs.STAND_IN_SCORES_SQL),
    (inbox_jobs.score_transactions_only, inbox_jobs.TRANSACTION_SCORES_SQL),
    (inbox_jobs.rebuild_ledger_from_inbox, inbox_jobs.REBUILT_LEDGER_SQL),
    (inbox_jobs.new_messages, inbox_jobs.NEW_MESSAGES_SQL),
    (inbox_jobs.chronological_order, inbox_jobs.CHRONOLOGICAL_SQL),
    (inbox_jobs.advance_cursors, inbox_jobs.ADVANCED_CURSORS_SQL),
    (inbox_jobs.sync_inbox_uploads, inbox_jobs.NEXT_UPLOADS_SQL),
    (inbox_jobs.preview_scored, inbox_jobs.PREVIEW_SQL),
    (inbox_jobs.scored_results_export, inbox_jobs.SCORED_EXPORT_SQL),
    (inbox_jobs.cluster_examples, inbox_jobs.CLUSTER_EXAMPLES_SQL),
    (inbox_jobs.build_label_table, inbox_jobs.LABEL_TABLE_SQL),
    (inbox_jobs.unlabelled_clusters, inbox_jobs.UNLABELLED_SQL),
    (label_jobs.validate_label_table, label_jobs.VALIDATED_LABELS_SQL),
    (label_jobs.category_lookup, label_jobs.CATEGORY_LOOKUP_SQL),
    (label_jobs.label_csv_roundtrip, label_jobs.LABEL_ROUNDTRIP_SQL),
    (ledger_jobs.period_bounds, ledger_jobs.PERIOD_BOUNDS_SQL),
    (ledger_jobs.period_filter, ledger_jobs.PERIOD_FILTER_SQL),
    (ledger_jobs.category_totals, ledger_jobs.CATEGORY_TOTALS_SQL),
    (ledger_jobs.ledger_dedupe, ledger_jobs.LEDGER_DEDUPE_SQL),
    (ledger_jobs.ledger_monthly_totals, ledger_jobs.MONTHLY_TOTALS_SQL),
    (ledger_jobs.answer_summary_requests, ledger_jobs.ANSWERS_SQL),
    (ledger_jobs.answer_requests_after_ingest, ledger_jobs.ANSWERS_AFTER_INGEST_SQL),
    (ledger_jobs.user_summary, ledger_jobs.USER_SUMMARY_SQL),
    (ledger_jobs.summary_lines, ledger_jobs.SUMMARY_LINES_SQL),
    (ledger_jobs.ledger_upsert, upload_jobs.MERGED_LEDGER_SQL),
    (upload_jobs.upload_unnest, upload_jobs.UPLOAD_MESSAGES_SQL),
    (upload_jobs.upload_rejects, upload_jobs.UPLOAD_REJECTS_SQL),
    (upload_jobs.upload_status, upload_jobs.UPLOAD_STATUS_SQL),
    (upload_jobs.ingest_uploads, upload_jobs.UPLOAD_LEDGER_SQL),
    (upload_jobs.correct_resent_uploads, upload_jobs.RESENT_SQL),
    (stream_jobs.stream_upload_ledger, upload_jobs.UPLOAD_LEDGER_SQL),
    (stream_jobs.ledger_compaction, upload_jobs.UPLOAD_LEDGER_BY_MONTH_SQL),
    (stream_jobs.stream_score_uploads, upload_jobs.SCORED_UPLOADS_SQL),
    (stream_jobs.stream_summary_requests, ledger_jobs.ANSWERS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_summary_json_documents_match_after_parsing(spark, folder):
    got = {r.request_id: json.loads(r.summary)
           for r in ledger_jobs.summary_json(spark, folder).collect()}
    _, rows = sql_rows(duck(folder), ledger_jobs.SUMMARY_JSON_SQL)
    expected = {rid: json.loads(doc) for rid, doc in rows}
    assert got.keys() == expected.keys()
    for rid, doc in expected.items():
        g = got[rid]
        assert g["totalSMS"] == doc["totalSMS"] and g["lastUpdated"] == doc["lastUpdated"]
        assert g["aggregate"]["period"] == doc["aggregate"]["period"]
        ga, ea = g["aggregate"]["categoryAmounts"], doc["aggregate"]["categoryAmounts"]
        assert ga.keys() == ea.keys()
        assert all(abs(ga[k] - ea[k]) < 1e-6 for k in ea)
