"""Plan checks: no Python in the hot path, broadcast lookups, filters reaching the Parquet scan."""

from __future__ import annotations

import datetime as dt

from msgledger.operators import summary as summ
from msgledger.plans import inbox_jobs, ledger_jobs
from msgledger.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_python_and_broadcasts_the_lookup(spark, sf_small):
    plan = _plan(inbox_jobs.score_fixed_centres(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_period_filter_reaches_the_scan(spark, sf_small):
    df = summ.period_filter(read_table(spark, sf_small, "ledger_docs"), dt.date(2025, 1, 20), "month")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan


def test_category_totals_prunes_columns(spark, sf_small):
    plan = _plan(ledger_jobs.category_totals(spark, sf_small))
    assert "ReadSchema: struct<user_id:string,date:timestamp,category:string,amount:double>" in plan
    assert "doc_id" not in plan.split("ReadSchema")[1].split("\n")[0]
