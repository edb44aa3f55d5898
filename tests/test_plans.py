"""Physical plan shape: one parse per row, pushed filters, partial aggregation, no Python."""

from __future__ import annotations

import tempfile

from tests.conftest import sample
from tickstream.plans import batch, stores
from tickstream.sources.stores import read_bar_store
from tickstream.operators import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_are_parsed_once(spark):
    plan = plan_text(batch.minute_bars(spark, sample("sf0.01")))
    assert plan.count("from_json") == 1
    assert "partial_count" in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_frames_are_parsed_once(spark):
    for job in (batch.frames_to_trades, batch.frames_decode, batch.latest_prices):
        plan = plan_text(job(spark, sample("sf0.01")))
        assert plan.count("from_json") == 1, job.__name__


def test_report_filters_reach_the_scan(spark):
    plan = plan_text(batch.recent_trade_count(spark, sample("sf0.01")))
    assert "EqualTo(symbol,ETHUSD)" in plan and "GreaterThanOrEqual(minute" in plan
    assert "ReadSchema: struct<symbol:string,minute:timestamp,num_transactions:int>" in plan


def test_top_symbols_uses_top_k(spark):
    plan = plan_text(batch.top_symbols_by_volume(spark, sample("sf0.01")))
    assert "TakeOrderedAndProject" in plan


def test_store_reads_prune_partitions(spark):
    store_dir = tempfile.mkdtemp(prefix="plan-")
    stores.bar_backfill(spark, sample("sf0.001"), store_dir)
    bars = read_bar_store(spark, f"{store_dir}/minute_bar_store", "minute")
    df = reports.recent_trade_count(bars, "ETHUSD", 60, "2026-03-12T17:45:30Z")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bar_date" in plan
