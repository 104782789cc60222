"""Physical-plan checks: no row-at-a-time Python, partitioned windows, pruned scans."""

from __future__ import annotations

import inspect
import re

import pytest

from pricecast.plans import bars, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_key_collapses_before_shuffle(spark, sf001):
    # Repeated deliveries are reduced map-side (partial aggregate) before the exchange.
    plan = _plan(bars.valid_bars(spark, sf001))
    assert "partial_max_by" in plan


def test_clean_bars_dedupe_is_a_hash_aggregate(spark, sf001):
    plan = _plan(bars.valid_bars(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_daily_cut_runs_before_the_dedupe(spark, sf001):
    import datetime as dt

    from pricecast.plans.store import new_clean_bars
    from pricecast.sources import tables

    stored = tables.price_store(spark, sf001)
    plan = new_clean_bars(tables.bar_feed(spark, sf001), stored, dt.date(2026, 12, 31))._jdf.queryExecution() \
        .optimizedPlan().toString()
    lines = plan.splitlines()
    first_aggregate = next(i for i, line in enumerate(lines) if "Aggregate [series_id" in line and "max_by" in line)
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    assert join > first_aggregate  # printed below the aggregate, so it runs first


def test_latest_origin_is_not_a_whole_series_window(spark, sf001):
    plan = _plan(reports.forecast_stats(spark, sf001))
    assert not re.search(r"Window \[max\(origin_date", plan)


def test_indicator_table_needs_no_python_and_one_exchange(spark, sf001):
    from pricecast.operators.indicators import close_indicator_table, indicator_table
    from pricecast.sources.tables import price_store

    for table in (indicator_table, close_indicator_table):
        plan = _plan(table(price_store(spark, sf001)))
        assert plan.count("Exchange") == 1 and "Python" not in plan and "Pandas" not in plan
