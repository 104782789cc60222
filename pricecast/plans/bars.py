"""Queries over the landed bar feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricecast.operators import calendar, ingest
from pricecast.sources import bars, tables


def normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed bar deliveries with a real trading date; NaN as NULL; repeats kept."""
    return bars.normalize_bars(tables.bar_feed(spark, root))


def dedupe_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """The last delivery of each (series, trading date), values as delivered."""
    return bars.latest_deliveries(tables.bar_feed(spark, root))


def valid_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean OHLCV bars: last delivery, a close present, whole volume."""
    return bars.valid_bars(tables.bar_feed(spark, root))


def read_bars(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 12, 31),
              start: dt.date | None = None, end: dt.date | None = None, period_years: int = 5) -> DataFrame:
    """Clean bars of a date range, or the trailing period before ``as_of``; empty is an error."""
    clean = bars.valid_bars(tables.bar_feed(spark, root))
    return bars.read_bars(clean, as_of, start, end, period_years)


def close_history(spark: SparkSession, root: str) -> DataFrame:
    """Close-only history from 2000 with empty macro columns, missing closes kept."""
    return bars.close_history(tables.bar_feed(spark, root))


def model_series(spark: SparkSession, root: str) -> DataFrame:
    """Finite closes ready for forecasting; no usable row is an error."""
    return bars.model_series(tables.bar_feed(spark, root))


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """Row count and date span of each series' clean bars."""
    return ingest.coverage(bars.valid_bars(tables.bar_feed(spark, root)))


def find_gaps(spark: SparkSession, root: str, max_days: int = 4) -> DataFrame:
    """Gaps of more than ``max_days`` calendar days between consecutive clean bars."""
    return ingest.find_gaps(bars.valid_bars(tables.bar_feed(spark, root)), max_days)


def feed_quality(spark: SparkSession, root: str, late_days: int = 7) -> DataFrame:
    """Copies, junk dates, re-deliveries, corrections, missing closes and late arrivals per series and source."""
    return bars.feed_quality(tables.bar_feed(spark, root), late_days)


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Last deliveries with missing prices filled forward, then backward."""
    latest = bars.latest_deliveries(tables.bar_feed(spark, root), ("open", "high", "low", "close"))
    return calendar.fill_missing(latest)


# Reference SQL (DuckDB, tables as views by name) stating what the queries return.

NORMALIZED_BARS_SQL = r"""
SELECT series_id,
       CASE WHEN regexp_full_match(substr(trim(price_date), 1, 10), '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(substr(trim(price_date), 1, 10), '%Y-%m-%d')::DATE END AS date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       coalesce(CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END,
                CASE WHEN isnan(close) THEN NULL ELSE close END) AS adj_close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       source, ingest_seq, landed_at
FROM bar_feed
WHERE date IS NOT NULL
"""

LATEST_DELIVERIES_SQL = f"""
SELECT * FROM ({NORMALIZED_BARS_SQL}) n
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY ingest_seq DESC) = 1
"""

VALID_BARS_SQL = f"""
SELECT series_id, date, open, high, low, close, trunc(volume)::BIGINT AS volume
FROM ({LATEST_DELIVERIES_SQL}) d
WHERE close IS NOT NULL
"""

READ_BARS_SQL = f"""
SELECT * FROM ({VALID_BARS_SQL}) v
WHERE date >= DATE '2021-12-31' AND date < DATE '2027-01-01'
"""

CLOSE_HISTORY_SQL = f"""
SELECT series_id, date, close, NULL::DOUBLE AS usd_index, NULL::DOUBLE AS fx_inr
FROM ({LATEST_DELIVERIES_SQL}) d
WHERE date >= DATE '2000-01-01'
"""

MODEL_SERIES_SQL = f"""
SELECT series_id, date, close FROM ({LATEST_DELIVERIES_SQL}) d
WHERE close IS NOT NULL AND NOT isinf(close)
"""

COVERAGE_SQL = f"""
SELECT series_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM ({VALID_BARS_SQL}) v GROUP BY series_id
"""

FIND_GAPS_SQL = f"""
SELECT * FROM (
  SELECT series_id, date AS gap_start, lead(date) OVER (PARTITION BY series_id ORDER BY date) AS gap_end,
         (lead(date) OVER (PARTITION BY series_id ORDER BY date) - date)::INT AS days
  FROM ({VALID_BARS_SQL}) v) g
WHERE days > 4
"""

FILL_MISSING_SQL = f"""
SELECT series_id, date,
  coalesce(last_value(open IGNORE NULLS) OVER w, first_value(open IGNORE NULLS) OVER f) AS open,
  coalesce(last_value(high IGNORE NULLS) OVER w, first_value(high IGNORE NULLS) OVER f) AS high,
  coalesce(last_value(low IGNORE NULLS) OVER w, first_value(low IGNORE NULLS) OVER f) AS low,
  coalesce(last_value(close IGNORE NULLS) OVER w, first_value(close IGNORE NULLS) OVER f) AS close
FROM ({LATEST_DELIVERIES_SQL}) d
WINDOW w AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       f AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

FEED_QUALITY_SQL = r"""
WITH d AS (
  SELECT series_id, source, ingest_seq, count(*) AS copies,
         any_value(CASE WHEN regexp_full_match(substr(trim(price_date), 1, 10), '\d{4}-\d{2}-\d{2}')
                        THEN try_strptime(substr(trim(price_date), 1, 10), '%Y-%m-%d')::DATE END) AS date,
         any_value(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close,
         any_value(landed_at) AS landed_at
  FROM bar_feed GROUP BY series_id, source, ingest_seq),
b AS (
  SELECT series_id, source, date, count(*) AS deliveries, sum(copies) AS rows,
         count(DISTINCT close) AS closes, count(*) FILTER (WHERE close IS NULL) AS missing,
         count(*) FILTER (WHERE datediff('day', date, landed_at::DATE) > 7) AS late
  FROM d GROUP BY series_id, source, date)
SELECT series_id, source, sum(rows)::BIGINT AS rows, (sum(rows) - sum(deliveries))::BIGINT AS repeated_rows,
       sum(deliveries)::BIGINT AS deliveries,
       coalesce(sum(deliveries) FILTER (WHERE date IS NULL), 0)::BIGINT AS unparsed_dates,
       count(date) AS bars,
       coalesce(sum(deliveries - 1) FILTER (WHERE date IS NOT NULL), 0)::BIGINT AS redeliveries,
       count(*) FILTER (WHERE date IS NOT NULL AND closes > 1) AS corrected_bars,
       coalesce(sum(missing) FILTER (WHERE date IS NOT NULL), 0)::BIGINT AS missing_close,
       coalesce(sum(late) FILTER (WHERE date IS NOT NULL), 0)::BIGINT AS late_deliveries,
       min(date) AS first_date, max(date) AS last_date
FROM b GROUP BY series_id, source
"""

