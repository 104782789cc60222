"""Model-input preparation queries over the stored price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.operators import align, calendar, prepare
from pricecast.session import new_output_path
from pricecast.sources import sinks, tables


def fill_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-dense closes from each series' first to last stored date."""
    return calendar.fill_calendar(tables.price_store(spark, root).select("series_id", "date", "close"))


def history_gate(spark: SparkSession, root: str, min_days: int = 325, strict: bool = False) -> DataFrame:
    """Pass or reject each series by its calendar-filled history length.

    In ``strict`` mode any rejected series fails instead (``HistoryGateError``).
    """
    gate = calendar.history_gate(tables.price_store(spark, root), min_days)
    if strict:
        calendar.require_history(gate)
    return gate


def recent_history(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """The last n stored rows of each series."""
    return calendar.recent_history(tables.price_store(spark, root), n)


def split_by_ratio(spark: SparkSession, root: str) -> DataFrame:
    """70/15/15 split of each series in date order."""
    return prepare.split_by_ratio(tables.price_store(spark, root))


def split_by_tail(spark: SparkSession, root: str) -> DataFrame:
    """Last 30 rows test, the 200 before validation, the rest train."""
    return prepare.split_by_tail(tables.price_store(spark, root))


def minmax_scale(spark: SparkSession, root: str, params_out: str | None = None,
                 version: str | None = None) -> DataFrame:
    """Closes scaled to the training range; the parameters are stored per series and version."""
    scaled = prepare.minmax_scale(tables.price_store(spark, root))
    sinks.write_table(prepare.scale_parameters(scaled, version), params_out or new_output_path(spark, "scaler"))
    return scaled


def training_windows(spark: SparkSession, root: str) -> DataFrame:
    """Sliding 90-in, 30-out training examples within each series' training split."""
    return prepare.training_windows(tables.price_store(spark, root))


def export_training_sets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Model-ready training, validation and test rows of every series, and their scaler.

    Features are the master table's close, seven as-of macro closes and eight
    indicators. The rows are written partitioned by ``split`` under
    ``out/rows`` and the per-series, per-feature scaling parameters under
    ``out/scaler``; the rows are returned as written.
    """
    # Resolving the output folder also sets the checkpoint folder the lineage cut uses.
    base = (out or new_output_path(spark, "training_sets")).rstrip("/")
    features = align.model_features(tables.price_store(spark, root), tables.bar_feed(spark, root),
                                    tables.instruments(spark, root))
    rows, params = prepare.training_sets(features, align.MODEL_FEATURES)
    sinks.write_table(params, f"{base}/scaler")
    written = sinks.write_table(rows, f"{base}/rows", partition_by=["split"])
    return written.select("series_id", "date", "split", "target", *align.MODEL_FEATURES)


# Reference SQL (DuckDB, tables as views by name) stating what the queries return.

FILL_CALENDAR_SQL = """
WITH span AS (SELECT series_id, min(date) AS lo, max(date) AS hi FROM price_store GROUP BY series_id),
days AS (SELECT series_id, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date FROM span)
SELECT d.series_id, d.date,
       last_value(p.close IGNORE NULLS) OVER (PARTITION BY d.series_id ORDER BY d.date
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
       p.close IS NOT NULL AS is_observed
FROM days d LEFT JOIN price_store p USING (series_id, date)
"""

HISTORY_GATE_SQL = """
SELECT series_id, (max(date) - min(date) + 1)::INT AS calendar_days, (max(date) - min(date) + 1) >= 325 AS ok
FROM price_store GROUP BY series_id
"""

RECENT_HISTORY_SQL = """
SELECT series_id, date, close, (least(n, 30) - rn + 1)::INT AS pos FROM (
  SELECT series_id, date, close,
         row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS rn,
         count(*) OVER (PARTITION BY series_id) AS n
  FROM price_store) r
WHERE rn <= 30
"""

SPLIT_BY_RATIO_SQL = """
SELECT series_id, date, close,
  CASE WHEN rn <= floor(n * 0.7::DOUBLE) THEN 'train'
       WHEN rn <= floor(n * 0.7::DOUBLE) + floor(n * 0.15::DOUBLE) THEN 'validation' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date) AS rn,
             count(*) OVER (PARTITION BY series_id) AS n FROM price_store) r
"""

SPLIT_BY_TAIL_SQL = """
SELECT series_id, date, close,
  CASE WHEN rn <= 30 THEN 'test' WHEN rn <= 230 THEN 'validation' ELSE 'train' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS rn FROM price_store) r
"""

MINMAX_SCALE_SQL = f"""
WITH s AS ({SPLIT_BY_TAIL_SQL}),
r AS (SELECT series_id, min(close) AS lo, max(close) AS hi FROM s WHERE split = 'train' GROUP BY series_id)
SELECT s.series_id, s.date, s.close,
       (s.close - r.lo) / CASE WHEN r.hi = r.lo THEN 1 ELSE r.hi - r.lo END AS scaled, r.lo, r.hi
FROM s JOIN r USING (series_id)
"""

TRAINING_WINDOWS_SQL = f"""
WITH dense AS ({FILL_CALENDAR_SQL}),
split AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS rn FROM dense),
train AS (SELECT series_id, date, close, row_number() OVER (PARTITION BY series_id ORDER BY date) AS pos,
                 count(*) OVER (PARTITION BY series_id) AS n
          FROM split WHERE rn > 230),
w AS (
  SELECT series_id, date, pos, n,
    list(close) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW) AS inputs,
    list(close) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) AS targets
  FROM train)
SELECT series_id, date AS end_date, inputs, targets FROM w WHERE pos >= 90 AND pos + 30 <= n
"""
