"""Report queries: horizons, currency conversion, summaries and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.operators import predictions, report, status
from pricecast.session import new_output_path
from pricecast.sources import payloads, sinks, tables


def read_observations(spark: SparkSession, root: str) -> DataFrame:
    """Economic observations from each code's latest usable payload."""
    return payloads.read_observations(tables.econ_payloads(spark, root))


def read_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Currency rates per successful exchange-rate fetch."""
    return payloads.read_fx_rates(tables.fx_payloads(spark, root))


def _fx(spark: SparkSession, root: str) -> DataFrame:
    return payloads.read_fx_rates(tables.fx_payloads(spark, root))


def resolve_horizon(spark: SparkSession, root: str) -> DataFrame:
    """Horizon label and length in days per report request."""
    return report.resolve_horizon(tables.report_requests(spark, root))


def fx_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Latest USD to INR rate at each request's time, or the fallback."""
    return report.fx_with_fallback(tables.report_requests(spark, root), _fx(spark, root))


def convert_price(spark: SparkSession, root: str) -> DataFrame:
    """Each request's latest 30-day forecast in INR for its weight."""
    return report.convert_price(tables.report_requests(spark, root), tables.stored_predictions(spark, root),
                                _fx(spark, root))


def format_report(spark: SparkSession, root: str) -> DataFrame:
    """Converted forecasts as report text."""
    return report.format_report(convert_price(spark, root))


def forecast_summary_by_request(spark: SparkSession, root: str) -> DataFrame:
    """Start, end, change and range of each request's converted forecast."""
    return report.forecast_summary_by_request(convert_price(spark, root))


def forecast_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary of each series' latest stored 30-day forecast."""
    return predictions.forecast_stats(tables.stored_predictions(spark, root))


def predictions_for_horizon(spark: SparkSession, root: str, horizon: str = "30d") -> DataFrame:
    """All stored predictions of one horizon label."""
    return predictions.predictions_for_horizon(tables.stored_predictions(spark, root), horizon)


def price_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Recent history then forecast per series."""
    return report.price_timeline(tables.price_store(spark, root), tables.stored_predictions(spark, root))


def extend_forecast(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Each request's forecast cut or extended to its length by a seeded random walk."""
    return report.extend_forecast(tables.report_requests(spark, root), tables.stored_predictions(spark, root),
                                  tables.price_store(spark, root), seed)


def fallback_moments(spark: SparkSession, root: str) -> DataFrame:
    """Drift and volatility read from each series' latest stored 30-day forecast itself.

    Mean and population deviation of the step-to-step changes of its last 14
    values, each divided by its last value; 0 with under two values or a zero
    last value. Forecast extension uses them when a series has too little price
    history for return moments.
    """
    return report.fallback_moments(report.forecast_base(tables.stored_predictions(spark, root)))


def forecast_report(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Dated, converted forecasts of each request's length."""
    return report.forecast_report(tables.report_requests(spark, root), tables.stored_predictions(spark, root),
                                  tables.price_store(spark, root), _fx(spark, root), seed)


def export_forecast_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each series' latest 30-day blend as one headed CSV (date, ensemble_pred)."""
    rows = predictions.latest_forecast(tables.stored_predictions(spark, root)).select(
        "series_id", "date", "ensemble_pred")
    path = out or new_output_path(spark, "forecast_csv")
    sinks.export_csv_per_series(rows, path, ["date", "ensemble_pred"])
    return sinks.read_csv_exports(spark, path, "date DATE, ensemble_pred DOUBLE, series_id STRING").select(
        "series_id", "date", "ensemble_pred")


def report_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each request's forecast as a CSV of date, forecast price, weight and exchange rate, in date order.

    The files lie under ``{out}/csv``, one per request; the returned rows also tell stored prices from extended ones.
    """
    base = out or new_output_path(spark, "report")
    rows = report.request_prices(tables.report_requests(spark, root), tables.stored_predictions(spark, root),
                                 tables.price_store(spark, root), _fx(spark, root))
    written = sinks.write_table(rows, f"{base}/rows")
    sinks.export_csv_per_series(written, f"{base}/csv", ["date", "forecast_price", "weight_grams", "usd_inr_rate"],
                                key="request_id")
    return written


def freshness_report(spark: SparkSession, root: str) -> DataFrame:
    """One status row per stored series."""
    return status.freshness_report(tables.price_store(spark, root), tables.stored_predictions(spark, root),
                                   tables.run_ledger(spark, root), tables.model_registry(spark, root))


# Reference SQL (DuckDB, tables as views by name) stating what the queries return.

RESOLVE_HORIZON_SQL = """
SELECT request_id,
  CASE WHEN preset = 'custom' THEN '30d' ELSE preset END AS horizon,
  CASE preset WHEN '1d' THEN 1 WHEN '7d' THEN 7 WHEN '30d' THEN 30 WHEN '1y' THEN 365 WHEN '5y' THEN 1825
       WHEN 'custom' THEN least(greatest(365 * coalesce(years, 0) + 30 * coalesce(months, 0) + coalesce(days, 0), 1), 1825)
  END::INT AS days
FROM report_requests
"""

READ_FX_RATES_SQL = """
WITH j AS (SELECT fetch_id, fetched_at, try_cast(body AS JSON) AS b FROM fx_payloads WHERE http_status = 200),
e AS (SELECT fetch_id, fetched_at, b->>'base' AS base, unnest(json_keys(b->'rates')) AS currency, b
      FROM j WHERE json_type(b->'rates') = 'OBJECT')
SELECT fetch_id, currency, fetched_at, base, (b->'rates'->>currency)::DOUBLE AS rate FROM e
WHERE json_type(b->'rates'->currency) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
"""

READ_OBSERVATIONS_SQL = """
WITH j AS (
  SELECT series_code, payload_id, fetched_at, try_cast(body AS JSON) AS b FROM econ_payloads WHERE http_status = 200),
u AS (
  SELECT * FROM j WHERE json_type(b->'observations') = 'ARRAY' AND json_array_length(b->'observations') > 0
  QUALIFY row_number() OVER (PARTITION BY series_code ORDER BY fetched_at DESC, payload_id DESC) = 1),
o AS (SELECT series_code, payload_id, unnest(from_json(b->'observations', '[{"date":"VARCHAR","value":"VARCHAR"}]')) AS ob
      FROM u),
t AS (
  SELECT series_code, payload_id,
    CASE WHEN regexp_full_match(ob.date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(ob.date, '%Y-%m-%d')::DATE END AS date,
    try_cast(ob.value AS DOUBLE) AS v FROM o)
SELECT series_code, date, payload_id, CASE WHEN NOT isnan(v) AND NOT isinf(v) THEN v END AS value,
  CASE WHEN NOT isnan(v) AND NOT isinf(v) THEN v END AS open, CASE WHEN NOT isnan(v) AND NOT isinf(v) THEN v END AS high,
  CASE WHEN NOT isnan(v) AND NOT isinf(v) THEN v END AS low, CASE WHEN NOT isnan(v) AND NOT isinf(v) THEN v END AS close,
  0::BIGINT AS volume
FROM t WHERE date >= DATE '2000-01-01'
"""

FX_WITH_FALLBACK_SQL = f"""
WITH inr AS (SELECT fetch_id, fetched_at, rate FROM ({READ_FX_RATES_SQL}) f WHERE currency = 'INR'),
m AS (
  SELECT r.request_id, i.rate FROM report_requests r LEFT JOIN inr i ON i.fetched_at <= r.requested_at
  QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY i.fetched_at DESC NULLS LAST, i.fetch_id DESC) = 1)
SELECT request_id, coalesce(rate, 83.0) AS usd_inr_rate, rate IS NULL AS is_fallback FROM m
"""

LATEST_30D_SQL = """
SELECT * FROM stored_predictions WHERE horizon = '30d'
QUALIFY origin_date = max(origin_date) OVER (PARTITION BY series_id)
"""

FALLBACK_MOMENTS_SQL = f"""
WITH b AS (SELECT series_id, ensemble_pred AS value,
                  row_number() OVER (PARTITION BY series_id ORDER BY date) AS step
           FROM ({LATEST_30D_SQL}) p WHERE ensemble_pred IS NOT NULL),
t AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY step DESC) <= 14),
d AS (SELECT series_id,
             (value - lag(value) OVER (PARTITION BY series_id ORDER BY step))
               / nullif(last_value(value) OVER (PARTITION BY series_id ORDER BY step
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS r
      FROM t)
SELECT series_id, coalesce(avg(r), 0.0) AS mu, coalesce(stddev_pop(r), 0.0) AS sigma FROM d GROUP BY series_id
"""

CONVERT_PRICE_SQL = f"""
SELECT r.request_id, p.date, p.ensemble_pred / 31.1035 * f.usd_inr_rate * w.weight_grams AS price_local,
       f.usd_inr_rate AS rate, w.weight_grams
FROM report_requests r
JOIN ({FX_WITH_FALLBACK_SQL}) f USING (request_id)
JOIN (SELECT request_id, least(greatest(coalesce(weight_grams, 8.0), 0.1), 1000.0) AS weight_grams
      FROM report_requests) w USING (request_id)
JOIN ({LATEST_30D_SQL}) p ON p.series_id = r.series_id
"""

FORMAT_REPORT_SQL = f"""
SELECT request_id, strftime(date, '%Y-%m-%d') AS date_text, '₹' || format('{{:,.2f}}', round(price_local, 2)) AS amount_text
FROM ({CONVERT_PRICE_SQL}) c WHERE price_local IS NOT NULL
"""

FORECAST_SUMMARY_BY_REQUEST_SQL = f"""
SELECT request_id, arg_min(price_local, date) AS first, arg_max(price_local, date) AS last,
  arg_max(price_local, date) - arg_min(price_local, date) AS change,
  CASE WHEN arg_min(price_local, date) = 0 THEN 0.0
       ELSE 100 * (arg_max(price_local, date) - arg_min(price_local, date)) / arg_min(price_local, date) END AS pct_change,
  min(price_local) AS min, max(price_local) AS max, count(*) AS n
FROM ({CONVERT_PRICE_SQL}) c WHERE price_local IS NOT NULL GROUP BY request_id
"""

FORECAST_STATS_SQL = f"""
SELECT series_id, max(origin_date) AS origin_date, arg_min(ensemble_pred, date) AS first,
  arg_max(ensemble_pred, date) AS last, arg_max(ensemble_pred, date) - arg_min(ensemble_pred, date) AS change,
  CASE WHEN arg_min(ensemble_pred, date) = 0 THEN 0.0
       ELSE 100 * (arg_max(ensemble_pred, date) - arg_min(ensemble_pred, date)) / arg_min(ensemble_pred, date) END
    AS pct_change,
  avg(ensemble_pred) AS mean, min(ensemble_pred) AS min, max(ensemble_pred) AS max
FROM ({LATEST_30D_SQL}) p WHERE ensemble_pred IS NOT NULL GROUP BY series_id
"""

PREDICTIONS_FOR_HORIZON_SQL = """
SELECT series_id, date, origin_date, ensemble_pred FROM stored_predictions WHERE horizon = '30d'
"""

PRICE_TIMELINE_SQL = f"""
WITH f AS (SELECT * FROM ({LATEST_30D_SQL}) p WHERE ensemble_pred IS NOT NULL),
h AS (SELECT series_id, date, close FROM price_store WHERE series_id IN (SELECT series_id FROM f)
      QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date DESC) <= 730),
l AS (SELECT series_id, max(date) AS date, arg_max(close, date) AS value FROM h GROUP BY series_id)
SELECT series_id, 'history' AS segment, date, close AS value FROM h
UNION ALL SELECT series_id, 'forecast', date, value FROM l
UNION ALL SELECT series_id, 'forecast', date, ensemble_pred FROM f WHERE series_id IN (SELECT series_id FROM l)
"""

EXPORT_FORECAST_CSV_SQL = f"""
SELECT series_id, date, ensemble_pred FROM ({LATEST_30D_SQL}) p WHERE ensemble_pred IS NOT NULL
"""

FRESHNESS_REPORT_SQL = """
WITH p AS (SELECT series_id, max(date) AS latest_price_date FROM price_store GROUP BY series_id),
s AS (SELECT series_id, max(origin_date) AS latest_origin, max(date) AS latest_target FROM stored_predictions
      GROUP BY series_id),
r AS (SELECT series_id, status, model_version FROM run_ledger WHERE series_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY started_at DESC, run_id DESC) = 1),
a AS (SELECT series_id, CASE WHEN count(*) = 1 THEN max(version) END AS version FROM model_registry
      WHERE model_name = 'trained' AND is_active GROUP BY series_id)
SELECT p.series_id, p.latest_price_date, s.latest_origin, s.latest_target, r.status AS last_status,
  coalesce(nullif(r.model_version, ''), a.version, 'N/A') AS model_version, coalesce(r.status = 'failed', false) AS stale
FROM p LEFT JOIN s USING (series_id) LEFT JOIN r USING (series_id) LEFT JOIN a USING (series_id)
"""
