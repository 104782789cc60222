"""Queries over member forecasts and the stored prediction table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import members, predictions
from pricecast.plans.bars import MODEL_SERIES_SQL
from pricecast.session import new_output_path
from pricecast.sources import bars, sinks, tables


def _members(spark: SparkSession, root: str) -> DataFrame:
    return tables.member_forecasts(spark, root)


def sample_mean_path(spark: SparkSession, root: str) -> DataFrame:
    """The pretrained model's mean path per series, origin and step."""
    return members.sample_mean_path(_members(spark, root))


def sample_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median, min and max of pretrained values per day, week and month horizon."""
    return members.sample_summary(_members(spark, root))


def forecast_gate(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each series' member forecasts per origin."""
    return members.forecast_gate(_members(spark, root))


def blend_forecasts(spark: SparkSession, root: str, wc: float = 0.5, wn: float = 0.5) -> DataFrame:
    """Step-by-step blend of the two member paths with fallbacks and filling."""
    return members.blend_forecasts(_members(spark, root), wc, wn)


def horizon_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Blends over the first 1, 7 and 30 steps with horizon weights."""
    return members.horizon_ensemble(_members(spark, root))


def prediction_rows(spark: SparkSession, root: str, model_version: str = "dev") -> DataFrame:
    """38 dated prediction rows per accepted series and origin."""
    return members.prediction_rows(_members(spark, root), model_version)


def upsert_predictions(spark: SparkSession, root: str, model_version: str = "dev",
                       out: str | None = None) -> DataFrame:
    """The stored prediction table after merging the new rows, written to a new location."""
    rows = members.prediction_rows(_members(spark, root), model_version)
    merged = predictions.upsert_predictions(tables.stored_predictions(spark, root), rows)
    return sinks.write_table(merged, out or new_output_path(spark, "predictions"))


def reweight_ensemble(spark: SparkSession, root: str, horizon: str = "30d", k: float = 0.5,
                      out: str | None = None) -> DataFrame:
    """One horizon's blend rewritten with a new pretrained weight; the table is stored."""
    stored = tables.stored_predictions(spark, root)
    table = sinks.write_table(predictions.reweight_ensemble(stored, horizon, k),
                              out or new_output_path(spark, "predictions"))
    return table.select("prediction_id", "series_id", "date", "horizon", "ensemble_pred")


def pad_forecast(spark: SparkSession, root: str, h: int = 30) -> DataFrame:
    """The trained path cut or padded to h steps."""
    return members.pad_forecast(_members(spark, root), h)


def horizon_slices(spark: SparkSession, root: str) -> DataFrame:
    """The trained path's first 1, 7 and 30 steps."""
    return members.horizon_slices(_members(spark, root))


def archive_forecast(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Pretrained mean paths as one vector per horizon, appended to the archive table."""
    rows = members.archive_vectors(_members(spark, root))
    path = target or new_output_path(spark, "forecast_archive")
    run_timestamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    written, _ = sinks.append_rows(spark, sinks.archive_with_timestamp(rows, run_timestamp), path)
    # This run's rows, read back rather than recomputed.
    return written.where(F.col("run_timestamp") == F.lit(run_timestamp)).drop("run_timestamp")


def prediction_bands(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The band in which 80% of the pretrained samples lie at each step, and how often such bands had held the actual close by then."""
    closes = bars.model_series(tables.bar_feed(spark, root), require_rows=False)
    bands = sinks.write_table(members.prediction_bands(_members(spark, root), closes), out or new_output_path(spark, "prediction-bands"))
    return members.with_past_coverage(bands).select("series_id", "origin_date", "step", "date", "low", "mid", "high", "actual", "inside", "past_coverage")


# Reference SQL (DuckDB, tables as views by name) stating what the queries return.

_FINITE = "(value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value))"

UNIQUE_MEMBERS_SQL = """
SELECT DISTINCT series_id, model, origin_date, sample_id, step, value FROM member_forecasts
"""

MEMBER_STEPS_SQL = f"""
SELECT series_id, origin_date, step,
  CASE WHEN count(*) FILTER (WHERE model = 'pretrained' AND NOT {_FINITE}) = 0
       THEN avg(value) FILTER (WHERE model = 'pretrained') END AS pre,
  count(sample_id) FILTER (WHERE model = 'pretrained') AS n_samples,
  max(CASE WHEN model = 'trained' AND {_FINITE} THEN value END) AS tr
FROM ({UNIQUE_MEMBERS_SQL}) u
GROUP BY series_id, origin_date, step
"""

SAMPLE_MEAN_PATH_SQL = f"""
SELECT series_id, origin_date, step,
  CASE WHEN count(*) FILTER (WHERE NOT {_FINITE}) = 0 THEN avg(value) END AS value,
  count(DISTINCT sample_id) AS n_samples
FROM ({UNIQUE_MEMBERS_SQL}) u WHERE model = 'pretrained'
GROUP BY series_id, origin_date, step
"""

SAMPLE_SUMMARY_SQL = f"""
SELECT series_id, origin_date, horizon, avg(value) AS mean, median(value) AS median, min(value) AS min,
       max(value) AS max
FROM ({UNIQUE_MEMBERS_SQL}) u
JOIN (VALUES ('day', 1), ('week', 7), ('month', 30)) h(horizon, d) ON u.step BETWEEN 1 AND h.d
WHERE model = 'pretrained' AND {_FINITE}
GROUP BY series_id, origin_date, horizon
"""

COMPLETE_PATHS_SQL = f"""
SELECT series_id, origin_date, model, sample_id, count(*) FILTER (WHERE step BETWEEN 1 AND 30 AND {_FINITE}) = 30 AS complete
FROM ({UNIQUE_MEMBERS_SQL}) u GROUP BY series_id, origin_date, model, sample_id
"""

FORECAST_GATE_SQL = f"""
SELECT series_id, origin_date,
  count(*) FILTER (WHERE model = 'trained') > 0
  AND count(*) FILTER (WHERE model = 'trained' AND NOT complete) = 0
  AND count(*) FILTER (WHERE model = 'pretrained' AND complete) > 0 AS ok
FROM ({COMPLETE_PATHS_SQL}) paths GROUP BY series_id, origin_date
"""

ACCEPTED_STEPS_SQL = f"""
SELECT u.series_id, u.origin_date, u.step, avg(u.value) FILTER (WHERE u.model = 'pretrained') AS pre,
       max(u.value) FILTER (WHERE u.model = 'trained') AS tr
FROM ({UNIQUE_MEMBERS_SQL}) u
JOIN ({COMPLETE_PATHS_SQL}) p ON p.complete AND p.series_id = u.series_id AND p.origin_date = u.origin_date
  AND p.model = u.model AND p.sample_id IS NOT DISTINCT FROM u.sample_id
JOIN ({FORECAST_GATE_SQL}) g ON g.ok AND g.series_id = u.series_id AND g.origin_date = u.origin_date
WHERE u.step BETWEEN 1 AND 30
GROUP BY u.series_id, u.origin_date, u.step
"""

BLEND_FORECASTS_SQL = f"""
WITH ms AS (SELECT * FROM ({MEMBER_STEPS_SQL}) m WHERE step >= 1),
last AS (SELECT series_id, origin_date, max(step) AS l FROM ms GROUP BY series_id, origin_date),
grid AS (SELECT series_id, origin_date, unnest(range(1, l + 1)) AS step FROM last),
raw AS (
  SELECT g.series_id, g.origin_date, g.step, coalesce(0.5 * ms.pre + 0.5 * ms.tr, ms.pre, ms.tr) AS v
  FROM grid g LEFT JOIN ms USING (series_id, origin_date, step))
SELECT series_id, origin_date, step,
  coalesce(v,
    last_value(v IGNORE NULLS) OVER (PARTITION BY series_id, origin_date ORDER BY step
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(v IGNORE NULLS) OVER (PARTITION BY series_id, origin_date ORDER BY step
                                      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
FROM raw
"""

_ACCEPTED_WEIGHTED = f"""
SELECT ms.*, w.horizon, w.wc, w.wn
FROM ({ACCEPTED_STEPS_SQL}) ms
JOIN (VALUES ('1d', 1, 0.7, 0.3), ('7d', 7, 0.6, 0.4), ('30d', 30, 0.5, 0.5)) w(horizon, days, wc, wn)
  ON ms.step BETWEEN 1 AND w.days
"""

HORIZON_ENSEMBLE_SQL = f"""
SELECT series_id, origin_date, horizon, step, wc * pre + wn * tr AS value FROM ({_ACCEPTED_WEIGHTED}) a
"""

PREDICTION_ROWS_SQL = f"""
SELECT series_id, (origin_date + step::INT) AS date, horizon, origin_date,
       round(pre, 4) AS pretrained_pred, round(tr, 4) AS trained_pred,
       round(wc * pre + wn * tr, 4) AS ensemble_pred, 'dev' AS model_version
FROM ({_ACCEPTED_WEIGHTED}) a
"""

UPSERT_PREDICTIONS_SQL = f"""
WITH n AS (
  SELECT * FROM ({PREDICTION_ROWS_SQL}) p
  QUALIFY row_number() OVER (PARTITION BY series_id, date, horizon ORDER BY origin_date DESC) = 1)
SELECT series_id, date, horizon, origin_date, pretrained_pred, trained_pred, ensemble_pred, model_version
FROM stored_predictions s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.series_id = s.series_id AND n.date = s.date AND n.horizon = s.horizon)
UNION ALL SELECT * FROM n
"""

REWEIGHT_ENSEMBLE_SQL = """
SELECT prediction_id, series_id, date, horizon,
  CASE WHEN horizon = '30d' THEN round(0.5 * pretrained_pred + 0.5 * trained_pred, 2) ELSE ensemble_pred END
    AS ensemble_pred
FROM stored_predictions
"""

PAD_FORECAST_SQL = f"""
WITH tr AS (
  SELECT DISTINCT series_id, origin_date, step, CASE WHEN {_FINITE} THEN value END AS v
  FROM member_forecasts WHERE model = 'trained' AND step >= 1),
grid AS (SELECT series_id, origin_date, unnest(range(1, 31)) AS step FROM (SELECT DISTINCT series_id, origin_date FROM tr) p)
SELECT g.series_id, g.origin_date, g.step,
  last_value(tr.v IGNORE NULLS) OVER (PARTITION BY g.series_id, g.origin_date ORDER BY g.step
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM grid g LEFT JOIN tr USING (series_id, origin_date, step)
"""

HORIZON_SLICES_SQL = f"""
SELECT series_id, origin_date, horizon, step, value
FROM ({UNIQUE_MEMBERS_SQL}) u
JOIN (VALUES ('next_day', 1), ('next_week', 7), ('next_month', 30)) h(horizon, d) ON u.step BETWEEN 1 AND h.d
WHERE model = 'trained'
"""

ARCHIVE_FORECAST_SQL = f"""
WITH p AS (SELECT * FROM ({SAMPLE_MEAN_PATH_SQL}) m WHERE step >= 1)
SELECT series_id, origin_date, horizon,
       coalesce(list(value ORDER BY step) FILTER (WHERE step <= d), []::DOUBLE[]) AS forecast
FROM p CROSS JOIN (VALUES ('day', 1), ('week', 7), ('month', 30)) h(horizon, d)
GROUP BY series_id, origin_date, horizon
"""

PREDICTION_BANDS_SQL = f"""
WITH sample AS (SELECT DISTINCT series_id, origin_date, sample_id, step, value FROM member_forecasts WHERE model = 'pretrained' AND step BETWEEN 1 AND 30),
whole AS (SELECT series_id, origin_date, sample_id FROM sample WHERE isfinite(value) GROUP BY ALL HAVING count(*) = 30),
band AS (
  SELECT s.series_id, s.origin_date, s.step, quantile_cont(s.value, [0.1, 0.5, 0.9]) AS q
  FROM sample s JOIN whole w ON w.series_id = s.series_id AND w.origin_date = s.origin_date AND w.sample_id IS NOT DISTINCT FROM s.sample_id
  GROUP BY s.series_id, s.origin_date, s.step),
dated AS (
  SELECT b.series_id, b.origin_date, b.step, b.origin_date + b.step AS date, q[1] AS low, q[2] AS mid, q[3] AS high, c.close AS actual,
         c.close BETWEEN q[1] AND q[3] AS inside
  FROM band b LEFT JOIN ({MODEL_SERIES_SQL}) c ON c.series_id = b.series_id AND c.date = b.origin_date + b.step)
SELECT *, (SELECT avg(p.inside::INT) FROM dated p WHERE p.step = d.step AND p.actual IS NOT NULL AND p.date <= d.origin_date) AS past_coverage
FROM dated d
"""
