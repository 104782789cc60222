"""Forecasting and evaluation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import forecast, metrics, pooled, registry, similar
from pricecast.session import new_output_path
from pricecast.plans.bars import MODEL_SERIES_SQL
from pricecast.plans.store import incremental_ingest
from pricecast.sources import bars, sinks, tables


def drift_forecast(spark: SparkSession, root: str) -> DataFrame:
    """30-step straight-line drift from each series' last 30 closes."""
    return forecast.drift_forecast(tables.price_store(spark, root))


def forecast_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar-day target dates of the 30 forecast steps."""
    return forecast.forecast_dates(tables.price_store(spark, root))


def sampled_forecast(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """20 sample paths of 30 future closes per series from recent history."""
    return forecast.bootstrap_sampled_forecast(tables.price_store(spark, root), seed=seed)


def fit_forecaster(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A 90-to-30 forecaster per series fitted on its scaled training split; stored."""
    params = forecast.fit_forecaster(tables.price_store(spark, root))
    return sinks.write_table(params, out or new_output_path(spark, "forecaster_params"))


def score_forecaster(spark: SparkSession, root: str, model_name: str = "trained") -> DataFrame:
    """30-step forecasts from each series' active registered model, in price units, with the model's version.

    Nothing is fitted: the weights are those stored for the version. A series has no forecast without exactly one active version, without a
    whole set of weights for it, or with under 90 days of closes.
    """
    active = registry.active_model(tables.model_registry(spark, root)).where((F.col("model_name") == model_name) & F.col("version").isNotNull())
    params = forecast.registered_params(active.select("series_id", "version", "artifact_path"), tables.model_weights(spark, root))
    out = forecast.apply_forecaster(forecast.forecast_context(tables.price_store(spark, root)), params)
    return out.join(params.select("series_id", F.col("version").alias("model_version")), "series_id").select(
        "series_id", "model_version", "origin_date", "step", "date", "value")


def save_forecasters(prices: DataFrame, path: str, version: str) -> None:
    """Fit a 90-to-30 forecaster per series and save weights, scaling and version."""
    sinks.write_table(forecast.fit_forecaster(prices).withColumn("version", F.lit(version)), path)


def forecast_with_saved(spark: SparkSession, prices: DataFrame, models: str, out: str) -> DataFrame:
    """30 days ahead of each series' newest price, by the model saved for it at ``models``.

    Writes the forecasts to ``{out}/forecast``, one CSV (date, pred) per series to
    ``{out}/csv``, and the series without a saved model to ``{out}/without_model``.
    Fails when no saved model is found.
    """
    saved = spark.read.parquet(models)
    if not saved.take(1):
        raise LookupError(f"no saved model in {models}")
    sinks.write_table(prices.select("series_id").distinct().join(saved, "series_id", "left_anti"), f"{out}/without_model")
    path = forecast.apply_forecaster(forecast.forecast_context(prices), saved).join(
        saved.select("series_id", "version"), "series_id")
    written = sinks.write_table(path.select("series_id", "version", "origin_date", "step", "date", "value"), f"{out}/forecast")
    sinks.export_csv_per_series(written.withColumnRenamed("value", "pred"), f"{out}/csv", ["date", "pred"])
    return written


def saved_model_forecast(spark: SparkSession, root: str, version: str = "1", out: str | None = None) -> DataFrame:
    """Train on the stored prices, then forecast from the newly ingested ones with what the training saved."""
    base = out or new_output_path(spark, "saved_model")
    save_forecasters(tables.price_store(spark, root), f"{base}/models", version)
    newer = incremental_ingest(spark, root, out=f"{base}/prices")
    return forecast_with_saved(spark, newer, f"{base}/models", base)


def walk_forward_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Drift forecasts from every date of each series' history, scored per lead time."""
    return metrics.walk_forward_errors(bars.model_series(tables.bar_feed(spark, root), require_rows=False))


def tune_blend_weights(spark: SparkSession, root: str) -> DataFrame:
    """The error of eleven blends of both members on past forecasts, and the best one per horizon."""
    return metrics.blend_weight_errors(tables.stored_predictions(spark, root),
                                       bars.model_series(tables.bar_feed(spark, root), require_rows=False))


def model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Holdout errors of each series' fitted 90-to-30 forecaster.

    The model is fitted on the training split; its forecast of the last 30
    calendar days, made from the 90 before them, is compared by date with the
    stored closes. These are the figures a promotion compares.
    """
    prices = tables.price_store(spark, root)
    return forecast.holdout_scores(prices, forecast.fit_forecaster(prices))


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Errors of stored blends against actual closes by series and horizon."""
    return metrics.forecast_errors(tables.stored_predictions(spark, root), tables.price_store(spark, root))


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Holdout error of the drift forecast over each series' last 30 rows."""
    return metrics.holdout_metrics(tables.price_store(spark, root))


def similar_windows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The ten past stretches of other series, or its own, that moved most like each series' last 30 closes.

    The forecast from what followed them is written to ``{out}/forecast``.
    """
    base = out or new_output_path(spark, "similar")
    closes = sinks.write_table(bars.model_series(tables.bar_feed(spark, root), require_rows=False), f"{base}/closes")
    matched = similar.similar_windows(closes)
    sinks.write_table(similar.forecast_from_matches(closes, matched), f"{base}/forecast")
    return matched


def pooled_forecast(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train one forecaster on all series, save it to ``{out}/model``, and forecast every series with what was saved.

    Each series' error, beside that of a model of its own, is written to ``{out}/errors``.
    """
    base = out or new_output_path(spark, "pooled")
    prices = tables.price_store(spark, root)
    dense = sinks.write_table(pooled.dense_closes(prices), f"{base}/closes")
    model = sinks.write_table(pooled.fit_pooled(dense), f"{base}/model")
    forecasts = sinks.write_table(pooled.pooled_forecast(prices, model, dense), f"{base}/forecast")
    sinks.write_table(pooled.compared_errors(forecasts, prices, dense), f"{base}/errors")
    return forecasts


# Reference SQL (DuckDB, tables as views by name) stating what the queries return.

DRIFT_FORECAST_SQL = """
WITH r AS (SELECT * FROM price_store QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date DESC) <= 30),
a AS (SELECT series_id, count(*) AS n, arg_min(close, date) AS first, arg_max(close, date) AS last,
             max(date) AS origin_date FROM r GROUP BY series_id)
SELECT series_id, origin_date, k.step::INT AS step, (origin_date + k.step::INT) AS date,
       last + k.step * (last - first) / n AS value
FROM a CROSS JOIN range(1, 31) k(step)
"""

FORECAST_DATES_SQL = """
SELECT series_id, k.step::INT AS step, (max(date) + k.step::INT) AS date
FROM price_store CROSS JOIN range(1, 31) k(step) GROUP BY series_id, k.step
"""

FORECAST_ERRORS_SQL = """
SELECT s.series_id, s.horizon, count(*) AS n, avg(abs(s.ensemble_pred - p.close)) AS mae,
       sqrt(avg((s.ensemble_pred - p.close) * (s.ensemble_pred - p.close))) AS rmse,
       100 * avg(abs((s.ensemble_pred - p.close) / p.close)) FILTER (WHERE p.close <> 0) AS mape
FROM stored_predictions s JOIN price_store p ON p.series_id = s.series_id AND p.date = s.date
WHERE s.ensemble_pred IS NOT NULL
GROUP BY s.series_id, s.horizon
"""

HOLDOUT_METRICS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS rn FROM price_store),
h AS (SELECT series_id, count(*) AS n, arg_min(close, date) AS first, arg_max(close, date) AS last,
             max(date) AS origin FROM r WHERE rn > 30 AND rn <= 60 GROUP BY series_id),
f AS (SELECT series_id, origin + k.step::INT AS date, last + k.step * (last - first) / n AS pred
      FROM h CROSS JOIN range(1, 31) k(step)),
p AS (SELECT f.series_id, f.pred, r.close AS actual FROM f JOIN r ON r.series_id = f.series_id AND r.date = f.date
      WHERE r.rn <= 30)
SELECT series_id, count(*) AS n, avg(abs(pred - actual)) AS mae, sqrt(avg((pred - actual) * (pred - actual))) AS rmse,
       100 * avg(abs((pred - actual) / actual)) FILTER (WHERE actual <> 0) AS mape
FROM p GROUP BY series_id
"""

WALK_FORWARD_BACKTEST_SQL = f"""
WITH m AS ({MODEL_SERIES_SQL}),
o AS (SELECT series_id, date, close AS last, lag(close, 29) OVER (PARTITION BY series_id ORDER BY date) AS first FROM m),
p AS (
  SELECT o.series_id, (m.date - o.date)::INT AS step, o.last, m.close AS actual,
         o.last + (m.date - o.date) * (o.last - o.first) / 30 AS pred
  FROM o JOIN m ON m.series_id = o.series_id AND m.date BETWEEN o.date + 1 AND o.date + 30
  WHERE o.first IS NOT NULL)
SELECT series_id, step, count(*) AS n, avg(abs(pred - actual)) AS mae, sqrt(avg((pred - actual) * (pred - actual))) AS rmse,
       100 * avg(abs((pred - actual) / actual)) FILTER (WHERE actual <> 0) AS mape, avg(abs(last - actual)) AS flat_mae
FROM p GROUP BY series_id, step
"""

TUNE_BLEND_WEIGHTS_SQL = f"""
WITH p AS (
  SELECT horizon, pretrained_pred AS pre, trained_pred AS tr, close AS actual
  FROM stored_predictions JOIN ({MODEL_SERIES_SQL}) m USING (series_id, date)
  WHERE isfinite(pretrained_pred) AND isfinite(trained_pred) AND close <> 0),
e AS (
  SELECT horizon, w::INT AS weight_pct, count(*) AS n,
         100 * avg(abs((w / 100.0 * pre + (1 - w / 100.0) * tr - actual) / actual)) AS mape
  FROM p, range(0, 101, 10) r(w) GROUP BY horizon, w)
SELECT *, row_number() OVER (PARTITION BY horizon ORDER BY mape, weight_pct DESC) = 1 AS best FROM e
"""

SIMILAR_WINDOWS_SQL = f"""
WITH m AS (
  SELECT series_id, date, list(close) OVER (PARTITION BY series_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS c,
         lead(date, 30) OVER s AS then_date, lead(close, 30) OVER s / close - 1 AS next_change, max(date) OVER (PARTITION BY series_id) AS last_date
  FROM ({MODEL_SERIES_SQL}) b WINDOW s AS (PARTITION BY series_id ORDER BY date)),
w AS (SELECT *, list_transform(c, lambda x: x / c[30]) AS shape FROM m WHERE len(c) = 30 AND list_min(c) > 0),
pairs AS (
  SELECT q.series_id, w.series_id AS match_series_id, w.date AS match_end, list_distance(q.shape, w.shape) AS distance, w.next_change
  FROM w q JOIN w ON q.date = q.last_date AND w.then_date <= q.date
  QUALIFY row_number() OVER (PARTITION BY q.series_id, w.series_id ORDER BY distance, w.date) = 1)
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY distance, match_series_id))::INT AS rank, match_series_id, match_end, distance, next_change
FROM pairs QUALIFY rank <= 10
"""

SCORE_FORECASTER_SQL = """
WITH active AS (
  SELECT series_id, any_value(version) AS model_version, any_value(artifact_path) AS artifact_path
  FROM model_registry WHERE is_active AND model_name = 'trained' GROUP BY series_id HAVING count(*) = 1),
whole AS (
  SELECT artifact_path FROM model_weights
  WHERE isfinite(intercept) AND len(weights) = 90 AND len(list_filter(weights, lambda w: w IS NOT NULL AND isfinite(w))) = 90 AND step BETWEEN 1 AND 30
  GROUP BY artifact_path HAVING count(*) = 30),
days AS (
  SELECT p.series_id, d.day::DATE AS day, last_value(q.close IGNORE NULLS) OVER (PARTITION BY p.series_id ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close
  FROM (SELECT series_id, min(date) AS a, max(date) AS b FROM price_store GROUP BY series_id) p, unnest(generate_series(p.a, p.b, INTERVAL 1 DAY)) d(day)
  LEFT JOIN price_store q ON q.series_id = p.series_id AND q.date = d.day::DATE),
input AS (
  SELECT series_id, max(day) AS origin_date, list(close ORDER BY day) AS closes
  FROM (SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY day DESC) <= 90) GROUP BY series_id HAVING count(*) = 90),
scaled AS (
  SELECT i.series_id, a.model_version, i.origin_date, w.*, CASE WHEN scale_max = scale_min THEN 1 ELSE scale_max - scale_min END AS span, i.closes
  FROM input i JOIN active a USING (series_id) JOIN whole USING (artifact_path) JOIN model_weights w USING (artifact_path) WHERE w.step BETWEEN 1 AND 30)
SELECT series_id, model_version, origin_date, step, origin_date + step AS date,
       (intercept + list_sum(list_transform(range(1, 91), lambda k: weights[k] * (closes[k] - scale_min) / span))) * span + scale_min AS value
FROM scaled
"""
