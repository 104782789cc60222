"""Small made-up input frames for hand-worked cases (invented values, not market data)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

PRICE_SCHEMA = ("series_id STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                "volume BIGINT, updated_at TIMESTAMP")
MEMBER_SCHEMA = ("series_id STRING, model STRING, origin_date DATE, sample_id INT, step INT, value DOUBLE, "
                 "produced_at TIMESTAMP")
FEED_SCHEMA = ("series_id STRING, price_date STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
               "adj_close DOUBLE, volume DOUBLE, source STRING, ingest_seq BIGINT, landed_at TIMESTAMP")
PREDICTION_SCHEMA = ("prediction_id BIGINT, series_id STRING, date DATE, horizon STRING, origin_date DATE, "
                     "pretrained_pred DOUBLE, trained_pred DOUBLE, ensemble_pred DOUBLE, model_version STRING, "
                     "written_at TIMESTAMP")
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def prices(spark: SparkSession, closes, series: str = "S1", start: dt.date = dt.date(2020, 1, 1),
           spread: float | None = None, step_days: int = 1) -> DataFrame:
    rows = []
    for i, c in enumerate(closes):
        d = start + dt.timedelta(days=i * step_days)
        hi = None if spread is None or c is None else c + spread
        lo = None if spread is None or c is None else c - spread
        rows.append((series, d, c, hi, lo, c, 100, T0))
    return spark.createDataFrame(rows, PRICE_SCHEMA)


def member_rows(series: str, origin: dt.date, model: str, values, sample_id=None):
    return [(series, model, origin, sample_id, k + 1, v, T0) for k, v in enumerate(values)]


def members(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, MEMBER_SCHEMA)


def constant_members(spark: SparkSession, series: str, origin: dt.date, pre: float, tr: float,
                     samples: int = 3, steps: int = 30) -> DataFrame:
    rows = []
    for s in range(samples):
        rows += member_rows(series, origin, "pretrained", [pre] * steps, s)
    rows += member_rows(series, origin, "trained", [tr] * steps)
    return members(spark, rows)


def empty_predictions(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], PREDICTION_SCHEMA)
