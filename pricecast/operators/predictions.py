"""The stored prediction table: merging, reweighting and reading forecasts back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.columns import round_half_up
from pricecast.sources.bars import dedupe_keep_last

PREDICTION_KEY = ["series_id", "date", "horizon"]
PREDICTION_COLUMNS = [
    "series_id", "date", "horizon", "origin_date", "pretrained_pred", "trained_pred",
    "ensemble_pred", "model_version",
]


def prediction_id(*cols: str):
    """A deterministic non-negative id from the row key, so reruns give the same ids."""
    return F.xxhash64(*cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def upsert_predictions(stored: DataFrame, new_rows: DataFrame, written_at=None) -> DataFrame:
    """Insert-or-replace prediction rows on (series_id, date, horizon).

    Keys only stored keep their row; every new row replaces the stored one
    wholesale, NULLs included. New rows get an id hashed from their key and
    origin, and ``written_at`` (default: the current timestamp). Where new rows
    of several origins share a key, the newest origin wins.
    """
    ts = F.current_timestamp() if written_at is None else F.lit(written_at).cast("timestamp")
    newest = dedupe_keep_last(new_rows.select(*PREDICTION_COLUMNS), tuple(PREDICTION_KEY), "origin_date")
    incoming = newest.select(
        *PREDICTION_COLUMNS,
        prediction_id("series_id", "date", "horizon", "origin_date").alias("prediction_id"),
        ts.alias("written_at"),
    )
    kept = stored.join(incoming.select(*PREDICTION_KEY), PREDICTION_KEY, "left_anti")
    return kept.select(*incoming.columns).unionByName(incoming)


def reweight_ensemble(stored: DataFrame, horizon: str = "30d", k: float = 0.5,
                      places: int = 2) -> DataFrame:
    """Rewrite one horizon's blend as k*pretrained + (1-k)*trained, rounded, no fallback."""
    blend = round_half_up(F.lit(float(k)) * F.col("pretrained_pred")
                          + F.lit(1.0 - float(k)) * F.col("trained_pred"), places)
    return stored.withColumn(
        "ensemble_pred",
        F.when(F.col("horizon") == horizon, blend).otherwise(F.col("ensemble_pred")),
    )


def predictions_for_horizon(stored: DataFrame, horizon: str = "30d") -> DataFrame:
    """Every stored row of one horizon label, across origins."""
    return stored.where(F.col("horizon") == horizon).select(
        "series_id", "date", "origin_date", "ensemble_pred")


def at_latest_origin(rows: DataFrame) -> DataFrame:
    """The rows at each series' latest ``origin_date``.

    A per-series maximum (partially aggregated before its shuffle) joined back
    on (series_id, origin_date), rather than a window over each series' whole
    history: a series with a great many stored origins is spread over them.
    """
    latest = rows.groupBy("series_id").agg(F.max("origin_date").alias("origin_date"))
    return rows.join(latest, ["series_id", "origin_date"], "left_semi")


def latest_forecast(stored: DataFrame, horizon: str = "30d") -> DataFrame:
    """Rows of one horizon at each series' latest origin, NULL blends dropped.

    The latest origin is taken over all rows of the horizon before NULLs are
    dropped.
    """
    rows = stored.where(F.col("horizon") == horizon).select("series_id", "date", "origin_date", "ensemble_pred")
    return at_latest_origin(rows).where(F.col("ensemble_pred").isNotNull())


def forecast_stats(stored: DataFrame, horizon: str = "30d") -> DataFrame:
    """Change, percent change, mean, min and max of each series' latest forecast."""
    rows = latest_forecast(stored, horizon)
    first = F.min_by("ensemble_pred", "date")
    last = F.max_by("ensemble_pred", "date")
    stats = rows.groupBy("series_id").agg(
        F.max("origin_date").alias("origin_date"),
        first.alias("first"), last.alias("last"),
        F.avg("ensemble_pred").alias("mean"),
        F.min("ensemble_pred").alias("min"),
        F.max("ensemble_pred").alias("max"),
    )
    change = F.col("last") - F.col("first")
    pct = F.when(F.col("first") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * change / F.col("first"))
    return stats.select("series_id", "origin_date", "first", "last", change.alias("change"),
                        pct.alias("pct_change"), "mean", "min", "max")
