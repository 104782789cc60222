"""Per-series freshness: latest prices, forecasts, run outcome and model version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.operators.registry import active_model, latest_runs


def freshness_report(prices: DataFrame, stored: DataFrame, ledger: DataFrame, registry: DataFrame,
                     model_name: str = "trained") -> DataFrame:
    """One status row per stored series.

    The version in use is the last run's, unless NULL or empty; else the single
    active registry version of ``model_name``; else ``N/A``. A series is stale
    when its last run failed.
    """
    latest_price = prices.groupBy("series_id").agg(F.max("date").alias("latest_price_date"))
    fc = stored.groupBy("series_id").agg(F.max("origin_date").alias("latest_origin"),
                                         F.max("date").alias("latest_target"))
    runs = latest_runs(ledger.where(F.col("series_id").isNotNull())).where(F.col("kind") == "latest").select(
        "series_id", F.col("status").alias("last_status"), F.col("model_version").alias("_run_version"))
    active = active_model(registry.where(F.col("model_name") == model_name)).select(
        "series_id", F.col("version").alias("_active_version"))
    out = (
        latest_price.join(fc, "series_id", "left")
        .join(runs, "series_id", "left")
        .join(active, "series_id", "left")
    )
    version = F.coalesce(F.nullif(F.col("_run_version"), F.lit("")), F.col("_active_version"), F.lit("N/A"))
    return out.select(
        "series_id", "latest_price_date", "latest_origin", "latest_target", "last_status",
        version.alias("model_version"),
        F.coalesce(F.col("last_status") == "failed", F.lit(False)).alias("stale"),
    )
