"""Run outcomes and error redaction for the run ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORED_ERROR_CHARS = 2000
DISPLAY_ERROR_CHARS = 200
MASK = "***"


def secret_list(secrets: DataFrame) -> DataFrame:
    """One row holding the non-empty secrets in ``term_id`` order.

    Secrets travel as data, never as literals, so they do not appear in query
    plans or logs.
    """
    return secrets.where(F.length("secret") > 0).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("term_id", "secret"))),
                    lambda s: s["secret"]).alias("_secrets")
    )


def redact(df: DataFrame, column: str, secrets: DataFrame) -> DataFrame:
    """Replace each secret literally and in order with ``***`` in ``column``.

    The secret list is a scalar subquery: evaluated once, its size is the
    configured secret count, and every row reads the same value.
    """
    listed = secret_list(secrets).select("_secrets").scalar()
    masked = F.aggregate(
        F.coalesce(F.col("_secrets"), F.array().cast("array<string>")),
        F.col(column),
        lambda acc, sec: F.replace(acc, sec, F.lit(MASK)),
    )
    return df.withColumn("_secrets", listed).withColumn(column, masked).drop("_secrets")


def redact_errors(ledger: DataFrame, secrets: DataFrame) -> DataFrame:
    """Redacted run errors cut to 2000 characters for storage and 200 for display."""
    errs = ledger.where(F.col("error").isNotNull()).select("run_id", "error")
    red = redact(errs, "error", secrets)
    return red.select(
        "run_id",
        F.substring("error", 1, STORED_ERROR_CHARS).alias("error_stored"),
        F.substring("error", 1, DISPLAY_ERROR_CHARS).alias("error_display"),
    )


def run_outcomes(gate: DataFrame, record_counts: DataFrame, secrets: DataFrame, run_id: str,
                 started_at=None, stage: str = "forecast_gate", rows_per_success: int = 38) -> DataFrame:
    """One ledger row per series for one forecast run.

    ``gate`` has one verdict per series (``ok``, ``reason``); ``record_counts``
    has ``series_id`` and ``records_processed``. A failure records
    ``[stage] reason``, redacted and cut to 2000 characters, and 0 predictions.
    """
    ts = F.current_timestamp() if started_at is None else F.lit(started_at).cast("timestamp")
    rows = gate.join(record_counts, "series_id", "left").select(
        F.lit(run_id).alias("run_id"),
        "series_id",
        F.when(F.col("ok"), "success").otherwise("failed").alias("status"),
        F.coalesce(F.col("records_processed"), F.lit(0)).cast("bigint").alias("records_processed"),
        F.when(F.col("ok"), F.lit(rows_per_success)).otherwise(F.lit(0)).cast("bigint").alias("predictions_generated"),
        F.when(~F.col("ok"), F.concat(F.lit(f"[{stage}] "), F.col("reason"))).alias("error"),
        ts.alias("started_at"),
        F.current_timestamp().alias("finished_at"),
    )
    red = redact(rows, "error", secrets)
    return red.withColumn("error", F.substring("error", 1, STORED_ERROR_CHARS))
