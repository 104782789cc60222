"""Read stored tables by name from a folder of Parquet tables.

Each table lives at ``{root}/{name}.parquet``. Reads are lazy: filters and
projections applied later reach the Parquet scan as pushed filters and a
pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "bar_feed",
    "instruments",
    "econ_payloads",
    "fx_payloads",
    "price_store",
    "member_forecasts",
    "stored_predictions",
    "run_ledger",
    "model_registry",
    "model_weights",
    "report_requests",
    "secret_terms",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one stored table. A missing table raises, never reads as empty."""
    return spark.read.parquet(table_path(root, name))


def bar_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bar_feed")


def instruments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "instruments")


def price_store(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_store")


def member_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_forecasts")


def stored_predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stored_predictions")


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_ledger")


def model_registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_registry")


def model_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_weights")


def report_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_requests")


def secret_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "secret_terms")


def econ_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "econ_payloads")


def fx_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fx_payloads")
