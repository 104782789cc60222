"""Economic-data and exchange-rate JSON payloads to typed rows.

Payloads land as text with their HTTP status. Parsing is ``from_json`` with a
declared schema; failed requests, HTML error pages and empty bodies produce no
rows rather than errors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.columns import finite_or_null, parse_iso_date

OBSERVATIONS_SCHEMA = "struct<observations: array<struct<date: string, value: string>>>"
FX_SCHEMA = "struct<base: string, date: string, rates: map<string, string>>"
OBSERVATIONS_START = dt.date(2000, 1, 1)


def read_observations(payloads: DataFrame, since: dt.date = OBSERVATIONS_START) -> DataFrame:
    """Dated numeric rows from each series code's latest usable payload.

    Usable: status 200 and a JSON body with a non-empty ``observations`` array.
    Latest: greatest ``fetched_at``, ties by larger ``payload_id``. Values that
    are not finite numbers (``.``, empty, ``NaN``, ``n/a``) become NULL and the
    rows are kept. The value fills open, high, low and close; volume is 0.
    """
    observations = F.from_json("body", OBSERVATIONS_SCHEMA).getField("observations")
    usable = payloads.where((F.col("http_status") == 200) & (F.size(observations) > 0))
    # Choose by the small columns only: a code fetched very many times never
    # sends its bodies through a shuffle, only one id per code comes back.
    latest = usable.groupBy("series_code").agg(
        F.max(F.struct("fetched_at", "payload_id")).getField("payload_id").alias("payload_id"))
    chosen = usable.join(latest, ["series_code", "payload_id"], "left_semi")
    rows = chosen.select("series_code", "payload_id", F.explode(observations).alias("o")).select(
        "series_code",
        parse_iso_date(F.col("o.date")).alias("date"),
        "payload_id",
        finite_or_null(F.col("o.value").try_cast("double")).alias("value"),
    ).where(F.col("date") >= F.lit(since))
    return rows.select(
        "series_code", "date", "payload_id", "value",
        *[F.col("value").alias(c) for c in ("open", "high", "low", "close")],
        F.lit(0).cast("bigint").alias("volume"),
    )


def read_fx_rates(payloads: DataFrame) -> DataFrame:
    """One row per (fetch, currency) with a numeric rate from successful payloads.

    Rates are read as text and cast one by one, so a bad one costs only its own row.
    """
    parsed = payloads.where(F.col("http_status") == 200).select(
        "fetch_id", "fetched_at", F.from_json("body", FX_SCHEMA).alias("j"))
    return (
        parsed.where(F.col("j.rates").isNotNull())
        .select("fetch_id", "fetched_at", F.col("j.base").alias("base"),
                F.explode("j.rates").alias("currency", "_text"))
        .withColumn("rate", finite_or_null(F.col("_text").try_cast("double")))
        .where(F.col("rate").isNotNull())
        .select("fetch_id", "currency", "fetched_at", "base", "rate")
    )
