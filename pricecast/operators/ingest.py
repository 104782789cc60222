"""Incremental loading of clean bars into the stored price table.

Stored tables are treated as immutable inputs: a merge produces a new table that
the caller writes to a new location, never over the path being read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import by_series
from pricecast.sources.bars import CLEAN_COLUMNS, trailing_start

DEFAULT_AS_OF = dt.date(2026, 12, 31)
HISTORY_START = dt.date(2000, 1, 1)


def high_water_mark(prices: DataFrame) -> DataFrame:
    """Latest stored date per series (series without rows do not appear)."""
    return prices.groupBy("series_id").agg(F.max("date").alias("latest_date"))


def coverage(bars: DataFrame) -> DataFrame:
    """Exact row count and first and last date per series."""
    return bars.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def find_gaps(bars: DataFrame, max_days: int = 4) -> DataFrame:
    """Consecutive dates more than ``max_days`` calendar days apart."""
    w = by_series("date")
    pairs = bars.select(
        "series_id",
        F.col("date").alias("gap_start"),
        F.lead("date").over(w).alias("gap_end"),
    )
    return (
        pairs.withColumn("days", F.datediff("gap_end", "gap_start").cast("int"))
        .where(F.col("days") > max_days)
    )


def missing_days(gaps: DataFrame) -> DataFrame:
    """Every calendar day strictly inside each gap, with the gap's start."""
    return gaps.select("series_id", "gap_start", F.explode(
        F.sequence(F.date_add("gap_start", 1), F.date_sub("gap_end", 1))).alias("date"))


def gap_report(gaps: DataFrame, loaded: DataFrame, max_days: int = 4) -> DataFrame:
    """Per gap, the bars loaded into it and whether a hole of more than ``max_days`` days is left.

    ``loaded`` has ``series_id``, ``gap_start`` and ``date``.
    """
    key = ["series_id", "gap_start"]
    earlier = F.coalesce(F.lag("date").over(Window.partitionBy(*key).orderBy("date")), F.col("gap_start"))
    filled = loaded.select(*key, "date", F.datediff("date", earlier).alias("_hole")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("_bars"), F.max("_hole").alias("_hole"), F.max("date").alias("_last"))
    widest = F.greatest("_hole", F.datediff("gap_end", F.coalesce("_last", "gap_start")))
    return gaps.join(filled, key, "left").select(
        *key, "gap_end", "days", F.coalesce("_bars", F.lit(0)).cast("bigint").alias("bars_loaded"),
        (widest > max_days).alias("still_open"))


def upsert_rows(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-or-replace by key: every incoming row replaces its stored row wholesale.

    ``incoming`` must be unique on ``keys``.
    """
    kept = stored.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def upsert_keep_existing(stored: DataFrame, incoming: DataFrame,
                         keys: tuple[str, ...] = ("series_id", "date"),
                         values: tuple[str, ...] = ("open", "high", "low", "close", "volume")) -> DataFrame:
    """Merge by key without ever replacing a stored value by NULL.

    Keys only stored keep their row; keys only incoming take it; shared keys take
    the incoming value when it is not NULL, else the stored one. Idempotent.
    """
    s = stored.select(*keys, *[F.col(v).alias(f"_s_{v}") for v in values])
    i = incoming.select(*keys, *[F.col(v).alias(f"_i_{v}") for v in values])
    merged = s.join(i, list(keys), "full_outer")
    return merged.select(
        *keys,
        *[F.coalesce(F.col(f"_i_{v}"), F.col(f"_s_{v}")).alias(v) for v in values],
    )


DATE_BUCKETS = 32


def join_by_series(rows: DataFrame, per_series: DataFrame, how: str = "inner") -> DataFrame:
    """Join dated rows to a table of one row per series, spreading each series over its dates.

    The small side is repeated for each date bucket, so where it is too large to
    broadcast, a series with a great many deliveries is not shuffled to one task.
    """
    bucket = F.pmod(F.datediff("date", F.lit(HISTORY_START)), F.lit(DATE_BUCKETS))
    repeated = per_series.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(DATE_BUCKETS - 1))))
    return rows.withColumn("_bucket", bucket).join(repeated, ["series_id", "_bucket"], how).drop("_bucket")


def after_high_water_mark(rows: DataFrame, stored: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                          first_load_years: int = 5) -> DataFrame:
    """Rows dated after their series' stored high-water mark and not after ``as_of``.

    A series with no stored rows keeps the trailing ``first_load_years``. The
    test reads only (series_id, date), so it can run on raw deliveries before
    they are deduplicated.
    """
    hwm = high_water_mark(stored).withColumnRenamed("latest_date", "_hwm")
    first_start = trailing_start(as_of, first_load_years)
    cand = join_by_series(rows.where(F.col("date") <= F.lit(as_of)), hwm, "left")
    keep = F.when(F.col("_hwm").isNull(), F.col("date") >= first_start).otherwise(F.col("date") > F.col("_hwm"))
    return cand.where(keep).drop("_hwm")


def ingest_candidates(clean: DataFrame, stored: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      first_load_years: int = 5) -> DataFrame:
    """Clean bars newer than their series' stored high-water mark, up to ``as_of``.

    Bars at or before the mark, corrections included, are never loaded.
    """
    return after_high_water_mark(clean, stored, as_of, first_load_years).select(*CLEAN_COLUMNS)


def incremental_ingest(clean: DataFrame, stored: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                       first_load_years: int = 5) -> tuple[DataFrame, DataFrame]:
    """The new price table (stored rows plus candidates) and the candidate rows.

    Candidates never share a key with a stored row, so the union is unique.
    """
    cand = ingest_candidates(clean, stored, as_of, first_load_years)
    table = stored.select(*CLEAN_COLUMNS).unionByName(cand)
    return table, cand


def rows_written_per_series(written: DataFrame) -> DataFrame:
    return written.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows_written"))


def _resume_start(series: DataFrame, stored: DataFrame, default_start: dt.date) -> DataFrame:
    hwm = high_water_mark(stored)
    return series.join(hwm, "series_id", "left").select(
        "series_id",
        F.coalesce(F.date_add("latest_date", 1), F.lit(default_start)).alias("_start"),
    )


def backfill_ranges(series: DataFrame, stored: DataFrame, chunk_months: int = 6,
                    as_of: dt.date = DEFAULT_AS_OF, default_start: dt.date = HISTORY_START) -> DataFrame:
    """Half-open ranges of ``chunk_months`` months covering each series' missing history.

    Bounds are the resume date, the first day of every k-th month after its month
    while not after ``as_of``, and ``as_of`` + 1. Nothing is missing when the
    resume date is after ``as_of``.
    """
    k = chunk_months
    start = _resume_start(series, stored, default_start).where(F.col("_start") <= F.lit(as_of))
    first_inner = F.add_months(F.trunc("_start", "month"), k)
    inner = F.when(
        first_inner <= F.lit(as_of),
        F.sequence(first_inner, F.lit(as_of), F.expr(f"INTERVAL {k} MONTHS")),
    ).otherwise(F.array().cast("array<date>"))
    bounds = F.concat(F.array(F.col("_start")), inner, F.array(F.date_add(F.lit(as_of), 1)))
    pairs = F.transform(
        F.sequence(F.lit(0), F.size("_b") - 2),
        lambda i: F.struct(
            (i + 1).cast("int").alias("chunk"),
            F.element_at("_b", i + 1).alias("range_start"),
            F.element_at("_b", i + 2).alias("range_end"),
        ),
    )
    return (
        start.select("series_id", bounds.alias("_b"))
        .select("series_id", F.explode(pairs).alias("_r"))
        .select("series_id", "_r.chunk", "_r.range_start", "_r.range_end")
    )


def chunk_of(date_col, start_col, chunk_months: int):
    """Chunk number of a date within ``backfill_ranges`` of a series, by arithmetic.

    Turns the range join into an equi-join on ``(series_id, chunk)``.
    """
    first_inner = F.add_months(F.trunc(start_col, "month"), chunk_months)
    months = F.months_between(F.trunc(date_col, "month"), first_inner).cast("int")
    return F.when(date_col < first_inner, F.lit(1)).otherwise(
        F.lit(2) + F.floor(months / F.lit(chunk_months)).cast("int"))


def backfill(series: DataFrame, clean: DataFrame, stored: DataFrame, chunk_months: int = 6,
             as_of: dt.date = DEFAULT_AS_OF, default_start: dt.date = HISTORY_START
             ) -> tuple[DataFrame, DataFrame]:
    """Rows to load per backfill range and a per-series summary.

    Returns ``(loaded, summary)``: ``loaded`` are the clean bars after each
    series' latest stored date and on or before ``as_of``, tagged with their
    chunk; ``summary`` has one row per series with range counts, rows written
    and the loaded date span.
    """
    loaded = (
        _from_resume_start(clean, series, stored, as_of, default_start)
        .withColumn("chunk", chunk_of(F.col("date"), F.col("_start"), chunk_months).cast("int"))
        .drop("_start")
    )
    return loaded, backfill_summary(series, stored, loaded, chunk_months, as_of, default_start)


def _from_resume_start(rows: DataFrame, series: DataFrame, stored: DataFrame, as_of: dt.date,
                       default_start: dt.date) -> DataFrame:
    start = _resume_start(series, stored, default_start)
    dated = join_by_series(rows.where(F.col("date") <= F.lit(as_of)), start)
    return dated.where(F.col("date") >= F.col("_start"))


def from_resume_start(rows: DataFrame, series: DataFrame, stored: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      default_start: dt.date = HISTORY_START) -> DataFrame:
    """Rows of the given series dated from their resume date (the day after the
    latest stored date, else ``default_start``) through ``as_of``.

    The test reads only (series_id, date), so it can cut raw deliveries before
    they are deduplicated.
    """
    return _from_resume_start(rows, series, stored, as_of, default_start).drop("_start")


def backfill_summary(series: DataFrame, stored: DataFrame, loaded: DataFrame, chunk_months: int = 6,
                     as_of: dt.date = DEFAULT_AS_OF, default_start: dt.date = HISTORY_START) -> DataFrame:
    """Per series: ranges, non-empty ranges, rows written and the loaded date span."""
    ranges = backfill_ranges(series, stored, chunk_months, as_of, default_start)
    per_chunk = loaded.groupBy("series_id", "chunk").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("date").alias("_first"), F.max("date").alias("_last"))
    per_range = ranges.join(per_chunk, ["series_id", "chunk"], "left")
    return (
        series.join(per_range, "series_id", "left")
        .groupBy("series_id")
        .agg(
            F.count("chunk").alias("ranges"),
            F.count("_rows").alias("nonempty_ranges"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_written"),
            F.min("_first").alias("first_date"),
            F.max("_last").alias("last_date"),
        )
    )
