"""Landed bar deliveries to clean daily bars.

The feed delivers the same (series, trading date) many times: re-downloads,
corrections and exact copies. ``ingest_seq`` orders arrivals, and rows equal in
it are identical, so "last delivery wins" is a deterministic choice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.functions.columns import finite, nan_to_null, trading_date
from pricecast.session import work_dir

PRICE_COLUMNS = ("open", "high", "low", "close")
NORMALIZED_COLUMNS = (
    "series_id", "date", "open", "high", "low", "close", "adj_close", "volume",
    "source", "ingest_seq", "landed_at",
)
CLEAN_COLUMNS = ("series_id", "date", "open", "high", "low", "close", "volume")


class EmptyResultError(RuntimeError):
    """A read that must return rows found none."""


def normalize_bars(feed: DataFrame) -> DataFrame:
    """Typed bars with a real trading date; unparseable dates dropped, NaN as NULL.

    The trading date is the written date (first ten characters after trimming),
    never an instant shifted by a zone. ``adj_close`` falls back to ``close``.
    Exact repeats are kept.
    """
    close = nan_to_null("close")
    return (
        feed.select(
            "series_id",
            trading_date("price_date").alias("date"),
            *[nan_to_null(c).alias(c) for c in ("open", "high", "low")],
            close.alias("close"),
            F.coalesce(nan_to_null("adj_close"), close).alias("adj_close"),
            nan_to_null("volume").alias("volume"),
            "source",
            "ingest_seq",
            "landed_at",
        )
        .where(F.col("date").isNotNull())
    )


def _fixed_width(dtype: T.DataType) -> bool:
    """Types a hash aggregate can hold in its buffer (no strings, structs or arrays)."""
    if isinstance(dtype, T.DecimalType):
        return dtype.precision <= 18
    return isinstance(dtype, (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType))


def dedupe_keep_last(bars: DataFrame, keys: tuple[str, ...] = ("series_id", "date"),
                     order: str = "ingest_seq") -> DataFrame:
    """One row per key: the one with the largest ``order`` value.

    An aggregate (``max_by``) rather than a window, so that repeated deliveries
    collapse in the map-side partial aggregation before the shuffle; a hot series
    re-downloaded many times costs little shuffle.

    Rows equal in ``order`` are identical, so each column can take its own
    ``max_by``. With only fixed-width columns that keeps every aggregation
    buffer primitive and Spark plans a hash aggregate; a string column needs
    the whole row carried as one struct, which Spark aggregates by sorting.
    """
    payload = [c for c in bars.columns if c not in keys]
    if all(_fixed_width(bars.schema[c].dataType) for c in payload):
        return bars.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in payload]).select(*bars.columns)
    latest = F.max_by(F.struct(*payload), F.col(order)).alias("_last")
    return (
        bars.groupBy(*keys)
        .agg(latest)
        .select(*keys, *[F.col("_last")[c].alias(c) for c in payload])
        .select(*bars.columns)
    )


def latest_deliveries(feed: DataFrame, columns: tuple[str, ...] | None = None,
                      keys_filter: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """normalize_bars then dedupe_keep_last: the last delivery of every bar.

    ``columns`` limits the carried values, so the scan reads only what the caller
    needs (the key and ``ingest_seq`` are always kept). ``keys_filter`` is
    applied to the typed deliveries before the dedupe; it must keep or drop
    whole (series_id, date) groups, so the result equals filtering afterwards,
    but only the kept deliveries are shuffled.
    """
    bars = normalize_bars(feed)
    if columns is not None:
        keep = ["series_id", "date", *[c for c in columns if c not in ("series_id", "date", "ingest_seq")],
                "ingest_seq"]
        bars = bars.select(*keep)
    if keys_filter is not None:
        bars = keys_filter(bars).select(*bars.columns)
    return dedupe_keep_last(bars)


def valid_bars(feed: DataFrame, keys_filter: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Clean OHLCV: last delivery per date, rows without close dropped, whole volume.

    Volume is truncated toward zero (12.9 gives 12); one too large for a BIGINT is NULL. ``keys_filter`` is as in
    ``latest_deliveries``.
    """
    return (
        latest_deliveries(feed, ("open", "high", "low", "close", "volume"), keys_filter)
        .where(F.col("close").isNotNull())
        .select(
            "series_id", "date", "open", "high", "low", "close",
            F.col("volume").try_cast("bigint").alias("volume"),
        )
    )


def trailing_start(as_of: dt.date, years: int) -> F.Column:
    """``as_of`` minus whole calendar years (Feb 29 maps to Feb 28)."""
    return F.add_months(F.lit(as_of), -12 * years)


def read_bars(clean: DataFrame, as_of: dt.date = dt.date(2026, 12, 31),
              start: dt.date | None = None, end: dt.date | None = None,
              period_years: int = 5, require_rows: bool = True) -> DataFrame:
    """Clean bars in ``[start, end)``, or a trailing period counted back from ``as_of``.

    ``end`` defaults to the day after ``as_of``. An empty result raises
    ``EmptyResultError`` (checked with a one-row probe) instead of passing as success.
    """
    hi = F.lit(end) if end is not None else F.date_add(F.lit(as_of), 1)
    lo = F.lit(start) if start is not None else trailing_start(as_of, period_years)
    out = clean.where((F.col("date") >= lo) & (F.col("date") < hi))
    if require_rows:
        out = _nonempty(out, "no bars in the requested range")
    return out


def _nonempty(df: DataFrame, message: str) -> DataFrame:
    """``df`` computed once into the checkpoint folder, or an error when it has no rows.

    Probing the unsaved plan would run the whole feed shuffle twice (once for
    the probe, once for the caller); the checkpoint is probed instead and the
    caller reads it too.
    """
    work_dir(df.sparkSession)
    saved = df.checkpoint(eager=True)
    if not saved.take(1):
        raise EmptyResultError(message)
    return saved


def close_history(feed: DataFrame, since: dt.date = dt.date(2000, 1, 1)) -> DataFrame:
    """Close-only legacy history: last deliveries from ``since`` on, missing closes kept.

    ``usd_index`` and ``fx_inr`` are typed NULL placeholders filled by later joins.
    """
    return (
        latest_deliveries(feed, ("close",))
        .where(F.col("date") >= F.lit(since))
        .select(
            "series_id", "date", "close",
            F.lit(None).cast("double").alias("usd_index"),
            F.lit(None).cast("double").alias("fx_inr"),
        )
    )


def model_series(feed: DataFrame, require_rows: bool = True) -> DataFrame:
    """Date and close ready for forecasting: last deliveries with a finite close.

    No usable row at all is an error rather than an empty success.
    """
    out = latest_deliveries(feed, ("close",)).where(finite("close")).select("series_id", "date", "close")
    if require_rows:
        out = _nonempty(out, "no usable closes")
    return out


def feed_quality(feed: DataFrame, late_days: int = 7) -> DataFrame:
    """Delivery quality of the landed feed per series and source.

    A delivery is one ``ingest_seq`` (rows sharing it are identical copies); a
    bar is one parsed trading date. Per (series_id, source): ``rows``;
    ``repeated_rows`` (copies beyond the first); ``deliveries``;
    ``unparsed_dates`` (deliveries whose date does not parse); ``bars``;
    ``redeliveries`` (deliveries of a bar after its first); ``corrected_bars``
    (bars delivered with more than one distinct close); ``missing_close``
    (deliveries of a bar with a NULL or NaN close); ``late_deliveries`` (landed
    more than ``late_days`` days after the trading date); and the first and
    last trading date.

    Three aggregates: by delivery, so copies collapse before any shuffle; by
    bar, so a heavily re-delivered series spreads over its dates; then by
    series and source over one row per bar.
    """
    close = nan_to_null("close")
    per_delivery = feed.groupBy("series_id", "source", "ingest_seq").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first(trading_date("price_date")).alias("date"),
        F.first(close).alias("close"),
        F.first("landed_at").alias("landed_at"),
    )
    per_bar = per_delivery.groupBy("series_id", "source", "date").agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.sum("_copies").alias("_rows"),
        F.count_distinct("close").alias("_closes"),
        F.count_if(F.col("close").isNull()).alias("_missing"),
        F.count_if(F.datediff(F.to_date("landed_at"), F.col("date")) > late_days).alias("_late"),
    )
    parsed = F.col("date").isNotNull()

    def when_parsed(c):
        return F.coalesce(F.sum(F.when(parsed, c)), F.lit(0)).cast("bigint")

    return per_bar.groupBy("series_id", "source").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        (F.sum("_rows") - F.sum("_deliveries")).cast("bigint").alias("repeated_rows"),
        F.sum("_deliveries").cast("bigint").alias("deliveries"),
        F.coalesce(F.sum(F.when(~parsed, F.col("_deliveries"))), F.lit(0)).cast("bigint").alias("unparsed_dates"),
        F.count("date").alias("bars"),
        when_parsed(F.col("_deliveries") - 1).alias("redeliveries"),
        F.count_if(parsed & (F.col("_closes") > 1)).alias("corrected_bars"),
        when_parsed(F.col("_missing")).alias("missing_close"),
        when_parsed(F.col("_late")).alias("late_deliveries"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )

