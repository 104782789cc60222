"""Macro series: the long macro table, date-aligned columns and the wide master table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.operators.indicators import master_indicators
from pricecast.sources.bars import valid_bars

# Macro codes of the instruments table and the master table's column for each.
MACRO_COLUMNS = (
    ("DXY", "dxy"),
    ("CRUDE", "crude_oil"),
    ("SP500", "sp500"),
    ("USDINR", "usdinr"),
    ("CPI", "cpi"),
    ("T10Y", "us10y"),
    ("VIX", "vix"),
)
ALIGN_CODES = ("DXY", "VIX", "T10Y")


def macro_series(instruments: DataFrame) -> DataFrame:
    """(series_id, macro_code) of the instruments that carry a macro code."""
    return instruments.where(F.col("macro_code").isNotNull()).select("series_id", "macro_code")


def macro_feed(feed: DataFrame, instruments: DataFrame, codes=None) -> tuple[DataFrame, DataFrame]:
    """Raw feed rows of the macro instruments only, and their (series_id, macro_code).

    Filtering by series before cleaning is exact (the cleaning is keyed by
    series) and keeps every other series' deliveries out of the shuffle. The
    macro list has one entry per macro code, so it is broadcast.
    """
    ms = macro_series(instruments)
    if codes is not None:
        ms = ms.where(F.col("macro_code").isin(list(codes)))
    return feed.join(F.broadcast(ms.select("series_id")), "series_id", "left_semi"), ms


def macro_bars(feed: DataFrame, instruments: DataFrame, codes=None) -> DataFrame:
    """Clean bars of the macro instruments, keyed by macro code and date.

    Volume is reported as a double (the truncated whole number).
    """
    rows, ms = macro_feed(feed, instruments, codes)
    return valid_bars(rows).join(F.broadcast(ms), "series_id").select(
        "macro_code", "date", "series_id", "open", "high", "low", "close",
        F.col("volume").cast("double").alias("volume"),
    )


def align_macro(feed: DataFrame, instruments: DataFrame, codes=ALIGN_CODES) -> DataFrame:
    """One row per date with any of the codes' bars; each code's close in its own column.

    A fixed pivot as one conditional aggregate, so the columns exist even with
    no bars and the pivot costs a single exchange.
    """
    bars = macro_bars(feed, instruments, codes)
    return bars.groupBy("date").agg(
        *[F.max(F.when(F.col("macro_code") == c, F.col("close"))).cast("double").alias(c) for c in codes])


def dense_macro_calendar(feed: DataFrame, instruments: DataFrame, until: Column) -> DataFrame:
    """Every calendar day from each macro code's first bar to ``until``, with the close
    of its latest bar on or before that day, pivoted to one column per code.

    One row per day: its size is bounded by the calendar span (366 rows a year),
    not by the data volume, which is what makes it safe to broadcast.
    """
    bars = macro_bars(feed, instruments).select("macro_code", "date", "close")
    w = Window.partitionBy("macro_code").orderBy("date")
    ranged = bars.select(
        "macro_code", "date", "close",
        F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.greatest(F.col("date"), until)).alias("_to"),
    )
    days = ranged.select("macro_code", "close", F.explode(F.sequence("date", "_to")).alias("date"))
    return days.groupBy("date").agg(
        *[F.max(F.when(F.col("macro_code") == c, F.col("close"))).cast("double").alias(name)
          for c, name in MACRO_COLUMNS])


MASTER_INDICATORS = ("rsi14", "ema12", "ema26", "sma20", "sma50", "bb_upper", "bb_lower", "momentum10")


def _with_macro(prices: DataFrame, feed: DataFrame, instruments: DataFrame, with_range: bool) -> DataFrame:
    own = prices.join(macro_series(instruments).select("series_id"), "series_id", "left_anti")
    # The last date to cover, as a scalar subquery evaluated once.
    until = own.select(F.max("date")).scalar()
    macro = dense_macro_calendar(feed, instruments, until)
    return master_indicators(own, with_range).join(F.broadcast(macro), "date", "left")


def master_table(prices: DataFrame, feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Close, the seven macro closes as of each date, and eight indicators per price row.

    Only series without a macro code get rows. A macro value is the close of the
    code's latest bar on or before the row's date, never a later one.
    """
    return _with_macro(prices, feed, instruments, False).select(
        "series_id", "date", "close", *[name for _, name in MACRO_COLUMNS], *MASTER_INDICATORS)


# The model feature set: the close (the target) first, then the seven macro
# closes and eight indicators.
MODEL_FEATURES = (
    "close", "dxy", "crude_oil", "sp500", "usdinr", "cpi", "us10y", "vix",
    "rsi14", "ema12", "ema26", "sma20", "sma50", "bb_middle", "atr14", "momentum10",
)


def model_features(prices: DataFrame, feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """The master table's rows with the model feature set (Bollinger middle and ATR
    in place of the outer bands), one column per feature."""
    return _with_macro(prices, feed, instruments, True).select("series_id", "date", *MODEL_FEATURES)
