"""Calendar filling, gap filling and history selection per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import by_series


def _w():
    return by_series("date")


def fill_calendar(prices: DataFrame, value: str = "close") -> DataFrame:
    """One row per calendar day from each series' first to last date, close filled forward.

    No join against a calendar: each stored row expands to itself plus the
    unobserved days up to the next stored date, carrying its value. One window
    (one exchange on ``series_id``) and a generator.
    """
    nxt = F.lead("date").over(_w())
    spans = prices.select(
        "series_id", "date", value,
        F.coalesce(F.date_sub(nxt, 1), F.col("date")).alias("_until"),
    )
    return spans.select(
        "series_id",
        F.explode(F.sequence(F.col("date"), F.col("_until"))).alias("_day"),
        F.col("date").alias("_from"),
        value,
    ).select(
        "series_id",
        F.col("_day").alias("date"),
        F.col(value),
        (F.col("_day") == F.col("_from")).alias("is_observed"),
    )


def fill_forward_backward(df: DataFrame, columns: list[str], keys: tuple[str, ...] = ("series_id",),
                          order: str = "date") -> DataFrame:
    """Each column independently: latest earlier non-NULL value, else earliest later one.

    Both directions are running frames (the backward fill runs over the reversed
    order), so each is linear in the series length; a frame reaching to the end
    of the partition would be recomputed for every row.
    """
    fwd = Window.partitionBy(*keys).orderBy(F.col(order).asc()).rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    filled = {
        c: F.coalesce(F.last(c, ignorenulls=True).over(fwd), F.last(c, ignorenulls=True).over(bwd))
        for c in columns
    }
    return df.withColumns(filled)


def fill_missing(bars: DataFrame) -> DataFrame:
    """Fill missing open, high, low and close forward in date order, then backward."""
    cols = ["open", "high", "low", "close"]
    return fill_forward_backward(bars.select("series_id", "date", *cols), cols)


def history_gate(prices: DataFrame, min_days: int = 325) -> DataFrame:
    """Pass a series when its calendar-filled history spans at least ``min_days`` days.

    The filled length is last - first + 1, computed from two aggregates without
    materialising the calendar.
    """
    return (
        prices.groupBy("series_id")
        .agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
        .select(
            "series_id",
            (F.datediff("_last", "_first") + 1).cast("int").alias("calendar_days"),
        )
        .withColumn("ok", F.col("calendar_days") >= min_days)
    )


class HistoryGateError(RuntimeError):
    """Strict mode: at least one series is too short for model input."""


def require_history(gate: DataFrame) -> None:
    """Strict mode of ``history_gate``: fail when any series is rejected."""
    bad = gate.where(~F.col("ok")).select("series_id").take(1)
    if bad:
        raise HistoryGateError(f"series {bad[0]['series_id']} has too little history")


def recent_history(prices: DataFrame, n: int = 30, value: str = "close") -> DataFrame:
    """The last n rows of each series, ``pos`` numbering them from 1 at the oldest kept row.

    ``row_number() <= n`` lets Spark cut each partition early (window group limit).
    """
    desc = Window.partitionBy("series_id").orderBy(F.col("date").desc())
    kept = (
        prices.select("series_id", "date", value, F.row_number().over(desc).alias("_rn"))
        .where(F.col("_rn") <= n)
    )
    total = Window.partitionBy("series_id")
    return kept.select(
        "series_id", "date", value,
        (F.count(F.lit(1)).over(total) - F.col("_rn") + 1).cast("int").alias("pos"),
    )
