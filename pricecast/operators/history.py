"""Prices over two time axes: the trading date they belong to, and the time from which they were known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import by_series
from pricecast.sources.bars import normalize_bars

KEY = ("series_id", "date")
VALUES = ("open", "high", "low", "close", "volume")


def _values(*prefix: str) -> Column:
    return F.struct(*[F.col(".".join([*prefix, v])).alias(v) for v in VALUES])


def landed_values(feed: DataFrame) -> DataFrame:
    """The values that each delivery of a bar brought, with its landing time and number."""
    return normalize_bars(feed).select(*KEY, "open", "high", "low", "close", F.col("volume").try_cast("bigint").alias("volume"), "landed_at", "ingest_seq")


def known_periods(landed: DataFrame) -> DataFrame:
    """Each bar's values with the period in which they were the known ones: [known_from, known_to), the end NULL if it still lasts.

    Known at a time is the delivery with the greatest number among those landed by then, and nothing while its close is
    missing. Equal values delivered again don't end a period. Each bar's deliveries are few, so a series delivered very often
    is spread over its dates.
    """
    bar = Window.partitionBy(*KEY).orderBy("landed_at", "ingest_seq")
    newest = F.max("ingest_seq").over(bar)
    later = F.lead("landed_at").over(bar)
    # Within one landing time only the greatest number counts, and a lower number that lands later changes nothing.
    counting = landed.select(*KEY, "landed_at", "ingest_seq", F.when(F.col("close").isNotNull(), _values()).alias("now"),
                             (F.col("ingest_seq") == newest).alias("newest")).where("newest")
    states = counting.withColumn("later", later).where(F.col("later").isNull() | (F.col("later") > F.col("landed_at")))
    changes = states.withColumn("changed", F.row_number().over(bar).eqNullSafe(1) | ~F.col("now").eqNullSafe(F.lag("now").over(bar))).where("changed")
    periods = changes.select(*KEY, F.col("landed_at").alias("known_from"), later.alias("known_to"), "now")
    return periods.where("now IS NOT NULL").select(*KEY, "known_from", "known_to", "now.*")


def continue_periods(lasting: DataFrame, landed: DataFrame) -> DataFrame:
    """The periods of the bars in ``landed``, deliveries that all came after those behind ``lasting``, the periods without an end so far."""
    touched = landed.select(*KEY).distinct()
    before = lasting.join(touched, list(KEY), "left_semi").select(*KEY, *VALUES, F.col("known_from").alias("landed_at"), F.lit(-1).cast("bigint").alias("ingest_seq"))
    return known_periods(landed.unionByName(before))


def prices_known_at(periods: DataFrame, time: Column) -> DataFrame:
    """The prices as they were known at ``time``."""
    return periods.where((F.col("known_from") <= time) & (F.col("known_to").isNull() | (F.col("known_to") > time))).select(*KEY, *VALUES)


def corrected_prices(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """The stored rows with every value that ``clean`` has for them, and ``old_close``, their close before.

    NULLs replace nothing, and dates that aren't stored are not added.
    """
    new = clean.select(*KEY, _values().alias("new"))
    return stored.join(new, list(KEY), "left").select(
        *KEY, *[F.coalesce(F.col(f"new.{v}"), F.col(v)).alias(v) for v in VALUES], F.col("close").alias("old_close"))


def forecasts_on_corrected(prices: DataFrame, forecasts: DataFrame, days: int = 90) -> DataFrame:
    """The forecasts (series_id, origin_date) that read a corrected close, and what changed in the ``days`` days up to their origin.

    ``prices`` are ``corrected_prices``. Closes after the origin play no part.
    """
    wrong = ~F.col("close").eqNullSafe(F.col("old_close"))
    series = prices.where(wrong).select("series_id").distinct()
    closes = prices.join(series, "series_id", "left_semi").select("series_id", "date", F.struct("date", "old_close", F.col("close").alias("new_close")).alias("last"),
                                                                   F.when(wrong, F.col("date")).alias("corrected"))
    origins = forecasts.select("series_id", F.col("origin_date").alias("date")).distinct().join(series, "series_id", "left_semi").withColumn("origin", F.lit(True))
    read = Window.partitionBy("series_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    seen = closes.unionByName(origins, allowMissingColumns=True).select(
        "series_id", F.col("date").alias("origin_date"), "origin", F.count("last").over(read).alias("closes_used"), F.count("corrected").over(read).alias("closes_corrected"),
        F.min("corrected").over(read).alias("first_corrected"), F.max("last").over(read).alias("last"))
    return seen.where("origin AND closes_corrected > 0").select(
        "series_id", "origin_date", "closes_used", "closes_corrected", "first_corrected", "last.old_close", "last.new_close")


def merged_with_origin(stored: DataFrame, incoming: DataFrame, load: Column) -> DataFrame:
    """Stored and incoming rows merged without replacing a value by NULL, with the load that added each row and the last one that changed it.

    ``stored`` has these as ``added_by`` and ``changed_by``; ``incoming`` is unique by series and date.
    """
    old = stored.select(*KEY, _values().alias("old"), "added_by", "changed_by")
    both = old.join(incoming.select(*KEY, _values().alias("new")), list(KEY), "full_outer")
    now = F.struct(*[F.coalesce(F.col(f"new.{v}"), F.col(f"old.{v}")).alias(v) for v in VALUES])
    both = both.withColumn("now", now)
    changed = F.col("old").isNotNull() & ~F.col("now").eqNullSafe(F.col("old"))
    return both.select(*KEY, "now.*", F.coalesce("added_by", load).alias("added_by"), F.when(changed, load).otherwise(F.col("changed_by")).alias("changed_by"))


def load_history(changes: DataFrame, loads: list[int]) -> DataFrame:
    """For each load and each series that had rows by then: rows added and changed, all rows so far and the latest date.

    ``changes`` has one row per series and load that touched it: rows_added, rows_changed, last_date; ``loads`` has the numbers of all loads in order.
    """
    first = changes.where("rows_added > 0").groupBy("series_id").agg(F.min("load").alias("first"))
    every = F.array(*[F.lit(n) for n in loads]).cast("array<int>")
    grid = first.select("series_id", F.explode(F.filter(every, lambda n: n >= F.col("first"))).alias("load"))
    so_far = by_series("load").rowsBetween(Window.unboundedPreceding, 0)
    rows = grid.join(changes, ["series_id", "load"], "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("rows_added", "rows_changed")})
    return rows.select("load", "series_id", "rows_added", "rows_changed", F.sum("rows_added").over(so_far).alias("rows_total"), F.max("last_date").over(so_far).alias("last_date"))
