"""Jobs on the history of the price table itself: its versions, what was known when, and late corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import history, indicators, ingest, profile
from pricecast.plans.bars import NORMALIZED_BARS_SQL, VALID_BARS_SQL
from pricecast.session import new_output_path
from pricecast.sources import bars, sinks, tables, versions

LASTING = "lasting"


def load_prices(spark: SparkSession, path: str, incoming: DataFrame, load: int, base: int | None = None) -> int:
    """Merge clean bars into the versioned price table at ``path`` and return the new version's number.

    The table has a part for each year of trading dates, and only the years of incoming bars are read and written. Each row says
    which load added it and which one changed it last. The load is built on version ``base``, by default the newest; if another load has been committed on it
    since, this one fails with ``VersionConflict`` and changes nothing.
    """
    base = versions.current_version(spark, path) if base is None else base
    year = F.year("date").cast("string")
    touched = [r[0] for r in incoming.select(year).distinct().collect()]
    stored = versions.read_version(spark, path, base, parts=touched)
    if not stored.columns:
        stored = spark.createDataFrame([], "series_id string, date date, open double, high double, low double, close double, volume bigint, added_by int, changed_by int")
    merged = history.merged_with_origin(stored, incoming, F.lit(load).cast("int"))
    return versions.commit_version(merged.withColumn("year", year), path, base, part="year")


def versioned_prices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the feed into a versioned price table, one version for each year in which bars landed, and tell what each load did.

    The bars of all loads are cleaned in one pass before the first load.
    """
    base = out or new_output_path(spark, "price-versions")
    feed = tables.bar_feed(spark, root)
    landed = F.year("landed_at").alias("load_year")
    loads = sorted(r[0] for r in feed.select(landed).distinct().collect())
    rows = bars.normalize_bars(feed).select("series_id", "date", "open", "high", "low", "close", F.col("volume").try_cast("bigint").alias("volume"), "ingest_seq", landed)
    last = bars.dedupe_keep_last(rows, ("load_year", "series_id", "date")).where("close IS NOT NULL").drop("ingest_seq")
    clean = sinks.write_table(last, f"{base}/loads", partition_by=["load_year"])
    path, changes = f"{base}/prices", []
    for load in loads:
        version = load_prices(spark, path, clean.where(F.col("load_year") == load).drop("load_year"), load)
        own = versions.read_version(spark, path, version, written=True).withColumn("load", F.lit(load))
        added = F.col("added_by") == load
        changes.append(own.where(added | (F.col("changed_by") == load)).groupBy("load", "series_id").agg(
            F.count_if(added).alias("rows_added"), F.count_if(~added).alias("rows_changed"), F.max(F.when(added, F.col("date"))).alias("last_date")))
    return history.load_history(reduce(DataFrame.unionByName, changes), loads).withColumnRenamed("load", "load_year")


def update_known_prices(spark: SparkSession, feed: DataFrame, path: str) -> int:
    """Bring the versioned table of known prices at ``path`` up to date with the feed, or create it, and return its version.

    Only bars that landed after the newest one of the last update are read, and only periods that still last can change: those that have ended are
    taken over as they are.
    """
    base = versions.current_version(spark, path)
    before = versions.describe_version(spark, path, base)
    new = feed.where(F.col("landed_at") > F.lit(before.note).cast("timestamp")) if before.note else feed
    until = new.agg(F.max("landed_at").cast("string")).first()[0]
    if until is None and base:
        return base
    landed = history.landed_values(new)
    if base:
        lasting = versions.read_version(spark, path, base, parts=[LASTING])
        keys = list(history.KEY)
        periods = history.continue_periods(lasting, landed).unionByName(lasting.join(landed.select(*keys).distinct(), keys, "left_anti"))
    else:
        periods = history.known_periods(landed)
    part = F.when(F.col("known_to").isNull(), F.lit(LASTING)).otherwise(F.lit(f"ended-{base + 1}"))
    return versions.commit_version(periods.withColumn("part", part), path, base, part="part", drop=[LASTING], note=until or "")


def prices_as_known(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every price with the period in which it was the known one.

    The bars that landed on the last day are added to the table that the ones before them made, as a daily job would.
    """
    path = out or new_output_path(spark, "known-prices")
    feed = tables.bar_feed(spark, root)
    last_day = feed.agg(F.date_trunc("day", F.max("landed_at"))).first()[0]
    update_known_prices(spark, feed.where(F.col("landed_at") < F.lit(last_day)), path)
    update_known_prices(spark, feed, path)
    return versions.read_version(spark, path).select(*history.KEY, "known_from", "known_to", *history.VALUES)


def load_corrections(spark: SparkSession, stored: DataFrame, feed: DataFrame, forecasts: DataFrame, out: str) -> DataFrame:
    """Take late corrections from the feed into the stored prices, and return the forecasts that rest on corrected closes.

    The corrected price table becomes the newest version at ``{out}/prices``, and the indicators of the corrected series the one at
    ``{out}/indicators``. What is read is never written to, so a failure leaves it as it was.
    """
    span = stored.groupBy("series_id").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    # The cut by date needs no values, so only deliveries within the stored history are deduplicated.
    clean = bars.valid_bars(feed, lambda rows: ingest.join_by_series(rows, span).where(F.col("date").between(F.col("_first"), F.col("_last"))))
    corrected = sinks.write_table(history.corrected_prices(stored, clean), new_output_path(spark, "corrected"))
    prices = versions.replace_rows(corrected.drop("old_close"), f"{out}/prices")
    changed = corrected.where(~F.col("close").eqNullSafe(F.col("old_close"))).select("series_id").distinct()
    versions.replace_rows(indicators.indicator_table(prices.join(changed, "series_id", "left_semi")), f"{out}/indicators")
    return history.forecasts_on_corrected(corrected, forecasts)


def correct_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Correct the stored prices by late deliveries, rebuild the indicators, and list the stored forecasts made from wrong closes."""
    return load_corrections(spark, tables.price_store(spark, root), tables.bar_feed(spark, root), tables.stored_predictions(spark, root),
                            out or new_output_path(spark, "corrections"))


def add_to_profile(spark: SparkSession, closes: DataFrame, path: str) -> int:
    """Add the summaries of newly loaded closes to the profile at ``path`` and return its version.

    Summaries stored before stay as they are. A close that is corrected later can't be taken out of them again: rebuild the profile after corrections.
    """
    base = versions.current_version(spark, path)
    return versions.commit_version(profile.summarise_closes(closes).withColumn("load", F.lit(f"load-{base + 1}")), path, base, part="load")


def running_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A profile of each series' closes up to the end of each month, merged from stored summaries.

    The closes of the newest day are added to the summaries of all days before, as a daily job would.
    """
    path = out or new_output_path(spark, "price-profile")
    closes = sinks.write_table(bars.model_series(tables.bar_feed(spark, root), require_rows=False), new_output_path(spark, "closes"))
    newest = closes.agg(F.max("date")).first()[0]
    add_to_profile(spark, closes.where(F.col("date") < F.lit(newest)), path)
    add_to_profile(spark, closes.where(F.col("date") == F.lit(newest)), path)
    return profile.running_profile(versions.read_version(spark, path))


# Reference SQL (DuckDB, tables as views by name) stating what the jobs return.

_VALUES = "{'open': open, 'high': high, 'low': low, 'close': close, 'volume': volume}"

PRICES_AS_KNOWN_SQL = f"""
WITH n AS (SELECT series_id, date, landed_at, ingest_seq, open, high, low, close, trunc(volume)::BIGINT AS volume FROM ({NORMALIZED_BARS_SQL}) b),
state AS (
  SELECT t.series_id, t.date, t.landed_at, arg_max({_VALUES}, ingest_seq) AS s
  FROM (SELECT DISTINCT series_id, date, landed_at FROM n) t
  JOIN n ON n.series_id = t.series_id AND n.date = t.date AND n.landed_at <= t.landed_at
  GROUP BY t.series_id, t.date, t.landed_at),
known AS (SELECT series_id, date, landed_at, CASE WHEN s.close IS NOT NULL THEN s END AS s FROM state),
changed AS (SELECT * FROM known WINDOW w AS (PARTITION BY series_id, date ORDER BY landed_at)
            QUALIFY row_number() OVER w = 1 OR s IS DISTINCT FROM lag(s) OVER w),
period AS (SELECT *, lead(landed_at) OVER (PARTITION BY series_id, date ORDER BY landed_at) AS known_to FROM changed)
SELECT series_id, date, landed_at AS known_from, known_to, s.open AS open, s.high AS high, s.low AS low, s.close AS close, s.volume AS volume
FROM period WHERE s IS NOT NULL
"""

VERSIONED_PRICES_SQL = f"""
WITH v AS (
  SELECT * REPLACE (trunc(volume)::BIGINT AS volume), year(landed_at) AS y FROM ({NORMALIZED_BARS_SQL}) b
  QUALIFY row_number() OVER (PARTITION BY year(landed_at), series_id, date ORDER BY ingest_seq DESC) = 1),
merged AS (
  SELECT y, series_id, date, {{'open': last_value(open IGNORE NULLS) OVER w, 'high': last_value(high IGNORE NULLS) OVER w,
    'low': last_value(low IGNORE NULLS) OVER w, 'close': last_value(close IGNORE NULLS) OVER w, 'volume': last_value(volume IGNORE NULLS) OVER w}} AS s
  FROM v WHERE close IS NOT NULL
  WINDOW w AS (PARTITION BY series_id, date ORDER BY y ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
step AS (SELECT *, row_number() OVER w = 1 AS added, s IS DISTINCT FROM lag(s) OVER w AS changed FROM merged WINDOW w AS (PARTITION BY series_id, date ORDER BY y))
SELECT l.y::INT AS load_year, series_id, count(*) FILTER (WHERE added AND step.y = l.y) AS rows_added,
       count(*) FILTER (WHERE changed AND NOT added AND step.y = l.y) AS rows_changed, count(*) FILTER (WHERE added) AS rows_total, max(date) AS last_date
FROM (SELECT DISTINCT year(landed_at) AS y FROM bar_feed) l JOIN step ON step.y <= l.y
GROUP BY l.y, series_id
"""

CORRECT_HISTORY_SQL = f"""
WITH c AS (
  SELECT p.series_id, p.date, p.close AS before, coalesce(v.close, p.close) AS after
  FROM price_store p LEFT JOIN ({VALID_BARS_SQL}) v ON v.series_id = p.series_id AND v.date = p.date)
SELECT f.series_id, f.origin_date, count(*) AS closes_used, count(*) FILTER (WHERE before <> after) AS closes_corrected,
       min(c.date) FILTER (WHERE before <> after) AS first_corrected, arg_max(before, c.date) AS old_close, arg_max(after, c.date) AS new_close
FROM (SELECT DISTINCT series_id, origin_date FROM stored_predictions) f
JOIN c ON c.series_id = f.series_id AND c.date BETWEEN f.origin_date - 89 AND f.origin_date
GROUP BY f.series_id, f.origin_date HAVING count(*) FILTER (WHERE before <> after) > 0
"""
