"""Loading jobs for the stored price, macro and prediction tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.operators import align, ingest
from pricecast.plans.bars import NORMALIZED_BARS_SQL, VALID_BARS_SQL
from pricecast.session import new_output_path
from pricecast.sources import bars, sinks, tables, versions

AS_OF = dt.date(2026, 12, 31)


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored date per series. A missing table raises instead of reading as empty."""
    return ingest.high_water_mark(tables.price_store(spark, root))


def upsert_keep_existing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge clean feed bars into the price table without replacing stored values by NULL.

    The merged table is written to a new location and returned from there.
    """
    clean = bars.valid_bars(tables.bar_feed(spark, root))
    merged = ingest.upsert_keep_existing(tables.price_store(spark, root), clean)
    return sinks.write_table(merged, out or new_output_path(spark, "prices"))


def incremental_ingest(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                       out: str | None = None) -> DataFrame:
    """Daily ingest: each series' new clean bars after its high-water mark, stored.

    Writes the new price table and returns it. The rows written per series are
    stored beside it, under the same path with ``-report`` at its end.
    """
    out = out or new_output_path(spark, "prices")
    table, report = _ingest(spark, root, as_of, out)
    sinks.write_table(report, f"{out}-report")
    return table


def _ingest(spark: SparkSession, root: str, as_of: dt.date, out: str | None):
    stored = tables.price_store(spark, root)
    clean = new_clean_bars(tables.bar_feed(spark, root), stored, as_of)
    written, new_rows = ingest_and_store(spark, clean, stored, as_of, out or new_output_path(spark, "prices"))
    return written, ingest.rows_written_per_series(new_rows)


def new_clean_bars(feed: DataFrame, stored: DataFrame, as_of: dt.date) -> DataFrame:
    """Clean bars after each series' high-water mark, cut before the dedupe.

    Equal to filtering ``valid_bars`` afterwards, but a daily run shuffles only
    the deliveries of new dates, not the feed's whole history.
    """
    return bars.valid_bars(feed, lambda rows: ingest.after_high_water_mark(rows, stored, as_of))


def ingest_and_store(spark: SparkSession, clean: DataFrame, stored: DataFrame, as_of: dt.date,
                     path: str) -> tuple[DataFrame, DataFrame]:
    """Write the new price table to ``path``; return it and the new rows as written.

    The new rows (never sharing a key with a stored row) are written first on
    their own, and the table is the stored rows plus that delta. Reports and
    changed-series lists then read the small delta instead of comparing two
    copies of the whole table.
    """
    cand = ingest.ingest_candidates(clean, stored, as_of)
    new_rows = sinks.write_table(cand, new_output_path(spark, "new_prices"))
    written = sinks.write_table(stored.select(*bars.CLEAN_COLUMNS).unionByName(new_rows), path)
    return written, new_rows


def incremental_ingest_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                              out: str | None = None) -> DataFrame:
    """Rows written per series by one incremental ingest."""
    _, report = _ingest(spark, root, as_of, out)
    return report


def backfill_ranges(spark: SparkSession, root: str, chunk_months: int = 6, as_of: dt.date = AS_OF) -> DataFrame:
    """Half-open monthly chunks covering each feed series' missing history."""
    series = tables.bar_feed(spark, root).select("series_id").distinct()
    return ingest.backfill_ranges(series, tables.price_store(spark, root), chunk_months, as_of)


def backfill(spark: SparkSession, root: str, chunk_months: int = 6, as_of: dt.date = AS_OF,
             out: str | None = None) -> DataFrame:
    """Resume every series' history after its latest stored date and total the rows written.

    The loaded rows are written once to the work folder; both the merge into
    the price table (keep-existing, to a new location) and the per-series
    summary read them from there. A read error fails the job; it is never taken
    for an empty range. Rerunning on the written table writes nothing.
    """
    feed = tables.bar_feed(spark, root)
    series = feed.select("series_id").distinct()
    stored = tables.price_store(spark, root)
    base = out or new_output_path(spark, "backfill")
    # The resume cut reads only (series_id, date), so it runs before the dedupe:
    # a resumed backfill shuffles only the deliveries it may load.
    clean = bars.valid_bars(feed, lambda rows: ingest.from_resume_start(rows, series, stored, as_of))
    loaded, _ = ingest.backfill(series, clean, stored, chunk_months, as_of)
    loaded = sinks.write_table(loaded, f"{base}/loaded")
    merged = ingest.upsert_keep_existing(stored, loaded.drop("chunk"))
    sinks.write_table(merged, f"{base}/prices")
    return ingest.backfill_summary(series, stored, loaded, chunk_months, as_of)


def repair_gaps(spark: SparkSession, stored: DataFrame, feed: DataFrame, out: str | None = None) -> DataFrame:
    """Load the bars missing inside each series' stored history from the feed, and report every gap.

    A gap is a pair of neighbouring stored dates more than four days apart. Only
    dates strictly inside gaps are loaded; stored rows stay as they are. The
    repaired price table is written to ``{out}/prices``. A feed that can't be read
    fails the job and never counts as an empty gap.
    """
    base = out or new_output_path(spark, "repair")
    gaps = sinks.write_table(ingest.find_gaps(stored), f"{base}/gaps")
    days = ingest.missing_days(gaps)
    # The cut needs only series and date, so just the missing days' deliveries are deduplicated.
    found = bars.valid_bars(feed, lambda rows: rows.join(days, ["series_id", "date"], "left_semi"))
    loaded = sinks.write_table(found.join(days, ["series_id", "date"]), f"{base}/loaded")
    sinks.write_table(stored.select(*bars.CLEAN_COLUMNS).unionByName(loaded.select(*bars.CLEAN_COLUMNS)), f"{base}/prices")
    return ingest.gap_report(gaps, loaded)


def append_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append normalized bar deliveries to a history table, creating it when absent.

    The number of rows appended (``rows_appended``) is added to a table beside it,
    under the same path with ``-report`` at its end.
    """
    rows = bars.normalize_bars(tables.bar_feed(spark, root))
    target = target or new_output_path(spark, "bar_history")
    written, count = sinks.append_rows(spark, rows, target)
    spark.range(1).select(F.lit(count).cast("bigint").alias("rows_appended"), F.current_timestamp().alias("appended_at")
                          ).write.mode("append").parquet(f"{target}-report")
    return written


def load_instruments(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Macro instruments' clean bars in one long table keyed by (macro_code, date).

    Merged by key into the target (created when absent), so loading the same
    feed again never appends history twice.
    """
    rows = align.macro_bars(tables.bar_feed(spark, root), tables.instruments(spark, root))
    path = target or new_output_path(spark, "macro")
    values = ("series_id", "open", "high", "low", "close", "volume")
    if versions.current_version(spark, path):
        rows = ingest.upsert_keep_existing(versions.read_version(spark, path), rows, ("macro_code", "date"), values)
    return versions.replace_rows(rows, path)


PREDICTION_TYPES = (
    ("prediction_id", "bigint"), ("series_id", "string"), ("date", "date"), ("horizon", "string"),
    ("origin_date", "date"), ("pretrained_pred", "double"), ("trained_pred", "double"),
    ("ensemble_pred", "double"), ("model_version", "string"), ("written_at", "timestamp"),
)


def migrate_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy the stored prediction table into a target with declared types.

    The target's previous rows are replaced; an empty source leaves it untouched.
    """
    src = tables.stored_predictions(spark, root).select(
        *[F.col(c).cast(t).alias(c) for c, t in PREDICTION_TYPES])
    path = target or new_output_path(spark, "predictions")
    out = versions.replace_rows(src, path, skip_empty=True)
    if out is not None:
        return out
    return versions.read_version(spark, path) if versions.current_version(spark, path) else spark.createDataFrame([], src.schema)


# Reference SQL (DuckDB, tables as views by name) stating what the queries return.

HIGH_WATER_MARK_SQL = "SELECT series_id, max(date) AS latest_date FROM price_store GROUP BY series_id"

UPSERT_KEEP_EXISTING_SQL = f"""
SELECT coalesce(i.series_id, s.series_id) AS series_id, coalesce(i.date, s.date) AS date,
       coalesce(i.open, s.open) AS open, coalesce(i.high, s.high) AS high, coalesce(i.low, s.low) AS low,
       coalesce(i.close, s.close) AS close, coalesce(i.volume, s.volume) AS volume
FROM price_store s FULL OUTER JOIN ({VALID_BARS_SQL}) i ON s.series_id = i.series_id AND s.date = i.date
"""

INCREMENTAL_INGEST_SQL = f"""
WITH hwm AS (SELECT series_id, max(date) AS hwm FROM price_store GROUP BY series_id)
SELECT series_id, date, open, high, low, close, volume FROM price_store
UNION ALL
SELECT v.series_id, v.date, v.open, v.high, v.low, v.close, v.volume
FROM ({VALID_BARS_SQL}) v LEFT JOIN hwm USING (series_id)
WHERE v.date <= DATE '2026-12-31'
  AND CASE WHEN hwm IS NULL THEN v.date >= DATE '2021-12-31' ELSE v.date > hwm END
"""

BACKFILL_RANGES_SQL = """
WITH s AS (
  SELECT f.series_id, coalesce(max(p.date) + 1, DATE '2000-01-01') AS start
  FROM (SELECT DISTINCT series_id FROM bar_feed) f LEFT JOIN price_store p USING (series_id)
  GROUP BY f.series_id),
b AS (
  SELECT series_id,
    list_concat([start],
      CASE WHEN (date_trunc('month', start) + INTERVAL 6 MONTH)::DATE <= DATE '2026-12-31'
           THEN list_transform(generate_series((date_trunc('month', start) + INTERVAL 6 MONTH)::TIMESTAMP,
                                               TIMESTAMP '2026-12-31', INTERVAL 6 MONTH), lambda x: x::DATE)
           ELSE []::DATE[] END,
      [DATE '2027-01-01']) AS bounds
  FROM s WHERE start <= DATE '2026-12-31')
SELECT series_id, i::INT AS chunk, bounds[i] AS range_start, bounds[i + 1] AS range_end
FROM b, range(1, len(bounds)) t(i)
"""

BACKFILL_SQL = f"""
WITH r AS ({BACKFILL_RANGES_SQL}),
v AS ({VALID_BARS_SQL}),
per AS (
  SELECT r.series_id, r.chunk, count(v.date) AS n, min(v.date) AS f, max(v.date) AS l
  FROM r LEFT JOIN v ON v.series_id = r.series_id AND v.date >= r.range_start AND v.date < r.range_end
  GROUP BY r.series_id, r.chunk)
SELECT s.series_id, count(per.chunk) AS ranges, count(CASE WHEN per.n > 0 THEN 1 END) AS nonempty_ranges,
       coalesce(sum(per.n), 0)::BIGINT AS rows_written, min(per.f) AS first_date, max(per.l) AS last_date
FROM (SELECT DISTINCT series_id FROM bar_feed) s LEFT JOIN per USING (series_id)
GROUP BY s.series_id
"""

APPEND_ROWS_SQL = NORMALIZED_BARS_SQL

LOAD_INSTRUMENTS_SQL = f"""
SELECT i.macro_code, v.date, v.series_id, v.open, v.high, v.low, v.close, v.volume::DOUBLE AS volume
FROM ({VALID_BARS_SQL}) v JOIN instruments i ON i.series_id = v.series_id
WHERE i.macro_code IS NOT NULL
"""

MIGRATE_TABLES_SQL = """
SELECT prediction_id, series_id, date, horizon, origin_date, pretrained_pred, trained_pred, ensemble_pred,
       model_version, written_at
FROM stored_predictions
"""
