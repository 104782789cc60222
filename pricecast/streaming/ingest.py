"""Continuous ingest of landed bars into the price table.

Landed files are read with ``readStream`` in arrival (``ingest_seq``) order and
each micro-batch is applied with ``foreachBatch``. A bar is stored only when
its trading date is later than its series' stored maximum and than every date
of earlier valid deliveries of that series. That cut-off is per series, so it
is kept as a small state table (one row per series) rather than a global
watermark.

Exactly-once: each attempt at a batch writes its rows and its state under its
own batch id and attempt id, then a commit marker naming that attempt. A
replayed batch finds its marker and does nothing; a batch that died before its
marker is redone as a new attempt, and readers take only committed attempts, so
nothing is ever overwritten or deleted. Spark's checkpoint tracks which files
were consumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricecast.operators.ingest import high_water_mark
from pricecast.plans.bars import NORMALIZED_BARS_SQL
from pricecast.session import new_output_path
from pricecast.sources import bars, sinks, tables

ROWS = "_rows"
STATE = "_state"
COMMITS = "_commits"
VALUES = ("open", "high", "low", "close", "volume")


def stored_in_batch(valid: DataFrame, state: DataFrame) -> DataFrame:
    """Rows of one batch that advance their series, given the state before the batch.

    ``valid`` holds clean rows with ``ingest_seq``; ``state`` holds
    ``(series_id, max_date)``. Per (series, date) only the first delivery can
    qualify; it does when it precedes every delivery of a later date in the
    batch and its date is after the series' state. Aggregates first, so a hot
    series' repeated deliveries collapse before the per-series window.
    """
    # Rows equal in ingest_seq are identical, so each value takes its own min_by:
    # primitive buffers keep this a hash aggregate.
    first = valid.groupBy("series_id", "date").agg(
        *[F.min_by(c, "ingest_seq").alias(c) for c in VALUES],
        F.min("ingest_seq").alias("_seq"),
    )
    later = Window.partitionBy("series_id").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = first.select("*", F.min("_seq").over(later).alias("_later_seq"))
    with_state = ranked.join(state, "series_id", "left")
    keep = (
        (F.col("max_date").isNull() | (F.col("date") > F.col("max_date")))
        & (F.col("_later_seq").isNull() | (F.col("_seq") < F.col("_later_seq")))
    )
    return with_state.where(keep).select("series_id", "date", *VALUES)


def advance_state(state: DataFrame, valid: DataFrame) -> DataFrame:
    seen = valid.groupBy("series_id").agg(F.max("date").alias("_seen"))
    merged = state.join(seen, "series_id", "full_outer")
    return merged.select("series_id", F.greatest("max_date", "_seen").alias("max_date"))


def _valid(batch: DataFrame) -> DataFrame:
    norm = bars.normalize_bars(batch)
    return norm.where(F.col("close").isNotNull()).select(
        "series_id", "date", "open", "high", "low", "close",
        F.col("volume").try_cast("bigint").alias("volume"), "ingest_seq")


COMMIT_SCHEMA = "committed_at TIMESTAMP"


def _commit_markers(spark: SparkSession, path: str) -> DataFrame:
    """Commit markers under ``path`` as rows (attempt and, above one batch, batch_id).

    A marker whose write died has no committed file (Spark's writer keeps it
    under ``_temporary``, which readers skip), so it reads as no row.
    """
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def _commit_of(spark: SparkSession, target: str, batch_id: int) -> str | None:
    """The committed attempt of one batch (the smallest id if several), read by its own path."""
    path = f"{target}/{COMMITS}/batch_id={batch_id}"
    if not sinks.table_exists(spark, path):
        return None
    markers = _commit_markers(spark, path)
    if "attempt" not in markers.columns:  # no committed marker file at all
        return None
    return markers.agg(F.min("attempt").alias("attempt")).first()["attempt"]


def _latest_commit_before(spark: SparkSession, target: str, batch_id: int) -> tuple[int, str] | None:
    """The newest committed batch before ``batch_id`` and its attempt.

    Batches run in order, so it is normally the one just before: one marker
    read. Otherwise one aggregate over the markers finds it.
    """
    if batch_id > 0:
        attempt = _commit_of(spark, target, batch_id - 1)
        if attempt is not None:
            return batch_id - 1, attempt
    path = f"{target}/{COMMITS}"
    if not sinks.table_exists(spark, path):
        return None
    markers = _commit_markers(spark, path)
    if "batch_id" not in markers.columns:
        return None
    last = markers.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return last, _commit_of(spark, target, last)


def _part(target: str, kind: str, batch_id: int, attempt: str) -> str:
    return f"{target}/{kind}/batch_id={batch_id}/attempt={attempt}"


def make_batch_writer(spark: SparkSession, target: str, initial_state: DataFrame):
    """The ``foreachBatch`` function applying one micro-batch idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if _commit_of(spark, target, batch_id) is not None:
            return
        # A letter first keeps partition discovery from reading the id as a number.
        attempt = f"a{uuid.uuid4().hex}"
        prior = _latest_commit_before(spark, target, batch_id)
        if prior is not None:
            state = spark.read.parquet(_part(target, STATE, *prior))
        else:
            state = initial_state
        valid = _valid(batch)
        stored_in_batch(valid, state).write.mode("errorifexists").parquet(_part(target, ROWS, batch_id, attempt))
        advance_state(state, valid).write.mode("errorifexists").parquet(_part(target, STATE, batch_id, attempt))
        spark.range(1).select(F.current_timestamp().alias("committed_at")).write.mode("errorifexists").parquet(
            _part(target, COMMITS, batch_id, attempt))

    return write


def start_stream_ingest(spark: SparkSession, landed: str, stored_prices: DataFrame, target: str,
                        checkpoint: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream over landed bar files; runs until the files are consumed.

    ``landed`` is a folder of Parquet files or one such file. Spark takes a plain
    path for a folder, but a pattern for either, so the stream reads a pattern
    that only this path matches. ``file_glob`` picks files by name.
    """
    landed = landed.rstrip("/")
    reader = spark.readStream.schema(spark.read.parquet(landed).schema)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(f"{landed[:-1]}[{landed[-1]}]")
    initial = high_water_mark(stored_prices).select("series_id", F.col("latest_date").alias("max_date"))
    return (
        stream.writeStream.foreachBatch(make_batch_writer(spark, target, initial))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested_table(spark: SparkSession, stored_prices: DataFrame, target: str) -> DataFrame:
    """Stored prices (without ``updated_at``) plus every committed stream row."""
    base = stored_prices.select(*bars.CLEAN_COLUMNS)
    path = f"{target}/{COMMITS}"
    if not sinks.table_exists(spark, path):
        return base
    markers = _commit_markers(spark, path)
    if "attempt" not in markers.columns:
        return base
    # One counted attempt per batch; the markers stay a table, never a list on the driver.
    commits = markers.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    rows = spark.read.parquet(f"{target}/{ROWS}").join(commits, ["batch_id", "attempt"], "left_semi")
    return base.unionByName(rows.select(*bars.CLEAN_COLUMNS))


def stream_ingest(spark: SparkSession, root: str, target: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Stream the landed bar feed into the price table and return the resulting table."""
    target = target or new_output_path(spark, "stream_prices")
    checkpoint = checkpoint or new_output_path(spark, "stream_checkpoint")
    stored = tables.price_store(spark, root)
    query = start_stream_ingest(spark, tables.table_path(root, "bar_feed"), stored, target, checkpoint)
    query.awaitTermination()
    return ingested_table(spark, stored, target)


# Reference SQL (DuckDB, tables as views by name): what the stream must store, stated row by row.

STREAM_INGEST_SQL = f"""
WITH v AS (SELECT series_id, date, open, high, low, close, trunc(volume)::BIGINT AS volume, ingest_seq
           FROM ({NORMALIZED_BARS_SQL}) n WHERE close IS NOT NULL),
h AS (SELECT series_id, max(date) AS hwm FROM price_store GROUP BY series_id),
x AS (SELECT v.*, h.hwm, max(v.date) OVER (PARTITION BY v.series_id ORDER BY v.ingest_seq
                                           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM v LEFT JOIN h USING (series_id))
SELECT series_id, date, open, high, low, close, volume FROM price_store
UNION ALL
SELECT DISTINCT series_id, date, open, high, low, close, volume FROM x
WHERE (hwm IS NULL OR date > hwm) AND (prev_max IS NULL OR date > prev_max)
"""
