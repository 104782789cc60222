"""The ingest stream: independent of batch grouping, replay-safe and restartable."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq

from oracle_support import compare, duckdb_over
from pricecast.operators.ingest import high_water_mark
from pricecast.sources import tables
from pricecast.streaming import ingest


def _land(src: str, folder: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Split the feed into files in arrival order, as a feed would land them."""
    t = pq.read_table(src)
    t = t.take(pc.sort_indices(t, sort_keys=[("ingest_seq", "ascending")]))
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    os.makedirs(folder, exist_ok=True)
    for i in range(first, parts if last is None else last):
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(folder, f"bars_{i:03d}.parquet"))
        time.sleep(0.05)


def _run(spark, landed, stored, target, checkpoint, per_trigger):
    q = ingest.start_stream_ingest(spark, landed, stored, target, checkpoint, file_glob="bars_*.parquet",
                                   max_files_per_trigger=per_trigger)
    q.awaitTermination()


def test_batches_restart_and_replay(spark, sf001, scratch):
    src = os.path.join(sf001, "bar_feed.parquet")
    stored = tables.price_store(spark, sf001)
    con = duckdb_over(sf001)
    keys = ["series_id", "date"]

    one = os.path.join(scratch, "one")
    _land(src, f"{one}/landed", 1)
    _run(spark, f"{one}/landed", stored, f"{one}/target", f"{one}/ckpt", None)
    compare(ingest.ingested_table(spark, stored, f"{one}/target"), con, ingest.STREAM_INGEST_SQL, keys)

    many = os.path.join(scratch, "many")
    _land(src, f"{many}/landed", 5, 0, 2)
    _run(spark, f"{many}/landed", stored, f"{many}/target", f"{many}/ckpt", 1)
    _land(src, f"{many}/landed", 5, 2, 5)
    _run(spark, f"{many}/landed", stored, f"{many}/target", f"{many}/ckpt", 1)
    result = ingest.ingested_table(spark, stored, f"{many}/target")
    compare(result, con, ingest.STREAM_INGEST_SQL, keys)

    before = sorted(map(tuple, result.collect()))
    writer = ingest.make_batch_writer(spark, f"{many}/target", stored.limit(0))
    writer(spark.read.parquet(f"{many}/landed/bars_000.parquet"), 0)
    after = sorted(map(tuple, ingest.ingested_table(spark, stored, f"{many}/target").collect()))
    assert after == before


def test_uncommitted_attempt_is_ignored_and_redone(spark, sf001, scratch):
    src = os.path.join(sf001, "bar_feed.parquet")
    stored = tables.price_store(spark, sf001)
    target = os.path.join(scratch, "target")
    _land(src, f"{scratch}/landed", 2)
    batch = spark.read.parquet(f"{scratch}/landed/bars_000.parquet")
    # A batch that died after writing rows but before its commit marker.
    junk = spark.createDataFrame([("ZZZ", None, 1.0, 1.0, 1.0, 1.0, 1)],
                                 "series_id STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                                 "volume BIGINT")
    junk.write.parquet(f"{target}/_rows/batch_id=0/attempt=adead")
    assert ingest.ingested_table(spark, stored, target).where("series_id = 'ZZZ'").count() == 0
    initial = high_water_mark(stored).withColumnRenamed("latest_date", "max_date")
    writer = ingest.make_batch_writer(spark, target, initial)
    writer(batch, 0)
    writer(batch, 0)
    table = ingest.ingested_table(spark, stored, target)
    assert table.where("series_id = 'ZZZ'").count() == 0
    assert table.groupBy("series_id", "date").count().where("count > 1").count() == 0


def test_died_commit_marker_reads_as_uncommitted(spark, sf001, scratch):
    src = os.path.join(sf001, "bar_feed.parquet")
    stored = tables.price_store(spark, sf001)
    target = os.path.join(scratch, "target")
    _land(src, f"{scratch}/landed", 1)
    batch = spark.read.parquet(f"{scratch}/landed/bars_000.parquet")
    # A marker write that died before committing leaves only its temporary folder.
    os.makedirs(f"{target}/_commits/batch_id=0/attempt=adead/_temporary/0")
    initial = high_water_mark(stored).withColumnRenamed("latest_date", "max_date")
    writer = ingest.make_batch_writer(spark, target, initial)
    writer(batch, 0)
    writer(batch, 0)
    con = duckdb_over(sf001)
    compare(ingest.ingested_table(spark, stored, target), con, ingest.STREAM_INGEST_SQL, ["series_id", "date"])
