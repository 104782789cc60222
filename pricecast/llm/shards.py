"""Shuffle a table and deal it into shards without sorting it, by a permutation of its row numbers.

A row's number is its place in the stored table: its place in its file, and the rows of all files before that one. A Feistel network
permutes these numbers: it cuts a number's bits in two and changes each part by a hash of the other, which can be undone. Numbers
that leave the table go through it again until they are back inside, so every number has exactly one place in the shuffled order.
So shard and slot of a row can be computed from its number alone, and the number from them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.chunks import column
from pricecast.llm.words import mixed
from pricecast.session import new_output_path, ship_package
from pricecast.sources.sinks import write_table

ROUNDS = 6
#: The table of the files' first row numbers, 16 bytes a file, is broadcast up to so many files.
BROADCAST_FILES = 2_000_000


def _network(numbers: np.ndarray, bits: int, seed: int, back: bool) -> np.ndarray:
    """One pass through the network over numbers of ``bits`` bits, or back."""
    keys = mixed(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64((seed << 8) % 2**64))
    sizes = np.uint64(bits // 2), np.uint64(bits - bits // 2)
    one, x = np.uint64(1), numbers
    for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
        high, low = sizes[k % 2], sizes[1 - k % 2]
        if back:
            kept = x >> high
            x = ((x ^ mixed(kept ^ keys[k])) & ((one << high) - one)) << low | kept
        else:
            kept = x & ((one << low) - one)
            x = kept << high | ((x >> low) ^ mixed(kept ^ keys[k])) & ((one << high) - one)
    return x


def permuted(numbers: np.ndarray, count: int, seed: int, back: bool = False) -> np.ndarray:
    """The place of each of the numbers 0 to ``count`` - 1 in the shuffled order, or with ``back`` the number at each place."""
    bits = max(2, (count - 1).bit_length())
    out = _network(numbers.astype(np.uint64), bits, seed, back)
    while (outside := np.flatnonzero(out >= count)).size:
        out[outside] = _network(out[outside], bits, seed, back)
    return out.astype(np.int64)


def numbered_rows(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` as (row, number), and how many rows there are.

    Rows read straight from whole stored files keep their order there. Others, such as the result of a filter or a join, are
    stored first.
    """
    spark = docs.sparkSession
    row = F.struct(*[column(c) for c in docs.columns]).alias("row")
    place = F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")

    def counted(rows: DataFrame) -> DataFrame:
        files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("rows"), (F.max("place") + 1).alias("places"), F.min("path").alias("path"))
        before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
        files = files.select("file", "rows", "places", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
        return write_table(files, new_output_path(spark, "file-rows"))

    def located(table: DataFrame, row) -> DataFrame:
        return table.select(row, *place, F.col("_metadata.file_path").alias("path"))

    rows = files = None
    if "_metadata" not in docs.columns:
        try:
            rows = located(docs, row)
        except AnalysisException:
            pass
        else:
            files = counted(rows)
            if files.where("rows != places").count():
                rows = None
    if rows is None:
        rows = located(write_table(docs.select(row), new_output_path(spark, "rows")), F.col("row"))
        files = counted(rows)
    many, count = files.agg(F.count(F.lit(1)), F.sum("rows")).first()
    firsts = files.select("file", "first")
    joined = rows.join(F.broadcast(firsts) if many <= BROADCAST_FILES else firsts, "file")
    return joined.select("row", (F.col("first") + F.col("place")).alias("number")), count or 0


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """``docs`` with ``shard``, from 0 to ``shards`` - 1, and ``slot``, the row's place in its shard.

    The slots of a shard have no gaps, and two shards differ by one row at most. The order depends on the stored table and the seed only: a rerun,
    other partitions or a lost executor give the same one. Nothing is grouped, so neither a hot source nor a great many copies of a text
    burden a task, and copies are spread like all other rows. Values play no part, so they can be null, empty, very long or
    repeated. An empty table gives an empty table. Columns named like the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    rows, count = numbered_rows(docs)

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), count, seed))

    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return rows.select("row", place("number").alias("place")).select(
        *kept, (F.col("place") % shards).cast("int").alias("shard"), F.expr(f"place div {shards}").alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> DataFrame:
    """Store dealt rows in one folder for each shard, in the order of their slots, and return the stored table.

    A shard is cut into ranges of slots, so its size doesn't matter to any task.
    """
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return dealt.sparkSession.read.parquet(path)
