"""Deal documents into chunks of bounded size and let chunks ask questions about the whole corpus.

Documents that need to know something about all others (does this passage start in an earlier document, how many
documents hold this line) are dealt into chunks by a hash, so no source, key or group of copies fills a task. Each chunk
summarises what it holds, once for each distinct item, and sends the summaries to shards by the item's hash. A shard
sees all summaries of its items and answers each chunk. So a very common item costs a shard one entry for each chunk,
not one for each document, and texts move once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.session import ship_package

CHUNK_BYTES = 8 << 20
FEWEST_CHUNKS = 32
ASKED = "shard long, chunk long, items binary"
#: Documents without an id come after all others.
NO_ID = 2**63 - 1


def column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def dealt(docs: DataFrame, key: str, text: str, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``docs`` as (chunk, row, key, text), and the number of chunks, a power of two.

    ``row`` holds all other columns, so their names can't clash with those used here. Null texts are empty.
    """
    size = docs.agg(F.sum(F.octet_length(column(text)))).first()[0] or 0
    chunks = 1 << max(FEWEST_CHUNKS.bit_length() - 1, int(np.ceil(np.log2(size / chunk_bytes + 1))))
    parts = apart(docs, text, F.coalesce(column(key).cast("long"), F.lit(NO_ID)).alias("key"))
    return parts.select(F.pmod(F.xxhash64("key", "text"), F.lit(chunks)).alias("chunk"), "row", "key", "text"), chunks


def apart(docs: DataFrame, text: str, *more: Column) -> DataFrame:
    """``docs`` as (row, text, ...) for Python functions, which ``restored`` undoes. Null texts are empty."""
    ship_package(docs.sparkSession)
    kept = F.struct(*[column(c) for c in docs.columns if c != text]) if len(docs.columns) > 1 else F.struct(F.lit(None).alias("_"))
    return docs.select(kept.alias("row"), F.coalesce(column(text), F.lit("")).alias("text"), *more)


def restored(parts: DataFrame, docs: DataFrame, text: str, *more: str) -> DataFrame:
    """The columns of ``docs`` in their order, with the new text; further columns replace those of the same name."""
    names = [F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns if c not in more]
    return parts.select(*names, *more)


def split_by_shard(hashes: np.ndarray, shards: int) -> list[tuple[int, int, int]]:
    """(shard, start, end) over sorted hashes; a shard holds the hashes with the same leading bits."""
    if shards == 1:
        return [(0, 0, len(hashes))]
    bits = np.uint64(64 - (shards.bit_length() - 1))
    edges = np.searchsorted(hashes, np.arange(1, shards, dtype=np.uint64) << bits)
    edges = np.r_[0, edges, len(hashes)]
    return [(k, a, b) for k, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())) if b > a]


def ask(parts: DataFrame, question: Callable[..., np.ndarray], shards: int, answers: DataFrame | None = None,
        turn: int = 0, field: str | None = None) -> DataFrame:
    """Send a chunk's items to the shards: a structured array sorted by its first field, ``hash``.

    ``question`` gets the chunk and, from the second turn on, the answers so far. If ``field`` is given, only that is sent.
    """

    def sent(key: tuple, items: np.ndarray) -> pa.Table:
        spans = split_by_shard(items["hash"], shards)
        return pa.table({
            "shard": pa.array([turn * shards + k for k, _, _ in spans], pa.int64()),
            "chunk": pa.array([key[0].as_py()] * len(spans), pa.int64()),
            "items": pa.array([(items[field] if field else items)[a:b].tobytes() for _, a, b in spans], pa.binary())})

    grouped = parts.groupBy("chunk")
    if answers is None:
        return grouped.applyInArrow(lambda key, table: sent(key, question(table)), ASKED)
    return grouped.cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda key, table, replies: sent(key, question(table, replies)), ASKED)


def answer(asked: DataFrame, reply: Callable[[np.ndarray], np.ndarray], kind: np.dtype) -> DataFrame:
    """``reply`` sees all items that a shard got and gives a value for each.

    The values of each chunk go back to it in the order in which it asked.
    """

    def answered(table: pa.Table) -> pa.Table:
        blobs = table["items"].to_pylist()
        values = reply(np.frombuffer(b"".join(blobs), kind))
        ends = np.cumsum([len(b) // kind.itemsize for b in blobs])
        return pa.table({"shard": table["shard"], "chunk": table["chunk"], "items": pa.array(
            [(np.packbits(x) if x.dtype == bool else x).tobytes() for x in np.split(values, ends[:-1])], pa.binary())})

    return asked.groupBy("shard").applyInArrow(answered, ASKED)


def values_of(answers: pa.Table, hashes: np.ndarray, shards: int, kind: type = bool, turn: int = 0) -> np.ndarray:
    """The answers to a chunk's items of one turn, in the order of its sorted hashes."""
    found = dict(zip(answers["shard"].to_pylist(), answers["items"].to_pylist()))
    out = np.zeros(len(hashes), kind)
    for k, a, b in split_by_shard(hashes, shards):
        blob = np.frombuffer(found[turn * shards + k], np.uint8 if kind is bool else kind)
        out[a:b] = np.unpackbits(blob, count=b - a) if kind is bool else blob
    return out


def settle(parts: DataFrame, answers: DataFrame, change: Callable[[pa.Table, pa.Table], pa.Table], more: str) -> DataFrame:
    """Apply ``change`` to each chunk and its answers; ``more`` declares the columns that it adds."""
    kind = parts.schema
    schema = T.StructType([kind["row"], kind["key"], kind["text"]])
    for field in T.StructType.fromDDL(more).fields:
        schema = schema.add(field)
    return parts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda table, replies: change(table.drop_columns("chunk"), replies), schema)
