"""Rank texts for queries by their common terms, with an inverted index that leaves out what can't matter.

The index has a row for each shard of texts. A query's terms are ordered by the most that their lists can add to a score. As long as the
weakest of them can't lift a text to the twentieth place together, only the other lists are read in full. The weak ones are then looked up for
texts already found, block by block: a text whose score can't get there with the block's bound is dropped before the block is decoded.

The best texts so far are kept from shard to shard, so the later a shard comes, the less of it is read. In the end the tasks' best are merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.llm.chunks import NO_ID, column
from pricecast.llm.postings import COLUMNS, Shard, inverted, term_hashes
from pricecast.llm.words import plain_texts, text_slices
from pricecast.session import new_output_path, ship_package
from pricecast.sources.sinks import write_table

SHARD_BYTES = 8 << 20
#: Queries are answered in portions of about so many bytes of text, each of which every task holds.
PORTION_BYTES = 4 << 20


class Asked(NamedTuple):
    """A portion of queries: all their terms in order, and for each query the places of its terms and their weights."""

    terms: np.ndarray
    places: list[np.ndarray]
    weights: list[np.ndarray]


def text_norm(sizes: np.ndarray, texts: int, terms: int) -> np.ndarray:
    """100 for a text of average size, 75 and up for others."""
    return 75 + 25 * sizes * texts // max(terms, 1)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Store the inverted lists of all texts, a row for each shard of about ``shard_bytes`` of text."""
    ship_package(docs.sparkSession)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in joined(batches, shard_bytes):
            texts, keys = plain_texts(batch["text"]), batch["key"].to_numpy()
            for start, end in text_slices(texts, shard_bytes):
                lists = inverted(texts.slice(start, end - start), keys[start:end])
                yield pa.RecordBatch.from_pylist([{k: v.tobytes() for k, v in lists.items()} | {
                    "texts": int((lists["sizes"] > 0).sum()), "all_terms": int(lists["sizes"].sum())}], pa.schema(
                    [(k, pa.binary()) for k in COLUMNS] + [("texts", pa.int64()), ("all_terms", pa.int64())]))

    rows = docs.select(F.coalesce(column(key).cast("long"), F.lit(NO_ID)).alias("key"), column(text).alias("text"))
    stored = rows.mapInArrow(invert, ", ".join(f"{k} binary" for k in COLUMNS) + ", texts long, all_terms long")
    return write_table(stored, new_output_path(docs.sparkSession, "text-index"))


def joined(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Batches put together until they hold ``size`` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def holders_of(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many texts hold each of these sorted terms."""
    asked = index.sparkSession.sparkContext.broadcast(terms)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(asked.value), np.int64)
        for batch in batches:
            for own, holders in zip(batch["terms"].to_pylist(), batch["holders"].to_pylist()):
                own = np.frombuffer(own, np.uint64)
                _, place, at = np.intersect1d(own, asked.value, assume_unique=True, return_indices=True)
                sums[at] += np.frombuffer(holders, np.int64)[place]
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"term": found, "texts": sums[found]})

    sums = index.select("terms", "holders").mapInArrow(look_up, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    out = np.zeros(len(terms), np.int64)
    out[sums["term"].to_numpy()] = sums["texts"].to_numpy()
    return out


class Best:
    """The best texts for a query so far, at most ``k``."""

    def __init__(self, k: int):
        self.k, self.docs, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A text with a lower score can't be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.r_[self.docs, docs], np.r_[self.scores, scores]
        order = np.lexsort((docs, -scores))[:self.k]
        self.docs, self.scores = docs[order], scores[order]


def search_shard(shard: Shard, lists: np.ndarray, weights: np.ndarray, best: Best) -> None:
    """Add the shard's best texts for one query, whose terms have these lists in the shard (-1: none) and weights."""
    own = lists >= 0
    lists, weights, least = lists[own], weights[own], best.least
    spans = [shard.span(k) for k in lists]
    bounds = np.array([shard.bounds[a:b].max() for a, b in spans], np.int64) * weights
    order = np.argsort(bounds, kind="stable")
    total = np.cumsum(bounds[order])
    weak = int(np.searchsorted(total, least))
    if weak == len(order):
        return
    scores = np.zeros(len(shard.docs), np.int64)
    for k in order[weak:]:
        for block in range(*spans[k]):
            texts, gains = shard.block(block)
            scores[texts] += weights[k] * gains
    found = np.flatnonzero((scores > 0) & (scores + (total[weak - 1] if weak else 0) >= least))
    for n in reversed(range(weak)):
        if not len(found):
            return
        k, rest = order[n], total[n - 1] if n else 0
        start, end = spans[k]
        block = np.searchsorted(shard.array["first"][start:end], found, "right") - 1 + start
        bound = np.where(block >= start, shard.bounds[np.maximum(block, start)], 0) * weights[k]
        hopeful = scores[found] + bound + rest >= least
        found, block = found[hopeful], block[hopeful]
        for b in np.unique(block[block >= start]):
            texts, gains = shard.block(int(b))
            asked = found[block == b]
            place = np.minimum(np.searchsorted(texts, asked), len(texts) - 1)
            held = texts[place] == asked
            scores[asked[held]] += weights[k] * gains[place[held]]
    found = found[scores[found] >= least]
    best.add(shard.docs[found], scores[found])


def rank_texts(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text",
               most: int = 20, shard_bytes: int = SHARD_BYTES, portion_bytes: int = PORTION_BYTES) -> DataFrame:
    """For each query the ``most`` texts with the highest scores above zero: its key, ``rank``, the text's key and ``score``.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case. A term weighs more the fewer texts hold it, and counts less the
    oftener a text has it already and the longer the text is. Equal scores are ranked by key. All arithmetic is on integers, so the
    result is the same in any order of work. Terms are compared by 64-bit hashes.

    Null and empty texts are in the index without terms; null and empty queries find nothing. Texts that repeat a key are ranked each for
    itself, and texts without a key come last among equals. Queries that repeat a row count once; those that share a key only are
    answered each for itself. Empty tables give an empty table. No other column is read.
    """
    spark = docs.sparkSession
    index = build_index(docs, key, text, shard_bytes)
    texts, terms = (n or 0 for n in index.agg(F.sum("texts"), F.sum("all_terms")).first())
    kind = queries.schema[query_key].dataType
    asked = queries.select(column(query_key).alias("query"), column(query_text).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = -(-size // portion_bytes) or 1
    asked = write_table(asked.withColumn("portion", F.pmod(F.xxhash64("query", "text"), F.lit(portions))), new_output_path(spark, "queries"))
    path = new_output_path(spark, "ranked-texts")
    for portion in range(portions):
        found = ranked(index, asked.where(F.col("portion") == portion).select("query", "text").toArrow(), kind, texts, terms, most)
        found.write.mode("append").parquet(path)
    rows = spark.read.parquet(path)
    return rows.select(F.col("query").alias(query_key), "rank", F.when(F.col("doc") != NO_ID, F.col("doc")).alias(key), "score")


def ranked(index: DataFrame, queries: pa.Table, kind: T.DataType, texts: int, terms: int, most: int) -> DataFrame:
    """The best texts for one portion of queries: (query, rank, doc, score)."""
    hashes, counts = term_hashes(plain_texts(queries["text"]))
    wanted = np.unique(hashes)
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holders_of(index, wanted).tolist()], np.int64)
    places, weights = [], []
    for own in np.split(np.searchsorted(wanted, hashes), np.cumsum(counts)[:-1]):
        times = Counter(own.tolist())
        places.append(np.array(list(times), np.int64))
        weights.append(weight[places[-1]] * np.array(list(times.values()), np.int64))
    shared = index.sparkSession.sparkContext.broadcast(Asked(wanted, places, weights))
    norm = partial(text_norm, texts=texts, terms=terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, best = shared.value, [Best(most) for _ in shared.value.places]
        for batch in batches:
            for n in range(len(batch)):
                shard = Shard(batch.slice(n, 1).to_pylist()[0], norm)
                lists = shard.find(asked.terms)
                for own, places, weights in zip(best, asked.places, asked.weights):
                    search_shard(shard, lists[places], weights, own)
        yield pa.RecordBatch.from_pydict({"number": np.repeat(np.arange(len(best)), [len(b.docs) for b in best]), "doc": np.concatenate([b.docs for b in best] or [np.zeros(0, np.int64)]),
                                          "score": np.concatenate([b.scores for b in best] or [np.zeros(0, np.int64)])})

    found = index.select(*COLUMNS).mapInArrow(search, "number long, doc long, score long")
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc"))
    keys = queries["query"].to_pylist()
    names = index.sparkSession.createDataFrame(list(enumerate(keys)), T.StructType([T.StructField("number", T.LongType()), T.StructField("query", kind)]))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).join(F.broadcast(names), "number").select("query", "rank", "doc", "score")
