"""Mine hard negatives: for an anchor vector and one of its nearest of the same label, others that score just below that one.

The vectors are ordered along a Hilbert curve and stored in blocks, so a block holds neighbours. Each block has a zone map: the least and
greatest value of every dimension. Interval arithmetic on it bounds what any vector of the block can score with an anchor. Anchors
look for scores within windows, and only the blocks whose bounds reach into a window are read for it.

Anchors go through the blocks in batches. Each batch is cut into stripes of blocks, likeliest first, and a task keeps the best finds of one stripe. As a
window fills, its lower end rises, so later blocks are often passed over. Scores are integers small enough to be exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.chunks import column
from pricecast.llm.hilbert import hilbert_keys
from pricecast.session import new_output_path, ship_package
from pricecast.sources.sinks import write_table

SCALE = 256
BLOCK_ROWS = 1024
ANCHOR_ROWS = 1024
STRIPES = 8
ZONES_TOGETHER = 1024
GRID_BITS = 4
#: Squared lengths below this keep all scores exact in double precision.
LONGEST = 2.0**53
BLOCKS = "block long, curve binary, ids binary, labels binary, anchors binary, vectors binary, low binary, high binary"
ANCHORS = "id long, label long, curve binary, vector binary, windows array<struct<tag: long, low: double, high: double>>"
BATCHES = "batch long, ids binary, labels binary, vectors binary, tags binary, lows binary, highs binary"


class Shape(NamedTuple):
    """How vectors are stored, and where the grid of the curve lies."""

    dims: int
    kind: type
    middle: np.ndarray
    spread: np.ndarray


def scaled(lists: pa.Array, dims: int | None = None) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros."""
    values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    dims = dims or int(sizes.max(initial=1)) or 1
    if (sizes == dims).all():
        return values.reshape(-1, dims)
    out = np.zeros((len(sizes), dims))
    out[np.arange(dims) < sizes[:, None]] = values
    return out


def shape_of(rows: DataFrame) -> Shape:
    """The number of dimensions, the mean and deviation of each, and the number type that holds all scores exactly."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = scaled(batch["vector"])
            yield pa.RecordBatch.from_pydict({"dim": np.arange(v.shape[1]), "n": np.full(v.shape[1], len(v)), "total": v.sum(axis=0),
                                              "squares": (v * v).sum(axis=0), "longest": np.full(v.shape[1], (v * v).sum(axis=1).max(initial=0))})

    sums = rows.select("vector").mapInArrow(add, "dim long, n long, total double, squares double, longest double").groupBy("dim").agg(
        *[F.sum(c).alias(c) for c in ("n", "total", "squares")], F.max("longest").alias("longest")).orderBy("dim").toPandas()
    n = max(int(sums["n"].max()), 1) if len(sums) else 1
    middle = sums["total"].to_numpy() / n
    spread = np.sqrt(np.maximum(sums["squares"].to_numpy() / n - middle**2, 1e-9))
    return Shape(len(sums), np.float32 if sums["longest"].max() < 2**24 else np.float64, middle, spread)


def in_reach(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor and block, whether a vector within the block's zone can score in one of the anchor's windows, and its highest score."""
    up, down = np.maximum(anchors, 0).astype(np.float64), np.minimum(anchors, 0).astype(np.float64)
    slack = 1e-12 * np.outer(np.linalg.norm(up - down, axis=1), np.linalg.norm(np.maximum(np.abs(lows), np.abs(highs)), axis=1))
    top = up @ highs.T + down @ lows.T + slack
    bottom = up @ lows.T + down @ highs.T - slack
    reached = np.zeros(top.shape, bool)
    for low, high in zip(least.T, most.T):
        reached |= (top >= low[:, None]) & (bottom <= high[:, None])
    return reached, top


class Search:
    """A batch of anchors, and the best finds in each of their windows so far."""

    def __init__(self, row: dict, shape: Shape, same: bool, k: int):
        self.ids, self.labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        n = len(self.ids)
        self.vectors = np.frombuffer(row["vectors"], shape.kind).reshape(n, -1)
        self.tags = np.frombuffer(row["tags"], np.int64)
        self.least = np.frombuffer(row["lows"], np.float64).reshape(n, -1).astype(shape.kind)
        self.most = np.frombuffer(row["highs"], np.float64).reshape(n, -1).astype(shape.kind)
        self.same, self.k = same, k
        self.window, self.score, self.found = np.zeros(0, np.int64), np.zeros(0, shape.kind), np.zeros(0, np.int64)

    def read(self, row: dict) -> None:
        low, high = (np.frombuffer(row[c], np.float64)[None] for c in ("low", "high"))
        reached, _ = in_reach(self.vectors, low, high, self.least, self.most)
        own = np.flatnonzero(reached[:, 0])
        if not len(own):
            return
        ids, labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        scores = self.vectors[own] @ np.frombuffer(row["vectors"], self.vectors.dtype).reshape(len(ids), -1).T
        fits = (self.labels[own, None] == labels) == self.same
        fits &= self.ids[own, None] != ids
        window, score, found = [self.window], [self.score], [self.found]
        for k in range(self.least.shape[1]):
            hits = fits & (scores >= self.least[own, k, None]) & (scores <= self.most[own, k, None])
            anchor, place = np.nonzero(hits)
            window.append(own[anchor] * self.least.shape[1] + k)
            score.append(scores[anchor, place])
            found.append(ids[place])
        self.keep(np.concatenate(window), np.concatenate(score), np.concatenate(found))

    def keep(self, window: np.ndarray, score: np.ndarray, found: np.ndarray) -> None:
        """Keep the best ``k`` of each window, ties by smaller id; a full window's lower end rises to the last of them."""
        order = np.lexsort((found, -score, window))
        window, score, found = window[order], score[order], found[order]
        rank = np.arange(len(window)) - np.searchsorted(window, window)
        last = rank == self.k - 1
        self.least.reshape(-1)[window[last]] = score[last]
        best = rank < self.k
        self.window, self.score, self.found = window[best], score[best], found[best]

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "anchor_id": self.ids[self.window // self.least.shape[1]], "tag": self.tags[self.window],
            "high": self.most.reshape(-1)[self.window].astype(np.float64), "score": self.score.astype(np.int64), "id": self.found})


def mine_hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Every component is multiplied by 256 and rounded down; a score is the inner product of two such vectors. Higher scores come first, and
    of equal ones the smaller key. An anchor, a row for which ``anchors`` holds, has as positives the first ``positives`` other rows of its label. Its negatives for one
    of them are the first ``negatives`` rows of other labels that score at most as high, and at least ``least_percent`` per cent of it. Where fewer
    exist, all are returned; a positive with a score below zero has none.

    Rows take no part if their key or label is null, or their vector is null, holds a null, NaN or infinity, or is so long that scores
    would not be exact (a length of 370,000 before scaling). Shorter vectors count as ending in zeros. Of rows that repeat a key one
    counts, that with the smallest label and vector. An empty table gives an empty table. No other column is read.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def saved(rows: DataFrame, name: str) -> DataFrame:
        return write_table(rows, new_output_path(spark, name))

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x) * float(SCALE**2)
    sound = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (length < LONGEST / 2)
    rows = vectors.select(column(key).cast("long").alias("id"), F.when(column(label).isNotNull(), F.xxhash64(column(label))).alias("label"),
                          column(vector).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.where(sound).groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = saved(rows, "sound-vectors")
    shape = shape_of(rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = scaled(batch["vector"], shape.dims)
            cells = np.clip(((v - shape.middle) / shape.spread + 2) * (1 << GRID_BITS - 2), 0, (1 << GRID_BITS) - 1)
            stored = pa.array([row.tobytes() for row in v.astype(shape.kind)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["label"], batch["anchor"], pa.array(hilbert_keys(cells, GRID_BITS), pa.binary()), stored],
                                             names=["id", "label", "anchor", "curve", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                stored = b"".join(part["vector"].to_pylist())
                v = np.frombuffer(stored, shape.kind).reshape(len(part), -1).astype(np.float64)
                ids, labels, own = (part[c].to_numpy(zero_copy_only=False) for c in ("id", "label", "anchor"))
                yield pa.RecordBatch.from_pylist([{
                    "block": int(ids[0]), "curve": part["curve"][0].as_py(), "ids": ids.tobytes(), "labels": labels.tobytes(), "anchors": own.tobytes(),
                    "vectors": stored, "low": v.min(axis=0).tobytes(), "high": v.max(axis=0).tobytes()}])

    placed = saved(rows.mapInArrow(place, "id long, label long, anchor boolean, curve binary, vector binary"), "placed-vectors")
    blocks = saved(placed.repartitionByRange("curve", "id").sortWithinPartitions("curve", "id").mapInArrow(pack, BLOCKS), "blocks")

    def first_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors, with the score that their nearest ones must reach, as far as their own block tells."""
        for batch in batches:
            for row in batch.to_pylist():
                ids, labels, own = (np.frombuffer(row[c], t) for c, t in (("ids", np.int64), ("labels", np.int64), ("anchors", bool)))
                own = np.flatnonzero(own)
                v = np.frombuffer(row["vectors"], shape.kind).reshape(len(ids), -1)
                scores = np.where((labels[own, None] == labels) & (ids[own, None] != ids), v[own] @ v.T, -np.inf)
                floor = np.sort(scores, axis=1)[:, -positives] if len(ids) >= positives else np.full(len(own), -np.inf)
                yield pa.RecordBatch.from_pydict({
                    "id": ids[own], "label": labels[own], "curve": pa.array([row["curve"]] * len(own), pa.binary()), "vector": pa.array([x.tobytes() for x in v[own]], pa.binary()),
                    "windows": pa.array([[{"tag": 0, "low": x, "high": np.inf}] for x in floor.tolist()], pa.list_(pa.struct([("tag", pa.int64()), ("low", pa.float64()), ("high", pa.float64())])))})

    def batch_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ANCHOR_ROWS):
                part = batch.slice(start, ANCHOR_ROWS)
                windows = part["windows"].to_pylist()
                most = max(map(len, windows))
                filled = [w + [{"tag": 0, "low": np.inf, "high": -np.inf}] * (most - len(w)) for w in windows]
                tags, lows, highs = (np.array([x[c] for w in filled for x in w], t).tobytes() for c, t in (("tag", np.int64), ("low", np.float64), ("high", np.float64)))
                yield pa.RecordBatch.from_pylist([{
                    "batch": part["id"][0].as_py(), "ids": part["id"].to_numpy().tobytes(), "labels": part["label"].to_numpy().tobytes(),
                    "vectors": b"".join(part["vector"].to_pylist()), "tags": tags, "lows": lows, "highs": highs}])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked = Search(row, shape, False, 1)
                lows, highs = (np.frombuffer(b"".join(z[c] for z in row["zones"]), np.float64).reshape(len(row["zones"]), -1) for c in ("low", "high"))
                reached, top = in_reach(asked.vectors, lows, highs, asked.least, asked.most)
                some = np.flatnonzero(reached.any(axis=0))
                yield pa.RecordBatch.from_pydict({"batch": np.full(len(some), row["batch"]), "block": np.array([row["zones"][z]["block"] for z in some], np.int64),
                                                  "hope": np.where(reached, top, -np.inf).max(axis=0)[some]})

    groups = -(-blocks.count() // ZONES_TOGETHER)
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(max(groups, 1))).alias("group")).agg(F.collect_list(F.struct("block", "low", "high")).alias("zones"))
    stripe = F.pmod(F.xxhash64("block"), F.lit(STRIPES)).alias("stripe")

    def best(asking: DataFrame, same: bool, k: int) -> DataFrame:
        """The best ``k`` finds in each window of the anchors, among rows of the same label or of others."""

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked = None
            for batch in batches:
                for row in batch.to_pylist():
                    if row["tags"] is None:
                        asked.read(row)
                    else:
                        if asked:
                            yield asked.result()
                        asked = Search(row, shape, same, k)
            if asked:
                yield asked.result()

        parts = -(-asking.count() // ANCHOR_ROWS)
        batches = saved(asking.repartitionByRange(max(parts, 1), "curve", "id").sortWithinPartitions("curve", "id").mapInArrow(batch_anchors, BATCHES), "anchor-batches")
        everywhere = batches.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1))))
        chosen = saved(everywhere.join(zones, "group").drop("group").mapInArrow(choose, "batch long, block long, hope double"), "blocks-to-read")
        heads = batches.withColumn("stripe", F.explode(F.sequence(F.lit(0), F.lit(STRIPES - 1)))).withColumn("hope", F.lit(float("inf"))).withColumn("first", F.lit(True))
        read = chosen.join(blocks.drop("curve", "anchors"), "block").select("batch", stripe, "hope", "ids", "labels", "vectors", "low", "high").withColumn("first", F.lit(False))
        stream = heads.unionByName(read, allowMissingColumns=True).repartition("batch", "stripe").sortWithinPartitions("batch", "stripe", F.desc("first"), F.desc("hope"))
        found = stream.mapInArrow(search, "anchor_id long, tag long, high double, score long, id long")
        rank = F.row_number().over(Window.partitionBy("anchor_id", "tag").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    asking = saved(blocks.drop("low", "high").mapInArrow(first_windows, ANCHORS), "anchors")
    nearest = best(asking, True, positives).where("score >= 0")
    lowest = F.expr(f"(score * {least_percent} + 99) div 100")
    windows = nearest.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("id").alias("tag"), lowest.cast("double").alias("low"), F.col("score").cast("double").alias("high"))).alias("windows"))
    windows = saved(asking.drop("windows").join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id"), "windows")
    return best(windows, False, negatives).select(
        "anchor_id", F.col("tag").alias("positive_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        F.col("high").cast("long").alias("positive_score"), F.col("score").alias("negative_score"))
