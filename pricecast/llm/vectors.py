"""Find near copies among vectors with an index of their nearest reference points.

Some vectors are pivots. Each vector is described by its nearest pivots, nearest first, and entered in the inverted list of
each. Vectors with one label that share enough lists are compared by cosine. A pair that shares several lists counts in the
first of them only, so links are counted without being listed. Long lists are cut into blocks, and each pair of blocks is one
matrix product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.chunks import NO_ID, column
from pricecast.llm.components import component_ids
from pricecast.session import new_output_path, ship_package
from pricecast.sources.sinks import write_table

COSINE = 0.93
NEAREST = 10
SHARED = 1
BLOCK_ROWS = 1500
FEWEST_PIVOTS, MOST_PIVOTS = 64, 4096


def unit_rows(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    flat = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def roots_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` points the smallest point that links between ``a`` and ``b`` lead to."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def linked_in_block(table: pa.Table, pivot: int, cosine: float, shared: int, pivots: int) -> pa.Table:
    """How many vectors each one of these is linked to in this block, and the first that links lead to.

    Rows on the ``left`` are compared with those on the ``right``; in a block on the diagonal all are both.
    """
    rows, weight, ids = unit_rows(table["vector"]), table["copies"].to_numpy(), table["id"].to_numpy()
    near = np.zeros((len(rows), pivots), np.float32)
    near[np.arange(len(rows))[:, None], np.array(table["near"].to_pylist())] = 1
    left, right = np.flatnonzero(table["left"].to_numpy(zero_copy_only=False)), np.flatnonzero(table["right"].to_numpy(zero_copy_only=False))
    good = rows[left] @ rows[right].T >= cosine
    good &= near[left] @ near[right].T >= shared
    good &= near[left, :pivot] @ near[right, :pivot].T == 0
    if len(left) == len(rows) and len(right) == len(rows):
        np.fill_diagonal(good, False)
        links = good @ weight
    else:
        links = np.zeros(len(rows), np.int64)
        links[left] += good @ weight[right]
        links[right] += good.T @ weight[left]
    a, b = np.nonzero(good)
    roots = roots_of(len(rows), left[a], right[b])
    any_ = links > 0
    return pa.table({"id": ids[any_], "links": links[any_].astype(np.int64), "root": ids[roots[any_]]})


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE,
                 nearest: int = NEAREST, shared: int = SHARED, pivots: int | None = None) -> DataFrame:
    """One row for each row of ``vectors``: its key, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not null, their cosine in double precision is at least ``cosine``, and ``shared`` of
    their ``nearest`` pivots agree. ``n_links`` counts the other vectors linked to one, ``component_id`` is the smallest key
    that links lead to, and ``kept`` says that it is the row's own. ``pivots`` vectors are a sample of that size, by
    default four times the root of the number of distinct vectors and at most 4096; all vectors are in the index.

    Vectors that are null, empty, all zero, or hold a null, NaN or infinity link with nothing, nor do vectors of different
    lengths. Equal vectors are compared once. Rows that repeat a key count as one vector each. A row without a key comes
    last. An empty table gives an empty table. No other column is read.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def saved(rows: DataFrame, name: str) -> DataFrame:
        return write_table(rows, new_output_path(spark, name))

    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(column(key).cast("long").alias("key"), column(vector).cast("array<double>").alias("vector"), column(label).alias("label"))
    rows = rows.withColumn("same", F.when(F.col("label").isNotNull() & sound, F.xxhash64("label", "vector")))
    classes = saved(rows.where("same is not null").groupBy(F.col("same").alias("id")).agg(
        F.min(F.coalesce("key", F.lit(NO_ID))).alias("key"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector"),
        F.any_value(F.xxhash64("label", F.size("vector"))).alias("label")), "vectors")
    count = classes.count()
    most = min(MOST_PIVOTS, pivots or max(FEWEST_PIVOTS, int(4 * count**0.5)))
    chosen = classes.orderBy(F.xxhash64("id"), "id").limit(most).select("vector").toArrow()["vector"].to_pylist()
    points = {n: unit_rows(pa.array([v for v in chosen if len(v) == n])) for n in {len(v) for v in chosen}}
    known = spark.sparkContext.broadcast(points)

    def describe(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch["vector"].to_pylist()])
            near = np.zeros((len(batch), nearest), np.int64)
            for n in set(sizes.tolist()) & set(known.value):
                own = np.flatnonzero(sizes == n)
                far = -(unit_rows(batch["vector"].take(pa.array(own))) @ known.value[n].T)
                first = np.argsort(far, axis=1, kind="stable")[:, :nearest]
                near[own] = np.pad(first, ((0, 0), (0, nearest - first.shape[1])), "edge")
            lists = pa.FixedSizeListArray.from_arrays(pa.array(near.ravel()), nearest).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "near"])

    described = saved(classes.select("id", "copies", "label", "vector").mapInArrow(
        describe, "id long, copies long, label long, vector array<double>, near array<long>"), "described-vectors")
    listed = described.withColumn("pivot", F.explode(F.array_distinct("near")))
    sizes = saved(listed.groupBy("label", "pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")), "list-sizes")
    own, other = F.col("own"), F.col("other")
    blocks = (
        listed.join(sizes, ["label", "pivot"]).withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("label", "pivot", F.least(own, other).alias("row"), F.greatest(own, other).alias("col"), "id", "copies", "vector", "near",
                (own <= other).alias("left"), (own >= other).alias("right")))

    def compare(group: tuple, table: pa.Table) -> pa.Table:
        return linked_in_block(table, group[1].as_py(), cosine, shared, most)

    found = saved(blocks.groupBy("label", "pivot", "row", "col").applyInArrow(compare, "id long, links long, root long"), "vector-links")
    groups = component_ids(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = saved(classes.select("id", "key", "copies").join(links, "id", "left").join(groups, "id", "left").select(
        "id", "key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component")), "linked-vectors")
    least = saved(named.groupBy("component").agg(F.min("key").alias("least")), "vector-groups")
    named = saved(named.join(least, "component").select(F.col("id").alias("same"), "links", "least"), "vector-ids")
    first = F.coalesce(F.when(F.col("least") != NO_ID, F.col("least")), "key")
    out = rows.select("key", "same").join(named, "same", "left")
    return out.select(F.col("key").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), first.alias("component_id"),
                      F.col("key").eqNullSafe(first).alias("kept"))
