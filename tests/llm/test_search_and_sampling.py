"""Ranked search, hard negatives and shuffled shards against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast.llm.hard_negatives import mine_hard_negatives
from pricecast.llm.hilbert import hilbert_keys
from pricecast.llm.search import rank_texts
from pricecast.llm.shards import permuted, shuffled_shards, write_shards

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


# Ranked search


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented words, some very frequent, in short and very long texts with copies, nulls and repeated ids."""
    draw = random.Random(3)
    words = ["".join(draw.choice("aBcdEé4") for _ in range(draw.randint(1, 5))) for _ in range(400)]

    def text(n: int) -> str:
        return "".join(draw.choice(words if draw.random() < 0.5 else words[:9]) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    out: list[tuple[int | None, str | None]] = [(i, text(draw.randint(1, 60))) for i in range(500)]
    copied = text(30)
    out += [(i, copied) for i in range(600, 630)] + [(700, text(20_000)), (701, None), (702, ""), (703, "!?"), (None, copied), (600, copied)]
    return out


def ranking(texts, queries, most=20):
    counts = [Counter(TERM.findall((t or "").translate(LOWER))) for _, t in texts]
    sizes = [c.total() for c in counts]
    known, total = sum(n > 0 for n in sizes), sum(sizes)
    for query, asked in queries:
        scores = [0] * len(texts)
        for term, times in Counter(TERM.findall((asked or "").translate(LOWER))).items():
            weight = math.floor(1000 * math.log((2 * known + 2) / (2 * sum(term in c for c in counts) + 1)))
            for k, c in enumerate(counts):
                if term in c:
                    scores[k] += times * weight * (10**9 * c[term] // (1000 * c[term] + 12 * (75 + 25 * sizes[k] * known // total)))
        order = sorted((k for k in range(len(texts)) if scores[k] > 0), key=lambda k: (-scores[k], math.inf if texts[k][0] is None else texts[k][0]))
        yield from ((query, n, texts[k][0], scores[k]) for n, k in enumerate(order[:most], 1))


@pytest.mark.parametrize("shard_bytes", [1 << 10, 1 << 24])
def test_ranked_search(spark, shard_bytes):
    texts = made_up_texts()
    draw = random.Random(4)
    queries = [(i, " ".join((draw.choice(texts)[1] or "").split()[:20])) for i in range(30)] + [(30, None), (31, "nowhere"), (32, texts[500][1]), (None, texts[0][1])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, score string, portion int").repartition(5)
    asked = spark.createDataFrame(queries + queries[:2], "item_id int, text string")
    found = rank_texts(docs, asked, shard_bytes=shard_bytes, portion_bytes=1000)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert rows(found, *found.columns) == sorted(ranking(texts, dict.fromkeys(queries)), key=str)


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    assert rank_texts(docs, asked).count() == 0
    assert rank_texts(asked.withColumnRenamed("item_id", "doc_id"), asked.limit(0)).count() == 0


# Hard negatives


@pytest.mark.parametrize("dims, bits", [(1, 3), (2, 3), (3, 2), (5, 1)])
def test_neighbours_on_the_curve_are_neighbours_in_the_grid(dims, bits):
    grid = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
    keys = hilbert_keys(grid, bits)
    assert len(set(keys)) == len(grid)
    ordered = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert set(np.abs(np.diff(ordered, axis=0)).sum(axis=1)) == {1}


def negatives(vectors, every):
    """(anchor, positive, rank, negative, scores) for [(id, label, whole numbers)]."""
    for a, label, v in vectors:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, m, w in vectors if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            yield from ((a, positive, n, i, -p, -s) for n, (s, i, _) in enumerate(hard, 1))


@pytest.mark.parametrize("scale", [1.0, 9000.0])
def test_hard_negatives(spark, scale):
    """A third of the vectors are copies of one; the larger scale needs double precision."""
    draw = np.random.default_rng(2)
    points = draw.normal(size=(900, 6)) * scale
    points[:300] = points[0]
    made_up = [(int(i), int(draw.integers(3)), v.tolist()) for i, v in enumerate(points)]
    expected = sorted(negatives([(i, m, [math.floor(256 * x) for x in v]) for i, m, v in made_up], 20), key=str)
    odd = [(2000, None, [1.0] * 6), (2020, 1, None), (2040, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2060, 1, [math.nan] * 6), (2080, 2, [math.inf] * 6), (None, 1, [1.0] * 6),
           (2100, 1, [1e300] * 6), made_up[0], made_up[40]]
    table = spark.createDataFrame([(i, m, v, 1, "x") for i, m, v in made_up + odd], "vec_id long, label int, embedding array<double>, block int, id string")
    found = mine_hard_negatives(table.repartition(7), F.col("vec_id") % 20 == 0)
    assert rows(found, *found.columns) == expected


def test_hard_negatives_of_few_or_short_vectors(spark):
    def found(vectors):
        table = spark.createDataFrame(vectors, "vec_id long, label int, embedding array<float>")
        return rows(mine_hard_negatives(table, F.col("vec_id") == 0), "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

    assert found([]) == []
    assert found([(0, 1, [1.0])]) == []
    assert found([(0, 1, [1.0, 1.0]), (1, 1, [1.0]), (2, 2, [0.0, 0.9]), (3, 2, [])]) == [(0, 1, 1, 2, 65536, 58880)]


# Shards


@pytest.mark.parametrize("count", [1, 2, 3, 16, 17, 1000, 4097])
def test_the_permutation_has_each_place_once_and_can_be_undone(count):
    numbers = np.arange(count)
    places = permuted(numbers, count, 5)
    assert sorted(places.tolist()) == numbers.tolist()
    assert (permuted(places, count, 5, back=True) == numbers).all()
    assert count < 100 or (permuted(numbers, count, 6) != places).any()


SHARDED = "doc_id long, text string, _metadata string, row string, shard string"


def test_shards_hold_every_row_once_whatever_its_source(spark, scratch):
    made_up = [(i % 90 if i % 7 else None, None if i % 11 == 0 else "copied" if i % 3 else f"text {i}", "m", "r", "s") for i in range(1003)]
    computed = spark.createDataFrame(made_up, SHARDED).repartition(5)
    computed.drop("_metadata").write.parquet(f"{scratch}/stored")
    stored = spark.read.parquet(f"{scratch}/stored")
    for table in (computed, stored, stored.where("doc_id > 20"), stored.unionByName(stored), stored.limit(0)):
        dealt = shuffled_shards(table, 16)
        assert dealt.columns == [c for c in table.columns if c != "shard"] + ["shard", "slot"]
        kept = [c for c in table.columns if c != "shard"]
        assert rows(dealt, *kept) == rows(table, *kept)
        slots = dealt.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
        assert all(r["slots"] == list(range(len(r["slots"]))) for r in slots)
        assert not slots or max(len(r["slots"]) for r in slots) - min(len(r["slots"]) for r in slots) <= 1


def test_the_shuffle_is_the_same_in_any_number_of_tasks(spark, scratch):
    spark.range(5000).selectExpr("id as doc_id", "repeat(id, 50) as text").repartition(4).write.parquet(f"{scratch}/stored")
    stored = spark.read.parquet(f"{scratch}/stored")
    once = rows(shuffled_shards(stored, 16), "doc_id", "shard", "slot")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert rows(shuffled_shards(stored, 16), "doc_id", "shard", "slot") == once
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert write_shards(shuffled_shards(stored, 16), f"{scratch}/shards").count() == 5000
    first = spark.read.parquet(f"{scratch}/shards/shard=3").select("slot").collect()
    assert [r[0] for r in first] == list(range(len(first)))
