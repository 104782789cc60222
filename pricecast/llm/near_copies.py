"""Find near copies of texts with ordered min-hash sketches, and check each candidate by alignment.

A text is its runs of five words, each labelled with how often it came before. A sketch orders all labelled runs by a hash,
takes the few smallest and keeps the order in which these stand in the text. So texts share a sketch if they share runs in
the same order, which follows their edit distance more closely than a set of runs does.

Links join texts into groups, so texts that share a sketch are first compared with one of them alone. This is enough where all are near
copies. Where it leaves several groups in a sketch, as on pages of one template, every text is compared with every text of another group.
The template fills most of such texts' sketches, so they get a few more.
Large sketches are cut into pieces by length, and each two pieces that can hold near copies of each other are one block.

Before two texts are aligned, they are tested on counts of words in bins. Bins never differ by more than the texts do, so this
rules out most other pairs and no near copies. In a block the test is a few matrix products. A pair that shares several sketches is
aligned in the first of them only, and not at all once other links have joined its groups.

Texts with many scattered changes can lack a common sketch. Of pairs of 150 words with changed words at random places, this share
has one: 99% with 10% of the words changed, 92% with 15% and 67% with 20%. Where every fifth word is changed, no run of five is left, so none has.

So an exact search finds the rest. An edit changes no more short runs than a run has words, so near copies have many short runs in
common. Texts of which other texts hold too few runs have no near copy and are left out from the start. All others are compared by
word counts with all texts of a similar length, in blocks of bounded size, unless they share a sketch, and what is left is aligned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.llm.alignment import edits_within
from pricecast.llm.chunks import FEWEST_CHUNKS, NO_ID, answer, ask, column, values_of
from pricecast.llm.components import component_ids
from pricecast.llm.words import Words, hashed_words, mixed, plain_texts, run_hashes, run_starts, text_slices
from pricecast.session import new_output_path, ship_package
from pricecast.sources.sinks import write_table

RUN_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 32
RUNS_A_SKETCH = 2
#: So many more sketches has a text that one comparison leaves apart from others of its sketches.
MORE_SKETCHES = 8
BINS = 256
FINE_BINS = 2048
#: A piece of a sketch holds so many words; each text counts as ``TEXT_WORDS`` more than it has.
PIECE_WORDS, TEXT_WORDS = 1_000_000, 250
#: The same for texts of similar length, of which only word counts are compared, and for texts whose runs are looked up together.
LENGTH_PIECE_WORDS, CHUNK_WORDS = 4_000_000, 1_500_000
#: The low bits of a run's hash make room for the number of its text in a chunk. A shard tells the leading bits, so half of the rest is sent.
_TEXT_BITS = np.uint64(21)
_RUNS = np.dtype([("hash", "<u8"), ("part", "<u4")])


def labelled(runs: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that also tell apart the first, second, third time that a run comes in a text."""
    own = mixed(runs ^ (text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    order = np.argsort(own, kind="stable")
    ordered = own[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    firsts = np.flatnonzero(new)
    count = np.empty(len(runs), np.uint64)
    count[order] = np.arange(len(runs)) - firsts[np.cumsum(new) - 1]
    return mixed(runs + count * np.uint64(0xA0761D6478BD642F))


def ordered_sketches(texts: pa.Array, run_words: int, sketches: int, size: int, seed: int) -> list[np.ndarray]:
    """For each text an array of sketches, empty if it has fewer words than a run."""
    words = hashed_words(texts)
    at, text = run_starts(words.counts, run_words)
    if not len(at):
        return [np.zeros(0, np.int64)] * len(texts)
    runs = labelled(run_hashes(words.hashes, run_words)[at], text)
    firsts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    counts = np.diff(np.r_[firsts, len(text)])
    bits = np.uint64(max(20, len(runs).bit_length()))
    place = np.arange(len(runs), dtype=np.uint64)
    low = (np.uint64(1) << bits) - np.uint64(1)
    factors = mixed(np.arange(1, sketches + 1, dtype=np.uint64) + np.uint64(seed)) | np.uint64(1)
    out = np.empty((len(firsts), sketches), np.uint64)
    for k, factor in enumerate(factors):
        order = (runs * factor) & ~low | place
        chosen = np.empty((size, len(firsts)), np.int64)
        for n in range(size):
            least = (np.minimum.reduceat(order, firsts) & low).astype(np.int64)
            chosen[n] = np.where(counts > n, least, chosen[0])
            order[chosen[n]] = np.uint64(2**64 - 1)
        chosen.sort(axis=0)
        key = np.full(len(firsts), factor)
        for row in chosen:
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + runs[row])
        out[:, k] = key
    found = [np.zeros(0, np.int64)] * len(texts)
    for row, sketch in zip(text[firsts].tolist(), out.view(np.int64)):
        found[row] = sketch
    return found


def runs_in_order(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of a chunk in order, where each starts among all its runs, the text of each of these, and how many words each text has.

    Each text gets ``size - 1`` borders at both ends that count as words, so an edit changes ``size`` runs at most, and short texts have runs too.
    """
    found, counts = [], []
    for start, end in text_slices(texts):
        words = hashed_words(texts.slice(start, end - start))
        bordered = np.zeros(len(words.hashes) + 2 * (size - 1) * (end - start), np.uint64)
        text = np.repeat(np.arange(end - start), words.counts)
        bordered[np.arange(len(text)) + (size - 1) * (2 * text + 1)] = words.hashes
        at, text = run_starts(words.counts + 2 * (size - 1), size)
        found.append(run_hashes(bordered, size)[at] >> _TEXT_BITS << _TEXT_BITS | (text + start).astype(np.uint64))
        counts.append(words.counts)
    both = np.sort(np.concatenate(found))
    runs = both >> _TEXT_BITS << _TEXT_BITS
    firsts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    return runs[firsts], firsts, (both ^ runs).astype(np.int64), np.concatenate(counts)


def texts_with_common_runs(parts: DataFrame, shards: int, similarity: float) -> DataFrame:
    """Those of the different texts in ``parts`` (chunk, hash, text) that can have near copies, as other texts hold enough of their runs.

    Texts need at least one word. Of two near copies, the longer one has n words and ``n * (1 - similarity)`` edits at most. Each changes as
    many runs as a run has words, and all other runs are common.
    """
    size = max(1, int(0.6 / (1 - min(similarity, 0.9)) + 1e-9))

    def name_runs(table: pa.Table) -> np.ndarray:
        runs = runs_in_order(plain_texts(table["text"]), size)[0]
        items = np.empty(len(runs), _RUNS)
        items["hash"], items["part"] = runs, runs >> _TEXT_BITS & np.uint64(2**32 - 1)
        return items

    def held_elsewhere(parts: np.ndarray) -> np.ndarray:
        both = np.sort(parts.astype(np.uint64) << np.uint64(32) | np.arange(len(parts), dtype=np.uint64))
        same = both[1:] >> np.uint64(32) == both[:-1] >> np.uint64(32)
        found = np.zeros(len(parts), bool)
        found[both & np.uint64(2**32 - 1)] = np.r_[same, False] | np.r_[False, same]
        return found

    def keep(table: pa.Table, answers: pa.Table) -> pa.Table:
        runs, firsts, text, words = runs_in_order(plain_texts(table["text"]), size)
        ends = np.r_[firsts[1:], len(text)]
        common = values_of(answers, runs, shards) | (text[firsts] != text[ends - 1])
        held = np.bincount(text[np.repeat(common, ends - firsts)], minlength=len(words))
        enough = words * (1 - size * (1 - similarity)) + size - 1 - 1e-6
        return table.select(["hash", "text"]).filter(pa.array(held >= enough))

    answers = answer(ask(parts, name_runs, shards, field="part"), held_elsewhere, np.dtype("<u4"))
    return parts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(keep, "hash long, text string")


def word_bins(words: Words, bins: int = BINS) -> np.ndarray:
    """For each text, how many of its words fall into each bin, 255 at most."""
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    counts = np.bincount(text * bins + (words.hashes % np.uint64(bins)).astype(np.int64), minlength=len(words.counts) * bins)
    return np.minimum(counts, 255).astype(np.uint8).reshape(-1, bins)


def alike(a: str, b: str, similarity: float) -> bool:
    """Whether the share of words that stay when one text is edited into the other is high enough."""
    x, y = a.encode().split(), b.encode().split()
    longest = max(len(x), len(y))
    most = int(longest * (1 - similarity) + 1e-9)
    if abs(len(x) - len(y)) > most:
        return False
    if len(x) == len(y) and sum(map(bytes.__ne__, x, y)) <= most:
        return True
    p, q = Counter(x), Counter(y)
    return max((p - q).total(), (q - p).total()) <= most and edits_within(x, y, most) is not None


def pairs_in_block(fine: np.ndarray, words: np.ndarray, group: np.ndarray, sketches: np.ndarray, left: np.ndarray, right: np.ndarray,
                   similarity: float) -> Iterator[np.ndarray]:
    """For pairs of texts that bins don't rule out as near copies: how many words one lacks at least, and the rows of both.

    Texts of one group make no pair, nor do those that have one of ``sketches`` in common.
    """
    sums = fine.sum(axis=1, dtype=np.int64)
    bins = fine.reshape(len(fine), -1, BINS).sum(axis=1, dtype=np.int64)
    # Two counts share as many words as there are levels that both reach. What is above the last level is bounded by the smaller rest.
    levels = np.arange(1, min(16, 2 + int(words.max()) // 64))
    rest = sums - np.minimum(bins, levels[-1]).sum(axis=1)

    def reached(rows: np.ndarray) -> np.ndarray:
        return (bins[rows, None, :] >= levels[:, None]).reshape(len(rows), -1).astype(np.float32)

    others = reached(right).T
    for start in range(0, len(left), 64):
        some = left[start:start + 64]
        most = np.maximum(words[some, None], words[right]) * (1 - similarity) + 1e-6
        longest = np.maximum(sums[some, None], sums[right])
        close = longest - reached(some) @ others - np.minimum(rest[some, None], rest[right]) <= most
        close &= group[some, None] != group[right]
        if len(left) == len(right) == len(fine):
            close &= some[:, None] < right
        at, to = np.nonzero(close)
        for first in range(0, len(at), 4096):
            i, j = at[first:first + 4096], to[first:first + 4096]
            new = ~(sketches[some[i]] == sketches[right[j]]).any(axis=1)
            i, j = i[new], j[new]
            lacking = longest[i, j] - np.minimum(fine[some[i]], fine[right[j]]).sum(axis=1, dtype=np.int64)
            yield np.stack([lacking, some[i], right[j]])[:, lacking <= most[i, j]]


def links_in_block(sketch: int, table: pa.Table, similarity: float) -> pa.Table:
    """Near copies among these texts that join groups, which ``component`` names.

    Texts on the ``left`` are compared with those on the ``right``, unless they share a sketch that comes before this one.
    """
    texts = plain_texts(table["text"])
    counted = [hashed_words(texts.slice(start, end - start)) for start, end in text_slices(texts)]
    fine, words = np.concatenate([word_bins(w, FINE_BINS) for w in counted]), np.concatenate([w.counts for w in counted])
    ids, (_, group) = table["hash"].to_numpy(), np.unique(table["component"].to_numpy(), return_inverse=True)
    sketches = np.array(table["sketches"].to_pylist())
    before = sketches[:, :np.flatnonzero(sketches[0] == sketch)[0]]
    left, right = (np.flatnonzero(table[side].to_numpy(zero_copy_only=False)) for side in ("left", "right"))
    pairs = np.concatenate([np.zeros((3, 0), np.int64), *pairs_in_block(fine, words, group, before, left, right, similarity)], axis=1)
    links = []
    for _, a, b in pairs[:, np.argsort(pairs[0], kind="stable")].T.tolist():
        if group[a] != group[b] and alike(texts[a].as_py(), texts[b].as_py(), similarity):
            group[group == group[b]] = group[a]
            links.append((a, b))
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": ids[a], "b": ids[b]})


def pairs_of_similar_length(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of ``texts`` (hash, words, fine, component, sketches) that word counts don't rule out as near copies.

    Texts of one component make no pair, nor do those that have a sketch in common. Near copies are in the same band of lengths or in
    neighbouring ones. Large bands are cut into pieces, and each two pieces of such bands are one block.
    """
    texts = texts.withColumn("band", F.floor(F.log("words") / -np.log(0.99 * similarity)))
    bands = texts.groupBy("band").agg(F.ceil(F.sum(F.col("words") + TEXT_WORDS) / LENGTH_PIECE_WORDS).alias("pieces"))
    pieces = bands.select("band", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"))
    one, two = (pieces.select(F.struct("band", "piece").alias(side)) for side in ("row", "col"))
    blocks = one.join(two, (F.col("row.band") == F.col("col.band")) & (F.col("row.piece") <= F.col("col.piece")) | (F.col("row.band") + 1 == F.col("col.band")))
    blocks = blocks.select("row", "col", F.explode(F.array_distinct(F.array("row", "col"))).alias("own"))
    placed = texts.join(F.broadcast(bands), "band").withColumn("own", F.struct("band", F.pmod(F.xxhash64("hash"), "pieces").alias("piece")))
    dealt = placed.join(F.broadcast(blocks), "own").select(
        "row", "col", "hash", "words", "fine", "component", "sketches", (F.col("own") == F.col("row")).alias("left"), (F.col("own") == F.col("col")).alias("right"))

    def compare(table: pa.Table) -> pa.Table:
        ids, words = table["hash"].to_numpy(), table["words"].to_numpy()
        fine = np.frombuffer(b"".join(table["fine"].to_pylist()), np.uint8).reshape(-1, FINE_BINS)
        _, group = np.unique(table["component"].to_numpy(), return_inverse=True)
        left, right = (np.flatnonzero(table[side].to_numpy(zero_copy_only=False)) for side in ("left", "right"))
        # Texts without sketches share none: their own hash stands for them.
        counts = pc.list_value_length(table["sketches"]).to_numpy()
        sketches = np.repeat(ids[:, None], max(1, counts.max()), axis=1)
        sketches[counts > 0] = pc.list_flatten(table["sketches"]).to_numpy().reshape(-1, sketches.shape[1])
        pairs = [np.zeros((3, 0), np.int64)]
        if len(left) and len(right):
            pairs.extend(pairs_in_block(fine, words, group, sketches, left, right, similarity))
        _, a, b = np.concatenate(pairs, axis=1)
        return pa.table({"a": ids[a], "b": ids[b]})

    dealt = dealt.repartition(max(64, 4 * texts.sparkSession.sparkContext.defaultParallelism), "row", "col")
    return dealt.groupBy("row", "col").applyInArrow(compare, "a long, b long")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, run_words: int = RUN_WORDS,
                sketches: int = SKETCHES, runs_a_sketch: int = RUNS_A_SKETCH, seed: int = 7) -> DataFrame:
    """One row for each row of ``docs``: its key, ``keep_id``, the smallest key in its group, and ``kept``, if that is its own.

    Two texts are linked if at least ``similarity`` of the longer one's words stay when one is edited into the other; groups are
    what links join. Texts without a word, among them null and empty ones, are grouped with exact copies only. Rows that repeat a
    key share its fate where their texts do. Rows without a key come last. An empty table gives an empty table. No other column is read.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def saved(rows: DataFrame, name: str) -> DataFrame:
        return write_table(rows, new_output_path(spark, name))

    rows = docs.select(column(key).cast("long").alias("id"), F.coalesce(column(text), F.lit("")).alias("text"))
    rows = rows.select("id", F.coalesce("id", F.lit(NO_ID)).alias("key"), F.xxhash64("text").alias("hash"), "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_texts(batch["text"])
            for start, end in text_slices(texts):
                piece, part = texts.slice(start, end - start), batch.slice(start, end - start)
                found = ordered_sketches(piece, run_words, sketches, runs_a_sketch, seed)
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate(found)))
                words = hashed_words(piece)
                bins = pa.array([row.tobytes() for row in word_bins(words)], pa.binary())
                yield pa.RecordBatch.from_arrays([part["id"], part["key"], part["hash"], pa.array(words.counts, pa.int64()), bins, lists],
                                                 names=["id", "key", "hash", "words", "bins", "sketches"])

    def sketch_more(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_texts(batch["text"])
            found = [own for start, end in text_slices(texts)
                     for own in ordered_sketches(texts.slice(start, end - start), run_words, MORE_SKETCHES, runs_a_sketch, seed + sketches)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=[*batch.schema.names, "more"])

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16) for c in ("a_bins", "b_bins"))
            longest = np.maximum(batch["a_words"].to_numpy(), batch["b_words"].to_numpy())
            apart = np.maximum(np.maximum(x - y, 0).sum(axis=1), np.maximum(y - x, 0).sum(axis=1))
            yield batch.select(["a", "b"]).filter(pa.array(apart <= longest * (1 - similarity) + 1e-9))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [alike(x, y, similarity) for x, y in zip(batch["a_text"].to_pylist(), batch["b_text"].to_pylist())]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = plain_texts(batch["text"])
            for start, end in text_slices(texts):
                fine = word_bins(hashed_words(texts.slice(start, end - start)), FINE_BINS)
                yield pa.RecordBatch.from_arrays([batch["hash"].slice(start, end - start), pa.array([row.tobytes() for row in fine], pa.binary())], names=["hash", "fine"])

    sketched = saved(rows.select("id", "key", "hash", "text").mapInArrow(
        sketch, "id long, key long, hash long, words long, bins binary, sketches array<long>"), "sketches")
    texts = saved(sketched.groupBy("hash").agg(
        F.min("key").alias("key"), *(F.any_value(c).alias(c) for c in ("words", "bins", "sketches"))), "texts")

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.withColumnsRenamed({c: f"{name}_{c}" for c in table.columns if c != "hash"} | {"hash": name})

    sharing = Window.partitionBy("sketch")
    met = saved(texts.select("hash", F.explode("sketches").alias("sketch")).select(
        "sketch", "hash", F.min("hash").over(sharing).alias("first"), F.count(F.lit(1)).over(sharing).alias("texts")).where("texts > 1"), "shared-sketches")
    # Whole texts are moved once, to leave out those that can't have near copies. Later joins read what is left.
    worded = texts.where("words > 0")
    total = worded.agg(F.sum("words")).first()[0] or 0
    chunks = max(FEWEST_CHUNKS, 1 << (total // CHUNK_WORDS).bit_length())
    parts = rows.select("hash", "key", "text").join(worded.select("hash", "key"), ["hash", "key"], "left_semi").withColumn(
        "chunk", F.pmod(F.xxhash64("hash"), F.lit(chunks))).repartition("chunk").groupBy("chunk", "hash", "key").agg(F.any_value("text").alias("text"))
    sharers = saved(texts_with_common_runs(parts.select("chunk", "hash", "text"), chunks, similarity), "shared-texts")
    counted = texts.select("hash", "words", "bins")
    compared = met.where("hash != first").select(F.col("first").alias("a"), F.col("hash").alias("b")).distinct()
    pairs = saved(compared.join(side(counted, "a"), "a").join(side(counted, "b"), "b").mapInArrow(near, "a long, b long"), "first-pairs")

    def aligned(pairs: DataFrame) -> DataFrame:
        return pairs.join(side(sharers, "a"), "a").join(side(sharers, "b"), "b").select("a", "b", "a_text", "b_text").mapInArrow(check, "a long, b long")

    links = saved(aligned(pairs), "alike")
    groups = saved(component_ids(links), "first-groups")

    # What one comparison leaves: sketches whose texts are still in several groups. Only texts of the largest one needn't be compared with each other.
    placed = saved(met.where("texts > 2").join(groups, F.col("hash") == F.col("id"), "left").select(
        "sketch", "hash", F.coalesce("component", "hash").alias("component")), "placed-texts")
    several = placed.groupBy("sketch").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("sketch")
    crowd = saved(placed.join(several, "sketch").select("hash", "component").distinct().join(
        texts.select("hash", "words", "sketches"), "hash"), "texts-apart")
    whole = sharers.join(crowd.select("hash"), "hash", "left_semi")
    whole = saved(whole.mapInArrow(sketch_more, "hash long, text string, more array<long>").join(crowd, "hash").withColumn(
        "sketches", F.concat("sketches", "more")), "whole-texts")
    placed = placed.unionByName(whole.select(F.explode("more").alias("sketch"), "hash", "component"))
    largest = placed.groupBy("sketch", "component").agg(F.count(F.lit(1)).alias("n")).groupBy("sketch").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    same, weight = F.col("component") == F.col("largest"), F.col("words") + TEXT_WORDS
    place = F.floor(F.sum(weight).over(Window.partitionBy("sketch", same).orderBy("words", "hash")) / PIECE_WORDS)
    piece = F.when(F.sum(weight).over(sharing) <= PIECE_WORDS, 0).when(same, -1 - place).otherwise(place)
    apart = saved(placed.join(largest, "sketch").join(crowd.select("hash", "words"), "hash").select(
        "sketch", piece.alias("piece"), "hash", "component", "words"), "dealt-texts")
    pieces = apart.groupBy("sketch", "piece").agg(F.min("words").alias("low"), F.max("words").alias("high"))
    one = pieces.select("sketch", F.col("piece").alias("row"), F.struct("low", "high").alias("one"))
    two = pieces.select("sketch", F.col("piece").alias("col"), F.struct("low", "high").alias("two"))
    fits = (F.col("one.low") * similarity <= F.col("two.high") + 1e-6) & (F.col("two.low") * similarity <= F.col("one.high") + 1e-6)
    blocks = one.join(two, "sketch").where((F.col("row") <= F.col("col")) & (F.col("col") >= 0) & fits).select(
        "sketch", "row", "col", F.explode(F.array_distinct(F.array("row", "col"))).alias("piece"))
    dealt = apart.join(blocks, ["sketch", "piece"]).join(whole.select("hash", "text", "sketches"), "hash").select(
        "sketch", "row", "col", "hash", "component", "text", "sketches", (F.col("piece") == F.col("row")).alias("left"), (F.col("piece") == F.col("col")).alias("right"))

    def compare(group: tuple, table: pa.Table) -> pa.Table:
        return links_in_block(group[0].as_py(), table, similarity)

    # Blocks are small but take long, so they are dealt by number rather than by size.
    dealt = dealt.repartition(max(64, 4 * spark.sparkContext.defaultParallelism), "sketch", "row", "col")
    others = saved(dealt.groupBy("sketch", "row", "col").applyInArrow(compare, "a long, b long"), "other-links")

    # Near copies that share no sketch.
    binned = sharers.mapInArrow(count_words, "hash long, fine binary").join(texts.select("hash", "words", "sketches"), "hash").join(
        groups, F.col("hash") == F.col("id"), "left").select("hash", "words", "fine", "sketches", F.coalesce("component", "hash").alias("component"))
    pairs = saved(pairs_of_similar_length(saved(binned, "word-counts"), similarity), "other-pairs")
    rest = saved(aligned(pairs), "scattered-links")
    links = groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(others).unionByName(rest)

    groups = component_ids(links)
    named = texts.select("hash", "key").join(groups, F.col("hash") == F.col("id"), "left").select(
        "hash", "key", F.coalesce("component", "hash").alias("component"))
    named = saved(named, "text-groups")
    least = saved(named.groupBy("component").agg(F.min("key").alias("keep")), "group-ids")
    kept = saved(named.join(least, "component").select("hash", "keep"), "kept-ids")
    return sketched.select("id", "key", "hash").join(kept, "hash").select(
        F.col("id").alias(key), F.when(F.col("keep") != NO_ID, F.col("keep")).alias("keep_id"), (F.col("key") == F.col("keep")).alias("kept"))
