"""Pack tokenized documents into sequences whose mix of sources follows given proportions.

Documents are dealt into chunks by a hash. In a chunk each source is a queue of tokens. For each sequence, every source is
owed its share of the length, plus what it was owed before; the sequence takes from each queue the whole tokens that it is
owed. Debts carry over from sequence to sequence. They also carry over from chunk to chunk: what the chunks before it leave
a source owed follows from their token counts alone, so all chunks are packed at the same time.
"""

from __future__ import annotations

import json
import os
import string
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricecast.llm.chunks import column, dealt
from pricecast.llm.words import hashed_words, plain_texts, text_slices
from pricecast.session import new_output_path
from pricecast.sources.sinks import write_table

LENGTH = 2048
END_ID = 1
#: A worker forgets all words once it knows so many.
MEMO_WORDS, SLOTS = 1_000_000, 1 << 22
#: Longer words are left to the tokenizer itself.
MOST_LETTERS = 40
NEVER = np.int32(2**31 - 1)
WORD_END = "</w>"
PUNCTUATION = string.punctuation
BLOCK = 4096
PIECES = "source string, key long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions from each start on, as many as ``counts`` says, one span after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class Merges:
    """The merges of a byte-pair tokenizer, applied to many words at a time."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        other = iter(range(256, 512))
        chars = [chr(b if b in plain else next(other)) for b in range(256)]
        self.inner, self.last = (np.array([vocab[c + end] for c in chars], np.uint32) for end in ("", WORD_END))
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.made = np.array([vocab[a + b] for a, b in merges], np.uint32)
        ranks = {vocab[a] << 16 | vocab[b]: rank for rank, (a, b) in enumerate(merges)}
        self.pairs = np.array(sorted(ranks), np.uint32)
        self.ranks = np.array([ranks[p] for p in self.pairs.tolist()], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair of tokens is merged, ``NEVER`` if it isn't."""
        pair = left << np.uint32(16) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def apply(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, which are spans of ``data``, and how many each has.

        Words of equal length are the rows of a table. Each merge makes a row one token shorter, so it moves on to the table
        of that length, until none of its pairs can be merged.
        """
        counts, done = np.zeros(len(starts), np.int64), []
        order = np.argsort(sizes, kind="stable")
        edges = np.searchsorted(sizes[order], np.arange(sizes.max(initial=0) + 2))
        words, tokens, ranks = np.zeros(0, np.int64), np.zeros((0, len(edges) - 2), np.uint32), np.zeros((0, max(len(edges) - 3, 0)), np.int32)
        for size in range(len(edges) - 2, 0, -1):
            own = order[edges[size]:edges[size + 1]]
            letters = data[starts[own, None] + np.arange(size)]
            fresh = np.concatenate([self.inner[letters[:, :-1]], self.last[letters[:, -1:]]], axis=1)
            words, tokens = np.concatenate([words, own]), np.concatenate([tokens, fresh])
            ranks = np.concatenate([ranks, self.rank(fresh[:, :-1], fresh[:, 1:])])
            best = ranks.argmin(axis=1) if size > 1 else np.zeros(len(words), np.int64)
            first = ranks[np.arange(len(words)), best] if size > 1 else np.full(len(words), NEVER)
            final = first == NEVER
            counts[words[final]] = size
            done.append((words[final], tokens[final]))
            if size == 1:
                break
            words, tokens, ranks, best, first = (x[~final] for x in (words, tokens, ranks, best, first))
            row = np.arange(len(words))
            tokens[row, best] = self.made[first]
            tokens = tokens[np.arange(size) != best[:, None] + 1].reshape(len(words), size - 1)
            ranks = ranks[np.arange(size - 1) != best[:, None]].reshape(len(words), size - 2)
            for left in (best - 1, best):
                some = row[(left >= 0) & (left < size - 2)]
                at = left[some]
                ranks[some, at] = self.rank(tokens[some, at], tokens[some, at + 1])
        ids, ends = np.empty(counts.sum(), "<u2"), np.cumsum(counts)
        for words, tokens in done:
            ids[(ends - counts)[words, None] + np.arange(tokens.shape[1])] = tokens
        return ids, counts


class WordIds:
    """The ids of words between spaces, for byte-pair tokenizers that lower case, drop white space and mark word ends.

    Words are known by their hashes. A slot holds the last word that fell into it; others are encoded anew when they come again.
    Most new words are letters with punctuation behind them. Their letters are merged many words at a time.
    """

    def __init__(self, tokenizer: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary must have at most 65536 tokens")
        self.merges = Merges(json.loads(tokenizer)["model"])
        self.end_id = end_id
        self.clear()

    def clear(self) -> None:
        """Forget all words. The first entry is the end of a text."""
        self.slots = np.zeros(SLOTS, np.int32)
        self.hashes, self.starts, self.counts = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.ones(1, np.int64)
        self.ids = np.array([self.end_id], "<u2")
        self.tails: dict[str, bytes] = {"": b""}

    def ids_of(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u2").tobytes()

    def new_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all these words and how many each has: those of its letters, then those of the rest."""
        letters, rest = [], []
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            lower = stem.lower()
            if lower.isalpha() and len(lower) <= MOST_LETTERS and (lower.isascii() or "Σ" not in stem and unicodedata.is_normalized("NFC", stem)):
                tail = word[len(stem):]
                if tail not in self.tails:
                    self.tails[tail] = self.ids_of(tail)
                letters.append(lower)
                rest.append(self.tails[tail])
            else:
                letters.append("")
                rest.append(self.ids_of(word))
        _, offsets, data = pa.array(letters, pa.string()).buffers()
        offsets = np.frombuffer(offsets, np.int32)[:len(words) + 1].astype(np.int64)
        merged, counts = self.merges.apply(np.frombuffer(data or b"", np.uint8), offsets[:-1], np.diff(offsets))
        more = np.array([len(x) // 2 for x in rest], np.int64)
        both = np.stack([counts, more], axis=1)
        starts = np.stack([np.cumsum(counts) - counts, len(merged) + np.cumsum(more) - more], axis=1)
        return np.concatenate([merged, np.frombuffer(b"".join(rest), "<u2")])[spans(starts.ravel(), both.ravel())], counts + more

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by the end id, and how many each text has."""
        if len(self.hashes) > MEMO_WORDS:
            self.clear()
        words = hashed_words(texts)
        slots = (words.hashes % np.uint64(SLOTS)).astype(np.int64)
        entries = self.slots[slots].astype(np.int64)
        new = np.flatnonzero(self.hashes[entries] != words.hashes)
        if len(new):
            hashes, first, which = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            ends, data = np.r_[words.starts[1:], len(words.data)], words.data.tobytes()
            at = new[first]
            ids, counts = self.new_ids([data[a:b].rstrip().decode() for a, b in zip(words.starts[at].tolist(), ends[at].tolist())])
            entries[new] = len(self.hashes) + which
            self.slots[slots[new]] = entries[new]
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(counts) - counts])
            self.hashes, self.counts = np.concatenate([self.hashes, hashes]), np.concatenate([self.counts, counts])
            self.ids = np.concatenate([self.ids, ids])
        ends = np.cumsum(words.counts)
        entries = np.insert(entries, ends, 0)
        counts = self.counts[entries]
        sums = np.cumsum(counts)[ends + np.arange(len(ends))]
        return self.ids[spans(self.starts[entries], counts)], np.diff(sums, prepend=0)


_coders: dict[tuple[str, int], WordIds] = {}


def coder(tokenizer: str, end_id: int) -> WordIds:
    """The word table of a tokenizer, made once in each worker process."""
    if (tokenizer, end_id) not in _coders:
        _coders[tokenizer, end_id] = WordIds(tokenizer, end_id)
    return _coders[tokenizer, end_id]


def next_length(left: int, length: int) -> int:
    """A full sequence, or near a chunk's end the largest power of two that fits, which needs no padding."""
    return length if left >= length else 1 << (left.bit_length() - 1)


def takes(owed: np.ndarray, left: np.ndarray, room: int) -> np.ndarray:
    """How many tokens each source gives: what it is owed as far as it goes, then the others by what they are owed."""
    want = np.clip(owed, 0, left)
    if want.sum() > room:
        want *= room / want.sum()
    take = np.floor(want).astype(np.int64)
    short = room - int(take.sum())
    for s in np.argsort(take - owed, kind="stable"):
        if not short:
            break
        more = min(int(np.ceil(max(owed[s] - take[s], 0))), int(left[s] - take[s]), short)
        take[s] += more
        short -= more
    for s in np.argsort(take - owed, kind="stable"):
        more = min(int(left[s] - take[s]), short)
        take[s] += more
        short -= more
    return take


def fill_sequences(left: np.ndarray, shares: np.ndarray, owed: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Tokens that each sequence takes from each source until all are used up."""
    left, owed = left.copy(), owed.astype(float)
    while total := int(left.sum()):
        room = next_length(total, length)
        open_ = np.where(left > 0, shares, 0)
        open_ = open_ if open_.sum() else (left > 0).astype(float)
        owed = owed + room * open_ / open_.sum()
        take = takes(owed, left, room)
        owed, left = owed - take, left - take
        yield take


def pack_chunk(chunk: int, table: pa.Table, plan: pa.Table, length: int) -> pa.Table:
    """The pieces of a chunk's documents; ``plan`` has each source's share and what it is owed at the start."""
    names = plan["source"].to_pylist()
    place = {s: k for k, s in enumerate(names)}
    ids, keys = table["ids"].to_pylist(), table["key"].to_pylist()
    queues: list[list[int]] = [[] for _ in names]
    for row, source in sorted(enumerate(table["source"].to_pylist()), key=lambda x: keys[x[0]]):
        queues[place[source]].append(row)
    sizes = [len(x) // 2 for x in ids]
    left = np.array([sum(sizes[r] for r in q) for q in queues])
    at = [[0, 0] for _ in names]
    rows: list[tuple] = []
    cut: list[bytes] = []
    for n, take in enumerate(fill_sequences(left, plan["share"].to_numpy(), plan["owed"].to_numpy(), length)):
        offset = 0
        for s in np.flatnonzero(take).tolist():
            need, queue, (k, start) = int(take[s]), queues[s], at[s]
            while need:
                row = queue[k]
                size = min(need, sizes[row] - start)
                rows.append((names[s], keys[row], start, size, sizes[row], chunk << 32 | n, offset))
                cut.append(ids[row][2 * start:2 * (start + size)])
                need, offset, start = need - size, offset + size, start + size
                if start == sizes[row]:
                    k, start = k + 1, 0
            at[s] = [k, start]
    wide = np.frombuffer(b"".join(cut), "<u2").astype("<u4").tobytes()
    ends = np.cumsum([0, *(4 * r[3] for r in rows)])
    columns = list(zip(*rows)) or [()] * 7
    kinds = [pa.string()] + [pa.int64()] * 6
    arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
    cuts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(wide)])
    names_out = ["source", "key", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.table(dict(zip(names_out, [*arrays, cuts.cast(pa.binary())])))


def summed_before(counts: DataFrame, *keys: str) -> DataFrame:
    """``before``: for each of ``keys``, the tokens in all chunks with a smaller number, summed by blocks of chunks first."""
    rows = counts.withColumn("block", F.floor(F.col("chunk") / BLOCK))
    earlier = (Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*keys, "block").agg(F.sum("tokens").alias("of_block"))
    blocks = blocks.withColumn("blocks_before", F.sum("of_block").over(Window.partitionBy(*keys).orderBy("block").rowsBetween(*earlier)))
    inside = F.sum("tokens").over(Window.partitionBy(*keys, "block").orderBy("chunk").rowsBetween(*earlier))
    joined = rows.withColumn("inside", inside).join(blocks.select(*[F.col(k).alias(f"_{k}") for k in (*keys, "block")], "blocks_before"),
                                                    [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in (*keys, "block")])
    zero = F.lit(0)
    return joined.select(*counts.columns, (F.coalesce("inside", zero) + F.coalesce("blocks_before", zero)).alias("before"))


def opening_debts(counts: DataFrame, shares: dict[str | None, float] | None) -> DataFrame:
    """For each chunk and source its share, and the tokens that all earlier chunks together leave it owed."""
    spark = counts.sparkSession
    if shares is None:
        targets = counts.groupBy("source").agg(F.sum("tokens").cast("double").alias("share"))
    else:
        targets = spark.createDataFrame([(s, float(x)) for s, x in shares.items()], "source string, share double")
    whole = targets.agg(F.sum("share").alias("whole"))
    chunks = summed_before(counts.groupBy("chunk").agg(F.sum("tokens").alias("tokens")))
    own = summed_before(counts, "source").withColumnRenamed("before", "given")
    named = targets.withColumnRenamed("source", "target").crossJoin(F.broadcast(whole))
    joined = own.join(named, F.col("source").eqNullSafe(F.col("target")), "left").join(chunks.select("chunk", "before"), "chunk")
    share = F.coalesce(F.col("share") / F.col("whole"), F.lit(0.0))
    return joined.select("chunk", "source", share.alias("share"), (share * F.col("before") - F.col("given")).alias("owed"))


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", length: int = LENGTH,
                   shares: dict[str | None, float] | None = None, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens, one row for each piece.

    A document is its ids, without special tokens, and ``end_id``. Each id lies in exactly one piece: ``start`` counts the
    document's ids before it, ``offset`` the sequence's. ``ids`` holds the piece's ids as little-endian unsigned 32-bit
    integers. ``shares`` are the target proportions of the sources, by default their shares of all tokens; when a source
    runs out, the others share its part, and sources without a share come last. Sequences are full, but for at most eleven at a chunk's end whose lengths are
    powers of two, so none needs padding.

    Null texts are empty and give ``end_id`` alone. Null is a source of its own. Rows that repeat a key are packed each on
    its own; a missing key is null in the result. An empty table has no pieces. No other column is read.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    parts, _ = dealt(docs.select(column(key), column(text), column(source)), key, text)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value, end_id)
        for batch in batches:
            texts = plain_texts(batch["text"])
            for start, stop in text_slices(texts):
                part = batch.slice(start, stop - start)
                ids, sizes = own.encode(texts.slice(start, stop - start))
                ends = np.cumsum([0, *2 * sizes]).astype(np.int32)
                found = pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part["chunk"], part["key"], part["source"], pa.array(sizes, pa.int64()), found],
                                                 names=["chunk", "key", "source", "tokens", "ids"])

    rows = parts.select("chunk", F.col("row").getField(key).cast("long").alias("key"),
                        F.col("row").getField(source).cast("string").alias("source"), "text")
    spark = docs.sparkSession
    tokens = write_table(rows.mapInArrow(tokenize, "chunk long, key long, source string, tokens long, ids binary"), new_output_path(spark, "tokens"))
    counts = write_table(tokens.groupBy("chunk", "source").agg(F.sum("tokens").alias("tokens")), new_output_path(spark, "source-tokens"))
    plan = opening_debts(counts, shares)

    def pack(group: tuple, table: pa.Table, debts: pa.Table) -> pa.Table:
        return pack_chunk(group[0].as_py(), table, debts, length)

    pieces = tokens.groupBy("chunk").cogroup(plan.groupBy("chunk")).applyInArrow(pack, PIECES)
    return pieces.withColumnsRenamed({"key": key, "source": source})
