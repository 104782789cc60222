"""Remove passages that an earlier document already holds.

A window is a fixed number of consecutive words. A word goes if a window that covers it also starts in a document with a
smaller id; windows are judged on the texts as they came, so the result doesn't depend on any order of work.

Texts stay in their chunk (see ``chunks``) and ask twice. First each chunk names one anchor for each window, the
five-word run with the smallest hash in it, and learns which anchors other documents hold too: equal windows have equal
anchors, so windows with a lone anchor are done. Then it names the windows that are left, with the smallest id that holds
them, and learns which start in an earlier document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricecast.llm.chunks import answer, ask, dealt, restored, settle, values_of
from pricecast.llm.words import Words, hashed_words, plain_texts, run_hashes, run_starts, text_slices

WINDOW = 13
ANCHOR = 5
_ANCHORS = np.dtype([("hash", "<u8")])
_WINDOWS = np.dtype([("hash", "<u8"), ("key", "<i8")])


def window_anchors(words: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """For every ``window`` consecutive words, the smallest hash among its runs of ``anchor`` words."""
    runs = run_hashes(words, anchor)
    m = len(words) - window + 1
    least = runs[:m].copy()
    for k in range(1, window - anchor + 1):
        np.minimum(least, runs[k:k + m], out=least)
    return least


def chunk_windows(table: pa.Table, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, the anchor and the document id of every window of a chunk."""
    texts, keys = plain_texts(table["text"]), table["key"].to_numpy()
    found = []
    for start, end in text_slices(texts):
        words = hashed_words(texts.slice(start, end - start))
        at, text = run_starts(words.counts, window)
        if len(at):
            found.append((run_hashes(words.hashes, window)[at], window_anchors(words.hashes, window, anchor)[at], keys[start:end][text]))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def least_and_most(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, the smallest and largest key of each, and for each given hash its place among them."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]] if len(ordered) else np.zeros(0, bool)
    firsts = np.flatnonzero(new)
    place = np.empty(len(hashes), np.int64)
    place[order] = np.cumsum(new) - 1
    if not len(firsts):
        return ordered, keys[:0], keys[:0], place
    return ordered[firsts], np.minimum.reduceat(keys[order], firsts), np.maximum.reduceat(keys[order], firsts), place


def without(words: Words, covered: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The texts without the covered words and the white space after each, and how many words each text lost."""
    lost = np.add.reduceat(np.r_[covered, False], np.minimum(np.cumsum(words.counts) - words.counts, len(covered)), dtype=np.int64)
    lost[words.counts == 0] = 0
    change = np.zeros(len(words.data) + 1, np.int32)
    text_ends = np.repeat(words.offsets[1:], words.counts)
    nexts = np.minimum(np.r_[words.starts[1:], len(words.data)], text_ends)
    np.add.at(change, words.starts[covered], 1)
    np.add.at(change, nexts[covered], -1)
    stays = np.cumsum(change[:-1]) == 0
    offsets = np.r_[0, np.cumsum(stays)][words.offsets]
    return pa.LargeStringArray.from_buffers(len(words.counts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[stays])).cast(pa.string()), lost


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without words that lie in a window which also starts in a document with a smaller ``key``.

    Adds ``n_words`` (before) and ``n_removed``. White space after a removed word goes with it; all else stays as it was.
    Null texts become empty and have no words; texts shorter than a window are left alone. Rows that share a key count as
    one document and never remove each other's words; rows without a key come last and count as one document. An empty
    table gives an empty table. Other columns pass through, whatever their names.
    """
    anchor = min(ANCHOR, window)
    parts, shards = dealt(docs, key, text)

    def name_anchors(table: pa.Table) -> np.ndarray:
        _, anchors, keys = chunk_windows(table, window, anchor)
        return least_and_most(anchors, keys)[0].astype(_ANCHORS)

    def held_elsewhere(items: np.ndarray) -> np.ndarray:
        _, place, counts = np.unique(items["hash"], return_inverse=True, return_counts=True)
        return counts[place] > 1

    def open_windows(table: pa.Table, answers: pa.Table):
        """All windows of a chunk and which of them have an anchor that several documents hold."""
        hashes, anchors, keys = chunk_windows(table, window, anchor)
        known, least, most, place = least_and_most(anchors, keys)
        return hashes, keys, (values_of(answers, known, shards) | (least < most))[place]

    def name_windows(table: pa.Table, answers: pa.Table) -> np.ndarray:
        hashes, keys, still = open_windows(table, answers)
        known, least, _, _ = least_and_most(hashes[still], keys[still])
        items = np.empty(len(known), _WINDOWS)
        items["hash"], items["key"] = known, least
        return items

    def starts_earlier(items: np.ndarray) -> np.ndarray:
        _, least, _, place = least_and_most(items["hash"], items["key"])
        return items["key"] > least[place]

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        hashes, keys, still = open_windows(table, answers)
        known, least, _, place = least_and_most(hashes[still], keys[still])
        repeated = np.zeros(len(hashes), bool)
        repeated[still] = values_of(answers, known, shards, turn=1)[place] | (keys[still] > least[place])
        texts, done, left, total, lost = plain_texts(table["text"]), 0, [], [], []
        for start, end in text_slices(texts):
            words = hashed_words(texts.slice(start, end - start))
            at, _ = run_starts(words.counts, window)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            hit = at[repeated[done:done + len(at)]]
            done += len(at)
            change[hit] += 1
            change[hit + window] -= 1
            kept, gone = without(words, np.cumsum(change[:-1]) > 0)
            left.append(kept)
            total.append(words.counts)
            lost.append(gone)
        out = table.set_column(table.column_names.index("text"), "text", pa.chunked_array(left, pa.string()))
        return (out.append_column("n_words", pa.array(np.concatenate(total, dtype=np.int64)))
                .append_column("n_removed", pa.array(np.concatenate(lost, dtype=np.int64))))

    anchors = answer(ask(parts, name_anchors, shards), held_elsewhere, _ANCHORS)
    windows = answer(ask(parts, name_windows, shards, anchors, turn=1), starts_earlier, _WINDOWS)
    changed = settle(parts, anchors.unionByName(windows), remove, "n_words long, n_removed long")
    return restored(changed, docs, text, "n_words", "n_removed")
