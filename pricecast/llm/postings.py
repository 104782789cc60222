"""Inverted lists of a shard of texts: term by term, which texts hold it how often, in blocks with bounds on their scores.

A block has up to 128 postings, each a gap to the text before and a count, in one, two or four bytes, whichever fits the whole block. Beside it
stand its first text, its greatest count and the fewest terms of any of its texts, which together bound what it can add to a score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pricecast.llm.words import hashed_words, text_slices

BLOCK = 128
WIDTHS = (np.uint8, np.uint16, np.uint32)
#: Digits, letters and all bytes of characters beyond ASCII belong to terms; only A-Z are lower-cased.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
#: Arrays of a shard and their types, by the names of the columns that store them.
COLUMNS = {"docs": np.int64, "sizes": np.int64, "terms": np.uint64, "holders": np.int64, "blocks": np.int64, "first": np.uint32, "most": np.uint32,
           "fewest": np.int64, "length": np.uint8, "width": np.uint8, "offset": np.uint32, "narrow": np.uint8, "medium": np.uint16, "wide": np.uint32}


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of these texts in order, and how many terms each text has."""
    found = [hashed_words(texts.slice(start, end - start), FOLD) for start, end in text_slices(texts)]
    return tuple(np.concatenate([np.zeros(0, t), *[getattr(w, c) for w in found]]) for c, t in (("hashes", np.uint64), ("counts", np.int64)))


def inverted(texts: pa.Array, docs: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays named in ``COLUMNS`` for some texts with the keys ``docs``."""
    hashes, sizes = term_hashes(texts)
    order = np.argsort(hashes, kind="stable")
    hashes, text = hashes[order], np.repeat(np.arange(len(texts)), sizes)[order]
    starts = np.flatnonzero(np.r_[len(hashes) > 0, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][:len(hashes)])
    count = np.diff(np.r_[starts, len(hashes)])
    hashes, text = hashes[starts], text[starts]
    lists = np.flatnonzero(np.r_[len(hashes) > 0, hashes[1:] != hashes[:-1]][:len(hashes)])
    holders = np.diff(np.r_[lists, len(hashes)])
    place = np.arange(len(hashes)) - np.repeat(lists, holders)
    heads = np.flatnonzero(place % BLOCK == 0)
    gap = np.diff(text, prepend=0)
    gap[heads] = 0
    length = np.diff(np.r_[heads, len(hashes)])
    out = {"docs": docs, "sizes": sizes, "terms": hashes[lists], "holders": holders, "blocks": np.searchsorted(heads, np.r_[lists, len(hashes)]), "first": text[heads]}
    if len(heads):
        most = np.maximum.reduceat(count, heads)
        largest = np.maximum(most, np.maximum.reduceat(gap, heads))
        out |= {"most": most, "fewest": np.minimum.reduceat(sizes[text], heads)}
    else:
        largest = out["most"] = out["fewest"] = np.zeros(0, np.int64)
    width = (largest > 255).astype(np.uint8) + (largest > 65535)
    offset = np.zeros(len(heads), np.int64)
    for k, name in enumerate(("narrow", "medium", "wide")):
        own = width == k
        offset[own] = np.cumsum(length[own]) - length[own]
        chosen = np.repeat(own, length)
        out[name] = np.stack([gap[chosen], count[chosen]], axis=1).ravel()
    return {k: np.ascontiguousarray(v, COLUMNS[k]) for k, v in (out | {"length": length, "width": width, "offset": offset}).items()}


class Shard:
    """The stored lists of one shard, read block by block, for scores whose normalisation ``norm`` depends on a text's size."""

    def __init__(self, row: dict[str, bytes], norm):
        self.array = {k: np.frombuffer(row[k], t) for k, t in COLUMNS.items()}
        self.postings = [self.array[k].reshape(-1, 2) for k in ("narrow", "medium", "wide")]
        self.docs, self.norms = self.array["docs"], norm(self.array["sizes"])
        self.bounds = gain(self.array["most"].astype(np.int64), norm(self.array["fewest"]))
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def find(self, terms: np.ndarray) -> np.ndarray:
        """The place of each term's list, -1 for terms that the shard lacks."""
        own = self.array["terms"]
        if not len(own):
            return np.full(len(terms), -1)
        place = np.minimum(np.searchsorted(own, terms), len(own) - 1)
        return np.where(own[place] == terms, place, -1)

    def span(self, place: int) -> tuple[int, int]:
        """The first block of a list and the one after its last."""
        return int(self.array["blocks"][place]), int(self.array["blocks"][place + 1])

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The texts of a block, and what its term adds to the score of each before it is weighted."""
        if k not in self.known:
            start = int(self.array["offset"][k])
            pairs = self.postings[self.array["width"][k]][start:start + int(self.array["length"][k])].astype(np.int64)
            texts = np.cumsum(pairs[:, 0]) + int(self.array["first"][k])
            self.known[k] = texts, gain(pairs[:, 1], self.norms[texts])
        return self.known[k]


def gain(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences of a term add to a text's score: more for each, but never more than a million."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)
