"""Drop lines that many documents share, but for the last document that holds them.

Chunks of documents (see ``chunks``) send each distinct line once, as a 128-bit hash with the number of their documents that
hold it and the largest id among these. A shard adds them up and puts the lines of enough documents into a ``LineIndex``:
a minimal perfect hash over arrays of fingerprints, counts and ids. The chunks' lines probe these arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from pricecast.llm.chunks import answer, ask, dealt, restored, settle, values_of
from pricecast.llm.line_index import LineIndex
from pricecast.llm.words import SPACES, plain_texts

FEWEST_CHARS = 20
FEWEST_DOCS = 3
_LINES = np.dtype([("hash", "<u8"), ("print", "<u8"), ("docs", "<i8"), ("last", "<i8")])
#: The answer for a line that stays everywhere.
_STAYS = -(2**63)


def line_digests(text: bytes, fewest_chars: int) -> list[bytes | None]:
    """For each line a digest of its key, or None where the key is too short to count.

    The key is the line without ASCII white space at its ends and with A-Z in lower case.
    """
    out: list[bytes | None] = []
    for line in text.lower().split(b"\n"):
        if len(line) >= fewest_chars:
            line = line.strip(SPACES)
            if len(line) >= fewest_chars and (line.isascii() or len(line.decode()) >= fewest_chars):
                out.append(xxhash.xxh3_128_digest(line))
                continue
        out.append(None)
    return out


def chunk_lines(table: pa.Table, fewest_chars: int) -> tuple[list[list[bytes | None]], np.ndarray, dict[bytes, int]]:
    """All line digests by document; the distinct ones sorted by hash; and the place of each among these."""
    keys = table["key"].to_pylist()
    by_doc = [line_digests(t, fewest_chars) for t in plain_texts(table["text"]).cast(pa.binary()).to_pylist()]
    seen: dict[bytes, list[int]] = {}
    for key, digests in zip(keys, by_doc):
        for digest in set(digests):
            if digest is not None:
                entry = seen.get(digest)
                if entry is None:
                    seen[digest] = [1, key]
                else:
                    entry[0] += 1
                    entry[1] = max(entry[1], key)
    items = np.empty(len(seen), _LINES)
    halves = np.frombuffer(b"".join(seen), ">u8").reshape(-1, 2)
    items["hash"], items["print"] = halves[:, 0], halves[:, 1]
    facts = np.array(list(seen.values()), np.int64).reshape(-1, 2)
    items["docs"], items["last"] = facts[:, 0], facts[:, 1]
    order = np.lexsort((items["print"], items["hash"]))
    names = list(seen)
    return by_doc, items[order], {names[k]: at for at, k in enumerate(order.tolist())}


def common_lines(items: np.ndarray, fewest_docs: int) -> LineIndex:
    """Add up what the chunks know of each line, and index the lines that enough documents hold."""
    order = np.lexsort((items["print"], items["hash"]))
    ordered = items[order]
    same = (ordered["hash"][1:] == ordered["hash"][:-1]) & (ordered["print"][1:] == ordered["print"][:-1])
    firsts = np.flatnonzero(np.r_[True, ~same])
    docs = np.add.reduceat(ordered["docs"], firsts)
    last = np.maximum.reduceat(ordered["last"], firsts)
    common = docs >= fewest_docs
    lines = ordered[firsts[common]]
    return LineIndex(lines["hash"] ^ (lines["print"] << np.uint64(1)), lines["print"].copy(), docs=docs[common], last=last[common])


def drop_common_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", fewest_chars: int = FEWEST_CHARS,
                      fewest_docs: int = FEWEST_DOCS) -> DataFrame:
    """``docs`` without lines that at least ``fewest_docs`` documents hold, except in the one with the largest ``key``.

    Lines are compared without white space at their ends and without regard to the case of A-Z; those of under
    ``fewest_chars`` characters always stay. Adds ``n_lines`` (before) and ``n_dropped``. Null and empty texts are one
    empty line. A line counts once for each row that holds it, so rows that repeat a key count each, and all of them keep
    the line if the key is the largest. Rows without a key count as the largest. An empty table gives an empty table. Other columns pass
    through, whatever their names.
    """
    parts, shards = dealt(docs, key, text)

    def name_lines(table: pa.Table) -> np.ndarray:
        return chunk_lines(table, fewest_chars)[1]

    def last_holders(items: np.ndarray) -> np.ndarray:
        index = common_lines(items, fewest_docs)
        place = index.probe(items["hash"] ^ (items["print"] << np.uint64(1)), items["print"])
        out = np.full(len(items), _STAYS)
        out[place >= 0] = index.values["last"][place[place >= 0]]
        return out

    def drop(table: pa.Table, answers: pa.Table) -> pa.Table:
        by_doc, items, places = chunk_lines(table, fewest_chars)
        last = values_of(answers, items["hash"], shards, np.int64).tolist()
        texts, dropped = [], []
        for value, key_, digests in zip(plain_texts(table["text"]).to_pylist(), table["key"].to_pylist(), by_doc):
            gone = [d is not None and key_ < last[places[d]] for d in digests]
            dropped.append(sum(gone))
            texts.append("\n".join(line for line, out in zip(value.split("\n"), gone) if not out) if dropped[-1] else value)
        table = table.set_column(table.column_names.index("text"), "text", pa.array(texts, pa.string()))
        return (table.append_column("n_lines", pa.array([len(d) for d in by_doc], pa.int64()))
                .append_column("n_dropped", pa.array(dropped, pa.int64())))

    holders = answer(ask(parts, name_lines, shards), last_holders, _LINES)
    return restored(settle(parts, holders, drop, "n_lines long, n_dropped long"), docs, text, "n_lines", "n_dropped")
