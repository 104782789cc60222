"""Encode texts with a merge-type SentencePiece model, and decode them, in time linear in the text.

The encoding of a text by merges has one property that makes this possible: each prefix of a text has one last token that
its encoding can end with. A table holds that token for every prefix. To fill in an entry, an automaton lists the tokens that
end there; the right one is the one that is compatible with the last token of the prefix before it. Two tokens are compatible
if no merge across their border would have come before the merges that made them. The ids are then read off backwards.

Merges never cross the start of a word, so each word is encoded once and then looked up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricecast.llm.chunks import apart, restored
from pricecast.llm.words import plain_texts

SPACE = "▁"
MEMO_WORDS = 400_000
HALF_CHARS = 6
#: Longer texts aren't halved, as that takes ever more trials where few borders are compatible, as in a long row of dashes.
MOST_HALVED = 100
#: Rows handled at a time, so that a worker holds few texts and ids at once.
ROWS = 500
_NEVER = float("inf")


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCoder(dict):
    """Encoder and decoder of one model. As a dict it maps a word to its ids, as bytes of 32-bit integers.

    The key of a word is the word after a space, or a line feed and what directly follows it.
    """

    def __init__(self, model: bytes):
        super().__init__()
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        plain = [i for i in ids if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
        self.ids = {source.id_to_piece(i): i for i in plain}
        self.runs = {len(p) for p in self.ids if p.strip(SPACE) == ""}
        self.order = {p: -source.get_score(i) for p, i in self.ids.items() if len(p) > 1 and p.strip(SPACE)}
        self.chars = {c for p in self.ids for c in p if c in self.ids}
        self.joined = {p[k:k + 2] for p in self.ids for k in range(len(p) - 1)}
        self.bytes = {int(source.id_to_piece(i)[1:-1], 16): i for i in ids if source.is_byte(i)}
        self.automaton = ahocorasick.Automaton()
        for piece in [*self.order, *self.chars]:
            self.automaton.add_word(piece, (len(piece), self.ids[piece]))
        self.automaton.make_automaton()
        self.surfaces = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.surfaces[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.surfaces[i] = bytes([value])
        self.surfaces[source.unk_id()] = " ⁇ ".encode()
        self.surfaces = pa.array(self.surfaces, pa.large_binary())
        self.unknown = source.unk_id()
        self.edges: dict[str, tuple[list, list]] = {}
        self.names = {i: p for p, i in self.ids.items()}
        self.compatible: dict[int, bool] = {}
        self.spans: dict[str, list[int]] = {}

    def halves(self, piece: str) -> tuple[str, str]:
        """The two tokens whose merge makes this piece, found by merging its characters in order."""
        parts = list(piece)
        while len(parts) > 2:
            best = min(range(len(parts) - 1), key=lambda k: (self.order.get(parts[k] + parts[k + 1], _NEVER), k))
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts[0], parts[1]

    def edge(self, piece: str) -> tuple[list, list]:
        """What stood at the piece's start and end while it was made, largest first, each with when it was merged away."""
        found = self.edges.get(piece)
        if found is None:
            if len(piece) == 1:
                found = [(piece, _NEVER)], [(piece, _NEVER)]
            else:
                left, right = self.halves(piece)
                made = self.order[piece]
                found = tuple(
                    [(piece, _NEVER)] + [(p, min(end, made)) for p, end in self.edge(half)[side]]
                    for side, half in enumerate((left, right)))
            self.edges[piece] = found
        return found

    def fits(self, pair: int) -> bool:
        """Whether an encoding can have two tokens side by side; ``pair`` is the left one's id times 2**32 plus the right one's."""
        left, right = self.names[pair >> 32], self.names[pair & 0xFFFFFFFF]
        self.compatible[pair] = known = not any(
            (merge := self.order.get(a + b, _NEVER)) < a_end and merge <= b_end and merge < _NEVER
            for a, a_end in self.edge(left)[1] for b, b_end in self.edge(right)[0])
        return known

    def tokens(self, text: str) -> list[int]:
        """Ids of a text that has known characters only, and no two word starts side by side."""
        last = [-1] * (len(text) + 1)
        sizes = [0] * len(last)
        known, fits = self.compatible, self.fits
        for end, (size, token) in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                start = end - size
                if start:
                    before = last[start]
                    if before < 0:
                        continue
                    pair = before << 32 | token
                    if not (known[pair] if pair in known else fits(pair)):
                        continue
                last[end], sizes[end] = token, size
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at -= sizes[at]
        out.reverse()
        return out

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_WORDS:
            self.clear()
            self.spans.clear()
        end = len(word)
        while end > 1 and word[end - 2:end] not in self.joined:  # no token crosses this border, as before a full stop
            end -= 1
        if end < len(word):
            out = b"".join([self[word[:end]], *map(self.part, word[end:])])
        elif word[0] == "\n":
            out = self.part(word[0]) + self.part(word[1:])
        else:
            out = self.part(SPACE + word)
        self[word] = out
        return out

    def known(self, text: str) -> list[int]:
        """Like ``tokens``, but looks up short texts and joins the halves of longer ones where these are compatible.

        Tokens are the encoding of a text if all neighbours are compatible, so only the pair in the middle needs a test.
        """
        if len(text) <= HALF_CHARS:
            ids = self.spans.get(text)
            if ids is None:
                ids = self.spans[text] = self.tokens(text)
            return ids
        if len(text) > MOST_HALVED:
            return self.tokens(text)
        middle = len(text) // 2
        for k in (middle, middle + 1, middle - 1):
            left, right = self.known(text[:k]), self.known(text[k:])
            pair = left[-1] << 32 | right[0]
            if self.compatible[pair] if pair in self.compatible else self.fits(pair):
                return left + right
        return self.tokens(text)

    def part(self, text: str) -> bytes:
        """The ids of a part of a text that no token leaves."""
        if self.chars.issuperset(text):
            ids = self.known(text)
        else:
            ids, start = [], 0
            for k, c in enumerate(text):
                if c not in self.chars:
                    ids = ids + self.known(text[start:k])
                    ids = ids + ([self.bytes.get(b, self.unknown) for b in c.encode()] if self.bytes else [self.unknown])
                    start = k + 1
            ids = ids + self.known(text[start:])
        return pack(f"<{len(ids)}i", *ids)

    def spaces(self, n: int) -> bytes:
        """Ids of ``n`` word starts in a row. All their merges rank equal, so the leftmost comes first."""
        runs, at = [1] * n, 0
        done: list[int] = []
        for run in runs:
            done.append(run)
            while len(done) > 1 and done[-2] + done[-1] in self.runs:
                at = done.pop()
                done[-1] += at
        return np.array([self.ids[SPACE * k] for k in done], "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as bytes of 32-bit integers."""
        if not text:
            return b""
        words = text.replace(SPACE, " ").replace("\n", " \n").split(" ")
        if "" not in words:
            return b"".join([self[w] for w in words])
        out, run = [], 0
        alone = np.array([self.ids[SPACE]], "<i4").tobytes()
        for word in words:
            if not word:
                run += 1
                continue
            ids = self[word]
            if run:
                if word[0] != "\n" and ids[:4] == alone:
                    run, ids = run + 1, ids[4:]
                out.append(self.spaces(run))
                run = 0
            out.append(ids)
        return b"".join([*out, self.spaces(run)]) if run else b"".join(out)

    def decode(self, lists: pa.ListArray) -> list[str]:
        """The text of each array of ids, without the space that encoding puts before it. A null array has an empty text."""
        ids = lists.flatten()
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(lists), 0).to_numpy()])
        joined = self.surfaces.take(ids)
        _, offsets, data = joined.buffers()
        cuts = np.frombuffer(offsets, "<i8")[ends].tolist() if len(ids) else [0] * len(ends)
        firsts = ids.to_numpy()[np.minimum(ends[:-1], len(ids) - 1)].tolist() if len(ids) else [0] * len(lists)
        data, texts = memoryview(data or b""), []
        for first, start, end in zip(firsts, cuts, cuts[1:], strict=False):
            text = str(data[start:end], "utf-8", "replace")
            texts.append(text[1:] if text[:1] == " " and first != self.unknown else text)
        return texts


_coders: dict[bytes, PieceCoder] = {}


def coder(model: bytes) -> PieceCoder:
    """The coder of a model, made once in each worker process."""
    if model not in _coders:
        _coders[model] = PieceCoder(model)
    return _coders[model]


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _shared_model(docs: DataFrame, path: str | None):
    with open(path or default_model(), "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def encode_pieces(docs: DataFrame, text: str = "text", ids: str = "ids", model: str | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text, without begin and end marks, as an array of integers named ``ids``.

    ``model`` is a SentencePiece file of the merge type that leaves texts as they are but for a space in front. Its bytes,
    under a megabyte, are sent to the executors. Null and empty texts have no ids, and null texts become empty. Each row
    is on its own, so repeated rows and tables without rows need no care. A column named ``ids`` is replaced.
    """
    parts, shared = apart(docs, text), _shared_model(docs, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value)
        for batch in _small(batches):
            found = [own.encode(t) for t in plain_texts(batch["text"]).to_pylist()]
            offsets = np.cumsum([0, *map(len, found)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["row", "text", ids])

    schema = T.StructType([*parts.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return restored(parts.mapInArrow(encode, schema), docs, text, ids)


def decode_pieces(tokens: DataFrame, ids: str = "ids", text: str = "text", model: str | None = None) -> DataFrame:
    """``tokens`` with the text of each array of ids. A null array has an empty text. A column named ``text`` is replaced."""
    rest = tokens.select(*[c for c in tokens.columns if c != text])
    shared = _shared_model(tokens, model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value)
        for batch in _small(batches):
            texts = pa.array(own.decode(batch[ids]), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, text])

    return rest.mapInArrow(decode, T.StructType([*rest.schema.fields, T.StructField(text, T.StringType())]))
