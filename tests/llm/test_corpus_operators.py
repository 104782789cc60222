"""Corpus operators against plain restatements of what they compute, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricecast.llm import packing, pieces
import corpus_pipeline
from pricecast.llm.alignment import edits_within
from pricecast.llm.components import component_ids
from pricecast.llm.exact import exact_copies
from pricecast.llm.licenses import NOTICES, license_notices, matches, template
from pricecast.llm.line_index import LineIndex
from pricecast.llm.lines import drop_common_lines
from pricecast.llm.near_copies import near_copies
from pricecast.llm.pages import extract_pages
from pricecast.llm.passages import remove_repeated_passages
from pricecast.llm.quality import draw_good_texts, draw_like_target, kth_largest, only_good_texts
from pricecast.llm.vectors import near_vectors, roots_of

#: Columns named like ones that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, key string, chunk int, row string"
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple[int, str | None]]:
    """Invented words in texts with copies, near copies, shared lines and passages, nulls and a very long text."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeilnorst") for _ in range(draw.randint(2, 8))) for _ in range(3000)]

    def text(n: int) -> str:
        return " ".join(draw.choice(words) + draw.choice(["", "", "", ".\n", ",", "  "]) for _ in range(n))

    passage, line = text(20).replace("\n", " "), "  A line that Many documents share, é.  "
    base = text(120)
    edited = base.split(" ")
    edited[10], edited[60] = "changed", "edited"
    out = [text(draw.randint(1, 150)) for _ in range(40)]
    out += [base, base, " ".join(edited), base.replace(" ", "\t", 3), None, None, "", "   ", "\n", "one", text(30_000)]
    out += [f"{text(40)} {passage} {text(40)}" for _ in range(4)] + [f"{text(15)}\n{line}\n{text(15)}" for _ in range(5)]
    out += [f"{text(5)}\n{line.upper().strip()}", "two\n\n\nlines", "naïve Ünïcode\r\nΣΑΣ 𝒳 \x00"]
    return list(enumerate(out, 100))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "hot" if i % 3 else None, "k", 1, "r") for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, none, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[SPACE.sub(" ", t or "")].append(i)
    expected = {i: (g[0], len(g), i == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_copies(docs, hash_all=True).collect()} == expected
    early = {r.doc_id: r for r in exact_copies(docs).collect()}
    assert {i: (r.keep_id, r.group_size) for i, r in early.items()} == {i: e[:2] for i, e in expected.items()}
    assert sum(r.text_sha256 is not None for r in early.values()) < len(texts)
    assert exact_copies(none).count() == 0


def test_repeated_passages(docs, none, texts):
    first = {}
    split = {i: [w for w in SPACE.split(t or "") if w] for i, t in texts}
    for i, words in split.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert found.keys() == split.keys()
    for i, words in split.items():
        gone = [False] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k:k + 13])] < i:
                gone[k:k + 13] = [True] * 13
        assert (found[i].n_words, found[i].n_removed) == (len(words), sum(gone))
        assert [w for w in SPACE.split(found[i].text) if w] == [w for w, g in zip(words, gone) if not g]
        if not sum(gone):
            assert found[i].text == (dict(texts)[i] or "")
    assert (found[100].key, found[100].chunk, found[100].row) == ("k", 1, "r")
    assert remove_repeated_passages(none).columns == [*none.columns, "n_words", "n_removed"]
    assert remove_repeated_passages(none).count() == 0


def test_common_lines(docs, none, texts):
    def key(line: str) -> str:
        return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for i, t in texts:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    found = {r.doc_id: r for r in drop_common_lines(docs).collect()}
    for i, t in texts:
        lines = (t or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))
    assert sum(r.n_dropped for r in found.values()) >= 5
    assert drop_common_lines(none).count() == 0


def test_line_index_finds_its_keys_only():
    keys, prints = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    index = LineIndex(keys[:4000], prints[:4000], docs=np.arange(4000))
    place = index.probe(keys, prints)
    assert sorted(place[:4000]) == list(range(4000)) and (place[4000:] == -1).all()
    assert (index.values["docs"][place[:4000]] == np.arange(4000)).all()
    assert (LineIndex(keys[:0], prints[:0]).probe(keys, prints) == -1).all()


def test_near_copies(docs, none, texts):
    found = {r.doc_id: (r.keep_id, r.kept) for r in near_copies(docs).collect()}
    assert len(found) == len(texts)
    assert [found[i] for i in range(140, 144)] == [(140, True), (140, False), (140, False), (140, False)]
    assert found[145] == (144, False)
    assert sum(not kept for _, kept in found.values()) == 5  # three copies of one text, and two more texts without a word
    assert near_copies(none).count() == 0


def test_near_copies_among_pages_with_shared_passages(spark):
    # Made-up pages of three passages that many pages share; each of the last 150 is a copy of another page with two changed words.
    draw = random.Random(4)
    passages = [[f"p{k}w{n}" for n in range(50)] for k in range(20)]
    pages = [[w for k in three for w in passages[k]] for three in draw.sample(list(permutations(range(20), 3)), 3000)]
    for n in range(150):
        copy = list(pages[1000 + n])
        copy[draw.randrange(75)], copy[draw.randrange(75, 150)] = "changed", "edited"
        pages.append(copy)
    rows = spark.createDataFrame([(n, " ".join(p)) for n, p in enumerate(pages)], "doc_id long, text string")
    found = {r.doc_id: r.keep_id for r in near_copies(rows).collect()}
    assert found == {n: n if n < 3000 else n - 2000 for n in range(3150)}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=14), st.lists(st.integers(0, 3), max_size=14), st.integers(0, 10))
def test_banded_alignment(a, b, most):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    assert edits_within(a, b, most) == (row[-1] if row[-1] <= most else None)


def test_components(spark):
    links = [(k, k + 1) for k in range(1, 30)] + [(100, 50), (50, 75), (200, 200)] + [(1000, n) for n in range(1001, 1200)]
    found = dict(map(tuple, component_ids(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{k: 1 for k in range(2, 31)}, 75: 50, 100: 50, **{n: 1000 for n in range(1001, 1200)}}
    assert component_ids(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_vectors(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    rows = [(n, (centres[n % 12] + 0.12 * draw.normal(size=16)).tolist(), n % 2) for n in range(400)]
    rows += [(400 + n, rows[0][1], 0) for n in range(5)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] + [1.0] * 15, [math.inf] * 16]
    rows += [(500 + n, v, 0) for n, v in enumerate(odd)] + [(600, rows[0][1], None)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = rows[:405]
    unit = np.array([r[1] for r in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in sound])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    links = sum(found[r[0]].n_links for r in sound)
    assert 0.9 * linked.sum() <= links <= linked.sum()
    assert all(found[r[0]].n_links <= linked[k].sum() for k, r in enumerate(sound))
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k in [*range(500, 506), 600])
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_piece_ids_and_texts(docs, none, texts):
    source = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    rows = pieces.decode_pieces(pieces.encode_pieces(docs).drop("text")).collect()
    for r in rows:
        ids = source.encode(dict(texts)[r.doc_id] or "")
        assert list(r.ids) == ids and r.text == source.decode(ids)
    assert len(rows) == len(texts) and pieces.encode_pieces(none).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from(" \n\t▁abtheTIion.,'👍é㐀\x00<>s0"), max_size=60))
def test_piece_table(text):
    with open(pieces.default_model(), "rb") as file:
        own = pieces.coder(file.read())
    source = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    ids = source.encode(text)
    assert np.frombuffer(own.encode(text), "<i4").tolist() == ids and own.decode(pa.array([ids], pa.list_(pa.int32()))) == [source.decode(ids)]


def test_pieces_of_long_texts_without_spaces():
    with open(pieces.default_model(), "rb") as file:
        own = pieces.coder(file.read())
    source = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    draw = random.Random(2)
    han = "".join(chr(draw.randint(0x4E00, 0x9FA5)) for _ in range(5000))  # made up: Han characters in no order
    for text in (han, f"\n{han}", f"{han}the", f"{han[:2000]}hello.world{han[2000:]}...", "=" * 5000):
        before = len(own)
        assert np.frombuffer(own.encode(text), "<i4").tolist() == source.encode(text)
        assert len(own) <= before + 3


def test_packing(docs, none, texts):
    source = Tokenizer.from_file(packing.default_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, length=256).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, t in texts:
        own = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.array(source.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        assert b"".join(r.ids for r in own) == ids.tobytes()
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert all(r.doc_tokens == len(ids) and zlib.crc32(r.ids) == zlib.crc32(ids[r.start:r.start + r.length]) for r in own)
    for rows in by_sequence.values():
        rows.sort(key=lambda r: r.offset)
        total = sum(r.length for r in rows)
        assert [r.offset for r in rows] == np.cumsum([0, *[r.length for r in rows]])[:-1].tolist()
        assert total <= 256 and total & (total - 1) == 0
    assert packing.pack_documents(none).count() == 0


def test_word_ids_equal_the_tokenizers(monkeypatch):
    # Made-up words. With so few slots most of them are encoded again and again.
    monkeypatch.setattr(packing, "SLOTS", 16)
    monkeypatch.setattr(packing, "MEMO_WORDS", 300)
    odd = ["", " ", "a", "I", "The,", "don't", "it's...", "'re", "ΣΑΣ", "Σας,", "İstanbul", "Éte\u0301", "été!", "e\u0301", "straße", "x1y22", "--", "<|endoftext|>", "a<|endoftext|>",
           "中文字,", "a\u00a0b", "a\u0085b", "\u0301", "🙂ok🙂", "z" * 40, "z" * 41, "the" * 2000, "a\x0bb\x0cc\rd\te\nf", "ʼn", "ǅ", "\x00", "abcabcabc", "aaaaaaa"]
    draw = np.random.default_rng(5)
    made = ["".join(draw.choice(list("aeinorstéTH"), n)) + str(draw.choice(["", ",", ".", "%%"])) for n in draw.integers(1, 15, 2000).tolist()]
    texts = [*odd, " ".join(odd), *(" ".join(made[k:k + 90]) for k in range(0, 2000, 40)), " ".join(made)]
    with open(packing.default_tokenizer()) as file:
        own = packing.WordIds(file.read(), 7)
    source = Tokenizer.from_file(packing.default_tokenizer())
    expected = [[*source.encode(t, add_special_tokens=False).ids, 7] for t in texts]
    for size in (1, 5, len(texts)):
        for k in range(0, len(texts), size):
            ids, counts = own.encode(pa.array(texts[k:k + size]))
            assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == expected[k:k + size]


def test_sequences_hold_the_target_shares():
    left, shares = np.array([60_000, 30_000, 10_000]), np.array([0.6, 0.3, 0.1])
    takes = list(packing.fill_sequences(left, shares, np.array([0.0, 3.0, -3.0]), 1000))
    assert (sum(takes) == left).all() and len(takes) == 100
    given_ = np.cumsum(takes, axis=0)[:-1]
    assert np.abs(given_ - np.arange(1, 100)[:, None] * 1000 * shares).max() < 6


def test_pages(spark):
    # Made-up pages of one template, one of them without an article of its own.
    page = """<!DOCTYPE html><html><head><title>T</title><script>x("<p>no</p>")</script></head><body><nav><a href=/>Menu</a></nav><header>Site</header>
      <div class="post-{n}"><h1>Head&nbsp;line</h1><p>One <i>t</i>wo &amp; three<p>Four<br>five</div><div class="sidebar">Side</div>
      <div class="comments"><p>Nice one, really very nice indeed</p></div><form>Mail<input></form><footer>End</footer>"""
    rows = [(n, f"https://Example.com/{n}", page.replace("{n}", str(n))) for n in range(5)]
    rows += [(10, None, None), (11, "x", ""), (12, "http://other.example/", "plain <b>text</b>\n only"), (13, "http://example.com/x", "<nav>Menu</nav>")]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{n: "Head line One two & three Four five" for n in range(5)}, 10: "", 11: "", 12: "plain text only", 13: ""}


def test_pages_with_several_containers(spark):
    # Made-up pages without an article element.
    long_ = "Many words of the body. " * 20
    around = "<body><nav>Menu</nav><div id=page>{}</div><div><a href=/>More</a></div><footer>End</footer>"
    rows = [("sections", "<div class=post><section>One one one.</section><section>Two two.</section><section>Three.</section></div>", "One one one. Two two. Three."),
            ("nested", f"<div class=story><h1>Head</h1><p>Intro<div class=text>{long_}</div></div>", f"Head Intro {long_}".strip()),
            ("headline", f"<div class=story><div class=top><h1>Head</h1></div><div class=text>{long_}</div></div>", f"Head {long_}".strip())]
    pages = spark.createDataFrame([(n, f"http://{n}.example/", around.format(page)) for n, page, _ in rows], "page_id string, url string, html string")
    assert {r.page_id: r.text for r in extract_pages(pages).collect()} == {n: text for n, _, text in rows}


def test_license_notices(spark, docs, none):
    rows = [(1, "Some words. Released under the MIT License. More words"), (2, "this work is LICENSED under the gnu general public license - version 3!"),
            (3, "All rights reserved."), (4, None), (5, "word " * 3000 + "Licensed under CC BY-NC 4.0. " + "word " * 3000 + "Licensed under CC BY-NC 4.0.")]
    found = sorted((r.doc_id, r.license, r.first_word) for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(1, "MIT", 2), (2, "GPL-3.0", 3), (5, "CC-BY-NC-4.0", 3000), (5, "CC-BY-NC-4.0", 6007)]
    assert license_notices(docs).count() == license_notices(none).count() == 0


def test_license_notices_with_inserted_words():
    templates = [template(name, notice) for name, notices in NOTICES.items() for notice in notices]
    notice = re.findall("[A-Za-z]+", NOTICES["MIT"][-1])
    before, inserted, after = ([f"{c}{n}" for n in range(size)] for c, size in (("b", 36), ("i", 20), ("a", 90)))
    texts = [" ".join(before + notice[:k] + inserted + notice[k:] + after) for k in range(1, len(notice))]
    alone = [matches(pa.array([t]), templates, 0.8) for t in texts]
    assert all([templates[m[1]].license for m in found] == ["MIT"] for found in alone)
    assert [m[1:] for m in matches(pa.array(texts), templates, 0.8)] == [found[0][1:] for found in alone]
    twice = " ".join(notice[20:30] + notice + notice)
    assert [m[2:] for m in matches(pa.array([twice]), templates, 0.8)] == [(1.0, 10, 10 + len(notice)), (1.0, 10 + len(notice), 10 + 2 * len(notice))]


def test_similar_licenses_are_told_apart():
    templates = [template(name, notice) for name, notices in NOTICES.items() for notice in notices]
    bsd = NOTICES["BSD-2-Clause"][-1] + ": 1. Redistributions of source code must retain the above copyright notice. "
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    lesser = "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version {} of the License"
    texts = {bsd: ["BSD-2-Clause"], bsd + third: ["BSD-3-Clause"], lesser.format("3"): ["LGPL-3.0"], lesser.format("2.1"): ["LGPL-2.1"], lesser.format("4"): [],
             "made available under the terms of the Eclipse Public License v1.0": ["EPL-1.0"],
             "made available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"], "Licensed under CC0 1.0 Universal": ["CC0-1.0"]}
    for text, names in texts.items():
        assert [templates[m[1]].license for m in matches(pa.array([text]), templates, 0.8)] == names
    for t in templates:
        assert templates[matches(pa.array([t.notice + " of the"]), templates, 0.8)[0][1]].license == t.license or t.license == "BSD-3-Clause"


def test_quality_draw_on_held_out_labels(spark, data_dir, docs, none):
    root = os.path.join(data_dir, "sf0.1")
    known = spark.read.parquet(f"{root}/labels.parquet").where("quality is not null")
    good = known.where("quality = 1 and doc_id % 2 = 0").select("doc_id")
    drawn = draw_like_target(spark.read.parquet(f"{root}/documents.parquet"), good).join(known.where("doc_id % 2 = 1"), "doc_id")
    share = {r.quality: r.kept for r in drawn.groupBy("quality").agg({"kept": "count_if"}).toDF("quality", "kept").collect()}
    rows = {r.quality: r["count"] for r in drawn.groupBy("quality").count().collect()}
    assert share[1] >= 0.99 * rows[1] and share[0] <= 0.15 * rows[0]
    assert draw_like_target(docs, good.where("false")).where("kept").count() == docs.count()
    assert draw_like_target(none, good).count() == 0


def test_toxic_texts_go_and_clean_ones_stay(spark, data_dir, docs, none):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = labels.where("doc_id % 2 = 1 and quality = 1").select("doc_id", F.col("toxic").alias("label"))
    drawn = draw_good_texts(spark.read.parquet(f"{root}/documents.parquet"), labels.where("doc_id % 2 = 0")).join(held_out, "doc_id")
    share = {r.label: r.kept for r in drawn.groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[0] >= 0.99 and share[1] <= 0.05
    assert draw_good_texts(docs, labels.where("false")).where("kept").count() == docs.count()
    assert draw_good_texts(none, labels).count() == 0


def test_kth_largest(spark):
    values = [1.0, 2.0, 2.0, -5.0, 1e9, 3.5] + [0.25] * 20_000
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert [kth_largest(rows, "v", k) for k in (1, 2, 4, 6, 7, len(values))] == [1e9, 3.5, 2.0, 0.25, 0.25, -5.0]


def test_own_columns_survive_the_draw(spark):
    """Columns named like those that the draw adds or uses itself, null and repeated keys, and a null text."""
    made_up = [(1, "a b c", "x", True, 5), (1, "a b c", "x", True, 5), (None, "d", "y", False, 6), (2, None, "z", None, 7)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, toxic string, kept boolean, decided_key int")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 1)], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, only_good_texts(docs, labels).collect()), key=str) == sorted(made_up[:3], key=str)
    drawn = draw_good_texts(docs, labels)
    assert drawn.columns == ["doc_id", "text", "toxic", "decided_key", "log_weight", "kept"]
    assert {(r["doc_id"], r["toxic"], r["kept"]) for r in drawn.collect()} == {(1, "x", True), (None, "y", True), (2, "z", False)}


def test_near_copies_on_one_template_and_on_many(spark):
    # Made-up pages of 150 words, 110 of them from a template; each has a copy with 22 words changed.
    def found(templates: int) -> int:
        draw, pages = random.Random(8), []
        for n in range(300):
            page = [f"t{n % templates}w{k}" for k in range(110)] + [f"p{n}w{k}" for k in range(40)]
            copy = list(page)
            for k in draw.sample(range(150), 22):
                copy[k] = f"c{n}w{k}"
            pages += [page, copy]
        rows = spark.createDataFrame([(n, " ".join(p)) for n, p in enumerate(pages)], "doc_id long, text string")
        keep = {r.doc_id: r.keep_id for r in near_copies(rows).collect()}
        assert all(keep[n] in (n, n - n % 2) for n in keep)
        return sum(keep[n + 1] == n for n in range(0, 600, 2))

    assert found(25) >= 270
    assert found(1) >= 270


def test_near_copies_that_share_only_frequent_passages(spark):
    # Made-up pages of eight passages, each in one of four versions that hundreds of pages hold. Pages are near copies if one passage differs, not if two do.
    versions = np.random.default_rng(6).integers(0, 4, (4000, 8))
    rows = [(n, " ".join(f"p{k}v{v}w{w}" if w < 21 else f"w{w}" for k, v in enumerate(page) for w in range(25))) for n, page in enumerate(versions.tolist())]
    a, b = np.nonzero((versions[:, None] != versions).sum(axis=2) <= 1)
    found = {r.doc_id: r.keep_id for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(roots_of(len(rows), a, b).tolist()))


def test_pipeline_keeps_one_of_near_copies_made_of_frequent_passages(spark):
    # Made-up pages as in the test above.
    versions = np.random.default_rng(9).integers(0, 4, (4000, 8))
    rows = [(n, " ".join(f"p{k}v{v}w{w}" if w < 21 else f"w{w}" for k, v in enumerate(page) for w in range(25))) for n, page in enumerate(versions.tolist())]
    a, b = np.nonzero((versions[:, None] != versions).sum(axis=2) <= 1)
    left = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {r.doc_id for r in left.select("doc_id").collect()} == set(roots_of(len(rows), a, b).tolist())


def test_near_copies_read_texts_twice(spark):
    # Made-up pages of one template, each with a copy: once for their sketches, once for those texts that share one.
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [(n, " ".join([*(f"t{w}" for w in range(60)), *(f"p{n % 20}w{w}" for w in range(40)), f"n{n}"])) for n in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").mapInArrow(counted, "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in near_copies(docs).collect()} == {n: n % 20 for n in range(40)}
    assert read.value == 2 * len(rows)


def test_near_copies_in_sketches_of_several_pieces(spark, monkeypatch):
    # Made-up pages of one template and of different lengths; each has a copy with two words changed.
    monkeypatch.setattr("pricecast.llm.near_copies.PIECE_WORDS", 5000)
    draw, pages = random.Random(7), []
    for n in range(150):
        page = [f"t{k}" for k in range(60)] + [f"p{n}w{k}" for k in range(draw.randint(30, 200))]
        copy = list(page)
        copy[70], copy[80] = "changed", "edited"
        pages += [page, copy + ["longer"] * (n % 5)]
    found = {r.doc_id: r.keep_id for r in near_copies(
        spark.createDataFrame([(n, " ".join(p)) for n, p in enumerate(pages)], "doc_id long, text string")).collect()}
    assert found == {n: n - n % 2 for n in range(300)}


def test_near_copies_that_share_no_run_of_five_words(spark):
    # Made-up pages, each with a copy in which every fifth word is changed, and one in which a word more is. Two short texts differ in their white space.
    rows = []
    for n in range(60):
        page = [f"p{n}w{k}" for k in range(5 * (1 + n))]
        copy = [f"c{n}w{k}" if k % 5 == 2 else w for k, w in enumerate(page)]
        other = [f"o{n}w{k}" if k % 5 == 2 or k == 0 else w for k, w in enumerate(page)]
        rows += [(3 * n, " ".join(page)), (3 * n + 1, " ".join(copy)), (3 * n + 2, " ".join(other))]
    rows += [(180, "two words"), (181, "two  words"), (182, "two others"), (183, " "), (184, "")]
    found = {r.doc_id: r.keep_id for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {n: n - (n % 3 == 1) for n in range(180)} | {180: 180, 181: 180, 182: 182, 183: 183, 184: 184}


def test_near_copies_of_any_length_equal_all_pairs(spark, monkeypatch):
    # Made-up texts of few different words, with copies changed at random places, in bands of several pieces.
    monkeypatch.setattr("pricecast.llm.near_copies.LENGTH_PIECE_WORDS", 8000)
    draw, texts = random.Random(3), []
    for n in range(250):
        text = [f"w{draw.randrange(300)}" for _ in range(draw.randint(1, 80))]
        texts.append(text)
        for _ in range(2):
            copy = list(text)
            for _ in range(draw.randint(0, len(text) // 4)):
                k = draw.randrange(len(copy))
                copy[k:k + 1] = draw.choice([[], [f"w{draw.randrange(300)}"], [copy[k], "more"]]) if len(copy) > 1 else copy
            texts.append(copy)
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if edits_within(texts[a], texts[b], int(max(len(texts[a]), len(texts[b])) * 0.2 + 1e-9)) is not None]
    found = {r.doc_id: r.keep_id for r in near_copies(
        spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(texts)], "doc_id long, text string")).collect()}
    assert found == dict(enumerate(roots_of(len(texts), *np.array(links).T).tolist()))


def test_pages_wrapped_in_elements_with_misleading_names(spark):
    # Made-up pages whose article stands in elements named or tagged like parts beside an article.
    long_ = ("Many words of the body. " * 20).strip()
    rows = [("layout", f'<div class="site has-sidebar"><article><h1>Head</h1><p>{long_}</article><div class=sidebar>Side</div></div>', f"Head {long_}"),
            ("named", f'<div class="sidebar-left"><div class=post><p>{long_}</div><div class=comments><p>{long_ * 3}</div></div><footer>End</footer>', long_),
            ("form", f"<form><div><h1>Head</h1><p>{long_}</div><div class=sidebar>Side</div><input></form>", f"Head {long_}"),
            ("headings", f'<div><h2 id="related-work">Related</h2><p>{long_}<h2 class="social-history">Social</h2><p>End</div>', f"Related {long_} Social End"),
            ("formula", "<p>Energy is <math><mi>E</mi><annotation>\\rm E</annotation></math> here", "Energy is E here"),
            ("menu", f"<nav>{long_}</nav><div class=comments>{long_}</div>", "")]
    pages = spark.createDataFrame([(n, f"http://{n}.example/", page) for n, page, _ in rows], "page_id string, url string, html string")
    assert {r.page_id: r.text for r in extract_pages(pages).collect()} == {n: text for n, _, text in rows}
