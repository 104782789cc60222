"""Find licence notices in texts, also where they were edited a little.

Every five-word run of a text is looked up among those of all notices. Hits of one notice that follow each other closely are
taken together, also across inserted words, and count if they are enough of the notice's runs.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.llm.chunks import column
from pricecast.llm.words import hashed_words, plain_texts, run_hashes, run_starts, text_slices
from pricecast.session import ship_package

RUN_WORDS = 5
CONTAINED = 0.8

#: Common notices by SPDX identifier: short statements and the opening or standard header of the licence.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under "
        "the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    "MIT": (
        "Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met"),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met"),
    "GPL-2.0": (
        "licensed under the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    "GPL-3.0": (
        "licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    "LGPL-2.1": ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",),
    "LGPL-3.0": ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3",),
    "AGPL-3.0": ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation",),
    "EPL-1.0": ("made available under the terms of the Eclipse Public License v1.0",),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License 2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    "CC0-1.0": ("Licensed under CC0 1.0 Universal", "has waived all copyright and related or neighboring rights to",
                "dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law"),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0",),
    "Zlib": ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for "
             "any damages arising from the use of this software",),
    "WTFPL": ("DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
}

#: Words that tell a licence from others with nearly the same notice. One of these must stand in the notice or up to ``AFTER`` words behind it.
TELLING: dict[str, tuple[str, ...]] = {
    "BSD-3-Clause": ("3 clause", "endorse or promote products"), "GPL-2.0": ("version 2",), "GPL-3.0": ("version 3",),
    "LGPL-2.1": ("version 2 1",), "LGPL-3.0": ("version 3",), "AGPL-3.0": ("affero",), "EPL-1.0": ("v1 0", "1 0"), "EPL-2.0": ("2 0",),
    "CC-BY-4.0": ("by 4 0", "attribution 4 0"), "CC-BY-SA-4.0": ("sa", "sharealike"), "CC-BY-NC-4.0": ("nc", "noncommercial"),
}
#: How far behind its notice a licence's telling words may stand; only the third clause of BSD comes later than the notice.
AFTER = {"BSD-3-Clause": 160}

#: Letters A-Z in lower case, and ASCII characters other than letters and digits as spaces.
FOLD = np.arange(256, dtype=np.uint8)
for _byte in range(128):
    FOLD[_byte] = ord(chr(_byte).lower()) if chr(_byte).isalnum() else 32


class Template(NamedTuple):
    """A notice with how often it has each run, and how many runs it has."""

    license: str
    notice: str
    runs: Counter[int]
    size: int


def template(license_: str, notice: str) -> Template:
    runs = run_hashes(hashed_words(pa.array([notice]), FOLD).hashes, RUN_WORDS).tolist()
    if not runs:
        raise ValueError(f"a notice needs at least {RUN_WORDS} words: {notice}")
    return Template(license_, notice, Counter(runs), len(runs))


def stretches(hits: list[tuple[int, int]], found: Template, contained: float) -> Iterator[tuple[float, int, int]]:
    """(share, first word, end word) of stretches of hits, (word, run) in order, that have enough of a notice and no run too often.

    Two neighbouring hits are at most the notice's length apart, beyond the runs that a single change takes away.
    """
    inside: deque[tuple[int, int]] = deque()
    counts: Counter[int] = Counter()
    for at, run in [*hits, (None, None)]:
        far = at is None or (inside and at - inside[-1][0] > found.size + RUN_WORDS)
        if (far or counts[run] == found.runs[run]) and len(inside) >= contained * found.size:
            yield len(inside) / found.size, inside[0][0], inside[-1][0] + RUN_WORDS
            far = True  # the next notice starts anew
        if far:
            inside.clear()
            counts.clear()
        while inside and counts[run] == found.runs[run]:
            counts[inside.popleft()[1]] -= 1
        inside.append((at, run))
        counts[run] += 1


def told(license_: str, words: np.ndarray) -> bool:
    """Whether the hashed words hold what tells the licence from similar ones."""
    phrases = [hashed_words(pa.array([p]), FOLD).hashes for p in TELLING.get(license_, ())]
    return not phrases or any(np.isin(run_hashes(p, len(p)), run_hashes(words, len(p))).all() for p in phrases)


def matches(texts: pa.Array, templates: list[Template], contained: float) -> list[tuple[int, int, float, int, int]]:
    """(text, template, share of the notice's runs, first word, end word) of each notice found."""
    words = hashed_words(texts, FOLD)
    at, text = run_starts(words.counts, RUN_WORDS)
    if not len(at):
        return []
    runs = run_hashes(words.hashes, RUN_WORDS)[at]
    first_words = np.cumsum(words.counts) - words.counts
    holders: dict[int, list[int]] = defaultdict(list)
    for k, t in enumerate(templates):
        for run in t.runs:
            holders[run].append(k)
    wanted = np.sort(np.array(list(holders), np.uint64))
    there = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)] == runs)
    hits: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
    for row, word, run in zip(text[there].tolist(), (at[there] - first_words[text[there]]).tolist(), runs[there].tolist()):
        for k in holders[run]:
            hits[row, k].append((word, run))
    found = set()
    for (row, k), own in hits.items():
        name = templates[k].license
        for share, first, end in stretches(own, templates[k], contained):
            start = first_words[row]
            if told(name, words.hashes[start + first:start + min(end + AFTER.get(name, 1), words.counts[row])]):
                found.add((row, k, share, first, end))
    # Of equal matches the later template counts, so that BSD-3-Clause, if told, comes before BSD-2-Clause.
    return without_overlaps(found)


def without_overlaps(found: set[tuple[int, int, float, int, int]]) -> list[tuple[int, int, float, int, int]]:
    """Of matches that overlap in a text, the most complete one, then the longest."""
    kept: list[tuple[int, int, float, int, int]] = []
    taken: dict[int, list[tuple[int, int]]] = {}
    for match in sorted(found, key=lambda m: (m[0], -m[2], m[3] - m[4], m[3], -m[1])):
        spans = taken.setdefault(match[0], [])
        if all(match[4] <= start or end <= match[3] for start, end in spans):
            spans.append(match[3:])
            kept.append(match)
    return sorted(kept)


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text", notices: dict[str, tuple[str, ...]] | None = None,
                    contained: float = CONTAINED) -> DataFrame:
    """Each notice found: the row's key, ``license``, ``notice``, ``share`` of its five-word runs, and ``first_word`` and ``end_word``.

    Words are compared without regard to case and ASCII punctuation. ``contained`` is the smallest share that counts. Of notices that overlap, the most complete one counts. A notice that comes several times gives a row each. Null and empty texts have
    none, nor has an empty table. Repeated rows and rows without a key each give their own. No other column is read.
    """
    ship_package(docs.sparkSession)
    templates = [template(name, notice) for name, texts in (notices or NOTICES).items() for notice in texts]
    rows = docs.select(column(key).alias("key"), F.coalesce(column(text), F.lit("")).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keys = plain_texts(batch["text"]), batch["key"]
            for start, end in text_slices(texts):
                found = matches(texts.slice(start, end - start), templates, contained)
                if found:
                    row, which, share, first, last = zip(*found)
                    yield pa.RecordBatch.from_arrays([
                        keys.slice(start, end - start).take(pa.array(row)), pa.array([templates[k].license for k in which]),
                        pa.array([templates[k].notice for k in which]), pa.array(share, pa.float64()), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                        names=["key", "license", "notice", "share", "first_word", "end_word"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(scan, f"key {kind}, license string, notice string, share double, first_word long, end_word long").withColumnRenamed("key", key)
