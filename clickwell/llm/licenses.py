"""License notices in texts, by patience alignment with templates.

Words that stand once in both the template and a stretch of text anchor the
alignment. The longest run of anchors in the same order is kept, and the gaps
between them are aligned the same way. The share of the template's words that
align is its coverage, so reflowed, reworded or cut notices still count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from clickwell.llm import bytetext as bt
from clickwell.llm.stored import small_batches

class Notice(NamedTuple):
    """A notice of a license. Each phrase in ``decides`` tells it from other licenses and versions, so it must stand there unbroken."""

    license: str
    text: str
    decides: tuple[str, ...] = ()


REDISTRIBUTION = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                  "following conditions are met")
#: Published notices, by SPDX identifier.
NOTICES = [
    Notice("MIT", "Released under the MIT License.", ("MIT License",)),
    Notice("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files, to deal in the Software without restriction, including without limitation the rights to use, "
                  "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."),
    Notice("BSD-2-Clause", REDISTRIBUTION + "."),
    Notice("BSD-3-Clause", REDISTRIBUTION + ": Redistributions of source code must retain the above copyright notice, this list of conditions "
           "and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
           "and the following disclaimer in the documentation and/or other materials provided with the distribution. Neither the name of the "
           "copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
           "without specific prior written permission.", ("endorse or promote products",)),
    Notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", ("Mozilla Public License, v. 2.0",)),
    Notice("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                  "provided that the above copyright notice and this permission notice appear in all copies."),
    Notice("BSL-1.0", "Distributed under the Boost Software License, Version 1.0.", ("Boost Software License, Version 1.0",)),
    Notice("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
                   "liable for any damages arising from the use of this software."),
    Notice("Unlicense", "This is free and unencumbered software released into the public domain."),
    Notice("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
                      "software to the public domain worldwide."),
]
#: Licenses whose notices differ in the version only.
APACHE_VERSIONS = ("1.0", "1.1", "2.0")
ECLIPSE_VERSIONS = ("1.0", "2.0")
CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
GNU_VERSIONS = {"GPL": ("General", "1", "2", "3"), "LGPL": ("Lesser General", "2.1", "3"), "AGPL": ("Affero General", "3")}


def _versioned() -> Iterator[Notice]:
    """Notices made from a name and a version. A GNU notice that names no version allows all, from the first one on."""
    for version in APACHE_VERSIONS:
        yield Notice(f"Apache-{version}", f"Licensed under the Apache License, Version {version}.", (f"Apache License, Version {version}",))
    for version in ECLIPSE_VERSIONS:
        name = f"Eclipse Public License {version}"
        yield Notice(f"EPL-{version}", f"This program and the accompanying materials are made available under the terms of the {name}.", (name,))
    for kind in CREATIVE_COMMONS:
        for version in CREATIVE_COMMONS_VERSIONS:
            yield Notice(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.", (f"CC {kind} {version}",))
    for short, (name, *versions) in GNU_VERSIONS.items():
        name = f"GNU {name} Public License"
        free = (f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
                "the Free Software Foundation")
        full = lambda version: version if "." in version else f"{version}.0"
        yield Notice(f"{short}-{full(versions[0])}-or-later", free + ".", (name,))
        for version in versions:
            own = f"{short}-{full(version)}"
            yield Notice(own, f"This work is licensed under the {name}, version {version}.", (f"{name}, version {version}",))
            yield Notice(f"{own}-only", f"{free}, version {version} of the License.", (name, f"version {version} of the License"))
            yield Notice(f"{own}-or-later", f"{free}, either version {version} of the License, or (at your option) any later version.",
                         (name, f"version {version} of the License", "any later version"))


NOTICES += _versioned()
NOTICES += [Notice(name, f"SPDX-License-Identifier: {name}", (f"SPDX-License-Identifier: {name}",)) for name in dict.fromkeys(n.license for n in NOTICES)]
WORD = re.compile(r"[A-Za-z0-9]+")
COVERAGE = 0.8
FOUND = "array<struct<license: string, coverage: double, start: int, end: int>>"


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of places with equal words, in order in both lists."""
    out: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            out.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            out.append((b, d))
        left, right = Counter(text[a:b]), Counter(template[c:d])
        places = {w: i for i, w in enumerate(text[a:b], a) if left[w] == 1}
        anchors = [(places[w], j) for j, w in enumerate(template[c:d], c) if right[w] == 1 and w in places]
        if anchors:
            chain = _longest_rising(anchors)
            out += chain
            edges = [(a - 1, c - 1), *chain, (b, d)]
            gaps += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges, edges[1:]) if x + 1 < y and u + 1 < v]
    return sorted(out)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose first members rise, by piles as in patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    below = []
    for i, (x, _) in enumerate(pairs):
        pile = bisect_left(tops, x)
        below.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [x], [i]
    out, i = [], piles[-1]
    while i >= 0:
        out.append(pairs[i])
        i = below[i]
    return out[::-1]


def _place(words: list[str], template: list[str], start: int, coverage: float) -> tuple[float, int, int, int] | None:
    """Worth, aligned words, first and last word of the notice that begins near ``start``, if enough of the template aligns.

    A word between the aligned ones costs a quarter of what they are worth, so
    two notices in a row are not taken for one. Windows begin narrow: template
    words that stand twice in a window cannot anchor the alignment.
    """
    size, best = len(template), None
    for slack in (0, size // 5 + 1, size, 2 * size):
        low, high = max(0, start - slack), max(0, start + size + slack)
        pairs = aligned(words[low:high], template)
        if not pairs or len(pairs) / size < coverage:
            continue
        first, last = low + pairs[0][0], low + pairs[-1][0]
        for cut in ((1, 0), (0, 1)):  # a stray word before or after the notice can stand in for its own
            while (less := aligned(words[first + cut[0] : last + 1 - cut[1]], template)) and len(less) >= len(pairs):
                first, last, pairs = first + cut[0] + less[0][0], first + cut[0] + less[-1][0], less
        found = (len(pairs) - (last + 1 - first - len(pairs)) / 4, len(pairs), first, last)
        best = max(best or found, found, key=lambda f: f[0])
        if best[0] == size:
            break
    return best


def _words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def _decided(words: list[str], notice: Notice) -> bool:
    """Whether all phrases that decide on the notice stand in the words."""
    text = f" {' '.join(words)} "
    return all(f" {' '.join(_words(phrase))} " in text for phrase in notice.decides)


def notices(text: str, known: list[Notice], coverage: float) -> list[tuple[str, float, int, int]]:
    """License, coverage, start and end of every place where a notice aligns with the text and reaches ``coverage``.

    Of notices that overlap, the one with most aligned words counts.
    """
    matches = list(WORD.finditer(text))
    words = [m[0].lower() for m in matches]
    places: dict[str, list[int]] = {}
    for i, word in enumerate(words):
        places.setdefault(word, []).append(i)
    found = set()
    for notice in known:
        template = _words(notice.text)
        # Enough of the template can align only near one of its rarest words here, as so many may be missing.
        missing = int(len(template) * (1 - coverage)) + 1
        rare = set(sorted(sorted(set(template)), key=lambda w: len(places.get(w, ())))[:missing])
        near = sorted((p, p - j) for j, w in enumerate(template) if w in rare for p in places.get(w, ()))
        tried, done = set(), -1
        for place, start in near:
            if place <= done or start in tried:
                continue
            tried.add(start)
            best = _place(words, template, start, coverage)
            if best and _decided(words[best[2] : best[3] + 1], notice):
                found.add((*best, len(template), notice.license))
                done = best[3] if best[0] == len(template) else done
    taken: list[tuple[int, int]] = []
    out = []
    for _, n, first, last, size, name in sorted(found, key=lambda f: (-f[0], f[2], f[4], f[5])):
        at = bisect_left(taken, (first, last))
        if (at == 0 or taken[at - 1][1] < first) and (at == len(taken) or last < taken[at][0]):
            taken.insert(at, (first, last))
            out.append((n, (name, n / size, matches[first].start(), matches[last].end())))
    return [f for _, f in sorted(out, key=lambda f: (-f[1][1], -f[0], f[1][0], f[1][2]))]


def license_notices(text: Column, known: list[Notice] | None = None, coverage: float = COVERAGE) -> Column:
    """The license notices of a text, the best covered first; places are code points, the end exclusive.

    A null or empty text has none. Only texts that hold enough distinct words of
    a notice, and all that decide on it, are aligned with it.
    """
    known = NOTICES if known is None else known
    table = np.full(256, 32, np.uint8)
    for low, high, to in ((48, 58, 48), (97, 123, 97), (65, 91, 97)):
        table[low:high] = np.arange(to, to + high - low)
    fields = ["license", "coverage", "start", "end"]

    def hashed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, owner = bt.words(data, bounds)
        return bt.span_hash(bt.running_hash(data), starts, ends), owner

    def distinct(words: list[str]) -> np.ndarray:
        return np.unique(hashed(*bt.flat(pa.array([" ".join(words)])))[0])

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        templates = [_words(n.text) for n in known]
        own = [distinct(t) for t in templates]
        vocabulary = np.unique(np.concatenate(own))
        holds = np.stack([bt.member(vocabulary, w) for w in own], axis=1).astype(np.float32)
        decides = np.stack([bt.member(vocabulary, distinct(_words(" ".join(n.decides)))) for n in known], axis=1).astype(np.float32)
        # Missing words can cost a distinct word each at most.
        least = np.array([max(1, len(w) - int(len(t) * (1 - coverage))) for w, t in zip(own, templates)])
        rows = []
        for piece in bt.pieces(iter([pa.record_batch([texts], ["text"])])):
            data, bounds = bt.flat(piece.column(0))
            hashes, owner = hashed(table[data], bounds)
            at = bt.find(hashes, vocabulary)
            held = np.zeros((piece.num_rows, len(vocabulary)), np.float32)
            held[owner[at >= 0], at[at >= 0]] = 1
            likely = (held @ holds >= least) & (held @ decides == decides.sum(axis=0))
            for i in range(piece.num_rows):
                wanted = [known[n] for n in np.flatnonzero(likely[i])]
                rows.append([dict(zip(fields, f)) for f in notices(piece.column(0)[i].as_py(), wanted, coverage)] if wanted else [])
        kinds = [pa.string(), pa.float64(), pa.int32(), pa.int32()]
        return pa.array(rows, pa.list_(pa.struct(list(zip(fields, kinds)))))

    return found(text)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, the best covered notice's fields (null without one) and all ``notices`` of every document."""
    small_batches(docs.sparkSession)
    found = docs.select(F.col(id_column).alias("doc_id"), license_notices(F.col(text_column)).alias("notices"))
    best = F.get("notices", F.lit(0))
    return found.select("doc_id", *[best[f].alias(f) for f in ("license", "coverage", "start", "end")], "notices")
