"""Licence notices in documents.

Fingerprints of the notice templates, thinned by winnowing, form an inverted
index.  A document's word runs looked up in it give candidate places; there
the template is aligned with the text within a band of word shifts, which
allows for changed, missing and inserted words, but not in what tells licences
apart: their names, versions and conditions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waterline.llm.text import FOLDED_VALUES, Spans, Words, pieces, split_words
from waterline.session import table_path

_GNU = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met"
)
_BSD_CONDITIONS = (
    ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
    "the documentation and/or other materials provided with the distribution."
)

# Titles of the licences' full texts.
_TITLES = (
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
)

# Wording of common licence notices, by SPDX identifier; BSD is a notice that doesn't tell which variant it means.
TEMPLATES = (
    *_TITLES,
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MIT", "under the MIT License"),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "or the MIT License"),
    ("MIT", "or MIT License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    *((name, f"This work is licensed under the GNU {title}, version {version}.") for name, title, version in _GNU),
    *(
        (
            name,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        )
        for name, title, version in _GNU
    ),
    *(
        (
            name,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {title} "
            f"version {version} as published by the Free Software Foundation.",
        )
        for name, title, version in _GNU
    ),
    *((f"CC-{code}-{version}", f"Licensed under CC {code} {version}.") for code, _ in _CREATIVE_COMMONS for version in ("4.0", "3.0")),
    *(
        (f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {title} {version} {scope} License.")
        for code, title in _CREATIVE_COMMONS
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
    ),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    (
        "CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *(
        (
            f"EPL-{version}",
            f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v{version}",
        )
        for version in ("1.0", "2.0")
    ),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        f"{_BSD}{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.",
    ),
)

RUN_WORDS = 3
WINNOW = 3
MIN_COVERAGE = 0.8

# Names and conditions that a notice must share with its template; spellings of a group count as one.
_TELLING = re.compile(
    r"\b(?:apache|mit|gnu|mozilla|eclipse|cc0|affero|(?P<lesser>lesser|library(?=\s+general))"
    r"|(?P<nc>nc|non-?commercial)|(?P<nd>nd|no-?deriv\w*)|(?P<sa>sa|share-?alike))\b",
    re.IGNORECASE,
)
_VERSION = re.compile(r"(?<![\d.])\d{1,2}(?:\.\d+)*(?!\d)")

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True

SCHEMA = "doc_id long, license string, coverage double, start_word long, end_word long, passage string"


def _plain_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words and their hashes without case and without punctuation around them."""
    words = split_words(texts, fold_case=True)
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3):
        start += _PUNCTUATION[words.data[start]] & (end - start > 1)
        end -= _PUNCTUATION[words.data[end - 1]] & (end - start > 1)
    return words, Spans(FOLDED_VALUES[words.data]).hash(start, end)


def _runs(hashes: np.ndarray) -> np.ndarray:
    at = np.arange(max(0, len(hashes) - RUN_WORDS + 1))
    return Spans(hashes).hash(at, at + RUN_WORDS)


@lru_cache(maxsize=1)
def _index(templates: tuple[tuple[str, str], ...]):
    """Sorted fingerprints with the template and place of each, and every template's word hashes."""
    postings, bodies = set(), []
    for number, (_, text) in enumerate(templates):
        _, hashes = _plain_words(pa.array([text]))
        bodies.append(hashes.tolist())
        runs = _runs(hashes)
        for i in range(max(1, len(runs) - WINNOW + 1)):
            at = i + int(np.argmin(runs[i : i + WINNOW]))
            postings.add((int(runs[at]), number, at))
    keys = sorted(postings)
    return np.array([k for k, _, _ in keys], np.uint64), [(t, at) for _, t, at in keys], bodies


def align(template: list[int], text: list[int], shift: int, band: int) -> tuple[int, int, int]:
    """Most words of ``template`` found in order in ``text``, and the first and last place where they match.

    Word i of the template is only compared with words at most ``band`` from i + shift.
    """
    best: dict[int, tuple[int, int, int]] = {}  # by last text word used: matches, -first, last
    top = (0, 0, 0)
    for i, word in enumerate(template):
        row = {}
        for j in range(max(0, i + shift - band), min(len(text), i + shift + band + 1)):
            if text[j] == word:
                before = max((v for k, v in best.items() if k < j), default=None)
                row[j] = (before[0] + 1, before[1], j) if before else (1, -j, j)
        for j, value in row.items():
            best[j] = max(value, best.get(j, value))
            top = max(top, best[j])
        best = {j: v for j, v in best.items() if j >= i + shift - 2 * band}
    return top[0], -top[1], top[2]


def _same_license(template: str, passage: str, rest: str) -> bool:
    """Whether both have the same names and conditions, and the template's version, if any, comes first in passage and rest."""
    told = [{m.lastgroup or m[0].lower() for m in _TELLING.finditer(text)} for text in (template, passage)]
    versions = [[m[0].removesuffix(".0") for m in _VERSION.finditer(text)][:1] for text in (template, f"{passage} {rest}")]
    return told[0] == told[1] and (not versions[0] or versions[0] == versions[1])


def _matches(hashes: np.ndarray, hits: list[tuple[int, int]], bodies, fits: Callable[[int, int, int, int], bool]) -> list[tuple[int, float, int, int]]:
    """(template, coverage, first word, end) of the notices in one text that ``fits``; of overlapping ones the one with most words."""
    found = []
    done: set[tuple[int, int]] = set()
    for template, start in sorted(hits):
        body = bodies[template]
        band = 2 + len(body) // 10
        if any((template, start + d) in done for d in range(-band, 1)):
            continue
        done.add((template, start))
        low = max(0, start - band)
        part = hashes[low : start + len(body) + 2 * band].tolist()
        matched, first, last = align(body, part, start - low, 2 * band)
        if matched >= MIN_COVERAGE * len(body) and fits(template, low + first, low + last + 1, len(body) - matched):
            found.append((matched, template, matched / len(body), low + first, low + last + 1))
    out: list[tuple[int, float, int, int]] = []
    for _, template, coverage, first, end in sorted(found, key=lambda m: (-m[0], -m[2], m[1], m[3])):
        if all(end <= a or first >= b for _, _, a, b in out):
            out.append((template, coverage, first, end))
    return sorted(out, key=lambda m: m[2])


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """A row for each licence notice in ``docs`` (doc_id, text).

    ``coverage`` is the share of the template's words that the passage has in
    order, at least MIN_COVERAGE, with the same name, version and conditions; the passage takes the words from
    ``start_word`` to before ``end_word``.  Null and empty texts have no notices;
    repeated rows report theirs each time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, postings, bodies = _index(templates)
        for batch in pieces(batches, "text"):
            words, hashes = _plain_words(batch.column("text"))
            runs = _runs(hashes)
            place = np.minimum(np.searchsorted(keys, runs), len(keys) - 1)
            hits: dict[int, list[tuple[int, int]]] = {}
            for at in np.flatnonzero(keys[place] == runs):
                owner = int(np.searchsorted(words.first, at, side="right")) - 1
                k = int(place[at])
                while k < len(keys) and keys[k] == runs[at]:
                    template, offset = postings[k]
                    hits.setdefault(owner, []).append((template, int(at) - offset - int(words.first[owner])))
                    k += 1
            ids = batch.column("doc_id").to_pylist() if hits else []
            rows = []
            for owner, places in hits.items():
                first, end = words.first[owner], words.first[owner + 1]

                def passage(a: int, b: int, first: int = first) -> str:
                    return words.data[words.start[first + a] : words.end[first + b - 1]].tobytes().decode() if a < b else ""

                # A version written in another way can stand behind the last word that matches.
                fits = lambda template, a, b, missing: _same_license(
                    templates[template][1], passage(a, b), passage(b, min(b + missing, end - first))
                )
                for template, coverage, a, b in _matches(hashes[first:end], places, bodies, fits):
                    rows.append((ids[owner], templates[template][0], coverage, a, b, passage(a, b)))
            columns = zip(*rows) if rows else [()] * 6
            types = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "license", "coverage", "start_word", "end_word", "passage"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, SCHEMA)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
