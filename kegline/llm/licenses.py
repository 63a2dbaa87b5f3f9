"""License notices in documents, found by conditional compression.

A block of text that a license notice explains compresses much better with that
notice as the dictionary. Short blocks around all words that speak of rights are
compressed with each notice as a raw zstandard dictionary. Where that saves
bytes, the notice is looked for word by word, across line breaks, and counts if
few words differ.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from functools import cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_FREE = (
    "{program} is free software: you can redistribute it and/or modify it under the terms of the {license} as published by"
    " the Free Software Foundation, either version {{version}} of the License, or (at your option) any later version."
)


def _gnu(program: str, license: str) -> tuple[str, ...]:
    return (
        f"This {program} is licensed under the {license}, version {{version}}.", f"{license} Version {{version}}",
        _FREE.format(program=f"This {program}", license=license),
        f"under the terms of version {{version}} of the {license} as published by the Free Software Foundation",
    )


# Sentences and file headers by which texts state their license, by SPDX identifier.
# The licenses' own texts are in license_texts.
NOTICES = {
    "Apache-{version}": (
        "Licensed under the Apache License, Version {version}.",
        'Licensed under the Apache License, Version {version} (the "License"); you may not use this file except in compliance with the'
        " License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-{version} Unless required by applicable"
        ' law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR'
        " CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and"
        " limitations under the License.",
    ),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License."),
    "GPL-{version}": _gnu("work", "GNU General Public License"),
    "LGPL-{version}": _gnu("library", "GNU Lesser General Public License") + _gnu("library", "GNU Library General Public License"),
    "AGPL-{version}": _gnu("work", "GNU Affero General Public License"),
    "MPL-{version}": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. {version}. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/{version}/.",
    ),
    "BSD-3-Clause": ("Redistribution and use in source and binary forms, with or without modification, are permitted.",),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright to this work.",),
} | {
    f"CC-{kind}-{{version}}": (
        f"Licensed under CC {kind} {{version}}.", f"licensed under a Creative Commons {name} {{version}} International License",
        f"licensed under the Creative Commons {name} {{version}} License", f"Creative Commons {name} {{version}} International Public License",
    )
    for kind, name in CREATIVE_COMMONS.items()
}
# What a license is called: a notice with other words in between speaks of another license.
NAMES = {
    "Apache": ("Apache License",),
    "MIT": ("MIT License",),
    "GPL": ("GNU General Public License",),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License"),
    "AGPL": ("GNU Affero General Public License",),
    "MPL": ("Mozilla Public License",),
} | {f"CC-{kind}": (f"CC {kind}", f"Creative Commons {name}") for kind, name in CREATIVE_COMMONS.items()}
IDENTIFIER = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*\w[\w.+:-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*\w[\w.+:-]*\)*)*)")
CUE = re.compile(r"(?i)licen[sc]|copyright|redistribut|public domain|creative commons|permission (?:is|to)")
WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
SAME = {"v": "version", "licence": "license", "licenced": "licensed"}
ANY = "0.0"  # stands for {version} among a notice's words
DIFFERENT = 0.2  # share of a notice's words that may differ, numbers aside
BEFORE, AFTER, STRIDE = 150, 250, 100  # characters of a block around its cue, and between the cues of two blocks
PARAMETERS = zstandard.ZstdCompressionParameters.from_level(9, window_log=17)

@cache
def all_notices() -> dict[str, tuple[str, ...]]:
    """``NOTICES`` and the full texts of licenses."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files("kegline.llm") / "license_texts").iterdir()}
    return NOTICES | {name: (*NOTICES.get(name, ()), text) for name, text in texts.items()}


_TYPES = {"doc_id": pa.int64(), "line": pa.int64(), "license": pa.string(), "saved_bytes": pa.int64(), "differences": pa.list_(pa.string()), "text": pa.string()}
_FIELDS = "doc_id long, line long, license string, saved_bytes long, differences array<string>, text string"


def split_words(text: str) -> tuple[list[tuple[int, int]], list[str], list[str]]:
    """Where the words of a text are, the words, and the words with ``#`` for each
    number that doesn't begin a sentence."""
    spans = [m.span() for m in WORD.finditer(text)]
    words = [SAME.get(w, w) for w in (text[a:b].lower() for a, b in spans)]
    keys = [
        "#" if w[0].isdigit() and (not k or words[k - 1] == "version" or "." not in text[spans[k - 1][1] : spans[k][0]]) else w
        for k, w in enumerate(words)
    ]
    return spans, words, keys


def full_version(number: str) -> str:
    return number if "." in number else f"{number}.0"


def places(notice: np.ndarray, words: np.ndarray, allowed: float) -> list[tuple[int, int]]:
    """Where ``notice`` stands in ``words`` with at most ``allowed`` words missing or
    added: ranges that don't overlap, the closest wording first."""
    one, at = 1 << 32, np.arange(len(words) + 1)
    added = at * one
    row = len(words) - at  # differences so far, times one, and how far from the end the range starts
    for word in notice:
        missing = row + one
        missing[1:] = np.where(words == word, np.minimum(row[:-1], missing[1:]), missing[1:])
        row = np.minimum.accumulate(missing - added) + added
    cost, start = row >> 32, len(words) - (row & (one - 1))
    ends = np.flatnonzero((cost <= allowed) & (start < at))
    taken, found = np.zeros(len(words), bool), []
    for end in ends[np.argsort(cost[ends], kind="stable")].tolist():
        first = int(start[end])
        if not taken[first:end].any():
            taken[first:end] = True
            found.append((first, end))
    return found


class _Notice:
    """A notice as dictionary and as words."""

    def __init__(self, name: str, text: str, numbers: dict[str, int]):
        self.name, self.family = name, re.sub(r"-(\{version\}|\d+\.\d+)$", "", name)
        text = text.replace("{version}", ANY)
        spans, self.words, self.keys = split_words(text)
        self.ids = np.array([numbers.setdefault(w, len(numbers)) for w in self.keys])
        self.counts = np.bincount(self.ids)
        data = zstandard.ZstdCompressionDict(text.encode() * 2, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=PARAMETERS)
        self.compress = zstandard.ZstdCompressor(compression_params=PARAMETERS, dict_data=data).compress
        self.allowed = DIFFERENT * len(self.words)
        self.unstated = 2 * (ANY in self.words)  # the words that state a version may be missing
        called = [split_words(n)[1] for n in NAMES.get(self.family, ())]
        self.called = [range(k, k + len(n)) for n in called for k in range(len(self.words)) if self.words[k : k + len(n)] == n]
        starts = [a for a, _ in spans]
        cues = [0, *(bisect_left(starts, m.start()) for m in CUE.finditer(text)), len(starts)]
        apart = max(b - a for a, b in zip(cues, cues[1:]))
        self.reach = min(len(starts), 2 * apart) * 5 // 4 + STRIDE // 2  # words between a cue and the next one or an end

    def compare(self, words: list[str], keys: list[str]) -> tuple[str, list[str]] | None:
        """The license that ``words`` state, with the version they give, and the notice's
        words that are missing (-) and words put between those found (+). None if they
        differ too much, or speak of another license or version."""
        same = [m for m in SequenceMatcher(None, keys, self.keys, autojunk=False).get_matching_blocks() if m.size]
        at = {m.b + k: m.a + k for m in same for k in range(m.size)}
        whole = sum(all(at.get(k) == at.get(n[0], -1) + k - n[0] and words[at[k]] == self.words[k] for k in n) for n in self.called)
        if not same or 2 * whole < len(self.called):
            return None
        license, changed, counted = self.family if ANY in self.words else self.name, [], 0
        for k, word in enumerate(self.words):
            if k not in at:
                changed.append("-{version}" if word == ANY else f"-{word}")
                counted += not (word[0].isdigit() or word == "version" and self.words[k + 1 : k + 2] == [ANY])
            elif word == ANY:
                license = self.name.replace("{version}", full_version(words[at[k]]))
            elif word != words[at[k]]:
                if k and self.words[k - 1] == "version" and full_version(word) != full_version(words[at[k]]):
                    return None
                changed += [f"-{word}", f"+{words[at[k]]}"]
        taken = set(at.values())
        added = [words[k] for k in range(same[0].a, same[-1].a + same[-1].size) if k not in taken]
        counted += sum(not w[0].isdigit() for w in added)
        return (license, changed + [f"+{w}" for w in added]) if counted <= self.allowed else None

    def regions(self, cues: list[int], size: int) -> Iterator[tuple[int, int]]:
        """The words within reach of ``cues``, as ranges that don't overlap."""
        first = last = None
        for cue in cues:
            if last is not None and cue - self.reach <= last:
                last = min(size, cue + self.reach)
                continue
            if last is not None:
                yield first, last
            first, last = max(0, cue - self.reach), min(size, cue + self.reach)
        if last is not None:
            yield first, last


def notices_in(text: str, known: list[_Notice], numbers: dict[str, int]) -> list[tuple[int, str, int, list[str], str]]:
    """All notices in a text: line, license, bytes saved, differences and wording."""
    cues, plain = [], zstandard.ZstdCompressor(compression_params=PARAMETERS).compress
    for cue in CUE.finditer(text):
        if not cues or cue.start() >= cues[-1] + STRIDE:
            cues.append(cue.start())
    if not cues:
        return []
    spans, words, keys = split_words(text)
    ids = np.array([numbers.get(w, -1) for w in keys])
    starts = [a for a, _ in spans]
    blocks = [text[max(0, c - BEFORE) : c + AFTER].encode() for c in cues]
    sizes, at = [len(plain(b)) for b in blocks], [bisect_left(starts, c) for c in cues]
    found = []
    for notice in known:
        explained = [w for w, b, size in zip(at, blocks, sizes) if len(notice.compress(b)) < size]
        for low, high in notice.regions(explained, len(words)):
            near = ids[low:high]
            held = np.bincount(near[near >= 0], minlength=len(notice.counts))[: len(notice.counts)]
            if len(notice.ids) - np.minimum(held, notice.counts).sum() > notice.allowed + notice.unstated:
                continue
            for first, end in places(notice.ids, near, notice.allowed + notice.unstated):
                first, end = low + first, low + end
                stated = notice.compare(words[first:end], keys[first:end])
                if stated:
                    block = text[spans[first][0] : spans[end - 1][1]].encode()
                    saved = len(plain(block)) - len(notice.compress(block))
                    missing = sum(c[0] == "-" for c in stated[1])
                    found.append((len(stated[1]) + missing - len(notice.words), -saved, stated[0], first, end, stated[1]))
    taken, rows = np.zeros(len(words), bool), []
    for m in IDENTIFIER.finditer(text):
        taken[bisect_left(starts, m.start()) : bisect_left(starts, m.end())] = True
        rows.append((text.count("\n", 0, m.start()) + 1, m[1].rstrip(".:"), 0, [], m[0]))
    for _, saved, name, first, end, changed in sorted(found):
        if not taken[first:end].any():
            taken[first:end] = True
            a, b = spans[first][0], spans[end - 1][1]
            b += len(re.match(r"[^\w\s]*", text[b : b + 9])[0])
            rows.append((text.count("\n", 0, a) + 1, name, -saved, changed, text[a:b]))
    return sorted(rows)


def find_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """License notices stated in documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row for each notice, however long its line is: doc_id, line (from 1) where it
    begins, license, saved_bytes, differences in wording and its text. The license is a
    key of ``notices`` (by default ``all_notices()``), with the version that the text gives in place of ``{version}``;
    it ends before the version if the text gives none. Lines with an SPDX identifier
    give the license themselves, and 0 bytes saved. Of notices found in
    the same words, the one with the most words in common counts, then the one that
    saves most, then the first by name. Documents without a notice have no row."""

    notices = notices or all_notices()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        known = [_Notice(name, text, numbers) for name, texts in sorted(notices.items()) for text in texts]
        for batch in batches:
            texts = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            rows = [(doc, *row) for doc, text in texts if text for row in notices_in(text, known, numbers)]
            columns = list(zip(*rows)) if rows else [[]] * len(_TYPES)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES.values())], names=list(_TYPES))

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, _FIELDS)
