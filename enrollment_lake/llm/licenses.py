"""Licence notices in texts, found by the Dice coefficient of word bigrams.

Every line and every paragraph is normalised to lower-case words and compared with
licence templates. A coefficient of at least ``t`` allows only sizes within
``t / (2 - t)`` of each other, which leaves few templates for each passage and no
comparison at all for most. Notices inside longer lines are found in windows of a
template's length that start where the text shares enough bigrams with it.
"""

from __future__ import annotations

import re
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollment_lake.llm.words import ALPHANUMERIC, distinct_sorted, shingle_hashes, split_words, text_buffer

#: Licence identifiers with short notices that declare them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("BSD-3-Clause", "Licensed under the 3-Clause BSD License."),
    ("BSD-2-Clause", "Licensed under the 2-Clause BSD License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

#: Shorter paragraphs of a licence text, such as headings, don't tell that it is one.
PARAGRAPH_WORDS = 8

NOTICE = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), T.StructField("dice", T.DoubleType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


class Templates(NamedTuple):
    """Templates by number of bigrams, all their bigrams, and for every bigram in order the templates that have it."""

    names: list[str]
    bigrams: list[np.ndarray]
    sizes: np.ndarray
    known: np.ndarray
    lengths: np.ndarray
    keys: np.ndarray
    owners: np.ndarray


def license_paragraphs() -> list[tuple[str, str]]:
    """The paragraphs of all licence texts in ``license_texts``, whose files are named by licence."""
    texts = sorted((x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in files(__package__).joinpath("license_texts").iterdir() if x.name.endswith(".txt"))
    return [(name, part) for name, text in texts for part in re.split(r"\n\s*\n", text) if len(re.findall(r"\w+", part)) >= PARAGRAPH_WORDS]


def prepare_templates(templates: list[tuple[str, str]]) -> Templates:
    """Templates by size; one that several licences share is named for all of them, joined by OR."""
    words = split_words(*text_buffer(pa.array([text for _, text in templates], pa.string())), ALPHANUMERIC)
    names: dict[bytes, set[str]] = {}
    lengths: dict[bytes, int] = {}
    for (name, _), a, b in zip(templates, words.first[:-1], words.first[1:]):
        key = distinct_sorted(shingle_hashes(words.hashes[a:b], 2)).tobytes()
        names.setdefault(key, set()).add(name)
        lengths[key] = int(b - a)
    ordered = sorted((k for k in names if k), key=len)
    bigrams = [np.frombuffer(k, np.uint64) for k in ordered]
    sizes = np.array([len(b) for b in bigrams], np.int64)
    keys = np.concatenate([*bigrams, np.empty(0, np.uint64)])
    order = np.argsort(keys, kind="stable")
    owners = np.repeat(np.arange(len(sizes)), sizes)[order]
    return Templates([" OR ".join(sorted(names[k])) for k in ordered], bigrams, sizes, distinct_sorted(keys), np.array([lengths[k] for k in ordered], np.int64), keys[order], owners)


def _passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of all lines, and of all paragraphs of several lines; none crosses a text's end."""
    ends = np.flatnonzero(data == 0x0A)
    cuts = np.unique(np.concatenate([ends, offsets]))
    starts, stops = cuts[:-1], cuts[1:]
    empty = np.array([not bytes(data[a:b]).strip() for a, b in zip(starts, stops)]) if len(starts) else np.empty(0, bool)
    begins = ~empty & (np.concatenate([[True], empty[:-1]]) | np.isin(starts, offsets))
    closes = ~empty & (np.concatenate([empty[1:], [True]]) | np.isin(stops, offsets))
    first, last = starts[begins], stops[closes]
    several = last > stops[begins]
    return np.concatenate([starts[~empty], first[several]]), np.concatenate([stops[~empty], last[several]])


def _windows(pairs: np.ndarray, first: np.ndarray, templates: Templates, low: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Templates with the first and last word of windows of their length that share at least ``low`` of their bigrams."""
    n = len(pairs)
    last = np.repeat(first[1:], np.diff(first))[:n] - 1
    a, b = np.searchsorted(templates.keys, pairs), np.searchsorted(templates.keys, pairs, side="right")
    # A bigram of two texts' words belongs to no template.
    sizes = np.where(np.arange(n) < last, b - a, 0)
    slots = np.arange(sizes.sum()) + np.repeat(a - np.cumsum(sizes) + sizes, sizes)
    places = np.sort(templates.owners[slots] * n + np.repeat(np.arange(n), sizes))
    owner, at = np.divmod(places, max(n, 1))
    end = np.minimum(at + templates.lengths[owner] - 1, last[at])
    shared = np.searchsorted(places, owner * n + end) - np.arange(len(places))
    near = shared >= low * templates.sizes[owner]
    return owner[near], at[near], end[near]


def find_notices(column: pa.Array | pa.ChunkedArray, templates: Templates, least: float) -> list[list[dict]]:
    """Per text its notices: whole lines, whole paragraphs, then parts of other lines."""
    data, offsets = text_buffer(column)
    found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
    if not len(data) or not len(templates.sizes):
        return found
    words = split_words(data, offsets, ALPHANUMERIC)
    # Bigrams that some template has, counted up to each word.
    pairs = shingle_hashes(words.hashes, 2) if len(words.hashes) > 1 else np.empty(0, np.uint64)
    near = np.minimum(np.searchsorted(templates.known, pairs), len(templates.known) - 1)
    known = np.concatenate([[0], np.cumsum(templates.known[near] == pairs), [0]])
    starts, stops = _passages(data, offsets)
    a, b = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, stops)
    # A passage of n words has n - 1 bigrams, of which this many must be known for any template to match.
    shared = known[np.maximum(b - 1, a)] - known[a]
    low = least / (2 - least)
    taken = np.zeros(len(words.hashes), bool)

    def add(dice: float, name: str, begin: int, end: int) -> None:
        taken[begin : end + 1] = True
        text = np.searchsorted(words.first, begin, side="right") - 1
        found[text].append({"license": name, "dice": float(dice), "start": int(words.starts[begin] - offsets[text]), "end": int(words.ends[end] - offsets[text])})

    def compare(own: np.ndarray, t: int) -> tuple[float, str]:
        return 2 * len(np.intersect1d(own, templates.bigrams[t], assume_unique=True)) / (len(own) + templates.sizes[t]), templates.names[t]

    for k in np.flatnonzero((b - a > 1) & (shared >= low * templates.sizes[0])):
        own = distinct_sorted(shingle_hashes(words.hashes[a[k] : b[k]], 2))
        likely = range(np.searchsorted(templates.sizes, low * len(own)), np.searchsorted(templates.sizes, len(own) / low, side="right"))
        best = max((compare(own, t) for t in likely), default=(0.0, ""))
        if best[0] >= least:
            add(*best, a[k], b[k] - 1)
    parts = []
    for t, begin, end in zip(*_windows(pairs, words.first, templates, low)):
        if not taken[begin : end + 1].any():
            dice, name = compare(distinct_sorted(pairs[begin:end]), t)
            if dice >= least:
                parts.append((dice, end - begin, name, begin, end))
    for dice, _, name, begin, end in sorted(parts, reverse=True):
        if not taken[begin : end + 1].any():
            add(dice, name, begin, end)
    return found


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, least: float = 0.8) -> DataFrame:
    """``docs`` (with ``text``) and their ``notices``: licence, Dice coefficient and place in UTF-8 bytes.

    Every line, and every paragraph of several lines, counts as a notice if its best
    template reaches ``least``. Elsewhere a run of as many words as a template has
    counts, the best first, if it overlaps no other notice. A text that is NULL, empty or without notices has an
    empty list. A column ``notices`` is replaced. Without ``templates``, short notices
    and the paragraphs of common licence texts are searched.
    """
    prepared = prepare_templates(NOTICES + license_paragraphs() if templates is None else templates)
    rest = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "notices"))
    kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(find_notices(part["text"], prepared, least), kind)], names=[*part.schema.names, "notices"])

    return rest.mapInArrow(run, T.StructType([*rest.schema.fields, T.StructField("notices", NOTICE)]))
