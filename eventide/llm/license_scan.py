"""Finds licence notices in documents, whole or with changed words.

Templates are cut into groups of three words, and winnowing keeps the least hash of every two
neighbours, so four words in common are enough to be noticed. An index from these hashes to
templates picks candidates. Each is aligned with the template in a narrow band, which gives
the share of the template that is there and its place. In short notices the words that tell
licences apart, such as versions, must be the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.words import (ALPHANUMERIC, LOWER, prefix_hash, shingles, slices, span_hash,
                                split_words, text_bytes)

#: Wording of common notices; names that end in -line are for single lines, in -text for whole licences.
TEMPLATES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
           "software and associated documentation files (the \"Software\"), to deal in the Software "
           "without restriction, including without limitation the rights to use, copy, modify, merge, "
           "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
           "to whom the Software is furnished to do so",
    "MIT-line": "Released under the MIT License.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
           "without fee is hereby granted, provided that the above copyright notice and this permission "
           "notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                  "this file except in compliance with the License.",
    "Apache-2.0-line": "Licensed under the Apache License, Version 2.0.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "MPL-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the "
               "\"License\"); you may not use this file except in compliance with the License.",
    "CC0-1.0-line": "Licensed under CC0 1.0.",
}
for _name, _title in {"MIT": "MIT", "ISC": "ISC", "BSD-2-Clause": "BSD 2-Clause", "BSD-3-Clause": "BSD 3-Clause"}.items():
    TEMPLATES |= {f"{_name}-line": f"Released under the {_title} License.",
                  f"{_name}-licensed-line": f"Licensed under the {_title} License."}
for _name, _title, _version in (
        ("GPL-1.0", "", "1"), ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"),
        ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")):
    _terms = ("This program is free software: you can redistribute it and/or modify it under the terms "
              f"of the GNU {_title}General Public License")
    TEMPLATES |= {
        _name: f"{_terms} as published by the Free Software Foundation, either version {_version} of the "
               "License, or (at your option) any later version.",
        f"{_name}-only": f"{_terms} version {_version} as published by the Free Software Foundation.",
        f"{_name}-line": f"This work is licensed under the GNU {_title}General Public License, version {_version}."}
for (_name, _title), _version in product(
        {"BY": "", "BY-SA": "-ShareAlike", "BY-NC": "-NonCommercial", "BY-ND": "-NoDerivatives",
         "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives"}.items(),
        ("1.0", "2.0", "2.5", "3.0", "4.0")):
    TEMPLATES |= {f"CC-{_name}-{_version}-line": f"Licensed under CC {_name} {_version}.",
                  f"CC-{_name}-{_version}": "This work is licensed under a Creative Commons "
                                            f"Attribution{_title} {_version} International License."}
TEMPLATES |= {f"{path.stem}-text": path.read_text() for path in sorted(Path(__file__).with_name("licenses").glob("*.txt"))}

#: Words that tell licences of one family apart.
TELLING = ("0 1 2 3 4 5 lesser affero sa nc nd sharealike noncommercial noderivatives noderivs")
#: Longer templates differ in more than single words. They are aligned only where a fifth of their
#: fingerprints are; with 15 % of the words replaced, a third still are.
LONG_WORDS = 100

GROUP_WORDS, WINNOW, BAND = 3, 2, 6
LEAST_COVERAGE = 0.85


def align(template: list[int], words: list[int], shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words in common, in order, with ``template`` lying about ``shift`` words into
    ``words``; and the first and last of them. Only places within ``band`` words count. The
    latest first word is taken, so that a notice doesn't begin in the one before it."""
    width = 2 * band + 1
    nothing = (0, 0, 0)
    above = [nothing] * width
    for i, word in enumerate(template):
        row, left = [], nothing
        for k in range(width):
            j = i + shift + k - band
            best = max(left, above[k + 1] if k + 1 < width else nothing, key=lambda x: x[:2])
            if 0 <= j < len(words) and words[j] == word:
                count, first, _ = above[k]
                if (count + 1, first if count else j) > best[:2]:
                    best = (count + 1, first if count else j, j)
            elif above[k][0] > best[0]:
                best = above[k]
            row.append(best)
            left = best
        above = row
    return max(above, key=lambda x: (x[0], x[1] - x[2]))


class Templates:
    """Hashed templates and the inverted index of their fingerprints."""

    def __init__(self, texts: dict[str, str]):
        self.names = list(texts)
        self.words: list[list[int]] = []
        self.least_hits: list[int] = []
        raw, offsets = text_bytes(pa.array([TELLING]))
        self.telling = set(_words(raw, offsets)[0].tolist())
        keys, owner, place = [], [], []
        for number, text in enumerate(texts.values()):
            raw, offsets = text_bytes(pa.array([text]))
            words, rows, _, _ = _words(raw, offsets)
            groups, _ = shingles(words, rows, GROUP_WORDS)
            self.words.append(words.tolist())
            least = np.minimum(groups[:-1], groups[1:]) if len(groups) >= WINNOW else groups
            chosen = np.flatnonzero(np.isin(groups, least))
            self.least_hits.append(len(chosen) // 5 if len(words) > LONG_WORDS else 1)
            for at in chosen:
                keys.append(groups[at])
                owner.append(number)
                place.append(at)
        order = np.argsort(np.array(keys, np.uint64), kind="stable")
        self.keys = np.array(keys, np.uint64)[order]
        self.owner, self.place = np.array(owner)[order], np.array(place)[order]

    def told(self, words: list[int]) -> list[int]:
        """Those of some words that tell licences apart."""
        return [word for word in words if word in self.telling]

    def candidates(self, groups: np.ndarray) -> np.ndarray:
        """(place, template, shift) for each fingerprint found, as columns."""
        low = np.searchsorted(self.keys, groups, "left")
        count = np.searchsorted(self.keys, groups, "right") - low
        hit = np.flatnonzero(count)
        at = np.repeat(hit, count[hit])
        entry = np.repeat(low[hit] - np.cumsum(count[hit]) + count[hit], count[hit]) + np.arange(len(at))
        return np.stack([at, self.owner[entry], at - self.place[entry]])


def _words(raw: np.ndarray, offsets: np.ndarray):
    lower = LOWER[raw]
    start, end, rows = split_words(lower, offsets, ALPHANUMERIC)
    return span_hash(prefix_hash(lower), start, end), rows, start, end


def _notices(templates: Templates, words: np.ndarray, shifts: np.ndarray, least: float
             ) -> list[tuple[int, int, int, int]]:
    """Notices in one text as (first word, last word, template, words in common)."""
    found = []
    own = words.tolist()
    for template in np.unique(shifts[0]).tolist():
        wanted = templates.words[template]
        every = np.sort(shifts[1][shifts[0] == template])
        each = np.unique(every)
        hits = np.searchsorted(every, each + BAND, "right") - np.searchsorted(every, each - BAND)
        free = 0
        for shift in each[hits >= templates.least_hits[template]].tolist():
            # Words of a notice already found don't count again.
            begin, end = max(free, shift - BAND), shift + len(wanted) + BAND
            if min(end, len(own)) - begin < least * len(wanted):
                continue
            count, first, final = align(wanted, own[begin:end], shift - begin)
            first, final = first + begin, final + begin
            if count >= least * len(wanted) and (len(wanted) > LONG_WORDS or templates.told(
                    own[first:final + 1]) == templates.told(wanted)):
                found.append((count, first, final, template))
                free = final + 1
    kept: list[tuple[int, int, int, int]] = []
    for count, first, final, template in sorted(found, key=lambda x: (-x[0], x[0] / -len(templates.words[x[3]]), x)):
        if all(final < a or first > b for a, b, _, _ in kept):
            kept.append((first, final, template, count))
    return sorted(kept)


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None,
                  least: float = LEAST_COVERAGE) -> DataFrame:
    """Add ``licenses`` to ``docs``: the notices in ``text`` in order of their place.

    Each has the template's name, ``coverage``, the share of its words that are there in
    order, and (start, end) in characters. Where notices overlap, the one with more words
    stays. Texts without notices, null and empty ones too, have an empty list. A column of
    this name is replaced.
    """
    index = docs.sparkSession.sparkContext.broadcast(Templates(templates or TEMPLATES))
    docs = docs.drop(*[c for c in docs.columns if c.lower() == "licenses"])
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()),
                               ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            raw, offsets = text_bytes(batch.column("text"))
            out: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for a, b in slices(offsets):
                part = raw[offsets[a]:offsets[b]]
                words, rows, start, end = _words(part, offsets[a:b + 1] - offsets[a])
                groups, group_rows = shingles(words, rows, GROUP_WORDS)
                at, template, shift = known.candidates(groups)
                row = np.searchsorted(group_rows, at, "right") - 1
                for own in np.unique(row):
                    first, base = rows[own], offsets[a + own] - offsets[a]
                    mine = row == own
                    places = np.stack([template[mine], shift[mine] - group_rows[own]])
                    for low, high, name, count in _notices(known, words[first:rows[own + 1]], places, least):
                        head = part[base:start[first + low]]
                        body = part[start[first + low]:end[first + high]]
                        begin = int(((head & 0xC0) != 0x80).sum())
                        out[a + own].append({
                            "license": known.names[name], "coverage": count / len(known.words[name]),
                            "start": begin, "end": begin + int(((body & 0xC0) != 0x80).sum())})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, kind)],
                                             [*batch.schema.names, "licenses"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(scan, fields + ", licenses array<struct<license:string,coverage:double,"
                                          "start:long,end:long>>")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """The licence notices of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses")
