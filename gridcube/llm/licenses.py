"""Licence statements in documents, by Dice coefficient over word bigrams with known wordings."""

from __future__ import annotations

import math
from functools import cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcube.llm.words import hash_spans, mix, slices, spans, utf8

#: Wordings by which texts state their licence: short notices, and first paragraphs of full texts.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is licensed under a Creative Commons CC0 1.0 Universal License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: Families whose members differ by a word or a number; all are listed, so that the best match is the right one.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
GNU = (
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
)
LEAST_DICE = 0.8

# Words are runs of letters and digits; bytes of other letters are above ASCII.
_OUTSIDE = np.arange(256) < 128
_OUTSIDE[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@cache
def known_wordings() -> tuple[tuple[str, str], ...]:
    """Name and wording of all notices, and of the full texts in the folder license_texts."""
    found = list(NOTICES)
    for code, title in CREATIVE_COMMONS.items():
        for version, kind in CREATIVE_COMMONS_VERSIONS.items():
            found.append((f"CC-{code}-{version}", f"Licensed under CC {code} {version}."))
            found.append((f"CC-{code}-{version}", f"This work is licensed under a Creative Commons {title} {version} {kind} License."))
    for name, title, version in GNU:
        found.append((name, f"This work is licensed under the GNU {title} Public License, version {version}."))
        for work in ("program", "library"):
            found.append((name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {title} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."))
    texts = sorted((resources.files("gridcube.llm") / "license_texts").iterdir(), key=lambda file: file.name)
    return (*found, *((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in texts if file.name.endswith(".txt")))


def bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of neighbouring words, where each text's begin, and the bytes that each spans."""
    data, offsets = utf8(texts)
    starts, ends = spans(data, offsets, _OUTSIDE)
    words = hash_spans(_LOWER[data], starts, ends)
    owner = np.searchsorted(offsets, starts, side="right")
    inner = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = mix(words[inner] * np.uint64(3) + words[inner + 1])
    return pairs, np.searchsorted(starts[inner], offsets), starts[inner] - offsets[owner[inner] - 1], ends[inner + 1] - offsets[owner[inner] - 1]


class Scanner:
    """Finds the passages of texts that resemble a template."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float = LEAST_DICE):
        self.names, self.least = [name for name, _ in templates], least
        self.sets = [np.unique(bigrams(pa.array([text]))[0]) for _, text in templates]
        self.all = np.unique(np.concatenate(self.sets))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.all >> np.uint64(44)] = True

    def _passages(self, places: np.ndarray, size: int) -> list[np.ndarray]:
        """Hits that can lie in one passage: a longer one than 2 / least - 1 template sizes can't be like it."""
        longest = math.floor(size * (2 / self.least - 1))
        return [run for run in np.split(places, np.flatnonzero(np.diff(places) > longest - size + 1) + 1) if len(run)]

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """For each text its licence statements in order: license, score, and first and last byte.

        A template is only compared with a text that holds enough of its bigrams:
        a coefficient of s needs s / (2 - s) of them.
        """
        pairs, offsets, starts, ends = bigrams(texts)
        hits = np.flatnonzero(self.seen[pairs >> np.uint64(44)])
        hits = hits[np.isin(pairs[hits], self.all)]
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for name, wanted in zip(self.names, self.sets, strict=True):
            own = hits[np.isin(pairs[hits], wanted)]
            text = np.searchsorted(offsets, own, side="right") - 1
            need = math.ceil(len(wanted) * self.least / (2 - self.least))
            for row in np.flatnonzero(np.bincount(text, minlength=len(texts)) >= need):
                for run in self._passages(own[text == row], len(wanted)):
                    passage = np.unique(pairs[run[0] : run[-1] + 1])
                    score = 2 * len(np.intersect1d(passage, wanted, assume_unique=True)) / (len(passage) + len(wanted))
                    if score >= self.least:
                        found[row].append({"license": name, "score": score, "start": int(starts[run[0]]), "end": int(ends[run[-1]])})
        return [_best(x) for x in found]


def _best(found: list[dict]) -> list[dict]:
    """The best statement of those that overlap; of equals the longer, then the first name."""
    kept: list[dict] = []
    for x in sorted(found, key=lambda x: (-x["score"], x["start"] - x["end"], x["license"], x["start"])):
        if all(x["end"] <= y["start"] or y["end"] <= x["start"] for y in kept):
            kept.append(x)
    return sorted(kept, key=lambda x: x["start"])


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licence statements of every whole text, by templates (name and wording) or all known wordings.

    Returns one row for each row of docs: doc_id, n_statements, licenses (their
    distinct names, sorted) and statements (license, score, and first and last
    byte in the text). A null text and one without a statement have none. Of
    overlapping statements the one most like its template counts. Case and
    punctuation don't matter. Other columns are ignored.
    """
    scanner = Scanner(templates or known_wordings())
    kind = pa.list_(pa.struct([("license", pa.string()), ("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        for batch in slices(batches, "text"):
            found = scanner.scan(batch.column(1))
            names = [sorted({x["license"] for x in row}) for row in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(x) for x in found], pa.int32()), pa.array(names, pa.list_(pa.string())), pa.array(found, kind)],
                ["doc_id", "n_statements", "licenses", "statements"],
            )

    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return docs.mapInArrow(scan, "doc_id long, n_statements int, licenses array<string>, statements array<struct<license: string, score: double, start: long, end: long>>")
