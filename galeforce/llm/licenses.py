"""Licence notices in texts, by MinHash bands over overlapping windows.

A notice of n shingles is looked for in windows of 2w shingles, w being the next power of two from n, that
begin every w shingles: wherever the notice stands, some window holds all of it. That window shares at
least a fifth of its shingles with the notice even when a fifth of the notice is changed, so one of
BANDS minimal hashes is equal in both with a probability over 0.9999. Windows with an equal hash are
candidates, confirmed by counting the notice's shingles that they hold.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.llm.shingles import shingle_hashes, word_hashes

SHINGLE = 5  # words
CONTAINED = 0.8
BANDS = 48
GROUP_SHINGLES = 100_000  # scanned together

# Notices by licence, as their publishers word them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
    "except in compliance with the License. You may obtain a copy of the License at",
    "MIT": "Released under the MIT License.",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}

_SIGNS = bytes(32 if chr(b) in string.punctuation else b for b in range(256))
_FACTORS = np.random.default_rng(8).integers(0, 2**32, BANDS, dtype=np.uint32) | np.uint32(1)


def shingles(text: str) -> np.ndarray:
    """Hashes of all runs of SHINGLE words, in order; a shorter text has none."""
    words = word_hashes(text, _SIGNS)
    return shingle_hashes(words, SHINGLE) if len(words) >= SHINGLE else np.empty(0, np.uint64)


def permuted(hashes: np.ndarray, band: int) -> np.ndarray:
    mixed = (hashes >> np.uint64(32)).astype(np.uint32) * _FACTORS[band]
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


class Notices:
    """The notices' shingles, and their minimal hashes by band and width of window."""

    def __init__(self, texts: dict[str, str]) -> None:
        self.names = list(texts)
        self.shingles = [np.unique(shingles(text)) for text in texts.values()]
        if not all(map(len, self.shingles)):
            raise ValueError(f"a notice needs {SHINGLE} words at least")
        self.least: list[dict[int, list]] = [defaultdict(list) for _ in range(BANDS)]
        for notice, found in enumerate(self.shingles):
            width = 1 << (len(found) - 1).bit_length()
            for band in range(BANDS):
                self.least[band][width].append((notice, permuted(found, band).min()))
        self.widest = max(self.least[0])

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """(notice, start, end) of the windows that share a minimal hash with a notice."""
        found = set()
        for band in range(BANDS):
            level, width = permuted(hashes, band), 1
            while width <= self.widest:
                windows = np.minimum(level[:-1], level[1:]) if len(level) > 1 else level
                for notice, least in self.least[band].get(width, ()):
                    starts = np.flatnonzero(windows == least) * width
                    found.update((notice, start, start + 2 * width) for start in starts.tolist())
                if len(level) % 2:
                    level = np.append(level, level[-1])
                level, width = np.minimum(level[::2], level[1::2]), 2 * width
        return found

    def find(self, hashes: np.ndarray, owner: np.ndarray) -> dict[tuple[int, int], list[tuple[int, int, float]]]:
        """(text, notice) -> [(first shingle, last shingle, share of the notice)], overlaps merged."""
        found = defaultdict(list)
        for notice, start, end in sorted(self.candidates(hashes)):
            places = start + np.flatnonzero(np.isin(hashes[start:end], self.shingles[notice]))
            for text in np.unique(owner[places]).tolist():
                own = places[owner[places] == text]
                share = len(np.unique(hashes[own])) / len(self.shingles[notice])
                if share < CONTAINED:
                    continue
                spans, span = found[text, notice], (int(own[0]), int(own[-1]), share)
                if spans and spans[-1][1] >= span[0]:
                    last = spans.pop()
                    span = (min(last[0], span[0]), max(last[1], span[1]), max(last[2], share))
                spans.append(span)
        return found


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """doc_id, license, first_word, last_word (from 0) and contained, a row per notice found.

    ``contained`` is the share of the notice's shingles that are there. Letter case and punctuation don't
    count. Null and empty texts have no rows; only doc_id and text are read.
    """
    names = ["doc_id", "license", "first_word", "last_word", "contained"]

    def groups(texts: list[str | None]) -> Iterator[tuple[int, list[np.ndarray]]]:
        first, some, size = 0, [], 0
        for row, text in enumerate(texts):
            some.append(shingles(text or ""))
            size += len(some[-1])
            if size >= GROUP_SHINGLES:
                yield first, some
                first, some, size = row + 1, [], 0
        if size:
            yield first, some

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(notices)
        for batch in batches:
            ids, rows = batch.column("doc_id").to_pylist(), []
            for first, some in groups(batch.column("text").to_pylist()):
                lengths = [len(s) for s in some]
                starts = np.cumsum([0, *lengths])
                found = known.find(np.concatenate(some), np.repeat(np.arange(len(some)), lengths))
                for (text, notice), spans in found.items():
                    for start, end, share in spans:
                        place = (start - int(starts[text]), end - int(starts[text]) + SHINGLE - 1)
                        rows.append((ids[first + text], known.names[notice], *place, share))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    schema = "doc_id long, license string, first_word long, last_word long, contained double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
