"""Finds the licence of each file: from its own notice, or from the nearest folder above.

Notices, which are lines that speak of licences with the lines around them, wherever they stand in a
text, are compared with templates by the cosine of sparse TF-IDF vectors. All words count, those that no template holds too, so a notice of
a licence without a template is not taken for a relative's. The words' document frequencies are
counted over all files. An SPDX identifier names its licence itself. The
licence of a file that speaks for its folder (a licence file, a readme or an index) passes to files
without a notice of their own, unless a nearer folder has another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocklane.llm.columns import settled, with_text_columns
from stocklane.llm.words import text_slices, word_hashes

BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
#: Notices as files carry them, and titles of licence files, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "AGPL-3.0": (
        "Licensed under the GNU Affero General Public License, version 3",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
        "GNU Affero General Public License Version 3, 19 November 2007",
    ),
    # both BSD licences begin alike, so that sentence alone names neither
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", "Licensed under the Simplified BSD License", BSD),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License", "may be used to endorse or promote products derived from this software without specific prior written permission", BSD),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-NC-ND-4.0": ("Licensed under CC BY-NC-ND 4.0", "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    "CC-BY-NC-SA-4.0": ("Licensed under CC BY-NC-SA 4.0", "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    "CC-BY-ND-4.0": ("Licensed under CC BY-ND 4.0", "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "GPL-2.0": (
        "Licensed under the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        "GNU General Public License Version 2, June 1991",
    ),
    "GPL-3.0": (
        "Licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "GNU General Public License Version 3, 29 June 2007",
    ),
    "ISC": ("Released under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "LGPL-2.1": (
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
        "GNU Lesser General Public License Version 2.1, February 1999",
    ),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ),
    "MIT": ("Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    "MPL-2.0": ("Licensed under the Mozilla Public License, version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
}
SPEAKS = regex.compile(rb"\b(?:licen[cs]e[ds]?|spdx-license-identifier|permission is hereby granted|permission to use|redistribution and use|endorse or promote)\b", regex.IGNORECASE)
WORD = regex.compile(rb"[0-9A-Za-z\x80-\xff]")
#: Lines of a wrapped notice before and after the one that speaks of a licence.
BEFORE, AFTER = 1, 3
SPDX = regex.compile(rb"spdx-license-identifier:\s*\(?([a-z0-9.-]+?)(?:-only|-or-later)?(?![a-z0-9.-])", regex.IGNORECASE)
#: A notice must be this close to a template. Of longer lines, pieces of the template's length are compared.
SIMILARITY = 0.5
#: Words share so many counters of files, so that any vocabulary fits.
COUNTERS = 1 << 18
#: More licensed folders than this are joined by a shuffle.
SENT_TO_ALL = 100_000
#: Names of files that speak for their folder; the empty name is a folder's index.
FOLDER_FILES = r"(?i)^(|index|readme|licen[cs]e|copying)([.].*)?$"

FOUND = T.StructType([T.StructField("license", T.StringType()), T.StructField("similarity", T.DoubleType())])


class Templates:
    """Unit TF-IDF vectors of the templates, the longest first."""

    def __init__(self, texts: dict[str, tuple[str, ...]], frequency: np.ndarray, files: int):
        self.rarity = np.log((1 + files) / (1 + frequency)) + 1
        found = [(name, word_hashes(pa.array([t]))[0]) for name, notices in sorted(texts.items()) for t in notices]
        found.sort(key=lambda x: -len(x[1]))
        self.names, words = [name for name, _ in found], [w for _, w in found]
        self.sizes = [len(w) for w in words]
        self.vocabulary = np.unique(np.concatenate(words))
        # the last column stands for words of no template
        counts = np.stack([np.bincount(np.searchsorted(self.vocabulary, w), minlength=len(self.vocabulary) + 1) for w in words])
        squares = np.append(self.rarity[_counter(self.vocabulary)] ** 2, 0)
        self.products = counts * squares
        self.lengths = np.sqrt((counts**2 * squares).sum(axis=1))

    def best(self, line: bytes) -> tuple[float, str | None]:
        """The template closest to a piece of the line; no name if equally close ones differ."""
        if stated := SPDX.search(line):
            return 1.0, stated[1].decode()
        words = word_hashes(pa.array([line.decode("utf-8", "replace")]))[0]
        if not len(words):
            return 0.0, None
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        at = np.where(self.vocabulary[at] == words, at, len(self.vocabulary))
        squares = self.rarity[_counter(words)] ** 2
        sums, best = np.append(0, np.cumsum(squares)), (0.0, None)
        for k, name in enumerate(self.names):
            size = min(self.sizes[k], len(words))
            products = np.append(0, np.cumsum(self.products[k][at]))
            products = products[size:] - products[:-size]
            # words that repeat make a piece longer than this, so no cosine is above its bound
            bounds = products / (self.lengths[k] * np.sqrt(sums[size:] - sums[:-size]))
            for first in np.argsort(-bounds).tolist():
                if bounds[first] < best[0] - 1e-9 or not bounds[first]:
                    break
                _, where, times = np.unique(words[first : first + size], return_index=True, return_counts=True)
                cosine = products[first] / (self.lengths[k] * np.sqrt((times**2 * squares[first + where]).sum()))
                if cosine > best[0] + 1e-9:
                    best = float(cosine), name
                elif cosine > best[0] - 1e-9:
                    best = best[0], name if name == best[1] else None
                    break
        return best


def notices(text: bytes) -> Iterator[bytes]:
    """Lines that speak of licences, each joined with its neighbours up to a line without words."""
    if not SPEAKS.search(text):
        return
    lines = text.split(b"\n")
    for k in [k for k, line in enumerate(lines) if SPEAKS.search(line)]:
        first, last = k, k + 1
        while first > max(k - BEFORE, 0) and WORD.search(lines[first - 1]):
            first -= 1
        while last < min(len(lines), k + 1 + AFTER) and WORD.search(lines[last]):
            last += 1
        yield b" ".join(lines[first:last])


def _counter(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(COUNTERS)).astype(np.int64)


def _frequencies(files: DataFrame, text: str) -> tuple[np.ndarray, int]:
    """In how many files the words of each counter occur, and how many files there are."""

    def run(batches):
        total = np.zeros(COUNTERS + 1, dtype=np.int64)
        for texts in (b.column(0).slice(first, last - first) for b in batches for first, last in text_slices(b.column(0))):
            words, offsets = word_hashes(texts)
            pairs = np.sort(np.repeat(np.arange(len(texts)), np.diff(offsets)) * COUNTERS + _counter(words))
            new = np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]
            total += np.bincount(pairs[new] % COUNTERS, minlength=COUNTERS + 1)
            total[COUNTERS] += len(texts)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["counter", "files"])

    # the number of counters bounds what comes back
    counted = files.select(text).mapInArrow(run, "counter long, files long").groupBy("counter").agg(F.sum("files").alias("files")).toArrow()
    found = np.zeros(COUNTERS + 1, dtype=np.int64)
    found[counted.column("counter").to_numpy()] = counted.column("files").to_numpy()
    return found[:COUNTERS], int(found[COUNTERS])


def own_licenses(files: DataFrame, text: str = "text", texts: dict[str, tuple[str, ...]] = TEMPLATES, similarity: float = SIMILARITY, keep: list[str] | None = None) -> DataFrame:
    """``files`` with the ``license`` of their own notice and its ``similarity``, or nulls."""
    frequency, n = _frequencies(files, text)
    shared = files.sparkSession.sparkContext.broadcast(Templates(texts, frequency, n))

    def run(found: pa.Array) -> list[pa.Array]:
        maybe = pc.match_substring_regex(pc.fill_null(found, ""), "licen[cs]e|permission is hereby|permission to use|redistribution and use|endorse or promote", ignore_case=True)
        names: list[str | None] = [None] * len(found)
        scores: list[float | None] = [None] * len(found)
        for k in np.flatnonzero(maybe.to_numpy(zero_copy_only=False)).tolist():
            score, name = max((shared.value.best(m) for m in notices(found[k].as_buffer().to_pybytes())), key=lambda x: (round(x[0], 6), x[1] is not None), default=(0.0, None))
            if name and score >= similarity:
                names[k], scores[k] = name, score
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]

    return with_text_columns(files, text, FOUND, run, keep)


def scan_licenses(files: DataFrame, key: str = "file_id", path: str = "path", text: str = "text", folder_files: str = FOLDER_FILES) -> DataFrame:
    """The key, ``path``, ``license``, ``similarity`` and ``origin`` of each file, by
    ``own_licenses`` and then ``inherit_licenses``. Other columns are ignored."""
    source = files.select(F.col(key).alias("key"), F.col(path).alias("path"), F.col(text).alias("text"))
    return inherit_licenses(own_licenses(source, keep=["key", "path"]), "key", folder_files=folder_files).withColumnRenamed("key", key)


def inherit_licenses(found: DataFrame, key: str = "file_id", path: str = "path", folder_files: str = FOLDER_FILES) -> DataFrame:
    """Give files without a licence that of the nearest folder above which has one.

    ``found`` holds each file's own ``license`` and its ``similarity``. ``origin`` is ``notice``
    for a licence of the file's own, ``folder`` for one that it has from a folder (of several
    there, the one most like its template), and null without any. A path without ``/`` lies in the root
    folder, which is above all others; a null path lies in no folder;
    a null or empty text has no notice; repeated rows are judged each on its own.
    """
    found = settled(found.select(F.col(key).alias("key"), F.col(path).alias("path"), "license", "similarity"))
    found = found.withColumn("folder", F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1))
    speaks = F.regexp_extract("path", r"([^/]*)$", 1).rlike(folder_files)
    licensed = found.where(speaks & F.col("folder").isNotNull() & F.col("license").isNotNull())
    licensed = licensed.groupBy("folder").agg(F.max(F.struct("similarity", "license")).alias("best"))
    licensed = settled(licensed.select(F.col("folder").alias("above"), "best.license"))
    # each folder looks for the nearest one above once, however many files it holds
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, F.lit(1), n), "/").alias("above")))
    folders = found.where("license is null and folder is not null").select("folder").distinct().select("folder", F.explode(above).alias("a")).select("folder", "a.depth", "a.above")
    # few folders have a licence, and the root of many files may be one of them
    licensed = F.broadcast(licensed) if licensed.count() <= SENT_TO_ALL else licensed
    nearest = folders.join(licensed, "above").groupBy("folder").agg(F.max(F.struct("depth", "license")).alias("nearest")).select("folder", F.col("nearest.license").alias("inherited"))
    return found.join(nearest, "folder", "left").select(
        F.col("key").alias(key),
        "path",
        F.coalesce("license", "inherited").alias("license"),
        "similarity",
        F.when(F.col("license").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "folder").alias("origin"),
    )
