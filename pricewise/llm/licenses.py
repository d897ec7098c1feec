"""License notices in documents, found by MinHash over windows of text.

Texts are cut into overlapping windows of a few sizes. A template is compared
with windows of at least twice and less than four times its length, and lies
whole in at least one of them, so it is known how much the two have in common
at least, even when one word run in five is changed. The number of bands follows
from that: it makes a common band as likely as `certainty` asks. What the
bands retrieve is then checked word run by word run. Templates so short that
all of their runs must be there are looked up as one run of their own length.

Licenses and their versions share most of their words. Of notices that fit the
same words of a text, the one that explains more of them counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.presence import Presence
from pricewise.llm.words import WordCodes, texts
from pricewise.sources.store import cut_lineage

_GNU = (("GPL", "", "1"), ("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3"),
        ("LGPL", "Library ", "2"), ("AGPL", "Affero ", "3"))
_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                     ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met")
_BSD_2 = (f"{_BSD}: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
          "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, kind, version in _GNU:
        name = f"{short}-{version if '.' in version else version + '.0'}"
        title = f"GNU {kind}General Public License"
        yield f"{name}-only", f"under the {title}, version {version}"
        yield f"{name}-only", f"This work is licensed under the {title}, version {version}"
        yield f"{name}-or-later", f"This work is licensed under the {title}, version {version} or later"
        for subject in ("program", "library") if short == "LGPL" else ("program",):
            start = (f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the {title} "
                     "as published by the Free Software Foundation")
            yield f"{name}-only", f"{start}, version {version}"
            yield f"{name}-or-later", f"{start}, either version {version} of the License, or (at your option) any later version"


def _creative_commons_notices() -> Iterator[tuple[str, str]]:
    for short, title in _CREATIVE_COMMONS:
        for version, reach in (("3.0", "Unported"), ("4.0", "International")):
            yield f"CC-{short}-{version}", f"Licensed under CC {short} {version}"
            yield f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {title} {version} {reach} License"


#: Usual notices, by SPDX identifier. Reserved rights have none, so theirs is of the form for other terms.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("MIT", "under the MIT License"),
    *_gnu_notices(),
    *_creative_commons_notices(),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("BSD-3-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-3-Clause", "under the BSD 3-Clause License"),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-2-Clause", "under the BSD 2-Clause License"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "under the ISC License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "under the Mozilla Public License, Version 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "under the Eclipse Public License, Version 2.0"),
    ("BSL-1.0", "under the Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software"),
)


@dataclass(frozen=True)
class Search:
    """Runs of `shingle` words are compared; `containment` of a template's runs must be in the window."""

    shingle: int = 5
    containment: float = 0.8
    certainty: float = 0.999

    def whole(self, words: int) -> bool:
        """Whether a template of so many words must be there without a change."""
        found = words - self.shingle + 1
        return found < 1 or math.ceil(self.containment * found) == found

    def bands(self, half: int) -> int:
        """Bands of one value each that make a common one as likely as `certainty` for windows of 2 * `half` runs.

        Such windows hold templates of more than half / 2 and at most half runs.
        """
        shared = {m: math.ceil(self.containment * m) for m in range(half // 2 + 1, half + 1)}
        alike = min(k / (2 * half + m - k) for m, k in shared.items())
        return math.ceil(math.log(1 - self.certainty) / math.log(1 - alike))


def runs(codes: np.ndarray, widths: set[int]) -> dict[int, np.ndarray]:
    """Hashes of each run of words, by the number of words."""
    found, total = {}, np.zeros(len(codes), np.uint64)
    for k in range(max(widths)):
        total = (total[:max(0, len(codes) - k)] ^ codes[k:]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
        if k + 1 in widths:
            found[k + 1] = total
    return found


def half_window(runs_in_template: int) -> int:
    """Half the window for a template: the power of two from its number of runs up."""
    return 1 << max(0, runs_in_template - 1).bit_length()


def scattered(x: np.ndarray) -> np.ndarray:
    """Each number's place in a fixed order of all 64-bit numbers that looks random."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def band_keys(found: np.ndarray, bands: dict[int, int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each half in `bands`, a row of so many band keys for each window of two halves.

    Windows step by one half; the last may be short. Halves are powers of two
    in ascending order.
    """
    # Constants with nothing in common, so that a miss in one band says nothing about the next.
    salt = scattered(np.arange(1, max(bands.values()) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    odd = scattered(salt) | np.uint64(1)
    size = min(bands)
    cuts = np.arange(0, len(found), size)

    def least_of(constant: np.uint64, factor: np.uint64) -> np.ndarray:
        mixed = (found ^ constant) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        mixed *= factor
        return np.minimum.reduceat(mixed, cuts)

    least = np.stack([least_of(*pair) for pair in zip(salt, odd)], axis=1)
    for half, number in bands.items():
        least = np.minimum.reduceat(least, np.arange(0, len(least), half // size))
        size = half
        keys = (np.minimum(least[:-1], least[1:]) if len(least) > 1 else least)[:, :number]
        # Keys of different bands or window sizes never meet.
        keys = (keys ^ (odd[:number] + np.uint64(half))) * np.uint64(0x9E3779B97F4A7C15)
        yield half, keys ^ keys >> np.uint64(31)


def license_notices(spark: SparkSession) -> DataFrame:
    """NOTICES as (name, text)."""
    return spark.createDataFrame(NOTICES, "name string, text string")


def find_templates(docs: DataFrame, templates: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   rule: Search = Search()) -> DataFrame:
    """(doc, body, name, containment, start, words) for each template name in each document.

    templates has the columns name and text; several texts may share a name,
    of which the best counts. A name is left out where another one fits all
    the words that it fits, and more of them or better. body is a hash of the
    document's text. start and words give the window in words, counting those
    with a letter or digit. Words are compared without case and outer
    punctuation. Templates without such words are not searched. Null and empty
    texts hold none; equal rows give one.
    """
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordCodes()
        for batch in batches:
            rows = []
            for name, content in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                codes, _ = memory.of(content)
                if not len(codes):
                    continue
                width = min(rule.shingle, len(codes))
                found = runs(codes, {width, len(codes)})
                inside = np.unique(found[width])
                if rule.whole(len(codes)):
                    rows.append((name, len(codes), None, inside.view(np.int64), found[len(codes)].view(np.int64)))
                else:
                    half = half_window(len(inside))
                    (_, keys), = band_keys(inside, {half: rule.bands(half)})
                    rows.append((name, None, half, inside.view(np.int64), keys[0].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))],
                ["name", "width", "half", "runs", "bands"])

    known = cut_lineage(templates.select(F.col("name").cast("string"), "text")
                        .mapInArrow(coded, "name string, width long, half long, runs array<long>, bands array<long>"))
    keyed = known.select("name", "runs", F.explode("bands").alias("band"))
    sizes = known.select("width", "half").distinct().collect()
    widths = {r.width for r in sizes if r.width}
    bands = {half: rule.bands(half) for half in sorted(r.half for r in sizes if r.half)}
    present = Presence(keyed, "band")

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = WordCodes()
        for batch in batches:
            rows = []
            for doc, content in enumerate(texts(batch.column(2))):
                found = runs(memory.of(content)[0], widths | {rule.shingle})
                for width in widths:
                    part = min(width, rule.shingle)
                    for at in np.flatnonzero(present.may_hold(found[width])).tolist():
                        inside = found[part][at:at + width - part + 1]
                        rows.append((doc, at, width, inside.view(np.int64), found[width][at:at + 1].view(np.int64)))
                found = found[rule.shingle]
                for half, keys in band_keys(found, bands) if bands and len(found) else ():
                    hits = present.may_hold(keys.ravel()).reshape(keys.shape)
                    for window in np.flatnonzero(hits.any(axis=1)).tolist():
                        inside = found[window * half:(window + 2) * half]
                        rows.append((doc, window * half, len(inside) + rule.shingle - 1, inside.view(np.int64),
                                     keys[window][hits[window]].view(np.int64)))
            ids = pa.array([r[0] for r in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(ids), batch.column(1).take(ids)] + [pa.array([r[k] for r in rows], t) for k, t in (
                    (1, pa.int64()), (2, pa.int64()), (3, pa.list_(pa.int64())), (4, pa.list_(pa.int64())))],
                ["doc", "body", "start", "words", "inside", "bands"])

    read = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("body"), F.col(text).alias("content"))
    kind = read.schema["doc"].dataType.simpleString()
    windows = read.mapInArrow(scanned, f"doc {kind}, body long, start long, words long, inside array<long>, bands array<long>")
    fits = (windows.select("doc", "body", "start", "words", "inside", F.explode("bands").alias("band")).join(keyed, "band")
            .select("doc", "body", "name", "start", "words", F.size("runs").alias("asked"),
                    F.array_intersect("runs", "inside").alias("runs"))
            .withColumn("containment", F.size("runs") / F.col("asked")).where(F.col("containment") >= rule.containment))
    names = fits.groupBy("doc", "body", "name").agg(
        F.max(F.struct("containment", (-F.col("start")).alias("start"), "words")).alias("best"),
        F.array_distinct(F.flatten(F.collect_set("runs"))).alias("runs"))

    def weight(x: Column) -> Column:
        return F.struct(F.size(x["runs"]), x["best"]["containment"])

    rivals = names.groupBy("doc", "body").agg(F.collect_list(F.struct("name", "best", "runs")).alias("names"))
    found = rivals.select("doc", "body", F.explode(F.filter("names", lambda a: ~F.exists("names", lambda b: (
        F.size(F.array_except(a["runs"], b["runs"])) == 0) & (weight(b) > weight(a))))).alias("x"))
    return found.select("doc", "body", "x.name", "x.best.containment", (-F.col("x.best.start")).alias("start"), "x.best.words")
