"""Licence notices in texts, also reworded ones.

Each notice is a template: a set of five-word shingles. A text is covered with overlapping windows,
long enough that a notice lies whole in one of them, also with words added up to half its length.
MinHash bands retrieve the windows that may hold a template, and the shared shingles are then counted
exactly. Notices of related licences differ in few words, so those that name the licence and its
version must be among the shared ones.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.llm.decontamination import WORD_BYTES
from claimsight.llm.texts import grouped, mix, small_batches, word_hashes

_GNU = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
        "either version {} of the License, or (at your option) any later version")
# Public licence notices and the short forms that authors use, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("LGPL-2.0", _GNU.format("Library General Public License", "2")),
    ("LGPL-2.0", _GNU.format("Lesser General Public License", "2")),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
# Licences that are the text of another one with a clause added: the clause's notice after the other's
# makes both one notice.
EXTENDS = {"BSD-3-Clause": "BSD-2-Clause"}
# What names a licence and its version. A notice that has such words is only found together with them.
NAMES = ["apache", "license 2 0", "gnu general", "library general", "lesser general", "affero general", "version 2",
         "version 2 1", "version 3", "mozilla public", "v 2 0"]
SHINGLE = 5
CONTAINED = 0.8
# A window that holds the least accepted share of a template shares no band with this probability.
MISSED = 1e-4
MOST_BANDS = 96
# Shingles of a long text that are looked at together.
PIECE = 1 << 15
_SEEDS = np.random.default_rng(17).integers(0, 1 << 32, (2, 2 * MOST_BANDS, 1), dtype=np.uint32) | np.uint32(1)


def _shingled(words: np.ndarray) -> np.ndarray:
    """A hash of every five consecutive words, in order."""
    n = max(0, len(words) - SHINGLE + 1)
    out = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        out = mix(out * np.uint64(3) + words[i:i + n])
    return out


def _hashed(shingles: np.ndarray, values: int) -> np.ndarray:
    return (shingles.astype(np.uint32) ^ _SEEDS[0, :values]) * _SEEDS[1, :values]


def _words(text: str) -> np.ndarray:
    return word_hashes([text.encode().lower().translate(WORD_BYTES)])[0]


def _naming(words: np.ndarray) -> list[np.ndarray]:
    """For each of NAMES in a notice, the shingles that hold it whole."""
    shingles, out = _shingled(words), []
    for name in map(_words, NAMES):
        for i in range(len(words) - len(name) + 1):
            if (words[i:i + len(name)] == name).all():
                out.append(shingles[max(0, i + len(name) - SHINGLE):i + 1])
    return out


def _closest(places: np.ndarray, shingles: np.ndarray) -> tuple[int, int]:
    """The first and last place of the shortest range with all the distinct shingles."""
    last, ranges, n = {}, [], len(np.unique(shingles))
    for place, shingle in zip(places.tolist(), shingles.tolist()):
        last[shingle] = place
        if len(last) == n:
            ranges.append((place - min(last.values()), min(last.values()), place))
    return min(ranges)[1:]


class Scanner:
    """Finds notices. Templates of like size share the windows they are looked up in."""

    def __init__(self, notices: list[tuple[str, str]]):
        self.kinds = defaultdict(list)
        for name, text in notices:
            words = _words(text)
            found, order = np.unique(_shingled(words), return_index=True)
            if len(found):
                n = len(found)
                step = 1 if n < 3 else max(2, n // 3)
                shared = math.ceil(CONTAINED * n)
                # Words added inside a notice cost at least SHINGLE - 1 shingles, which short ones can't spare.
                longest = n + n // 2 if n - shared >= SHINGLE - 1 else n
                blocks = -(-(longest - 1) // step) + 1
                alike = (shared / (blocks * step + n - shared)) ** 2
                bands = 1 if alike == 1 else min(MOST_BANDS, math.ceil(math.log(MISSED) / math.log(1 - alike)))
                least = _hashed(found, 2 * bands).min(axis=1).astype(np.uint64)
                keys = (least[0::2] << np.uint64(32)) | least[1::2]
                self.kinds[step, blocks].append((name, found, bands, keys[:, None], order, _naming(words)))
        self.longest = max((step * blocks for step, blocks in self.kinds), default=0)
        self.values = 2 * max((t[2] for kind in self.kinds.values() for t in kind), default=0)

    def scan(self, shingles: np.ndarray) -> list[dict]:
        """Non-overlapping notices in one text's shingles; of overlapping ones the most complete."""
        hits = set()
        for first in range(0, len(shingles), PIECE):
            hits |= self._hits(shingles[first:first + PIECE + self.longest], first)
        kept: list[dict] = []
        for share, _, _, _, start, end, name in sorted(hits):
            if all(end <= k["start"] or start >= k["end"] for k in kept):
                kept.append({"license": name, "start": start, "end": end, "contained": -share})
        found: list[dict] = []
        for k in sorted(kept, key=lambda k: k["start"]):
            if found and found[-1]["license"] == EXTENDS.get(k["license"]):
                k = {**k, "start": found[-1]["start"], "contained": min(k["contained"], found.pop()["contained"])}
            found.append(k)
        return found

    def _hits(self, shingles: np.ndarray, first: int) -> set[tuple]:
        """Notices in a piece of a text that begins at ``first``; those to prefer sort first."""
        hits = set()
        values = _hashed(shingles, self.values)
        for (step, blocks), templates in self.kinds.items():
            used = values[:2 * max(t[2] for t in templates)]
            block = used[:, ::step].copy()
            for i in range(1, step):
                part = used[:, i::step]
                np.minimum(block[:, :part.shape[1]], part, out=block[:, :part.shape[1]])
            least = block.copy()
            for i in range(1, min(blocks, block.shape[1])):
                np.minimum(least[:, :-i], block[:, i:], out=least[:, :-i])
            keys = (least[0::2].astype(np.uint64) << np.uint64(32)) | least[1::2]
            for name, found, bands, own, order, naming in templates:
                same = np.unique(np.flatnonzero(keys[:bands] == own) % keys.shape[1])
                for window in same:
                    start = int(window) * step
                    inside = shingles[start:start + blocks * step]
                    places = np.flatnonzero(np.isin(inside, found))
                    # Where the notice's order starts anew there may be another copy of it. Parts in another
                    # order count together only if none is a notice by itself.
                    back = np.flatnonzero(np.diff(order[np.searchsorted(found, inside[places])]) < 0) + 1
                    whole = False
                    for mixed, parts in enumerate([np.split(places, back), [places] if len(back) else []]):
                        for part in parts:
                            share = len(np.unique(inside[part])) / len(found)
                            if share >= CONTAINED and all(np.isin(named, inside[part]).any() for named in naming):
                                a, b = _closest(part, inside[part])
                                hits.add((-share, -len(found), mixed, b - a, first + start + a, first + start + b + SHINGLE, name))
                                whole = True
                        if whole:
                            break
        return hits


def find(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, text: str = "text", output: str = "licenses") -> DataFrame:
    """Add ``output``: the licence notices in each whole text, by place.

    Each has the licence, the range of words (letters and digits; from 0, end exclusive) and the share
    of the notice's shingles found there, at least 0.8 and with the words that name the licence. A licence
    that adds a clause to another is one notice, from the other's to the clause. Notices
    of fewer than five words are never found. NULL and empty texts have none.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(notices))
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("contained", pa.float64())]))

    @F.arrow_udf("array<struct<license:string,start:int,end:int,contained:double>>")
    def found(texts: pa.Array) -> pa.Array:
        out = []
        for group in grouped(texts.to_pylist()):
            words, begins = word_hashes([t.translate(WORD_BYTES) for t in group])
            out += [shared.value.scan(_shingled(words[a:b])) for a, b in zip(begins, begins[1:])]
        return pa.array(out, kind)

    return docs.withColumn(output, found(F.col(text).cast("binary")))
