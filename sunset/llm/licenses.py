"""Licence notices in texts, found by windows that resemble known notices."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sunset.llm import words
from sunset.sources import read_table

#: How notices name common licences, after "under the".
_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0", "Apache Software License 2.0"],
    "MIT": ["MIT License", "terms of the MIT License", "Expat License"],
    "BSD": ["BSD License", "2-Clause BSD License", "3-Clause BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "BSD-style License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"],
    "Unlicense": ["Unlicense"],
}

#: The GNU licences: full name, and versions.  A notice may leave the version out.
_GNU = {"GPL": ("General", ("2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}

#: The Creative Commons licences by the end of their short names.
_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Longer notices, and passages that stand in the licences themselves.
_PASSAGES = {
    "Apache-2.0": [
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\""],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["under CC0 1.0", "CC0 1.0 Universal", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
}


def _notices() -> dict[str, list[str]]:
    """Notices of common licences in their usual wordings, by the licence's short name."""
    found = {name: [f"under the {n}" for n in names] for name, names in _NAMES.items()}
    found["MIT"] += ["licensed under MIT", "is MIT licensed"]
    for short, (kind, versions) in _GNU.items():
        full = f"GNU {kind} Public License"
        found[short] = [f"under the {full}", f"under the terms of the {full}", f"under the {short}", f"under the GNU {short}"]
        for version in versions:
            name = f"{short}-{version if '.' in version else version + '.0'}"
            found[name] = [f"under the {n} {v}{version}" for n in (full, short, f"GNU {short}") for v in ("version ", "v", "")] + [
                f"under the {short}v{version}",
                f"you can redistribute it and/or modify it under the terms of the {full} as published by the Free Software Foundation, either version {version} of the License",
                f"{full} Version {version}, {({'2': 'June 1991', '2.1': 'February 1999'}).get(version, '2007')} Copyright (C) Free Software Foundation, Inc.",
            ]
    for short, full in _COMMONS.items():
        for version in ("3.0", "4.0"):
            found[f"CC-{short}-{version}"] = [f"under CC {short} {version}", f"Creative Commons {full} {version}"]
    for name, passages in _PASSAGES.items():
        found[name] = found.get(name, []) + passages
    return {name: [*texts, f"SPDX-License-Identifier: {name}"] for name, texts in found.items()}


NOTICES = _notices()

#: Words in a shingle, and share of a notice's shingles that a text must have in one place.
SHINGLE, CONTAINED = 2, 0.8

#: A notice of up to this many shingles must stand there word for word in its order, longer ones may be changed a little.
SHORT = 8

#: Bands of one hash each.  A window with half its shingles in common with a notice shares no band once in 65,000 times.
BANDS = 16

#: Window widths in words; a notice is looked up by the widest that it fills.
WIDTHS = (4, 8, 24)


#: Windows that start in the same run of this many words are compared with a notice once.
RUN = 16

_BLANK = np.arange(256, dtype=np.uint8)
_BLANK[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32


def _bare(texts: pa.Array) -> pa.Array:
    """The texts with a space for each byte of punctuation, so that it parts words and is none."""
    data, offsets = words.utf8(texts)
    data = _BLANK[data]
    for at, size in ((np.flatnonzero(data[:-1] == 0xC2), 2), (np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] >> 1 == 0x40)), 3)):  # U+0080 to U+00BF, U+2000 to U+207F
        for n in range(size):
            data[at + n] = 32
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _hashed(shingles: np.ndarray, band: int) -> np.ndarray:
    return words.mix(shingles + np.uint64(band * 0x9E3779B97F4A7C15 % (1 << 64)))


def _window_minima(hashed: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, by doubling."""
    least, covered = hashed, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[: len(least) - step], least[step:])
        covered += step
    return least


def _has(place: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the wanted values a place has; for few values this is faster than sorting."""
    return (wanted[:, None] == place).any(axis=1)


def _in_a_row(place: np.ndarray, wanted: np.ndarray) -> bool:
    """Whether the wanted values follow each other somewhere in a place."""
    return len(place) >= len(wanted) and bool((np.lib.stride_tricks.sliding_window_view(place, len(wanted)) == wanted).all(axis=1).any())


class Templates:
    """Notices by name, their shingles, and for each width and band the hashes of their windows."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        self.names = [(name, text) for name, texts in notices.items() for text in texts]
        self.shingles = [self._read(text) for _, text in self.names]
        #: For each notice, what tells it from each similar notice of another licence.
        self.telling = [[np.setdiff1d(mine, other) for m, other in enumerate(self.shingles)
                         if self.names[m][0] != self.names[n][0] and CONTAINED <= np.isin(mine, other).mean() < 1] for n, mine in enumerate(self.shingles)]
        self.index: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for width in WIDTHS:
            mine = [n for n, s in enumerate(self.shingles) if width == max((w for w in WIDTHS if w <= len(s)), default=WIDTHS[0])]
            for band in range(1, BANDS + 1) if mine else ():
                found = [_window_minima(_hashed(self.shingles[n], band), min(width, len(self.shingles[n])))[:: max(1, width // 2)] for n in mine]
                keys, owner = np.concatenate(found), np.repeat(mine, [len(f) for f in found])
                order = np.argsort(keys)
                self.index[width, band] = keys[order], owner[order]

    @staticmethod
    def _read(text: str) -> np.ndarray:
        return words.shingles(words.words(_bare(pa.array([text], pa.large_string()))), SHINGLE)[0]


def _scan(batches: Iterator[pa.RecordBatch], templates: Templates) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, part in words.slices(batch.column(1)):
            values, doc = words.shingles(words.words(_bare(part)), SHINGLE)
            candidates = set()
            hashed = {band: _hashed(values, band) for band in range(1, BANDS + 1)} if len(values) else {}
            for (width, band), (keys, owner) in templates.index.items() if len(values) else ():
                least = _window_minima(hashed[band], min(width, len(values)))
                likely = np.zeros(1 << 16, dtype=bool)
                likely[keys & np.uint64(0xFFFF)] = True
                for at in np.flatnonzero(likely[least & np.uint64(0xFFFF)]).tolist():
                    first, last = np.searchsorted(keys, least[at]), np.searchsorted(keys, least[at], side="right")
                    candidates.update((n, at - at % RUN) for n in owner[first:last].tolist())
            best: dict[tuple[int, int], tuple[float, frozenset[int]]] = {}
            for n, at in candidates:
                wanted = templates.shingles[n]
                low, high = max(0, at - len(wanted)), at + RUN + 2 * len(wanted) + max(WIDTHS)
                if _has(values[low:high], wanted).mean() < CONTAINED:
                    continue
                for d in np.unique(doc[low:high]).tolist():
                    place = values[low:high][doc[low:high] == d]
                    if len(wanted) <= SHORT and not _in_a_row(place, wanted):
                        continue
                    has = _has(place, wanted)
                    share = float(has.mean())
                    if share >= CONTAINED and share > best.get((d, n), (0.0,))[0] and all(_has(place, t).any() for t in templates.telling[n]):
                        best[d, n] = share, frozenset(wanted[has].tolist())
            by_doc: dict[int, list[tuple[str, float, frozenset[int]]]] = {}
            for (d, n), (share, has) in best.items():
                by_doc.setdefault(d, []).append((templates.names[n][0], share, has))
            shares: dict[tuple[int, str], float] = {}
            for d, notices in by_doc.items():
                for name, share, has in notices:
                    if not any(has < more for other, _, more in notices if other != name):  # else it is part of a notice that says more
                        shares[d, name] = max(shares.get((d, name), 0.0), share)
            rows = sorted(shares)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(part)).take(pa.array([d for d, _ in rows], pa.int64())),
                 pa.array([name for _, name in rows], pa.string()), pa.array([shares[r] for r in rows], pa.float64())],
                ["doc_id", "license", "contained"])


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Find licence notices in every text of ``docs`` (``doc_id``, ``text``).

    Returns a row for each text and licence: ``doc_id``, ``license`` and ``contained``, the share of the
    notice's two-word shingles that one place of the text has, 0.8 or more.

    Windows of a few widths slide over the whole text one word at a time.  For each of
    sixteen hash functions a window's least hash is looked up among those of the
    notices; where one agrees, the notice's full shingle set decides.  The words of a short notice
    must follow each other, as they are common ones.  Punctuation doesn't
    count.  Of similar notices of several licences (another version, say), only those count
    whose own words are there, and a notice without a version only where none has one.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, templates=Templates(notices or NOTICES)), f"doc_id {id_type}, license string, contained double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return find_licenses(read_table(spark, folder, "documents"))
