"""License notices and texts in documents: found by fingerprints, confirmed by alignment.

Templates lie in an inverted index of their shingles. Full texts have shingles
of five words, which are winnowed: of every few neighbours the one with the
smallest hash is kept. Short notices have all their word pairs in it, and a
place is a candidate if enough of them are near it for the share of words that
must be present. The words at a candidate are aligned with the template, allowing
for a few words more or less, and it is reported if enough of the template is
present, its version number included. Where several templates fit the same
words, the best one counts.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from importlib.resources import files
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobledger.llm.tables import table

SHINGLE = 5
PAIR = 2
WINNOW = 4
BAND = 8
#: Words that may be added within a short notice besides those it lacks.
ADDED = 2
WORD = re.compile(r"[^\W_]+")
#: Public license notices, as they are put into files and pages.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
    ),
    "MIT": "Released under the MIT License",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}


#: Words that name a license. A short notice is only confirmed if its own are there.
NAMES = frozenset("apache mit gnu gpl gplv2 gplv3 lgpl lgplv2 lgplv3 agpl agplv3 bsd isc mozilla mpl cc cc0 creative".split())
#: Words that tell a license from others of its family.
VARIANTS = frozenset("lesser library affero nc sa nd noncommercial sharealike noderivatives noderivs share alike derivatives".split())
#: Templates above this many words are full texts.
LONG = 60


def _wordings() -> Iterator[tuple[str, str]]:
    """(license, notice) for the usual ways to name a license in a sentence."""
    named = [("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"), ("MIT", "MIT License"), ("ISC", "ISC License")]
    named += [("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD", "BSD License")]
    named += [(f"MPL-{v}", f"Mozilla Public License{x} {v}") for v in ("1.1", "2.0") for x in ("", ", version", ", v.")]
    families = {"GPL": ("", "1 2 3"), "LGPL": ("Lesser ", "2.1 3"), "AGPL": ("Affero ", "3")}
    for short, (kind, versions) in families.items():
        for v in versions.split():
            name = f"{short}-{v}" if "." in v else f"{short}-{v}.0"
            forms = [f"GNU {kind}General Public License{x}{v}" for x in (", version ", " v", " ")]
            named += [(name, x) for x in (*forms, f"{short} version {v}", f"{short} v{v}", f"{short} {v}", f"{short}v{v}", f"GNU {short} v{v}")]
    named += [("LGPL-2.0", "GNU Library General Public License, version 2")]
    long = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        full = "-".join(long[x] for x in kind.split("-"))
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            named += [(f"CC-{kind}-{v}", x) for x in (f"CC {kind} {v}", f"Creative Commons {full} {v}", f"Creative Commons {full.replace('NonC', 'Non C').replace('eA', 'e A').replace('NoD', 'No D')} {v}")]
    for name, form in named:
        yield name, f"licensed under {'' if form.startswith(('CC', 'GPLv', 'LGPLv', 'AGPLv')) else 'the '}{form}"
        if form in ("MIT License", "BSD License", "ISC License"):
            yield from ((name, f"{verb} under the {form}") for verb in ("released", "distributed", "available"))
    either = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License"
    for name, kind, v in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("LGPL-2.0", "Library ", "2"), ("AGPL-3.0", "Affero ", "3")):
        yield f"{name} header", "you can redistribute it and/or modify " + either.format(kind, v)
    yield "MPL-2.0 header", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"


def _full_texts() -> Iterator[tuple[str, str]]:
    for file in sorted(files("jobledger.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        yield f"{name} text", text
        if name == "GPL-3.0":
            # The Affero license is this text but for its name, its date and a few paragraphs.
            general = re.compile(r"GNU\s+General\s+Public\s+License", re.IGNORECASE)
            yield "AGPL-3.0 text", general.sub("GNU Affero General Public License", text).replace("29 June", "19 November")


@dataclass(frozen=True)
class Template:
    name: str
    words: list[str]

    @cached_property
    def needed(self) -> frozenset[str]:
        """Words that a short notice can't do without: names, variants and version numbers."""
        short = len(self.words) <= LONG
        return frozenset(w for w in self.words if short and (w in NAMES or w in VARIANTS or any(c.isdigit() for c in w)))

    @cached_property
    def anchor(self) -> int | None:
        """The place of the name that makes a short notice one of its license."""
        return next((k for k, w in enumerate(self.words) if w in NAMES), None) if len(self.words) <= LONG else None

    @cached_property
    def parts(self) -> list[tuple[int, Counter]]:
        """The template's words in runs of up to ``LONG``, each with its place."""
        return [(k, Counter(self.words[k : k + LONG])) for k in range(0, len(self.words), LONG)]

    def most(self, text: list[str], start: int) -> int:
        """At least as many words as an alignment near ``start`` can find."""
        near = lambda k: Counter(text[max(0, start + k - self.band) : max(0, start + k + LONG + self.band)])
        return sum((near(k) & part).total() for k, part in self.parts)

    def least_pairs(self, least: float) -> int:
        """Word pairs that are left if each missing word breaks two of them and ``ADDED`` more words one each."""
        missing = int(len(self.words) * (1 - least) + 1e-9)
        return max(1, len(self.words) - 1 - 2 * missing - ADDED)

    @cached_property
    def band(self) -> int:
        return BAND + len(self.words) // 100


def shingle_hashes(found: list[str], size: int) -> np.ndarray:
    """A hash for every run of ``size`` words."""
    if len(found) < size:
        return np.zeros(0, np.uint64)
    flat = np.empty(len(found), object)
    flat[:] = found
    hashes = pd.util.hash_array(flat)
    total = np.zeros(len(found) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + len(total)]
    return total


class Index:
    """For each selected shingle hash of one length, the templates that have it and at which word."""

    def __init__(self, templates: list[Template], size: int, winnow: int):
        self.size, self.places = size, defaultdict(list)
        for k, template in enumerate(templates):
            if (len(template.words) > LONG) != (size == SHINGLE):
                continue
            hashes = shingle_hashes(template.words, size)
            for at in sorted({w + int(np.argmin(hashes[w : w + winnow])) for w in range(len(hashes) - winnow + 1)}):
                self.places[int(hashes[at])].append((k, at))
        self.known = np.array(sorted(self.places), np.uint64)

    def starts(self, found: list[str]) -> dict[int, Counter]:
        """For each template, where it would start by its shingles in a text, and how many say so."""
        starts, hashes = defaultdict(Counter), shingle_hashes(found, self.size)
        if len(self.known):
            for at in np.flatnonzero(self.known[np.searchsorted(self.known[:-1], hashes)] == hashes).tolist():
                for k, offset in self.places[int(hashes[at])]:
                    starts[k][at - offset] += 1
        return starts


def supported(places: Counter, least: int, band: int) -> Counter:
    """The starts that ``least`` shingles agree on, give or take ``band`` words."""
    order = sorted(places)
    sums = [0, *accumulate(places[p] for p in order)]
    near = lambda p: sums[bisect_right(order, p + band)] - sums[bisect_left(order, p - band)]
    return Counter({p: places[p] for p in order if near(p) >= least})


def aligned(template: list[str], text: list[str], start: int, band: int = BAND) -> tuple[int, int, int]:
    """The most template words found in order near ``start``, and the first and last place of these in ``text``.

    Word ``i`` of the template is only compared with the ``band`` words on
    either side of ``start + i``. Of equal alignments, the tightest one counts,
    then the one nearest to ``start``.
    """
    better = lambda x: (x[0], x[1] - x[2], -abs(x[1] - start))
    best = {}
    for i, word in enumerate(template):
        row, left = {}, (0, 0, 0)
        for j in range(max(0, start + i - band), min(len(text), start + i + band + 1)):
            options = [left, best.get(j, (0, 0, 0))]
            if text[j] == word:
                n, first, _ = best.get(j - 1, (0, 0, 0))
                options.append((n + 1, first if n else j, j))
            row[j] = left = max(options, key=better)
        best = row
    return max(best.values(), default=(0, 0, 0), key=better)


def notices_in(text: str, templates: list[Template], indexes: list[Index], least: float) -> list[tuple[str, float, int, int]]:
    """(license, coverage, start, stop) of each notice, in code points."""
    # Lower-casing a whole text may change its length and its words, so it is done word by word.
    found = [w.lower() for w in WORD.findall(text)]
    starts = {k: places for index in indexes for k, places in index.starts(found).items()}
    fits = []
    for k, places in starts.items():
        template, done = templates[k], []
        size, band = len(template.words), template.band
        if len(found) < least * size:
            continue
        if size <= LONG:
            places = supported(places, template.least_pairs(least), band)
        # The places with the most shingles come first, so that a full text is aligned once.
        for start, _ in sorted(places.items(), key=lambda x: (-x[1], x[0])):
            if size > LONG and any(first <= start + size // 2 <= end for first, end in done):
                continue
            near = found[max(0, start - band) : max(0, start + size + band)]
            if not template.needed.issubset(near) or template.most(found, start) < least * size:
                continue
            n, first, end = aligned(template.words, found, start, band)
            if n >= least * size and template.needed.issubset(found[first : end + 1]):
                done.append((first, end))
                core = first if template.anchor is None else min(max(first, start + template.anchor), end)
                # Words that are missing or don't belong count against a template.
                fits.append((size + end + 1 - first - 3 * n, first, end, core, template.name, n / size))
    out, taken = [], bytearray(len(found))
    spans = [m.span() for m in WORD.finditer(text)] if fits else []
    for _, first, end, core, name, coverage in sorted(fits):
        # Notices may share their first words, as in "under the MIT License or the Apache License".
        if taken.find(1, core, end + 1) < 0:
            taken[core : end + 1] = b"\1" * (end + 1 - core)
            out.append((name, coverage, spans[first][0], spans[end][1]))
    return sorted(out, key=lambda x: x[2:])


def license_notices(docs: DataFrame, notices: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """(id, license, coverage, start, stop): a row for every notice in every text.

    ``coverage`` is the share of the template's words that are present in order;
    notices below ``least`` are left out, and so are short ones with another
    version number. Templates need two words.
    Texts without a notice, empty and null ones have no row; repeated rows each
    have theirs.
    """
    texts = notices.items() if notices else [*NOTICES.items(), *_wordings(), *_full_texts()]
    templates = [Template(name, WORD.findall(text.lower())) for name, text in texts]
    indexes = [Index(templates, SHINGLE, WINNOW), Index(templates, PAIR, 1)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            rows = [(k, *x) for k in range(len(texts)) for x in notices_in(texts[k].as_py() or "", templates, indexes, least)]
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            columns = [pa.array([r[k + 1] for r in rows], kind) for k, kind in enumerate(kinds)]
            owners = batch.column(0).take(pa.array([r[0] for r in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays([owners, *columns], ["id", "license", "coverage", "start", "stop"])

    ids = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scan, f"id {ids}, license string, coverage double, start long, stop long").withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents, with coverage and place."""
    return license_notices(table(spark, data_dir, "documents"))
