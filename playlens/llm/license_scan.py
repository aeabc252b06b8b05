"""Licence of every file of a tree: its own notice, else that of the nearest directory.

Every line and every paragraph of a file is compared with the usual notices, and the
whole file and every stretch that opens like a licence with the full licence texts, by
the cosine of their TF-IDF vectors; word frequencies cover all words of all files.  A file whose
text carries no notice inherits from the licence file in the nearest directory above
it, found by joining the file's directories with those that hold a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.llm.textblocks import stored

THRESHOLD = 0.6
#: Long texts share their frequent words with any other, so a full text has to be nearer than a notice.
WHOLE_THRESHOLD = 0.85
#: Words in at least one of so many files are weighed in the tasks; their number does not grow with the corpus.
COMMON = 100
#: A task passes its word counts on when it holds this many.
HELD_WORDS = 400_000
LICENSE_FILES = r"(?i)^(licen[sc]e|copying|notice)(\.[a-z]+)?$"

_GNU = ("{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
        "the Free Software Foundation, either version {2} of the License, or (at your option) any later version. {0} is "
        "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received "
        "a copy of the GNU {1} along with {0}. If not, see https://www.gnu.org/licenses/")


def _gnu(name: str, version: str) -> list[str]:
    """The notices of a GNU licence: a line that names it, its title, and the file header with its first paragraph alone."""
    header = _GNU.format("This program", name, version)
    return [f"This work is licensed under the GNU {name}, version {version}", f"GNU {name}, version {version}",
            f"GNU {name} v{version}", header, header[:header.index(" This program is distributed")]]


def _cc(name: str, short: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License",
            f"Creative Commons {name} 4.0 International"]


def _named(*names: str) -> list[str]:
    return [text for name in names for text in (f"Released under the {name}", f"Licensed under the {name}", name)]


#: Standard notices, titles, file headers and opening clauses, by SPDX identifier.  A GNU licence
#: named without a version may be used in any version.  The opening that the BSD licences share
#: stands for the one with the fewest clauses; where the clauses follow, the full texts decide.
TEMPLATES = {
    "0BSD": _named("Zero-Clause BSD License", "0BSD License"),
    "AGPL-3.0": [*_gnu("Affero General Public License", "3"), "GNU Affero General Public License"],
    "Apache-1.1": _named("Apache Software License, Version 1.1"),
    "Apache-2.0": [*_named("Apache License, Version 2.0"), "Licensed under the Apache License, Version 2.0 (the License); "
                   "you may not use this file except in compliance with the License"],
    "Artistic-2.0": _named("Artistic License 2.0"),
    "BSD-2-Clause": [*_named("BSD 2-Clause License", "Simplified BSD License"),
                     "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"],
    "BSD-3-Clause": [*_named("BSD 3-Clause License", "New BSD License"), "Use of this source code is governed by a "
                     "BSD-style license that can be found in the LICENSE file"],
    "BSL-1.0": [*_named("Boost Software License, Version 1.0"), "Distributed under the Boost Software License, Version 1.0"],
    "CC-BY-4.0": _cc("Attribution", "BY"),
    "CC-BY-NC-4.0": _cc("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-ND-4.0": _cc("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
    "CC-BY-NC-SA-4.0": _cc("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    "CC-BY-ND-4.0": _cc("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-SA-4.0": _cc("Attribution-ShareAlike", "BY-SA"),
    "CC0-1.0": ["CC0 1.0 Universal", "Released under CC0 1.0", "Creative Commons Zero v1.0 Universal"],
    "CDDL-1.0": _named("Common Development and Distribution License, Version 1.0"),
    "EPL-1.0": _named("Eclipse Public License v1.0", "Eclipse Public License, Version 1.0"),
    "EPL-2.0": _named("Eclipse Public License v2.0", "Eclipse Public License, Version 2.0"),
    "GPL-1.0": _gnu("General Public License", "1"),
    "GPL-1.0-or-later": ["GNU General Public License", "Licensed under the GNU General Public License"],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "ISC": [*_named("ISC License"), "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in "
            "all copies"],
    "LGPL-2.0": _gnu("Library General Public License", "2"),
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "Licensed under the GNU Lesser General Public License"],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "MIT": [*_named("MIT License"),
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"],
    "MPL-1.1": [*_named("Mozilla Public License, Version 1.1"), "The contents of this file are subject to the Mozilla Public "
                "License Version 1.1 (the License); you may not use this file except in compliance with the License"],
    "MPL-2.0": [*_named("Mozilla Public License, Version 2.0"),
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "OFL-1.1": [*_named("SIL Open Font License, Version 1.1"),
                "This Font Software is licensed under the SIL Open Font License, Version 1.1"],
    "Unlicense": [*_named("Unlicense"), "This is free and unencumbered software released into the public domain"],
    "WTFPL": ["Do What The Fuck You Want To Public License"],
    "Zlib": [*_named("zlib License"), "This software is provided as-is, without any express or implied warranty. In no event "
             "will the authors be held liable for any damages arising from the use of this software"],
}


def full_texts() -> dict[str, str]:
    """The licence texts in ``licenses/``, by SPDX identifier; they serve for comparison, not as legal copies."""
    folder = resources.files("playlens.llm") / "licenses"
    return {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
            for file in folder.iterdir() if file.name.endswith(".txt")}


_WORD = re.compile(r"[^\W_]+")
#: Comment signs alone on a line also part paragraphs.
_PARAGRAPH = re.compile(r"\n[\W_]*\n")
#: A full text within a file is looked for by so many of its first words.
OPENING = 8

#: Whether only a notice matches, licence, product, square of the known weights, other words.
Part = tuple[bool, str, float, float, list[tuple[str, int]]]


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


class Matcher:
    """TF-IDF vectors of the templates, given in how many of ``files`` words occur.

    ``seen`` holds all words of the templates and all that occur in at least one of
    ``COMMON`` files.  The weight of any other word is left open; it is at least ``least``.
    """

    def __init__(self, templates: dict[str, list[str]], whole: dict[str, str], files: int, seen: dict[str, int]):
        self.idf = {word: _idf(files, n) for word, n in seen.items()}
        self.least = _idf(files, files / COMMON)
        notices = [(name, _words(text)) for name in sorted(templates) for text in templates[name]]
        texts = notices + [(name, _words(whole[name])) for name in sorted(whole)]
        self.names = [name for name, _ in texts]
        self.notices = len(notices)
        self.bars = np.repeat([THRESHOLD, WHOLE_THRESHOLD], [len(notices), len(whole)]) - 1e-9
        self.openings = [(" ".join(["", *words[:OPENING], ""]), len(words)) for _, words in texts[self.notices:]]
        self.places = {word: i for i, word in enumerate(sorted({word for _, words in texts for word in words}))}
        self.weights = np.zeros((len(self.places), len(texts)))
        for k, (_, words) in enumerate(texts):
            for word, n in Counter(words).items():
                self.weights[self.places[word], k] = n * self.idf[word]
        self.weights /= np.sqrt((self.weights ** 2).sum(axis=0))
        self.squares = self.weights ** 2

    def near(self, words: Iterable[str], first: int, last: int) -> np.ndarray:
        """Which templates a text of these distinct words can reach at all: the cosine is at
        most the length of the template's vector over the shared words."""
        shared = [self.places[word] for word in words if word in self.places]
        return first + np.flatnonzero(self.squares[shared, first:last].sum(axis=0) >= self.bars[first:last] ** 2)

    def compare(self, counts: Counter, among: np.ndarray) -> tuple[float, Part] | None:
        """The nearest of some templates with the highest cosine possible, or None below the threshold."""
        shared = [word for word in counts if word in self.places]
        dots = (np.array([counts[word] * self.idf[word] for word in shared])
                @ self.weights[np.ix_([self.places[word] for word in shared], among)])
        best = int(np.argmax(dots >= dots.max() - 1e-9))
        square = sum((n * self.idf[word]) ** 2 for word, n in counts.items() if word in self.idf)
        rest = [(word, n) for word, n in counts.items() if word not in self.idf]
        highest = dots[best] / math.sqrt(square + sum((n * self.least) ** 2 for _, n in rest))
        k = int(among[best])
        if highest < self.bars[k]:
            return None
        return highest, (k < self.notices, self.names[k], float(dots[best]), square, rest)

    def parts(self, text: str) -> list[Part]:
        """What of a text may be the nearest to a template: the whole or a stretch as long as
        a full text whose opening it has, and lines and paragraphs for the notices."""
        lowered = text.lower()
        words = _WORD.findall(lowered)
        near = self.near(set(words), 0, len(self.names))
        notices, whole = near[near < self.notices], near[near >= self.notices]
        found = []
        if len(whole):
            found.append(self.compare(Counter(words), whole))
            line = " ".join(["", *words, ""])
            for k in whole:
                opening, length = self.openings[k - self.notices]
                at, place = line.find(opening), 0
                done = 0
                while at >= 0:
                    place += line.count(" ", done, at)
                    found.append(self.compare(Counter(words[place:place + length]), np.array([k])))
                    done, at = at, line.find(opening, at + 1)
        if len(notices):
            for part in {*lowered.split("\n"), *_PARAGRAPH.split(lowered)}:
                counts = Counter(_WORD.findall(part))
                among = self.near(counts, 0, self.notices)
                if len(among):
                    found.append(self.compare(counts, among))
        return _leading([pair for pair in found if pair])


def _leading(found: list[tuple[float, Part]]) -> list[Part]:
    """Leave out parts that cannot be the best, since one of known weight goes before them."""
    sure = min(((part[0], -highest) for highest, part in found if not part[4]), default=(True, 0.0))
    return [part for highest, part in found if (part[0], -highest - 1e-9) <= sure]


def _idf(files: float, n: float) -> float:
    return math.log((files + 1) / (n + 1)) + 1


def _frequencies(texts: DataFrame) -> DataFrame:
    """(word, n): in how many texts each word occurs; the empty word counts the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(1):
                seen.update({"", *_words(text.as_py() or "")})
                if len(seen) > HELD_WORDS:
                    yield _counted(seen)
                    seen.clear()
        yield _counted(seen)

    return stored(texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")))


def _counted(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                      names=["word", "n"])


def _own_licenses(texts: DataFrame, templates: dict[str, list[str]], whole: dict[str, str]) -> DataFrame:
    """(path, license, score) of every text by itself; a full text goes before a notice.

    Each task compares its texts as far as the templates' words and the common ones
    tell.  The rare words of the parts that remain get their weights by a join.
    """
    frequencies = _frequencies(texts)
    files = sum(row["n"] for row in frequencies.where("word = ''").collect())
    vocabulary = sorted({word for given in [*templates.values(), whole.values()] for text in given for word in _words(text)})
    wanted = texts.sparkSession.createDataFrame([(word,) for word in vocabulary], "word string")
    known = frequencies.where(F.col("n") * COMMON >= files).union(frequencies.join(F.broadcast(wanted), "word"))
    seen = dict.fromkeys(vocabulary, 0) | {row["word"]: row["n"] for row in known.collect()}
    matcher = Matcher(templates, whole, files, seen)
    kind = pa.list_(pa.struct([("notice", pa.bool_()), ("license", pa.string()), ("dot", pa.float64()), ("square", pa.float64()),
                               ("rest", pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64())])))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = pa.array([matcher.parts(text.as_py() or "") for text in batch.column(1)], kind)
            yield pa.RecordBatch.from_arrays([batch.column(0), parts, batch.column(2)], names=["path", "parts", "row"])

    rows = stored(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        run, "path string, parts array<struct<notice boolean, license string, dot double, square double, "
             "rest array<struct<word string, times long>>>>, row long"))
    parts = rows.select("row", F.posexplode("parts").alias("part", "found")).select("row", "part", "found.*")
    weight = F.col("times") * (F.log((F.lit(files) + 1) / (F.col("n") + 1)) + 1)
    weighed = (parts.select("row", "part", "notice", "license", "dot", "square", F.inline("rest")).join(frequencies, "word")
               .groupBy("row", "part", "notice", "license", "dot", "square").agg(F.sum(weight * weight).alias("more")))
    scored = (parts.where(F.size("rest") == 0)
              .select("row", "notice", "license", (F.col("dot") / F.sqrt("square")).alias("score"))
              .union(weighed.select("row", "notice", "license", F.col("dot") / F.sqrt(F.col("square") + F.col("more")))))
    best = (scored.where(F.col("score") >= F.when(F.col("notice"), THRESHOLD).otherwise(WHOLE_THRESHOLD) - 1e-9).groupBy("row")
            .agg(F.min(F.struct("notice", (-F.round("score", 9)).alias("order"), "license", "score")).alias("best")))
    return stored(rows.join(best, "row", "left").select("path", "best.license", "best.score"))


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  templates: dict[str, list[str]] | None = None, whole: dict[str, str] | None = None) -> DataFrame:
    """One row per input row: ``path_col``, ``license``, ``score``, ``origin`` and ``license_dir``.

    ``templates`` are notices and ``whole`` full licence texts, by licence; both default to
    those of the usual licences.
    ``origin`` is ``own`` for a notice or licence in the file's text, ``inherited`` for the licence
    of the nearest directory above (``license_dir``; its score is that of the licence
    file), and null without either.  Of several licence files in one directory the best
    match holds, then the first by name.  Null and empty texts carry no notice; a null
    path inherits nothing.  Other columns of ``files`` are ignored, whatever their names.
    """
    texts = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string").alias("text"))
    own = _own_licenses(texts, TEMPLATES if templates is None else templates,
                        full_texts() if whole is None else whole)
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    given = (own.where(F.col("license").isNotNull() & F.element_at(parts, -1).rlike(LICENSE_FILES))
             .groupBy(folder.alias("dir"))
             .agg(F.min(F.struct((-F.col("score")).alias("order"), "license")).alias("given")))
    depths = F.sequence(F.lit(0), F.size(parts) - 1)
    above = (own.where("license is null and path is not null").select("path").distinct()
             .select("path", F.explode(F.transform(depths, lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))).alias("dir")))
    nearest = (above.join(given, "dir").groupBy("path")
               .agg(F.max(F.struct(F.length("dir").alias("depth"), "dir", "given")).alias("near")))
    joined = own.join(nearest, "path", "left")
    has = F.col("license").isNotNull()
    return joined.select(
        F.col("path").alias(path_col), F.coalesce("license", "near.given.license").alias("license"),
        F.when(has, F.col("score")).otherwise(-F.col("near.given.order")).alias("score"),
        F.when(has, "own").when(F.col("near").isNotNull(), "inherited").alias("origin"),
        F.when(~has, F.col("near.dir")).alias("license_dir"))
