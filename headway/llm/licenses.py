"""Find the licence of every file: its own notice, else that of a directory above it.

Known licence notices are compared with the best-fitting part of each paragraph by the
cosine of their sparse TF-IDF vectors. Files without a notice take the licence of the
nearest directory that holds a licence file, found by joining on the directories above.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.scratch import Scratch
from headway.llm.text import slices


def _gnu(name: str, version: str, work: str = "program") -> list[str]:
    """A GNU licence's title, a short notice, and the header it asks for in every file.

    The licences' headers differ in few words, so each needs its own: its first clause,
    the whole grant, and all of it.
    """
    grant = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License"
    later = f"{grant}, or (at your option) any later version."
    warranty = f"This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    copy = f"You should have received a copy of the GNU {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."
    return [
        f"GNU {name} Version {version}",
        f"This {work} is licensed under the GNU {name}, version {version}.",
        grant,
        later,
        f"{later} {warranty} {copy}",
    ]


def _creative_commons(terms: str, version: str, scope: str) -> list[str]:
    """The notices of a Creative Commons licence, named by its terms such as BY-SA."""
    words = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives" if version == "4.0" else "NoDerivs"}
    name = "-".join(words[term] for term in terms.split("-"))
    return [
        f"Licensed under CC {terms} {version}.",
        f"{name} {version} {scope}",
        f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
    ]


#: Licence notices as projects write them, and how the full texts begin, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.0": _gnu("Library General Public License", "2", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "BSD-2-Clause": [
        "Released under the 2-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "BSD-3-Clause": ["Released under the 3-Clause BSD License."],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "ISC": ["Released under the ISC License."],
    "BSL-1.0": [
        "Distributed under the Boost Software License, Version 1.0.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "EPL-2.0": [
        "Eclipse Public License - v 2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0.", "CC0 1.0 Universal"],
    **{
        f"CC-{terms}-{version}": _creative_commons(terms, version, scope)
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
        for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
    },
}
for _name, _texts in NOTICES.items():
    _texts.append(f"SPDX-License-Identifier: {_name}")

#: Clauses that turn one licence into another: (licence, with the clause) and its text.
FURTHER_CLAUSES = {
    ("0BSD", "ISC"): "provided that the above copyright notice and this permission notice appear in all copies",
    ("BSD-2-Clause", "BSD-3-Clause"): "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
}

#: Words that a passage must share with a notice, as it must share version numbers.
PROPER_NAMES = frozenset("affero apache boost bsd eclipse isc lesser library mit mozilla unlicense".split())

#: Names of files that license their whole directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"

_TOKEN = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_BROKEN_NAME = re.compile(r"(?<=\w)-\n\W*")
_VERSION = re.compile(r"^v(?=\d)|(?:\.0)?(?:-only|-or-later)?$")


def tokens(text: str) -> list[str]:
    """Lower-case words; hyphenated names stay whole, also across lines, and v2.0 is the same as 2."""
    if "-\n" in text:
        text = _BROKEN_NAME.sub("-", text)
    return [_VERSION.sub("", t) if "-" in t or "." in t or t[0] == "v" else t for t in _TOKEN.findall(text.lower())]


def vector(counts: Counter, idf: dict[str, float], unseen: float) -> dict[str, float]:
    """The sparse TF-IDF vector of length one."""
    weights = {t: (1 + math.log(n)) * idf.get(t, unseen) for t, n in counts.items()}
    norm = math.sqrt(sum(w * w for w in weights.values()))
    return {t: w / norm for t, w in weights.items()}


class Notice:
    """A notice's vector, and what a passage must share with it to come near it."""

    def __init__(self, name, text: str, idf: dict[str, float], unseen: float, min_cosine: float):
        words = tokens(text)
        self.name = name
        self.length = len(words)
        self.weights = vector(Counter(words), idf, unseen)
        self.marks = {t for t in words if t in PROPER_NAMES or any(c.isdigit() for c in t)}
        # What lacks all of these words has a lower cosine, as the other words weigh too little.
        self.telling, rest = set(), 1.0
        for t in sorted(self.weights, key=lambda t: (-idf.get(t, unseen), t)):
            if rest < min_cosine**2:
                break
            self.telling.add(t)
            rest -= self.weights[t] ** 2

    def cosine(self, words: list[str], idf: dict[str, float], unseen: float) -> float:
        """The cosine with the part of ``words``, as long as the notice, that shares most with it."""
        if len(words) > self.length:
            sums = [0.0, *accumulate(self.weights.get(t, 0.0) for t in words)]
            shared = [end - start for start, end in zip(sums, sums[self.length :])]
            start = shared.index(max(shared))
            words = words[start : start + self.length]
        if not self.marks.issubset(words):
            return 0.0
        own = vector(Counter(words), idf, unseen)
        return sum(w * own[t] for t, w in self.weights.items() if t in own)


def nearest_notice(text: str, by_word: dict[str, list[Notice]], idf, unseen, min_cosine: float) -> tuple[str | None, float]:
    """The licence whose notice the text comes nearest to, and the cosine.

    Of notices that fit equally well, to two decimals, the longest counts, then the
    last name. A further clause in the text then leads on to the licence it belongs to.
    """
    best, clauses = (0.0, 0, ""), set()
    cosine = 0.0
    for paragraph in re.split(r"\n\s*\n", text):
        words = tokens(paragraph)
        for notice in {n for t in by_word.keys() & set(words) for n in by_word[t]}:
            found = notice.cosine(words, idf, unseen)
            if isinstance(notice.name, tuple):
                if found >= min_cosine:
                    clauses.add(notice.name)
            elif (rank := (round(found, 2), notice.length, notice.name)) > best:
                best, cosine = rank, found
    if cosine < min_cosine:
        return None, cosine
    name = best[2]
    for plain, extended in clauses:
        if plain == name:
            return extended, cosine
    return name, cosine


def own_licences(files: DataFrame, notices: dict[str, list[str]], min_cosine: float) -> DataFrame:
    """Each file's path with the notice its text comes nearest to: licence and cosine."""
    texts = [(name, text) for name, known in notices.items() for text in known] + list(FURTHER_CLAUSES.items())
    known = {t for _, text in texts for t in tokens(text)}

    def count(batches):
        total = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                total.update(known.intersection(tokens(text or "")))
                total[""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], names=["token", "files"])

    counted = files.select("text").mapInArrow(count, "token string, files long").groupBy("token").agg(F.sum("files"))
    seen = dict(counted.collect())  # one row per word of the notices
    size = seen.pop("", 0)
    unseen = math.log(1 + size) + 1
    idf = {t: math.log((1 + size) / (1 + seen.get(t, 0))) + 1 for t in known}

    def scan(batches):
        by_word = defaultdict(list)
        for name, text in texts:
            notice = Notice(name, text, idf, unseen, min_cosine)
            for t in notice.telling:
                by_word[t].append(notice)
        for batch in slices(batches):
            found = [nearest_notice(text or "", by_word, idf, unseen, min_cosine) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["path", "licence", "cosine"],
            )

    return files.select("path", "text").mapInArrow(scan, "path string, licence string, cosine double")


def scan_licences(
    files: DataFrame, notices: dict[str, list[str]] = NOTICES, *, min_cosine: float = 0.75
) -> DataFrame:
    """One row per file (path, text): path, licence, cosine and licensed_by.

    ``licensed_by`` is the path itself for an own notice, else the directory whose
    licence file applies, else null together with ``licence``. Of several licence
    files in one directory the one nearest to its notice counts. Null and empty texts
    have no notice. A null path has no directory above it. Repeated rows stay.
    """
    scratch = Scratch(files.sparkSession, "licences")
    own = scratch.save("own", own_licences(files, notices, min_cosine))
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    granted = (
        own.where("licence is not null").where(F.col("path").rlike(LICENCE_FILE))
        .groupBy(folder.alias("folder"))
        .agg(F.max(F.struct("cosine", "licence")).alias("grant"))
    )
    granted = scratch.save("granted", granted)
    folders = own.where("licence is null and path is not null").select(folder.alias("inside")).distinct()
    steps = F.split("inside", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        folders.withColumn("folder", F.explode(F.array_distinct(above)))
        .join(granted, "folder")
        .groupBy("inside")
        .agg(F.max_by(F.struct("folder", "grant.licence"), F.length("folder")).alias("from"))
    )
    nearest = scratch.save("nearest", nearest)
    inherits = F.col("licence").isNull() & (folder == F.col("inside"))
    return own.join(nearest, inherits, "left").select(
        "path",
        F.coalesce("licence", "from.licence").alias("licence"),
        "cosine",
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from.folder")).alias("licensed_by"),
    )
