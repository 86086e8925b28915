"""Poisson mixing, boilerplate lines and licences on small made-up tables."""

from __future__ import annotations

import math
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headway.llm.licenses import scan_licences
from headway.llm.line_templates import drop_recurring_lines, likely_members, split_by_members
from headway.llm.mixing import mix_sources, poisson_steps


def test_steps_are_the_poisson_distribution(spark):
    rates = spark.createDataFrame([("a", 0.0), (None, 2.5), ("c", 900.0)], "_source string, _rate double")
    for row in poisson_steps(rates).collect():
        rate = {"a": 0.0, None: 2.5, "c": 900.0}[row._source]
        total = 0.0
        for k, upto in enumerate(row._steps):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0)
            assert upto == pytest.approx(total, abs=1e-9)
        assert row._steps[-1] == pytest.approx(1, abs=1e-9)


def test_sources_reach_their_target_weights(spark):
    rows = [(k, "x" * 9, "big" if k % 10 else None, k) for k in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _size long")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mix_sources(docs.drop("_size"), weights).collect()
    sources = Counter(r.source for r in mixed)
    assert sources["big"] == pytest.approx(3000, rel=0.08) and sources[None] == pytest.approx(3000, rel=0.08)
    assert mixed == mix_sources(docs.drop("_size"), weights).collect()
    assert mix_sources(docs.drop("_size").limit(0)).count() == 0


def test_columns_of_any_name_stay_as_they_are(spark):
    names = ["copy", "_source", "_steps", "_drawn", "_copies", "_doc", "_by", "_copy"]
    docs = spark.range(200).selectExpr("id doc_id", "'x' text", "if(id % 2 = 0, 'a', null) source", *[f"id + {k} {n}" for k, n in enumerate(names)])
    rows = mix_sources(docs).collect()
    assert len(rows) > 100 and rows[0].__fields__ == [*docs.columns, "__copy"]
    assert all(r[n] == r.doc_id + k for r in rows for k, n in enumerate(names)) and min(r["__copy"] for r in rows) == 1


def test_recurring_lines_stay_only_in_their_first_document(spark):
    lines = {
        1: "Only here stands this line\nPage 12 of the old report\nshort line",
        2: "Another line of its own\nPage 7 of the old report\nshort line",
        3: "Share this page with your friend Ann\nA third line, found nowhere else",
        4: "Share this page with your friend Bob\nShare this page with your friend Cid",
        5: None,
        6: "",
    }
    docs = spark.createDataFrame(list(lines.items()), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_dropped) for r in drop_recurring_lines(docs, min_template_docs=2).collect()}
    assert found == {
        1: (lines[1], 0),
        2: ("Another line of its own", 2),
        3: (lines[3], 0),
        4: ("", 2),
        5: (None, 0),
        6: ("", 0),
    }


def test_a_template_needs_many_wordings_unless_it_is_long(spark):
    body = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    lines = {k: f"Read more news from town {chr(65 + k)}\nnothing else" for k in range(22)}
    lines |= {
        30: f"He was born in London .\nThe company was founded in 1923 by two brothers\nBy Ann {body}",
        31: f"He was born in Paris .\nThe company was founded in 1987 by two brothers\nBy Bob {body}",
    }
    docs = spark.createDataFrame(list(lines.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert found[0] == lines[0] and found[30] == lines[30]
    assert {found[k] for k in range(1, 22)} == {""}
    assert found[31] == "He was born in Paris .\nThe company was founded in 1987 by two brothers"
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_copies_of_one_wording_are_no_evidence_for_a_template(spark):
    lines = {k: "He was born in London ." for k in range(40)} | {50: "He was born in Paris ."}
    docs = spark.createDataFrame(list(lines.items()), "doc_id long, text string")
    assert [r.doc_id for r in drop_recurring_lines(docs).collect() if r.text] == [0, 50]


def test_rows_of_numbers_recur_only_with_the_same_numbers(spark):
    lines = {
        1: "12.5 13.1 14.9 15.0\n1 0 0 0 0\nIron 7 8 9 10",
        2: "2.5 3.1 4.9 5.0\n1 0 0 0 7\nIron 1 2 3 4",
        3: "12.5  13.1 14.9 15.0\n2 0 0 0 0\nIron 5 5 5 5",
    }
    docs = spark.createDataFrame(list(lines.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert found == {1: lines[1], 2: lines[2], 3: "2 0 0 0 0\nIron 5 5 5 5"}


def test_short_lines_recur_word_for_word(spark):
    lines = {1: "All rights reserved.\n\nPage 1\nHome", 2: "Page 2\n\n All rights  reserved.", 3: "Home\nPage 1\nHome page"}
    docs = spark.createDataFrame(list(lines.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in drop_recurring_lines(docs).collect()}
    assert found == {1: lines[1], 2: "Page 2\n", 3: "Home page"}


def test_few_lines_without_a_template_are_left_for_the_join(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("wording"))
    wanted = rows.where("id % 100 = 0").select("wording")
    found = {r.id for r in likely_members(rows, wanted, "wording").collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 220
    crowded = likely_members(rows, wanted, "wording", slots=2).select("id").collect()
    assert {r.id for r in crowded} >= set(range(0, 20_000, 100))


def test_rows_beside_the_join_are_exactly_the_others(spark):
    rows = spark.range(2_000).select("id", F.when(F.col("id") > 4, F.xxhash64("id")).alias("hash"))
    wanted = rows.where("id % 100 = 7").select("hash")
    likely, others = (sorted(r.id for r in part.collect()) for part in split_by_members(rows, wanted, "hash"))
    assert set(likely) >= set(range(7, 2_000, 100)) and len(likely) < 40
    assert sorted(likely + others) == list(range(2_000))


def test_licences_come_from_the_nearest_directory(spark):
    files = {
        "LICENSE": "Released under the MIT License.",
        "a/main.c": "int main;",
        "a/b/COPYING": "Licensed under the Apache License, Version 2.0.",
        "a/b/c/d.py": "import os",
        "a/b/own.py": "x = 1\nThis work is licensed under the GNU General Public License, version 3.\ny = 2",
        "a/empty": None,
    }
    rows = scan_licences(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert {r.path: (r.licence, r.licensed_by) for r in rows} == {
        "LICENSE": ("MIT", "LICENSE"),
        "a/main.c": ("MIT", ""),
        "a/b/COPYING": ("Apache-2.0", "a/b/COPYING"),
        "a/b/c/d.py": ("Apache-2.0", "a/b"),
        "a/b/own.py": ("GPL-3.0", "a/b/own.py"),
        "a/empty": ("MIT", ""),
    }


def test_each_gnu_header_gets_its_own_licence(spark):
    grant = """/* This {work} is free software{mark} you can redistribute it and/or
 * modify it under the terms of the GNU {name}
 * as published by the Free Software Foundation; either version {version}
 * of the License, or (at your option) any later version.
"""
    rest = """ *
 * This {work} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {name} for more details. */
"""
    headers = {
        "GPL-2.0": {"work": "program", "mark": ";", "name": "General Public License", "version": "2"},
        "GPL-3.0": {"work": "program", "mark": ":", "name": "General Public License", "version": "3"},
        "LGPL-2.1": {"work": "library", "mark": ";", "name": "Lesser General Public License", "version": "2.1"},
        "LGPL-3.0": {"work": "program", "mark": ":", "name": "Lesser General Public License", "version": "3"},
        "AGPL-3.0": {"work": "program", "mark": ":", "name": "Affero General Public License", "version": "3"},
    }
    files = [(f"{k}/{n}.c", text.format(**words)) for k, words in headers.items() for n, text in enumerate([grant, grant + rest])]
    files += [(f"other/{k}.c", f"int x{k};") for k in range(40)]
    rows = scan_licences(spark.createDataFrame(files, "path string, text string")).where("licence is not null").collect()
    assert {r.path: r.licence for r in rows} == {path: path.split("/")[0] for path, _ in files[:10]}


#: How common licences and their notices begin, as found in projects.
LICENCE_TEXTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 3. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999. This is the first released version of the Lesser GPL. It also counts as the successor of the GNU Library Public License, version 2, hence the version number 2.1.",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "EPL-2.0": "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS AGREEMENT",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-ND-3.0": "This work is licensed under the Creative Commons Attribution-NoDerivs 3.0 Unported License.",
    "CC-BY-4.0": "Attribution 4.0 International Creative Commons Corporation is not a law firm",
}


def test_common_licences_wrapped_and_in_one_long_line(spark):
    files, prose = [], "The river rose in spring and the mill stood still for weeks. " * 5
    for name, text in LICENCE_TEXTS.items():
        files += [
            (f"{name}/line", text),
            (f"{name}/wrapped", "/*\n * Copyright 2020 Example Ltd\n *\n * " + "\n * ".join(textwrap.wrap(text, 60)) + "\n */\nint x;"),
            (f"{name}/long", prose + text + " " + prose),
            (f"{name}/spdx", f"# SPDX-License-Identifier: {name}\nimport os"),
        ]
    files += [("GPL-3.0/later", "// SPDX-License-Identifier: GPL-3.0-or-later")]
    unknown = [
        "Licensed under the Example Widget License, version 7.",
        "This work is licensed under a Creative Commons Attribution 2.5 Generic License.",
        "SPDX-License-Identifier: Zlib",
        "You need a license to drive a bus in this city.",
        prose,
    ]
    files += [(f"none/{k}/{n}", text) for n, text in enumerate(unknown) for k in range(9)]
    rows = scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.licence for r in rows} == {p: None if p.startswith("none") else p.split("/")[0] for p, _ in files}


def test_no_files_have_no_licences(spark):
    assert scan_licences(spark.createDataFrame([], "path string, text string, cosine int")).count() == 0
