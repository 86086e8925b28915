"""Duplicate groups against brute force on small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from headway.llm.exact_dedup import exact_groups
from headway.llm.minhash_dedup import near_duplicate_groups
from headway.llm.vector_dedup import near_vectors


def components(nodes, linked):
    """The smallest node that each node reaches, by repeated sweeps over all pairs."""
    low = {n: n for n in nodes}
    pairs = [(a, b) for a in nodes for b in nodes if a < b and linked(a, b)]
    for _ in nodes:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


def made_up_texts() -> dict[int, str | None]:
    random.seed(4)
    words = [f"w{k}" for k in range(400)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "one two", 4: "One  two", 5: "é\x1cü é", 6: "word " * 9000}
    for family in range(6):
        base = random.choices(words, k=60)
        for copy in range(9):
            text = list(base)
            for _ in range(copy % 4):
                text[random.randrange(60)] = random.choice(words)
            texts[len(texts)] = random.choice([" ", "\n", "  "]).join(text)
    return texts


def test_exact_groups(spark):
    texts = made_up_texts()
    normal = {k: re.sub(r"[\x20\x09-\x0D]+", " ", v or "") for k, v in texts.items()}
    docs = spark.createDataFrame([(k, v, k) for k, v in texts.items()], "doc_id long, text string, part long")
    rows = exact_groups(docs, digit_bytes=4, growth=8).collect()
    assert len(rows) == len(texts)
    for row in rows:
        group = [k for k, v in normal.items() if v == normal[row.doc_id]]
        digest = hashlib.sha256(normal[row.doc_id].encode()).hexdigest()
        assert tuple(row) == (row.doc_id, min(group), len(group), row.doc_id == min(group), digest)


def test_a_text_is_no_copy_of_a_longer_one_that_begins_with_it(spark):
    texts = {1: "abcdefgh", 2: "abcd", 3: "abcd", 4: "abcdefghijkl" * 3, 5: "abcdefghijkl" * 3 + "m"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = exact_groups(docs, digit_bytes=4, growth=8).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {
        1: (1, 1, True), 2: (2, 2, True), 3: (2, 2, False), 4: (4, 1, True), 5: (5, 1, True)
    }


def test_near_duplicate_groups(spark):
    texts = made_up_texts()
    split = {k: (v or "").encode().lower().split() for k, v in texts.items()}
    sets = {k: {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for k, w in split.items()}

    def linked(a, b):
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])

    want = components(list(texts), linked)
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "doc_id long, text string, keys string")
    rows = near_duplicate_groups(docs, shingle_words=4, block=3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        k: (len(sets[k]), want[k], want[k] == k) for k in texts
    }


def test_near_vectors(spark):
    random = np.random.default_rng(2)
    rows = [(0, None, 1), (1, [], 1), (2, [0.0] * 8, 1), (3, [1.0, None] * 4, 1), (4, [float("nan")] * 8, 1)]
    for family in range(5):
        base = random.standard_normal(8)
        for _ in range(8):
            label = [1, 1, 1, 2, None][random.integers(5)]
            rows.append((len(rows), (base + 0.08 * random.standard_normal(8)).tolist(), label))
    rows += [(len(rows) + k, rows[5][1], 1) for k in range(3)]
    good = {k: np.array(v) / np.linalg.norm(v) for k, v, label in rows[5:] if label}
    label = {k: label for k, _, label in rows}

    def linked(a, b):
        return a in good and b in good and label[a] == label[b] and good[a] @ good[b] >= 0.98

    want = components([k for k, *_ in rows], linked)
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), block=3)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found.collect()} == {
        a: (sum(a != b and linked(a, b) for b in want), want[a], want[a] == a) for a in want
    }


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    for found in (exact_groups(docs), near_duplicate_groups(docs), near_vectors(vectors)):
        assert found.collect() == []
