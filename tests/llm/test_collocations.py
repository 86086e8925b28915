"""Phrase counts and scores against plain counting, on made-up texts with many repeats."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headway.llm.collocations import Summary, collocations, counted_parts, document_collocations, frequent_phrases


def count_plainly(rows) -> tuple[dict, Counter]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = "und" if lang is None else lang, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    return counts, totals


def rank_plainly(rows, least: int, top: int) -> set[tuple]:
    counts, totals = count_plainly(rows)
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in candidates.items():
            if any(100 * b >= 50 * a and len(q) > len(p) and p in (q[:-1], q[1:]) for q, b in candidates.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], start=1):
            out.add((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.fixture(scope="module")
def made_up():
    random = np.random.default_rng(5)
    words = ["the", "The", "of", "new", "york", "élan", "x1", "a\x1cb", "\U0001f600", "ﬀ", "san", "Marino"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ?! "]
    rows = []
    for k in range(300):
        picks = random.zipf(1.4, random.integers(0, 60)) % len(words)
        text = "".join(words[p] + marks[random.integers(len(marks))] for p in picks)
        rows.append((["en", "fr", None, ""][k % 4], text))
    return rows + [("en", None), ("de", ""), ("de", "..."), ("xx", "new york city " * 4000)] + [("en", "new york, san Marino")] * 40


@pytest.mark.parametrize("stretch,top", [(100, 2000), (1 << 20, 5)])
def test_ranking_equals_plain_counting(spark, made_up, stretch, top):
    docs = spark.createDataFrame([(*row, "extra", 1) for row in made_up], "lang string, text string, phrase string, a int").repartition(5)
    counts = frequent_phrases(docs, slot_bits=16, part_mass=5000, stretch=stretch)
    found = collocations(counts, top=top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == rank_plainly(made_up, 10, top)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 40), max_size=60), max_size=12), st.integers(1, 6))
def test_a_summary_never_loses_a_frequent_key(tasks, least):
    summary, true = Summary(sum(map(len, tasks)) // least + 1), Counter()
    for keys in tasks:
        true.update(keys)
        found, counts = np.unique(np.array(keys, dtype=np.uint32), return_counts=True)
        summary.add(found, counts)
        summary.merge()
    assert {k for k, f in true.items() if f >= least} <= set(summary.possible(least).tolist())
    assert summary.lost < least and len(summary.keys) <= summary.capacity


def test_scores_hold_counts_beyond_64_bits(spark):
    big = 3 * 10**12
    rows = [("en", "", 0, big), ("en", "a", 1, big), ("en", "b", 1, big - 1), ("en", "a b", 2, big - 2)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, size int, count long")
    (row,) = collocations(counts).collect()
    assert row.score == 1_000_000 * (big - 2) ** 2 // (big * (big - 1))


def test_an_empty_table_has_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(frequent_phrases(docs, slot_bits=10)).collect() == []


def test_documents_table(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("lang", "text").collect()
    assert set(map(tuple, document_collocations(spark, odd).collect())) == rank_plainly(rows, 10, 2000)


def test_counting_a_block_of_hashes_takes_less_memory_than_the_block():
    hashes = np.random.default_rng(2).integers(0, 1 << 64, 1 << 20, dtype=np.uint64)
    hashes[::3] = hashes[0]
    keys, times = np.unique(hashes >> np.uint64(28), return_counts=True)
    tracemalloc.start()
    try:
        found = [(part, len(keys), int(counts.max())) for part, keys, counts in counted_parts(hashes, 4)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < hashes.nbytes
    assert sum(size for _, size, _ in found) == len(keys)
    assert max(most for *_, most in found) == times.max()
