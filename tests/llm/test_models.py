"""Models on small made-up texts: probabilities, held-out accuracy, odd rows."""

from __future__ import annotations

import itertools
import math
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.llm import toxicity
from headway.llm.language_id import identify_languages
from headway.llm.subword_lm import PieceLattice, hashed_fold, read_pieces, score_texts
from headway.llm.toxicity import score_toxicity, train_chain

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_the_lattice_sums_over_all_spellings():
    lattice = PieceLattice({b" a": 2.0, b" ab": 1.0, b"a": 1.0, b"b": 3.0, b"ba": 1.0, b"\n": 4.0})

    def brute(word: bytes) -> float:
        spelled, total = b" " + word, 0.0
        for cuts in itertools.product([0, 1], repeat=len(spelled) - 1):
            places = [0, *[k + 1 for k, cut in enumerate(cuts) if cut], len(spelled)]
            costs = [lattice.cost.get(spelled[a:b]) for a, b in zip(places, places[1:])]
            if None not in costs:
                total += math.exp(sum(costs) + lattice.cost[b"\n"])
        return math.log(total)

    for word in (b"a", b"ab", b"abab", b"aabba"):
        assert lattice.log_probability(word) == pytest.approx(brute(word))
        uses = Counter()
        for piece, times in lattice.uses(word):
            uses[piece] += times * len(piece)
        assert sum(uses.values()) == pytest.approx(len(word) + 1)


def test_text_scores_follow_their_definition(spark):
    random.seed(1)
    texts = {k: " ".join(random.choices(["The", "cat", "sat", "é", "mat."], k=k)) for k in range(30)} | {30: None, 31: "unseen words"}
    held = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    tokens = {k: [*(v or "").encode().lower().split(), b""] for k, v in texts.items()}
    counts = Counter(t for k, found in tokens.items() if not held[k] for t in found)
    total = sum(counts.values())
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = score_texts(docs, PIECES, hashed_fold("doc_id", 7, 2), frequent_words=3).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[r.doc_id])
        known = sum(counts[t] > 0 for t in tokens[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(tokens[r.doc_id]), known, total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_piece_weights_are_fitted_to_every_training_word(spark):
    """Forty thousand made-up words; the last text is held out."""
    random.seed(5)
    letters = "abcdefgh"
    known = sorted({"".join(random.choices(letters, k=random.randint(5, 9))) for _ in range(40_000)})
    unseen = ["".join(random.choices(letters, k=10)) for _ in range(20)]
    texts = [" ".join(known[k::50]) for k in range(50)] + [" ".join(unseen)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scored = score_texts(docs, PIECES, F.col("doc_id") == 50, fit_rounds=2).where("held_out").first()

    lattice = PieceLattice.from_order(read_pieces(PIECES))
    for _ in range(2):
        times = dict(zip(lattice.pieces, lattice.expected_uses([w.encode() for w in known])))
        times[b"\n"] += len(known)
        lattice = PieceLattice({p: n + 0.01 for p, n in times.items()})
    # Every known word occurs once, so the discount is 1 and all its weight goes to spellings.
    tokens, kinds = len(known) + 50, len(known) + 1
    spelled = sum(lattice.log_probability(w.encode()) / math.log(10) + math.log10(kinds / tokens) for w in unseen)
    assert scored.score == pytest.approx(spelled + math.log10((50 - 1) / tokens), abs=1e-6)


def test_languages_of_held_out_texts(spark):
    random.seed(2)
    parts = {"aa": ["the", "ing", "wh"], "bb": ["sch", "ung", "ä"], "cc": ["ción", "ll", "ue"]}
    rows = [(k, " ".join("".join(random.choices(parts[lang], k=3)) for _ in range(20)), lang)
            for k, lang in enumerate(random.choices(list(parts), k=150))]
    rows += [(200, None, "aa"), (201, "12 -- 3", "bb"), (202, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, hashed_fold("doc_id", 4, 2)).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[:150])
    assert [found[k].lang_pred for k in (200, 201, 202)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_on_texts_that_were_not_labelled(spark):
    """Mild insults stand for toxic words; everything else is made up."""
    random.seed(3)
    rows = []
    for k in range(600):
        text = random.choices([f"w{n}" for n in range(300)], k=40)
        if toxic := k % 5 == 0:
            text[3:6] = random.sample(["clown", "nitwit", "dunce", "blockhead"], 3)
        rows.append((k, " ".join(text), int(toxic)))
    docs = spark.createDataFrame([*rows, (700, None, 0), (701, "", 0)], "doc_id long, text string, rejected int")
    labels = spark.createDataFrame([(k, 1, t) for k, _, t in rows[:400]], "doc_id long, quality int, toxic int")
    categories = {"junk": "quality = 0", "toxic": "toxic = 1"}
    chain = train_chain(docs, labels, categories)
    found = score_toxicity(docs.drop("rejected"), chain, list(categories)).collect()
    assert {r.doc_id: r.rejected for r in found} == {k: bool(t) for k, _, t in rows} | {700: False, 701: False}
    untrained = score_toxicity(docs, train_chain(docs, labels.limit(0), categories), list(categories))
    assert not untrained.where(F.col("_rejected")).count()  # the input's own ``rejected`` stays
    assert untrained.select(*docs.columns).collect() == docs.collect()


def test_toxicity_trains_on_all_of_fifteen_thousand_labels(spark, monkeypatch):
    used = []
    monkeypatch.setattr(toxicity, "fit_chain", lambda rows, columns, counts, flags, marks: used.append(len(flags)))
    docs = spark.range(15_000).selectExpr("id as doc_id", "concat('text ', id) as text", "int(id % 5 = 0) as toxic")
    train_chain(docs, docs.select("doc_id", "toxic"), {"toxic": "toxic = 1"})
    assert used == [15_000]


def test_fitting_the_toxicity_chain_takes_little_more_memory_than_its_marks(monkeypatch):
    """A mark takes 8 bytes for its column and 8 for its value; the rest is for one block."""
    texts, each = 8_000, 100
    rng = np.random.default_rng(5)
    columns = rng.integers(0, 500, texts * each, dtype=np.int32)
    counts = np.ones(texts * each, dtype=np.int32)
    targets = rng.integers(0, 2, (texts, 2))
    monkeypatch.setattr(toxicity.fit_logistic, "__defaults__", (2.0, 2))  # two steps
    tracemalloc.start()
    chain = toxicity.fit_chain(np.full(texts, each), columns, counts, targets, [b"%d" % k for k in range(500)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(chain) == 2 and peak < 24 * len(columns)
