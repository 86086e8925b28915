"""Token ids equal the tokenizer's own; packed sequences are whole, gapless and few."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from headway.llm import packing
from headway.llm.packing import OpenSequences, WordTokenizer, pack_best_fit, token_pieces

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DEFINITION = open(TOKENIZER_FILE, encoding="utf-8").read()
WORDS, WHOLE = WordTokenizer(DEFINITION), Tokenizer.from_str(DEFINITION)


def direct(text: str | None) -> list[int]:
    return WHOLE.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \t\n'sABz,.é́\x1c ")), max_size=40))
def test_word_by_word_ids_are_those_of_the_whole_text(text):
    (ids,) = WORDS.encode([text])
    assert np.frombuffer(ids, "<u4").tolist() == direct(text)


def test_each_letter_and_mark_keeps_its_ids_in_any_company():
    letters = [chr(k) for k in [*range(33, 0x370), *range(0x1E00, 0x1F00)]]
    texts = [f"{c} {c}. a{c} A{c}.. {c}{c}! {c}a, a{c}'s {c}' J{c}" for c in letters] + ["J\u030c \u0130. X\u0130... \xac \xac'"]
    found = WordTokenizer(DEFINITION).encode(texts)
    assert [np.frombuffer(ids, dtype="<u4").tolist() for ids in found] == [direct(text) for text in texts]


def test_a_word_of_letters_is_encoded_once_for_all_closing_marks(monkeypatch):
    tokenizer, seen = WordTokenizer(DEFINITION), []

    class Spy:
        model = tokenizer._tokenizer.model

        def encode_batch_fast(self, words, **options):
            seen.extend(words)
            return Tokenizer.from_str(DEFINITION).encode_batch_fast(words, **options)

    monkeypatch.setattr(tokenizer, "_tokenizer", Spy())
    list(tokenizer.encode(["élan élan. élan, Élan! élan..."]))
    assert sorted(seen) == ["!", ",", ".", "..."]


def test_ids_stay_right_when_the_memory_is_full(monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED_WORDS", 12)
    tokenizer = WordTokenizer(DEFINITION)
    texts = ["The house, the House! (the) 'salt' isn't", "a b c d e f g h", "House. the, x1 <|endoftext|>, 's, it's.", "THE; HOUSE'. the"]
    for text in texts * 3:
        (ids,) = tokenizer.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == direct(text)


def test_pieces_and_places_rebuild_every_document(spark):
    texts = {1: "Some words, and more.", 2: "", 3: None, 4: "long text " * 40, 5: "Some words, and more.", 6: "x" * 5000}
    docs = spark.createDataFrame([(k, v, "extra") for k, v in texts.items()], "doc_id long, text string, length string")
    rows = pack_best_fit(token_pieces(docs, TOKENIZER_FILE, capacity=16), capacity=16).collect()
    rebuilt, used = defaultdict(list), defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.length) == (len(rebuilt[row.doc_id]), len(ids))
        rebuilt[row.doc_id] += ids
        used[row.sequence_id].append((row.offset, row.length))
    assert rebuilt == {k: [*direct(v), 1] for k, v in texts.items()}
    for places in used.values():
        assert [at for at, _ in sorted(places)] == np.cumsum([0, *[n for _, n in sorted(places)]])[:-1].tolist()
        assert sum(n for _, n in places) <= 16
    assert len(used) == -(-sum(r.length for r in rows) // 16)


def test_a_full_set_of_open_sequences_closes_the_fullest():
    sequences = OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 8, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6)]
    assert sequences.place(2) == (2, 8)


def test_an_empty_table_packs_to_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_best_fit(token_pieces(docs, TOKENIZER_FILE)).collect() == []
