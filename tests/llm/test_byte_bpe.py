"""Ids equal those of the tiktoken library on whole texts, and decode to the same text."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from headway.llm.byte_bpe import Block, decode_texts, encode_texts, encoding, round_trip_documents

RANKS_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ENCODING = encoding(Path(RANKS_FILE).read_bytes())

pieces = st.one_of(st.characters(codec="utf-8"), st.sampled_from([" ", "  ", "\n", "\t", "\r\n", "\xa0", "\x1c", "'s", "'LL", "it", "Ab", "12", "é", "?!", "日本"]))


@settings(max_examples=500, deadline=None)
@given(st.lists(pieces, max_size=30).map("".join))
def test_words_encoded_alone_give_the_ids_of_the_whole_text(text):
    block = Block()
    block.add(1, text)
    words, lengths, positions = block.layout()
    assert lengths.tolist() == [len(positions)]
    assert "".join(words[k] for k in positions) == text
    assert [i for k in positions for i in ENCODING.encode_ordinary(words[k])] == ENCODING.encode_ordinary(text)


def test_encoded_texts_decode_to_themselves(spark):
    texts = ["It's  a test.\n\nA test, it is", "", None, " ", "\n", "x" * 5000, "déjà vu " * 3000, "It's  a test.\n\nA test, it is"]
    rows = [(k if k != 5 else None, text, "extra", 7) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, block int").repartition(3)
    for size in (10, 8_000_000):
        encoded = decode_texts(encode_texts(docs, RANKS_FILE, block_chars=size, part_chars=500), RANKS_FILE).collect()
        assert len(encoded) == len(rows)
        for row in encoded:
            whole = texts[5 if row.doc_id is None else row.doc_id] or ""
            ids = np.frombuffer(row.ids, "<u4").tolist()
            assert (ids, row.n_tokens, row.text) == (ENCODING.encode_ordinary(whole), len(ids), whole)


def test_an_empty_table_encodes_to_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(docs, RANKS_FILE).collect() == []


def test_documents_round_trip(spark, odd):
    import hashlib

    texts = dict(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect())
    rows = round_trip_documents(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = ENCODING.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
