"""From raw documents to packed training sequences, in stages.

Each stage takes all documents that the one before kept, and its result is written
before the next one reads it. ``run`` applies them to the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.exact_dedup import exact_groups
from headway.llm.minhash_dedup import near_duplicate_groups
from headway.llm.mixing import mix_sources
from headway.llm.packing import pack_best_fit, token_pieces
from headway.llm.scratch import Scratch
from headway.llm.toxicity import CATEGORIES, score_toxicity, train_chain


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the toxicity chain, trained on ``labels``, does not reject."""
    chain = train_chain(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), CATEGORIES)
    scored = score_toxicity(docs, chain, list(CATEGORIES))
    rejected = scored.columns[-1]
    return scored.where(~F.col(rejected)).select(*docs.columns)


def _without_copies(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents that their group keeps. Rows without an id cannot be named and stay."""
    copies = groups.where("not kept and doc_id is not null").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without_copies(docs, exact_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, on five-word shingles."""
    return _without_copies(docs, near_duplicate_groups(docs))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents repeated to their sources' target weights, in random order."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids with their places in sequences of 4096 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_best_fit(token_pieces(docs, tokenizer_file))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table; returns the packed pieces."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.save(name, stage(spark, docs, data_dir))
    return docs
