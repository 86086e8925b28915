"""Language identification by the nearest of several centroids per language.

A text is the TF-IDF vector of its hashed byte pairs and triples, scaled to length
one. Each language has a few centroids, found by clustering labelled texts, because
one language holds several kinds of text. The nearest centroid by cosine names the
language; a text farther from it than nearly all training texts is marked.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.mixing import uniform
from headway.llm.scratch import Scratch
from headway.llm.subword_lm import hashed_fold
from headway.llm.text import slices

_BITS = 12  # each n-gram length has 2**12 features
FEATURES = 2 << _BITS
_LETTER = re.compile(r"[^\W\d_]")
_PLAIN = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the text's hashed byte pairs and triples; ASCII non-letters are spaces."""
    squeezed = b" ".join(text.lower().encode().translate(_PLAIN).split())
    data = np.frombuffer(b" " + squeezed + b" ", dtype=np.uint8).astype(np.uint32)
    pairs = data[:-1] << np.uint32(8) | data[1:]
    triples = pairs[:-1] << np.uint32(8) | data[2:]
    counts = [
        np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS), minlength=1 << _BITS)
        for grams in (pairs, triples)
    ]
    return np.concatenate(counts)


def vectors(texts: list[str], idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length one, a row per text."""
    out = np.array([ngram_counts(text) for text in texts], dtype=np.float32).reshape(-1, FEATURES)
    np.log1p(out, out=out)
    out *= idf
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def cluster(points: np.ndarray, clusters: int, seed: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids, and each one's distance that 99 % stay within."""
    random = np.random.default_rng(seed)
    centroids = points[random.choice(len(points), min(clusters, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.array([points[nearest == k].sum(axis=0) for k in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centroids)
    close = points @ centroids.T
    nearest, best = close.argmax(axis=1), close.max(axis=1)
    reach = [np.quantile(best[nearest == k], 0.01) if (nearest == k).any() else 1.0 for k in range(len(centroids))]
    return centroids, np.array(reach)


def _document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts; ``texts`` has one column."""

    def count(batches):
        total, seen = np.zeros(FEATURES, dtype=np.int64), 0
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                total += ngram_counts(text) > 0
                seen += 1
        found = np.append(total, seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["feature", "texts"])

    rows = texts.mapInArrow(count, "feature long, texts long").groupBy("feature").agg(F.sum("texts")).collect()
    found = np.zeros(FEATURES + 1, dtype=np.int64)
    for feature, n in rows:
        found[feature] = n
    return found[:-1], int(found[-1])


def identify_languages(
    docs: DataFrame,
    held_out: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    clusters: int = 4,
    sample: int = 1000,
    seed: int = 3,
) -> DataFrame:
    """The language of every whole text, learned from labelled texts not held out.

    Returns doc_id, held_out, lang_pred, score (cosine to the nearest centroid, 0 to
    1) and far (beyond that centroid's usual reach, so the answer is doubtful).
    ``lang_pred`` is ``und`` with score 0 for null texts and texts without a letter,
    and for all texts if nothing is labelled. Feature weights come from all training
    texts; centroids from about ``sample`` texts per language, chosen by a hash. Null
    and repeated ids pass through.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), held_out.alias("held_out")
    )
    labelled = texts.where("not held_out and lang is not null and text is not null")
    frequencies, seen = _document_frequencies(labelled.select("text"))
    idf = np.log((1 + seen) / (1 + frequencies)).astype(np.float32) + 1
    sizes = Scratch(spark, "language_id").save("sizes", labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("texts")))
    chosen = labelled.join(sizes, "lang").where(uniform(seed, F.col("doc_id")) * F.col("texts") < sample)

    def fit(key, group):
        found, reach = cluster(vectors(group["text"].tolist(), idf), clusters, seed)
        return pd.DataFrame({"lang": key[0], "centroid": [c.tolist() for c in found], "reach": reach})

    model = chosen.select("lang", "text").groupBy("lang").applyInPandas(fit, "lang string, centroid array<float>, reach double")
    learned = model.orderBy("lang", F.desc("reach")).collect()  # a few centroids per language
    names = [row["lang"] for row in learned]
    centroids = np.array([row["centroid"] for row in learned], dtype=np.float32).reshape(-1, FEATURES)
    reach = np.array([row["reach"] for row in learned])
    shared = spark.sparkContext.broadcast((names, centroids, reach, idf))

    def predict(batches):
        names, centroids, reach, idf = shared.value
        for batch in slices(batches):
            found = batch.column(2).to_pylist()
            langs, scores, far = ["und"] * len(found), np.zeros(len(found)), np.zeros(len(found), dtype=bool)
            known = [k for k, text in enumerate(found) if names and text and _LETTER.search(text)]
            for at in range(0, len(known), 256):
                places = known[at : at + 256]
                close = vectors([found[k] for k in places], idf) @ centroids.T
                best = close.argmax(axis=1)
                scores[places] = np.clip(close.max(axis=1), 0, 1)
                far[places] = scores[places] < reach[best]
                for k, nearest in zip(places, best):
                    langs[k] = names[nearest]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(langs), pa.array(scores), pa.array(far)],
                names=["doc_id", "held_out", "lang_pred", "score", "far"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, held_out boolean, lang_pred string, score double, far boolean"
    return texts.select("doc_id", "held_out", "text").mapInArrow(predict, schema)


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every text of the ``documents`` table, a quarter held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify_languages(docs, hashed_fold("doc_id", 4, 2))
