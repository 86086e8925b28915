"""Find toxic documents with a classifier chain.

The chain predicts categories of unwanted text one after the other. Each category has
a linear model over the text's telling words and word beginnings, and over the
probabilities of all earlier categories. Those probabilities are out-of-fold
predictions while a later model is trained, so it learns how far to trust them.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.mixing import uniform
from headway.llm.scratch import Scratch
from headway.llm.text import free_name, slices

_PUNCTUATION = string.punctuation.encode()
_REMEMBERED_WORDS = 200_000


def word_marks(word: bytes) -> list[bytes]:
    """The features of a word: itself, its first 4, 5 and 6 bytes, its closing marks."""
    core = word.strip(_PUNCTUATION)
    marks = [core] if core else []
    marks += [core[:n] + b"*" for n in (4, 5, 6) if len(core) >= n]
    closing = word[len(word.rstrip(_PUNCTUATION)) :]
    return marks + ([b"*" + closing] if closing else [])


def text_marks(text: str | None) -> Counter:
    """How many distinct words of the text have each feature."""
    distinct = set((text or "").lower().encode().split())
    return Counter(mark for word in distinct for mark in word_marks(word))


@dataclass
class Link:
    """One category's linear model: weights of marks and of earlier probabilities."""

    marks: dict[bytes, float]
    earlier: np.ndarray
    bias: float


@dataclass
class MarkTable:
    """The marks of many texts, text after text, in blocks small enough for a processor's cache.

    Text ``k`` has ``sizes[k]`` marks. Passes over the table need memory for one block only.
    """

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def blocks(self, first: int, last: int, texts: int = 256) -> list[tuple[slice, slice]]:
        """The texts from ``first`` to before ``last`` and where their marks are, by block."""
        ends = np.append(0, np.cumsum(self.sizes))
        cuts = [*range(first, last, texts), last]
        return [(slice(a, b), slice(ends[a], ends[b])) for a, b in zip(cuts, cuts[1:])]

    def sums(self, texts: slice, marks: slice, weights: np.ndarray) -> np.ndarray:
        """The weighted sum of each text's values."""
        sizes = self.sizes[texts]
        filled = sizes > 0
        found = np.zeros(len(sizes))
        if filled.any():
            starts = (np.cumsum(sizes) - sizes)[filled]
            found[filled] = np.add.reduceat(self.values[marks] * weights[self.columns[marks]], starts)
        return found


def _probability(raw):
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_logistic(table: MarkTable, earlier, target, blocks, width: int, penalty: float = 2.0, steps: int = 300):
    """Weights and bias of a ridge logistic regression on the texts of ``blocks``, by Adam.

    The first ``width`` weights are those of marks, the others those of ``earlier``.
    """
    weights, bias = np.zeros(width + earlier.shape[1]), 0.0
    mean, square = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        slope = np.append(penalty * weights, 0.0)
        for texts, marks in blocks:
            raw = table.sums(texts, marks, weights) + earlier[texts] @ weights[width:] + bias
            error = _probability(raw) - target[texts]
            pull = table.values[marks] * np.repeat(error, table.sizes[texts])
            slope[:width] += np.bincount(table.columns[marks], weights=pull, minlength=width)
            slope[width:-1] += error @ earlier[texts]
            slope[-1] += error.sum()
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def fit_chain(sizes, columns, counts, targets: np.ndarray, telling: list[bytes], folds: int = 3) -> list[Link]:
    """Fit a model per column of ``targets``, feeding each the earlier categories.

    The marks of all texts follow one another, ``sizes`` of them for each text: the mark
    ``telling[columns[i]]`` is in ``counts[i]`` words. A fold is a run of texts, so they
    should be in no telling order.
    """
    table, width = MarkTable(sizes, columns.astype(np.intp), np.log1p(counts)), len(telling)
    earlier = np.zeros((len(targets), 0))
    cuts = [-(-len(targets) * k // folds) for k in range(folds + 1)]
    chain = []
    for target in targets.T.astype(float):
        unseen = np.zeros(len(targets))
        for first, last in zip(cuts, cuts[1:]):
            others = table.blocks(0, first) + table.blocks(last, len(targets))
            weights, bias = fit_logistic(table, earlier, target, others, width)
            for texts, marks in table.blocks(first, last):
                raw = table.sums(texts, marks, weights) + earlier[texts] @ weights[width:] + bias
                unseen[texts] = _probability(raw)
        weights, bias = fit_logistic(table, earlier, target, table.blocks(0, len(targets)), width)
        marks = {m: w for m, w in zip(telling, weights) if abs(w) > 1e-3}
        chain.append(Link(marks, weights[width:], bias))
        earlier = np.column_stack([earlier, unseen])
    return chain


def chain_probabilities(chain: list[Link], marks: Counter) -> list[float]:
    """The text's probability of every category, in the chain's order."""
    found: list[float] = []
    for link in chain:
        raw = link.bias + sum(np.log1p(n) * link.marks[m] for m, n in marks.items() if m in link.marks)
        raw += float(link.earlier @ np.array(found)) if found else 0.0
        found.append(float(1 / (1 + np.exp(-np.clip(raw, -30, 30)))))
    return found


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: dict[str, str],
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample: int = 20_000,
    telling: int = 2_000,
    seed: int = 11,
) -> list[Link]:
    """Fit the chain on about ``sample`` labelled texts, chosen by a hash of their id.

    ``categories`` maps a category to an SQL condition over ``labels``, in chain
    order. Rows whose condition is null for any category are not used, and equal texts
    count once. ``telling`` marks per category are kept: those whose frequency
    departs most from chance. Without usable labels the chain is empty.
    """
    spark = docs.sparkSession
    names = [f"_category_{k}" for k in range(len(categories))]
    marked = labels.select(
        F.col(id_col).alias("_id"), *[F.expr(c).cast("int").alias(n) for n, c in zip(names, categories.values())]
    ).dropna()
    share = sample / max(1, marked.count())
    chosen = F.broadcast(marked.where(uniform(seed, F.col("_id")) < share))  # about ``sample`` short rows
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(chosen, "_id")
    texts = Scratch(spark, "toxicity").save("sample", texts.drop("_id").where("_text is not null").dropDuplicates(["_text"]))

    def count(batches):
        total: dict[bytes, np.ndarray] = {}
        for batch in slices(batches):
            flags = np.array([[1, *row] for row in zip(*[batch.column(n).to_pylist() for n in names])])
            for text, flag in zip(batch.column("_text").to_pylist(), flags):
                for mark in text_marks(text):
                    total[mark] = total.get(mark, 0) + flag
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.binary()), pa.array([v.tolist() for v in total.values()], pa.list_(pa.int64()))],
            names=["mark", "texts"],
        )

    size, *with_category = texts.agg(F.count(F.lit(1)), *[F.sum(n) for n in names]).first()
    if not size:
        return []
    counted = texts.mapInArrow(count, "mark binary, texts array<long>").groupBy("mark")
    counted = counted.agg(*[F.sum(F.col("texts")[k]).alias(f"n{k}") for k in range(len(names) + 1)]).where("n0 > 2")
    counted = Scratch(spark, "toxicity").save("marks", counted)
    chosen_marks: dict[bytes, None] = {}
    for k, total in enumerate(with_category, 1):
        expected = F.col("n0") * (total / size)
        surprise = F.abs(F.col(f"n{k}") - expected) / F.sqrt(expected + 1)
        rows = counted.where(surprise > 4).orderBy(F.desc(surprise), "mark").limit(telling).collect()
        chosen_marks.update((bytes(row["mark"]), None) for row in rows)
    place = {mark: k for k, mark in enumerate(chosen_marks)}

    def found(batches):
        for batch in slices(batches):
            columns, counts = [], []
            for text in batch.column("_text").to_pylist():
                marks = {place[m]: n for m, n in text_marks(text).items() if m in place}
                columns.append(np.array(list(marks), dtype=np.int32).tobytes())
                counts.append(np.array(list(marks.values()), dtype=np.int32).tobytes())
            flags = pa.array(list(zip(*[batch.column(n).to_pylist() for n in names])), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(columns), pa.array(counts), flags], names=["columns", "counts", "flags"])

    used = texts.mapInArrow(found, "columns binary, counts binary, flags array<long>").collect()  # at most the sample
    used = [row for fold in range(3) for row in used[fold::3]]
    columns, counts = (np.frombuffer(b"".join([row[k] for row in used]), dtype=np.int32) for k in (0, 1))
    sizes, flags = np.array([len(row["columns"]) // 4 for row in used]), np.array([row["flags"] for row in used])
    del used  # as large as the arrays made from it
    return fit_chain(sizes, columns, counts, flags, list(chosen_marks))


def score_toxicity(
    docs: DataFrame,
    chain: list[Link],
    categories: list[str],
    *,
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``p_<category>`` for every category and, last, ``rejected`` from the last one.

    All columns and rows stay; a new column whose name is taken gets an underscore before it. Null and empty texts have probability 0 everywhere, as
    has every text if the chain is empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        links = shared.value
        wanted = set().union(*[link.marks for link in links])
        seen: set[bytes] = set()
        telling: dict[bytes, list[bytes]] = {}
        telling_words: set[bytes] = set()
        for batch in texts:
            out = []
            for text in batch:
                distinct = set((text or "").lower().encode().split())
                for word in distinct - seen:
                    if own := [m for m in word_marks(word) if m in wanted]:
                        telling[word] = own
                        telling_words.add(word)
                marks = Counter([m for word in distinct & telling_words for m in telling[word]])
                out.append(chain_probabilities(links, marks) if links and distinct else [0.0] * len(categories))
                seen |= distinct
                if len(seen) > _REMEMBERED_WORDS:
                    seen, telling, telling_words = set(), {}, set()
            yield pd.Series(out)

    scores = F.pandas_udf(score, "array<double>")
    found = free_name(docs.columns, "_scores")
    scored = docs.withColumn(found, scores(F.col(text_col)))
    added = [F.col(found)[k].alias(free_name(docs.columns, f"p_{name}")) for k, name in enumerate(categories)]
    rejected = (F.col(found)[len(categories) - 1] >= threshold).alias(free_name(docs.columns, "rejected"))
    return scored.select(*docs.columns, *added, rejected)


#: Junk first: what makes a text junk also makes its words less telling.
CATEGORIES = {"junk": "quality = 0", "toxic": "toxic = 1"}


def flag_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junk and toxicity probabilities of every text of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    chain = train_chain(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), CATEGORIES)
    return score_toxicity(docs.select("doc_id", "text"), chain, list(CATEGORIES)).drop("text")
