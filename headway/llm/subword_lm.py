"""Score texts with a subword lattice language model.

A word is either taken whole, with its discounted frequency in the training texts,
or spelled out in the pieces of an existing subword vocabulary. All spellings count:
a forward recursion over the word's lattice sums them in log space. The piece weights
start from the vocabulary's own order and are fitted to all training words.

Only distinct words are scored. The scores of the most frequent words go to every
task, all other words meet theirs in a join, so nothing that grows with the corpus
is held in one place.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.scratch import Scratch
from headway.llm.text import slices, words

#: Distinct words that a counting task holds before it passes their counts on.
_HELD_WORDS = 300_000
_STOP = b"\n"  # ends a spelling; no word holds it
#: Bytes of the words that are spelled at once, each as long as the longest of them.
_BLOCK_BYTES = 300_000


def read_pieces(model_file: str) -> list[bytes]:
    """The pieces of a SentencePiece vocabulary as bytes, most useful first.

    A leading space marks a piece that starts a word; single bytes spell what no
    other piece covers.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = []
    for k in range(model.get_piece_size()):
        if model.is_byte(k):
            pieces.append(bytes([int(model.id_to_piece(k)[3:5], 16)]))
        elif not model.is_control(k) and not model.is_unknown(k):
            pieces.append(model.id_to_piece(k).replace("▁", " ").encode())
    return list(dict.fromkeys(pieces))


class PieceLattice:
    """Log probabilities of words as the sum over all their spellings in pieces.

    A spelling starts with one piece that has a leading space, goes on with pieces
    that have none, and stops. Both kinds of choice are distributions, so the word
    probabilities add up to at most one.

    Many words are spelled at once: words of similar length form a block, whose bytes
    lie in one array, first bytes of all words first. Place ``k * words + i`` is the one
    after ``k`` bytes of word ``i``, so a piece leads from one place to another.
    """

    def __init__(self, weights: dict[bytes, float]):
        first = sum(w for p, w in weights.items() if p[:1] == b" ")
        later = sum(weights.values()) - first
        self.cost = {p: math.log(w / (first if p[:1] == b" " else later)) for p, w in weights.items()}
        self.pieces, self.costs = list(self.cost), np.array(list(self.cost.values()))
        # Beginnings of pieces, numbered from 1 by length, so that the steps to them ascend.
        begun = {p[:k] for p in weights if _STOP not in p for k in range(1, len(p) + 1)}
        begun = {p: k for k, p in enumerate(sorted(begun, key=lambda p: (len(p), p)), 1)} | {b"": 0}
        self.steps = np.array([begun[p[:-1]] * 256 + p[-1] for p in begun if p])
        self.piece_at = np.array([-1] * len(begun))
        self.piece_at[[begun[p] for p in self.pieces if p in begun]] = [k for k, p in enumerate(self.pieces) if p in begun]

    @classmethod
    def from_order(cls, pieces: list[bytes]) -> PieceLattice:
        """Weights that fall with a piece's place in the vocabulary, as word ranks do."""
        weights = {p: 1 / (k + 10) for k, p in enumerate(pieces)}
        return cls(weights | {b" ": weights.get(b" ", 1e-3), _STOP: 1.0})

    def _edges(self, data: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece in a block of ``n`` words: its places before and after, and its number."""
        start = here = np.flatnonzero(data != _STOP[0])
        begun, found = np.zeros(len(here), dtype=np.int64), []
        while len(here):
            step = begun * 256 + data[here]
            at = np.searchsorted(self.steps, step)
            on = np.flatnonzero(self.steps.take(at, mode="clip") == step)
            start, here, begun = start[on], here[on] + n, at[on] + 1
            piece = self.piece_at[begun]
            whole = np.flatnonzero(piece >= 0)
            found.append((start[whole], here[whole], piece[whole]))
        start, end, piece = map(np.concatenate, zip(*found))
        order = np.argsort(end, kind="stable")
        return start[order], end[order], piece[order]

    def _forward(self, words: list[bytes]) -> Iterator[tuple]:
        """By block: its words' numbers and last places, the log weights up to every place, and the edges."""
        lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        while len(order):
            n = max(1, np.searchsorted(lengths[order] * np.arange(1, len(order) + 1), _BLOCK_BYTES, "right"))
            block, order = order[:n], order[n:]
            size = lengths[block]
            data = np.full((n, size[-1] + 1), _STOP[0], dtype=np.uint8)
            spelled = b"".join([b" " + words[k] for k in block])
            data[np.arange(size[-1] + 1) < size[:, None]] = np.frombuffer(spelled, dtype=np.uint8)
            start, end, piece = self._edges(data.T.ravel(), n)
            cost, upto = self.costs[piece], np.full(data.size, -np.inf)
            upto[:n] = 0.0
            bounds = np.searchsorted(end, np.arange(1, size[-1] + 2) * n)
            for low, high in zip(bounds, bounds[1:]):
                if low < high:
                    first = np.flatnonzero(np.diff(end[low:high], prepend=-1))
                    ways = upto[start[low:high]] + cost[low:high]
                    upto[end[low:high][first]] = np.logaddexp.reduceat(ways, first)
            yield block, size * n + np.arange(n), upto, (start, end, piece, cost, bounds)

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        found = np.empty(len(words))
        for block, last, upto, _ in self._forward(words):
            found[block] = upto[last]
        return found + self.cost[_STOP]

    def log_probability(self, word: bytes) -> float:
        return float(self.log_probabilities([word])[0])

    def expected_uses(self, words: list[bytes]) -> np.ndarray:
        """How often each of ``pieces`` is expected in the words' spellings, in all."""
        total = np.zeros(len(self.pieces))
        for block, last, upto, (start, end, piece, cost, bounds) in self._forward(words):
            after = np.full(len(upto), -np.inf)
            after[last] = 0.0
            for low, high in zip(bounds[-2::-1], bounds[:0:-1]):
                # Pieces that end at one place start at different ones.
                begin = start[low:high]
                after[begin] = np.logaddexp(after[begin], cost[low:high] + after[end[low:high]])
            whole = np.where(np.isfinite(upto[last]), upto[last], 0.0)
            times = np.exp(upto[start] + cost + after[end] - whole[start % len(block)])
            total += np.bincount(piece, times, len(total))
        return total

    def uses(self, word: bytes) -> Iterator[tuple[bytes, float]]:
        """The pieces in the word's spellings, and how often each is expected."""
        times = self.expected_uses([word])
        return ((self.pieces[k], float(times[k])) for k in np.flatnonzero(times))


def _count(batches):
    """Counts of words by task: word, all, trained. The empty word ends each text."""
    schema = pa.schema([("word", pa.string()), ("seen", pa.int64()), ("trained", pa.int64())])

    def rows(seen, trained):
        names = list(seen)
        columns = [[n.decode() for n in names], list(seen.values()), [trained[n] for n in names]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    seen, trained = Counter(), Counter()
    for batch in slices(batches):
        for text, held_out in zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist()):
            found = words(text)
            found.append(b"")
            seen.update(found)
            if not held_out:
                trained.update(found)
            if len(seen) > _HELD_WORDS:
                yield rows(seen, trained)
                seen, trained = Counter(), Counter()
    yield rows(seen, trained)


def _fit_pieces(vocabulary: DataFrame, lattice: PieceLattice, rounds: int) -> PieceLattice:
    """Expectation maximisation on all distinct training words."""
    trained = vocabulary.where("trained > 0 and word != ''").select("word")
    for _ in range(rounds):
        found = trained.mapInArrow(_expected(lattice), "piece binary, times double")
        times = found.groupBy("piece").agg(F.sum("times")).collect()  # at most one row per piece
        weights = {bytes(piece): n for piece, n in times}
        lattice = PieceLattice({p: weights.get(p, 0.0) + 0.01 for p in lattice.cost})
    return lattice


def _expected(lattice: PieceLattice):
    """A task that sums how often words are expected to use each piece."""

    def expected(batches):
        total, stops = np.zeros(len(lattice.pieces)), 0
        for batch in batches:
            total += lattice.expected_uses([w.encode() for w in batch.column("word").to_pylist()])
            stops += batch.num_rows
        total[lattice.pieces.index(_STOP)] += stops
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lattice.pieces[k] for k in used], pa.binary()), pa.array(total[used])], names=["piece", "times"]
        )

    return expected


def _score_words(vocabulary: DataFrame, lattice: PieceLattice, totals) -> DataFrame:
    """For each distinct word its base and model log10 probabilities, and if it is known."""
    tokens, kinds = totals["tokens"] or 0, totals["kinds"] or 0
    once, twice = totals["once"] or 0, totals["twice"] or 0
    discount = once / (once + 2 * twice) if once else 0.5
    spelled = discount * kinds / tokens if tokens else 1.0

    def score(batches):
        for batch in batches:
            found, counts = batch.column("word").to_pylist(), batch.column("trained").to_numpy()
            base = np.log10((counts + 1) / (tokens + kinds + 1))
            with np.errstate(divide="ignore"):
                whole = np.log(np.where(counts > 0, counts - discount, 0.0) / max(1, tokens))
            spelling = lattice.log_probabilities([w.encode() for w in found]) + math.log(spelled)
            scores = np.logaddexp(whole, spelling) / math.log(10)
            for end in [k for k, word in enumerate(found) if not word]:
                scores[end] = whole[end] / math.log(10) if np.isfinite(whole[end]) else base[end]
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(counts > 0), pa.array(base), pa.array(scores)],
                names=["word", "known", "base", "score"],
            )

    return vocabulary.select("word", "trained").mapInArrow(score, "word string, known boolean, base double, score double")


def _text_sums(frequent):
    """Each text's sums over frequent words, and a row for each of its other words."""
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("word", pa.string()), ("times", pa.int64()),
                        ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])

    def sums(batches):
        scores = frequent.value
        for batch in slices(batches):
            out = [[] for _ in schema]
            for doc_id, text, held_out in zip(*[c.to_pylist() for c in batch.columns]):
                tokens = known = 0
                base = score = 0.0
                found = Counter(words(text))
                found[b""] = 1
                for word, times in found.items():
                    at = scores.get(word)
                    if at is None:
                        for column, value in zip(out, (doc_id, held_out, word.decode(), times, None, None, None)):
                            column.append(value)
                    else:
                        tokens += times
                        known += times * at[0]
                        base += times * at[1]
                        score += times * at[2]
                for column, value in zip(out, (doc_id, held_out, None, tokens, known, base, score)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, schema.types)], schema=schema)

    return sums


def score_texts(
    docs: DataFrame,
    pieces_file: str,
    held_out: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_words: int = 200_000,
    fit_rounds: int = 7,
) -> DataFrame:
    """The log10 probability of every text under a model of the texts not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    Tokens are the words, with A-Z in lower case, and one end per text. ``base_score``
    is that of a word model with one added to each count; ``score`` is the lattice
    model's. Null and empty texts consist of their end. Rows that repeat an id are
    one text that repeats. ``frequent_words`` bounds what every task holds. Ids must
    not be null; without training texts every word counts as unknown.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "subword_lm")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), held_out.alias("held_out")
    )
    counted = texts.mapInArrow(_count, "word string, seen long, trained long").groupBy("word")
    vocabulary = scratch.save("vocabulary", counted.agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained")))
    totals = vocabulary.agg(
        F.sum("trained").alias("tokens"), F.expr("count_if(trained > 0)").alias("kinds"),
        F.expr("count_if(trained = 1)").alias("once"), F.expr("count_if(trained = 2)").alias("twice"),
    ).first()
    lattice = PieceLattice.from_order(read_pieces(pieces_file))
    lattice = _fit_pieces(vocabulary, lattice, fit_rounds)
    scored = scratch.save("scored", _score_words(vocabulary, lattice, totals))
    top = vocabulary.orderBy(F.desc("seen"), "word").limit(frequent_words).select("word")
    head = {w.encode(): (int(k), b, s) for w, k, b, s in scored.join(top, "word", "left_semi").collect()}
    columns = "doc_id long, held_out boolean, word string, times long, known long, base double, score double"
    sums = scratch.save("sums", texts.mapInArrow(_text_sums(spark.sparkContext.broadcast(head)), columns))
    rare = sums.where("word is not null").select("doc_id", "held_out", "word", "times").join(scored, "word")
    rare = rare.select(
        "doc_id", "held_out", "times", (F.col("times") * F.col("known").cast("long")).alias("known"),
        (F.col("times") * F.col("base")).alias("base"), (F.col("times") * F.col("score")).alias("score"),
    )
    return (
        sums.where("word is null").drop("word").unionByName(rare)
        .groupBy("doc_id", "held_out")
        .agg(
            F.sum("times").alias("n_tokens"), F.sum("known").alias("n_known"),
            F.lit(totals["tokens"] or 0).cast("long").alias("train_tokens"),
            F.sum("base").alias("base_score"), F.sum("score").alias("score"),
        )
    )


def hashed_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % folds == fold


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text of the ``documents`` table scored, a seventh of them held out.

    The subword vocabulary is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, pieces, hashed_fold("doc_id", 7, 2))
