"""Phrases whose words occur together more often than by themselves.

Almost all phrases of a corpus are rare, and there are more of them than words. So two
passes over the texts find the frequent ones:

1. Phrases are hashed into parts of similar size. For each part, the tasks' counts are
   merged into one Misra-Gries summary. It holds more counters than the part's
   occurrences divided by the wanted frequency, so no frequent phrase can be lost, though
   counts may be too low and some rare phrases stay.
2. The second pass counts the phrases that a summary kept, this time exactly and by
   their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.llm.scratch import Scratch
from headway.llm.text import mix64, slices, word_hashes

MAX_WORDS = 3
_STOP = " . "
_STOPS = str.maketrans(dict.fromkeys(",;:!?\n\x0b\x0c\r", "."))
_U = np.uint64
_BIT = np.array([128, 64, 32, 16, 8, 4, 2, 1], dtype=np.uint8)
#: Counters of a summary, as a multiple of those that keep every frequent phrase. More of them let fewer rare ones pass.
_ROOM = 4
#: Phrase hashes that a task gathers before it counts them.
_BLOCK = 6_000_000


def _marked(text: str) -> str:
    """The text with every character that ends a piece as a word of its own."""
    if text.isascii():
        return text.translate(_STOPS).replace(".", _STOP)
    for stop in ",;:!?\n\x0b\x0c\r":
        text = text.replace(stop, ".")
    return text.replace(".", _STOP)


def _stretches(texts: list[str], size: int) -> Iterator[str]:
    """Marked texts joined up to about ``size`` characters; longer ones cut where a piece ends."""
    held, length = [], 0
    for text in texts:
        text, start = _marked(text), 0
        while len(text) - start > size and (cut := text.find(_STOP, start + size)) >= 0:
            yield text[start:cut]
            start = cut
        held.append(text[start:])
        length += len(text) - start
        if length >= size:
            yield _STOP.join(held)
            held, length = [], 0
    if held:
        yield _STOP.join(held)


def _phrases(stretch: str, lang: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2 and 3 words: where the phrases of a stretch start, and their hashes."""
    words = word_hashes(stretch)
    is_word = words != word_hashes(".")[0]
    hashes = np.full(len(words), crc32(lang.encode()), dtype=np.uint64)
    inside, found = np.ones(len(words), dtype=bool), []
    for size in range(1, MAX_WORDS + 1):
        n = max(0, len(words) - size + 1)
        hashes = mix64(hashes[:n] * _U(0xD6E8FEB86659FD93) + words[size - 1 :])
        inside = inside[:n] & is_word[size - 1 :]
        starts = np.flatnonzero(inside)
        found.append((starts, hashes[starts]))
    return found


def _texts_by_lang(batches, size: int) -> Iterator[tuple[str, str]]:
    for batch in slices(batches):
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            for stretch in _stretches(texts, size):
                yield lang, stretch


def counted_parts(hashes: np.ndarray, part_bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each part's distinct keys in order and their counts; sorts ``hashes`` in place.

    The highest ``part_bits`` bits of a hash name its part, the next 32 the key in it. Only one
    part's keys are held beside the hashes.
    """
    hashes.sort()
    starts = np.array([part << (64 - part_bits) for part in range(1 << part_bits)], dtype=np.uint64)
    cuts = [*np.searchsorted(hashes, starts).tolist(), len(hashes)]
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            keys = (hashes[a:b] >> _U(32 - part_bits)).astype("<u4")
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            yield part, keys[first], np.diff(first, append=b - a).astype("<u4")


class Summary:
    """A mergeable Misra-Gries summary of counted keys.

    A key's counter is at most its true count and at least that minus ``lost``. With
    more counters than the total count divided by t, ``lost`` stays below t.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.empty(0, dtype=np.uint32), np.empty(0, dtype=np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._new.append((keys, counts))
        self._waiting += len(keys)
        if self._waiting > max(self.capacity, 1 << 20):
            self.merge()

    def merge(self) -> None:
        """Take in what waits; beyond its capacity, all counters fall by the same amount."""
        keys = np.concatenate([self.keys, *(k for k, _ in self._new)])
        counts = np.concatenate([self.counts, *(c for _, c in self._new)])
        self._new, self._waiting = [], 0
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first)
        over = len(self.keys) - self.capacity
        if over > 0:
            fall = int(np.partition(self.counts, over - 1)[over - 1])
            self.lost += fall
            left = self.counts > fall
            self.keys, self.counts = self.keys[left], self.counts[left] - fall

    def possible(self, least: int) -> np.ndarray:
        """Every key whose true count may be ``least`` or more."""
        self.merge()
        return self.keys[self.counts + self.lost >= least]


def _frequent_slots(texts: DataFrame, least: int, slot_bits: int, part_mass: int, stretch: int) -> bytes:
    """A bit for each hash slot: set where a phrase may occur ``least`` times or more.

    ``texts`` has lang and text. The bits have a fixed size, whatever the corpus.
    """
    mass = MAX_WORDS * (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 4
    part_bits = min(slot_bits - 3, max(0, (mass // part_mass).bit_length()))

    def count(batches):
        held, used = np.empty(_BLOCK, dtype=np.uint64), 0
        for lang, text in _texts_by_lang(batches, stretch):
            for _, hashes in _phrases(text, lang):
                while len(hashes):
                    taken = hashes[: _BLOCK - used]
                    held[used : used + len(taken)] = taken
                    used, hashes = used + len(taken), hashes[len(taken) :]
                    if used == _BLOCK:
                        yield summaries(held)
                        used = 0
        if used:
            yield summaries(held[:used])

    def summaries(hashes: np.ndarray) -> pa.RecordBatch:
        rows = {"part": [], "body": [], "mass": [], "size": [], "data": []}
        for part, keys, counts in counted_parts(hashes, part_bits):
            steps = np.diff(keys, prepend=np.uint32(0))
            planes = np.column_stack([steps, counts]).view(np.uint8).reshape(-1, 8).T
            data = pa.compress(planes.tobytes(), codec="zstd", asbytes=True)
            # A part's masses come before its counts, which need them.
            for body, value in ((False, None), (True, data)):
                for name, v in zip(rows, (part, body, int(counts.sum()), len(keys), value)):
                    rows[name].append(v)
        return pa.RecordBatch.from_pydict(rows, schema=schema)

    schema = pa.schema([("part", pa.int32()), ("body", pa.bool_()), ("mass", pa.int64()), ("size", pa.int64()), ("data", pa.binary())])
    slots_per_part = 1 << (slot_bits - part_bits)

    def merge(batches):
        part, mass, summary = None, 0, None

        def bits() -> pa.RecordBatch:
            slots = summary.possible(least) >> np.uint32(32 - slot_bits + part_bits)
            marks = np.zeros(slots_per_part // 8, dtype=np.uint8)
            np.bitwise_or.at(marks, slots >> np.uint32(3), _BIT[slots & np.uint32(7)])
            return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([marks.tobytes()])], names=["part", "bits"])

        for batch in batches:
            data = batch.column("data")
            for at, row in enumerate(batch.drop_columns("data").to_pylist()):
                if row["part"] != part:
                    if summary:
                        yield bits()
                    part, mass, summary = row["part"], 0, None
                if not row["body"]:
                    mass += row["mass"]
                    continue
                summary = summary or Summary(_ROOM * mass // least + 1)
                n = row["size"]
                raw = pa.decompress(data[at].as_buffer(), decompressed_size=8 * n, codec="zstd", asbytes=True)
                columns = np.frombuffer(raw, dtype=np.uint8).reshape(8, n).T.copy().view("<u4")
                summary.add(np.cumsum(columns[:, 0], dtype=np.uint32), columns[:, 1].astype(np.int64))
        if summary:
            yield bits()

    merged = (
        texts.mapInArrow(count, "part int, body boolean, mass long, size long, data binary")
        .repartition("part")
        .sortWithinPartitions("part", "body")
        .mapInArrow(merge, "part long, bits binary")
    )
    found = dict(merged.collect())  # 2**slot_bits bits in all
    nothing = bytes(slots_per_part // 8)
    return b"".join(bytes(found.get(part, nothing)) for part in range(1 << part_bits))


def frequent_phrases(
    docs: DataFrame,
    *,
    least: int = 10,
    text_col: str = "text",
    lang_col: str = "lang",
    slot_bits: int = 28,
    part_mass: int = 1 << 23,
    stretch: int = 1 << 20,
) -> DataFrame:
    """Exact counts of all phrases of 1 to 3 words that occur ``least`` times or more per lang.

    A-Z count as lower case. Phrases lie within pieces, which ``.,;:!?`` and line ends
    separate. Returns lang, phrase (words joined by single spaces), size (its words) and
    count. A row of size 0 has the number of all words of the lang. Null texts are empty,
    a null lang is ``und``. What the first pass keeps is marked in 2**slot_bits bits,
    which every task gets. With more frequent phrases than bits, more rare ones are
    counted; the result is the same.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_frequent_slots(texts, least, slot_bits, part_mass, stretch))

    def count(batches):
        slots = np.frombuffer(shared.value, dtype=np.uint8)
        held: dict[tuple[str, int], Counter] = {}
        for lang, text in _texts_by_lang(batches, stretch):
            words = np.array([*text.encode().lower().split(), b""], dtype=object)
            for size, (starts, hashes) in enumerate(_phrases(text, lang), start=1):
                if size == 1:
                    held.setdefault((lang, 0), Counter())[b""] += len(starts)
                at = hashes >> _U(64 - slot_bits)
                starts = starts[slots[at >> _U(3)] & _BIT[at & _U(7)] != 0]
                each = (words[starts + k].tolist() for k in range(size))
                held.setdefault((lang, size), Counter()).update(map(b" ".join, zip(*each)))
            if sum(map(len, held.values())) > 1_000_000:
                yield from rows(held)
                held = {}
        yield from rows(held)

    def rows(held):
        for (lang, size), counts in held.items():
            n = len(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n, pa.string()), pa.array(list(counts), pa.string()), pa.array([size] * n, pa.int32()), pa.array(list(counts.values()), pa.int64())],
                names=["lang", "phrase", "size", "count"],
            )

    found = texts.mapInArrow(count, "lang string, phrase string, size int, count long")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | (F.col("size") == 0))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000*a*a / (left*right)) in decimals of 38 digits, which hold counts up to 10**15."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def collocations(counts: DataFrame, *, top: int = 2000, least: int = 10, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of 2 and 3 words per lang by how much they hold together.

    ``counts`` has the columns and promises of ``frequent_phrases``. A phrase of count a is
    cut in two after one of its words, into parts with l and r occurrences, and scores
    a*a/(l*r) in millionths, rounded down, at the cut where that is least (the first of
    equals). A phrase goes if a longer one contains it and has ``covered_percent`` of its
    occurrences or more. Returns lang, rank, phrase, a, l, r, n (all words of the lang) and
    score; ties go by count, then by the phrase's bytes.
    """
    candidates = counts.where(f"size between 2 and {MAX_WORDS} and count >= {least}")
    words = F.split("phrase", " ")
    size = F.col("size")

    def part(first, length):
        return F.array_join(F.slice(words, first, length), " ")

    cuts = candidates.select(
        "lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), "size"
    ).select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, size - F.col("k")).alias("rest"))
    known = counts.where(f"size between 1 and {MAX_WORDS - 1}")
    for name, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(name), F.col("count").alias(count)), ["lang", name])
    scored = cuts.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = candidates.where("size > 2")
    inner = F.array_distinct(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1)))
    covers = longer.select("lang", F.explode(inner).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("covered"))
    kept = lowest.join(covers, ["lang", "phrase"], "left").where(f"covered is null or 100 * covered < {covered_percent} * a")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rows = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # Each slice of a lang keeps its own best first, so the last ranking sees few rows.
    slice_rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    best = rows.withColumn("rank", slice_rank).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("count").alias("n"))  # a row per lang
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language in the ``documents`` table."""
    counts = frequent_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return collocations(Scratch(spark, "collocations").save("counts", counts))
