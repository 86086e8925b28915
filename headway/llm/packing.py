"""Token ids of whole documents, packed into fixed-length training sequences.

A document longer than a sequence is cut into pieces; nothing else is. Pieces are
placed one by one: each goes to the open sequence that it fills best. Open sequences
are found through a bit set keyed by free space, and their number is fixed: when it
is reached, the fullest one closes.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.scratch import Scratch
from headway.llm.text import slices

#: Words whose ids a worker remembers, half of them since their last use.
_REMEMBERED_WORDS = 300_000
_MARKS = string.punctuation.encode()
#: First byte of the combining marks that join with ASCII letters.
_COMBINING = b"\xcc"
#: Latin letters up to U+024F in UTF-8, but for the dotted capital I, whose dot comes off in lower case.
_LATIN = re.compile(
    rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|\xc4[\x80-\xaf\xb1-\xbf]|[\xc5-\xc8][\x80-\xbf]|\xc9[\x80-\x8f])+"
)


class WordTokenizer:
    """Token ids of texts for a lower-casing tokenizer that drops white space.

    Such a tokenizer never joins text across white space, so the ids of a text are
    those of its words in a row, and each distinct word is encoded once. It must not join
    Latin letters with the ASCII marks after them either: a word of letters is encoded once,
    whatever marks close it.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per Spark task
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        # How the merges spell each letter beyond ASCII; some tokenizers write its bytes as letters.
        spell = getattr(self._tokenizer.pre_tokenizer, "pre_tokenize_str", lambda letter: [(letter, None)])
        self._letters = {k: "".join(part for part, _ in spell(chr(k))) for k in range(0xC0, 0x2C80) if chr(k).isalpha()}
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        split = [_small(text or "").split() for text in texts]
        self._learn(set().union(*split))
        known = self._known
        for words in split:
            yield b"".join([known[w] for w in words])

    def _learn(self, words: set[bytes]) -> None:
        """Make all ``words`` known. Words in use outlive a full memory, others are forgotten."""
        missing = words - self._known.keys()
        if len(self._known) + len(missing) > _REMEMBERED_WORDS // 2:
            self._older, self._known, missing = self._known, {}, words
        known, older = self._known, self._older
        known.update((w, older[w]) for w in missing & older.keys())

        other, closed, merge = set(), [], self._tokenizer.model.tokenize
        for w in missing - older.keys():
            stem = w.rstrip(_MARKS)
            if not stem.isalpha() and not _LATIN.fullmatch(stem):
                other.add(w)
                continue
            ids = known.get(stem) or older.get(stem)
            if not ids:
                # Latin words need neither normalising nor splitting, only the merges.
                plain = stem.decode().lower().translate(self._letters)
                known[stem] = ids = _packed([token.id for token in merge(plain)])
            if len(stem) < len(w):
                closed.append((w, ids, w[len(stem) :]))
        other.update({marks for _, _, marks in closed} - known.keys())
        batch = list(other)
        encoded = self._tokenizer.encode_batch_fast([w.decode() for w in batch], add_special_tokens=False)
        known.update((w, _packed(e.ids)) for w, e in zip(batch, encoded))
        known.update((w, ids + known[marks]) for w, ids, marks in closed)


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, with the words that earlier tasks have taught it."""
    return WordTokenizer(definition)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _small(text: str) -> bytes:
    """The text in UTF-8 with A-Z in lower case, unless that could change its ids.

    Some letters join with a combining mark only in lower case, such as j with a caron.
    """
    data = text.encode()
    return data if _COMBINING in data else data.lower()


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's ids followed by ``end_id``, in pieces of up to ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and
    ids (little-endian unsigned 32-bit numbers). A null or empty text is one piece
    with ``end_id`` alone. ``tokenizer_file`` must define a tokenizer that
    works as ``WordTokenizer`` says; it is read once and sent to the tasks. Null and
    repeated ids pass through.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end, step = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def pieces(batches):
        tokenizer = _worker_tokenizer(shared.value)
        for batch in slices(batches):
            out = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
            doc_ids = batch.column(0).to_pylist()
            for doc_id, ids in zip(doc_ids, tokenizer.encode(batch.column(1).to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    for name, value in zip(out, (doc_id, piece, at // 4, len(part) // 4, part)):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids binary"
    )


class OpenSequences:
    """A bounded number of partly filled sequences, found by their free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit s is set while a sequence with s free places is open
        self.open = self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the sequence that it fills best: its number and offset."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            space, sequence = self.capacity, self.opened
            self.opened += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space

    def _take(self, space: int) -> int:
        held = self.by_space[space]
        sequence = held.pop()
        if not held:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence


def pack_best_fit(
    pieces: DataFrame,
    *,
    capacity: int = 4096,
    open_sequences: int = 65_536,
    pieces_per_task: int = 50_000,
) -> DataFrame:
    """Add to each piece the sequence that holds it and its offset there.

    Needs the columns doc_id, piece and length (1 to ``capacity``); all columns stay.
    Every task packs about ``pieces_per_task`` pieces on its own, longest first, so
    the last, partly filled sequences of a task are few against those it fills. No
    task gathers its pieces: they are placed as they stream by. An empty table gives
    an empty result.
    """
    pieces = Scratch(pieces.sparkSession, "packing").save("pieces", pieces)
    tasks = max(1, -(-pieces.count() // pieces_per_task))
    schema = f"{pieces._jdf.schema().toDDL()}, sequence_id bigint, offset bigint"

    def place(batches):
        sequences = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            at = [sequences.place(n) for n in batch.column("length").to_pylist()]
            ids = pa.array([first + sequence for sequence, _ in at], pa.int64())
            offsets = pa.array([offset for _, offset in at], pa.int64())
            columns = [*batch.columns, ids, offsets]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "sequence_id", "offset"])

    return (
        pieces.repartition(tasks, F.xxhash64("doc_id", "piece"))
        .sortWithinPartitions(F.desc("length"), "doc_id", "piece")
        .mapInArrow(place, schema)
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 4096 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR. The
    ids themselves are replaced by their CRC-32, which is enough to check them.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_best_fit(digests)
