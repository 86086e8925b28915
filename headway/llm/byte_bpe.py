"""Byte-level BPE: token ids of whole texts, and the texts back from their ids.

A split pattern cuts a text into words (with their leading space), numbers, signs and
white space, and each of these is encoded alone. So a word's ids never depend on its
text, and each distinct word of the whole corpus is encoded once:

1. Texts are cut up in blocks of some megabytes. A block lists its distinct words, and
   its texts become positions in that list, most frequent words first.
2. The lists are shuffled by word: each is cut into parts by a hash, and a task encodes
   the distinct words of one part of all blocks. However frequent, a word is one entry
   per block.
3. The ids go back to their blocks, where they take the words' places in the texts.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from functools import lru_cache
from hashlib import blake2b
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.blocks import map_groups
from headway.llm.text import slices

#: How the vocabularies that this module reads cut up a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD = regex.compile(PATTERN)

# Unicode white space but for the plain space; then all runs that are not one plain space.
_OTHER_SPACE = r"\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_GAP = re.compile(f"([{_OTHER_SPACE}][ {_OTHER_SPACE}]*| [ {_OTHER_SPACE}]+)")


class _Chunks(dict):
    """Numbers of the text chunks between spaces; a new chunk is split by the pattern."""

    def __init__(self, lead: str, words: dict[str, int], chunk_words: array, chunk_sizes: array):
        super().__init__()
        self.lead, self.words, self.chunk_words, self.chunk_sizes = lead, words, chunk_words, chunk_sizes

    def __missing__(self, chunk: str) -> int:
        words = self.words
        found = [words.setdefault(w, len(words)) for w in _WORD.findall(self.lead + chunk)]
        self.chunk_words.extend(found)
        self.chunk_sizes.append(len(found))
        self[chunk] = len(self.chunk_sizes) - 1
        return self[chunk]


class Block:
    """Some texts as positions in a list of their distinct words."""

    def __init__(self, task: int = 0, number: int = 0) -> None:
        self.number = number
        self.words: dict[str, int] = {}
        self.chunk_words, self.chunk_sizes = array("i"), array("i")  # of all chunks in a row
        self.bare, self.spaced = (_Chunks(lead, self.words, self.chunk_words, self.chunk_sizes) for lead in ("", " "))
        self.texts: list[np.ndarray] = []
        self.doc_ids: list = []
        self.size = 0
        self.digest = blake2b(f"{task} {number} ".encode(), digest_size=8)

    def add(self, doc_id, text: str) -> None:
        """Take in a text.

        The pattern never joins what stands before a space to what follows, so chunks
        between single spaces are looked up whole. In a longer run of white space, the
        last character stands apart if text follows: a space then leads the next word.
        """
        found: list[int] = []
        parts = _GAP.split(text)
        lead = False
        for at in range(0, len(parts), 2):
            first, *others = parts[at].split(" ")
            if lead:
                found.append(self.spaced[first])
            elif first:
                found.append(self.bare[first])
            found.extend(map(self.spaced.__getitem__, others))
            if at + 1 == len(parts):
                break
            gap = parts[at + 1]
            if at + 3 == len(parts) and not parts[at + 2]:
                found.append(self.bare[gap])
                break
            lead = gap[-1] == " "
            if len(gap) > 1:
                found.append(self.bare[gap[:-1]])
            if not lead:
                found.append(self.bare[gap[-1]])
        self.texts.append(np.array(found, dtype=np.int32))
        self.doc_ids.append(doc_id)
        self.size += len(text)
        self.digest.update(f"{doc_id} {len(text)} {text}".encode())

    def layout(self) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The distinct words by falling frequency, words per text, and all texts' positions in a row."""
        flat, sizes = np.array(self.chunk_words), np.array(self.chunk_sizes, dtype=np.int64)
        starts = np.cumsum(sizes) - sizes
        chunks = np.concatenate(self.texts) if self.texts else np.empty(0, dtype=np.int32)
        ends = np.concatenate([[0], np.cumsum(sizes[chunks])])
        at = np.arange(ends[-1]) + np.repeat(starts[chunks] - ends[:-1], sizes[chunks])
        positions = flat[at]
        order = np.argsort(-np.bincount(positions, minlength=len(self.words)), kind="stable")
        rank = np.empty(len(order), dtype="<u4")
        rank[order] = np.arange(len(order))
        words = list(self.words)
        lengths = np.diff(ends[np.cumsum([0, *map(len, self.texts)])])
        return [words[k] for k in order], lengths, rank[positions]


def _packed(numbers: np.ndarray) -> bytes:
    """Small unsigned numbers in few bytes: 7 bits of each, then 7 more of those that go on ..."""
    planes, left = [], numbers.astype(np.uint32)
    while len(left):
        more = left > 127
        planes.append((left & 127).astype(np.uint8) | more.astype(np.uint8) << 7)
        left = left[more] >> 7
    raw = b"".join(plane.tobytes() for plane in planes)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    raw = pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    planes, numbers = np.frombuffer(raw, dtype=np.uint8), np.zeros(count, dtype=np.uint32)
    at, start, shift = np.arange(count), 0, 0
    while len(at):
        plane = planes[start : start + len(at)]
        numbers[at] |= (plane & 127).astype(np.uint32) << np.uint32(shift)
        start, shift, at = start + len(at), shift + 7, at[plane > 127]
    return numbers


def _packed_list(items: list[bytes]) -> tuple[bytes, bytes]:
    """The lengths of byte strings, and the strings in a row."""
    sizes = np.fromiter(map(len, items), dtype=np.int64, count=len(items))
    return _packed(sizes), pa.compress(b"".join(items), codec="zstd", asbytes=True)


def _unpacked_list(sizes: bytes, data: bytes, count: int) -> list[bytes]:
    ends = np.cumsum(_unpacked(sizes, count), dtype=np.int64).tolist()
    raw = pa.decompress(data, decompressed_size=ends[-1], codec="zstd", asbytes=True)
    return [raw[a:b] for a, b in zip([0, *ends], ends)]


class _WordIds(dict):
    """The packed ids of words, each encoded when it is first asked for."""

    def __init__(self, ranks: bytes):
        super().__init__()
        self.encode = encoding(ranks).encode_ordinary

    def __missing__(self, word: bytes) -> bytes:
        self[word] = np.array(self.encode(word.decode()), dtype="<u4").tobytes()
        return self[word]


@lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> tuple[bytes, ...]:
    """The bytes of every token id, from a rank file: a base64 token and its id per line."""
    table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    return tuple(table.get(k, b"") for k in range(max(table) + 1))


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file, without special tokens."""
    merges = {token: k for k, token in enumerate(token_bytes(ranks)) if token}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def encode_texts(
    docs: DataFrame,
    ranks_file: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_chars: int = 8_000_000,
    part_chars: int = 16_000_000,
) -> DataFrame:
    """Every whole text's token ids, as if its text were encoded in one go.

    Returns doc_id, n_tokens and ids (little-endian unsigned 32-bit numbers), a row for
    each row of ``docs``. Null and empty texts have no ids; null and repeated doc_ids
    pass through; other columns are ignored. ``ranks_file`` is read once and sent to the
    tasks. A task holds one block: ``block_chars`` characters, or one longer text. Words
    are hashed into a part for every ``part_chars`` characters of the corpus.

    A block is named by a digest of its texts. If Spark repeats a lost task and ``docs``
    returns its rows in another order, which files never do, the job stops with an error
    instead of mixing two versions of a block.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_chars

    list_schema = "block long, part long, count long, sizes binary, data binary"
    layout_schema = f"doc_ids array<{id_type}>, lengths array<bigint>, positions binary, parts binary"

    def rows(block: Block, schema: pa.Schema):
        words, lengths, positions = block.layout()
        words = [word.encode() for word in words]
        part_of = np.fromiter(map(crc32, words), dtype=np.int64, count=len(words)) % parts
        order = np.argsort(part_of, kind="stable")
        cuts = np.flatnonzero(np.diff(part_of[order], prepend=-1, append=-1)).tolist()
        number = int.from_bytes(block.digest.digest(), "little", signed=True)
        layout = {"doc_ids": block.doc_ids, "lengths": lengths, "positions": _packed(positions), "parts": _packed(part_of)}
        # The layout passes through the task of any one part, and is not a list of words.
        found = [{"block": number, "part": number % parts, "count": len(words), **layout}]
        for a, b in zip(cuts, cuts[1:]):
            sizes, data = _packed_list([words[k] for k in order[a:b]])
            found.append({"block": number, "part": part_of[order[a]], "count": b - a, "sizes": sizes, "data": data})
        yield pa.RecordBatch.from_pylist(found, schema=schema)

    def cut_up(batches):
        task = TaskContext.get().partitionId()
        block = Block(task)
        for batch in slices(batches):
            schema = pa.schema(
                [("block", pa.int64()), ("part", pa.int64()), ("count", pa.int64()), ("sizes", pa.binary()), ("data", pa.binary()),
                 ("doc_ids", pa.list_(batch.schema[0].type)), ("lengths", pa.list_(pa.int64())), ("positions", pa.binary()), ("parts", pa.binary())]
            )
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                block.add(doc_id, text)
                if block.size >= block_chars:
                    yield from rows(block, schema)
                    block = Block(task, block.number + 1)
        if block.texts:
            yield from rows(block, schema)

    def encode(batches):
        part, known = None, None
        for batch in batches:
            for at, is_list in enumerate(batch.column("data").is_valid().to_pylist()):
                if not is_list:
                    yield batch.slice(at, 1)
                    continue
                (row,) = batch.slice(at, 1).to_pylist()
                if row["part"] != part:
                    part, known = row["part"], _WordIds(shared.value)
                words = _unpacked_list(row["sizes"], row["data"], row["count"])
                row["sizes"], row["data"] = _packed_list([known[word] for word in words])
                yield pa.RecordBatch.from_pylist([row], schema=batch.schema)

    encoded = (
        texts.mapInArrow(cut_up, f"{list_schema}, {layout_schema}")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(encode, f"{list_schema}, {layout_schema}")
    )

    def reassemble(group: pa.Table) -> pa.RecordBatch:
        lists = group.filter(group["data"].is_valid()).select(["part", "count", "sizes", "data"]).sort_by("part")
        layouts = group.filter(group["data"].is_null()).to_pylist()
        if len(layouts) != 1 or sum(lists["count"].to_pylist()) != layouts[0]["count"]:
            raise RuntimeError("the texts came in another order when a task was repeated; write them to a table first")
        layout = layouts[0]
        places = np.argsort(_unpacked(layout["parts"], layout["count"]), kind="stable")
        word_ids, start = np.empty(layout["count"], dtype=object), 0
        for row in lists.to_pylist():
            end = start + row["count"]
            word_ids[places[start:end]] = _unpacked_list(row["sizes"], row["data"], row["count"])
            start = end
        positions = _unpacked(layout["positions"], sum(layout["lengths"]))
        ends = np.cumsum([0, *layout["lengths"]]).tolist()
        found = [b"".join(word_ids[positions[a:b]].tolist()) for a, b in zip(ends, ends[1:])]
        doc_ids = pa.array(layout["doc_ids"], group.schema.field("doc_ids").type.value_type)
        return pa.RecordBatch.from_arrays([doc_ids, pa.array(found, pa.binary())], names=["doc_id", "ids"])

    ids = map_groups(encoded, "block", reassemble, f"doc_id {id_type}, ids binary")
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode_ids(ids: bytes, table: tuple[bytes, ...]) -> bytes:
    """The text bytes of packed token ids, looked up in the table of ``token_bytes``."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def decode_texts(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """The rows of ``encode_texts`` with ``text``, decoded from their ids.

    Each task joins the ids to the token-byte table, which is as long as the
    vocabulary. Bytes that are no UTF-8, as in ids cut inside a character, become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def decode(batches):
        table = token_bytes(shared.value)
        for batch in slices(batches):
            texts = [decode_ids(ids, table).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, f"{encoded._jdf.schema().toDDL()}, text string")


def round_trip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode the ``documents`` table; digests of the ids and of the decoded bytes.

    The vocabulary is ``byte_bpe_multi_50k.tiktoken`` in the folder named by
    TOKENIZER_DIR. Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256.
    """
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks_file)
    shared = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())

    def digest(batches):
        table = token_bytes(shared.value)
        decimal = [b"%d" % k for k in range(len(table))]
        for batch in slices(batches):
            ids_digests, text_digests = [], []
            for ids in batch.column("ids").to_pylist():
                numbers = np.frombuffer(ids, dtype="<u4").tolist()
                ids_digests.append(hashlib.sha256(b",".join(map(decimal.__getitem__, numbers))).hexdigest())
                text_digests.append(hashlib.sha256(decode_ids(ids, table)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_tokens"), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
