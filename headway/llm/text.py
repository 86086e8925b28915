"""Words and word shingles of whole texts, as arrays that numpy can hash at once.

A word is a run of bytes other than the six ASCII white-space characters, after
lower-casing A-Z. ``bytes.split()`` and ``bytes.lower()`` do exactly that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_U = np.uint64
_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few whole texts are held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with as many underscores before it as it takes to clash with no column."""
    used = {column.lower() for column in taken}
    while name.lower() in used:
        name = f"_{name}"
    return name


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; no words for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(33))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def _grow_powers(n: int) -> None:
    """Keep the powers of the hash base, and of its inverse mod 2**64, up to ``n``."""
    global _powers, _inverse_powers
    if len(_powers) > n:
        return
    size = 1 << max(12, int(n).bit_length())
    inverse = _U(pow(int(_BASE), -1, 1 << 64))
    _powers = np.concatenate([[_U(1)], np.full(size, _BASE)]).cumprod(dtype=np.uint64)
    _inverse_powers = np.concatenate([[_U(1)], np.full(size, inverse)]).cumprod(dtype=np.uint64)


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word of the text, in order.

    Each word's polynomial in a fixed odd base is read off one running sum over the
    text's bytes, so the cost is a few array passes whatever the number of words.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    _grow_powers(len(data) + 1)
    space = np.empty(len(data) + 2, dtype=bool)
    space[0] = space[-1] = True
    np.take(_SPACE, data, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + _U(1)) * _powers[: len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * _inverse_powers[starts])


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words.

    A text with fewer words is one shingle, its whole word sequence; a text without
    words has an empty set.
    """
    hashed = word_hashes(text)
    if not len(hashed):
        return hashed
    width = min(size, len(hashed))
    runs = np.full(len(hashed) - width + 1, _U(width))
    for k in range(width):
        runs = runs * _U(0xD6E8FEB86659FD93) + hashed[k : k + len(runs)]
        runs ^= runs >> _U(32)
    return np.unique(mix64(runs))


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets without repeats."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))
