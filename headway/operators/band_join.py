"""Equi-join with a time band: keys equal and two instants less than a gap apart.

Spark has no range join; a plain equi-join on the keys compares every pair of rows
of a key, which grows with the square of a key's history. Here the time axis is cut
into buckets twice the gap wide. A right row lives in one bucket; a left row is
copied into its own bucket and the one neighbour its band can reach, so it meets
exactly the buckets that may hold a match. The join key becomes (keys, bucket) and
each candidate pair is produced once, so no de-duplication is needed. Work per key
then grows with the rows near each instant, not with the key's whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET = "_band_bucket"


def band_buckets(left_micros: Column, right_micros: Column, gap_micros: int) -> tuple[Column, Column]:
    """The buckets of a left and of a right instant, as arrays.

    Two instants less than the gap apart have exactly one bucket in common.
    """
    width = 2 * gap_micros
    own = F.floor(left_micros / width)
    # The band (t - gap, t + gap) spans one bucket width, so it reaches exactly one
    # neighbour: the previous bucket in the bucket's first half, else the next.
    neighbour = F.when(left_micros - own * width < gap_micros, own - 1).otherwise(own + 1)
    return F.array(own, neighbour), F.array(F.floor(right_micros / width))


def band_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    left_micros: str,
    right_micros: str,
    gap_micros: int,
    left_when: Column | None = None,
    right_when: Column | None = None,
) -> DataFrame:
    """Rows of ``left`` x ``right`` with equal keys and ``|right - left| < gap``.

    ``on`` pairs a left column with a right column; column names of the two sides
    must be distinct. The instants are epoch-microsecond longs; NULL keys or
    instants never match. The result has the columns of both sides.

    ``left_when`` / ``right_when`` keep only rows meeting a condition. They are
    applied inside the bucket generator rather than as filters, so when both
    sides are projections of one shared input, Spark cannot push them below that
    input and computes it (and its shuffle) once for both sides.
    """
    if gap_micros <= 0:
        raise ValueError("gap_micros must be positive")
    lt = F.col(left_micros)
    rt = F.col(right_micros)
    left_buckets, right_buckets = band_buckets(lt, rt, gap_micros)
    if left_when is not None:
        left_buckets = F.when(left_when, left_buckets).otherwise(F.array().cast("array<bigint>"))
    left_keyed = left.where(lt.isNotNull()).withColumn(_BUCKET, F.explode(left_buckets))
    # Generated like the left bucket, so the filters Spark infers from the join key
    # stay above the generator on both sides; two sides read from one shared input
    # then keep identical plans below it and Spark computes that input once.
    if right_when is not None:
        right_buckets = F.when(right_when, right_buckets).otherwise(F.array().cast("array<bigint>"))
    right_keyed = right.where(rt.isNotNull()).withColumn(_BUCKET, F.explode(right_buckets))

    for lcol, rcol in on:
        left_keyed = left_keyed.where(F.col(lcol).isNotNull())
        right_keyed = right_keyed.where(F.col(rcol).isNotNull())

    condition: Column = left_keyed[_BUCKET] == right_keyed[_BUCKET]
    for lcol, rcol in on:
        condition = condition & (left_keyed[lcol] == right_keyed[rcol])
    delta = right_keyed[right_micros] - left_keyed[left_micros]
    condition = condition & (delta > -gap_micros) & (delta < gap_micros)

    joined = left_keyed.join(right_keyed, condition, "inner")
    return joined.drop(left_keyed[_BUCKET]).drop(right_keyed[_BUCKET])
