"""Whitening of vectors by exact second moments.

Vectors are quantised to whole numbers. For every dimension, and for the sum of every
two dimensions, Spark adds up squared centred values, in whole numbers that never
round. The variance of a sum is the two variances and twice the covariance, so
differences of variances give every covariance. Only these few sums reach the driver,
where the matrix is taken apart into its principal components.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.scratch import Scratch

#: Larger quantised entries than this count as not finite: their squares would outgrow the sums.
MAX_ENTRY = 1 << 40
_EXACT = 1 << 63


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of doubles; a null entry becomes NaN."""
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return entries.reshape(len(vectors), -1)


def _quantised(batches, scale: int, offset: int, dims: int):
    """Each batch's usable rows: their places, ids and whole-number vectors."""
    for batch in batches:
        ids, vectors = batch.column(0), batch.column(1)
        places = np.flatnonzero(pc.equal(pc.list_value_length(vectors), dims).fill_null(False))
        if not len(places):
            continue
        values = np.floor(_matrix(vectors.take(pa.array(places))) * scale)
        usable = (np.abs(values) < MAX_ENTRY).all(axis=1)  # false for NaN and infinity
        yield ids.take(pa.array(places[usable])), values[usable].astype(np.int64) + offset


def _safe(numbers: np.ndarray, largest: int) -> np.ndarray:
    """The numbers as they are if a result up to ``largest`` fits 64 bits, else unbounded ones."""
    return numbers if largest < _EXACT else numbers.astype(object)


def _size(numbers: np.ndarray) -> int:
    return int(np.abs(numbers).max(initial=0))


def _summed(rows: DataFrame) -> dict[tuple[int, int], int]:
    """Sums of the column ``part`` for each pair of dimensions: a number fixed by their count."""
    return {(a, b): int(total) for a, b, total in rows.groupBy("a", "b").agg(F.sum("part")).collect()}


def _parts(totals: dict[tuple[int, int], int]) -> pa.RecordBatch:
    a, b = zip(*totals)
    numbers = pa.array([Decimal(int(v)) for v in totals.values()], pa.decimal128(38, 0))
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), numbers], names=["a", "b", "part"])


_PARTS_SCHEMA = "a int, b int, part decimal(38,0)"


def _vectors(batches, dims: int):
    """Matrices of whole numbers from rows that hold them as bytes."""
    for batch in batches:
        if batch.num_rows:
            yield np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype="<i8").reshape(-1, dims)


def column_sums(vectors: DataFrame, dims: int) -> tuple[int, list[int]]:
    """How many vectors there are, and their sum in each dimension."""

    def add(batches):
        totals = dict.fromkeys([(d, d) for d in range(-1, dims)], 0)
        for x in _vectors(batches, dims):
            totals[-1, -1] += len(x)
            for d, total in enumerate(_safe(x, _size(x) * len(x)).sum(axis=0)):
                totals[d, d] += int(total)
        yield _parts(totals)

    found = _summed(vectors.mapInArrow(add, _PARTS_SCHEMA))
    return found[-1, -1], [found[d, d] for d in range(dims)]


def covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance matrix (divisor n), each entry rounded once from its exact value.

    Values are centred on the whole number next to the mean. What the mean is off from
    it is put right exactly at the end.
    """
    dims = len(sums)
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]

    def add(batches):
        totals = {(a, b): 0 for a in range(dims) for b in range(a, dims)}
        for x in _vectors(batches, dims):
            y = x - np.array(centre)
            y = _safe(y, 4 * _size(y) ** 2 * len(y)).T.copy()
            for a in range(dims):
                together = y[a:] + y[a]
                together[0] = y[a]
                for b, total in enumerate((together * together).sum(axis=1), start=a):
                    totals[a, b] += int(total)
        yield _parts(totals)

    squares = _summed(vectors.mapInArrow(add, _PARTS_SCHEMA))
    # n*n times the variance of each dimension and of each sum of two
    spread = {
        (a, b): n * total - (rest[a] if a == b else rest[a] + rest[b]) ** 2 for (a, b), total in squares.items()
    }
    out = np.empty((dims, dims))
    for (a, b), both in spread.items():
        exact = 2 * both if a == b else both - spread[a, a] - spread[b, b]
        out[a, b] = out[b, a] = exact / (2 * n * n)
    return out


def principal_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and their unit eigenvectors as columns, without those that are zero."""
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1], vectors[:, ::-1]
    real = values > max(values[0], 0) * len(values) * np.finfo(float).eps
    return values[real][:most], vectors[:, real][:, :most]


def _identity_error(vectors: DataFrame, n: int, sums: list[int], projection: np.ndarray) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, measured on them."""
    dims, k = projection.shape

    def add(batches):
        products, totals = np.zeros((k, k)), np.zeros(k)
        for x in _vectors(batches, dims):
            z = _centred(x, n, sums) @ projection
            products += z.T @ z
            totals += z.sum(axis=0)
        rows = np.column_stack([products, totals])
        a, b = np.indices(rows.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()), pa.array(b.ravel()), pa.array(rows.ravel())], names=["a", "b", "part"])

    found = np.zeros((k, k + 1))
    for a, b, total in vectors.mapInArrow(add, "a long, b long, part double").groupBy("a", "b").agg(F.sum("part")).collect():
        found[a, b] = total / n
    means = found[:, k]
    return float(np.abs(found[:, :k] - np.outer(means, means) - np.eye(k)).max())


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x - sums/n; the whole part of the mean is taken off first, so nothing cancels."""
    whole = np.array([s // n for s in sums])
    return (x - whole) - np.array([(s % n) / n for s in sums])


def whiten(
    embeddings: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    components: int = 16,
    scale: int = 64,
    offset: int = 1_000_000,
) -> DataFrame:
    """Every vector on the principal components, scaled to unit variance.

    An entry c counts as the whole number floor(scale*c) + offset. The components come
    from the distinct quantised vectors, each taken once, so copies carry no weight.
    Returns vec_id, n (distinct vectors), deviation (exact squared distance from the
    mean, times n*n), whitened (array of up to ``components`` doubles), explained (each
    component's share of the variance) and identity_error (how far the whitened
    distinct vectors' covariance is from the identity).

    Rows with a null vector, a null or non-finite entry, or one beyond ``MAX_ENTRY`` are
    left out. So are vectors whose length is not the most common one. Components without
    variance are left out: a table with one distinct vector has none, and its arrays are
    empty. An empty table gives an empty result. Null and repeated ids pass through.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    id_type = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, n bigint, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    common = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    dims = common["dims"] if common else 0

    def keys(batches):
        for _, x in _quantised(batches, scale, offset, dims):
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in x], pa.binary())], names=["x"])

    if dims:
        distinct = Scratch(spark, "whitening").save("distinct", rows.mapInArrow(keys, "x binary").distinct())
        n, sums = column_sums(distinct, dims)
    if not dims or not n:
        return spark.createDataFrame([], schema)
    matrix = covariance(distinct, n, sums)
    values, directions = principal_components(matrix, components)
    projection = directions / np.sqrt(values)
    explained = (values / np.trace(matrix)).tolist() if len(values) else []
    error = _identity_error(distinct, n, sums, projection) if len(values) else 0.0

    def project(batches):
        for ids, x in _quantised(batches, scale, offset, dims):
            z = _centred(x, n, sums) @ projection
            whole = np.array([s // n for s in sums])
            away = _safe(x - whole, n * (_size(x - whole) + 1)) * n - np.array([s % n for s in sums])
            away = _safe(away, dims * _size(away) ** 2)
            squares = [Decimal(int(v)) for v in (away * away).sum(axis=1)]
            ends = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(squares, pa.decimal128(38, 0)), pa.ListArray.from_arrays(pa.array(ends), pa.array(z.ravel()))],
                names=["vec_id", "deviation", "whitened"],
            )

    found = rows.mapInArrow(project, f"vec_id {id_type}, deviation decimal(38,0), whitened array<double>")
    return found.select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``embeddings`` table on its 16 main components, a row for each vector and component.

    A deviation too large for a long is null.
    """
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    by_component = found.select("*", F.posexplode("whitened").alias("at", "value"))
    return by_component.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"),
        "identity_error",
    )
