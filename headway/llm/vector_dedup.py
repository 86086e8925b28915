"""Near-duplicate vectors: p-stable hashing for candidates, exact cosine for links.

Random Gaussian projections of a unit vector, cut into steps, put vectors that are
close in Euclidean distance into the same bucket of at least one of several tables.
Inside a bucket the cosine of each pair is computed in double precision. Vectors are
compared only within their label.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.blocks import map_groups
from headway.llm.components import connected_components
from headway.llm.scratch import Scratch
from headway.llm.text import mix64

_U = np.uint64


@lru_cache(maxsize=8)
def _projections(dims: int, count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([seed, dims])
    return random.standard_normal((dims, count)), random.random(count)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaling by the largest part first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def same_step(distance: float, step: float) -> float:
    """The chance that a random projection puts two points so far apart into one step."""
    ratio = step / distance
    return math.erf(ratio / math.sqrt(2)) - (1 - math.exp(-(ratio**2) / 2)) * math.sqrt(2 / math.pi) / ratio


def table_sizes(rows: int, min_cosine: float, step: float, missed: float, strangers: float) -> tuple[int, int]:
    """How many tables to hash into, and projections for each.

    A vector meets ``strangers`` unrelated ones in a table on average, however many
    ``rows`` there are. Then as many tables are taken as it needs for a pair at
    ``min_cosine`` to share none with a chance of ``missed``.
    """
    near = same_step(math.sqrt(max(2 - 2 * min_cosine, 1e-9)), step)
    unrelated = same_step(math.sqrt(2), step)
    projections = max(1, math.ceil(math.log(max(rows, 1) / strangers) / -math.log(unrelated)))
    return math.ceil(math.log(missed) / math.log1p(-(near**projections))), projections


def bucket_keys(units: np.ndarray, tables: int, projections: int, step: float, seed: int) -> np.ndarray:
    """For each unit vector its bucket in every table, as a 64-bit number."""
    directions, shifts = _projections(units.shape[1], tables * projections, seed)
    cells = np.floor(units @ directions / step + shifts).astype(np.int64).astype(np.uint64)
    cells = cells.reshape(len(units), tables, projections)
    keys = np.broadcast_to(np.arange(1, tables + 1, dtype=np.uint64), cells.shape[:2])
    for k in range(projections):
        keys = mix64(keys * _U(0x9E3779B97F4A7C15) + cells[:, :, k])
    return keys


def _hashed(tables: int, projections: int, step: float, seed: int):
    """A task that adds the bucket keys to rows of rep and vector."""

    def add(batches):
        for batch in batches:
            rows = batch.column("vector").to_pylist()
            keys: list = [None] * len(rows)
            by_size: dict[int, list[int]] = {}
            for at, row in enumerate(rows):
                by_size.setdefault(len(row), []).append(at)
            for places in by_size.values():
                found = bucket_keys(
                    unit(np.array([rows[at] for at in places])), tables, projections, step, seed
                )
                for at, row_keys in zip(places, found.view(np.int64)):
                    keys[at] = row_keys
            columns = [*batch.columns, pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "keys"])

    return add


def _compare(min_cosine: float, tables: int):
    """Links between the two blocks of a group that no earlier table has shown.

    Each vector gets the number of rows it links with, and one link to the smallest
    member of every part that the new links connect, not one row per pair.
    """

    def compare(group: pa.Table) -> pa.RecordBatch | None:
        if group.num_rows < 2:
            return None
        reps = group["rep"].to_numpy()
        copies = group["copies"].to_numpy()
        side = group["side"].to_numpy()
        table = group["table"][0].as_py()
        units = unit(group["vector"].combine_chunks().flatten().to_numpy().reshape(len(reps), -1))
        keys = group["keys"].combine_chunks().flatten().to_numpy().reshape(len(reps), tables)
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        alone = not len(right)
        if alone:
            right = left
        linked = units[left] @ units[right].T >= min_cosine
        if alone:
            np.fill_diagonal(linked, False)
        for earlier in range(table):
            linked &= keys[left, earlier][:, None] != keys[right, earlier][None, :]
        if not linked.any():
            return None
        links = np.zeros(len(reps), dtype=np.int64)
        links[left] = linked @ copies[right]
        if not alone:
            links[right] = linked.T @ copies[left]
        smallest = _smallest_reached(reps, left, right, linked)
        found = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(reps[found]), pa.array(smallest[found]), pa.array(links[found])],
            names=["rep", "near", "links"],
        )

    return compare


def _smallest_reached(reps, left, right, linked) -> np.ndarray:
    """For each member the smallest id that it reaches through the block's links."""
    smallest = reps.copy()
    while True:
        before = smallest.copy()
        for a, b, hit in ((left, right, linked), (right, left, linked.T)):
            for at in np.flatnonzero(hit.any(axis=1)):
                near = b[hit[at]]
                low = min(smallest[a[at]], smallest[near].min())
                smallest[near] = np.minimum(smallest[near], low)
                smallest[a[at]] = low
        if np.array_equal(before, smallest):
            return smallest


def near_vectors(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.98,
    missed: float = 4e-6,
    strangers: float = 0.05,
    step: float = 1.5,
    block: int = 1000,
    seed: int = 5,
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    ``n_links`` counts the other rows with the same label and a cosine of at least
    ``min_cosine``; ``component_id`` is the smallest id reachable over such links.
    A pair at ``min_cosine`` is missed with a chance of ``missed``, and closer pairs less
    often. The hash tables grow finer with the rows of the largest label, so that a vector
    is compared with about as many others at every size (see ``table_sizes``).

    Rows link with nothing if their label or vector is null, or if the vector is
    empty, all zero, or has a null or non-finite part. Vectors of different lengths
    never link. Equal vectors are compared once and counted as often as they occur.
    Ids must be unique and not null. A bucket of any size is compared in blocks of at
    most ``block`` vectors a side.
    """
    scratch = Scratch(vectors.sparkSession, "near_vectors")
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    usable = F.col("label").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    ) & F.exists("vector", lambda x: x != 0)
    distinct = (
        rows.where(usable)
        .groupBy("label", "vector")
        .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    )
    distinct = scratch.save("distinct", distinct)
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    tables, projections = table_sizes(largest, min_cosine, step, missed, strangers)
    hashed = distinct.select("rep", "vector").mapInArrow(
        _hashed(tables, projections, step, seed), "rep long, vector array<double>, keys array<long>"
    )
    hashed = scratch.save("hashed", hashed.join(distinct.drop("vector"), "rep"))
    placed = hashed.select("rep", "label", F.size("vector").alias("dims"), F.posexplode("keys").alias("table", "key"))
    placed = placed.select("rep", "table", F.xxhash64("label", "dims", "table", "key").alias("bucket"))
    members = placed.join(_new_buckets(placed), "bucket").join(hashed.select("rep", "copies", "vector", "keys"), "rep")
    found = map_groups(
        _block_pairs(members, block), "pair", _compare(min_cosine, tables), "rep long, near long, links long"
    )
    found = scratch.save("found", found)
    counts = found.groupBy("rep").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("rep", "near"), scratch, "parts")
    answers = (
        distinct.join(counts, "rep", "left")
        .join(parts.withColumnRenamed("node", "rep"), "rep", "left")
        .select(
            F.col("label").alias("_label"),
            F.col("vector").alias("_vector"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    answers = scratch.save("answers", answers)
    same = (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    return rows.join(answers, same, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def _new_buckets(placed: DataFrame) -> DataFrame:
    """Buckets of several vectors, with their number of ``members``.

    Near copies share most tables. Where a bucket has the very members of one in an
    earlier table, all its pairs were compared there, so only the earliest is returned.
    """
    rep = F.col("rep")
    crowded = (
        placed.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.bit_xor(F.xxhash64(rep)).alias("these"),
            F.bit_xor(F.xxhash64(rep, F.lit(1))).alias("vectors"),
            F.min("table").alias("table"),
        )
        .where("members > 1")
    )
    earliest = F.min(F.struct("table", "bucket"))["bucket"].alias("bucket")
    return crowded.groupBy("members", "these", "vectors").agg(earliest).select("bucket", "members")


def _block_pairs(members: DataFrame, block: int) -> DataFrame:
    """Copy each member to every pair of blocks of its bucket that it takes part in.

    ``side`` is 0 for the first block of a pair and 1 for the second; a block paired
    with itself has side 0 only.
    """
    blocks = F.ceil(F.col("members") / block).cast("int")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    return (
        members.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("side", F.when(F.col("own") <= F.col("other"), 0).otherwise(1))
        .withColumn("pair", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")))
        .select("pair", "side", "table", "rep", "copies", "vector", "keys")
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of every vector of the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
