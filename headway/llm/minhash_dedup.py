"""Near-duplicate texts: circulant MinHash, banding, exact Jaccard verification.

A text is its set of word shingles. One fixed permutation spreads the shingles, a
second one orders them, and every further signature coordinate uses that same second
permutation shifted round by one more place. Texts that agree in a band of
coordinates are candidates, and candidates are linked only after their full sets
have been compared.

Large groups of candidates are not compared pair by pair. Each bucket's most typical
text is compared with all others, and only texts that this leaves apart are compared
further. Texts with too many shingles of their own cannot link with any other and
leave before that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.blocks import map_groups
from headway.llm.components import connected_components
from headway.llm.scratch import Scratch
from headway.llm.text import mix64, shingle_set, slices

_U = np.uint32


def _permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers."""
    x ^= x >> _U(16)
    x *= _U(0x7FEB352D)
    x ^= x >> _U(15)
    x *= _U(0x846CA68B)
    x ^= x >> _U(16)
    return x


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash of a set of 64-bit shingle hashes.

    The hashes' upper halves are the shingles after the first permutation.
    Coordinate k is the smallest value of the second permutation over all of them,
    shifted round by k.
    """
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(coordinates, dtype=np.uint32)[:, None]
    lowest = np.full(coordinates, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(places), 512):
        np.minimum(lowest, _permute(places[None, at : at + 512] + shifts).min(axis=1), out=lowest)
    return lowest


def band_keys(signed: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit bucket number per band of a signature, different for each band."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for part in signed.reshape(bands, -1).T:
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + part)
    return keys


def _signatures(shingle_words: int, bands: int, rows: int):
    """A task that turns id and text into set size, two halves of a set digest, buckets."""

    def sign(batches):
        for batch in slices(batches):
            sizes, first, second, keys = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text, shingle_words)
                sizes.append(len(shingles))
                first.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                second.append(int(mix64(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64).view(np.int64)))
                found = band_keys(signature(shingles, bands * rows), bands) if len(shingles) else shingles
                keys.append(found.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "keys"],
            )

    return sign


def _shingles(shingle_words: int):
    """A task that turns id and text into the sorted set of shingle hashes."""

    def make(batches):
        for batch in slices(batches):
            sets = [shingle_set(text, shingle_words).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["rep", "shingles"]
            )

    return make


def _similar(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    """Whether sets of these sizes that share so much reach the similarity."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def _compare_apart(percent: int):
    """Links between a block of separate texts and a block of their hub's texts.

    Looks only at pairs in different components, and returns one link for each
    separate text and component that it links with.
    """

    def compare(group: pa.Table) -> pa.RecordBatch | None:
        apart = group["apart"].to_numpy(zero_copy_only=False)
        if apart.all() or not apart.any():
            return None
        reps, components = group["rep"].to_numpy(), group["component"].to_numpy()
        sets = group["shingles"].combine_chunks()
        ends = sets.offsets.to_numpy()
        flat = sets.values.to_numpy()
        sizes = np.diff(ends)
        others = np.flatnonzero(~apart)
        members = np.concatenate([flat[ends[k] : ends[k + 1]] for k in others])
        owners = np.repeat(np.arange(len(others)), sizes[others])
        order = np.argsort(members, kind="stable")
        members, owners = members[order], owners[order]
        links = []
        for k in np.flatnonzero(apart):
            own = flat[ends[k] : ends[k + 1]]
            start, end = np.searchsorted(members, own), np.searchsorted(members, own, side="right")
            hits = end - start
            places = np.repeat(start - (np.cumsum(hits) - hits), hits) + np.arange(hits.sum())
            shared = np.bincount(owners[places], minlength=len(others))
            linked = 100 * shared >= percent * (sizes[k] + sizes[others] - shared)
            linked &= components[others] != components[k]
            near = others[linked]
            _, one_each = np.unique(components[near], return_index=True)
            links += [(reps[k], other) for other in reps[near[one_each]]]
        if not links:
            return None
        a, b = np.array(links, dtype=np.int64).T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return compare


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 24,
    rows: int = 4,
    block: int = 1000,
) -> DataFrame:
    """One row per document row: doc_id, n_shingles, component_id and kept.

    Two documents are linked when their shingle sets share at least ``percent`` per
    cent of their union; ``component_id`` is the smallest id reachable over links.
    With the default bands a pair at exactly 80 % becomes a candidate with a chance
    of 0.999997, and closer pairs more surely.

    Words are runs of non-white-space bytes, with A-Z in lower case. A text with
    fewer words than a shingle is one shingle. Null texts and texts without words
    have no shingles and link with nothing. Rows without an id are left out. Rows
    that repeat an id are one document that links with all that any of them does.
    """
    scratch = Scratch(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = texts.where("doc_id is not null")
    signed = scratch.save(
        "signatures",
        texts.mapInArrow(
            _signatures(shingle_words, bands, rows),
            "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<long>",
        ),
    )
    # Texts with equal sets are one text from here on, under their smallest id.
    digest = ["n_shingles", "digest_a", "digest_b"]
    named = signed.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("rep"))
    named = scratch.save("classes", named)
    classes = signed.join(named.withColumnRenamed("rep", "doc_id"), ["doc_id", *digest], "left_semi")
    members = scratch.save("members", _crowded(classes))
    sets = scratch.save("sets", _comparable_sets(texts, members, shingle_words, percent, scratch))
    stars = scratch.save("stars", _stars(members, sets))
    links = scratch.save("links", _verified(stars, sets, percent))
    parts = connected_components(links, scratch, "parts")
    further = scratch.save("further", _links_apart(stars, sets, parts, percent, block, scratch))
    if not further.isEmpty():
        parts = connected_components(parts.union(further), scratch, "all_parts")
    found = named.join(parts.withColumnRenamed("node", "rep"), "rep", "left").select(
        *digest, F.coalesce("component", "rep").alias("component_id")
    )
    found = scratch.save("components", found)
    component = F.coalesce("component_id", "doc_id")
    return signed.join(found, digest, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def _crowded(classes: DataFrame) -> DataFrame:
    """The texts of every bucket that holds more than one: rep and bucket."""
    placed = classes.select(F.col("doc_id").alias("rep"), F.explode("keys").alias("bucket"))
    crowded = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    return placed.join(crowded, "bucket", "left_semi")


def _comparable_sets(
    texts: DataFrame, members: DataFrame, shingle_words: int, percent: int, scratch: Scratch
) -> DataFrame:
    """Full shingle sets of the candidates that can link with another at all.

    A shingle that occurs in one candidate only is never shared. ``common`` counts a
    text's other shingles; when they are too few, no partner can reach the similarity.
    """
    wanted = members.select(F.col("rep").alias("doc_id")).distinct()
    sets = texts.join(wanted, "doc_id", "left_semi").mapInArrow(
        _shingles(shingle_words), "rep long, shingles array<long>"
    )
    sets = scratch.save("candidates", sets)
    lone = (
        sets.select("rep", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count(F.lit(1)).alias("texts"), F.min("rep").alias("rep"))
        .where("texts = 1")
        .groupBy("rep")
        .agg(F.count(F.lit(1)).alias("lone"))
    )
    size = F.size("shingles").cast("long")
    return (
        sets.join(lone, "rep", "left")
        .select("rep", size.alias("size"), (size - F.coalesce("lone", F.lit(0))).alias("common"), "shingles")
        .where(100 * F.col("common") >= percent * F.col("size"))
    )


def _stars(members: DataFrame, sets: DataFrame) -> DataFrame:
    """For every bucket its most typical text, the hub, beside each other text.

    The hub has the largest share of shingles that other texts have too.
    """
    sizes = sets.select("rep", "size", "common")
    placed = members.join(sizes, "rep")
    rank = F.struct((F.col("common") / F.col("size")).alias("share"), "rep", "size", "common")
    hubs = placed.groupBy("bucket").agg(F.max(rank).alias("hub"), F.count(F.lit(1)).alias("texts"))
    return (
        placed.join(hubs.where("texts > 1"), "bucket")
        .where("rep != hub.rep")
        .select("rep", "size", "common", F.col("hub.rep").alias("hub"),
                F.col("hub.size").alias("hub_size"), F.col("hub.common").alias("hub_common"))
        .distinct()
    )


def _verified(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of hub and text whose full sets reach the similarity."""
    most = F.least("common", "hub_common")
    own = sets.select("rep", "shingles")
    hubs = sets.select(F.col("rep").alias("hub"), F.col("shingles").alias("hub_shingles"))
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    return (
        stars.where(_similar(most, F.col("size"), F.col("hub_size"), percent))
        .join(own, "rep")
        .join(hubs, "hub")
        .where(_similar(shared, F.col("size"), F.col("hub_size"), percent))
        .select("rep", "hub")
    )


def _links_apart(
    stars: DataFrame, sets: DataFrame, parts: DataFrame, percent: int, block: int, scratch: Scratch
) -> DataFrame:
    """Links of the texts that their hub did not link with.

    Each of them is compared with all other texts of the hub, in blocks of bounded
    size, so a hub with many texts is shared out among tasks.
    """
    around = stars.select("hub", "rep").union(stars.select("hub", F.col("hub").alias("rep")).distinct())
    labels = parts.withColumnRenamed("node", "rep")
    around = around.distinct().join(labels, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    hub_parts = parts.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    around = around.join(hub_parts, "hub", "left").withColumn(
        "apart", F.col("component") != F.coalesce("hub_component", "hub")
    )
    around = scratch.save("around", around.drop("hub_component"))
    sizes = around.groupBy("hub").agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"),
        F.ceil(F.count_if("apart") / block).cast("int").alias("apart_blocks"),
        F.count(F.lit(1)).alias("texts"),
    )
    open_hubs = sizes.where("apart_blocks > 0 and texts > 2").drop("texts")
    rows = around.join(open_hubs, "hub").join(sets.select("rep", "shingles"), "rep")
    spot = F.xxhash64("rep")
    lone = rows.where("apart").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    lone = lone.select(
        F.xxhash64("hub", F.pmod(spot, "apart_blocks"), F.col("other").cast("long")).alias("pair"),
        "rep", "component", "apart", "shingles",
    )
    every = rows.withColumn("other", F.explode(F.expr("sequence(0, apart_blocks - 1)")))
    every = every.select(
        F.xxhash64("hub", F.col("other").cast("long"), F.pmod(spot, "blocks")).alias("pair"),
        "rep", "component", F.lit(False).alias("apart"), "shingles",
    )
    return map_groups(lone.union(every), "pair", _compare_apart(percent), "a long, b long")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table on four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4)
