"""Exact duplicates by distributed most-significant-digit radix partitioning.

Documents are split by the first bytes of their text, each part by the bytes that
follow, and so on, until a part holds one document or its texts have ended. Texts
that end together in one part are equal byte for byte, so no digest is compared.
Digits grow from round to round: most texts differ early and leave at once, and
long copies still need few rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.scratch import Scratch

#: A run of white space that is not already one space.
_LOOSE_SPACE = r"[\t-\r][ \t-\r]*| [ \t-\r]+"


def squeeze_space(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _LOOSE_SPACE, " ")


def exact_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    digit_bytes: int = 256,
    growth: int = 16,
) -> DataFrame:
    """One row per document row with the group of equal texts it belongs to.

    Returns doc_id, keep_id (smallest id of the group), group_size, kept and
    text_sha256, the digest of the normalised text for later reference.

    Whole texts are compared, after :func:`squeeze_space`. Null and empty texts are
    equal to each other. Rows that repeat an id count in ``group_size`` and get the
    same answer. A row without an id is never kept and never ``keep_id``, unless no
    row of its group has an id; then ``keep_id`` is null and all its rows are kept.
    """
    scratch = Scratch(docs.sparkSession, "exact_dedup")
    text = squeeze_space(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.lit(0).cast("long").alias("part"),
        F.unhex(F.sha2(text, 256)).alias("sha"),
        F.encode(text, "UTF-8").alias("rest"),
    )
    finished = []
    while True:
        split = _split(scratch, len(finished), rows, digit_bytes * growth ** len(finished))
        finished.append(split.where("rest is null").drop("part", "rest"))
        rows = split.where("rest is not null").drop("keep_id", "group_size")
        if rows.isEmpty():
            break
    return reduce(DataFrame.unionByName, finished).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def _split(scratch: Scratch, level: int, rows: DataFrame, width: int) -> DataFrame:
    """Split every part by its texts' next ``width`` bytes.

    ``rest`` is what follows those bytes, or null where the row is finished: alone in
    its part, or at the end of its text together with the rest of its part. Only
    parts of two rows or more are written down, so a part of any size is joined as
    rows and never gathered.
    """
    rows = rows.withColumn("digit", F.substring("rest", 1, width))
    parts = (
        rows.groupBy("part", "digit")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("doc_id").alias("keep_id"))
        .where("group_size > 1")
        .withColumn("next_part", F.monotonically_increasing_id())
    )
    parts = scratch.save(f"parts_{level}", parts)
    # A text of just ``width`` bytes goes on too, with nothing left: longer texts can share its digit.
    goes_on = F.col("next_part").isNotNull() & (F.length("rest") >= width)
    # The parts grow with the input, so the join is a sorted one at every size.
    split = rows.join(parts.hint("merge"), ["part", "digit"], "left").select(
        "doc_id",
        "sha",
        F.when(F.col("next_part").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("next_part").alias("part"),
        F.when(goes_on, F.expr(f"substring(rest, {width + 1})")).alias("rest"),
    )
    split = scratch.save(f"rows_{level}", split)
    scratch.drop(f"parts_{level}")
    return split


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-copy group of every document of the ``documents`` table."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
