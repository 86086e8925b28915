"""Exact quantiles and medians from counted values.

Equal values are counted first, already where they are read, so one value may hold most
rows of a group. Only a group's distinct values are then put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_counts(rows: DataFrame, keys: Sequence[str], value: str, *more: Column) -> DataFrame:
    """Each distinct value of a group: its ``count``, the rows ``up_to`` it, and the ``total``.

    NULL values are in none of the counts but keep a row, so that no group is lost. ``more``
    are further aggregates of the rows with that value.
    """
    counted = rows.groupBy(*keys, value).agg(F.count(value).alias("count"), *more)
    group = Window.partitionBy(*keys)
    so_far = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counted.select(
        "*", F.sum("count").over(so_far).alias("up_to"), F.sum("count").over(group).alias("total")
    )


def median(value: str, among: Column | None = None) -> Column:
    """The median of a group's ``running_counts`` rows, as an aggregate.

    ``among`` picks the rows of one value column where a group has several.
    """
    counted = F.col("count") > 0 if among is None else (F.col("count") > 0) & among

    def first_beyond(doubled_rank: Column) -> Column:
        return F.min(F.when(counted & (F.col("up_to") * 2 >= doubled_rank), F.col(value)))

    # The middle ranks from 1: total/2 and total/2 + 1 of an even total, (total+1)/2 twice of an odd one.
    return (first_beyond(F.col("total")) + first_beyond(F.col("total") + 1)) / 2


def group_medians(df: DataFrame, group: str, values: Sequence[str]) -> DataFrame:
    """Median of each value column per group, each column taken on its own.

    NULL values are ignored; the median of an even count is the mean of the two middle
    values; a group with no non-NULL value gives NULL. Repeated rows count each time.
    Returns ``group`` plus one column per value column.
    """
    cells = [F.struct(F.lit(i).alias("_axis"), F.col(v).cast("double").alias("_value")) for i, v in enumerate(values)]
    counted = running_counts(
        df.select(F.col(group).alias("_group"), F.inline(F.array(*cells))), ["_group", "_axis"], "_value"
    )

    return counted.groupBy(F.col("_group").alias(group)).agg(
        *[median("_value", F.col("_axis") == i).alias(v) for i, v in enumerate(values)]
    )
