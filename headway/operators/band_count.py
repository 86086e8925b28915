"""Counting band matches without listing them.

A band join of a busy key costs the product of its two sides. Counting needs only
order: the right rows less than ``gap`` away from a left row at ``t`` are those before
``t + gap`` without those up to ``t - gap``. So each left row asks for running counts of
right rows, and one sort answers all of them.

Time is cut into buckets two gaps wide. Right rows lie in one bucket each, and a band
reaches into two of them: one that it enters from the left edge, and one that it leaves
over the right edge. A left row asks the first for its count before ``t + gap``, and the
second for all its rows without those up to ``t - gap``. All rows of a key and bucket meet
in one task, after a single shuffle, where a running sum over their order gives every
answer. A key's history is spread over its buckets, and a crowded bucket costs a sort,
which can spill, not a product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order at one instant: a question about earlier rows, the rows, a question about rows so far.
_BEFORE, _ROW, _AFTER = 0, 1, 2


def band_counts(
    rows: DataFrame,
    keys: Sequence[str],
    micros: str,
    gap_micros: int,
    is_left: Column,
    group_by: Sequence[str],
    count_name: str = "matches",
) -> DataFrame:
    """How many right rows match the left rows of each group.

    ``rows`` holds both sides, told apart by ``is_left``. A left and a right row match
    if their ``keys`` are equal and their instants (epoch microseconds) less than
    ``gap_micros`` apart; NULL keys or instants never match. ``group_by`` names columns of
    the left rows. Repeated rows count each time. Groups without a match are left out.
    """
    if gap_micros <= 0:
        raise ValueError("gap_micros must be positive")
    t, width = F.col(micros), F.lit(2 * gap_micros)
    own = F.call_function("div", t - F.pmod(t, width), width)  # rounds down, also before 1970
    start = own * width

    def event(bucket: Column, time: Column, order: int, asks: int) -> Column:
        return F.struct(bucket.alias("_bucket"), time.alias("_time"), F.lit(order).alias("_order"), F.lit(asks).alias("_asks"))

    # The band leaves the bucket before the one that it enters; a row's own is one of the two.
    entered = F.when(t - start < gap_micros, own).otherwise(own + 1)
    asks = F.array(
        event(entered, t + gap_micros, _BEFORE, 1),
        event(entered - 1, entered * width, _BEFORE, 1),
        event(entered - 1, t - gap_micros, _AFTER, -1),
    )
    complete = t.isNotNull()
    for key in keys:
        complete = complete & F.col(key).isNotNull()
    columns = list(dict.fromkeys([*keys, *group_by]))
    events = rows.where(complete).select(*columns, F.inline(F.when(is_left, asks).otherwise(F.array(event(own, t, _ROW, 0)))))

    so_far = Window.partitionBy(*keys, "_bucket").orderBy("_time", "_order").rowsBetween(Window.unboundedPreceding, 0)
    right = F.sum((F.col("_order") == _ROW).cast("long")).over(so_far)
    answers = events.select(*group_by, "_asks", right.alias("_right")).where(F.col("_asks") != 0)
    return answers.groupBy(*group_by).agg(F.sum(F.col("_asks") * F.col("_right")).alias(count_name)).where(F.col(count_name) > 0)
