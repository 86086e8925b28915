"""Compare the members of many groups inside tasks, without a row for each pair."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_groups(
    rows: DataFrame, key: str, compare: Callable[[pa.Table], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``compare`` to the rows of each value of the long column ``key``.

    Groups must have a bounded size: a task holds one group and one batch at a time.
    Many small groups share a task and its batches, which costs far less than a
    Python call through Spark for each of them.
    """

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if held and held[0].column(key)[0].as_py() != keys[start]:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
        if held:
            yield pa.Table.from_batches(held)

    def compared(batches):
        for group in groups(batches):
            found = compare(group)
            if found is not None and found.num_rows:
                yield found

    return rows.repartition(F.col(key)).sortWithinPartitions(key).mapInArrow(compared, schema)
