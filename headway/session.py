"""Session settings the jobs are designed for.

The library never changes a caller's session by itself; these are the settings to
put in the cluster or job configuration.

Sizing: with adaptive execution on, set ``spark.sql.shuffle.partitions`` high
enough that the largest shuffle (the role rows of the feed, a few per cent of the
raw JSON) gives partitions of a few hundred MB at most; AQE merges the small ones.
Set ``spark.checkpoint.dir`` to shared storage: streams, their state and lineage
cuts are written there.
"""

from __future__ import annotations

RECOMMENDED_SETTINGS = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join
    # partitions (busy stops), and turn joins with a small measured side into
    # broadcasts.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Results must not depend on where the cluster runs; all feed times carry offsets.
    "spark.sql.session.timeZone": "UTC",
    # Decode only the ping fields a query uses.
    "spark.sql.optimizer.enableJsonExpressionOptimization": "true",
    # Live join state spills to local disk instead of living on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply(builder, settings: dict[str, str] | None = None):
    """Add the recommended settings (or ``settings``) to a ``SparkSession.Builder``."""
    for key, value in (settings or RECOMMENDED_SETTINGS).items():
        builder = builder.config(key, value)
    return builder
