"""Connected components of a graph given as links, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Label every linked node with the smallest node it reaches.

    ``links`` has two long columns, in any order and direction, with repeats and
    self-links allowed. Returns node and component for each node that is not itself
    the smallest of its component; all other nodes are their own component.

    Rounds alternate between hanging each node's larger neighbours under the smallest
    node near it and doing the same with its smaller neighbours. Paths shrink
    geometrically, a hub's links stay rows, and every round is written down, so a
    lost executor costs one round at most.
    """
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component")
    )
    pairs = scratch.save(f"{name}_0", pairs.distinct())
    state, done = None, 0
    while (now := _fingerprint(pairs)) != state:
        state, done = now, done + 1
        pairs = scratch.save(f"{name}_{done}", _small_star(_large_star(pairs)).distinct())
        scratch.drop(f"{name}_{done - 1}")
    return pairs


def _fingerprint(pairs: DataFrame) -> tuple:
    """Count and hash sum of the links: equal when a round changed nothing."""
    hashed = F.xxhash64("node", "component").cast("decimal(38,0)")
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(hashed)).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and all near it."""
    both = pairs.union(pairs.select("component", "node")).toDF("node", "other")
    nearest = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("component"))
    larger = both.where("other > node")
    return larger.join(nearest, "node").select(F.col("other").alias("node"), "component")


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    nearest = pairs.groupBy("node").agg(F.min("component").alias("smallest"))
    others = pairs.join(nearest, "node").where("component > smallest")
    return nearest.toDF("node", "component").union(others.select("component", "smallest"))
