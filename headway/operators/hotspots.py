"""From pair counts to ranked, named and mapped hotspots.

Rankings are a global order with a tie-break, so the top ten is the same on any
number of partitions and with or without adaptive execution (Spark plans
``orderBy().limit()`` as a per-partition top-k merged in one task, never a full
sort). Only the top ten is ever broadcast: its size is fixed by ``k``. Names can
repeat per stop id, so joins that would need the name table on the build side are
planned on the top-ten ids instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.arrays import element_as_double
from headway.operators.quantiles import group_medians

TOP_K = 10
MAP_POINTS = 300
MARKER_DECIMALS = 6


def top_k(counts: DataFrame, k: int = TOP_K, by: str = "collision_count", key: str = "stop_id") -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties broken by ``key`` ascending."""
    return counts.orderBy(F.col(by).desc(), F.col(key).asc()).limit(k)


def name_hotspots(top: DataFrame, names: DataFrame) -> DataFrame:
    """Attach catalogue names to ranked stops, after the ranking is chosen.

    A stop the catalogue lacks drops out (it is not replaced by the next stop), and
    a stop id listed under k names gives k rows. The ranked side is at most ``k``
    rows, so it is the broadcast side.
    """
    joined = F.broadcast(top).join(names, F.col("stop_id") == F.col("station_id"), "inner")
    return joined.select("stop_id", "stop_name", "collision_count").orderBy(
        F.col("collision_count").desc(), "stop_id", "stop_name"
    )


def unnamed_hotspots(top: DataFrame, names: DataFrame) -> DataFrame:
    """Ranked stops that no catalogue entry names, with their counts."""
    ids = top.select(F.col("stop_id").alias("_id"))
    known = (
        names.join(F.broadcast(ids), F.col("station_id") == F.col("_id"), "left_semi")
        .select(F.col("station_id").alias("_id"))
        .distinct()
    )
    # ``known`` holds at most as many rows as ``top``.
    return top.join(F.broadcast(known), F.col("stop_id") == F.col("_id"), "left_anti").select(
        "stop_id", "collision_count"
    )


def named_counts(counts: DataFrame, names: DataFrame) -> DataFrame:
    """Every counted stop with its catalogue names; unnamed stops keep a NULL name."""
    return counts.join(names, F.col("stop_id") == F.col("station_id"), "left").select(
        "stop_id", "stop_name", "collision_count"
    )


def hotspot_positions(city: DataFrame, named: DataFrame) -> DataFrame:
    """Coordinates of every city ping whose last stop is a named hotspot.

    Pings in any state and of any line count. A hotspot with k names repeats its
    points k times. The named side is reduced to one row per stop id with that
    multiplicity, which is bounded by the number of hotspots and so safe to
    broadcast; the pings are never shuffled.
    """
    multiplicity = named.groupBy(F.col("stop_id").alias("_hid")).agg(
        F.count(F.lit(1)).cast("int").alias("_k")
    )
    points = city.join(F.broadcast(multiplicity), F.col("last_stop_id") == F.col("_hid"), "inner")
    return points.select(
        F.col("_hid").alias("stop_id"),
        element_as_double("bus_geo.coordinates", 0).alias("x"),
        element_as_double("bus_geo.coordinates", 1).alias("y"),
        F.explode(F.array_repeat(F.lit(0), F.col("_k"))).alias("_copy"),
    ).drop("_copy")


def hotspot_markers(positions: DataFrame) -> DataFrame:
    """One marker per hotspot at the exact median x and y, rounded to 6 decimals."""
    medians = group_medians(positions, "stop_id", ["x", "y"])
    return medians.select(
        "stop_id",
        F.round("x", MARKER_DECIMALS).alias("x"),
        F.round("y", MARKER_DECIMALS).alias("y"),
    )


def hotspot_markers_approx(positions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """One marker per hotspot at an approximate median, from a mergeable sketch.

    The sketch has a fixed size per group, so no group is ever sorted or held
    whole; the chosen value's rank is within about ``n / accuracy`` of the middle.
    """
    return positions.groupBy("stop_id").agg(
        F.percentile_approx("x", 0.5, accuracy).alias("x"),
        F.percentile_approx("y", 0.5, accuracy).alias("y"),
    )


def map_points(positions: DataFrame, n: int = MAP_POINTS) -> DataFrame:
    """The first ``n`` positions by stop, x and y (NULLs first): a repeatable map sample."""
    return positions.orderBy(
        F.col("stop_id").asc_nulls_first(),
        F.col("x").asc_nulls_first(),
        F.col("y").asc_nulls_first(),
    ).limit(n)


def dashboard(named: DataFrame, markers: DataFrame) -> DataFrame:
    """Each named hotspot with its count and its marker; NULL position if none.

    Markers come from the hotspot positions, so there is at most one per hotspot:
    a bounded broadcast.
    """
    m = markers.select(F.col("stop_id").alias("_mid"), "x", "y")
    return (
        named.join(F.broadcast(m), F.col("stop_id") == F.col("_mid"), "left")
        .select("stop_id", "stop_name", "collision_count", "x", "y")
        .orderBy(F.col("collision_count").desc(), "stop_id", "stop_name")
    )


def pairs_at(pairs: DataFrame, top: DataFrame, stop_col: str = "stop_id") -> DataFrame:
    """Rows of ``pairs`` whose stop is one of the ranked stops (a bounded broadcast)."""
    ids = top.select(F.col("stop_id").alias("_tid"))
    return pairs.join(F.broadcast(ids), F.col(stop_col) == F.col("_tid"), "left_semi")

