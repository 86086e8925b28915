"""The nearest other bus of the same line at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.arrays import element_as_double
from headway.functions.time import MICROS_PER_SECOND, epoch_micros, parse_instant
from headway.operators.band_join import band_join

EARTH_RADIUS_M = 6_371_000.0


def great_circle_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Metres between two points given in degrees, on a sphere; also across the 180th meridian."""
    lat1, lat2 = F.radians(lat1), F.radians(lat2)
    half_lat, half_lon = (lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    chord = F.pow(F.sin(half_lat), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def finite(value: Column) -> Column:
    """The number, or NULL where it is infinite or not a number."""
    return F.when(F.abs(value) < float("inf"), value)  # NaN counts as larger than infinity


def nearest_buses(city: DataFrame, within_seconds: int = 60) -> DataFrame:
    """For each ping, the nearest bus of its line that reports within ``within_seconds``.

    Pings in any state count, if they have a line, a vehicle number, a readable time and
    finite coordinates; those without a neighbour are left out, and repeated records give
    a row each. Of several equally near vehicles, any one is named.

    Equal positions are first counted as one. Neighbours are joined by line within time
    buckets, and each task keeps only the best one of a position as it joins them: no
    table of neighbours is shuffled or written.
    """
    at = ["line", "vehicle", "t", "lon", "lat"]
    places = (
        city.select(
            F.col("bus_number").alias("line"),
            F.col("bus_registr_num").alias("vehicle"),
            epoch_micros(parse_instant("observed_at")).alias("t"),
            finite(element_as_double("bus_geo.coordinates", 0)).alias("lon"),
            finite(element_as_double("bus_geo.coordinates", 1)).alias("lat"),
        )
        .dropna()
        .groupBy(*at)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    others = places.select(*[F.col(c).alias(f"{c}2") for c in at])
    gap = within_seconds * MICROS_PER_SECOND + 1  # the band join leaves out its bounds
    close = band_join(places, others, [("line", "line2")], "t", "t2", gap).where("vehicle <> vehicle2")
    distance = great_circle_m(F.col("lon"), F.col("lat"), F.col("lon2"), F.col("lat2"))
    # Two numbers in place of a struct keep the running best in a hash table.
    best = close.select(*at, "n", "vehicle2", distance.alias("d")).groupBy(*at, "n").agg(
        F.min("d").alias("distance_m"), F.min_by("vehicle2", "d").alias("nearest_registr_num")
    )
    return best.select(
        F.col("line").alias("bus_number"),
        F.col("vehicle").alias("bus_registr_num"),
        F.timestamp_micros("t").alias("observed_at"),
        "distance_m",
        "nearest_registr_num",
        F.explode(F.array_repeat(F.lit(0), F.col("n").cast("int"))).alias("_copy"),
    ).drop("_copy")
