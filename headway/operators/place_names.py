"""Names for served stops that the catalogue does not list, from the nearest platform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.arrays import element_as_double
from headway.operators.bunching import AT_STOP
from headway.operators.nearest import EARTH_RADIUS_M, finite, great_circle_m
from headway.operators.quantiles import median, running_counts

#: Edges of the search cells in metres; the last one is longer than the Earth's diameter.
CELL_EDGES = [250.0 * 4**level for level in range(9)]
_CELL = ["level", "cx", "cy", "cz"]


def unlisted_stops(city: DataFrame, listed: DataFrame, state: str = AT_STOP) -> DataFrame:
    """Stops where buses stand but whose id is not among ``listed.station_id``.

    Returns stop_id, its number of ``pings`` and their median position ``x``, ``y``, each
    over the values that are finite numbers, NULL without one.
    """
    at_stop = city.where((F.col("bus_state") == state) & F.col("last_stop_id").isNotNull()).select(
        F.col("last_stop_id").alias("stop_id"),
        finite(element_as_double("bus_geo.coordinates", 0)).alias("x"),
        finite(element_as_double("bus_geo.coordinates", 1)).alias("y"),
    )
    unlisted = at_stop.join(listed.select(F.col("station_id").alias("stop_id")), "stop_id", "left_anti")
    values = {"x": F.col("x"), "y": F.col("y"), "ping": F.lit(1.0)}
    cells = [F.struct(F.lit(name).alias("axis"), value.alias("value")) for name, value in values.items()]
    counted = running_counts(unlisted.select("stop_id", F.inline(F.array(*cells))), ["stop_id", "axis"], "value")
    axis = F.col("axis")
    return counted.groupBy("stop_id").agg(
        F.max(F.when(axis == "ping", F.col("total"))).alias("pings"),
        median("value", axis == "x").alias("x"),
        median("value", axis == "y").alias("y"),
    )


def platform_places(catalog: DataFrame) -> DataFrame:
    """``(place, lon, lat)`` of every named platform with a finite position, each once."""
    groups = catalog.select(F.explode("stopGroups").alias("g")).select("g.fullName", F.explode("g.stops").alias("s"))
    places = groups.select(
        F.col("fullName").alias("place"), finite(F.col("s.lon")).alias("lon"), finite(F.col("s.lat")).alias("lat")
    )
    return places.dropna().distinct()


def _with_cells(points: DataFrame, lon: str, lat: str, reach: int) -> DataFrame:
    """The points once per level and cell, with the cells up to ``reach`` away.

    Cells are cubes in space, so that neither the poles nor the 180th meridian are special.
    """
    lam, phi = F.radians(lon), F.radians(lat)
    edges = F.array(*[F.lit(edge) for edge in CELL_EDGES])
    near = F.array(*[F.lit(step) for step in range(-reach, reach + 1)])

    def cell(part: Column) -> Column:
        return F.floor(part * EARTH_RADIUS_M / F.col("edge"))

    placed = points.select("*", F.posexplode(edges).alias("level", "edge")).select(
        "*",
        cell(F.cos(phi) * F.cos(lam)).alias("_x"),
        cell(F.cos(phi) * F.sin(lam)).alias("_y"),
        cell(F.sin(phi)).alias("_z"),
    ).drop("edge")
    for axis in "xyz":
        placed = placed.withColumn(f"_{axis}_step", F.explode(near))
        placed = placed.withColumn(f"c{axis}", F.col(f"_{axis}") + F.col(f"_{axis}_step")).drop(f"_{axis}", f"_{axis}_step")
    return placed


def name_from_nearest(stops: DataFrame, places: DataFrame) -> DataFrame:
    """Add to each stop the nearest platform's place name and its distance in metres.

    ``stops`` has one row per stop_id, with ``x`` and ``y`` in degrees. Of equally near
    platforms the first name counts. Without a position or any platform both are NULL.

    The search is exact at any distance and compares no stop with all platforms. Cells
    are four times as long from level to level. Where the cells around a stop first hold a
    platform, it is less than four edges away, and the cells of the next level around the
    stop hold everything as near as that.
    """
    around = _with_cells(stops.select("stop_id", "x", "y").dropna(), "x", "y", reach=1)
    platforms = _with_cells(places, "lon", "lat", reach=0)
    first = around.join(platforms.select(*_CELL).distinct(), _CELL).groupBy("stop_id").agg(F.min("level").alias("first"))
    level = F.least(F.col("first") + 1, F.lit(len(CELL_EDGES) - 1))
    searched = around.join(first.select("stop_id", level.alias("level")), ["stop_id", "level"])
    distance = great_circle_m(F.col("x"), F.col("y"), F.col("lon"), F.col("lat"))
    best = searched.join(platforms, _CELL).groupBy("stop_id").agg(F.min(F.struct(distance.alias("d"), "place")).alias("best"))
    return stops.join(best, "stop_id", "left").select(
        *stops.columns, F.col("best.place").alias("suggested_name"), F.col("best.d").alias("distance_m")
    )
