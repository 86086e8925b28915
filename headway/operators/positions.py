"""Flat position tables from decoded pings, and the checks between the two feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LP = "properties.last_position"
_TRIP = "properties.trip"

# Output column -> ping field, for the city feed (the bunching steps read these).
CITY_FIELDS = [
    ("bus_id", f"{_TRIP}.gtfs.route_id"),
    ("bus_number", f"{_TRIP}.gtfs.route_short_name"),
    ("bus_registr_num", f"{_TRIP}.vehicle_registration_number"),
    ("bus", f"{_TRIP}.vehicle_type.description_en"),
    ("last_stop_id", f"{_LP}.last_stop.id"),
    ("next_stop_id", f"{_LP}.next_stop.id"),
    ("trip_id", f"{_TRIP}.gtfs.trip_id"),
    ("bus_state", f"{_LP}.state_position"),
    ("delay", f"{_LP}.delay.actual"),
    ("observed_at", f"{_LP}.origin_timestamp"),
    ("schedule_last_stop_arrival", f"{_LP}.last_stop.arrival_time"),
    ("schedule_last_stop_departure", f"{_LP}.last_stop.departure_time"),
    ("schedule_next_stop_arrival", f"{_LP}.next_stop.arrival_time"),
    ("schedule_next_stop_departure", f"{_LP}.next_stop.departure_time"),
    ("bus_geo", "geometry"),
]

# Output column -> ping field, for the regional feed.
REGIONAL_FIELDS = [
    ("regbus_id", f"{_TRIP}.gtfs.route_id"),
    ("regbus_number", f"{_TRIP}.gtfs.route_short_name"),
    ("regbus_registr_num", f"{_TRIP}.vehicle_registration_number"),
    ("regbus", f"{_TRIP}.vehicle_type.description_en"),
    ("regbus_stop_id", f"{_LP}.last_stop.id"),
    ("regbus_arrival_time", f"{_LP}.last_stop.arrival_time"),
    ("regbus_departure_time", f"{_LP}.last_stop.departure_time"),
    ("regbus_delay", f"{_LP}.delay.actual"),
    ("regbus_geo", "geometry"),
]

CITY_COLUMNS = [name for name, _ in CITY_FIELDS]
REGIONAL_COLUMNS = [name for name, _ in REGIONAL_FIELDS]


def _pick(fields, columns):
    return [(n, p) for n, p in fields if columns is None or n in columns]


def city_fields(columns=None) -> list[str]:
    """Ping paths behind the given city columns (all fifteen by default)."""
    return [path for _, path in _pick(CITY_FIELDS, columns)]


def regional_fields(columns=None) -> list[str]:
    """Ping paths behind the given regional columns (all nine by default)."""
    return [path for _, path in _pick(REGIONAL_FIELDS, columns)]


def city_positions(pings: DataFrame, keep: tuple[str, ...] = (), columns=None) -> DataFrame:
    """The fifteen columns the bunching steps use, copied unchanged; times stay text.

    ``columns`` selects a subset, for pings decoded with only those fields.
    """
    return pings.select(*[F.col(p).alias(n) for n, p in _pick(CITY_FIELDS, columns)], *keep)


def regional_positions(pings: DataFrame, keep: tuple[str, ...] = (), columns=None) -> DataFrame:
    """The nine columns used by the shared-stop and dwell checks."""
    return pings.select(*[F.col(p).alias(n) for n, p in _pick(REGIONAL_FIELDS, columns)], *keep)


def scheduled_dwells(regional: DataFrame) -> DataFrame:
    """Regional pings timetabled to wait: last-stop arrival and departure differ as text."""
    return regional.where(F.col("regbus_arrival_time") != F.col("regbus_departure_time")).select(
        "regbus_number",
        "regbus_stop_id",
        "regbus_arrival_time",
        "regbus_departure_time",
        "regbus_delay",
    )


def shared_stops(city: DataFrame, regional: DataFrame, slices: int = 8) -> DataFrame:
    """Every city ping paired with every regional ping at the same last stop.

    The result is many-to-many with no time bound, so a busy shared stop yields
    m x n rows by definition. Its few pings are no sign of that to adaptive execution,
    so the city pings of each stop are dealt out to ``slices`` parts, and each part
    meets a copy of the stop's regional pings. Use ``shared_stop_counts`` when only
    the sizes matter.
    """
    part = F.pmod(F.xxhash64("observed_at", "bus_registr_num", "trip_id"), F.lit(slices)).cast("int")
    city = city.where(F.col("last_stop_id").isNotNull()).withColumn("_city_part", part)
    parts = F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))
    regional = regional.where(F.col("regbus_stop_id").isNotNull()).withColumn("_regional_part", parts)
    same_stop = F.col("last_stop_id") == F.col("regbus_stop_id")
    # Broadcast, the regional pings would leave all pairs of a file to the task that reads it.
    return city.join(regional.hint("merge"), same_stop & (F.col("_city_part") == F.col("_regional_part"))).select(
        *CITY_COLUMNS, *REGIONAL_COLUMNS
    )


def shared_stop_counts(city: DataFrame, regional: DataFrame) -> DataFrame:
    """Per stop served by both feeds: the ping counts and the size of their join.

    Each side is counted per stop first (a map-side partial aggregate), so the
    join sees one row per stop and side instead of the m x n pairs.
    """
    city_counts = (
        city.where(F.col("last_stop_id").isNotNull())
        .groupBy(F.col("last_stop_id").alias("stop_id"))
        .agg(F.count(F.lit(1)).alias("city_pings"))
    )
    regional_counts = (
        regional.where(F.col("regbus_stop_id").isNotNull())
        .groupBy(F.col("regbus_stop_id").alias("stop_id"))
        .agg(F.count(F.lit(1)).alias("regional_pings"))
    )
    return city_counts.join(regional_counts, "stop_id", "inner").select(
        "stop_id",
        "city_pings",
        "regional_pings",
        (F.col("city_pings") * F.col("regional_pings")).alias("joined_rows"),
    )


def shared_stop_row_count(city: DataFrame, regional: DataFrame) -> DataFrame:
    """One row: the size of ``shared_stops``, computed without building it."""
    return shared_stop_counts(city, regional).agg(
        F.coalesce(F.sum("joined_rows"), F.lit(0)).cast("long").alias("joined_rows")
    )
