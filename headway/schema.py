"""Schemas of the position feed, its Kafka-shaped records and the stop catalogue.

Declaring them up front means no inference scan and one fixed shape for every
reader: batch, stream, Parquet replay or a live broker.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One vehicle position report: a GeoJSON feature with 40 leaves, all nullable.
GEOMETRY_TYPE = _struct(("coordinates", T.ArrayType(_S)), ("type", _S))

_STOP = _struct(("arrival_time", _S), ("departure_time", _S), ("id", _S), ("sequence", _I))

LAST_POSITION_TYPE = _struct(
    ("bearing", _I),
    ("delay", _struct(("actual", _I), ("last_stop_arrival", _S), ("last_stop_departure", _S))),
    ("is_canceled", _B),
    ("last_stop", _STOP),
    ("next_stop", _STOP),
    ("origin_timestamp", _S),
    ("shape_dist_traveled", _S),
    ("speed", _S),
    ("state_position", _S),
    ("tracking", _B),
)

TRIP_TYPE = _struct(
    ("agency_name", _struct(("real", _S), ("scheduled", _S))),
    ("cis", _struct(("line_id", _S), ("trip_number", _S))),
    (
        "gtfs",
        _struct(
            ("route_id", _S),
            ("route_short_name", _S),
            ("route_type", _I),
            ("trip_headsign", _S),
            ("trip_id", _S),
            ("trip_short_name", _S),
        ),
    ),
    ("origin_route_name", _S),
    ("sequence_id", _I),
    ("start_timestamp", _S),
    ("vehicle_registration_number", _I),
    ("vehicle_type", _struct(("description_cs", _S), ("description_en", _S), ("id", _I))),
    ("wheelchair_accessible", _B),
    ("air_conditioned", _B),
)

PING_SCHEMA = _struct(
    ("geometry", GEOMETRY_TYPE),
    ("properties", _struct(("last_position", LAST_POSITION_TYPE), ("trip", TRIP_TYPE))),
    ("type", _S),
)

# A record as a Kafka source returns it; replayed feeds in Parquet use the same columns.
FEED_RECORD_SCHEMA = _struct(
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("topic", _S),
    ("partition", _I),
    ("offset", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("timestampType", _I),
)

# Stop catalogue document: named places (groups) and their platforms (stops).
STOP_TYPE = _struct(
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("zone", _S),
    ("mainTrafficType", _S),
    ("wheelchairAccess", _S),
    ("gtfsIds", T.ArrayType(_S)),
    ("platform", _S),
)

STOP_GROUP_TYPE = _struct(
    ("name", _S),
    ("districtCode", _S),
    ("fullName", _S),
    ("uniqueName", _S),
    ("node", _I),
    ("cis", _I),
    ("avgLat", T.DoubleType()),
    ("avgLon", T.DoubleType()),
    ("municipality", _S),
    ("stops", T.ArrayType(STOP_TYPE)),
)

STOP_CATALOG_SCHEMA = _struct(
    ("generatedAt", _S),
    ("dataFormatVersion", _S),
    ("stopGroups", T.ArrayType(STOP_GROUP_TYPE)),
)


def leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType]]:
    """Every non-struct leaf of a schema as (path, type), in declaration order."""
    out: list[tuple[tuple[str, ...], T.DataType]] = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            out.extend(leaf_paths(field.dataType, path))
        else:
            out.append((path, field.dataType))
    return out


def flat_name(path: tuple[str, ...]) -> str:
    """Column name of a ping leaf in the flat store.

    Dots become underscores and the ``properties`` prefix is dropped; the
    top-level ``type`` is called ``feature_type`` so it cannot be confused with
    ``geometry_type``.
    """
    if path == ("type",):
        return "feature_type"
    if path[0] == "properties":
        path = path[1:]
    return "_".join(path)


PING_LEAVES = leaf_paths(PING_SCHEMA)
FLAT_PING_COLUMNS = [flat_name(path) for path, _ in PING_LEAVES]
FLAT_PING_SCHEMA = T.StructType(
    [T.StructField(flat_name(path), dtype, True) for path, dtype in PING_LEAVES]
)


def prune_schema(schema: T.StructType, paths: list[tuple[str, ...]]) -> T.StructType:
    """The part of ``schema`` that holds the given paths (a struct path keeps its subtree).

    Parsing JSON with only the fields a query reads skips building the others;
    the kept fields decode exactly as with the full schema.
    """
    fields = []
    for field in schema.fields:
        below = [p[1:] for p in paths if p and p[0] == field.name]
        if not below:
            continue
        if any(len(p) == 0 for p in below) or not isinstance(field.dataType, T.StructType):
            fields.append(field)
        else:
            fields.append(T.StructField(field.name, prune_schema(field.dataType, below), True))
    return T.StructType(fields)
