"""Small hand-made inputs for tests. All values are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from headway.operators.positions import CITY_COLUMNS
from headway.schema import FEED_RECORD_SCHEMA, STOP_CATALOG_SCHEMA

CITY_POSITION_DDL = (
    "bus_id string, bus_number string, bus_registr_num int, bus string, last_stop_id string, "
    "next_stop_id string, trip_id string, bus_state string, delay int, observed_at string, "
    "schedule_last_stop_arrival string, schedule_last_stop_departure string, "
    "schedule_next_stop_arrival string, schedule_next_stop_departure string, "
    "bus_geo struct<coordinates: array<string>, type: string>"
)


def city_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """City position rows; unspecified columns are NULL."""
    full = [tuple(r.get(c) for c in CITY_COLUMNS) for r in rows]
    return spark.createDataFrame(full, CITY_POSITION_DDL)


def ping(
    line: str | None = "100",
    vehicle: int | None = 1,
    state: str | None = "at_stop",
    last_stop: str | None = "A",
    next_stop: str | None = "B",
    observed: str | None = "2024-01-01T08:00:00Z",
    next_departure: str | None = "2024-01-01T08:10:00Z",
    delay=0,
    trip: str | None = "t1",
    coordinates=(14.4, 50.1),
    vehicle_type: str = "bus",
) -> dict:
    """A JSON-ready position report with the fields detection reads."""
    return {
        "geometry": None if coordinates is None else {"coordinates": list(coordinates), "type": "Point"},
        "properties": {
            "last_position": {
                "delay": {"actual": delay},
                "last_stop": {"id": last_stop, "arrival_time": observed, "departure_time": observed},
                "next_stop": {"id": next_stop, "departure_time": next_departure},
                "origin_timestamp": observed,
                "state_position": state,
            },
            "trip": {
                "gtfs": {"route_id": f"L{line}", "route_short_name": line, "trip_id": trip},
                "vehicle_registration_number": vehicle,
                "vehicle_type": {"description_en": vehicle_type},
            },
        },
        "type": "Feature",
    }


def records(
    spark: SparkSession,
    values: list,
    topic: str = "buses",
    broker_time: datetime | None = None,
) -> DataFrame:
    """Kafka-shaped records; a dict value is serialised as JSON, text and bytes pass as is."""
    when = broker_time or datetime(2024, 1, 1, 8, 0, 5, tzinfo=timezone.utc)
    out = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v).encode()
        elif isinstance(v, str):
            v = v.encode()
        out.append((None, v, topic, 0, i, when, 0))
    return spark.createDataFrame(out, FEED_RECORD_SCHEMA)


def catalog(spark: SparkSession, documents: list[list[tuple[str | None, list]]]) -> DataFrame:
    """Catalogue documents: each a list of (fullName, [gtfsIds per platform]) groups."""
    rows = []
    for groups in documents:
        rows.append(
            (
                "2024-01-01T00:00:00Z",
                "3",
                [
                    (None, None, name, None, None, None, None, None, None,
                     None if platforms is None else [(None, None, None, None, None, ids, None) for ids in platforms])
                    for name, platforms in groups
                ],
            )
        )
    return spark.createDataFrame(rows, STOP_CATALOG_SCHEMA)
