"""The inputs every job starts from, read with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators.bunching import followers, leaders
from headway.operators.positions import city_fields, city_positions, regional_fields, regional_positions
from headway.operators.stops import stop_names
from headway.sources.catalog import read_stop_catalog
from headway.sources.feeds import FeedPaths, decode_pings, flat_pings, read_feed

CITY_SOURCE = "city_feed"
REGIONAL_SOURCE = "regional_feed"


def paths(data_dir: str) -> FeedPaths:
    return FeedPaths.in_dir(data_dir)


def city_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, paths(data_dir).city_feed)


def regional_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, paths(data_dir).regional_feed)


def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        CITY_SOURCE: city_records(spark, data_dir),
        REGIONAL_SOURCE: regional_records(spark, data_dir),
    }


# Position columns each bunching side reads; decoding is limited to these.
LEADER_INPUT = ("bus_number", "bus_registr_num", "trip_id", "last_stop_id", "delay", "observed_at", "bus_state")
FOLLOWER_INPUT = (
    "bus_number",
    "bus_registr_num",
    "trip_id",
    "next_stop_id",
    "delay",
    "bus_state",
    "observed_at",
    "schedule_next_stop_departure",
)


# Columns for counting from both roles of each ping in one pass.
ROLE_INPUT = tuple(dict.fromkeys(LEADER_INPUT + FOLLOWER_INPUT + ("schedule_next_stop_departure", "bus")))


# Columns that tell calls apart and date them.
CALL_INPUT = (
    "bus_number",
    "last_stop_id",
    "trip_id",
    "bus_state",
    "observed_at",
    "schedule_last_stop_departure",
    "delay",
)


CANCELED_FIELD = "properties.last_position.is_canceled"


def city(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """City positions straight from the feed, decoding only ``columns`` (default all)."""
    pings = decode_pings(city_records(spark, data_dir), fields=city_fields(columns))
    return city_positions(pings, columns=columns)


def regional(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    pings = decode_pings(regional_records(spark, data_dir), fields=regional_fields(columns))
    return regional_positions(pings, columns=columns)


def city_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_pings(decode_pings(city_records(spark, data_dir)))


def regional_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return flat_pings(decode_pings(regional_records(spark, data_dir)))


def leaders_followers(
    spark: SparkSession, data_dir: str, leader_keep: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Both bunching sides, each decoding only the fields it reads."""
    lead = leaders(city(spark, data_dir, LEADER_INPUT + leader_keep), keep=leader_keep)
    return lead, followers(city(spark, data_dir, FOLLOWER_INPUT))


def roles_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """City positions with the columns the one-pass counts read."""
    return city(spark, data_dir, ROLE_INPUT)


def report_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """City positions for the line report, with the ping field ``is_canceled``."""
    columns = {*ROLE_INPUT, *CALL_INPUT}
    pings = decode_pings(city_records(spark, data_dir), fields=[*city_fields(columns), CANCELED_FIELD])
    return city_positions(pings, keep=(CANCELED_FIELD,), columns=columns)


def regional_roles_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same columns of the regional feed, whose pings have the same fields."""
    pings = decode_pings(regional_records(spark, data_dir), fields=city_fields(ROLE_INPUT))
    return city_positions(pings, columns=ROLE_INPUT)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stop_catalog(spark, paths(data_dir).stop_catalog)


def names(spark: SparkSession, data_dir: str) -> DataFrame:
    return stop_names(catalog(spark, data_dir))
