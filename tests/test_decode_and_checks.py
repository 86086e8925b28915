"""Decoding dirt, the dwell filter and the feed checks, on hand-made records."""

from __future__ import annotations

from headway.operators import positions as P
from headway.schema import FLAT_PING_COLUMNS
from headway.sources.feeds import decode_pings, flat_pings, nested_pings
from tests.builders import ping, records


def test_broken_values_give_all_null_rows(spark):
    # Made-up dirty values: cut-off JSON, empty, NULL, a bare array and a number.
    recs = records(spark, ["{oops", "", None, "[1, 2]", "42", ping()])
    flat = flat_pings(decode_pings(recs)).collect()
    assert len(flat) == 6
    for row in flat[:5]:
        assert all(v is None for v in row)
    assert flat[5]["last_position_last_stop_id"] == "A"
    assert list(flat[0].asDict()) == FLAT_PING_COLUMNS


def test_mistyped_fields_are_null_and_siblings_survive(spark):
    quoted = ping(delay="5")
    fraction = ping(delay=1.5)
    recs = records(spark, [quoted, fraction])
    rows = P.city_positions(decode_pings(recs)).collect()
    assert [r.delay for r in rows] == [None, None]
    assert [r.last_stop_id for r in rows] == ["A", "A"]


def test_numbers_in_text_fields_keep_their_text(spark):
    recs = records(spark, [ping(coordinates=(14.40, 50.1)), ping(coordinates=(14.4,)), ping(coordinates=None)])
    rows = P.city_positions(decode_pings(recs)).collect()
    assert rows[0].bus_geo.coordinates == ["14.4", "50.1"]
    assert rows[1].bus_geo.coordinates == ["14.4"]
    assert rows[2].bus_geo is None


def test_flat_store_round_trips_to_nested(spark):
    recs = records(spark, [ping(), ping(coordinates=None), "{oops"])
    nested = decode_pings(recs)
    back = nested_pings(flat_pings(nested))
    assert back.collect() == nested.collect()


def test_dwells_compare_text_exactly(spark):
    regional = spark.createDataFrame(
        [
            ("1", "S", "2024-01-01T08:00:00+01:00", "2024-01-01T07:00:00Z", 0),
            ("1", "S", "2024-01-01T08:00:00Z", "2024-01-01T08:00:00Z", 0),
            ("1", "S", None, "2024-01-01T08:00:00Z", 0),
        ],
        "regbus_number string, regbus_stop_id string, regbus_arrival_time string, "
        "regbus_departure_time string, regbus_delay int",
    )
    assert P.scheduled_dwells(regional).count() == 1


def test_kafka_options_carry_the_login_and_bounds():
    from headway.sources.feeds import kafka_options

    # Made-up broker and credentials for the test.
    opts = kafka_options("broker:9096", "buses", "user", "secret", max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "buses" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "SCRAM-SHA-512"
    assert 'username="user" password="secret";' in opts["kafka.sasl.jaas.config"]
    assert opts["maxOffsetsPerTrigger"] == "1000"
    assert "kafka.sasl.jaas.config" not in kafka_options("broker:9092", "buses")
