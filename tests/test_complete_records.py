"""Only values that are one complete JSON object are decoded; lost records stop a stream."""

from __future__ import annotations

import json

from headway.sources.feeds import decode_pings, kafka_options
from tests.builders import ping, records

WHOLE = json.dumps(ping())
PATHS = [None, ["properties.last_position.last_stop.id"], ["geometry.coordinates", "properties.trip.gtfs.trip_id"]]


def test_cut_off_and_trailing_text_gives_null_fields(spark):
    """Deliberately corrupted text: the ping cut at every byte, and with text after it."""
    broken = [WHOLE[:n] for n in range(len(WHOLE))]
    broken += [WHOLE + tail for tail in (" x", WHOLE, "}", ",", ",{}", "]")] + ["[]", "1", "null", '"a"']
    for fields in PATHS:
        rows = decode_pings(records(spark, broken), fields=fields).collect()
        assert len(rows) == len(broken)
        assert not [row for row in rows if any(value is not None for value in row)]
        for good in (WHOLE, f" \n{WHOLE}\t"):
            (row,) = decode_pings(records(spark, [good]), fields=fields).collect()
            assert row.properties is not None


def test_a_kafka_stream_stops_when_records_were_lost():
    assert kafka_options("broker:9092", "buses")["failOnDataLoss"] == "true"
    assert kafka_options("broker:9092", "buses", fail_on_data_loss=False)["failOnDataLoss"] == "false"
