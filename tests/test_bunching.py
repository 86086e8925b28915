"""The bunching rules on hand-made pings: band edges, self-pairs, bag semantics."""

from __future__ import annotations

from pyspark.sql import functions as F

from headway.operators import bunching as B
from tests.builders import city_rows

# Nine city pings on one day (UTC): two leaders at stop A and followers due there.
BAND_ROWS = [
    (1, "100", 1, "at_stop", "A", "B", "08:00:00", "08:10:00", 0),
    (2, "100", 2, "on_track", "Z", "A", "07:59:00", "08:02:00", 60),
    (3, "100", 3, "on_track", "Z", "A", "07:59:00", "08:02:00", 61),
    (4, "100", 4, "on_track", "Z", "A", "07:56:00", "07:58:00", -60),
    (5, "200", 5, "on_track", "Z", "A", "07:59:00", "08:00:00", 0),
    (6, "100", 6, "on_track", "Z", "A", "07:59:00", "08:00:00", None),
    (7, "100", 1, "on_track", "Z", "A", "07:59:30", "08:00:00", 10),
    (8, "100", 1, "at_stop", "A", "B", "08:00:20", "08:10:00", 0),
    (9, "100", 7, "on_track", "Z", "A", "07:59:00", "08:03:00.900", 0),
]


def band_city(spark):
    rows = [
        {
            "trip_id": f"row{r}",
            "bus_number": line,
            "bus_registr_num": veh,
            "bus_state": state,
            "last_stop_id": last,
            "next_stop_id": nxt,
            "observed_at": f"2024-01-01T{obs}Z",
            "schedule_next_stop_departure": f"2024-01-01T{dep}Z",
            "delay": delay,
            "bus": "bus",
        }
        for r, line, veh, state, last, nxt, obs, dep, delay in BAND_ROWS
    ]
    return city_rows(spark, rows)


def _pairs(spark, **kwargs):
    city = band_city(spark)
    lead = B.leaders(city, keep=("trip_id",))
    follow = B.followers(city, keep=("trip_id",))
    pairs = B.bunching_pairs(lead, follow, keep_leader=("trip_id",), keep_follower=("trip_id",), **kwargs)
    return sorted(
        (int(r.trip_id1[3:]), int(r.trip_id2[3:]), r.diff_seconds) for r in pairs.collect()
    )


EIGHT = [(1, 2, 180), (1, 4, -180), (1, 7, 10), (1, 9, 180), (8, 2, 160), (8, 3, 161), (8, 7, -10), (8, 9, 160)]


def test_band_edges_self_pairs_and_truncation(spark):
    assert _pairs(spark) == EIGHT


def test_exclude_self_drops_own_approach(spark):
    assert _pairs(spark, exclude_self=True) == [p for p in EIGHT if p[1] != 7]


def test_any_line_adds_other_line(spark):
    assert _pairs(spark, same_line=False) == sorted(EIGHT + [(1, 5, 0), (8, 5, -20)])


def test_counts_equal_pair_rows(spark):
    city = band_city(spark)
    lead, follow = B.leaders(city), B.followers(city)
    counts = {r.stop_id: r.collision_count for r in B.pair_counts(lead, follow).collect()}
    assert counts == {"A": 8}
    total = B.total_pairs(lead, follow).collect()[0]
    assert (total.pairs, total.diff_seconds_sum) == (8, sum(p[2] for p in EIGHT))


def test_repeated_pings_multiply(spark):
    city = band_city(spark)
    doubled = city.unionByName(city.where(F.col("trip_id") == "row1"))
    lead, follow = B.leaders(doubled), B.followers(doubled)
    assert B.bunching_pairs(lead, follow).count() == 12
    assert B.total_pairs(lead, follow).collect()[0].pairs == 12


def test_no_pairs_gives_zero_and_null(spark):
    city = band_city(spark).where(F.col("bus_state") != "at_stop")
    total = B.total_pairs(B.leaders(city), B.followers(city)).collect()
    assert [(r.pairs, r.diff_seconds_sum) for r in total] == [(0, None)]


def test_state_must_match_exactly(spark):
    city = band_city(spark).withColumn(
        "bus_state", F.when(F.col("trip_id") == "row8", " at_stop").otherwise(F.col("bus_state"))
    )
    assert B.leaders(city).count() == 1


def test_incidents_collapse_ping_pairs(spark):
    city = band_city(spark).withColumn(
        "trip_id", F.when(F.col("trip_id").isin("row1", "row8"), "lead").otherwise(F.col("trip_id"))
    )
    got = sorted(
        (r.trip_id1, r.trip_id2) for r in B.bunching_incidents(B.leaders(city), B.followers(city)).collect()
    )
    assert got == [("lead", "row2"), ("lead", "row3"), ("lead", "row4"), ("lead", "row9")]


def test_clock_change_does_not_change_gaps(spark):
    rows = [
        {"bus_number": "1", "bus_registr_num": 1, "bus_state": "at_stop", "last_stop_id": "S",
         "observed_at": "2024-03-31T00:59:30Z"},
        {"bus_number": "1", "bus_registr_num": 2, "bus_state": "on_track", "next_stop_id": "S",
         "schedule_next_stop_departure": "2024-03-31T01:00:30Z", "delay": 0},
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
        city = city_rows(spark, rows)
        pairs = B.bunching_pairs(B.leaders(city), B.followers(city)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [p.diff_seconds for p in pairs] == [60]


def test_times_without_offset_do_not_parse(spark):
    city = city_rows(
        spark,
        [{"bus_state": "at_stop", "observed_at": t} for t in
         ["2024-01-01T08:00:00", "2024-01-01", "x", "", "2024-01-01T08:00:00+01:00", "2024-01-01T08:00:00.5Z"]],
    )
    got = [r.expected_departure1 is None for r in B.leaders(city).collect()]
    assert got == [True, True, True, True, False, False]
