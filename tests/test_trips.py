"""Run times, bunching episodes and names of unlisted stops against plain Python on made-up rows."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import datetime

import pytest

from headway.operators.calls import calls
from headway.operators.place_names import name_from_nearest, platform_places, unlisted_stops
from headway.operators.trips import bunching_episodes, segment_run_times
from tests.builders import catalog, city_rows
from tests.test_calls import at, made_up, metres, plain_calls


@pytest.mark.parametrize("seed", [6, 7])
def test_run_times_join_announced_calls_once(spark, seed):
    rows = made_up(seed, 900)
    found = {key: max(t for t, _ in pings) for key, pings in plain_calls(rows).items()}
    runs = set()
    for r in rows:
        for (line, stop, trip, planned) in plain_calls([r]):
            start = (line, stop, trip, planned)
            end = (line, r["next_stop_id"], trip, datetime.fromisoformat(r["schedule_next_stop_departure"]))
            if end in found and end != start:
                runs.add((start, end))
    taken = defaultdict(list)
    for start, end in runs:
        run = (found[end] - found[start]).total_seconds()
        taken[start[0], start[1], end[1]].append((run, run - (end[3] - start[3]).total_seconds()))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in segment_run_times(city_rows(spark, rows)).collect()}
    assert got.keys() == taken.keys() and got
    for key, pairs in taken.items():
        run, loss = zip(*pairs)
        assert got[key] == pytest.approx((len(run), statistics.median(run), statistics.mean(loss)), abs=1e-6)


def standing(trip: str, stop: str, seconds: float) -> dict:
    return {"bus_number": "1", "trip_id": trip, "last_stop_id": stop, "bus_state": "at_stop",
            "schedule_last_stop_departure": at(0), "observed_at": at(seconds)}


def test_an_episode_ends_where_the_gap_opens_or_another_trip_is_ahead(spark):
    left = {
        "a": {"A": 0, "B": 100, "C": 200, "D": 300, "E": 400},
        "b": {"A": 180.5, "B": 220, "C": 381, "D": 330, "E": 500},
        "c": {"E": 450},
    }
    rows = [standing(trip, stop, s) for trip, stops in left.items() for stop, s in stops.items()]
    got = bunching_episodes(calls(city_rows(spark, rows + rows))).collect()
    # b leaves D before C, so its calls are A, B, D, C, E; C is 181 s behind a.
    assert sorted((r.trip_id1, r.trip_id2, r.first_stop_id, r.last_stop_id, r.calls, r.min_gap_seconds) for r in got) == [
        ("a", "b", "A", "D", 3, 30),
        ("a", "c", "E", "E", 1, 50),
        ("c", "b", "E", "E", 1, 50),
    ]


def test_unlisted_stops_take_the_nearest_platform_at_any_distance(spark):
    rng = random.Random(8)
    corners = [(14.4, 50.1), (179.9999, 10.0), (-179.9999, 10.0), (0.0, 89.99), (180.0, 89.99), (14.41, 50.1)]
    spots = [(lon + rng.gauss(0, spread), lat - abs(rng.gauss(0, spread))) for lon, lat in corners for spread in (1e-4, 1e-2, 1.0, 9.0) for _ in range(8)]
    places = [(f"P{k}", *spot) for k, spot in enumerate(spots)] + [("P twin", *spots[0]), ("A twin", *spots[0])]
    stops = {f"s{k}": (rng.uniform(-180, 180), rng.uniform(-90, 90)) for k in range(60)}
    stops |= {f"n{k}": (lon + rng.gauss(0, 1e-3), lat) for k, (lon, lat) in enumerate(spots)} | {"twin": spots[0]}
    rows = [(stop, 1, *spot) for stop, spot in stops.items()] + [("nowhere", 1, None, 5.0)]
    named = name_from_nearest(
        spark.createDataFrame(rows, "stop_id string, pings long, x double, y double"),
        spark.createDataFrame(places, "place string, lon double, lat double"),
    ).collect()
    assert len(named) == len(rows)
    by_name = {name: spot for name, *spot in places}
    for r in named:
        if r.stop_id == "nowhere":
            assert r.suggested_name is None and r.distance_m is None
            continue
        nearest = min(metres((r.x, r.y), spot) for spot in by_name.values())
        assert r.distance_m == pytest.approx(nearest, abs=1e-2)
        assert metres((r.x, r.y), by_name[r.suggested_name]) == pytest.approx(nearest, abs=1e-2)
    assert {r.suggested_name for r in named if r.stop_id == "twin"} == {"A twin"}


def test_unlisted_stops_have_median_positions_of_finite_values(spark):
    def ping(stop, x, y, state="at_stop"):
        return {"last_stop_id": stop, "bus_state": state, "bus_geo": ([x, y], "Point")}

    rows = [ping("U", "1", "5"), ping("U", "2", "NaN"), ping("U", "4", "7"), ping("U", "Infinity", "9"), ping("U", "9", "9", "on_track"),
            ping("u", "x", None), ping("listed", "1", "1"), ping(None, "1", "1")]
    listed = spark.createDataFrame([("listed",), (None,)], "station_id string")
    got = {r.stop_id: tuple(r)[1:] for r in unlisted_stops(city_rows(spark, rows), listed).collect()}
    assert got == {"U": (4, 2.0, 7.0), "u": (1, None, None)}
    assert platform_places(catalog(spark, [[("No position", [["i"]]), (None, None)]])).count() == 0
