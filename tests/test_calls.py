"""Calls, headways, delays, forecasts and nearest buses against plain Python on made-up pings."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from headway.operators.calls import calls, forecast_errors, headway_gaps, stop_delays
from headway.operators.nearest import nearest_buses
from tests.builders import city_rows

START = datetime(2024, 1, 1, 20, 0, tzinfo=timezone.utc)


def at(seconds: float) -> str:
    return (START + timedelta(seconds=seconds)).isoformat()


def made_up(seed: int, n: int = 500) -> list[dict]:
    """Pings of few trips over three days, with gaps, ties, missing fields and repeats."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        planned = rng.choice([0, 600, 7200, 86_400, 200_000])
        rows.append({
            "bus_number": rng.choice(["1", "1", "2", None]),
            "last_stop_id": rng.choice(["A", "A", "b", None]),
            "next_stop_id": rng.choice(["A", "b", None]),
            "trip_id": rng.choice(["t1", "t2", "T3", None]),
            "bus_state": rng.choice(["at_stop", "at_stop", "on_track", "AT_STOP"]),
            "delay": rng.choice([None, -60, 0, 30, 400]),
            "observed_at": rng.choice([at(planned + rng.choice([0, 5, 5.75, 300])), "n/a"]),
            "schedule_last_stop_departure": rng.choice([at(planned), at(planned + 0.5), None]),
            "schedule_next_stop_departure": at(planned),
        })
    return rows + rng.choices(rows, k=50)


def plain_calls(rows: list[dict]) -> dict[tuple, list[tuple]]:
    found = defaultdict(list)
    for r in rows:
        key = (r["bus_number"], r["last_stop_id"], r["trip_id"], r["schedule_last_stop_departure"])
        if r["bus_state"] == "at_stop" and None not in key and r["observed_at"] != "n/a":
            planned = datetime.fromisoformat(key[3]).replace(microsecond=0)
            found[(*key[:3], planned)].append((datetime.fromisoformat(r["observed_at"]), r["delay"]))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_gaps_link_every_call_to_the_next_also_across_days(spark, seed):
    rows = made_up(seed)
    by_stop = defaultdict(list)
    for (line, stop, trip, planned), pings in plain_calls(rows).items():
        by_stop[line, stop].append((max(t for t, _ in pings), trip.encode(), planned))
    want = Counter()
    for (line, stop), found in by_stop.items():
        found.sort()
        for (t1, trip1, _), (t2, trip2, _) in zip(found, found[1:]):
            want[line, stop, trip1.decode(), trip2.decode(), int((t2 - t1).total_seconds())] += 1
    got = headway_gaps(calls(city_rows(spark, rows))).collect()
    assert Counter((r.bus_number, r.stop_id, r.trip_id1, r.trip_id2, r.gap_seconds) for r in got) == want
    assert len(got) == sum(len(found) - 1 for found in by_stop.values()) > 0


@pytest.mark.parametrize("seed", [3, 4])
def test_delays_count_each_call_once(spark, seed):
    rows = made_up(seed)
    delays = defaultdict(list)
    for (line, stop, *_), pings in plain_calls(rows).items():
        timed = [(t, d) for t, d in pings if d is not None]
        if timed:
            delays[line, stop].append(max(timed)[1])
    got = {(r.bus_number, r.stop_id): tuple(r)[2:] for r in stop_delays(city_rows(spark, rows)).collect()}
    assert got == {
        key: (len(d), sum(d) / len(d), sorted(d)[math.ceil(0.9 * len(d)) - 1], max(d)) for key, d in delays.items()
    }


def test_forecasts_without_an_outcome_still_count(spark):
    def forecast(line: str, trip: str, delay: int | None) -> dict:
        return {"bus_number": line, "trip_id": trip, "next_stop_id": "A", "schedule_next_stop_departure": at(0.25), "delay": delay}

    def standing(seconds: float) -> dict:
        return {"bus_number": "1", "trip_id": "t", "last_stop_id": "A", "bus_state": "at_stop",
                "schedule_last_stop_departure": at(0), "observed_at": at(seconds)}

    rows = [forecast("1", "t", 60), forecast("1", "t", 60), forecast("1", "t", 500), forecast("1", "t", None),
            forecast("1", "other", 0), forecast("2", "t", 0), standing(0), standing(90.25), standing(90.25)]
    got = {r.bus_number: tuple(r)[1:] for r in forecast_errors(city_rows(spark, rows)).collect()}
    # Expected at 60.25 s (twice) and 500.25 s, left at 90.25 s.
    assert got == {"1": (4, 3, (410 - 60) / 3, (410 + 60) / 3, 2), "2": (1, 0, None, None, 0)}


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Distance by unit vectors, another way than the library's."""
    def vector(lon, lat):
        lon, lat = math.radians(lon), math.radians(lat)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    return 2 * 6_371_000 * math.asin(min(1.0, math.dist(vector(*a), vector(*b)) / 2))


def test_nearest_bus_equals_brute_force_also_across_the_date_line(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(700):
        place = rng.choice([("179.999", "10"), ("-179.999", "10"), ("0", "89.9"), ("180", "89.9"), ("14.4", "50.1"), ("14.41", "50.1")])
        rows.append({
            "bus_number": rng.choice(["1", "2", "3", None]), "bus_registr_num": rng.choice([1, 2, 3, 4, None]),
            "observed_at": rng.choice([at(rng.choice([0, 60, 60.000001, 119, 400]) + rng.randint(0, 3) * 1000), "x"]),
            "bus_geo": rng.choice([([*place], "Point")] * 8 + [(["NaN", "1"], "Point"), (["1"], "Point"), (["Infinity", "1"], None), None]),
        })
    rows += rng.choices(rows, k=40)

    def usable(r):
        c = r["bus_geo"] and r["bus_geo"][0]
        return r["bus_number"] and r["bus_registr_num"] and r["observed_at"] != "x" and c and len(c) > 1 and all(math.isfinite(float(v)) for v in c)

    want = []
    pings = [(r["bus_number"], r["bus_registr_num"], datetime.fromisoformat(r["observed_at"]), tuple(map(float, r["bus_geo"][0]))) for r in rows if usable(r)]
    for line, vehicle, t, place in pings:
        near = [(metres(place, p), v) for l, v, t2, p in pings if l == line and v != vehicle and abs(t2 - t) <= timedelta(seconds=60)]
        if near:
            want.append((line, vehicle, t.replace(tzinfo=None), min(near)[0], {v for d, v in near if d - min(near)[0] < 1e-3}))
    got = sorted(tuple(r) for r in nearest_buses(city_rows(spark, rows)).collect())
    want.sort(key=lambda w: w[:4])
    assert len(got) == len(want) > 50
    for found, right in zip(got, want):
        assert found[:3] == right[:3] and found[3] == pytest.approx(right[3], abs=1e-3) and found[4] in right[4]
