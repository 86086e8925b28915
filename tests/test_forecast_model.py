"""Corrected departures against plain Python, on made-up outcomes."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from statistics import median_low

from headway.operators.forecast_model import corrected_departures

SECOND = 1_000_000
COLUMNS = "bus_number string, stop_id string, trip_id string, scheduled long, expected long, departed long, n long"


def outcome(line: str, stop: str, trip: str, miss: float, n: int = 1, at: int = 1_700_000_000) -> tuple:
    return (line, stop, trip, at, (at + 60) * SECOND, int((at + 60 - miss) * SECOND), n)


def predicted(spark, rows: list[tuple]) -> Counter:
    """How often each (line, trip, stop, correction in microseconds) comes out."""
    found = corrected_departures(spark.createDataFrame(rows, COLUMNS))
    shift = "unix_micros(expected_departure2) - unix_micros(predicted_departure) as shift"
    return Counter(tuple(r) for r in found.selectExpr("bus_number", "trip_id", "stop_id", shift).collect())


def plain(rows: list[tuple]) -> Counter:
    want = Counter()
    for line, stop, trip, *_, n in rows:
        guess = None
        for scope in (lambda r: True, lambda r: r[0] == line, lambda r: r[:2] == (line, stop)):
            misses = defaultdict(list)
            for r in filter(scope, rows):
                if (r[0], r[2]) != (line, trip):
                    misses[r[0], r[2]] += [r[4] - r[5]] * r[6]
            means = [round(sum(m) / len(m) / SECOND) for m in misses.values()]
            typical = median_low(means) if means else 0
            guess = typical if guess is None else (typical * len(means) + guess * 50) / (len(means) + 50)
        want[line, trip, stop, round(guess * SECOND)] += n
    return want


def test_each_trip_is_corrected_by_the_others(spark):
    rng = random.Random(3)
    rows = [
        outcome(rng.choice("12"), rng.choice("ABc"), f"t{rng.randrange(9)}", rng.choice([-40, 0, 0, 3, 10.2, 75]), rng.choice([1, 1, 4]), 1_700_000_000 + k)
        for k in range(120)
    ]
    got, want = predicted(spark, rows), plain(rows)
    assert sum(got.values()) == sum(r[-1] for r in rows)
    # Both sides may round the last microsecond differently.
    for (a, n), (b, m) in zip(sorted(got.items()), sorted(want.items()), strict=True):
        assert a[:3] == b[:3] and abs(a[3] - b[3]) <= 1 and n == m


def test_a_trip_alone_keeps_its_forecast(spark):
    assert predicted(spark, [outcome("1", "A", "t", 90), outcome("1", "B", "t", 30, 2)]) == {("1", "t", "A", 0): 1, ("1", "t", "B", 0): 2}
    assert not predicted(spark, [])


def test_a_constant_miss_is_learned_from_one_other_trip(spark):
    found = predicted(spark, [outcome("1", "A", "t", 90.4), outcome("2", "B", "u", 90.4)])
    assert all(abs(shift - 90.4 * SECOND) < SECOND for *_, shift in found)


def test_own_outcomes_change_nothing(spark):
    others = [outcome("1", "A", f"t{k}", 10 * k) for k in range(6)]
    shifts = {next(k[3] for k in predicted(spark, [*others, outcome("1", "A", "own", miss)]) if k[1] == "own") for miss in (-500, 25, 500)}
    assert len(shifts) == 1
