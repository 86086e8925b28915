"""Properties of the band join and the counts on random, skewed data."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headway.operators import bunching as B
from headway.operators.band_count import band_counts
from headway.operators.band_join import band_join
from tests.builders import city_rows


def random_city(spark, seed: int, n: int = 600):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        # A third of all pings sit on one stop and line, to make a hot key.
        hot = rng.random() < 0.33
        stop = "HOT" if hot else rng.choice(["A", "B", "C", None])
        line = "1" if hot else rng.choice(["1", "2", None])
        second = rng.randint(0, 1800)
        frac = rng.choice(["", ".5", ".999", ".001"])
        obs = f"2024-01-01T08:{second // 60:02d}:{second % 60:02d}{frac}Z"
        rows.append(
            {
                "bus_number": line,
                "bus_registr_num": rng.choice([1, 2, 3, None]),
                "bus_state": rng.choice(["at_stop", "on_track"]),
                "last_stop_id": stop,
                "next_stop_id": stop if rng.random() < 0.7 else rng.choice(["A", "HOT"]),
                "observed_at": obs,
                "schedule_next_stop_departure": obs,
                "delay": rng.choice([None, 0, -170, 170, rng.randint(-300, 300)]),
                "trip_id": rng.choice(["t1", "t2", None]),
                "bus": rng.choice(["bus", None]),
            }
        )
    city = city_rows(spark, rows)
    return city.unionByName(city.limit(50))  # retried copies


def brute_force_pairs(lead, follow, gap_seconds=180, same_line=True):
    """The definition: every leader x follower with equal keys and a band test."""
    l = lead.alias("l")
    f = follow.alias("f")
    cond = F.col("l.last_stop_id") == F.col("f.next_stop_id")
    if same_line:
        cond = cond & (F.col("l.bus_number") == F.col("f.bus_number"))
    diff = F.call_function(
        "div",
        F.unix_micros("f.expected_departure2") - F.unix_micros("l.expected_departure1"),
        F.lit(1_000_000),
    )
    return (
        l.join(f, cond, "inner")
        .where(diff.between(-gap_seconds, gap_seconds))
        .select(F.col("l.last_stop_id").alias("stop_id"), diff.alias("diff_seconds"))
    )


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bucketed_join_equals_brute_force(spark, seed):
    city = random_city(spark, seed)
    lead, follow = B.leaders(city), B.followers(city)
    got = Counter((r.stop_id, r.diff_seconds) for r in B.bunching_pairs(lead, follow).collect())
    want = Counter((r.stop_id, r.diff_seconds) for r in brute_force_pairs(lead, follow).collect())
    assert got == want and sum(got.values()) > 0
    any_got = Counter((r.stop_id, r.diff_seconds) for r in B.bunching_pairs(lead, follow, same_line=False).collect())
    any_want = Counter((r.stop_id, r.diff_seconds) for r in brute_force_pairs(lead, follow, same_line=False).collect())
    assert any_got == any_want


@pytest.mark.parametrize("seed", [4, 5])
def test_counts_equal_pair_rows(spark, seed):
    city = random_city(spark, seed)
    lead, follow = B.leaders(city, keep=("bus",)), B.followers(city)
    pairs = B.bunching_pairs(lead, follow, keep_leader=("bus",))
    for by in (["stop_id"], ["bus_number"], ["stop_id", "bus", "bus_number"]):
        cols = [("bus1" if c == "bus" else c) for c in by]
        want = Counter()
        for r in pairs.collect():
            want[tuple(r[c] for c in cols)] += 1
        got = {tuple(r[c] for c in by): r.collision_count for r in B.pair_counts(lead, follow, by).collect()}
        assert got == dict(want)


def test_same_answer_on_any_partitioning_aqe_or_zone(spark):
    city = random_city(spark, 9)
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled", "spark.sql.session.timeZone")
    saved = {k: spark.conf.get(k) for k in keys}
    results = []
    try:
        for parts, aqe, zone in [("1", "false", "UTC"), ("13", "true", "Europe/Prague"), ("4", "false", "America/Los_Angeles")]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", aqe)
            spark.conf.set("spark.sql.session.timeZone", zone)
            lead, follow = B.leaders(city.repartition(int(parts))), B.followers(city)
            pairs = Counter(
                (r.stop_id, r.bus_registr_num1, r.bus_registr_num2, r.diff_seconds)
                for r in B.bunching_pairs(lead, follow).collect()
            )
            counts = sorted(tuple(r) for r in B.pair_counts(lead, follow).collect())
            results.append((pairs, counts))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert results[0] == results[1] == results[2]


def test_widening_the_band_never_removes_a_pair(spark):
    city = random_city(spark, 11)
    lead, follow = B.leaders(city), B.followers(city)
    previous = None
    for gap in (0, 30, 180, 600):
        got = Counter(
            (r.stop_id, r.expected_departure1, r.expected_departure2)
            for r in B.bunching_pairs(lead, follow, max_gap_seconds=gap).collect()
        )
        if previous is not None:
            assert not (previous - got)
        previous = got


def test_band_join_generic_keys(spark):
    left = spark.createDataFrame([(1, 0), (1, 10), (2, 5), (None, 5)], "k int, lt long")
    right = spark.createDataFrame([(1, 4), (1, 14), (1, 20), (2, 5), (2, None)], "rk int, rt long")
    got = sorted((r.k, r.lt, r.rt) for r in band_join(left, right, [("k", "rk")], "lt", "rt", 5).collect())
    assert got == [(1, 0, 4), (1, 10, 14), (2, 5, 5)]


@pytest.mark.parametrize("seed", [12, 13])
def test_one_pass_counts_equal_two_input_counts(spark, seed):
    city = random_city(spark, seed)
    lead, follow = B.leaders(city, keep=("bus",)), B.followers(city)
    for by, same_line in [(["stop_id"], True), (["stop_id"], False), (["bus_number"], True),
                          (["stop_id", "bus", "bus_number"], True), (["stop_id", "hour"], True)]:
        two = sorted((tuple(r) for r in B.pair_counts(lead, follow, by, same_line=same_line).collect()), key=str)
        one = sorted((tuple(r) for r in B.pair_counts_from_positions(city, by, same_line=same_line).collect()), key=str)
        assert one == two and one
    assert B.total_pairs(lead, follow).collect() == B.total_pairs_from_positions(city).collect()
    two = sorted(B.bunching_incidents(B.leaders(city), follow).collect(), key=str)
    one = sorted(B.incidents_from_positions(city).collect(), key=str)
    assert one == two and one


def hot_city(spark, seed: int):
    """A third of the pings on one stop and line inside one minute, all distinct instants."""
    rng = random.Random(seed)
    rows = []
    for i in range(450):
        micro = rng.randint(0, 59_999_999)
        obs = f"2024-01-01T08:00:{micro // 1_000_000:02d}.{micro % 1_000_000:06d}Z"
        hot = i % 3 == 0
        rows.append(
            {
                "bus_number": "9" if hot else rng.choice(["1", "2"]),
                "bus_registr_num": rng.randint(1, 5),
                "bus_state": rng.choice(["at_stop", "on_track"]),
                "last_stop_id": "HOT" if hot else rng.choice(["A", "B"]),
                "next_stop_id": "HOT" if hot else rng.choice(["A", "B"]),
                "observed_at": obs,
                "schedule_next_stop_departure": obs,
                "delay": rng.choice([0, 100, -100, 181, None]),
                "bus": rng.choice(["bus", None]),
            }
        )
    return city_rows(spark, rows)


@pytest.mark.parametrize("seed", [21, 22])
def test_counts_equal_counted_pair_rows(spark, seed):
    for city in (random_city(spark, seed), hot_city(spark, seed)):
        lead, follow = B.leaders(city, keep=("bus",)), B.followers(city)
        for by, same_line in [(["stop_id"], True), (["stop_id"], False), (["bus_number"], True),
                              (["stop_id", "bus", "bus_number"], True), (["stop_id", "hour"], True)]:
            pairs = B.bunching_pairs(lead, follow, same_line=same_line, keep_leader=("bus",))
            names = {"bus": F.col("bus1"), "hour": F.hour("expected_departure1")}
            listed = Counter(tuple(r) for r in pairs.select(*[names.get(c, F.col(c)) for c in by]).collect())
            for counts in (B.pair_counts_from_positions(city, by, same_line=same_line), B.pair_counts(lead, follow, by, same_line=same_line)):
                assert {tuple(r)[:-1]: r[-1] for r in counts.collect()} == listed and listed


def test_band_counts_at_bucket_edges(spark):
    """All instants around several bucket borders, also before the epoch, counted plainly."""
    gap, random_times = 5, random.Random(1)
    rows = [(random_times.choice([1, 2, None]), random_times.choice([*range(-25, 26), None]), random_times.random() < 0.5) for _ in range(400)]
    table = spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "k int, t long, is_left boolean, id int")
    got = {r.id: r.matches for r in band_counts(table, ["k"], "t", gap, F.col("is_left"), ["id"]).collect()}
    want = {
        i: n
        for i, (k, t, left) in enumerate(rows)
        if left and None not in (k, t)
        and (n := sum(k2 == k and t2 is not None and abs(t2 - t) < gap for k2, t2, left2 in rows if not left2))
    }
    assert got == want and want


def test_a_crowded_bucket_is_counted_without_listing_its_pairs(spark):
    """100,000 leaders and as many followers of one stop and line within three minutes: 10**10 pairs."""
    n = 100_000
    instant = F.timestamp_micros(F.lit(1_704_096_000_000_000) + F.col("id") * 1700)
    rows = spark.range(n).select(F.lit("S").alias("last_stop_id"), F.lit("S").alias("next_stop_id"), F.lit("1").alias("bus_number"),
                                 instant.alias("expected_departure1"), instant.alias("expected_departure2"))
    (found,) = B.pair_counts(rows, rows).collect()
    assert tuple(found) == ("S", n * n)


@pytest.mark.parametrize("seed", [31, 32])
def test_one_pass_pairs_equal_two_input_pairs(spark, seed):
    for city in (random_city(spark, seed), hot_city(spark, seed)):
        lead, follow = B.leaders(city), B.followers(city)
        for kwargs in ({}, {"same_line": False}, {"exclude_self": True}):
            one = Counter(tuple(r) for r in B.pairs_from_positions(city, **kwargs).collect())
            two = Counter(tuple(r) for r in B.bunching_pairs(lead, follow, **kwargs).collect())
            assert one == two and one
