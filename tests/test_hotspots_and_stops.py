"""Names, rankings, positions and markers on hand-made rows."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from headway.operators import hotspots as H
from headway.operators import stops as S
from headway.operators.positions import regional_positions, shared_stops
from headway.operators.quantiles import group_medians
from headway.sources.feeds import decode_pings
from tests.builders import catalog, city_rows, ping, records


def _nulls_first(row):
    return tuple((v is not None, v if v is not None else 0) for v in row)


def test_stop_names_first_id_skip_empty(spark):
    docs = catalog(spark, [[("Place", [["a", "b"], []]), ("Empty", [])], [("Other", None)]])
    assert sorted(tuple(r) for r in S.stop_names(docs).collect()) == [("Place", "a")]
    assert sorted(tuple(r) for r in S.stop_names_all_ids(docs).collect()) == [("Place", "a"), ("Place", "b")]
    sizes = S.catalog_sizes(docs).collect()[0].asDict()
    assert sizes == {"documents": 2, "groups": 3, "platforms": 2, "platforms_without_ids": 1, "named_ids": 1}


def test_every_document_is_read_and_duplicates_kept(spark):
    docs = catalog(spark, [[("One", [["x"]])], [("Two", [["x"]]), ("Two ", [["y"]])]])
    names = sorted(tuple(r) for r in S.stop_names(docs).collect())
    assert names == [("One", "x"), ("Two", "x"), ("Two ", "y")]
    dup = [tuple(r) for r in S.duplicate_ids(S.stop_names_all_ids(docs)).collect()]
    assert dup == [("x", 2, 2)]


def test_top_k_is_global_with_ties(spark):
    previous = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        rows = [(f"s{i:02d}", c) for i, c in enumerate([5, 9, 9, 1, 7, 7, 7, 3, 9, 2, 7, 8, 8, 4])]
        counts = spark.createDataFrame(rows, "stop_id string, collision_count long").repartition(4)
        got = [tuple(r) for r in H.top_k(counts).collect()]
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    want = sorted(rows, key=lambda r: (-r[1], r[0]))[:10]
    assert got == want


def test_names_after_ranking(spark):
    top = spark.createDataFrame([("a", 5), ("b", 4), ("c", 3)], "stop_id string, collision_count long")
    names = spark.createDataFrame([("A1", "a"), ("A2", "a"), ("B", "b")], "stop_name string, station_id string")
    named = [tuple(r) for r in H.name_hotspots(top, names).collect()]
    assert named == [("a", "A1", 5), ("a", "A2", 5), ("b", "B", 4)]
    assert [tuple(r) for r in H.unnamed_hotspots(top, names).collect()] == [("c", 3)]
    city = spark.createDataFrame(
        [("a", (["1.5", "2"], "Point")), ("a", (["x"], "Point")), ("b", None), ("z", (["9", "9"], "Point"))],
        "last_stop_id string, bus_geo struct<coordinates: array<string>, type: string>",
    )
    named_df = H.name_hotspots(top, names)
    points = sorted((tuple(r) for r in H.hotspot_positions(city, named_df).collect()), key=_nulls_first)
    want = [("a", None, None), ("a", None, None), ("a", 1.5, 2.0), ("a", 1.5, 2.0), ("b", None, None)]
    assert points == want


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # One heavy group (a third of the rows), several small ones, repeats and NULLs.
    for _ in range(900):
        rows.append(("heavy", float(rng.randint(0, 50)), rng.random()))
    for g in range(20):
        for _ in range(rng.randint(1, 60)):
            rows.append((f"g{g}", rng.choice([None, float(rng.randint(0, 9))]), rng.random()))
    rows.append(("nothing", None, None))
    rows.extend([(None, 1.0, 2.0), (None, 3.0, None)])
    df = spark.createDataFrame(rows, "stop_id string, x double, y double").repartition(5)
    got = {r.stop_id: (r.x, r.y) for r in group_medians(df, "stop_id", ["x", "y"]).collect()}
    assert len(got) == len({r[0] for r in rows})
    for group in {r[0] for r in rows}:
        xs = [r[1] for r in rows if r[0] == group and r[1] is not None]
        ys = [r[2] for r in rows if r[0] == group and r[2] is not None]
        want = (statistics.median(xs) if xs else None, statistics.median(ys) if ys else None)
        gx, gy = got[group]
        assert (gx is None) == (want[0] is None) and (gy is None) == (want[1] is None)
        if xs:
            assert abs(gx - want[0]) < 1e-12
            assert abs(gy - want[1]) < 1e-12


def test_map_points_order_and_bound(spark):
    rows = [("b", 1.0, 1.0), ("a", None, 2.0), ("a", 1.0, None), ("a", 1.0, 0.5)] * 100
    df = spark.createDataFrame(rows, "stop_id string, x double, y double")
    got = [tuple(r) for r in H.map_points(df).collect()]
    assert got == sorted(rows, key=_nulls_first)[:300]


def test_row_count_and_preview(spark):
    from headway.operators.inspect import preview, row_count

    df = spark.createDataFrame([(i % 3, i) for i in range(20)] + [(None, 99)], "k int, v int")
    assert row_count(df).collect()[0].rows == 21
    assert row_count(df.where("false")).collect()[0].rows == 0
    assert preview(df, 3).count() == 3
    first = [tuple(r) for r in preview(df, 4, ["k", "v"]).collect()]
    assert first == [(None, 99), (0, 0), (0, 3), (0, 6)]


def test_pairs_at_keeps_rows_of_ranked_stops(spark):
    pairs = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4)], "stop_id string, n int")
    top = spark.createDataFrame([("a", 9)], "stop_id string, collision_count long")
    assert sorted(r.n for r in H.pairs_at(pairs, top).collect()) == [1, 3]


def test_pairs_of_a_busy_shared_stop_are_spread(spark):
    pings = [{"last_stop_id": "A", "bus_registr_num": k // 2} for k in range(200)]
    city = city_rows(spark, [*pings, {"last_stop_id": None}, {"last_stop_id": "B"}])
    stops = ["A", "A", "A", None, "C"]
    regional = regional_positions(decode_pings(records(spark, [ping(last_stop=stop) for stop in stops])))
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        rows = shared_stops(city, regional).select("bus_registr_num", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(r.bus_registr_num for r in rows) == sorted(k // 2 for k in range(200) for _ in range(3))
    assert max(sum(r.task == task for r in rows) for task in range(8)) < 450
