"""Streams against batch: restarts, several triggers, lateness, and re-runnable tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from headway.operators import bunching as B
from headway.operators.positions import city_positions
from headway.plans import jobs
from headway.sources.tables import LiveTable, save_table
from headway.schema import FEED_RECORD_SCHEMA
from tests.conftest import normal


def split_feed(source: str, parts: int) -> list[str]:
    """Copy a feed into ``parts`` files by broker time, oldest first."""
    table = pq.read_table(source).sort_by("timestamp")
    folder = tempfile.mkdtemp(prefix="feed-parts-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _multiset(df):
    return Counter(normal(r) for r in df.collect())


def test_tables_rerun_on_existing_catalog(spark, sf001):
    first = [tuple(r) for r in jobs.detect_bunching_hotspots(spark, sf001).collect()]
    second = [tuple(r) for r in jobs.detect_bunching_hotspots(spark, sf001).collect()]
    assert first == second and first
    for table in ("data_buses", "buses_city", "first_buses", "following_buses", "collisions",
                  "top_collision_places", "stops_names_table"):
        assert spark.catalog.tableExists(table)
    assert spark.table("top_collision_places").columns == ["stop_id", "stop_name", "collision_count"]


def test_replace_table_that_reads_itself(spark):
    save_table(spark.range(3).withColumnRenamed("id", "n"), "self_read")
    grown = spark.table("self_read").select((F.col("n") + 10).alias("n"))
    save_table(grown, "self_read")
    assert sorted(r.n for r in spark.table("self_read").collect()) == [10, 11, 12]


def test_empty_feed_gives_empty_outputs(spark):
    empty_dir = tempfile.mkdtemp(prefix="empty-feed-")
    for table in ("city_feed", "regional_feed"):
        spark.createDataFrame([], FEED_RECORD_SCHEMA).write.parquet(os.path.join(empty_dir, f"{table}.parquet"))
    assert jobs.pair_count(spark, empty_dir).collect()[0].asDict() == {"pairs": 0, "diff_seconds_sum": None}
    assert jobs.bunching_pairs(spark, empty_dir).count() == 0
    assert jobs.bunching_pairs(spark, empty_dir).columns == B.PAIR_COLUMNS
    assert jobs.shared_stop_row_count(spark, empty_dir).collect()[0].joined_rows == 0
    counts = sorted(tuple(r) for r in jobs.feed_row_counts(spark, empty_dir).collect())
    assert counts == [("city_feed", 0), ("regional_feed", 0)]


def test_a_reader_of_an_earlier_version_is_not_disturbed(spark):
    table = LiveTable("kept_versions", keep=2)
    first = table.replace(spark.range(3))
    table.replace(spark.range(5))
    assert first.count() == 3 and spark.table("kept_versions").count() == 5
