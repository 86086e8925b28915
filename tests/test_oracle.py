"""Every job with a fixed answer equals its reference SQL run by DuckDB.

Run on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from headway.plans import duckdb_sql as SQL
from headway.plans import jobs
from tests.conftest import assert_same_rows

CASES = [
    ("decode_city_pings", SQL.DECODE_CITY_PINGS_SQL, False),
    ("decode_regional_pings", SQL.DECODE_REGIONAL_PINGS_SQL, False),
    ("city_positions", SQL.CITY_POSITIONS_SQL, False),
    ("regional_positions", SQL.REGIONAL_POSITIONS_SQL, False),
    ("scheduled_dwells", SQL.SCHEDULED_DWELLS_SQL, False),
    ("leaders", SQL.LEADERS_SQL, False),
    ("followers", SQL.FOLLOWERS_SQL, False),
    ("bunching_pairs", SQL.BUNCHING_PAIRS_SQL, False),
    ("bunching_pairs_distinct_vehicles", SQL.BUNCHING_PAIRS_DISTINCT_VEHICLES_SQL, False),
    ("bunching_pairs_any_line", SQL.BUNCHING_PAIRS_ANY_LINE_SQL, False),
    ("pairs_per_stop", SQL.PAIRS_PER_STOP_SQL, False),
    ("top_hotspots", SQL.TOP_HOTSPOTS_SQL, True),
    ("bunching_report", SQL.BUNCHING_REPORT_SQL, False),
    ("bunching_incidents", SQL.BUNCHING_INCIDENTS_SQL, False),
    ("bunching_by_hour", SQL.BUNCHING_BY_HOUR_SQL, False),
    ("pair_count", SQL.PAIR_COUNT_SQL, False),
    ("top_hotspots_any_line", SQL.TOP_HOTSPOTS_ANY_LINE_SQL, True),
    ("top_incident_hotspots", SQL.TOP_INCIDENT_HOTSPOTS_SQL, True),
    ("top_bunching_lines", SQL.TOP_BUNCHING_LINES_SQL, True),
    ("hotspot_pairs", SQL.HOTSPOT_PAIRS_SQL, False),
    ("shared_stops", SQL.SHARED_STOPS_SQL, False),
    ("shared_stop_counts", SQL.SHARED_STOP_COUNTS_SQL, False),
    ("shared_stop_row_count", SQL.SHARED_STOP_ROW_COUNT_SQL, False),
    ("feed_row_counts", SQL.FEED_ROW_COUNTS_SQL, False),
    ("stop_names", SQL.STOP_NAMES_SQL, False),
    ("stop_names_all_ids", SQL.STOP_NAMES_ALL_IDS_SQL, False),
    ("catalog_duplicate_ids", SQL.CATALOG_DUPLICATE_IDS_SQL, False),
    ("catalog_size_check", SQL.CATALOG_SIZE_CHECK_SQL, False),
    ("named_hotspots", SQL.NAMED_HOTSPOTS_SQL, True),
    ("unnamed_hotspots", SQL.UNNAMED_HOTSPOTS_SQL, False),
    ("named_pairs_per_stop", SQL.NAMED_PAIRS_PER_STOP_SQL, False),
    ("hotspot_positions", SQL.HOTSPOT_POSITIONS_SQL, False),
    ("hotspot_map_points", SQL.HOTSPOT_MAP_POINTS_SQL, True),
    ("hotspot_markers", SQL.HOTSPOT_MARKERS_SQL, False),
    ("hotspot_dashboard", SQL.HOTSPOT_DASHBOARD_SQL, False),
    ("undecodable_records", SQL.UNDECODABLE_RECORDS_SQL, False),
    ("feed_quality_report", SQL.FEED_QUALITY_REPORT_SQL, False),
    ("late_ping_counts", SQL.LATE_PING_COUNTS_SQL, False),
    ("cross_feed_bunching", SQL.CROSS_FEED_BUNCHING_SQL, False),
    ("line_headway_gaps", SQL.LINE_HEADWAY_GAPS_SQL, False),
    ("line_stop_delays", SQL.LINE_STOP_DELAYS_SQL, False),
    ("departure_forecast_errors", SQL.DEPARTURE_FORECAST_ERRORS_SQL, False),
    ("segment_run_times", SQL.SEGMENT_RUN_TIMES_SQL, False),
    ("bunching_episodes", SQL.BUNCHING_EPISODES_SQL, False),
    ("line_service_report", SQL.LINE_SERVICE_REPORT_SQL, False),
    ("clean_ping_history", SQL.CLEAN_PING_HISTORY_SQL, False),
    ("full_analysis_run", SQL.FULL_ANALYSIS_RUN_SQL, False),
    ("detect_bunching_hotspots", SQL.DETECT_BUNCHING_HOTSPOTS_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, name, sql, ordered):
    data_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, data_dir, sql, ordered=ordered)
