"""Reference SQL for the jobs, run by DuckDB over the same Parquet tables.

Each constant states, in a second engine, what one job returns; the tests compare
the two. The tables are registered as views named ``city_feed``, ``regional_feed``
and ``stop_catalog``. The SQL mirrors the decoding rules of the Spark jobs: a value
that is not a JSON object gives NULL fields, a field of the wrong JSON type is
NULL, numbers in text fields keep their text, and times are instants only when
they carry an offset.
"""

from __future__ import annotations

from headway.functions.time import ISO_INSTANT_PATTERN
from headway.schema import PING_LEAVES, flat_name
from pyspark.sql import types as T


# True when the value is UTF-8 text holding one JSON object; nested CASEs keep
# DuckDB from casting text that is not valid JSON.
_IS_OBJECT = (
    "coalesce(CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN "
    "CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)::JSON) = 'OBJECT' END END, false)"
)


def _decoded(table: str) -> str:
    text = "decode(value)"
    return (
        f"SELECT CASE WHEN {_IS_OBJECT} THEN {text}::JSON END AS j, "
        f"\"timestamp\" AS broker_ts, value FROM {table}"
    )


def _path(parts: tuple[str, ...]) -> str:
    return "$." + ".".join(f'"{p}"' for p in parts)


def _leaf(parts: tuple[str, ...], dtype: T.DataType) -> str:
    p = _path(parts)
    if isinstance(dtype, T.IntegerType):
        return (
            f"CASE WHEN json_type(j, '{p}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract_string(j, '{p}') AS INTEGER) END"
        )
    if isinstance(dtype, T.BooleanType):
        return f"CASE WHEN json_type(j, '{p}') = 'BOOLEAN' THEN json_extract(j, '{p}')::BOOLEAN END"
    if isinstance(dtype, T.ArrayType):
        return (
            f"CASE WHEN json_type(j, '{p}') = 'ARRAY' "
            f"THEN json_extract_string(j, '{p}[*]') END"
        )
    return f"json_extract_string(j, '{p}')"


_TYPES = {path: dtype for path, dtype in PING_LEAVES}


def _field(*parts: str) -> str:
    return _leaf(tuple(parts), _TYPES[tuple(parts)])


def _instant(expr: str) -> str:
    return f"CASE WHEN regexp_matches({expr}, '{ISO_INSTANT_PATTERN}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def _us(expr: str) -> str:
    return f"epoch_us({_instant(expr)})"


_LP = ("properties", "last_position")
_TRIP = ("properties", "trip")
_GEO = (
    "CASE WHEN json_type(j, '$.\"geometry\"') = 'OBJECT' THEN "
    "{'coordinates': " + _field("geometry", "coordinates") + ", 'type': " + _field("geometry", "type") + "} END"
)


def _flat_select(table: str) -> str:
    cols = ", ".join(f"{_leaf(path, dtype)} AS {flat_name(path)}" for path, dtype in PING_LEAVES)
    return f"SELECT {cols} FROM ({_decoded(table)}) d"


DECODE_CITY_PINGS_SQL = _flat_select("city_feed")
DECODE_REGIONAL_PINGS_SQL = _flat_select("regional_feed")

_CITY = f"""
SELECT {_field(*_TRIP, 'gtfs', 'route_id')} AS bus_id,
       {_field(*_TRIP, 'gtfs', 'route_short_name')} AS bus_number,
       {_field(*_TRIP, 'vehicle_registration_number')} AS bus_registr_num,
       {_field(*_TRIP, 'vehicle_type', 'description_en')} AS bus,
       {_field(*_LP, 'last_stop', 'id')} AS last_stop_id,
       {_field(*_LP, 'next_stop', 'id')} AS next_stop_id,
       {_field(*_TRIP, 'gtfs', 'trip_id')} AS trip_id,
       {_field(*_LP, 'state_position')} AS bus_state,
       {_field(*_LP, 'delay', 'actual')} AS delay,
       {_field(*_LP, 'origin_timestamp')} AS observed_at,
       {_field(*_LP, 'last_stop', 'arrival_time')} AS schedule_last_stop_arrival,
       {_field(*_LP, 'last_stop', 'departure_time')} AS schedule_last_stop_departure,
       {_field(*_LP, 'next_stop', 'arrival_time')} AS schedule_next_stop_arrival,
       {_field(*_LP, 'next_stop', 'departure_time')} AS schedule_next_stop_departure,
       {_GEO} AS bus_geo
FROM ({_decoded('city_feed')}) d
"""

_REGIONAL = f"""
SELECT {_field(*_TRIP, 'gtfs', 'route_id')} AS regbus_id,
       {_field(*_TRIP, 'gtfs', 'route_short_name')} AS regbus_number,
       {_field(*_TRIP, 'vehicle_registration_number')} AS regbus_registr_num,
       {_field(*_TRIP, 'vehicle_type', 'description_en')} AS regbus,
       {_field(*_LP, 'last_stop', 'id')} AS regbus_stop_id,
       {_field(*_LP, 'last_stop', 'arrival_time')} AS regbus_arrival_time,
       {_field(*_LP, 'last_stop', 'departure_time')} AS regbus_departure_time,
       {_field(*_LP, 'delay', 'actual')} AS regbus_delay,
       {_GEO.replace('AS bus_geo', '')} AS regbus_geo
FROM ({_decoded('regional_feed')}) d
"""

CITY_POSITIONS_SQL = _CITY
REGIONAL_POSITIONS_SQL = _REGIONAL
PREVIEW_CITY_POSITIONS_SQL = None  # any five rows are right; no fixed answer

SCHEDULED_DWELLS_SQL = f"""
SELECT regbus_number, regbus_stop_id, regbus_arrival_time, regbus_departure_time, regbus_delay
FROM ({_REGIONAL}) r
WHERE regbus_arrival_time <> regbus_departure_time
"""

_LEADERS_US = f"""
SELECT bus_number, bus_registr_num, trip_id, last_stop_id, delay, bus_state, bus,
       {_us('observed_at')} AS t1
FROM ({_CITY}) c WHERE bus_state = 'at_stop'
"""

_FOLLOWERS_US = f"""
SELECT bus_number, bus_registr_num, trip_id, next_stop_id, delay, bus_state,
       {_us('observed_at')} AS obs_us,
       {_us('schedule_next_stop_departure')} AS dep_us,
       {_us('schedule_next_stop_departure')} + CAST(delay AS BIGINT) * 1000000 AS t2
FROM ({_CITY}) c
"""

LEADERS_SQL = f"""
SELECT bus_number, bus_registr_num, trip_id, last_stop_id, delay,
       make_timestamp(t1) AS expected_departure1, bus_state
FROM ({_LEADERS_US}) l
"""

FOLLOWERS_SQL = f"""
SELECT bus_number, bus_registr_num, trip_id, next_stop_id, delay, bus_state,
       make_timestamp(obs_us) AS observed_at,
       make_timestamp(dep_us) AS schedule_next_stop_departure,
       make_timestamp(t2) AS expected_departure2
FROM ({_FOLLOWERS_US}) f
"""

# Every leader x follower pair at one stop within the band, as exact microseconds.
_PAIRS_ANY = f"""
SELECT l.bus_number AS bus_number1, f.bus_number AS bus_number2,
       l.bus_registr_num AS bus_registr_num1, f.bus_registr_num AS bus_registr_num2,
       l.last_stop_id AS stop_id, l.t1, f.t2, l.bus, l.trip_id AS trip_id1, f.trip_id AS trip_id2,
       (f.t2 - l.t1) // 1000000 AS diff_seconds
FROM ({_LEADERS_US}) l JOIN ({_FOLLOWERS_US}) f ON l.last_stop_id = f.next_stop_id
WHERE f.t2 - l.t1 > -181000000 AND f.t2 - l.t1 < 181000000
"""

_PAIRS = f"SELECT * FROM ({_PAIRS_ANY}) a WHERE bus_number1 = bus_number2"

BUNCHING_PAIRS_SQL = f"""
SELECT bus_number1 AS bus_number, bus_registr_num1, bus_registr_num2, stop_id,
       make_timestamp(t1) AS expected_departure1, make_timestamp(t2) AS expected_departure2,
       diff_seconds
FROM ({_PAIRS}) p
"""

BUNCHING_PAIRS_DISTINCT_VEHICLES_SQL = f"""
SELECT * FROM ({BUNCHING_PAIRS_SQL}) p
WHERE NOT coalesce(bus_registr_num1 = bus_registr_num2, false)
"""

BUNCHING_PAIRS_ANY_LINE_SQL = f"""
SELECT bus_number1, bus_number2, bus_registr_num1, bus_registr_num2, stop_id,
       make_timestamp(t1) AS expected_departure1, make_timestamp(t2) AS expected_departure2,
       diff_seconds
FROM ({_PAIRS_ANY}) p
"""

PAIRS_PER_STOP_SQL = f"""
SELECT stop_id, count(stop_id) AS collision_count FROM ({_PAIRS}) p GROUP BY stop_id
"""

TOP_HOTSPOTS_SQL = f"""
SELECT stop_id, collision_count FROM ({PAIRS_PER_STOP_SQL}) c
ORDER BY collision_count DESC, stop_id ASC LIMIT 10
"""

PAIR_COUNT_SQL = f"""
SELECT count(*) AS pairs, sum(diff_seconds) AS diff_seconds_sum FROM ({_PAIRS}) p
"""

BUNCHING_REPORT_SQL = f"""
SELECT stop_id, bus, bus_number1 AS bus_number, count(*) AS pairs
FROM ({_PAIRS}) p GROUP BY stop_id, bus, bus_number1
"""

BUNCHING_BY_HOUR_SQL = f"""
SELECT stop_id, CAST((t1 // 3600000000) % 24 AS INTEGER) AS hour, count(*) AS collision_count
FROM ({_PAIRS}) p GROUP BY 1, 2
"""

BUNCHING_INCIDENTS_SQL = f"""
SELECT DISTINCT stop_id, bus_number1 AS bus_number, trip_id1, trip_id2
FROM ({_PAIRS}) p WHERE NOT coalesce(bus_registr_num1 = bus_registr_num2, false)
"""

TOP_HOTSPOTS_ANY_LINE_SQL = f"""
SELECT stop_id, count(*) AS collision_count FROM ({_PAIRS_ANY}) p GROUP BY stop_id
ORDER BY collision_count DESC, stop_id ASC LIMIT 10
"""

TOP_INCIDENT_HOTSPOTS_SQL = f"""
SELECT stop_id, count(*) AS incident_count FROM ({BUNCHING_INCIDENTS_SQL}) i GROUP BY stop_id
ORDER BY incident_count DESC, stop_id ASC LIMIT 10
"""

TOP_BUNCHING_LINES_SQL = f"""
SELECT bus_number1 AS bus_number, count(*) AS collision_count FROM ({_PAIRS}) p
GROUP BY bus_number1 ORDER BY collision_count DESC, bus_number ASC LIMIT 10
"""

HOTSPOT_PAIRS_SQL = f"""
SELECT * FROM ({BUNCHING_PAIRS_SQL}) p WHERE stop_id IN (SELECT stop_id FROM ({TOP_HOTSPOTS_SQL}) t)
"""

SHARED_STOPS_SQL = f"""
SELECT c.*, r.* FROM ({_CITY}) c JOIN ({_REGIONAL}) r ON c.last_stop_id = r.regbus_stop_id
"""

SHARED_STOP_COUNTS_SQL = f"""
SELECT c.stop_id, c.n AS city_pings, r.n AS regional_pings, c.n * r.n AS joined_rows
FROM (SELECT last_stop_id AS stop_id, count(*) AS n FROM ({_CITY}) x
      WHERE last_stop_id IS NOT NULL GROUP BY 1) c
JOIN (SELECT regbus_stop_id AS stop_id, count(*) AS n FROM ({_REGIONAL}) y
      WHERE regbus_stop_id IS NOT NULL GROUP BY 1) r ON c.stop_id = r.stop_id
"""

SHARED_STOP_ROW_COUNT_SQL = f"""
SELECT CAST(coalesce(sum(joined_rows), 0) AS BIGINT) AS joined_rows FROM ({SHARED_STOP_COUNTS_SQL}) s
"""

FEED_ROW_COUNTS_SQL = """
SELECT 'city_feed' AS source, count(*) AS records FROM city_feed
UNION ALL
SELECT 'regional_feed' AS source, count(*) AS records FROM regional_feed
"""

_PLATFORMS = """
SELECT g.fullName AS stop_name, unnest(g.stops) AS s
FROM (SELECT unnest(stopGroups) AS g FROM stop_catalog) gs
"""

STOP_NAMES_SQL = f"""
SELECT stop_name, s.gtfsIds[1] AS station_id FROM ({_PLATFORMS}) p WHERE len(s.gtfsIds) > 0
"""

STOP_NAMES_ALL_IDS_SQL = f"""
SELECT stop_name, unnest(s.gtfsIds) AS station_id FROM ({_PLATFORMS}) p
"""

CATALOG_DUPLICATE_IDS_SQL = f"""
SELECT station_id, count(*) AS listings, count(DISTINCT stop_name) AS names
FROM ({STOP_NAMES_ALL_IDS_SQL}) a WHERE station_id IS NOT NULL
GROUP BY station_id HAVING count(*) > 1
"""

CATALOG_SIZE_CHECK_SQL = f"""
SELECT (SELECT count(*) FROM stop_catalog) AS documents,
       (SELECT CAST(coalesce(sum(coalesce(len(stopGroups), 0)), 0) AS BIGINT) FROM stop_catalog) AS groups,
       (SELECT count(*) FROM ({_PLATFORMS}) p) AS platforms,
       (SELECT count(*) FROM ({_PLATFORMS}) p WHERE coalesce(len(s.gtfsIds), 0) = 0) AS platforms_without_ids,
       (SELECT count(*) FROM ({STOP_NAMES_SQL}) n) AS named_ids
"""

NAMED_HOTSPOTS_SQL = f"""
SELECT t.stop_id, n.stop_name, t.collision_count
FROM ({TOP_HOTSPOTS_SQL}) t JOIN ({STOP_NAMES_SQL}) n ON t.stop_id = n.station_id
ORDER BY t.collision_count DESC, t.stop_id, n.stop_name NULLS FIRST
"""

DETECT_BUNCHING_HOTSPOTS_SQL = NAMED_HOTSPOTS_SQL

UNNAMED_HOTSPOTS_SQL = f"""
SELECT stop_id, collision_count FROM ({TOP_HOTSPOTS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM ({STOP_NAMES_SQL}) n WHERE n.station_id = t.stop_id)
"""

NAMED_PAIRS_PER_STOP_SQL = f"""
SELECT c.stop_id, n.stop_name, c.collision_count
FROM ({PAIRS_PER_STOP_SQL}) c LEFT JOIN ({STOP_NAMES_SQL}) n ON c.stop_id = n.station_id
"""

HOTSPOT_POSITIONS_SQL = f"""
SELECT h.stop_id,
       TRY_CAST(c.bus_geo.coordinates[1] AS DOUBLE) AS x,
       TRY_CAST(c.bus_geo.coordinates[2] AS DOUBLE) AS y
FROM ({_CITY}) c JOIN ({NAMED_HOTSPOTS_SQL}) h ON c.last_stop_id = h.stop_id
"""

HOTSPOT_MAP_POINTS_SQL = f"""
SELECT stop_id, x, y FROM ({HOTSPOT_POSITIONS_SQL}) p
ORDER BY stop_id NULLS FIRST, x NULLS FIRST, y NULLS FIRST LIMIT 300
"""

def _middle(values: str) -> str:
    # Mean of the two middle values (the middle one for an odd count).
    return f"({values}[(len({values}) + 1) // 2] + {values}[len({values}) // 2 + 1]) / 2"


def _round6(expr: str) -> str:
    # Halves away from zero on the shortest decimal text of the double.
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 15)), 6) AS DOUBLE)"


HOTSPOT_MARKERS_SQL = f"""
SELECT stop_id,
       CASE WHEN len(xs) > 0 THEN {_round6(_middle('xs'))} END AS x,
       CASE WHEN len(ys) > 0 THEN {_round6(_middle('ys'))} END AS y
FROM (SELECT stop_id,
             list_sort(list(x) FILTER (WHERE x IS NOT NULL)) AS xs,
             list_sort(list(y) FILTER (WHERE y IS NOT NULL)) AS ys
      FROM ({HOTSPOT_POSITIONS_SQL}) p GROUP BY stop_id) g
"""

HOTSPOT_DASHBOARD_SQL = f"""
SELECT h.stop_id, h.stop_name, h.collision_count, m.x, m.y
FROM ({NAMED_HOTSPOTS_SQL}) h LEFT JOIN ({HOTSPOT_MARKERS_SQL}) m ON h.stop_id = m.stop_id
"""


UNDECODABLE_RECORDS_SQL = f"""
SELECT 'city_feed' AS source, partition, "offset", "timestamp", value FROM city_feed WHERE NOT {_IS_OBJECT}
UNION ALL
SELECT 'regional_feed' AS source, partition, "offset", "timestamp", value FROM regional_feed WHERE NOT {_IS_OBJECT}
"""


def _quality(table: str) -> str:
    lp_time = _field(*_LP, "origin_timestamp")
    state = _field(*_LP, "state_position")
    return f"""
SELECT '{table}' AS source,
       count(*) AS records,
       count(*) FILTER (WHERE j IS NULL) AS undecodable,
       count(*) FILTER (WHERE j IS NOT NULL AND {_instant(lp_time)} IS NULL) AS no_observed_time,
       count(*) FILTER (WHERE j IS NOT NULL AND {_field(*_LP, 'delay', 'actual')} IS NULL) AS no_delay,
       count(*) FILTER (WHERE j IS NOT NULL AND {_field(*_LP, 'last_stop', 'id')} IS NULL) AS no_last_stop,
       count(*) FILTER (WHERE j IS NOT NULL AND {state} <> 'at_stop' AND lower(trim({state})) = 'at_stop') AS not_at_stop_exact,
       count(*) FILTER (WHERE value IS NOT NULL AND octet_length(value) > 0)
         - count(DISTINCT CASE WHEN octet_length(value) > 0 THEN value END) AS repeated_values
FROM ({_decoded(table)}) d
"""


FEED_QUALITY_REPORT_SQL = _quality("city_feed") + " UNION ALL " + _quality("regional_feed")


def _lateness(table: str) -> str:
    lag = f"(epoch_us(broker_ts) - {_us(_field(*_LP, 'origin_timestamp'))})"
    return f"""
SELECT '{table}' AS source, count({lag}) AS timed,
       count(*) FILTER (WHERE {lag} > 600000000) AS late,
       max({lag}) // 1000000 AS max_lag_seconds
FROM ({_decoded(table)}) d
"""


LATE_PING_COUNTS_SQL = _lateness("city_feed") + " UNION ALL " + _lateness("regional_feed")

# ---- calls ----------------------------------------------------------------------

_CALLS = f"""
SELECT bus_number, last_stop_id AS stop_id, trip_id, scheduled, max(observed) AS departed,
       (max({{'o': observed, 'd': delay}}) FILTER (WHERE delay IS NOT NULL)).d AS delay
FROM (SELECT *, {_us('observed_at')} AS observed, {_us('schedule_last_stop_departure')} // 1000000 AS scheduled
      FROM ({_CITY}) c) p
WHERE bus_state = 'at_stop' AND bus_number IS NOT NULL AND last_stop_id IS NOT NULL AND trip_id IS NOT NULL
  AND scheduled IS NOT NULL AND observed IS NOT NULL
GROUP BY bus_number, last_stop_id, trip_id, scheduled
"""

LINE_HEADWAY_GAPS_SQL = f"""
SELECT bus_number, stop_id, trip_id AS trip_id1, trip_id2, make_timestamp(departed) AS expected_departure1,
       make_timestamp(departed2) AS expected_departure2, (departed2 - departed) // 1000000 AS gap_seconds
FROM (SELECT *, lead(trip_id) OVER w AS trip_id2, lead(departed) OVER w AS departed2 FROM ({_CALLS}) c
      WINDOW w AS (PARTITION BY bus_number, stop_id ORDER BY departed, trip_id, scheduled)) p
WHERE departed2 IS NOT NULL
"""

LINE_STOP_DELAYS_SQL = f"""
SELECT bus_number, stop_id, count(*) AS calls, avg(delay) AS mean_delay,
       list_sort(list(delay))[ceil(count(*) * 9 / 10.0)::INTEGER] AS p90_delay, max(delay) AS max_delay
FROM ({_CALLS}) c WHERE delay IS NOT NULL GROUP BY bus_number, stop_id
"""

DEPARTURE_FORECAST_ERRORS_SQL = f"""
SELECT bus_number, count(*) AS forecasts, count(error) AS observed, avg(error) AS mean_error,
       avg(abs(error)) AS mean_abs_error, count(*) FILTER (WHERE abs(error) < 181) AS within_band
FROM (SELECT f.bus_number, (f.t2 - c.departed) / 1e6 AS error
      FROM ({_FOLLOWERS_US}) f LEFT JOIN ({_CALLS}) c
        ON f.bus_number = c.bus_number AND f.trip_id = c.trip_id AND f.next_stop_id = c.stop_id
           AND f.dep_us // 1000000 = c.scheduled
      WHERE f.bus_number IS NOT NULL AND f.trip_id IS NOT NULL AND f.next_stop_id IS NOT NULL AND f.t2 IS NOT NULL) e
GROUP BY bus_number
"""

_ANNOUNCED = f"""
SELECT DISTINCT bus_number, trip_id, last_stop_id AS stop_id, next_stop_id,
       {_us('schedule_last_stop_departure')} // 1000000 AS scheduled,
       {_us('schedule_next_stop_departure')} // 1000000 AS next_scheduled
FROM ({_CITY}) c WHERE bus_state = 'at_stop' AND {_us('observed_at')} IS NOT NULL
"""

_SEGMENT_RUNS = f"""
SELECT a.bus_number, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, b.departed - a.departed AS run,
       run - (b.scheduled - a.scheduled) * 1000000 AS loss
FROM ({_CALLS}) a JOIN ({_ANNOUNCED}) n USING (bus_number, trip_id, stop_id, scheduled)
JOIN ({_CALLS}) b ON b.bus_number = a.bus_number AND b.trip_id = a.trip_id
  AND b.stop_id = n.next_stop_id AND b.scheduled = n.next_scheduled
WHERE b.stop_id <> a.stop_id OR b.scheduled <> a.scheduled
"""

SEGMENT_RUN_TIMES_SQL = f"""
SELECT bus_number, from_stop_id, to_stop_id, count(*) AS runs, median(run) / 1e6 AS median_run_seconds,
       sum(loss)::DOUBLE / count(*) / 1e6 AS mean_loss_seconds
FROM ({_SEGMENT_RUNS}) r GROUP BY bus_number, from_stop_id, to_stop_id
"""

_BUNCHED_CALLS = f"""
SELECT *, CASE WHEN gap <= 180 AND before <> trip_id THEN before END AS ahead
FROM (SELECT *, lag(trip_id) OVER w AS before, (departed - lag(departed) OVER w) // 1000000 AS gap
      FROM ({_CALLS}) c WINDOW w AS (PARTITION BY bus_number, stop_id ORDER BY departed, trip_id, scheduled)) p
"""

# Calls of an unbroken run share the difference of two numberings: of all calls of the trip,
# and of those behind the same trip.
BUNCHING_EPISODES_SQL = f"""
SELECT bus_number, ahead AS trip_id1, trip_id AS trip_id2, arg_min(stop_id, k) AS first_stop_id,
       arg_max(stop_id, k) AS last_stop_id, make_timestamp(min(departed)) AS started_at,
       make_timestamp(max(departed)) AS ended_at, count(*) AS calls, min(gap) AS min_gap_seconds
FROM (SELECT *, k - row_number() OVER (PARTITION BY bus_number, trip_id, ahead ORDER BY k) AS island
      FROM (SELECT *, row_number() OVER (PARTITION BY bus_number, trip_id ORDER BY departed, scheduled, stop_id) AS k
            FROM ({_BUNCHED_CALLS}) b) n) i
WHERE ahead IS NOT NULL GROUP BY bus_number, trip_id, ahead, island
"""

_CANCELED = _CITY.replace("SELECT ", f"SELECT {_field(*_LP, 'is_canceled')} AS is_canceled, ", 1)

LINE_SERVICE_REPORT_SQL = f"""
SELECT l.bus_number, trips, canceled_trips, coalesce(calls, 0) AS calls, mean_delay, median_gap,
       coalesce(incidents, 0) AS incidents, worst_stop_id,
       (SELECT min(stop_name) FROM ({STOP_NAMES_SQL}) n WHERE station_id = worst_stop_id) AS worst_stop_name
FROM (SELECT bus_number, count(DISTINCT trip_id) AS trips,
             count(DISTINCT trip_id) FILTER (WHERE is_canceled) AS canceled_trips
      FROM ({_CANCELED}) c WHERE bus_number IS NOT NULL GROUP BY bus_number) l
LEFT JOIN (SELECT bus_number, count(delay) AS calls, avg(delay) AS mean_delay
           FROM ({_CALLS}) c GROUP BY bus_number) d USING (bus_number)
LEFT JOIN (SELECT bus_number, median(gap_seconds) AS median_gap
           FROM ({LINE_HEADWAY_GAPS_SQL}) g GROUP BY bus_number) g USING (bus_number)
LEFT JOIN (SELECT bus_number, sum(n)::BIGINT AS incidents, first(stop_id ORDER BY n DESC, stop_id) AS worst_stop_id
           FROM (SELECT bus_number, stop_id, count(*) AS n FROM ({BUNCHING_INCIDENTS_SQL}) i GROUP BY ALL) s
           GROUP BY bus_number) w USING (bus_number)
"""

# ---- both feeds -----------------------------------------------------------------

def _first(leaders: str, followers: str, column: str) -> str:
    other = "regional_first" if column == "city_first" else "city_first"
    return f"""
SELECT l.last_stop_id AS stop_id, count(*) AS {column}, 0 AS {other}
FROM ({leaders}) l JOIN ({followers}) f ON l.last_stop_id = f.next_stop_id
WHERE f.t2 - l.t1 > -181000000 AND f.t2 - l.t1 < 181000000 GROUP BY l.last_stop_id
"""


_REGIONAL_LEADERS_US = _LEADERS_US.replace("city_feed", "regional_feed")
_REGIONAL_FOLLOWERS_US = _FOLLOWERS_US.replace("city_feed", "regional_feed")

CROSS_FEED_BUNCHING_SQL = f"""
SELECT stop_id, sum(city_first)::BIGINT AS city_first, sum(regional_first)::BIGINT AS regional_first
FROM ({_first(_LEADERS_US, _REGIONAL_FOLLOWERS_US, "city_first")}
      UNION ALL BY NAME {_first(_REGIONAL_LEADERS_US, _FOLLOWERS_US, "regional_first")}) b
GROUP BY stop_id
"""


def _history(table: str) -> str:
    # Positions of the readable records, with the raw value that tells copies apart.
    pings = _CITY.replace("city_feed", table).replace("SELECT ", "SELECT value, broker_ts, ", 1) + "WHERE j IS NOT NULL"

    def number(at: int) -> str:
        value = f"TRY_CAST(bus_geo.coordinates[{at}] AS DOUBLE)"
        return f"CASE WHEN NOT isnan({value}) THEN {value} END"

    return f"""
SELECT '{table}' AS source, any_value(bus_number) AS bus_number, any_value(bus_registr_num) AS bus_registr_num,
       any_value(trip_id) AS trip_id, any_value(last_stop_id) AS last_stop_id, any_value(next_stop_id) AS next_stop_id,
       any_value(bus_state) AS bus_state, any_value(delay) AS delay,
       make_timestamp(any_value({_us('observed_at')})) AS observed_at, any_value({number(1)}) AS x, any_value({number(2)}) AS y,
       make_timestamp(epoch_us(min(broker_ts))) AS first_arrival, count(*) AS copies
FROM ({pings}) p GROUP BY value
"""


CLEAN_PING_HISTORY_SQL = _history("city_feed") + " UNION ALL " + _history("regional_feed")

FULL_ANALYSIS_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t"
    for name, sql in {
        "data_buses": DECODE_CITY_PINGS_SQL,
        "data_regbuses": DECODE_REGIONAL_PINGS_SQL,
        "buses_city": CITY_POSITIONS_SQL,
        "buses_reg": REGIONAL_POSITIONS_SQL,
        "first_buses": LEADERS_SQL,
        "following_buses": FOLLOWERS_SQL,
        "collisions": BUNCHING_PAIRS_SQL,
        "top_collision_places": NAMED_HOTSPOTS_SQL,
        "stops_names_table": STOP_NAMES_SQL,
        "df_geo_table": HOTSPOT_POSITIONS_SQL,
        "buses": SHARED_STOPS_SQL,
    }.items()
)
