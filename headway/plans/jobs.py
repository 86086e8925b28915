"""One job per question asked of the feeds, each a function of (spark, data_dir).

``data_dir`` holds ``city_feed.parquet``, ``regional_feed.parquet`` and
``stop_catalog.parquet``. Jobs that the pipeline defines as steps write their
catalog table (``collisions``, ``top_collision_places`` ...) and return it; the
others return a lazy DataFrame. Counting jobs never build the pairs they count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import bunching as B
from headway.operators import calls as C
from headway.operators import hotspots as H
from headway.operators import positions as P
from headway.operators import quality as Q
from headway.operators import stops as S
from headway.operators.forecast_model import corrected_departures
from headway.operators.history import ping_history
from headway.operators.inspect import preview
from headway.operators.line_report import line_report
from headway.operators.nearest import nearest_buses
from headway.operators.place_names import name_from_nearest, platform_places, unlisted_stops
from headway.operators.trips import bunching_episodes as episodes
from headway.operators.trips import segment_run_times as run_times
from headway.plans import inputs as I
from headway.sources.feeds import frozen_pings, nested_pings
from headway.sources.tables import replace_table, save_table

# ---- decoding and flat tables -------------------------------------------------


def decode_city_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city record as the 40 ping fields, one column each."""
    return I.city_flat(spark, data_dir)


def decode_regional_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regional record as the 40 ping fields, one column each."""
    return I.regional_flat(spark, data_dir)


def city_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``buses_city``: the fifteen columns of every city ping."""
    return save_table(I.city(spark, data_dir), "buses_city")


def regional_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``buses_reg``: the nine columns of every regional ping."""
    return save_table(I.regional(spark, data_dir), "buses_reg")


def preview_city_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five flattened city pings, for a first look."""
    return preview(I.city(spark, data_dir), 5)


def scheduled_dwells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional pings whose scheduled last-stop arrival and departure differ."""
    columns = ("regbus_number", "regbus_stop_id", "regbus_arrival_time", "regbus_departure_time", "regbus_delay")
    return P.scheduled_dwells(I.regional(spark, data_dir, columns))


# ---- the two feeds together -----------------------------------------------------


def _stop_ids(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return I.city(spark, data_dir, ("last_stop_id",)), I.regional(spark, data_dir, ("regbus_stop_id",))


def shared_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``buses``: every city ping x every regional ping at the same last stop."""
    return save_table(P.shared_stops(I.city(spark, data_dir), I.regional(spark, data_dir)), "buses")


def shared_stop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared stop: both ping counts and the size of their join."""
    return P.shared_stop_counts(*_stop_ids(spark, data_dir))


def shared_stop_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of the shared-stop join, without building it."""
    return P.shared_stop_row_count(*_stop_ids(spark, data_dir))


# ---- bunching -------------------------------------------------------------------


def _counts(spark: SparkSession, data_dir: str, by=("stop_id",), **kwargs) -> DataFrame:
    """Pair counts by ``by`` from one pass over the city feed."""
    return B.pair_counts_from_positions(I.roles_input(spark, data_dir), by, **kwargs)


def leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``first_buses``: buses standing at a stop, with their departure time."""
    return save_table(B.leaders(I.city(spark, data_dir, I.LEADER_INPUT)), "first_buses")


def followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``following_buses``: every ping with its expected next-stop departure."""
    return save_table(B.followers(I.city(spark, data_dir, I.FOLLOWER_INPUT)), "following_buses")


def bunching_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``collisions``: same-line pairs within three minutes at a stop."""
    return save_table(B.pairs_from_positions(I.roles_input(spark, data_dir)), "collisions")


def bunching_pairs_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-line pairs without a bus meeting its own approach to the stop."""
    return B.pairs_from_positions(I.roles_input(spark, data_dir), exclude_self=True)


def bunching_pairs_any_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of buses of any lines within three minutes at a stop."""
    return B.pairs_from_positions(I.roles_input(spark, data_dir), same_line=False)


def pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: how many same-line pairs, and the sum of their gaps."""
    return B.total_pairs_from_positions(I.roles_input(spark, data_dir))


def pairs_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-line pairs per stop."""
    return _counts(spark, data_dir)


def top_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``top_collision_places``: the ten stops with most same-line pairs."""
    return _ranked(save_table(H.top_k(_counts(spark, data_dir)), "top_collision_places"))


def top_hotspots_any_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stops with most pairs when lines are ignored."""
    return H.top_k(_counts(spark, data_dir, same_line=False))


def top_bunching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lines with most same-line pairs over all their stops."""
    return H.top_k(_counts(spark, data_dir, ("bus_number",)), key="bus_number")


def bunching_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs per place, leader vehicle type and line."""
    by = ("stop_id", "bus", "bus_number")
    return _counts(spark, data_dir, by, count_name="pairs").select(*by, "pairs")


def bunching_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-line pairs per stop and UTC hour of day: when bunching happens."""
    return _counts(spark, data_dir, ("stop_id", "hour"))


def cross_feed_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops where city and regional buses meet within three minutes, by which came first."""
    return B.cross_feed_counts(I.roles_input(spark, data_dir), I.regional_roles_input(spark, data_dir))


def bunching_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct meetings of two trips at a stop, independent of the ping rate."""
    return B.incidents_from_positions(I.roles_input(spark, data_dir))


def top_incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stops with most incidents."""
    per_stop = B.incidents_from_positions(I.roles_input(spark, data_dir)).groupBy("stop_id").agg(
        F.count(F.lit(1)).alias("incident_count")
    )
    return H.top_k(per_stop, by="incident_count")


def hotspot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The individual pairs at the ten worst stops.

    The ten stops come from the counts; only pings at those stops then enter the
    pair join, so the pairs elsewhere are never built.
    """
    top = H.top_k(_counts(spark, data_dir))
    return B.pairs_from_positions(I.roles_input(spark, data_dir), only_stops=top)


# ---- calls: headways, delays and forecasts --------------------------------------


def line_headway_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and stop: the time between one bus's departure and the next one's."""
    return C.headway_gaps(C.calls(I.city(spark, data_dir, I.CALL_INPUT)))


def line_stop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late the buses of each line run at each stop, counted once per call."""
    return C.stop_delays(I.city(spark, data_dir, I.CALL_INPUT))


def departure_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: how far expected departures miss the departures then observed."""
    columns = (*I.CALL_INPUT, "next_stop_id", "schedule_next_stop_departure")
    return C.forecast_errors(I.city(spark, data_dir, columns))


def departure_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected departures corrected by what the departures of other trips teach.

    Table ``departure_outcomes`` holds the forecasts with their outcomes, decoded once.
    """
    columns = (*I.CALL_INPUT, "next_stop_id", "schedule_next_stop_departure")
    outcomes = C.forecast_outcomes(I.city(spark, data_dir, columns)).where("departed is not null")
    return corrected_departures(save_table(outcomes, "departure_outcomes"))


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the buses of each line take from stop to stop, against the timetable."""
    columns = (*I.CALL_INPUT, "next_stop_id", "schedule_next_stop_departure")
    return run_times(I.city(spark, data_dir, columns))


def bunching_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a trip begins to follow another one of its line closely, and for how long."""
    return episodes(C.calls(I.city(spark, data_dir, I.CALL_INPUT)))


def line_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``line_service_report``: trips, lateness, headways and bunching of every line.

    The pings are decoded once, into ``line_report_pings``, which every part then reads.
    """
    pings = save_table(I.report_input(spark, data_dir), "line_report_pings")
    return save_table(line_report(pings, I.names(spark, data_dir)), "line_service_report")


def nearest_bus_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city ping, the distance to the nearest other bus of its line at that time."""
    columns = ("bus_number", "bus_registr_num", "observed_at", "bus_geo")
    return nearest_buses(I.city(spark, data_dir, columns))


# ---- names, positions and markers ---------------------------------------------


def stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``stops_names_table``: each platform's place name and main id."""
    return save_table(I.names(spark, data_dir), "stops_names_table")


def stop_names_all_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id of every platform with its place name."""
    return S.stop_names_all_ids(I.catalog(spark, data_dir))


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids the catalogue lists more than once."""
    return S.duplicate_ids(S.stop_names_all_ids(I.catalog(spark, data_dir)))


def catalog_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the catalogue: documents, groups, platforms and named ids."""
    return S.catalog_sizes(I.catalog(spark, data_dir))


def _top(spark: SparkSession, data_dir: str) -> DataFrame:
    return save_table(H.top_k(_counts(spark, data_dir)), "top_collision_places")


def _ranked(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("collision_count").desc(), "stop_id")


def _named_order(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("collision_count").desc(), "stop_id", "stop_name")


def _named(spark: SparkSession, data_dir: str) -> DataFrame:
    top = _top(spark, data_dir)
    return replace_table(H.name_hotspots(top, I.names(spark, data_dir)), "top_collision_places")


def named_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``top_collision_places``, replaced by the named version of the top ten."""
    return _named_order(_named(spark, data_dir))


def unnamed_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten stops the catalogue cannot name."""
    return H.unnamed_hotspots(H.top_k(_counts(spark, data_dir)), I.names(spark, data_dir))


def unlisted_stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """A name for each served stop that the catalogue lacks, from the nearest platform.

    The stops and their positions are written as table ``unlisted_stops`` first.
    """
    catalog = I.catalog(spark, data_dir)
    city = I.city(spark, data_dir, ("last_stop_id", "bus_state", "bus_geo"))
    stops = save_table(unlisted_stops(city, S.stop_names_all_ids(catalog)), "unlisted_stops")
    return name_from_nearest(stops, platform_places(catalog))


def named_pairs_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts of every stop, with catalogue names where known."""
    return H.named_counts(_counts(spark, data_dir), I.names(spark, data_dir))


def _positions_of(spark: SparkSession, data_dir: str, named: DataFrame) -> DataFrame:
    city = I.city(spark, data_dir, ("last_stop_id", "bus_geo"))
    return save_table(H.hotspot_positions(city, named), "df_geo_table")


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _positions_of(spark, data_dir, _named(spark, data_dir))


def hotspot_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``df_geo_table``: coordinates of every ping at a named hotspot."""
    return _positions(spark, data_dir)


def hotspot_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 300 hotspot positions in (stop, x, y) order, for the map."""
    return H.map_points(_positions(spark, data_dir))


def hotspot_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One marker per named hotspot at the exact median position."""
    return H.hotspot_markers(_positions(spark, data_dir))


def hotspot_markers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One marker per named hotspot at an approximate median position."""
    return H.hotspot_markers_approx(_positions(spark, data_dir))


def hotspot_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each named hotspot with its name, count and marker."""
    named = _named(spark, data_dir)
    return H.dashboard(named, H.hotspot_markers(_positions_of(spark, data_dir, named)))


# ---- feed checks ----------------------------------------------------------------


def feed_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per feed."""
    return Q.record_counts(I.feeds(spark, data_dir))


def undecodable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``quarantined_records``: feed records whose value is not a readable ping."""
    return save_table(Q.undecodable_records(I.feeds(spark, data_dir)), "quarantined_records")


def clean_ping_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table ``ping_history``: both feeds' readable pings, typed, each once.

    The records that cannot be read go to ``quarantined_records``. Copies and quarantined
    records add up to the records of both feeds.
    """
    undecodable_records(spark, data_dir)
    return save_table(ping_history(I.feeds(spark, data_dir)), "ping_history")


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: unreadable records and readable ones missing detection fields."""
    return Q.quality_report(I.feeds(spark, data_dir))


def late_ping_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: how many pings reach the broker over ten minutes after observation."""
    return Q.late_ping_counts(I.feeds(spark, data_dir))


# ---- the whole batch job --------------------------------------------------------


def _detection_tables(spark: SparkSession, data_dir: str, snapshot: DataFrame) -> dict[str, DataFrame]:
    """Every table of the bunching analysis, by name, from frozen city pings.

    Each step is written as its table and the next step reads that table, so the
    tables are consistent with each other and every step is computed once.
    """
    city = save_table(P.city_positions(nested_pings(snapshot)), "buses_city")
    lead = save_table(B.leaders(city), "first_buses")
    follow = save_table(B.followers(city), "following_buses")
    pairs = save_table(B.bunching_pairs(lead, follow), "collisions")
    counts = pairs.groupBy("stop_id").agg(F.count("stop_id").alias("collision_count"))
    top = save_table(H.top_k(counts), "top_collision_places")
    names = save_table(I.names(spark, data_dir), "stops_names_table")
    named = replace_table(H.name_hotspots(top, names), "top_collision_places")
    return {
        "buses_city": city,
        "first_buses": lead,
        "following_buses": follow,
        "collisions": pairs,
        "stops_names_table": names,
        "top_collision_places": named,
    }


def _frozen(records: DataFrame, name: str) -> DataFrame:
    return save_table(frozen_pings(records), name)


def detect_bunching_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """From a frozen snapshot of the city feed to the named ten worst stops."""
    tables = _detection_tables(spark, data_dir, _frozen(I.city_records(spark, data_dir), "data_buses"))
    return _named_order(tables["top_collision_places"])


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freeze both feeds, derive every table from these snapshots, and report all table sizes.

    Records that arrive during the run change nothing. The shared-stop table ``buses`` is
    only counted: it has a row for every two pings at a stop.
    """
    frozen = {
        "data_buses": _frozen(I.city_records(spark, data_dir), "data_buses"),
        "data_regbuses": _frozen(I.regional_records(spark, data_dir), "data_regbuses"),
    }
    tables = frozen | _detection_tables(spark, data_dir, frozen["data_buses"])
    city = tables["buses_city"]
    regional = save_table(P.regional_positions(nested_pings(frozen["data_regbuses"])), "buses_reg")
    tables["buses_reg"] = regional
    tables["df_geo_table"] = save_table(H.hotspot_positions(city, tables["top_collision_places"]), "df_geo_table")
    sizes = Q.record_counts(tables).toDF("table_name", "row_count")
    shared = P.shared_stop_row_count(city, regional).select(F.lit("buses").alias("table_name"), F.col("joined_rows").alias("row_count"))
    return sizes.unionByName(shared)
