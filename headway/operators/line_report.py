"""One row per line that sums up its service: trips, lateness, headways and bunching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.operators.bunching import incidents_from_positions
from headway.operators.calls import call_delays, calls, headway_gaps
from headway.operators.quantiles import median, running_counts


def line_report(city: DataFrame, names: DataFrame) -> DataFrame:
    """The service of every line in ``city``: positions with the ping field ``is_canceled``.

    ``trips`` and ``canceled_trips`` count trip ids, ``calls`` those with a delay. The worst
    stop is the one with most bunching incidents, named by ``names`` (stop_name, station_id).
    Counts of nothing are 0, other values NULL. Repeated records change nothing. Every part
    is summed up to a row per line before the parts are joined.
    """
    seen = city.where("bus_number is not null").groupBy("bus_number", "trip_id")
    trips = seen.agg(F.max("is_canceled").alias("canceled")).groupBy("bus_number").agg(
        F.count("trip_id").alias("trips"), F.count(F.when(F.col("canceled"), F.col("trip_id"))).alias("canceled_trips")
    )
    late = call_delays(city).groupBy("bus_number").agg(
        F.count(F.lit(1)).alias("calls"), F.avg("delay").alias("mean_delay")
    )
    gaps = running_counts(headway_gaps(calls(city)), ["bus_number"], "gap_seconds")
    gaps = gaps.groupBy("bus_number").agg(median("gap_seconds").alias("median_gap"))
    per_stop = incidents_from_positions(city).groupBy("bus_number", "stop_id").agg(F.count(F.lit(1)).alias("n"))
    bunched = per_stop.groupBy("bus_number").agg(
        F.sum("n").alias("incidents"), F.min(F.struct(-F.col("n"), "stop_id"))["stop_id"].alias("worst_stop_id")
    )
    named = names.groupBy(F.col("station_id").alias("worst_stop_id")).agg(F.min("stop_name").alias("worst_stop_name"))
    report = trips.join(late, "bus_number", "left").join(gaps, "bus_number", "left").join(bunched, "bus_number", "left")
    return report.join(named, "worst_stop_id", "left").fillna(0, ["calls", "incidents"]).select(
        "bus_number", "trips", "canceled_trips", "calls", "mean_delay", "median_gap", "incidents",
        "worst_stop_id", "worst_stop_name",
    )
