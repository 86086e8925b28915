"""Trips followed from call to call: run times between stops, and bunching episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import MICROS_PER_SECOND, truncated_seconds
from headway.operators.bunching import AT_STOP, MAX_GAP_SECONDS
from headway.operators.calls import CALL_KEYS, scheduled_second, standing_pings, successive_calls
from headway.operators.quantiles import median, running_counts


def segment_runs(city: DataFrame, state: str = AT_STOP) -> DataFrame:
    """Every run of a bus from one call to another that the first one's pings announce.

    A ping names its trip's next stop and the scheduled departure there; the call with
    that line, trip, stop and time (to the second) ends the run. Many pings that announce
    the same call are one run. ``run`` is the time between the two departures, and ``loss``
    what it exceeds the timetable by, both in microseconds.
    """
    next_time = scheduled_second("schedule_next_stop_departure").alias("next_scheduled")
    pings = standing_pings(city, state, F.col("next_stop_id"), next_time)
    announced = pings.groupBy(*CALL_KEYS, "next_stop_id", "next_scheduled").agg(F.max("observed").alias("departed"))
    found = announced.withColumn("departed", F.max("departed").over(Window.partitionBy(*CALL_KEYS)))

    # A call stands in its own place and, as an origin, in that of the call it announces.
    call = F.struct("stop_id", "scheduled", "departed")
    own = F.struct("stop_id", "scheduled", "departed", F.when(F.lit(False), call).alias("origin"))
    ahead = F.struct(
        F.col("next_stop_id").alias("stop_id"),
        F.col("next_scheduled").alias("scheduled"),
        F.lit(None).cast("long").alias("departed"),
        call.alias("origin"),
    )
    places = found.select("bus_number", "trip_id", F.inline(F.array(own, ahead))).dropna(subset=CALL_KEYS)
    met = places.withColumn("departed", F.max("departed").over(Window.partitionBy(*CALL_KEYS)))
    itself = (F.col("origin.stop_id") == F.col("stop_id")) & (F.col("origin.scheduled") == F.col("scheduled"))
    run = F.col("departed") - F.col("origin.departed")
    planned = (F.col("scheduled") - F.col("origin.scheduled")) * MICROS_PER_SECOND
    return met.where(F.col("origin").isNotNull() & F.col("departed").isNotNull() & ~itself).select(
        "bus_number",
        F.col("origin.stop_id").alias("from_stop_id"),
        F.col("stop_id").alias("to_stop_id"),
        run.alias("run"),
        (run - planned).alias("loss"),
    )


def segment_run_times(city: DataFrame, state: str = AT_STOP) -> DataFrame:
    """Per line and pair of successive stops: runs, median run time and mean loss in seconds."""
    keys = ["bus_number", "from_stop_id", "to_stop_id"]
    loss = F.sum(F.col("loss").cast("decimal(19,0)")).alias("loss")
    counted = running_counts(segment_runs(city, state), keys, "run", loss)
    return counted.groupBy(*keys).agg(
        F.sum("count").alias("runs"),
        (median("run") / MICROS_PER_SECOND).alias("median_run_seconds"),
        (F.sum("loss").cast("double") / F.sum("count") / MICROS_PER_SECOND).alias("mean_loss_seconds"),
    )


def bunching_episodes(found: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Runs of successive calls at which a trip closely follows the same other trip.

    ``found`` are calls. A call is bunched if another trip of its line left the stop just
    before it, at most ``max_gap_seconds`` earlier. A trip's calls are ordered by departure;
    an episode ends where a call is not bunched or another trip is ahead. Every bunched call
    is in exactly one episode. Trips are put in order one by one, each with all its days.
    """
    gap = truncated_seconds(F.col("later.departed") - F.col("departed"))
    bunched = successive_calls(found).select(
        "bus_number",
        "stop_id",
        F.col("later.trip_id").alias("trip_id"),
        F.col("later.scheduled").alias("scheduled"),
        F.col("trip_id").alias("ahead"),
        gap.alias("gap"),
    ).where((F.col("gap") <= max_gap_seconds) & (F.col("ahead") != F.col("trip_id")))

    trip = Window.partitionBy("bus_number", "trip_id").orderBy("departed", "scheduled", "stop_id")
    goes_on = F.col("ahead").eqNullSafe(F.lag("ahead").over(trip))
    call = F.struct("departed", "scheduled", "stop_id")
    return (
        found.join(bunched, CALL_KEYS, "left")
        .withColumn("starts", F.when(goes_on, 0).otherwise(1))
        .withColumn("episode", F.sum("starts").over(trip))
        .where("ahead is not null")
        .groupBy("bus_number", "trip_id", "episode", "ahead")
        .agg(F.min(call).alias("first"), F.max(call).alias("last"), F.count(F.lit(1)).alias("calls"), F.min("gap").alias("gap"))
        .select(
            "bus_number",
            F.col("ahead").alias("trip_id1"),
            F.col("trip_id").alias("trip_id2"),
            F.col("first.stop_id").alias("first_stop_id"),
            F.col("last.stop_id").alias("last_stop_id"),
            F.timestamp_micros("first.departed").alias("started_at"),
            F.timestamp_micros("last.departed").alias("ended_at"),
            "calls",
            F.col("gap").alias("min_gap_seconds"),
        )
    )
