"""Calls: one trip's stay at one stop, seen in many pings.

A bus that stands at a stop keeps reporting. All its pings there for one scheduled
departure are one call, which leaves at the time of the latest of them. Results built on
calls do not depend on how often buses report, nor on records that arrive twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import (
    MICROS_PER_SECOND,
    add_seconds,
    epoch_micros,
    parse_instant,
    truncated_seconds,
)
from headway.operators.bunching import AT_STOP, MAX_GAP_SECONDS
from headway.operators.quantiles import running_counts

DAY_MICROS = 86_400 * MICROS_PER_SECOND

#: What tells calls apart; ``scheduled`` is the scheduled departure in epoch seconds.
CALL_KEYS = ["bus_number", "stop_id", "trip_id", "scheduled"]


def scheduled_second(column: str) -> Column:
    """A timetable column as epoch seconds, without the fraction."""
    return truncated_seconds(epoch_micros(parse_instant(column)))


def standing_pings(city: DataFrame, state: str, *keep: Column) -> DataFrame:
    """Pings of buses at a stop that belong to a call: its keys, ``observed`` and ``delay``."""
    rows = city.where(F.col("bus_state") == state).select(
        "bus_number",
        F.col("last_stop_id").alias("stop_id"),
        "trip_id",
        scheduled_second("schedule_last_stop_departure").alias("scheduled"),
        epoch_micros(parse_instant("observed_at")).alias("observed"),
        "delay",
        *keep,
    )
    return rows.dropna(subset=[*CALL_KEYS, "observed"])


def calls(city: DataFrame, state: str = AT_STOP) -> DataFrame:
    """One row per call: ``CALL_KEYS`` and ``departed``, its latest ping in epoch microseconds.

    Pings in another state, or without a line, stop, trip, observation time or scheduled
    departure, belong to no call.
    """
    return standing_pings(city, state).groupBy(*CALL_KEYS).agg(F.max("observed").alias("departed"))


def successive_calls(found: DataFrame) -> DataFrame:
    """Every call but the last of its line and stop, with the call after it.

    Calls are ordered by departure, then trip, then scheduled departure. The rows have
    their own columns and ``later``, the next call's. A line and stop are put in order day
    by day, so that a long history is not one task's work; the first and last call of each
    day then link the days.
    """
    keys, order = ["bus_number", "stop_id"], ["departed", "trip_id", "scheduled"]
    later = F.lead(F.struct(*order))
    day = Window.partitionBy(*keys, "_day").orderBy(*order)
    ordered = found.withColumn("_day", F.floor(F.col("departed") / DAY_MICROS)).select(
        *keys, *order, later.over(day).alias("later"), (F.row_number().over(day) == 1).alias("_first")
    )
    across_days = Window.partitionBy(*keys).orderBy(*order)
    edges = ordered.where("_first or later is null").select(
        *keys, *order, F.when(F.col("later").isNull(), later.over(across_days)).alias("later")
    )
    return ordered.drop("_first").unionByName(edges).where("later is not null")


def headway_gaps(found: DataFrame) -> DataFrame:
    """Per line and stop: the time from each call's departure to the next one's.

    n calls give n-1 rows. The gap is truncated to whole seconds.
    """
    return successive_calls(found).select(
        "bus_number",
        "stop_id",
        F.col("trip_id").alias("trip_id1"),
        F.col("later.trip_id").alias("trip_id2"),
        F.timestamp_micros("departed").alias("expected_departure1"),
        F.timestamp_micros("later.departed").alias("expected_departure2"),
        truncated_seconds(F.col("later.departed") - F.col("departed")).alias("gap_seconds"),
    )


def call_delays(city: DataFrame, state: str = AT_STOP) -> DataFrame:
    """One row per call with a ``delay``: the one that its latest ping with a delay reports.

    Of several equally late pings the largest delay counts.
    """
    latest = F.max(F.struct("observed", "delay"))["delay"].alias("delay")
    return standing_pings(city, state).where("delay is not null").groupBy(*CALL_KEYS).agg(latest)


def stop_delays(city: DataFrame, state: str = AT_STOP) -> DataFrame:
    """Per line and stop: how late its calls are, each counted once.

    Calls without a delay are left out. ``p90_delay`` is the smallest delay that nine
    tenths of the calls or more do not exceed.
    """
    counted = running_counts(call_delays(city, state), ["bus_number", "stop_id"], "delay")
    return counted.groupBy("bus_number", "stop_id").agg(
        F.sum("count").alias("calls"),
        (F.sum(F.col("delay") * F.col("count")) / F.sum("count")).alias("mean_delay"),
        F.min(F.when(F.col("up_to") * 10 >= F.col("total") * 9, F.col("delay"))).alias("p90_delay"),
        F.max("delay").alias("max_delay"),
    )


def forecast_outcomes(city: DataFrame, state: str = AT_STOP) -> DataFrame:
    """Expected departures with the departures then observed.

    Every ping forecasts that its bus leaves the next stop at the scheduled time plus the
    current delay. Its outcome is the call with that line, trip, stop and scheduled time.
    One row per distinct forecast: ``CALL_KEYS``, ``expected`` and ``departed`` in epoch
    microseconds (``departed`` is NULL without an outcome), and ``n``, how often it was made.
    """
    # Both roles come from one pass; equal rows are counted before they are brought together.
    departure = parse_instant("schedule_next_stop_departure")
    forecast = F.struct(
        F.col("next_stop_id").alias("stop_id"),
        scheduled_second("schedule_next_stop_departure").alias("scheduled"),
        epoch_micros(add_seconds(departure, F.col("delay"))).alias("expected"),
        F.lit(None).cast("long").alias("observed"),
    )
    outcome = F.struct(
        F.col("last_stop_id").alias("stop_id"),
        scheduled_second("schedule_last_stop_departure").alias("scheduled"),
        F.lit(None).cast("long").alias("expected"),
        F.when(F.col("bus_state") == state, epoch_micros(parse_instant("observed_at"))).alias("observed"),
    )
    rows = city.select("bus_number", "trip_id", F.inline(F.array(forecast, outcome))).dropna(subset=CALL_KEYS)
    rows = rows.where("expected is not null or observed is not null")
    counted = rows.groupBy(*CALL_KEYS, "expected", "observed").agg(F.count(F.lit(1)).alias("n"))
    departed = F.max("observed").over(Window.partitionBy(*CALL_KEYS))
    return counted.withColumn("departed", departed).where("expected is not null").drop("observed")


def exact_total(micros: Column, n: Column) -> Column:
    """The sum of microseconds that occur ``n`` times each, the same in any order."""
    return F.sum(micros.cast("decimal(19,0)") * n.cast("decimal(12,0)")).cast("double")


def forecast_errors(city: DataFrame, state: str = AT_STOP, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Per line: how far expected departures miss the departures then observed.

    Forecasts without an outcome only count in ``forecasts``. Errors are in seconds,
    positive when the bus left earlier than expected; ``within_band`` counts those that
    would not move a bus out of the bunching band. Repeated records are forecasts each.
    """
    errors = forecast_outcomes(city, state).withColumn("error", F.col("expected") - F.col("departed"))
    n, error = F.col("n"), F.col("error")
    observed = F.sum(F.when(error.isNotNull(), n).otherwise(0))

    def mean(micros: Column) -> Column:
        return exact_total(micros, n) / F.nullif(observed, F.lit(0)) / MICROS_PER_SECOND

    in_band = F.abs(error) < (max_gap_seconds + 1) * MICROS_PER_SECOND
    return errors.groupBy("bus_number").agg(
        F.sum("n").alias("forecasts"),
        observed.alias("observed"),
        mean(error).alias("mean_error"),
        mean(F.abs(error)).alias("mean_abs_error"),
        F.sum(F.when(in_band, n).otherwise(0)).alias("within_band"),
    )
