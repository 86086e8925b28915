"""Correct expected departures by how far those of other trips missed.

The correction of a forecast is the typical miss at its line and stop, drawn towards that
of the whole line, which is drawn towards that of all lines. The fewer trips a place has
seen, the more the wider one counts. A trip's own misses are left out of what corrects it,
so every row shows how the model does on trips that it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import MICROS_PER_SECOND
from headway.operators.calls import exact_total
from headway.operators.quantiles import running_counts

TRIP = ["bus_number", "trip_id"]


def _trip_misses(outcomes: DataFrame) -> DataFrame:
    """Each trip's mean miss in whole seconds: over all (level 0), its line (1), each stop (2)."""
    line, stop, none = F.col("bus_number"), F.col("stop_id"), F.lit("")
    scopes = [(0, none, none), (1, line, none), (2, line, stop)]
    scope = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), a.alias("line"), b.alias("stop")) for level, a, b in scopes
    ]))
    mean = exact_total(F.col("expected") - F.col("departed"), F.col("n")) / F.sum("n")
    return (
        outcomes.select(*TRIP, "expected", "departed", "n", scope.alias("scope"))
        .groupBy("scope", *TRIP)
        .agg(F.round(mean / MICROS_PER_SECOND).cast("long").alias("miss"))
    )


def _misses_of_others(misses: DataFrame) -> DataFrame:
    """Each row of ``_trip_misses`` with the median of the ``others`` in its scope.

    Without one trip, the middle of the rest is one of two neighbours in the order of
    all, so two values per scope serve every trip. Of two middle values the lower counts.
    """
    rank = F.floor(F.col("total") / 2)
    middle = running_counts(misses, ["scope"], "miss").groupBy("scope").agg(
        (F.max("total") - 1).alias("others"),
        F.min(F.when(F.col("up_to") >= rank, F.col("miss"))).alias("low"),
        F.min(F.when(F.col("up_to") > rank, F.col("miss"))).alias("high"),
    )
    rest = F.when(F.col("miss") > F.col("low"), F.col("low")).otherwise(F.col("high"))
    return misses.join(middle, "scope").select(
        "scope", *TRIP, "others", F.when(F.col("others") > 0, rest).otherwise(0).alias("typical")
    )


def corrected_departures(outcomes: DataFrame, wider_trips: int = 50) -> DataFrame:
    """One row per forecast with an outcome, as often as it was made.

    ``outcomes`` are rows of ``forecast_outcomes`` with a departure; they are read twice.
    ``predicted_departure`` is ``expected_departure2`` less the typical miss of other
    trips, and equals it if no other trip has an outcome. The misses of a stop weigh as
    many trips as it has, those of the wider scope ``wider_trips``.
    """
    learned = _misses_of_others(_trip_misses(outcomes))
    level, of_trip = F.col("scope.level"), Window.partitionBy(*TRIP)

    def wide(column: str, at: int):
        return F.max(F.when(level == at, F.col(column))).over(of_trip)

    def drawn(typical, others, wider):
        return (typical * others + wider * wider_trips) / (others + wider_trips)

    line = drawn(wide("typical", 1), wide("others", 1), wide("typical", 0))
    corrections = (
        learned.withColumn("line_miss", line)
        .where(level == 2)
        .select(*TRIP, F.col("scope.stop").alias("stop_id"), drawn(F.col("typical"), F.col("others"), F.col("line_miss")).alias("miss"))
    )
    predicted = F.col("expected") - F.round(F.col("miss") * MICROS_PER_SECOND).cast("long")
    return (
        outcomes.join(corrections, [*TRIP, "stop_id"])
        .withColumn("_time", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
        .select(
            *TRIP,
            "stop_id",
            F.timestamp_micros("expected").alias("expected_departure2"),
            F.timestamp_micros("departed").alias("departed_at"),
            F.timestamp_micros(predicted).alias("predicted_departure"),
        )
    )
