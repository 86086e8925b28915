"""Bus bunching: a bus standing at a stop (the leader) and a bus of the same line
expected at that stop within a few minutes of it (the follower).

The leader's time is its observation time; the follower's is its scheduled
departure from the stop plus its current delay. The gap is compared in whole
seconds truncated toward zero, so with the default 180 s band, 180.9 s counts and
181 s does not. Pairs have bag semantics: m leader pings and n follower pings in
the band give m x n pairs, and a bus may pair with its own approach to the stop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.time import (
    MICROS_PER_SECOND,
    add_seconds,
    epoch_micros,
    parse_instant,
    truncated_seconds,
)
from headway.operators.band_count import band_counts
from headway.operators.band_join import band_join

AT_STOP = "at_stop"
MAX_GAP_SECONDS = 180
HOUR_MICROS = 3600 * MICROS_PER_SECOND

LEADER_COLUMNS = [
    "bus_number",
    "bus_registr_num",
    "trip_id",
    "last_stop_id",
    "delay",
    "expected_departure1",
    "bus_state",
]
FOLLOWER_COLUMNS = [
    "bus_number",
    "bus_registr_num",
    "trip_id",
    "next_stop_id",
    "delay",
    "bus_state",
    "observed_at",
    "schedule_next_stop_departure",
    "expected_departure2",
]
PAIR_COLUMNS = [
    "bus_number",
    "bus_registr_num1",
    "bus_registr_num2",
    "stop_id",
    "expected_departure1",
    "expected_departure2",
    "diff_seconds",
]
ANY_LINE_PAIR_COLUMNS = [
    "bus_number1",
    "bus_number2",
    "bus_registr_num1",
    "bus_registr_num2",
    "stop_id",
    "expected_departure1",
    "expected_departure2",
    "diff_seconds",
]


def leaders(city: DataFrame, state: str = AT_STOP, keep: Sequence[str] = ()) -> DataFrame:
    """City pings of buses standing at a stop, with their own time as departure.

    The state must match exactly (case and spaces count); cancelled or untracked
    trips are not excluded. A time that does not parse gives NULL.
    """
    return city.where(F.col("bus_state") == state).select(
        "bus_number",
        "bus_registr_num",
        "trip_id",
        "last_stop_id",
        "delay",
        parse_instant("observed_at").alias("expected_departure1"),
        "bus_state",
        *keep,
    )


def followers(city: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every city ping with the time it should leave its next stop.

    ``expected_departure2`` is the scheduled departure plus the delay in seconds;
    a NULL delay leaves it NULL rather than counting as on time.
    """
    departure = parse_instant("schedule_next_stop_departure")
    return city.select(
        "bus_number",
        "bus_registr_num",
        "trip_id",
        "next_stop_id",
        "delay",
        "bus_state",
        parse_instant("observed_at").alias("observed_at"),
        departure.alias("schedule_next_stop_departure"),
        add_seconds(departure, F.col("delay")).alias("expected_departure2"),
        *keep,
    )


def _gap_micros(max_gap_seconds: int) -> int:
    # |truncate(d)| <= g  <=>  |d| < g + 1 second, exactly, on microseconds.
    return (max_gap_seconds + 1) * MICROS_PER_SECOND


def _leader_side(lead: DataFrame, cols: Sequence[str]) -> DataFrame:
    return lead.select(
        F.col("last_stop_id").alias("_stop1"),
        F.col("bus_number").alias("_line1"),
        epoch_micros("expected_departure1").alias("_t1"),
        *cols,
    )


def _follower_side(follow: DataFrame, cols: Sequence[str]) -> DataFrame:
    return follow.select(
        F.col("next_stop_id").alias("_stop2"),
        F.col("bus_number").alias("_line2"),
        epoch_micros("expected_departure2").alias("_t2"),
        *cols,
    )


def _join(
    left: DataFrame, right: DataFrame, same_line: bool, max_gap_seconds: int
) -> DataFrame:
    on = [("_stop1", "_stop2")] + ([("_line1", "_line2")] if same_line else [])
    return band_join(left, right, on, "_t1", "_t2", _gap_micros(max_gap_seconds))


def bunching_pairs(
    lead: DataFrame,
    follow: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    same_line: bool = True,
    exclude_self: bool = False,
    keep_leader: Sequence[str] = (),
    keep_follower: Sequence[str] = (),
) -> DataFrame:
    """Leader x follower pairs at one stop within the band, one row per ping pair.

    ``same_line=False`` pairs buses of any line and returns both line numbers.
    ``exclude_self=True`` drops pairs whose two vehicle numbers are known and
    equal. ``keep_leader`` / ``keep_follower`` carry extra columns, suffixed
    ``1`` and ``2``.
    """
    left = _leader_side(
        lead,
        [
            F.col("bus_registr_num").alias("bus_registr_num1"),
            F.col("expected_departure1"),
            *[F.col(c).alias(f"{c}1") for c in keep_leader],
        ],
    )
    right = _follower_side(
        follow,
        [
            F.col("bus_registr_num").alias("bus_registr_num2"),
            F.col("expected_departure2"),
            *[F.col(c).alias(f"{c}2") for c in keep_follower],
        ],
    )
    pairs = _join(left, right, same_line, max_gap_seconds)
    if exclude_self:
        pairs = pairs.where(
            ~F.coalesce(F.col("bus_registr_num1") == F.col("bus_registr_num2"), F.lit(False))
        )
    lines = (
        [F.col("_line1").alias("bus_number")]
        if same_line
        else [F.col("_line1").alias("bus_number1"), F.col("_line2").alias("bus_number2")]
    )
    return pairs.select(
        *lines,
        "bus_registr_num1",
        "bus_registr_num2",
        F.col("_stop1").alias("stop_id"),
        "expected_departure1",
        "expected_departure2",
        truncated_seconds(F.col("_t2") - F.col("_t1")).alias("diff_seconds"),
        *[f"{c}1" for c in keep_leader],
        *[f"{c}2" for c in keep_follower],
    )


def pairs_from_positions(
    city: DataFrame,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    same_line: bool = True,
    exclude_self: bool = False,
    state: str = AT_STOP,
    only_stops: DataFrame | None = None,
) -> DataFrame:
    """``bunching_pairs`` straight from city positions, decoding each ping once.

    The role rows of all pings are dealt out once (round-robin); the leader and
    follower sides are both read from that one shuffle, and each keeps its own
    role inside the band join's bucket generator. ``only_stops`` (a small table
    with a ``stop_id`` column, broadcast) limits the pairs to those stops before
    anything is shuffled.
    """
    spread = int(city.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    roles = ping_roles(city, state, (), ("bus_registr_num",))
    if only_stops is not None:
        ids = F.broadcast(only_stops.select(F.col("stop_id").alias("_only")))
        roles = roles.join(ids, F.col("_stop") == F.col("_only"), "left_semi")
    roles = roles.repartition(spread)

    def side(suffix: str) -> DataFrame:
        return roles.select(
            F.col("_stop").alias(f"_stop{suffix}"),
            F.col("_line").alias(f"_line{suffix}"),
            F.col("_t").alias(f"_t{suffix}"),
            F.col("bus_registr_num").alias(f"bus_registr_num{suffix}"),
            F.col("_lead").alias(f"_lead{suffix}"),
        )

    left, right = side("1"), side("2")
    on = [("_stop1", "_stop2")] + ([("_line1", "_line2")] if same_line else [])
    pairs = band_join(
        left,
        right,
        on,
        "_t1",
        "_t2",
        _gap_micros(max_gap_seconds),
        left_when=F.col("_lead1") == 1,
        right_when=F.col("_lead2") == 0,
    )
    if exclude_self:
        pairs = pairs.where(
            ~F.coalesce(F.col("bus_registr_num1") == F.col("bus_registr_num2"), F.lit(False))
        )
    lines = (
        [F.col("_line1").alias("bus_number")]
        if same_line
        else [F.col("_line1").alias("bus_number1"), F.col("_line2").alias("bus_number2")]
    )
    return pairs.select(
        *lines,
        "bus_registr_num1",
        "bus_registr_num2",
        F.col("_stop1").alias("stop_id"),
        F.timestamp_micros("_t1").alias("expected_departure1"),
        F.timestamp_micros("_t2").alias("expected_departure2"),
        truncated_seconds(F.col("_t2") - F.col("_t1")).alias("diff_seconds"),
    )


def _hour_of_day(micros: F.Column) -> F.Column:
    return F.pmod(F.call_function("div", micros, F.lit(HOUR_MICROS)), F.lit(24)).cast("int")


def _counted(
    roles: DataFrame, by: Sequence[str], same_line: bool, max_gap_seconds: int, count_name: str
) -> DataFrame:
    """Pairs per group, from rows of ``ping_roles`` with the leader's type as ``bus``."""
    names = {"stop_id": F.col("_stop"), "bus_number": F.col("_line"), "hour": _hour_of_day(F.col("_t"))}
    rows = roles.withColumns({name: names[name] for name in by if name in names})
    keys = ["_stop", "_line"] if same_line else ["_stop"]
    return band_counts(rows, keys, "_t", _gap_micros(max_gap_seconds), F.col("_lead") == 1, by, count_name)


def _gap_totals(left: DataFrame, right: DataFrame, max_gap_seconds: int) -> DataFrame:
    """One row: the number of pairs and the sum of their gaps, from counted sides.

    A sum of truncated gaps cannot be had from running counts, so equal instants are
    counted first (``_m`` leaders, ``_n`` followers) and each two of them joined once.
    """
    weight = F.col("_m") * F.col("_n")
    gap = truncated_seconds(F.col("_t2") - F.col("_t1"))
    return _join(left, right, True, max_gap_seconds).agg(
        F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias("pairs"),
        F.sum(weight * gap).cast("long").alias("diff_seconds_sum"),
    )


def pair_counts(
    lead: DataFrame,
    follow: DataFrame,
    by: Sequence[str] = ("stop_id",),
    max_gap_seconds: int = MAX_GAP_SECONDS,
    same_line: bool = True,
    count_name: str = "collision_count",
) -> DataFrame:
    """Number of bunching pairs per group, from leader and follower tables, without
    building the pairs.

    Grouping keys may be ``stop_id``, ``bus_number``, ``bus`` (the leader's vehicle type)
    and ``hour`` (the UTC hour of day of the leader's time). The result equals counting
    ``bunching_pairs`` rows.
    """
    bus = ["bus"] if "bus" in by else []
    left = lead.select(
        F.col("last_stop_id").alias("_stop"), F.col("bus_number").alias("_line"),
        epoch_micros("expected_departure1").alias("_t"), F.lit(1).alias("_lead"), *bus,
    )
    right = follow.select(
        F.col("next_stop_id").alias("_stop"), F.col("bus_number").alias("_line"),
        epoch_micros("expected_departure2").alias("_t"), F.lit(0).alias("_lead"),
    )
    roles = left.unionByName(right, allowMissingColumns=True)
    return _counted(roles, by, same_line, max_gap_seconds, count_name)


def ping_roles(
    city: DataFrame,
    state: str = AT_STOP,
    leader_keys: Sequence[str] = (),
    shared_keys: Sequence[str] = (),
) -> DataFrame:
    """The roles each city ping plays, one row per role.

    A ping standing at a stop is a leader there at its observation time; every
    ping is a follower at its next stop at its expected departure. Rows carry
    ``_stop, _line, _t`` (epoch microseconds), ``_lead`` / ``_follow`` flags, the
    ``shared_keys`` of the ping and the ``leader_keys`` (NULL on follower rows).
    Both roles come from one pass over the pings, so the feed is decoded once.
    """
    t1 = epoch_micros(parse_instant("observed_at"))
    departure = parse_instant("schedule_next_stop_departure")
    t2 = epoch_micros(add_seconds(departure, F.col("delay")))

    def role(stop: str, t: F.Column, lead: int, condition: F.Column) -> F.Column:
        fields = [
            F.col(stop).alias("_stop"),
            F.col("bus_number").alias("_line"),
            t.alias("_t"),
            F.lit(lead).alias("_lead"),
            F.lit(1 - lead).alias("_follow"),
            *[F.col(k).alias(k) for k in shared_keys],
            *[(F.col(k) if lead else F.lit(None).cast(city.schema[k].dataType)).alias(k) for k in leader_keys],
        ]
        return F.when(condition & t.isNotNull() & F.col(stop).isNotNull(), F.struct(*fields))

    roles = F.array(
        role("last_stop_id", t1, 1, F.col("bus_state") == state),
        role("next_stop_id", t2, 0, F.lit(True)),
    )
    return city.select(F.inline(F.filter(roles, lambda r: r.isNotNull())))


def _role_sides(
    city: DataFrame,
    state: str,
    leader_keys: Sequence[str],
    shared_keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Counted leader and follower sides from one aggregate over the ping roles.

    Identical (stop, line, instant, keys) role rows are counted once per role;
    both sides read that single aggregate (Spark reuses its shuffle), and the
    role tests are on aggregated counts, so they stay above it.
    """
    keys = [*shared_keys, *leader_keys]
    # Both counts live in one struct column, so the aggregate is the same for the
    # two sides (column pruning cannot trim it per side) and its shuffle is shared.
    counted = (
        ping_roles(city, state, leader_keys, shared_keys)
        .groupBy("_stop", "_line", "_t", *keys)
        .agg(F.struct(F.sum("_lead").alias("m"), F.sum("_follow").alias("n")).alias("_c"))
    )
    left = counted.where(F.col("_c.m") > 0).select(
        F.col("_stop").alias("_stop1"), F.col("_line").alias("_line1"), F.col("_t").alias("_t1"),
        *[F.col(k).alias(f"{k}1" if k in shared_keys else k) for k in keys], F.col("_c.m").alias("_m"),
    )
    right = counted.where(F.col("_c.n") > 0).select(
        F.col("_stop").alias("_stop2"), F.col("_line").alias("_line2"), F.col("_t").alias("_t2"),
        *[F.col(k).alias(f"{k}2") for k in shared_keys], F.col("_c.n").alias("_n"),
    )
    return left, right


def pair_counts_from_positions(
    city: DataFrame,
    by: Sequence[str] = ("stop_id",),
    max_gap_seconds: int = MAX_GAP_SECONDS,
    same_line: bool = True,
    count_name: str = "collision_count",
    state: str = AT_STOP,
) -> DataFrame:
    """``pair_counts`` straight from city positions, in one pass over the pings."""
    roles = ping_roles(city, state, ["bus"] if "bus" in by else [])
    return _counted(roles, by, same_line, max_gap_seconds, count_name)


def cross_feed_counts(
    city: DataFrame, regional: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS, state: str = AT_STOP
) -> DataFrame:
    """Per stop: pairs of a bus standing there and one of the other feed expected there.

    Both tables have the columns of ``city_positions``. Lines need not match, and pairs
    within one feed do not count. ``city_first`` has the pairs whose leader is a city bus,
    ``regional_first`` the others. Stops without a pair are left out.
    """
    # A leader meets the followers of the other feed: both carry the leader's feed as key.
    pings = ping_roles(city, state).withColumn("_leader_is_city", F.col("_lead") == 1).unionByName(
        ping_roles(regional, state).withColumn("_leader_is_city", F.col("_lead") == 0)
    )
    keys = ["_stop", "_leader_is_city"]
    counted = band_counts(pings, keys, "_t", _gap_micros(max_gap_seconds), F.col("_lead") == 1, keys, "pairs")

    def pairs_if(city_first: bool) -> F.Column:
        mine = F.when(F.col("_leader_is_city") == city_first, F.col("pairs")).otherwise(0)
        return F.sum(mine)

    return counted.groupBy(F.col("_stop").alias("stop_id")).agg(
        pairs_if(True).alias("city_first"), pairs_if(False).alias("regional_first")
    )


def total_pairs(
    lead: DataFrame, follow: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """One row: the number of same-line pairs and the sum of their gaps.

    With no pairs the count is 0 and the sum NULL.
    """
    left = _leader_side(lead, []).groupBy("_stop1", "_line1", "_t1").agg(F.count(F.lit(1)).alias("_m"))
    right = _follower_side(follow, []).groupBy("_stop2", "_line2", "_t2").agg(F.count(F.lit(1)).alias("_n"))
    return _gap_totals(left, right, max_gap_seconds)


def total_pairs_from_positions(city: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """``total_pairs`` straight from city positions, in one pass over the pings."""
    return _gap_totals(*_role_sides(city, AT_STOP, (), ()), max_gap_seconds)


def _incidents(left: DataFrame, right: DataFrame, max_gap_seconds: int) -> DataFrame:
    pairs = _join(left, right, True, max_gap_seconds).where(
        ~F.coalesce(F.col("_veh1") == F.col("_veh2"), F.lit(False))
    )
    return pairs.select(
        F.col("_stop1").alias("stop_id"),
        F.col("_line1").alias("bus_number"),
        "trip_id1",
        "trip_id2",
    ).distinct()


def incidents_from_positions(city: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """``bunching_incidents`` straight from city positions, in one pass over the pings."""
    keyed = city.withColumn("_veh", F.col("bus_registr_num"))
    left, right = _role_sides(keyed, AT_STOP, (), ("trip_id", "_veh"))
    return _incidents(left, right, max_gap_seconds)


def bunching_incidents(
    lead: DataFrame, follow: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Distinct (stop, line, leader trip, follower trip) meetings, self-pairs excluded.

    Many pings of the same two trips at one stop give one row, so the result does
    not grow with the reporting rate. Each side is de-duplicated on what the test
    needs before the join, which also collapses retried copies.
    """
    left = (
        _leader_side(
            lead,
            [F.col("trip_id").alias("trip_id1"), F.col("bus_registr_num").alias("_veh1")],
        )
        .where(F.col("_t1").isNotNull())
        .distinct()
    )
    right = (
        _follower_side(
            follow,
            [F.col("trip_id").alias("trip_id2"), F.col("bus_registr_num").alias("_veh2")],
        )
        .where(F.col("_t2").isNotNull())
        .distinct()
    )
    return _incidents(left, right, max_gap_seconds)


def bunching_report(
    lead: DataFrame, follow: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Pairs counted by place, leader vehicle type and line."""
    counts = pair_counts(
        lead, follow, ("stop_id", "bus", "bus_number"), max_gap_seconds, count_name="pairs"
    )
    return counts.select("stop_id", "bus", "bus_number", "pairs")


def bunching_by_hour(
    lead: DataFrame, follow: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Same-line pairs per stop and UTC hour of day (0-23) of the leader's time."""
    return pair_counts(lead, follow, ("stop_id", "hour"), max_gap_seconds)
