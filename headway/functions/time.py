"""Instants and durations that do not depend on the session time zone.

Feed times are ISO 8601 text with an offset or ``Z``. A plain cast would also accept
text without an offset and read it in the session zone, so the same data would give
different answers on differently configured clusters. ``parse_instant`` only accepts
text that names an instant, and all arithmetic runs on epoch microseconds, which
also keeps durations exact across daylight-saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# ISO 8601 date and time to the second, optional fraction, and a mandatory
# offset: Z, +hh, +hhmm or +hh:mm.
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text: Column | str) -> Column:
    """Timestamp of an ISO 8601 instant; NULL for anything else, never an error."""
    text = _col(text)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch, a zone-free long."""
    return F.unix_micros(_col(ts))


def add_seconds(ts: Column | str, seconds: Column | str) -> Column:
    """``ts`` moved by a whole number of seconds; NULL when either side is NULL."""
    return F.timestamp_micros(
        F.unix_micros(_col(ts)) + _col(seconds).cast("long") * MICROS_PER_SECOND
    )


def truncated_seconds(micros: Column | str) -> Column:
    """A duration in microseconds as whole seconds, truncated toward zero."""
    return F.call_function("div", _col(micros), F.lit(MICROS_PER_SECOND))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, truncated toward zero (180.9 s gives 180)."""
    return truncated_seconds(epoch_micros(end) - epoch_micros(start))
