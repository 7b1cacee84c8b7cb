"""Time arithmetic that does not depend on the session time zone.

Landing times are stored as timestamps without time zone (UTC wall clock),
and account documents carry epoch milliseconds. Both are converted here by
arithmetic from the epoch, never through the session time zone, so results
are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp without time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", _epoch(), t)


def from_epoch_millis(ms: Column | str) -> Column:
    """UTC timestamp (without time zone) from epoch milliseconds; null stays null."""
    m = F.col(ms) if isinstance(ms, str) else ms
    return F.timestamp_add("MILLISECOND", m, _epoch())


def utc_wall_clock(instant: Column | str) -> Column:
    """A timestamp with time zone as its UTC wall clock, without time zone."""
    i = F.col(instant) if isinstance(instant, str) else instant
    return F.timestamp_add("MICROSECOND", F.unix_micros(i), _epoch())


def wall_clock_literal(value) -> Column:
    """A literal timestamp without time zone from a naive ``datetime``.

    Passing a ``datetime`` straight to ``lit`` would read it in the local time
    zone of the Python process; spelling it as text keeps the wall clock.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
