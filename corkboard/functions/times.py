"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc`` and ``unix_micros`` convert such values through the session time zone, where some
local times do not exist (DST gaps). These functions are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, converting a timezone-aware ``timestamp`` to UTC."""
    utc = timestamp.replace(tzinfo=None) - (timestamp.utcoffset() or timedelta())
    return F.lit(utc.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(_EPOCH) + F.lit(_MICROSECOND) * F.unix_micros(
        timestamp
    )


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.lit(_MICROSECOND))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, truncated toward zero."""
    return F.call_function("div", end - start, F.lit(timedelta(milliseconds=1)))


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned window of length ``interval``."""
    offset_micros = F.pmod(
        micros_between(timestamp_ntz_literal(_EPOCH), timestamp),
        F.lit(interval // _MICROSECOND),
    )
    return timestamp - F.lit(_MICROSECOND) * offset_micros
