"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def instant(value: str | dt.datetime) -> dt.datetime:
    """An aware UTC datetime from ISO text such as ``2026-02-15T00:00:00Z``."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def instant_lit(value: str | dt.datetime) -> Column:
    return F.lit(instant(value))


def floor_ms(ts: Column, width_ms: int) -> Column:
    """Epoch milliseconds of ``ts`` rounded down to a multiple of ``width_ms``."""
    ms = F.unix_millis(ts)
    return ms - F.pmod(ms, F.lit(width_ms))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return F.timestamp_millis(floor_ms(ts, HOUR_MS))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of ``ts``."""
    return F.date_from_unix_date((floor_ms(ts, DAY_MS) / F.lit(DAY_MS)).cast("int"))


def iso_millis(ts: Column) -> Column:
    """ISO-8601 UTC text with milliseconds, omitting a zero fraction.

    ``2024-01-01T10:00:00Z`` and ``2024-01-01T10:00:00.120Z``, as Java's
    ``Instant.toString`` prints millisecond instants.
    """
    ms = F.unix_millis(ts)
    rest = F.pmod(ms, F.lit(DAY_MS))
    day = F.date_from_unix_date(((ms - rest) / F.lit(DAY_MS)).cast("int"))
    digits = lambda value, width: F.lpad(F.floor(value).cast("string"), width, "0")
    clock = F.concat_ws(":", digits(rest / HOUR_MS, 2), digits(rest / 60_000 % 60, 2), digits(rest / 1000 % 60, 2))
    fraction = F.when(rest % 1000 == 0, F.lit("")).otherwise(F.concat(F.lit("."), digits(rest % 1000, 3)))
    return F.concat(day.cast("string"), F.lit("T"), clock, fraction, F.lit("Z"))
