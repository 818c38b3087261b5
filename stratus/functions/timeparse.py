"""Observation time text to a UTC instant, as built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spellings: date, 'T' or one space, time, optional 1-6 digit fraction,
# optional 'Z' or +HH:MM / -HH:MM offset. No surrounding blanks.
OBS_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_obs_time(text: Column | str) -> Column:
    """Return the UTC instant named by an observation time text, or NULL.

    Text without a zone is read as UTC; an offset is subtracted
    (``2024-03-01T14:00:00+09:00`` is 05:00 UTC). Junk, impossible dates and
    times (Feb 30, hour 24) give NULL instead of an error. The shape is
    checked by one regular expression; the zone is then found by plain
    character tests, since a checked text ends in a digit, ``Z`` or an offset.
    """
    t = F.col(text) if isinstance(text, str) else text
    iso = F.translate(t, " ", "T")
    has_zone = (F.substring(t, -1, 1) == "Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, iso).otherwise(F.concat(iso, F.lit("Z")))
    return F.when(t.rlike(OBS_TIME_PATTERN), F.try_to_timestamp(zoned, F.lit(_FORMAT)))


def hour_floor(ts: Column | str) -> Column:
    """Truncate a timestamp to its whole hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", c)


def epoch_hours(ts: Column | str) -> Column:
    """Whole hours since the epoch of a timestamp (floor), as a long."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(3_600_000_000)).cast("long")


def hours_to_timestamp(h: Column | str) -> Column:
    """Inverse of :func:`epoch_hours`."""
    c = F.col(h) if isinstance(h, str) else h
    return F.timestamp_micros(c * F.lit(3_600_000_000))
