"""Time helpers.  All expect a session whose time zone is UTC (see ``session.use_utc``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms of the service's current.time: minutes, optional seconds,
# optional Z or +HH:MM / -HH:MM offset.  Fractional seconds are refused.
ISO_TIME_FORM = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})?$"
ISO_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss]XXX"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_time(text: str | Column) -> Column:
    """Instant of an ISO time string; a time without an offset is UTC.

    ``2026-08-04T14:15`` is 14:15 UTC and ``2026-08-04T14:15+07:00`` is
    07:15 UTC.  Other forms and impossible dates or clock times give null.
    """
    s = _col(text)
    has_zone = s.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    zoned = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_TIME_FORM), F.try_to_timestamp(zoned, F.lit(ISO_TIME_PATTERN)))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of an instant."""
    return F.to_date(_col(ts))


def week_start_sunday(day: str | Column) -> Column:
    """The Sunday on or before a date (weeks run Sunday to Saturday)."""
    d = _col(day)
    return F.date_sub(d, F.dayofweek(d) - 1)


def local_wall_time(ts: str | Column, zone: str) -> Column:
    """Wall-clock time of an instant in ``zone``, as a time without zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts).cast("timestamp_ntz"))


_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def instant_from_micros(micros: int | None) -> dt.datetime | None:
    """A zone-aware UTC datetime from epoch microseconds (None stays None).

    Instants read back to the driver travel as epoch microseconds: a naive
    datetime would be read in the Python process's local zone when it is
    used as a literal again.
    """
    return None if micros is None else _EPOCH + dt.timedelta(microseconds=int(micros))
