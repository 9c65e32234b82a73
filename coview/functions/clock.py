"""Local-time arithmetic that does not depend on the session time zone.

Spark renders ``year()``, ``month()`` or ``date_format()`` of a TIMESTAMP in
the session zone.  The site reports in its own zone (UTC+07:00), so these
helpers shift the instant explicitly and do calendar arithmetic on integers
and DATEs, which are zone-free.  Time bounds are computed once on the driver
and enter the plan as timestamp literals, so Parquet filters and partition
pruning still apply.
"""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

SITE_ZONE = "+07:00"
MICROS_PER_DAY = 86_400_000_000
_OFFSET = re.compile(r"\A(?:UTC|GMT)?([+-])(\d{1,2}):?(\d{2})?\Z")


def zone(tz: str) -> dt.tzinfo:
    """A tzinfo for a fixed offset such as '+07:00' or a region name such as 'Asia/Bangkok'."""
    if tz in ("UTC", "Z", "GMT"):
        return dt.UTC
    m = _OFFSET.match(tz)
    if m:
        sign = -1 if m.group(1) == "-" else 1
        delta = dt.timedelta(hours=int(m.group(2)), minutes=int(m.group(3) or 0))
        return dt.timezone(sign * delta)
    return ZoneInfo(tz)


def to_micros(instant: dt.datetime) -> int:
    """Epoch microseconds of an aware datetime (naive ones are taken as UTC)."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.UTC)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value: dt.datetime | int) -> Column:
    """A TIMESTAMP literal for an aware datetime or epoch microseconds."""
    micros = value if isinstance(value, int) else to_micros(value)
    return F.timestamp_micros(F.lit(micros))


def local_instant(year: int, month: int, day: int, tz: str, hour: int = 0,
                  minute: int = 0, second: int = 0) -> dt.datetime:
    """The instant of a local wall-clock time in ``tz``."""
    return dt.datetime(year, month, day, hour, minute, second, tzinfo=zone(tz))


def parse_instant(text: str) -> dt.datetime:
    """ISO-8601 text with an offset, e.g. '2015-03-21 10:00:00+07:00'."""
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        raise ValueError(f"time {text!r} needs an explicit offset")
    return value


def day_bounds(anchor: dt.datetime, offset_days: int, tz: str) -> tuple[dt.datetime, dt.datetime]:
    """[start, end) of the local calendar day ``anchor``'s date + ``offset_days`` in ``tz``."""
    z = zone(tz)
    day = anchor.astimezone(z).date() + dt.timedelta(days=offset_days)
    nxt = day + dt.timedelta(days=1)
    return (dt.datetime(day.year, day.month, day.day, tzinfo=z),
            dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=z))


def month_bounds(year: int, month: int, tz: str) -> tuple[dt.datetime, dt.datetime]:
    """[start, end) of a local calendar month; ``month`` counts from 1."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1-12, got {month}")
    z = zone(tz)
    ny, nm = (year + 1, 1) if month == 12 else (year, month + 1)
    return dt.datetime(year, month, 1, tzinfo=z), dt.datetime(ny, nm, 1, tzinfo=z)


def year_month_of(value: dt.datetime, tz: str) -> int:
    local = value.astimezone(zone(tz))
    return local.year * 100 + local.month


def local_micros(ts: Column, tz: str) -> Column:
    """Wall-clock time of ``ts`` in ``tz``, as microseconds counted like UTC ones."""
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def _floor_div(x: Column, d: int) -> Column:
    return (x - F.pmod(x, F.lit(d))).cast("bigint") / F.lit(d)


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of ``ts`` in ``tz``."""
    days = _floor_div(local_micros(ts, tz), MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def year_month(ts: Column, tz: str = SITE_ZONE) -> Column:
    """Month bucket ``year * 100 + month`` of ``ts`` in ``tz``."""
    d = local_date(ts, tz)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def utc_offset_text(ts: Column, tz: str) -> Column:
    """The zone's offset at ``ts`` as '+HHMM'."""
    minutes = ((local_micros(ts, tz) - F.unix_micros(ts)) / F.lit(60_000_000)).cast("int")
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(minutes)
    return F.concat(sign, F.lpad((a / 60).cast("int").cast("string"), 2, "0"),
                    F.lpad((a % 60).cast("string"), 2, "0"))


def local_time_text(ts: Column, tz: str = SITE_ZONE) -> Column:
    """``ts`` in ``tz`` as 'y-M-d H:m:s' without zero padding plus the offset.

    2015-02-28 17:05:09.5 UTC in +07:00 gives '2015-3-1 0:5:9+0700'; the
    fraction of a second is dropped.
    """
    us = local_micros(ts, tz)
    d = local_date(ts, tz)
    sec = F.pmod(_floor_div(us, 1_000_000).cast("bigint"), F.lit(86_400))
    return F.concat(
        F.format_string("%d-%d-%d %d:%d:%d", F.year(d), F.month(d), F.dayofmonth(d),
                        (sec / 3600).cast("int"), ((sec % 3600) / 60).cast("int"),
                        (sec % 60).cast("int")),
        utc_offset_text(ts, tz))


def to_datetime_ms(mark_ms: int) -> dt.datetime:
    """An aware UTC datetime from epoch milliseconds."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.UTC) + dt.timedelta(milliseconds=int(mark_ms))
