"""Timestamp parsing that does not depend on the session time zone.

Click times are wall-clock UTC text ``yyyy-MM-dd HH:mm:ss``; access-log times are
``[dd/Mon/yyyy:HH:mm:ss`` plus a ``+hhmm]`` offset.  Both are validated with a
regular expression and ``try_make_timestamp`` (which rejects impossible
calendar dates) and read with an explicit UTC zone, so the result is the same
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLICK_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_ACCESS_TIME_PATTERN = r"\A\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
_ACCESS_ZONE_PATTERN = r"\A([+-])([0-9]{2})([0-9]{2})\]\z"

# English month abbreviations as written in access logs, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _num(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def click_event_time(text: Column) -> Column:
    """Instant of a ``yyyy-MM-dd HH:mm:ss`` UTC text, or null if it is not a real time."""
    ok = text.rlike(_CLICK_TIME_PATTERN) & (_num(text, 18, 2) < 60)
    ts = F.try_make_timestamp(
        _num(text, 1, 4), _num(text, 6, 2), _num(text, 9, 2),
        _num(text, 12, 2), _num(text, 15, 2), _num(text, 18, 2), F.lit("UTC"),
    )
    return F.when(ok, ts)


def access_request_epoch(stamp: Column, zone: Column) -> Column:
    """Epoch seconds (UTC) of an access-log time split over two pieces, or null."""
    def part(c: Column, pattern: str, idx: int) -> Column:
        return F.regexp_extract(c, pattern, idx)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), part(stamp, _ACCESS_TIME_PATTERN, 2))
    sec = part(stamp, _ACCESS_TIME_PATTERN, 6).try_cast("int")
    local = F.try_make_timestamp(
        part(stamp, _ACCESS_TIME_PATTERN, 3).try_cast("int"),
        month.try_cast("int"),
        part(stamp, _ACCESS_TIME_PATTERN, 1).try_cast("int"),
        part(stamp, _ACCESS_TIME_PATTERN, 4).try_cast("int"),
        part(stamp, _ACCESS_TIME_PATTERN, 5).try_cast("int"),
        sec,
        F.lit("UTC"),
    )
    sign = F.when(part(zone, _ACCESS_ZONE_PATTERN, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = sign * (part(zone, _ACCESS_ZONE_PATTERN, 2).try_cast("int") * 3600 + part(zone, _ACCESS_ZONE_PATTERN, 3).try_cast("int") * 60)
    ok = stamp.rlike(_ACCESS_TIME_PATTERN) & zone.rlike(_ACCESS_ZONE_PATTERN) & (month > 0) & (sec < 60)
    return F.when(ok, F.unix_seconds(local) - offset)


def epoch_day(epoch: Column) -> Column:
    """``yyyyMMdd`` text of the UTC day that holds an epoch second."""
    return F.date_format(F.date_from_unix_date(F.floor(epoch / 86400).cast("int")), "yyyyMMdd")


def epoch_hour_start(epoch: Column) -> Column:
    """TIMESTAMP at the start of the UTC hour that holds an epoch second."""
    return F.timestamp_seconds(F.floor(epoch / 3600) * 3600)


def utc_instant(wall_clock: Column) -> Column:
    """The instant at which UTC clocks show a time without zone."""
    return F.concat(wall_clock.cast("string"), F.lit("Z")).cast("timestamp")
