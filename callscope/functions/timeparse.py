"""Parsing and labelling of the time values found in call documents.

Exported ``created_at`` values are text in several shapes; ``StartTime`` is
India wall-clock text. One regular expression takes the clock reading out of a
text, and ``try_cast`` reads it, so that invalid values give null instead of
failing an ANSI-mode query. Results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.functions.text import WHITESPACE, utrim

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
# Accepted created_at shapes: ISO with T, optional fraction and optional Z / +hh:mm
# offset; or plain "date time". The group is the clock reading with up to six
# fraction digits (extra digits are truncated).
_CREATED = (
    rf"^{WHITESPACE}*(?={_DATE}(?:T{_TIME}(?:\.\d+)?(?:Z|[+-]\d{{2}}:\d{{2}})?| {_TIME}){WHITESPACE}*\z)"
    rf"({_DATE}[T ]{_TIME}(?:\.\d{{1,6}})?)"
)
# Wall-clock start time, strict form.
_START = rf"^{_DATE} {_TIME}\z"
# Wall-clock start time, lenient form: T or space, unpadded fields.
_START_LENIENT = rf"^{WHITESPACE}*(\d{{4}}-\d{{1,2}}-\d{{1,2}}[ T]\d{{1,2}}:\d{{1,2}}:\d{{1,2}}){WHITESPACE}*\z"

# Event time used when neither the start time nor the write time is usable.
FALLBACK_EVENT_TIME = _dt.datetime(2020, 1, 1)

INDIA_TZ = "Asia/Kolkata"


def _created_clock(created_at: Column) -> Column:
    """Clock reading of ``created_at`` text, taken out of a ``{"$date": ...}`` document if needed; else empty.

    Only the form with ``T`` occurs wrapped; any other wrapped text is no date.
    """
    wrapped = F.get_json_object(utrim(created_at), "$['$date']")
    with_t = F.regexp_extract(wrapped, rf"(?s)^{WHITESPACE}*(.{{10}}T.*)", 1)
    return F.regexp_extract(F.when(created_at.contains("{"), with_t).otherwise(created_at), _CREATED, 1)


def parse_created_at(created_at: Column) -> Column:
    """``created_at`` text -> UTC instant (timestamp). Offsets are dropped, not applied."""
    return F.concat(_created_clock(created_at), F.lit("Z")).try_cast("timestamp")


def parse_created_at_wall(created_at: Column) -> Column:
    """``created_at`` text -> the same clock reading as timestamp_ntz (no shift)."""
    return _created_clock(created_at).try_cast("timestamp_ntz")


def parse_start_time(start_time: Column, lenient: bool = False) -> Column:
    """``StartTime`` wall-clock text -> timestamp_ntz, or null when unusable.

    Strict mode takes exactly ``yyyy-MM-dd HH:mm:ss``. Lenient mode trims the
    text and also accepts a ``T`` separator and unpadded fields.
    """
    clock = F.regexp_extract(start_time, _START_LENIENT, 1) if lenient else F.regexp_extract(start_time, _START, 0)
    return clock.try_cast("timestamp_ntz")


def event_time(start_time: Column, created_at: Column, lenient: bool = False) -> Column:
    """Call start wall clock with fallbacks: StartTime, created_at unshifted, 2020-01-01."""
    return F.coalesce(
        parse_start_time(start_time, lenient),
        parse_created_at_wall(created_at),
        F.make_timestamp_ntz(
            F.lit(FALLBACK_EVENT_TIME.year), F.lit(FALLBACK_EVENT_TIME.month),
            F.lit(FALLBACK_EVENT_TIME.day), F.lit(0), F.lit(0), F.lit(0),
        ),
    )


def date_label(d: Column) -> Column:
    """Date as ``dd-MM-yyyy``."""
    return F.date_format(d, "dd-MM-yyyy")


def hour_label(hour: Column) -> Column:
    """Hour 0-23 as a 12-hour label ``hh:00:00 AM``; midnight is ``12:00:00 AM``."""
    h12 = F.when(hour % 12 == 0, 12).otherwise(hour % 12)
    return F.concat(
        F.lpad(h12.cast("string"), 2, "0"),
        F.lit(":00:00 "),
        F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")),
    )


def parse_label_date(text: Column) -> Column:
    """Stored date label: ``dd-MM-yyyy``, else ``yyyy-MM-dd``; null otherwise."""
    s = utrim(text)
    dmy = F.regexp_extract(s, r"^(\d{2})-(\d{2})-(\d{4})$", 0) != ""
    ymd = F.regexp_extract(s, r"^(\d{4})-(\d{2})-(\d{2})$", 0) != ""
    return F.coalesce(
        F.when(dmy, F.try_to_date(s, "dd-MM-yyyy")),
        F.when(ymd, F.try_to_date(s, "yyyy-MM-dd")),
    )


_HOUR_LABEL = r"^(\d{1,2}):(\d{2}):(\d{2}) ([AP])M$"


def hour_label_pattern() -> str:
    """Shape of a clock-hour label such as ``03:00:00 PM``."""
    return r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2} [AP]M$"


def parse_hour_label(text: Column) -> Column:
    """0-23 hour of a valid 12-hour label (hour 1-12, minute and second 0-59), else null."""
    h = F.regexp_extract(text, _HOUR_LABEL, 1).try_cast("int")
    m = F.regexp_extract(text, _HOUR_LABEL, 2).try_cast("int")
    sec = F.regexp_extract(text, _HOUR_LABEL, 3).try_cast("int")
    pm = F.regexp_extract(text, _HOUR_LABEL, 4) == "P"
    valid = text.rlike(_HOUR_LABEL) & h.between(1, 12) & m.between(0, 59) & sec.between(0, 59)
    return F.when(valid, (h % 12) + F.when(pm, 12).otherwise(0))


def short_hour_label(text: Column) -> Column:
    """``03:00:00 PM`` -> ``3:00 PM``; text that does not parse is kept as is."""
    hour = parse_hour_label(text)
    m = F.regexp_extract(text, _HOUR_LABEL, 2)
    h12 = F.when(hour % 12 == 0, 12).otherwise(hour % 12)
    label = F.concat(
        h12.cast("string"), F.lit(":"), m, F.lit(" "),
        F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM")),
    )
    return F.when(hour.isNotNull(), label).otherwise(text)


def day_label(d: Column) -> Column:
    """Date as ``05 Jan 2026``."""
    return F.date_format(d, "dd MMM yyyy")


def india_wall_clock(instant: Column) -> Column:
    """An instant as India Standard Time wall clock (timestamp_ntz)."""
    return F.convert_timezone(None, F.lit(INDIA_TZ), instant)


def utc_wall_clock(instant: Column) -> Column:
    """An instant as UTC wall clock (timestamp_ntz), whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), instant)
