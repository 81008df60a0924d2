"""Dates and times entered as text, parsed without ever raising.

Spark runs with ANSI mode, where a failed ``to_date`` throws.  The ``try_`` forms return
null instead, and their patterns are strict: February 30 is rejected, not rolled over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditlens.functions.text import strip_ws

# Date layouts accepted in registry and upload text.
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy")
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_date_text(c: Column | str, formats=DATE_FORMATS, allow_time: bool = True) -> Column:
    """The first layout that parses the stripped text; null for anything else."""
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    parsed = [F.try_to_date(s, fmt) for fmt in formats]
    if allow_time:
        parsed.append(F.to_date(F.try_to_timestamp(s, F.lit(DATETIME_FORMAT))))
    return F.coalesce(*parsed)


# HH:MM:SS, H:MM or H:MM AM/PM (any case), with optional white space before the suffix.
_TIME_PATTERN = "^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?[ ]*([AaPp][Mm])?$"


def hour_from_time_text(c: Column | str) -> Column:
    """The hour (0-23) of a time of day entered as text; null when it is not a time.

    ``12 AM`` is hour 0 and ``12 PM`` hour 12.  A 12-hour time needs an hour of 1 to 12;
    a 24-hour time an hour of 0 to 23.  Minutes and seconds must be below 60.
    """
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    ok = s.rlike(_TIME_PATTERN)
    hour = F.regexp_extract(s, _TIME_PATTERN, 1).try_cast("int")
    minute = F.regexp_extract(s, _TIME_PATTERN, 2).try_cast("int")
    second_text = F.regexp_extract(s, _TIME_PATTERN, 4)
    second = F.when(second_text == "", F.lit(0)).otherwise(second_text.try_cast("int"))
    suffix = F.upper(F.regexp_extract(s, _TIME_PATTERN, 5))
    twelve_hour = suffix != ""
    valid = (
        ok
        & (minute < 60)
        & (second < 60)
        & F.when(twelve_hour, (hour >= 1) & (hour <= 12)).otherwise(hour <= 23)
    )
    hour24 = F.when(suffix == "AM", hour % 12).when(suffix == "PM", hour % 12 + 12).otherwise(hour)
    return F.when(valid, hour24)
