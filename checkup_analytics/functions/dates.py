"""Date and period expressions.

Times are stored as text ``yyyy-MM-dd HH:mm:ss`` and periods as day labels
``yyyy-MM-dd``. We stay in text and integers where possible so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar dates accepted in registration data: yyyy-MM-dd, yyyy/MM/dd or
# yyyyMMdd, optionally followed by a time of day.
DATE_FORMS = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{8})"
    r"( [0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\z"
)

# Row time format used by every table, and the constant the cleaners give an
# unbooked visit.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
UNBOOKED_TIME = "1970-01-01 08:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """The calendar date of a text as the integer yyyyMMdd, or NULL for junk.

    Accepts the forms in DATE_FORMS; rejects impossible dates such as
    '0000-00-00' or '1980-02-30'.
    """
    text = _col(c)
    digits = F.regexp_replace(F.regexp_extract(text, DATE_FORMS, 1), "[-/]", "")
    valid = text.rlike(DATE_FORMS) & F.try_to_date(digits, "yyyyMMdd").isNotNull()
    return F.when(valid, digits.cast("int"))


def age_at(birth: Column | str, on: Column | str) -> Column:
    """Completed years between two dates given as text.

    (yyyyMMdd of the day - yyyyMMdd of birth) div 10000, so a 29 February
    birthday is not reached on 28 February. NULL when either date is missing
    or unreadable, or when birth is after the day.
    """
    b, d = date_key(birth), date_key(on)
    return F.when(d >= b, F.floor((d - b) / F.lit(10000)).cast("int"))


def period_label(time: Column | str) -> Column:
    """The day of a ``yyyy-MM-dd HH:mm:ss`` text as ``yyyy-MM-dd``."""
    return F.date_format(F.try_to_timestamp(_col(time), F.lit(TIME_FORMAT)), "yyyy-MM-dd")


def month_of(period: Column | str) -> Column:
    """The year and month of a ``yyyy-MM-dd`` period as ``yyyyMM``."""
    p = _col(period)
    return F.when(p.rlike("^[0-9]{4}-[0-9]{2}"), F.concat(F.substring(p, 1, 4), F.substring(p, 6, 2)))


def hour_of(time: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text truncated to its hour."""
    t = _col(time)
    return F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}"), F.concat(F.substring(t, 1, 13), F.lit(":00:00")))


def month_bounds(first: str, last: str) -> tuple[str, str]:
    """Text bounds on a ``yyyy-MM-dd`` period that cover months first..last.

    Returns (low, high) such that ``low <= period < high`` holds exactly for
    day labels in those months; usable as a pushed-down scan filter.
    """
    y, m = int(last[:4]), int(last[4:6])
    y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return f"{first[:4]}-{first[4:6]}", f"{y:04d}-{m:02d}"


def load_stamp(run_ts: str | _dt.datetime | None = None) -> Column:
    """The run time of a load as ``yyyy-MM-dd HH:mm:ss``; now when not given."""
    if run_ts is None:
        return F.date_format(F.current_timestamp(), TIME_FORMAT)
    if isinstance(run_ts, str):
        run_ts = _dt.datetime.fromisoformat(run_ts)
    return F.lit(run_ts.strftime("%Y-%m-%d %H:%M:%S"))
