"""Calendar helpers on DATE and TIMESTAMP_NTZ values.

All clinic times are wall-clock values without a zone, so nothing here
depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def date_lit(value) -> Column:
    if value is None:
        return F.lit(None).cast("date")
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value.isoformat()).cast("date")


def ts_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal.  Built from text so no zone conversion applies."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(c) -> Column:
    """First day of the month, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def quarter_start(c) -> Column:
    return F.trunc(_col(c).cast("date"), "quarter")


def month_label(c) -> Column:
    """'2024-01' style label."""
    return F.date_format(_col(c), "yyyy-MM")


def days_between(start, end) -> Column:
    """Calendar days from start to end (negative when end is earlier)."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("long")


def age_in_years(dob, as_of) -> Column:
    """Difference of calendar years, ignoring whether the birthday has passed."""
    return (F.year(_col(as_of)) - F.year(_col(dob))).cast("long")


# yyyy-MM-dd, optionally followed by T or one blank, HH:mm:ss, an optional
# fraction of up to six digits and an optional Z or +hh:mm / -hh:mm offset.
ISO_WALLCLOCK = (r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?)"
                 r"(?:Z|[+-]\d{2}:\d{2})?)?\z")


def parse_iso_wallclock(c) -> Column:
    """Parse ISO text to TIMESTAMP_NTZ keeping the written clock time.

    Any offset is dropped, not applied: '2024-01-01T10:00:00+05:00' gives
    2024-01-01 10:00:00.  A date alone means midnight.  Text that does not
    have this form, or names an impossible date or time, gives null.
    """
    text = _col(c)
    date_part = F.regexp_extract(text, ISO_WALLCLOCK, 1)
    time_part = F.regexp_extract(text, ISO_WALLCLOCK, 2)
    wall = F.concat(date_part, F.lit(" "),
                    F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part))
    return F.when(text.rlike(ISO_WALLCLOCK), wall.try_cast("timestamp_ntz"))


def iso_wallclock_ok(c, parsed: Column) -> Column:
    """True when the text is null or parsed; false for text that could not be read."""
    return _col(c).isNull() | parsed.isNotNull()
