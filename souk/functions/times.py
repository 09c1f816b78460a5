"""Business times arrive as text ``yyyy-MM-dd HH:mm:ss`` and may hold junk.

A value parses only when its text has exactly that layout and names a real
calendar date and time; everything else (empty text, ``NaT``, impossible
dates, other layouts) becomes NULL. The layout check is a regular expression
and the calendar check a ``try_cast``, so both stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_LAYOUT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(c: str | Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(TIME_LAYOUT), c.try_cast("timestamp_ntz"))


def is_bad_time(c: str | Column) -> Column:
    """True when the text is present but does not parse (empty text counts as bad)."""
    c = _col(c)
    return c.isNotNull() & parse_ts(c).isNull()


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


def month_label(ts: str | Column) -> Column:
    """The month as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")
