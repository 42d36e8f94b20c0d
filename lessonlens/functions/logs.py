"""Parsing application log lines of the form ``LEVEL: yyyy-MM-dd HH:mm:ss,SSS [thread] logger - msg``.

A line is well-formed if, after removing all colons at its end, it still
contains a colon.  The level is the text before the first colon and the date
text the field after it, both exactly as written (``'WARN: 2025-03-04 10:15:00'``
gives ``'WARN'`` and ``' 2025-03-04 10'``).  Stack-trace lines such as
``Caused by: ...`` are well-formed and carry levels of their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAILING_COLONS = r":+\z"
# White space, then a date and time, right after the first colon.
LINE_TIME = r"^[^:]*:\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})"


def without_trailing_colons(value: Column) -> Column:
    return F.regexp_replace(value, TRAILING_COLONS, "")


def is_well_formed(value: Column) -> Column:
    """True when the line still has a colon after its trailing colons are removed."""
    return F.instr(without_trailing_colons(value), ":") > 0


def level(value: Column) -> Column:
    """The text before the first colon, exactly as written."""
    return F.substring_index(value, ":", 1)


def date_text(value: Column) -> Column:
    """Second colon-separated field of the line without its trailing colons."""
    return F.split(without_trailing_colons(value), ":", 3).getItem(1)


def line_time(value: Column) -> Column:
    """The line's UTC time, or null when the text after the first colon is no valid date and time."""
    text = F.regexp_extract(value, LINE_TIME, 1)
    return F.when(text != "", F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
