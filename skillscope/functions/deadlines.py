"""Parsing of the closing-date text of a posting.

The text comes in three shapes: ``year.month.day`` (also unpadded, with a
trailing dot or with blanks around the parts), exactly ``상시`` for a posting
that never closes, and null or ``""`` when the crawler found nothing. The
first three ``.``-separated parts, with blanks removed at their ends, must be
whole numbers that form a valid calendar date; further parts are ignored.
Anything else is ``invalid``.

The text is rewritten as an ISO date and cast with ``try_cast``, so malformed
text never raises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillscope.schema import ALWAYS_OPEN_TEXT

DATED = "dated"
ALWAYS_OPEN = "always_open"
MISSING = "missing"
INVALID = "invalid"
DEADLINE_KINDS = (DATED, ALWAYS_OPEN, MISSING, INVALID)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: A dated text: its groups are the year, month and day without leading zeros.
#: Any other text matches too, with empty groups.
_DATED_TEXT = r"(?s)^(?:\s*0*([1-9][0-9]*)\s*\.\s*0*([0-9]+)\s*\.\s*0*([0-9]+)\s*(?:\..*)?|.*)\z"


def deadline_date(text: Column | str) -> Column:
    """Closing date parsed from the text, or null when it is not a date. The
    text is named once, so that plans which merge projections do not repeat
    the parsing."""
    iso = F.regexp_replace(_col(text), _DATED_TEXT, "000$1-$2-$3")
    return F.regexp_replace(iso, "^0+(?=[0-9]{4})", "").try_cast("date")


def deadline_kind(text: Column | str) -> Column:
    """One of ``dated``, ``always_open``, ``missing`` or ``invalid``."""
    t = _col(text)
    return (
        F.when(t == F.lit(ALWAYS_OPEN_TEXT), F.lit(ALWAYS_OPEN))
        .when(t.isNull() | (t == F.lit("")), F.lit(MISSING))
        .when(deadline_date(t).isNotNull(), F.lit(DATED))
        .otherwise(F.lit(INVALID))
    )


def _ts(value: dt.datetime | dt.date | str) -> Column:
    """A wall-clock literal as ``timestamp_ntz``, independent of the session
    time zone."""
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def midnight_within(
    deadline: Column | str,
    as_of: dt.datetime | str,
    back_days: int,
    ahead_days: int,
) -> Column:
    """True when the deadline's midnight lies in [as_of - back, as_of + ahead],
    both ends inclusive. The boundary days therefore depend on the time of day
    of ``as_of``: with a noon ``as_of`` the day ``back_days`` before is out and
    the day ``ahead_days`` after is in."""
    ts = _ts(as_of)
    midnight = _col(deadline).cast("timestamp_ntz")
    lower = ts - F.make_dt_interval(days=F.lit(back_days))
    upper = ts + F.make_dt_interval(days=F.lit(ahead_days))
    return midnight.between(lower, upper)


def is_open_on(
    day: Column,
    posted_on: Column | str,
    text: Column | str,
) -> Column:
    """A posting is open on ``day`` when it went up on or before that day and
    either never closes or closes on or after it. Postings without a posting
    day or a usable closing date are never open."""
    posted = _col(posted_on)
    t = _col(text)
    closes_later = (t == F.lit(ALWAYS_OPEN_TEXT)) | (deadline_date(t) >= day)
    return F.coalesce(posted.isNotNull() & (posted <= day) & closes_later, F.lit(False))
