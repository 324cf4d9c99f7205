"""Parsing and calendar expressions for raw feed text.

All of these are built-in Catalyst expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of a version's validity interval.
OPEN_END = _dt.date(9999, 12, 31)

# Integer text: an optional sign and digits after trimming spaces.
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A delivered match date: 1-2 day digits, a 3-letter month name, 4 year digits.
_MATCH_DATE_PATTERN = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\z"
# A delivered score: digits, a colon, digits.
_SCORE_PATTERN = r"^[0-9]+:[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Spaces trimmed from both ends; an empty result becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def integer_text(c: Column | str) -> Column:
    """The int a text denotes, or NULL.

    After trimming spaces the text must be an optional sign and digits within
    int range; ``3.0``, ``1e2``, ``1,000``, ``n/a``, empty and NULL give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER_PATTERN), t.try_cast("int"))


def match_date_text(c: Column | str) -> Column:
    """A ``d-MMM-yyyy`` text (month in any case) as a date, or NULL.

    Other shapes, such as a two-digit year or ISO order, and days that do not
    exist in their month give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_MATCH_DATE_PATTERN), F.try_to_date(t, "d-MMM-yyyy"))


def score_goals(c: Column | str) -> tuple[Column, Column]:
    """Home and away goals of a ``h:a`` score text, with no upper limit.

    Any other shape, or a number beyond int range, gives NULL for both.
    """
    t = F.trim(_col(c))
    ok = t.rlike(_SCORE_PATTERN)
    home = F.when(ok, F.substring_index(t, ":", 1).try_cast("int"))
    away = F.when(ok, F.substring_index(t, ":", -1).try_cast("int"))
    return F.when(away.isNotNull(), home), F.when(home.isNotNull(), away)


def season_start(d: Column | str) -> Column:
    """First year of the season holding date ``d``; a season starts on 1 August."""
    return F.year(F.add_months(_col(d), -7))


def season_of(d: Column | str) -> Column:
    """Season name ``yyyy-yyyy`` of a date."""
    y = season_start(d)
    return F.format_string("%d-%d", y, y + 1)


def season_date_key(d: Column | str) -> Column:
    """yyyymmdd integer of 1 August opening the season of date ``d``."""
    return season_start(d) * 10000 + 801


def date_key_of_season(season: Column | str) -> Column:
    """yyyymmdd integer of 1 August of a ``yyyy-yyyy`` season's first year."""
    return F.substring(_col(season), 1, 4).try_cast("int") * 10000 + 801


# Offsets that make a (timestamp, id) pair one sortable fixed-width number.
_ID_OFFSET = "9223372036854775808"
_ID_SPAN = "100000000000000000000"


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp, without any time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, _col(c))


def ntz_literal(t: _dt.datetime) -> Column:
    """A zone-free timestamp literal (a plain Python datetime would take the session zone)."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def latest_key(ts: Column | str, line_id: Column | str) -> Column:
    """One ``decimal(38,0)`` ordering (timestamp, line id) lexicographically.

    A fixed-width key keeps ``max``/``max_by`` in hash aggregation (a struct
    key forces a sort-based aggregate on both sides of the shuffle).
    """
    return (ntz_micros(ts).cast("decimal(38,0)") * F.lit(_ID_SPAN).cast("decimal(38,0)")
            + (_col(line_id).cast("decimal(38,0)") + F.lit(_ID_OFFSET).cast("decimal(38,0)"))
            ).cast("decimal(38,0)")


def dated_key(d: Column | str, line_id: Column | str) -> Column:
    """One ``decimal(38,0)`` ordering (date, line id) lexicographically, like :func:`latest_key`."""
    epoch = F.lit("1970-01-01").cast("date")
    return (F.datediff(_col(d), epoch).cast("decimal(38,0)")
            * F.lit(_ID_SPAN).cast("decimal(38,0)")
            + (_col(line_id).cast("decimal(38,0)") + F.lit(_ID_OFFSET).cast("decimal(38,0)"))
            ).cast("decimal(38,0)")
