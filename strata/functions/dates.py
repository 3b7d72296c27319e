"""Parsing of mixed-layout date and timestamp texts.

Landed dates arrive as text in several layouts.  A text parses by the first
layout that fits the *whole* value; impossible calendar days, blanks, other
layouts and NULL give NULL.  All expressions are built-in Spark functions, so
they stay inside whole-stage code generation; nothing raises under ANSI mode.
Timestamps are built with ``try_make_timestamp_ntz`` from the matched parts, so
the result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order-date layouts, tried in this order: day-first, ISO with two-digit parts,
# then ISO with one- or two-digit parts optionally followed by a time that is
# dropped.
DMY = r"^\d{2}-\d{2}-\d{4}$"
YMD = r"^\d{4}-\d{2}-\d{2}$"
_TIME = r"(?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d{1,9})?)?"
# Group 1 is the date part; the optional time is matched and dropped.
YMD_LOOSE_TIME = r"^(\d{4}-\d{1,2}-\d{1,2})(?: " + _TIME + r")?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """dd-MM-yyyy, then yyyy-MM-dd, then yyyy-M-d with an optional time (dropped).

    The regex guards make the fit whole-value; the strict date parser rejects
    impossible days.  ``coalesce`` stops at the first layout that parses.
    """
    s = _col(c)
    return F.coalesce(
        F.when(s.rlike(DMY), F.try_to_date(s, "dd-MM-yyyy")),
        F.when(s.rlike(YMD), F.try_to_date(s, "yyyy-MM-dd")),
        F.try_to_date(F.regexp_extract(s, YMD_LOOSE_TIME, 1), "yyyy-M-d"),
    )


# Timestamp layouts by name.  Each entry: (full-match regex, group numbers of
# year, month, day, hour, minute, second); hour/minute/second 0 means midnight.
TIMESTAMP_LAYOUTS = {
    "dd-MM-yyyy HH:mm:ss": (r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):(\d{2})$", (3, 2, 1, 4, 5, 6)),
    "yyyy-MM-dd HH:mm:ss": (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", (1, 2, 3, 4, 5, 6)),
    "yyyy-MM-dd": (r"^(\d{4})-(\d{2})-(\d{2})$", (1, 2, 3, 0, 0, 0)),
    "dd-MM-yyyy": (r"^(\d{2})-(\d{2})-(\d{4})$", (3, 2, 1, 0, 0, 0)),
    # ISO with one- or two-digit parts and an optional time with optional fraction.
    "iso": (r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2})(?::(\d{1,2}(?:\.\d{1,6})?))?)?$",
            (1, 2, 3, 4, 5, 6)),
}

# Inventory update texts: year-first layouts before day-first ones.
ISO_FIRST = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd-MM-yyyy", "iso")
# Inventory update texts: day-first with time before year-first layouts.
DMY_FIRST = ("dd-MM-yyyy HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "iso")


def _timestamp_by_layout(s: Column, layout: str) -> Column:
    pattern, groups = TIMESTAMP_LAYOUTS[layout]

    def part(g: int, cast: str) -> Column:
        if g == 0:
            return F.lit(0).cast(cast)
        text = F.regexp_extract(s, pattern, g)
        return F.when(text != "", text).otherwise(F.lit("0")).cast(cast)

    y, mo, d, h, mi, sec = groups
    ts = F.try_make_timestamp_ntz(part(y, "int"), part(mo, "int"), part(d, "int"),
                                  part(h, "int"), part(mi, "int"), part(sec, "decimal(16,6)"))
    # make_timestamp would turn a 60th second into the next minute
    return F.when(s.rlike(pattern) & (part(sec, "decimal(16,6)") < 60), ts)


def parse_timestamp(c, layouts=ISO_FIRST) -> Column:
    """First fitting layout of ``layouts`` wins; a date-only fit gives midnight."""
    s = _col(c)
    return F.coalesce(*[_timestamp_by_layout(s, name) for name in layouts])


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a Python datetime or date, independent of any time zone.

    ``F.lit(datetime)`` goes through a zoned timestamp; casting its ISO text
    keeps the wall-clock value whatever the session and process time zones are.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    return F.lit(text).cast("timestamp_ntz")
