"""Warehouse identifier normalisation.

A name becomes an identifier by: trimming, replacing each run of characters
outside ASCII letters, digits and underscore by one underscore, stripping
leading and trailing underscores, using CSV_TABLE when nothing is left, and
upper-casing.  Leading and trailing white space turns into underscores that are
stripped, so the trim needs no separate step.  Normalising a result again
returns it unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_NAME = "CSV_TABLE"
_OUTSIDE = r"[^A-Za-z0-9_]+"
_EDGE_UNDERSCORES = r"^_+|_+$"


def normalize_identifier(c) -> Column:
    """Column expression form, for names held in rows."""
    s = F.col(c) if isinstance(c, str) else c
    cleaned = F.regexp_replace(F.regexp_replace(F.coalesce(s, F.lit("")), _OUTSIDE, "_"),
                               _EDGE_UNDERSCORES, "")
    return F.upper(F.when(cleaned == "", F.lit(EMPTY_NAME)).otherwise(cleaned))
