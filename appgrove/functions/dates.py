"""Epoch seconds to zone-less timestamps, and calendar month ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_YEARS_1_TO_9999 = (-62_135_596_800, 253_402_300_799)


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """1970-01-01 00:00:00 plus ``seconds``, as TIMESTAMP_NTZ; null outside the years 1 to 9999.

    Unlike ``timestamp_seconds`` this does not depend on the session time zone.
    """
    return F.when(seconds.between(*_YEARS_1_TO_9999), F.timestamp_add("SECOND", seconds, F.expr(_EPOCH)))


def epoch_text_to_ntz(text: Column) -> Column:
    """Epoch seconds written as text to TIMESTAMP_NTZ.

    Only an optional minus sign followed by ASCII digits is a valid epoch; anything
    else (null, empty, ``n/a``, ``1.6e9``, the export's null marker) gives null, and so
    does an epoch outside the years 1 to 9999.
    """
    seconds = text.try_cast("bigint")
    valid = F.regexp_like(text, F.lit(r"\A-?[0-9]+\z"))
    return F.when(F.coalesce(valid, F.lit(False)), epoch_seconds_to_ntz(seconds))


def months_since(d: Column, as_of: dt.date) -> Column:
    """Calendar months from ``d`` to ``as_of``, ignoring the day of the month.

    2022-01-31 to 2022-02-01 is one month; a date after ``as_of`` is negative.
    """
    return (F.lit(12 * as_of.year + as_of.month) - (F.year(d) * 12 + F.month(d))).cast("bigint")
