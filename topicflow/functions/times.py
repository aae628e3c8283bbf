"""Days and hours in UTC, whatever time zone the session has."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR, DAY = 3_600, 86_400


def utc_start(time: Column | str, seconds: int) -> Column:
    """The start of the period of ``seconds`` that ``time`` lies in, counted from 1970."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / seconds) * seconds)


def utc_day(time: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))
