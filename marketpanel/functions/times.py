"""Epoch-second arithmetic. Nothing here depends on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketpanel.settings import BAR_SECONDS, DAY, INTERVAL_SECONDS


def epoch(seconds: int) -> Column:
    """Return an epoch timestamp as a bigint literal."""
    return F.lit(seconds).cast("bigint")


def bar_start(time_col: str, bar_seconds: int = BAR_SECONDS) -> Column:
    """Round an epoch-second column down to the start of its bar."""
    return F.col(time_col) - F.pmod(time_col, F.lit(bar_seconds))


def utc_date(time_col: str) -> Column:
    """Convert an epoch-second column to a UTC date."""
    return F.date_from_unix_date(F.floor(F.col(time_col) / DAY).cast("int"))


def interval_seconds(interval_col: str = "bar_interval") -> Column:
    """Return the duration of a bar interval in seconds, or null for an unsupported label."""
    durations = F.map_from_arrays(
        F.lit(list(INTERVAL_SECONDS)), F.lit(list(INTERVAL_SECONDS.values()))
    )
    return F.try_element_at(durations, F.col(interval_col)).cast("bigint")
