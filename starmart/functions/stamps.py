"""Change stamps and marks as time-zone-free timestamps."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: datetime | date) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on the session time zone."""
    if isinstance(value, datetime):
        text = value.isoformat(sep=" ")
    else:
        text = f"{value.isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def day(value: date | datetime) -> Column:
    """A ``date`` literal."""
    if isinstance(value, datetime):
        value = value.date()
    return F.lit(value.isoformat()).cast("date")


def latest_stamp(*stamps: Column | str) -> Column:
    """The latest of several change stamps, ignoring missing ones."""
    cols = [F.col(s) if isinstance(s, str) else s for s in stamps]
    if len(cols) == 1:
        return cols[0]
    return F.greatest(*cols)
