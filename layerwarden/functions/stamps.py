"""Derive dates and months from load timestamps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel date reported for rows with a null load timestamp.
DEFAULT_LOAD_DATE = date(1999, 1, 1)


def load_date(load_ts: Column) -> Column:
    """Return the date of a load timestamp, or ``DEFAULT_LOAD_DATE`` if it is null."""
    return F.coalesce(load_ts.cast("date"), F.lit(DEFAULT_LOAD_DATE))


def load_month(load_ts: Column) -> Column:
    """Truncate ``load_date`` to the first day of the month."""
    return F.trunc(load_date(load_ts), "month")
