"""Date parsing with declared formats; invalid text becomes NULL, never an error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dates are accepted only in this exact shape: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_iso_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text, edge spaces ignored; anything else gives NULL.

    ``TBD``, ``31/12/2024``, ``0000-00-00`` and ``2025-13-45`` all give NULL.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(
        text.rlike(ISO_DATE_PATTERN),
        F.call_function("try_to_date", text, F.lit("yyyy-MM-dd")),
    )


def as_date(value: str | dt.date) -> dt.date:
    """Accept a date or its ISO text for ``as_of`` style arguments."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def days_before(value: str | dt.date, days: int) -> dt.date:
    return as_date(value) - dt.timedelta(days=days)
