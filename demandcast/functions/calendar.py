"""Calendar parts of a date and their cyclical sine/cosine encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar parts encoded cyclically, with the fixed period of each. Week 53 and day 366
# are not special-cased, so they wrap round past the start of the cycle.
CYCLICAL_PERIODS = {"dayofweek": 7, "day": 31, "dayofyear": 365, "week": 52, "month": 12}
CALENDAR_PARTS = ["year", "month", "dayofweek", "day", "dayofyear", "week"]


def _raw_parts(date: str | Column) -> dict[str, Column]:
    d = F.col(date) if isinstance(date, str) else date
    return {
        "year": F.year(d),
        "month": F.month(d),
        "dayofweek": F.weekday(d),
        "day": F.dayofmonth(d),
        "dayofyear": F.dayofyear(d),
        "week": F.weekofyear(d),
    }


def calendar_parts(date: str | Column = "date") -> list[Column]:
    """Six integer parts: calendar year, month, weekday with Monday = 0, day of month,
    day of year and ISO week number (the year stays the calendar year)."""
    return [col.alias(name) for name, col in _raw_parts(date).items()]


def cyclical_encodings(date: str | Column | None = None) -> list[Column]:
    """``{part}_sin`` and ``{part}_cos`` = sin/cos(2 pi x / period) for every cyclical part.

    Computed from ``date`` when given, else from existing part columns of the same names.
    """
    raw = _raw_parts(date) if date is not None else {}
    out = []
    for name, period in CYCLICAL_PERIODS.items():
        x = raw[name] if raw else F.col(name)
        angle = x * (2 * math.pi / period)
        out += [F.sin(angle).alias(f"{name}_sin"), F.cos(angle).alias(f"{name}_cos")]
    return out


def calendar_features(date: str | Column = "date") -> list[Column]:
    """The six calendar parts followed by the ten cyclical encodings."""
    return calendar_parts(date) + cyclical_encodings(date)
