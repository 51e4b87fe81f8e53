"""Per-trip ratios. A zero or NULL divisor gives NULL, never an error or infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fare_per_mile(fare: str | Column = "fare_amount", distance: str | Column = "trip_distance") -> Column:
    """Base fare over metered miles."""
    return F.try_divide(_col(fare), _col(distance))


def speed_mph(distance: str | Column, minutes: str | Column) -> Column:
    """Miles per hour; NULL for a trip that lasts zero whole seconds."""
    return F.try_divide(_col(distance), _col(minutes) / 60)
