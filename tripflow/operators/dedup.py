"""Exact repeats in the raw feed.

Two rows are repeats when every column is equal, NULL equal to NULL. Both operators are a
hash aggregation over all columns with a map-side partial step, so a row delivered many
times is collapsed inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Each distinct row exactly once, all columns; applying it again changes nothing."""
    return trips.dropDuplicates()


def duplicate_trip_groups(trips: DataFrame) -> DataFrame:
    """Rows delivered more than once, with ``copies`` = number of occurrences (>= 2)."""
    return (
        trips.groupBy(*[F.col(f"`{c}`") for c in trips.columns])
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
