"""The trusted trips: valid trips enriched with their pickup zone, standard names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tripflow.operators.enrich import MAX_BROADCAST_ROWS, enrich_pickup_zone, standardize_columns
from tripflow.operators.quality import keep_valid


def trusted_trips(
    trips: DataFrame,
    zones: DataFrame,
    rules: dict[str, Column] | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Valid trips, left-joined to the pickup zone, renamed, lookup key dropped.

    A repeated zone key multiplies its trips, so the result can have more rows than there
    are valid trips; that is kept, never silently deduplicated.
    """
    valid = keep_valid(trips, rules)
    return standardize_columns(enrich_pickup_zone(valid, zones, max_broadcast_rows))
