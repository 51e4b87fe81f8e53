"""Enrichment of trips with the zone lookup.

The lookup is small and does not grow with the trips, so it is broadcast - but only after
its row count is checked against a bound; a larger lookup falls back to a shuffle join,
where adaptive execution splits skewed pickup zones. Zone keys are text and match when
they read as the trip's integer zone; a repeated key yields one row per zone row, and a
trip with no match (or a NULL zone) keeps one row with NULL zone fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.keys import zone_key

# Largest lookup, in rows, that is broadcast to every executor.
MAX_BROADCAST_ROWS = 100_000

TIME_RENAMES = {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"}
PICKUP_ZONE_RENAMES = {"Borough": "pickup_borough", "Zone": "pickup_zone"}
DROPOFF_ZONE_RENAMES = {"Borough": "dropoff_borough", "Zone": "dropoff_zone"}


def fits_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``lookup`` has at most ``max_rows`` rows; reads no more than one row beyond them."""
    return lookup.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast when it has at most ``max_rows`` rows."""
    return F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup


def enrich_lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key_text: str = "LocationID",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join ``fact`` to ``dim`` on ``fact_key`` = the integer read from ``dim_key_text``.

    Output: every fact column unchanged, then every lookup column as stored.
    """
    key = "__zone_key"
    keyed = dim.withColumn(key, zone_key(dim_key_text))
    keyed = bounded_broadcast(keyed, max_broadcast_rows)
    joined = fact.join(keyed, fact[fact_key] == keyed[key], "left")
    return joined.select(*[fact[c] for c in fact.columns], *[keyed[c] for c in dim.columns])


def enrich_pickup_zone(trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Every trip with its pickup zone's lookup row (LocationID, Borough, Zone, ...)."""
    return enrich_lookup(trips, zones, "PULocationID", "LocationID", max_broadcast_rows)


def standardize_columns(df: DataFrame, renames: dict[str, str] | None = None, drops=("LocationID",)) -> DataFrame:
    """Standard trusted names: times lose the vendor prefix, zone fields gain ``pickup_``."""
    renames = {**TIME_RENAMES, **PICKUP_ZONE_RENAMES} if renames is None else renames
    return df.withColumnsRenamed(renames).drop(*drops)


def _zone_names(zones: DataFrame, renames: dict[str, str]) -> DataFrame:
    return zones.select(
        zone_key("LocationID").alias("__zone_key"),
        *[F.col(src).alias(dst) for src, dst in renames.items()],
    )


def enrich_both_zones(
    trips: DataFrame, zones: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Trips with pickup and dropoff borough and zone names, times renamed.

    Each side keeps unmatched trips with NULL names; a trip yields one row per pair of
    matching pickup and dropoff zone rows.
    """
    zones = bounded_broadcast(zones, max_broadcast_rows)
    pu = _zone_names(zones, PICKUP_ZONE_RENAMES).alias("pu")
    do = _zone_names(zones, DROPOFF_ZONE_RENAMES).alias("do")
    t = trips.alias("t")
    joined = t.join(pu, F.col("t.PULocationID") == F.col("pu.__zone_key"), "left").join(
        do, F.col("t.DOLocationID") == F.col("do.__zone_key"), "left"
    )
    out = joined.select(
        *[F.col(f"t.`{c}`").alias(TIME_RENAMES.get(c, c)) for c in trips.columns],
        *[F.col(f"pu.{c}") for c in PICKUP_ZONE_RENAMES.values()],
        *[F.col(f"do.{c}") for c in DROPOFF_ZONE_RENAMES.values()],
    )
    return out
