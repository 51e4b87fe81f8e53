"""Data-quality rules for trip rows.

A rule is a boolean Column. A trip is valid when every rule holds; a NULL in any column a
rule reads makes the rule "not passed", so the validity flag is never NULL. NaN passes a
``> 0`` test because Spark orders NaN above every number.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule names, in the order reports list them.
RULE_NAMES = ("time_order", "positive_distance", "positive_fare")


def rule_time_order(start: str = "tpep_pickup_datetime", end: str = "tpep_dropoff_datetime") -> Column:
    """Pickup strictly before dropoff, compared at full microsecond precision."""
    return F.col(start) < F.col(end)


def rule_positive_distance(distance: str = "trip_distance") -> Column:
    """Metered distance strictly positive."""
    return F.col(distance) > 0


def rule_positive_fare(fare: str = "fare_amount") -> Column:
    """Base fare (no tips or tolls) strictly positive."""
    return F.col(fare) > 0


def default_rules() -> dict[str, Column]:
    """The three trip rules, by name. Built on call so importing needs no session."""
    return {
        "time_order": rule_time_order(),
        "positive_distance": rule_positive_distance(),
        "positive_fare": rule_positive_fare(),
    }


def all_rules(rules: dict[str, Column] | None = None) -> Column:
    """Conjunction of the rules, three-valued: NULL when a rule cannot be decided.

    Filter on this bare conjunction (not on a coalesced flag) so that Spark can push its
    not-null and literal comparisons into the Parquet scan.
    """
    rules = default_rules() if rules is None else rules
    return reduce(and_, rules.values())


def passes(condition: Column) -> Column:
    """Two-valued form of a rule or conjunction: NULL reads as not passed."""
    return F.coalesce(condition, F.lit(False))
