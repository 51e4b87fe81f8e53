"""Column expressions: quality rules, trip timing, rates and zone keys."""

from tripflow.functions.clock import (
    BAND_LABELS,
    LAST_BAND,
    TIME_BANDS,
    duration_minutes,
    hour_of_day,
    instant_wall_clock,
    pickup_date,
    time_band,
    wall_clock_instant,
    weekday_name,
)
from tripflow.functions.keys import zone_key
from tripflow.functions.rates import fare_per_mile, speed_mph
from tripflow.functions.rules import (
    RULE_NAMES,
    all_rules,
    default_rules,
    passes,
    rule_positive_distance,
    rule_positive_fare,
    rule_time_order,
)

__all__ = [
    "BAND_LABELS",
    "LAST_BAND",
    "RULE_NAMES",
    "TIME_BANDS",
    "all_rules",
    "default_rules",
    "duration_minutes",
    "fare_per_mile",
    "hour_of_day",
    "instant_wall_clock",
    "passes",
    "pickup_date",
    "rule_positive_distance",
    "rule_positive_fare",
    "rule_time_order",
    "speed_mph",
    "time_band",
    "wall_clock_instant",
    "weekday_name",
    "zone_key",
]
