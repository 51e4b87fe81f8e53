"""Profiles of the raw trip feed: volume, quality and money per vendor, day, code or zone.

Each report is one aggregation over the trips with conditional counts (``count_if``) in
place of separate filtered scans, so the feed is read once, with only the columns used.
Lookups of codes to names are joined after aggregating, on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.clock import duration_minutes, hour_of_day, pickup_date, time_band, weekday_name
from tripflow.functions.keys import zone_key
from tripflow.functions.rates import fare_per_mile, speed_mph
from tripflow.operators.enrich import bounded_broadcast
from tripflow.operators.quality import keep_valid, validity

PICKUP = "tpep_pickup_datetime"

# Fare components that add up to the total amount.
AMOUNT_COMPONENTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def _n() -> Column:
    return F.count(F.lit(1))


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    """Trips and share of all trips per reported passenger count, NULL its own value."""
    per = trips.groupBy("passenger_count").agg(_n().alias("trips"))
    return per.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def vendor_daily_volume(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Raw, valid and store-and-forward trips per vendor and pickup date."""
    return (
        trips.withColumn("pickup_date", pickup_date(PICKUP))
        .groupBy("VendorID", "pickup_date")
        .agg(
            _n().alias("raw_trips"),
            F.count_if(validity(rules)).alias("valid_trips"),
            F.count_if(F.col("store_and_fwd_flag") == "Y").alias("store_and_fwd_trips"),
        )
    )


def quality_by_vendor(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Valid and invalid trips per vendor, and the invalid share."""
    per = trips.groupBy("VendorID").agg(
        F.count_if(validity(rules)).alias("valid_trips"), F.count_if(~validity(rules)).alias("invalid_trips")
    )
    return per.withColumn("invalid_share", F.col("invalid_trips") / (F.col("valid_trips") + F.col("invalid_trips")))


def daily_quality_trend(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Valid and invalid trips per pickup date; NULL pickups form one NULL-date row."""
    return (
        trips.withColumn("pickup_date", pickup_date(PICKUP))
        .groupBy("pickup_date")
        .agg(F.count_if(validity(rules)).alias("valid_trips"), F.count_if(~validity(rules)).alias("invalid_trips"))
    )


def out_of_period_trips(trips: DataFrame, start: str = "2023-01-01 00:00:00", end: str = "2023-02-01 00:00:00") -> DataFrame:
    """Trips picked up outside [start, end), per pickup month 'YYYY-MM'."""
    ts = F.col(PICKUP)
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    outside = trips.where(ts.isNotNull() & ((ts < lo) | (ts >= hi)))
    return (
        outside.withColumn("pickup_month", F.date_format(ts, "yyyy-MM"))
        .groupBy("pickup_month")
        .agg(_n().alias("trips"), F.count_if(F.col("store_and_fwd_flag") == "Y").alias("store_and_fwd_trips"))
    )


def amount_mismatch(tolerance: float = 0.011) -> Column:
    """The total amount is missing, the fare is missing, or the total is off the parts."""
    parts = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in AMOUNT_COMPONENTS[1:]), F.col("fare_amount"))
    return F.col("total_amount").isNull() | F.col("fare_amount").isNull() | (F.abs(F.col("total_amount") - parts) > tolerance)


def amount_consistency_check(trips: DataFrame, tolerance: float = 0.011) -> DataFrame:
    """Per vendor: trips, and trips whose total differs from the sum of its parts."""
    return trips.groupBy("VendorID").agg(_n().alias("trips"), F.count_if(amount_mismatch(tolerance)).alias("mismatched"))


def rate_code_mix(trips: DataFrame, rate_codes: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Valid trips and mean fare per rate code, with the code's name (matched numerically)."""
    per = keep_valid(trips, rules).groupBy("RatecodeID").agg(_n().alias("trips"), F.avg("fare_amount").alias("mean_fare"))
    names = bounded_broadcast(
        rate_codes.select(F.col("rate_code_id").cast("double").alias("_code"), "rate_code_name")
    )
    joined = per.join(names, per["RatecodeID"] == names["_code"], "left")
    return joined.select("RatecodeID", "rate_code_name", "trips", "mean_fare")


def payment_type_summary(trips: DataFrame, payment_types: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Valid trips, fares and tips per payment type, with its name and the tip rate."""
    per = (
        keep_valid(trips, rules)
        .groupBy("payment_type")
        .agg(_n().alias("trips"), F.sum("fare_amount").alias("fare_total"), F.sum("tip_amount").alias("tip_total"))
    )
    names = bounded_broadcast(payment_types.select(F.col("payment_type").alias("_code"), "payment_name"))
    joined = per.join(names, per["payment_type"] == names["_code"], "left")
    return joined.select(
        "payment_type",
        "payment_name",
        "trips",
        "fare_total",
        "tip_total",
        F.try_divide(F.col("tip_total"), F.col("fare_total")).alias("tip_rate"),
    )


def zone_revenue_summary(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Per pickup zone key of valid trips: trips, fare, tip and total sums, mean distance."""
    return (
        keep_valid(trips, rules)
        .groupBy("PULocationID")
        .agg(
            _n().alias("trips"),
            F.sum("fare_amount").alias("fare_total"),
            F.sum("tip_amount").alias("tip_total"),
            F.sum("total_amount").alias("total_amount_total"),
            F.avg("trip_distance").alias("mean_distance"),
        )
    )


def top_destinations_per_zone(trips: DataFrame, k: int = 3, rules: dict[str, Column] | None = None) -> DataFrame:
    """Per pickup zone key, the ``k`` dropoff keys most reached (ties: smaller key).

    Trips are counted per (pickup, dropoff) pair first; the ranking window then sees at
    most one row per destination of each pickup zone.
    """
    pairs = keep_valid(trips, rules).groupBy("PULocationID", "DOLocationID").agg(_n().alias("trips"))
    w = Window.partitionBy("PULocationID").orderBy(F.col("trips").desc(), F.col("DOLocationID").asc_nulls_first())
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("PULocationID", "rank", "DOLocationID", "trips")
    )


def unmatched_pickup_keys(trips: DataFrame, zones: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Pickup keys of valid trips that match no zone key, NULL included, with trip counts."""
    per = keep_valid(trips, rules).groupBy("PULocationID").agg(_n().alias("trips"))
    keys = zones.select(zone_key("LocationID").alias("_key")).where(F.col("_key").isNotNull()).distinct()
    return per.join(keys, per["PULocationID"] == keys["_key"], "left_anti")


def borough_flow_matrix(trips: DataFrame, zones: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Valid trips from each pickup borough to each dropoff borough, NULL for no match.

    Trips are counted per zone-key pair before the lookups are joined, so the joins and
    the final regrouping touch one row per pair, not one per trip; a repeated zone key
    still multiplies the pair's count, as the per-trip enrichment would.
    """
    pairs = keep_valid(trips, rules).groupBy("PULocationID", "DOLocationID").agg(_n().alias("_n"))
    names = bounded_broadcast(zones.select(zone_key("LocationID").alias("_key"), F.col("Borough")))
    pu = names.withColumnsRenamed({"Borough": "pickup_borough", "_key": "_pu"})
    do = names.withColumnsRenamed({"Borough": "dropoff_borough", "_key": "_do"})
    joined = pairs.join(pu, pairs["PULocationID"] == pu["_pu"], "left").join(do, pairs["DOLocationID"] == do["_do"], "left")
    return joined.groupBy("pickup_borough", "dropoff_borough").agg(F.sum("_n").cast("bigint").alias("trips"))


def zone_key_conflicts(zones: DataFrame) -> DataFrame:
    """Integer zone keys held by several lookup rows, and one NULL row for unreadable keys."""
    keyed = zones.select(zone_key("LocationID").alias("location_key"), "LocationID")
    per = keyed.groupBy("location_key").agg(
        _n().alias("zone_rows"), F.array_sort(F.collect_set("LocationID")).alias("raw_keys")
    )
    return per.where((F.col("zone_rows") > 1) | F.col("location_key").isNull())


def zone_name_merge_check(zones: DataFrame) -> DataFrame:
    """(Borough, Zone) names, exactly as stored, that several distinct keys share."""
    per = zones.groupBy("Borough", "Zone").agg(
        F.array_sort(F.collect_set("LocationID")).alias("location_ids"), _n().alias("zone_rows")
    )
    return per.where(F.size("location_ids") >= 2)


def trip_rate_metrics(trips: DataFrame) -> DataFrame:
    """Per trip: duration, fare per mile and speed; zero or NULL divisors give NULL."""
    d = duration_minutes(PICKUP, "tpep_dropoff_datetime")
    return trips.select(
        "trip_distance",
        "fare_amount",
        d.alias("duration_mins"),
        fare_per_mile("fare_amount", "trip_distance").alias("ingreso_por_milla"),
        speed_mph("trip_distance", d).alias("velocidad_promedio_mph"),
    )


# Limits beyond which a trip that passes the three rules is still implausible.
IMPLAUSIBLE_LIMITS = {"max_mph": 100.0, "max_minutes": 1440.0, "max_miles": 500.0, "max_fare_per_mile": 100.0}


def implausible_valid_trips(trips: DataFrame, limits: dict[str, float] | None = None, rules: dict[str, Column] | None = None) -> DataFrame:
    """Valid trips that are still implausible, per vendor and reason, in one scan.

    Reasons: ``zero_duration`` (positive distance in zero whole seconds), ``too_fast``
    (above ``max_mph``), ``too_long`` (above ``max_minutes``), ``too_far`` (above
    ``max_miles``) and ``extreme_fare_per_mile`` (above ``max_fare_per_mile``). A trip can
    count under several reasons. One row per vendor and reason, zero counts included.
    """
    lim = {**IMPLAUSIBLE_LIMITS, **(limits or {})}
    minutes = duration_minutes(PICKUP, "tpep_dropoff_datetime")
    reasons = {
        "zero_duration": minutes == 0,
        "too_fast": speed_mph("trip_distance", minutes) > lim["max_mph"],
        "too_long": minutes > lim["max_minutes"],
        "too_far": F.col("trip_distance") > lim["max_miles"],
        "extreme_fare_per_mile": fare_per_mile() > lim["max_fare_per_mile"],
    }
    per_vendor = keep_valid(trips, rules).groupBy("VendorID").agg(
        _n().alias("valid_trips"), *[F.count_if(F.coalesce(c, F.lit(False))).alias(r) for r, c in reasons.items()]
    )
    long = per_vendor.unpivot(["VendorID", "valid_trips"], list(reasons), "reason", "trips")
    return long.select("VendorID", "reason", "trips", "valid_trips", (F.col("trips") / F.col("valid_trips")).alias("share"))


def tip_rate_by_band(trips: DataFrame, card_payment: int = 1, rules: dict[str, Column] | None = None) -> DataFrame:
    """Card-paid valid trips per weekday and time band: trips, tip and fare totals, the
    tip rate (tips over fares) and the mean per-trip tip share."""
    card = keep_valid(trips, rules).where(F.col("payment_type") == card_payment)
    labelled = card.select(
        weekday_name(PICKUP).alias("dia_semana"),
        time_band(hour_of_day(PICKUP)).alias("franja_horaria"),
        "tip_amount",
        "fare_amount",
    )
    per = labelled.groupBy("dia_semana", "franja_horaria").agg(
        _n().alias("trips"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("fare_amount").alias("fare_total"),
        F.avg(F.try_divide(F.col("tip_amount"), F.col("fare_amount"))).alias("mean_tip_share"),
    )
    return per.select(
        "dia_semana", "franja_horaria", "trips", "tip_total", "fare_total",
        F.try_divide(F.col("tip_total"), F.col("fare_total")).alias("tip_rate"), "mean_tip_share",
    )


def zone_pair_efficiency(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Per (pickup key, dropoff key) of valid trips: trips, mean fare per mile, mean speed.

    Route-level companion of the zone KPI: means of per-trip ratios, a zero-second trip
    skipped by the speed mean; NULL keys are values of their own.
    """
    minutes = duration_minutes(PICKUP, "tpep_dropoff_datetime")
    rated = keep_valid(trips, rules).select(
        "PULocationID",
        "DOLocationID",
        fare_per_mile().alias("_fpm"),
        speed_mph("trip_distance", minutes).alias("_mph"),
    )
    return rated.groupBy("PULocationID", "DOLocationID").agg(
        _n().alias("trips"), F.avg("_fpm").alias("ingreso_promedio_milla"), F.avg("_mph").alias("velocidad_promedio")
    )
