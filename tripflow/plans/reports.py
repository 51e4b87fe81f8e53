"""Reports over a landing folder, one function per report, each ``(spark, folder)``.

They read the trip file and the lookups, apply the operators and return a lazy DataFrame;
nothing is written and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.clock import hour_of_day, time_band, weekday_name
from tripflow.functions.clock import duration_minutes as _duration
from tripflow.operators import audit, dedup, drift, enrich, fleet, kpis, profiles, quality, routes, schema_check, sketches
from tripflow.operators.trusted import trusted_trips as _trusted
from tripflow.plans.jobs import RUN_NAME, kpi_table_names
from tripflow.sources.landing import Landing



def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(folder).trips(spark)


def _zones(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(folder).zones(spark)


def trusted(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips enriched with their pickup zone, standard column names."""
    return _trusted(_trips(spark, folder), _zones(spark, folder))


# --- scans --------------------------------------------------------------------------


def scan_trips_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The trip file as delivered, with its embedded schema."""
    return _trips(spark, folder)


def raw_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """All trip rows, repeats and all-NULL rows included."""
    return audit.row_count(_trips(spark, folder))


# --- per-trip columns -----------------------------------------------------------------


def trip_duration_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's whole-second duration in minutes."""
    t = _trips(spark, folder)
    return t.select(
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        _duration("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("duration_mins"),
    )


def pickup_time_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's pickup hour, time band and weekday name."""
    t = _trips(spark, folder)
    h = hour_of_day("tpep_pickup_datetime")
    return t.select(
        "tpep_pickup_datetime",
        h.alias("hora"),
        time_band(h).alias("franja_horaria"),
        weekday_name("tpep_pickup_datetime").alias("dia_semana"),
    )


def trip_rate_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's duration, fare per mile and speed."""
    return profiles.trip_rate_metrics(_trips(spark, folder))


# --- quality ----------------------------------------------------------------------------


def trip_validity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with its never-NULL validity flag."""
    return quality.flag_valid(_trips(spark, folder))


def keep_valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips, columns unchanged, no flag."""
    return quality.keep_valid(_trips(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per validity value."""
    return quality.quality_report(_trips(spark, folder))


def discarded_count(spark: SparkSession, folder: str) -> DataFrame:
    """Trips failing at least one rule."""
    return quality.discarded_count(_trips(spark, folder))


def rule_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips not passing each rule."""
    return quality.rule_violation_counts(_trips(spark, folder))


def quality_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.quality_by_vendor(_trips(spark, folder))


def daily_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.daily_quality_trend(_trips(spark, folder))


def vendor_daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.vendor_daily_volume(_trips(spark, folder))


def out_of_period_trips(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.out_of_period_trips(_trips(spark, folder))


def amount_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.amount_consistency_check(_trips(spark, folder))


def passenger_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.passenger_count_distribution(_trips(spark, folder))


def implausible_valid_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips beyond physical sense, per vendor and reason."""
    return profiles.implausible_valid_trips(_trips(spark, folder))


def tip_rate_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Card tips relative to fares per weekday and time band."""
    return profiles.tip_rate_by_band(_trips(spark, folder))


def deduplicate_trips(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.deduplicate_trips(_trips(spark, folder))


def duplicate_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.duplicate_trip_groups(_trips(spark, folder))


def count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audit.count_reconciliation(_trips(spark, folder), _zones(spark, folder))


def run_summary(spark: SparkSession, folder: str, run_name: str = RUN_NAME) -> DataFrame:
    """Read, rejected and valid counts with the run name and the default KPI table names."""
    return audit.run_summary(_trips(spark, folder), run_name, kpi_table_names())


def input_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required trip and zone columns, the types they were landed with, and whether usable."""
    return schema_check.input_schema_check(spark, _trips(spark, folder), _zones(spark, folder))


# --- enrichment -------------------------------------------------------------------------


def enrich_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_pickup_zone(_trips(spark, folder), _zones(spark, folder))


def standardize_trip_columns(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.standardize_columns(enrich.enrich_pickup_zone(_trips(spark, folder), _zones(spark, folder)))


def enrich_both_zones(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.enrich_both_zones(quality.keep_valid(_trips(spark, folder)), _zones(spark, folder))


def unmatched_pickup_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.unmatched_pickup_keys(_trips(spark, folder), _zones(spark, folder))


def zone_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.zone_key_conflicts(_zones(spark, folder))


def zone_name_merge_check(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.zone_name_merge_check(_zones(spark, folder))


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.borough_flow_matrix(_trips(spark, folder), _zones(spark, folder))


def rate_code_mix(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.rate_code_mix(_trips(spark, folder), Landing(folder).rate_codes(spark))


def payment_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.payment_type_summary(_trips(spark, folder), Landing(folder).payment_types(spark))


def zone_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.zone_revenue_summary(_trips(spark, folder))


def zone_pair_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fare per mile and speed of valid trips per pickup-dropoff zone pair."""
    return profiles.zone_pair_efficiency(_trips(spark, folder))


def top_destinations_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.top_destinations_per_zone(_trips(spark, folder))


# --- KPIs on trusted trips --------------------------------------------------------------


def temporal_demand(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.temporal_demand(trusted(spark, folder))


def zone_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.zone_efficiency(trusted(spark, folder))


def top_zones(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return kpis.top_zones(kpis.zone_efficiency(trusted(spark, folder)), k)


def top_zones_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.top_zones_per_borough(kpis.zone_efficiency(trusted(spark, folder)))


def demand_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.demand_pivot(trusted(spark, folder))


def demand_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.demand_rollup(trusted(spark, folder))


def busiest_band_per_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.busiest_band_per_weekday(trusted(spark, folder))


def median_duration_per_band(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.median_duration_per_band(trusted(spark, folder))


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.duration_histogram(trusted(spark, folder))


def hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.hourly_demand(trusted(spark, folder))


def daily_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_running_total(trusted(spark, folder))


def borough_demand_share(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.borough_demand_share(trusted(spark, folder))


def zone_band_demand(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.zone_band_demand(trusted(spark, folder))


# --- sketches ---------------------------------------------------------------------------


def approx_top_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_pickup_zones(_trips(spark, folder))


def approx_distinct_od_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_od_pairs(_trips(spark, folder))


def approx_zone_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_zone_fare_quantiles(_trips(spark, folder))


# --- routes -------------------------------------------------------------------------------


def shared_ride_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup zone key, valid trips that could have shared a car within five minutes."""
    return routes.shared_ride_potential(_trips(spark, folder))


def previous_fare_on_route(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid trip beside the latest earlier fare on its route."""
    return routes.previous_fares(_trips(spark, folder))


# --- cars and feeds -----------------------------------------------------------------------


def cars_needed_per_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Cars that must stand in each zone when a day begins so that every pickup finds one."""
    return fleet.cars_needed_per_zone(_trips(spark, folder))


def feed_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor and week, how far each measured trip column shifted against the week before."""
    return drift.feed_drift(_trips(spark, folder))
