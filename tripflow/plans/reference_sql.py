"""Reference SQL: what each report returns, stated in DuckDB's SQL dialect.

The statements read views named after the landed tables (``yellow_trips``, ``taxi_zones``,
``rate_codes``, ``payment_types``, ``trip_corrections``). They serve as independent checks of the Spark plans;
the library never runs them.
"""

from __future__ import annotations

from importlib import resources

# Report name -> file in ``sql/`` stating its result.
REPORT_SQL_FILES = {
    "scan_trips_parquet": "all_trip_rows.sql",
    "table_round_trip": "all_trip_rows.sql",
    "trip_duration_minutes": "trip_duration_minutes.sql",
    "pickup_time_labels": "pickup_time_labels.sql",
    "trip_rate_metrics": "trip_rate_metrics.sql",
    "trip_validity_flags": "trip_validity_flags.sql",
    "discarded_count": "invalid_trip_count.sql",
    "rejected_from_report": "invalid_trip_count.sql",
    "rule_violation_counts": "rule_failures.sql",
    "quality_by_vendor": "quality_by_vendor.sql",
    "daily_quality_trend": "daily_quality_trend.sql",
    "vendor_daily_volume": "vendor_daily_volume.sql",
    "out_of_period_trips": "out_of_period_trips.sql",
    "amount_consistency_check": "amount_mismatches_per_vendor.sql",
    "passenger_count_distribution": "passenger_count_distribution.sql",
    "duplicate_trip_groups": "repeated_trip_rows.sql",
    "count_reconciliation": "count_reconciliation.sql",
    "run_summary": "run_counts.sql",
    "write_json_report": "run_counts.sql",
    "standardize_trip_columns": "standardized_trips_with_pickup_zone.sql",
    "unmatched_pickup_keys": "unmatched_pickup_keys.sql",
    "zone_key_conflicts": "zone_key_conflicts.sql",
    "zone_name_merge_check": "shared_zone_names.sql",
    "borough_flow_matrix": "borough_flow_matrix.sql",
    "rate_code_mix": "rate_code_mix.sql",
    "payment_type_summary": "payment_type_summary.sql",
    "zone_revenue_summary": "zone_revenue_summary.sql",
    "top_destinations_per_zone": "top_destinations_per_zone.sql",
    "borough_demand_share": "borough_demand_share.sql",
    "input_schema_check": "required_input_columns.sql",
    "implausible_valid_trips": "implausible_valid_trips.sql",
    "tip_rate_by_band": "card_tip_rate_by_band.sql",
    "zone_pair_efficiency": "zone_pair_efficiency.sql",
    "trusted_incremental_merge": "merged_trusted_trips.sql",
    "shared_ride_potential": "shareable_trips_per_zone.sql",
    "previous_fare_on_route": "previous_fare_on_route.sql",
    "quarantine_summary": "quarantine_summary.sql",
    "cars_needed_per_zone": "cars_needed_per_zone.sql",
    "feed_drift_report": "feed_drift_report.sql",
}


def reference_sql(report: str) -> str:
    """The DuckDB statement stating ``report``'s result."""
    return resources.files("tripflow.plans").joinpath("sql", REPORT_SQL_FILES[report]).read_text(encoding="utf-8")
