"""Quality flags, the quality report and the counts derived from it.

Filters use the bare conjunction of the rules so Spark pushes their not-null and literal
tests into the Parquet scan; the flag column is only added where it is an output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.clock import pickup_date
from tripflow.functions.rules import RULE_NAMES, all_rules, default_rules, passes

FLAG = "is_valid"


def validity(rules: dict[str, Column] | None = None) -> Column:
    """Never-NULL validity of a trip: every rule holds."""
    return passes(all_rules(rules))


def flag_valid(trips: DataFrame, rules: dict[str, Column] | None = None, flag: str = FLAG) -> DataFrame:
    """Append ``is_valid``; a row failing several rules is still one row."""
    return trips.withColumn(flag, validity(rules))


def keep_valid(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Valid trips with the trip columns unchanged, repeats kept, no flag column."""
    return trips.where(all_rules(rules))


def keep_invalid(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Trips failing at least one rule."""
    return trips.where(~validity(rules))


def quality_report(trips: DataFrame, rules: dict[str, Column] | None = None, flag: str = FLAG) -> DataFrame:
    """Rows per validity value that occurs: (is_valid, count). No zero rows are padded in."""
    return trips.select(validity(rules).alias(flag)).groupBy(flag).count()


def discarded_count(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """One row: ``descartados``, the number of invalid rows (0 for an empty input)."""
    return trips.agg(F.count_if(~validity(rules)).alias("descartados"))


def rejected_from_report(report: DataFrame, flag: str = FLAG) -> DataFrame:
    """One row: the report's count for ``is_valid`` false, 0 when that row is absent."""
    return report.agg(
        F.coalesce(F.sum(F.when(~F.col(flag), F.col("count"))), F.lit(0)).cast("bigint").alias("descartados")
    )


def rule_violation_counts(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """One row per rule, always present: trips that do not pass it (NULL reads as failed)."""
    rules = default_rules() if rules is None else rules
    names = list(rules)
    wide = trips.agg(*[F.count_if(~passes(rules[n])).alias(n) for n in names])
    return wide.unpivot([], names, "rule", "failed_rows")


def failed_rules(rules: dict[str, Column] | None = None) -> Column:
    """Names of the rules a row does not pass, in rule order; empty for a valid row."""
    rules = default_rules() if rules is None else rules
    named = F.array(*[F.when(~passes(check), F.lit(name)) for name, check in rules.items()])
    return F.filter(named, lambda x: x.isNotNull())


def quarantine_rows(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Invalid trips, every column unchanged, with ``failed_rules`` (never empty)."""
    return keep_invalid(trips, rules).withColumn("failed_rules", failed_rules(rules))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined trips per VendorID, pickup_date and failed_rules (rule names joined by '+')."""
    return quarantine.groupBy(
        "VendorID",
        pickup_date("tpep_pickup_datetime").alias("pickup_date"),
        F.array_join("failed_rules", "+").alias("failed_rules"),
    ).agg(F.count("*").alias("trips"))


__all__ = [
    "FLAG",
    "RULE_NAMES",
    "discarded_count",
    "failed_rules",
    "flag_valid",
    "keep_invalid",
    "keep_valid",
    "quality_report",
    "quarantine_rows",
    "quarantine_summary",
    "rejected_from_report",
    "rule_violation_counts",
    "validity",
]
