"""Comparing the stored results of two refreshes."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans import jobs
from tripflow.sources.tables import Layout, scan_table

GROUPS = ("group_1", "group_2")
TOLERANCE = 1e-9

COUNTS = {
    "raw_rows": "raw_trip_rows",
    "valid_rows": "valid_rows",
    "rejected_rows": "rejected_rows",
    "trusted_rows": "trusted_rows",
}
#: KPI table -> the two columns that name a row, and its measures.
KPIS = {
    jobs.DEMAND_KPI: (("dia_semana", "franja_horaria"), ("total_viajes", "duracion_promedio_mins", "tarifa_promedio")),
    jobs.ZONE_KPI: (("pickup_borough", "pickup_zone"), ("ingreso_promedio_milla", "velocidad_promedio")),
}


def refresh_metrics(spark: SparkSession, layout: Layout) -> DataFrame:
    """(metric, group_1, group_2, value): row counts and KPI values of one refresh."""

    def values(table: DataFrame, groups: tuple, measures: dict[str, str]) -> DataFrame:
        table = table.select(*groups, *[F.col(c).cast("double").alias(m) for m, c in measures.items()])
        return table.unpivot(list(GROUPS), list(measures), "metric", "value")

    nowhere = [F.lit(None).cast("string").alias(g) for g in GROUPS]
    metrics = values(jobs.refresh_summary(spark, layout), nowhere, COUNTS)
    for table, (names, measures) in KPIS.items():
        groups = [F.col(c).alias(g) for c, g in zip(names, GROUPS)]
        metrics = metrics.union(values(scan_table(spark, layout, "refined", table), groups, {m: m for m in measures}))
    return metrics.select("metric", *GROUPS, "value")


def compare_metrics(before: DataFrame, after: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(metric, group_1, group_2, before_value, after_value, changed) for groups found in either.

    NULL groups equal each other. Values are unchanged if both are NULL, both are NaN, or they
    differ by at most ``tolerance`` of the larger one.
    """
    keys = ("metric", *GROUPS)
    old, new = before.alias("old"), after.alias("new")
    same = reduce(and_, [F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}")) for k in keys])
    a, b = F.col("before_value"), F.col("after_value")
    apart = F.abs(a - b)
    close = a.eqNullSafe(b) | ((apart <= tolerance * F.greatest(F.abs(a), F.abs(b))) & (apart < float("inf")))
    found = F.col("old.metric").isNotNull()
    return (
        old.join(new, same, "full")
        .select(
            *[F.when(found, F.col(f"old.{k}")).otherwise(F.col(f"new.{k}")).alias(k) for k in keys],
            F.col("old.value").alias("before_value"),
            F.col("new.value").alias("after_value"),
        )
        .withColumn("changed", ~F.coalesce(close, F.lit(False)))
    )


def compare_refreshes(spark: SparkSession, before: Layout, after: Layout) -> DataFrame:
    """What a refresh changed against an earlier one of the same month."""
    return compare_metrics(refresh_metrics(spark, before), refresh_metrics(spark, after))
