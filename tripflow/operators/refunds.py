"""Matching refunds to the trips they cancel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.merge import FINGERPRINT
from tripflow.operators.quality import validity


def reconcile_refunds(trips: DataFrame, rules: dict[str, Column] | None = None) -> DataFrame:
    """Per vendor: valid_trips, refunds, cancelled_trips, unmatched_refunds, net_trips, net_fare.

    A refund is a row with a negative fare. It cancels one valid trip of the same vendor, times
    and zones (NULL equal to NULL) with exactly the opposite fare, and no trip is cancelled
    twice. Rows that agree in all this are interchangeable, so the largest possible number of
    pairs is the smaller of the two counts; no row needs a rank or a partner.
    """
    valid, refund = validity(rules), F.coalesce(F.col("fare_amount") < 0, F.lit(False))
    matters = valid | refund
    keys = [F.when(matters, F.col(c)).alias(c) for c in FINGERPRINT[1:]]
    alike = (
        trips.select("VendorID", *keys, F.when(matters, F.abs("fare_amount")).alias("fare"), valid.alias("valid"), refund.alias("refund"))
        .groupBy(*FINGERPRINT, "fare")
        .agg(F.count_if("valid").alias("valid"), F.count_if("refund").alias("refunds"))
        .withColumn("pairs", F.least("valid", "refunds"))
    )
    left = F.col("valid") - F.col("pairs")
    return (
        alike.groupBy("VendorID")
        .agg(
            F.sum("valid").alias("valid_trips"),
            F.sum("refunds").alias("refunds"),
            F.sum("pairs").alias("cancelled_trips"),
            F.coalesce(F.sum(F.when(left > 0, left * F.col("fare"))), F.lit(0.0)).alias("net_fare"),
        )
        .select(
            *["VendorID", "valid_trips", "refunds", "cancelled_trips"],
            (F.col("refunds") - F.col("cancelled_trips")).alias("unmatched_refunds"),
            (F.col("valid_trips") - F.col("cancelled_trips")).alias("net_trips"),
            "net_fare",
        )
    )
