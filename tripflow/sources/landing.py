"""The landing folder: where the trip file and the lookups arrive before ingestion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripflow.sources.files import scan_lookup, scan_parquet, scan_zones


@dataclass(frozen=True)
class Landing:
    """A folder holding ``yellow_trips.parquet`` and the lookups.

    The zone lookup may be ``taxi_zones.csv`` or ``taxi_zones.parquet`` (the CSV already
    parsed, every column a string); the CSV wins when both exist.
    """

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}"

    @property
    def trips_path(self) -> str:
        return self.path("yellow_trips.parquet")

    def zones_path(self, spark: SparkSession) -> str:
        """``taxi_zones.csv`` when Spark can read it there, else ``taxi_zones.parquet``."""
        csv = self.path("taxi_zones.csv")
        try:
            scan_zones(spark, csv)
        except AnalysisException:
            return self.path("taxi_zones.parquet")
        return csv

    def trips(self, spark: SparkSession) -> DataFrame:
        return scan_parquet(spark, self.trips_path)

    def zones(self, spark: SparkSession) -> DataFrame:
        return scan_zones(spark, self.zones_path(spark))

    def corrections(self, spark: SparkSession) -> DataFrame:
        """Late and corrected trips, each with a rising correction_id."""
        return scan_parquet(spark, self.path("trip_corrections.parquet"))

    def rate_codes(self, spark: SparkSession) -> DataFrame:
        return scan_lookup(spark, self.path("rate_codes.parquet"))

    def payment_types(self, spark: SparkSession) -> DataFrame:
        return scan_lookup(spark, self.path("payment_types.parquet"))
