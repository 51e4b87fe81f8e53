"""tripflow: batch and streaming processing of taxi trip records on Apache Spark.

Trips and a zone lookup move through three table layers:

* ``raw``      - the landed trip Parquet file and zone CSV, unchanged;
* ``trusted``  - trips that pass the quality rules, enriched with their pickup zone;
* ``refined``  - the data-quality report and the demand and zone KPIs.

Every operator is a lazy ``DataFrame -> DataFrame`` or ``Column -> Column`` function
built from Spark's own expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and plans partial aggregation. Importing the package starts no session.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
