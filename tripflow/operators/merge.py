"""Merging late and corrected trips into trusted trips.

No trip carries an id. Its vendor, times and zones together serve as its fingerprint, and a
correction replaces every trusted row with that fingerprint.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.enrich import TIME_RENAMES, bounded_broadcast
from tripflow.operators.trusted import trusted_trips
from tripflow.sources.storage import reliable_checkpoint

FINGERPRINT = ("VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The correction with the highest correction_id of each fingerprint, without that id.

    NULL equals NULL in a fingerprint. Corrections are compared inside each task first.
    """
    columns = [c for c in corrections.columns if c != "correction_id"]
    newest = F.max(F.struct("correction_id", *columns)).alias("newest")
    return corrections.groupBy(*FINGERPRINT).agg(newest).select(*[F.col(f"newest.{c}") for c in columns])


def merge_corrections(
    trusted: DataFrame, corrections: DataFrame, zones: DataFrame, rules: dict[str, Column] | None = None
) -> DataFrame:
    """``trusted`` after the latest corrections took the place of the trips they correct.

    A correction replaces all rows of its fingerprint by one trip, validated and matched to its
    pickup zone like any other; an invalid one leaves none. A valid correction of an unknown
    trip is added. Merging corrections again, or in pieces by rising correction_id, gives the
    same rows. The trusted trips are not shuffled while the fingerprints fit a broadcast.
    """
    latest = reliable_checkpoint(latest_corrections(corrections))
    corrected = latest.select(*[F.col(c).alias(f"corrected_{c}") for c in FINGERPRINT])
    same = reduce(and_, [F.col(TIME_RENAMES.get(c, c)).eqNullSafe(F.col(f"corrected_{c}")) for c in FINGERPRINT])
    kept = trusted.join(bounded_broadcast(corrected), same, "left_anti")
    return kept.unionByName(trusted_trips(latest, zones, rules))
