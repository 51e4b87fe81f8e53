"""Trip timing: whole-second durations, hour of day, time bands and weekday names.

All functions work on wall-clock timestamps (``timestamp_ntz``); on zoned timestamps the
hour and weekday follow the session time zone, as usual in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-of-day bands as (first hour after the band, label), in order; hours from 20 on,
# and a NULL hour, get LAST_BAND.
TIME_BANDS = (
    (4, "Madrugada"),
    (8, "Mañana Temprano"),
    (12, "Mañana"),
    (16, "Tarde"),
    (20, "Noche"),
)
LAST_BAND = "Noche Tardía"
BAND_LABELS = tuple(label for _, label in TIME_BANDS) + (LAST_BAND,)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes between two timestamps, each first truncated to the whole second.

    10:00:00.9 to 10:00:01.1 is one second (1/60 minute). Negative when ``end`` precedes
    ``start``; NULL when either is NULL.
    """
    return (F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))) / 60


def hour_of_day(ts: str | Column) -> Column:
    """Hour of the timestamp, 0 to 23."""
    return F.hour(_col(ts))


def time_band(hour: str | Column, bands=TIME_BANDS, last: str = LAST_BAND) -> Column:
    """Label an hour with its band; anything past the last bound, or NULL, gets ``last``."""
    h = _col(hour)
    expr = None
    for upper, label in bands:
        expr = F.when(h < upper, label) if expr is None else expr.when(h < upper, label)
    return expr.otherwise(last)


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name ('Monday'); Spark's ``dayname`` would abbreviate."""
    return F.date_format(_col(ts), "EEEE")


def pickup_date(ts: str | Column) -> Column:
    """Calendar date of the timestamp, no zone conversion for wall-clock values."""
    return F.to_date(_col(ts))


# Wall-clock origin used to turn instants back into wall-clock timestamps.
_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock_instant(ts: str | Column) -> Column:
    """The instant (``timestamp``) whose UTC wall clock equals a wall-clock timestamp.

    Event-time watermarks need a zoned timestamp; this conversion ignores the session time
    zone, so no hour is skipped or repeated around daylight-saving changes.
    """
    c = _col(ts)
    fraction = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint") % 1_000_000
    return F.timestamp_micros(F.unix_timestamp(c).cast("bigint") * 1_000_000 + fraction)


def instant_wall_clock(ts: str | Column) -> Column:
    """Inverse of :func:`wall_clock_instant`: the UTC wall clock of an instant, as ``timestamp_ntz``."""
    seconds = (F.unix_micros(_col(ts)) / 1_000_000).cast("decimal(18,6)")
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
