"""Runnable plans: table-to-table jobs and reports over a landing folder.

Every report function takes ``(spark, folder)``, where ``folder`` is a landing folder
holding ``yellow_trips.parquet``, the zone lookup and the code lookups, and returns a lazy
DataFrame. Jobs that store tables also take a :class:`tripflow.sources.Layout`.
"""
