"""Lazy DataFrame operators over trips and zones: quality, enrichment, KPIs and reports."""
