"""Reading landed files, storing and reading layer tables, and JSON reports."""

from tripflow.sources.files import (
    TRIP_SCHEMA,
    ZONE_SCHEMA,
    scan_csv,
    scan_lookup,
    scan_parquet,
    scan_trip_stream,
    scan_zones,
)
from tripflow.sources.landing import Landing
from tripflow.sources.storage import fresh_folder, reliable_checkpoint, scratch_root
from tripflow.sources.tables import (
    Layout,
    create_layers,
    overwrite_table,
    read_json,
    scan_table,
    table_exists,
    write_json,
)

__all__ = [
    "Landing",
    "Layout",
    "TRIP_SCHEMA",
    "ZONE_SCHEMA",
    "create_layers",
    "fresh_folder",
    "overwrite_table",
    "read_json",
    "reliable_checkpoint",
    "scan_csv",
    "scan_lookup",
    "scan_parquet",
    "scan_table",
    "scan_trip_stream",
    "scan_zones",
    "scratch_root",
    "table_exists",
    "write_json",
]
