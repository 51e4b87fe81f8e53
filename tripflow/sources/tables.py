"""Layer tables: the raw, trusted and refined schemas, under one storage root or managed by a catalog.

With a root, each table is written with an explicit location under it, so an overwrite also
works from a new session whose catalog has forgotten the table. Without one, the catalog
decides where its tables lie. The table format is
a parameter (Parquet by default; any format on the classpath, such as Delta, works too).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Layout:
    """Names and locations of the three layers.

    ``root`` is a folder on storage every executor can reach; table ``layer.name`` lives at
    ``root/layer/name`` and reports land in ``root/landing`` unless ``landing`` is given.
    Without ``root`` the tables are managed by ``catalog`` (the session's own by default), and
    ``landing`` must name the folder for reports and stage markers. Streams that append files
    to a table need a root.
    """

    root: str | None = None
    catalog: str | None = None
    raw: str = "raw"
    trusted: str = "trusted"
    refined: str = "refined"
    table_format: str = "parquet"
    landing: str | None = None

    def schema(self, layer: str) -> str:
        name = getattr(self, layer)
        return f"{self.catalog}.{name}" if self.catalog else name

    def qualified(self, layer: str, table: str) -> str:
        return f"{self.schema(layer)}.{table}"

    def location(self, layer: str, table: str) -> str | None:
        """The table's folder, or None where the catalog chooses it."""
        return f"{self.root.rstrip('/')}/{getattr(self, layer)}/{table}" if self.root else None

    @property
    def landing_folder(self) -> str:
        if not (self.landing or self.root):
            raise ValueError("a layout without a root needs a landing folder for its reports and stage markers")
        return (self.landing or f"{self.root.rstrip('/')}/landing").rstrip("/")

    @property
    def marker_folder(self) -> str:
        """Where stage markers lie; layouts that share a landing folder keep theirs apart by schema."""
        return f"{self.root.rstrip('/')}/_stages" if self.root else f"{self.landing_folder}/_stages/{self.schema('raw')}"

    @property
    def layers(self) -> tuple[str, str, str]:
        return ("raw", "trusted", "refined")


def create_layers(spark: SparkSession, layout: Layout) -> None:
    """Create the three layer schemas if missing, located under the layout root if it has one."""
    for layer in layout.layers:
        place = f" LOCATION '{layout.root.rstrip('/')}/{getattr(layout, layer)}.db'" if layout.root else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layout.schema(layer)}{place}")


def overwrite_table(df: DataFrame, layout: Layout, layer: str, table: str) -> str:
    """Create or fully replace ``layer.table``; returns the qualified name.

    A table managed by a catalog is registered before any of its files are written. A write that
    stops midway thus leaves a table, which the next overwrite replaces, and never files in
    a folder that the catalog doesn't know.
    """
    name, location = layout.qualified(layer, table), layout.location(layer, table)
    if location:
        df.write.format(layout.table_format).mode("overwrite").option("path", location).saveAsTable(name)
        return name
    catalog = df.sparkSession.catalog
    columns = [(c.name, c.dataType.simpleString()) for c in df.schema]
    if not catalog.tableExists(name) or [(c.name, c.dataType) for c in catalog.listColumns(name)] != columns:
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
        catalog.createTable(name, source=layout.table_format, schema=df.schema)
    df.write.insertInto(name, overwrite=True)
    return name


def replace_table(df: DataFrame, layout: Layout, layer: str, table: str) -> str:
    """Replace a stored ``layer.table`` by rows that may be computed from the table itself.

    With a root, the rows go to a new folder beside the table's, and the catalog then turns to
    it in one step. A stop before that leaves the old table. The old folder stays and may be removed
    once no query reads it. A managed table is replaced from a stored copy of the new rows; after a
    stop, that copy (``<table>_next``) is whole or the old table is.
    """
    name, location = layout.qualified(layer, table), layout.location(layer, table)
    spark = df.sparkSession
    if location:
        place = f"{location}-{uuid.uuid4().hex[:12]}"
        df.write.format(layout.table_format).save(place)
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{place}'")
    else:
        copy = overwrite_table(df, layout, layer, f"{table}_next")
        overwrite_table(spark.table(copy), layout, layer, table)
        spark.sql(f"DROP TABLE {copy}")
    spark.catalog.refreshTable(name)
    return name


def scan_table(spark: SparkSession, layout: Layout, layer: str, table: str) -> DataFrame:
    """Read a stored layer table by its qualified name.

    The table's metadata is refreshed first: another session (a streaming query's
    micro-batch, a second job) may have replaced it since this session last looked.
    """
    name = layout.qualified(layer, table)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def is_managed(spark: SparkSession, layout: Layout, layer: str, table: str) -> bool:
    """Whether the catalog decides where the table's files lie."""
    return spark.catalog.getTable(layout.qualified(layer, table)).tableType == "MANAGED"


def table_exists(spark: SparkSession, layout: Layout, layer: str, table: str) -> bool:
    return spark.catalog.tableExists(layout.qualified(layer, table))


def write_json(df: DataFrame, path: str) -> None:
    """Store rows as JSON Lines in ``path``, replacing what was there."""
    df.write.mode("overwrite").json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a JSON report folder back, with a declared schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
