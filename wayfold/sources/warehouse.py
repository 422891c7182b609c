"""A warehouse directory of the five map tables, registered in the Spark SQL catalog."""

import hashlib
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wayfold import storage
from wayfold.schemas import REJECT, TABLES
from wayfold.sources.versions import ParquetTable, commit


class CatalogTable(ParquetTable):
    """A map table registered as an external catalog table, with one partition per part."""

    def __init__(
        self, spark: SparkSession, warehouse_dir: str, database: str, name: str
    ):
        super().__init__(spark, f"{warehouse_dir}/{name}", TABLES[name])
        self.sql_name = f"{database}.{name}"

    def create(self) -> None:
        """Create the table if it does not exist and register any existing parts as partitions."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name} ({self.schema.toDDL()}, part STRING) "
            f"USING parquet PARTITIONED BY (part) LOCATION {_quote_sql_literal(self.folder)}"
        )
        version = self.latest()
        if version.number == 0:
            super().publish([])
        else:
            self._attach(version.parts)

    def drop(self) -> None:
        """Drop the table and clear its load history."""
        super().publish([])
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")

    def publish(self, parts: list[str], progress: dict | None = None) -> None:
        super().publish(parts, progress)
        self._attach(parts)

    def _attach(self, parts: list[str]) -> None:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.sql_name}").collect()
        registered_parts = {
            unquote(row.partition.removeprefix("part=")) for row in partitions
        }
        if stale_parts := registered_parts.difference(parts):
            specs = ", ".join(
                f"PARTITION (part = {_quote_sql_literal(part)})" for part in stale_parts
            )
            self.spark.sql(f"ALTER TABLE {self.sql_name} DROP {specs}")
        if new_parts := set(parts) - registered_parts:
            specs = " ".join(
                f"PARTITION (part = {_quote_sql_literal(part)}) LOCATION {_quote_sql_literal(self.path_of(part))}"
                for part in new_parts
            )
            self.spark.sql(f"ALTER TABLE {self.sql_name} ADD {specs}")


class Warehouse:
    """A directory containing the five map tables and a table of rejected input.

    Opening a warehouse creates any missing tables and preserves existing rows. Afterwards
    ``spark.sql(f"SELECT * FROM {warehouse.database}.node")`` works, and the directory can be passed
    to any query as its `data_dir`. All state is stored in the directory, so a session with an empty
    catalog can reopen it.
    """

    def __init__(self, spark: SparkSession, path: str, database: str | None = None):
        self.spark = spark
        self.folder = storage.qualify_path(spark, path)
        self.database = (
            database or f"map_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )
        self._claim_database()
        self.rejects = ParquetTable(spark, f"{self.folder}/rejects", REJECT)
        self.tables = {
            name: CatalogTable(spark, self.folder, self.database, name)
            for name in TABLES
        }
        for table in self.tables.values():
            table.create()

    def read(self) -> dict[str, DataFrame]:
        """Return current snapshots of the five tables, keyed by name."""
        return {name: table.read() for name, table in self.tables.items()}

    def replace(self, tables: dict[str, DataFrame], rejects: DataFrame) -> None:
        """Replace all rows and reset the load history, publishing only after all writes finish."""
        changes = [
            self.tables[name].replacing(df, loads=[]) for name, df in tables.items()
        ]
        commit(self.rejects.replacing(rejects, loads=[]), *changes)

    def _claim_database(self) -> None:
        if not re.fullmatch(r"[A-Za-z_]\w*", self.database, re.ASCII):
            raise ValueError(f"Not a database name: {self.database!r}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_literal(self.folder)}"
        )
        location = unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        if storage.qualify_path(self.spark, location) != self.folder:
            raise ValueError(
                f"Database {self.database} belongs to another folder: {location}"
            )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
