"""Atomic publishing of related tables, such as a fact table and the dimensions it references.

All tables are written to one staging folder, which a single rename commits as the next version::

    <folder>/v000002/dim_customers/part-*.parquet
    <folder>/v000002/fact_sales/order_year=2024/part-*.parquet

Readers load every table from the same version. In the catalog, each table is a view over one shared
view, so a single statement switches all of them to the new version.
"""

import json
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import conform_to_schema, empty_dataframe
from starmart.schemas import Schema, to_ddl
from starmart.scratch import observe_metrics
from starmart.sources.folders import Folder
from starmart.sources.tables import (
    NULL_PARTITION_NAME,
    VersionedFolder,
    partition_folder,
    read_partitions,
    sql_string,
)

INDEX_FILE = "_release.json"
UNPARTITIONED = ""

# Table name -> partition folder name (or ``UNPARTITIONED``) -> version that stores it.
Index = dict[str, dict[str, int]]


class Release(VersionedFolder):
    """Tables versioned together, defined by ``schemas`` and partitioned on ``by`` where present.

    If ``catalog_prefix`` is set (e.g. ``gold.stored_``), each table is registered under that prefix.
    """

    def __init__(
        self,
        folder: Folder,
        schemas: Mapping[str, Schema],
        by: str,
        catalog_prefix: str | None = None,
    ):
        super().__init__(folder)
        self.schemas = schemas
        self.by = by
        self.catalog_prefix = catalog_prefix

    def _index(self, version: int | None = None) -> Index:
        folder = self._version(version or self.version_number())
        return json.loads(folder.read_text(INDEX_FILE)) if folder.exists() else {}

    def names(self) -> list[str]:
        """Return the table names in the current version."""
        return list(self._index())

    def read(self, *names: str) -> dict[str, DataFrame]:
        """Read the named tables (default: all) from a single version. Missing tables are empty."""
        index = self._index()
        return {
            name: self._read(name, index.get(name, {}))
            for name in names or self.schemas
        }

    def _read(self, name: str, partitions: Mapping[str, int]) -> DataFrame:
        if not partitions:
            return empty_dataframe(self.spark, self.schemas[name])
        base_folders = {
            part: self._version(version) / name for part, version in partitions.items()
        }
        return read_partitions(base_folders, self.schemas[name])

    def write(self, name: str, df: DataFrame, stage: Folder) -> int:
        """Write a table to ``stage`` for a later ``publish`` and return the row count."""
        rows, observation = observe_metrics(
            conform_to_schema(df, self.schemas[name]), rows=F.count("*")
        )
        rows.write.partitionBy(self._partitioning(name)).parquet((stage / name).uri)
        return observation.get["rows"]

    def staged(self, name: str, stage: Folder) -> DataFrame:
        """Read the rows staged by ``write``."""
        return read_partitions({UNPARTITIONED: stage / name}, self.schemas[name])

    def publish(self, stage: Folder, only: Collection | None = None) -> None:
        """Commit staged tables, replacing the whole release or just the partitions in ``only``."""
        new_version = self.version_number() + 1
        replaced = {partition_folder(self.by, value) for value in only or ()}
        index = {} if only is None else self._index()
        for name in filter(self.schemas.__contains__, stage.names()):
            existing = index.get(name, {})
            unchanged = {
                part: existing[part] for part in existing if part not in replaced
            }
            partitions = [
                part
                for part in (stage / name).names()
                if part.startswith(f"{self.by}=")
            ]
            written = partitions if self._partitioning(name) else [UNPARTITIONED]
            index[name] = unchanged | dict.fromkeys(written, new_version)
        stage.write_text(INDEX_FILE, json.dumps(index))
        stage.move_to(self._version(new_version))
        self.register()

    def superseded(self, name: str) -> list[Folder]:
        """List the table's folders that new readers no longer use, for a retention job to delete."""
        current_partitions = self._index().get(name, {})
        return [
            self._version(version) / name / part
            for version in self._version_numbers()
            for part, stored_version in self._index(version).get(name, {}).items()
            if stored_version == version != current_partitions.get(part)
        ]

    def register(self) -> None:
        """Register the current version in the catalog before switching the views to it."""
        version = self.version_number()
        if self.catalog_prefix is None or not version:
            return
        prefix = self.catalog_prefix
        index = self._index(version)
        sql = self.spark.sql
        selects = []
        for name, partitions in index.items():
            struct_columns = [
                (
                    f"struct({', '.join(schema)}) AS {table_name}"
                    if table_name == name
                    else f"CAST(NULL AS struct<{to_ddl(schema)}>) AS {table_name}"
                )
                for table_name, schema in self.schemas.items()
            ]
            table = self._enter(name, partitions, version)
            selects.append(
                f"SELECT '{name}' AS table_name, {', '.join(struct_columns)} FROM {table}"
            )
        action = (
            "ALTER" if self.spark.catalog.tableExists(f"{prefix}release") else "CREATE"
        )
        sql(f"{action} VIEW {prefix}release AS {' UNION ALL '.join(selects)}")
        for name in index:
            sql(
                f"CREATE VIEW IF NOT EXISTS {prefix}{name} AS "
                f"SELECT {name}.* FROM {prefix}release WHERE table_name = '{name}'"
            )
            # Keep the previous version for queries that were being planned during the switch.
            if version > 2:
                sql(f"DROP TABLE IF EXISTS {prefix}v{version - 2}_{name}")

    def _enter(self, name: str, partitions: Mapping[str, int], version: int) -> str:
        """Register one version of a table as an external table and return its name."""

        def format_location(part: str) -> str:
            return sql_string(
                (self._version(partitions.get(part, version)) / name / part).uri
            )

        def format_partition_spec(part: str) -> str:
            value = part.partition("=")[2]
            literal = "NULL" if value == NULL_PARTITION_NAME else sql_string(value)
            return f"PARTITION ({self.by} = {literal}) LOCATION {format_location(part)}"

        table = f"{self.catalog_prefix}v{version}_{name}"
        partition_clause = (
            f"PARTITIONED BY ({self.by})" if self._partitioning(name) else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl(self.schemas[name])}) USING parquet "
            f"{partition_clause} LOCATION {format_location(UNPARTITIONED)}"
        )
        if partition_clause and partitions:
            partition_specs = " ".join(map(format_partition_spec, partitions))
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_specs}")
        return table

    def _partitioning(self, name: str) -> list[str]:
        return [self.by] if self.by in self.schemas[name] else []


class ReleasedTable(NamedTuple):
    """A reference to a single table in a release."""

    release: Release
    name: str

    def exists(self) -> bool:
        return self.name in self.release.names()

    def read(self) -> DataFrame:
        return self.release.read(self.name)[self.name]

    def superseded(self) -> list[Folder]:
        return self.release.superseded(self.name)
