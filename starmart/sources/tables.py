"""Versioned Parquet tables with atomic writes.

Spark's overwrite mode deletes existing data before writing, so a failed load leaves the table
empty. These tables write to a staging folder instead and publish it with a single rename::

    <table>/v000002/<load label>/part-*.parquet

The highest version is current. Published files are never modified or deleted, so a DataFrame
keeps the snapshot it was read from. Only one job may overwrite a table at a time and, as with
streaming checkpoints, the file system must support atomic folder renames.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import conform_to_schema, empty_dataframe, union_all
from starmart.schemas import Schema, to_ddl
from starmart.scratch import observe_metrics
from starmart.sources.folders import Folder

VERSION_PATTERN = re.compile(r"v(\d+)")
NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def sql_string(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def partition_folder(column: str, value: object) -> str:
    """Return Spark's folder name for an integer or date partition."""
    return f"{column}={NULL_PARTITION_NAME if value is None else value}"


def read_partitions(base_folders: Mapping[str, Folder], schema: Schema) -> DataFrame:
    """Read one or more partitions, given a mapping of partition folder name to base folder."""
    paths = defaultdict(list)
    for name, base_folder in base_folders.items():
        paths[base_folder.uri].append((base_folder / name).uri)
    reader = next(iter(base_folders.values())).spark.read.schema(to_ddl(schema))
    dfs = (
        reader.option("basePath", base).parquet(*folders)
        for base, folders in paths.items()
    )
    return union_all(dfs).select(*schema)


def split_write(
    df: DataFrame, is_rejected: Column, stage: Folder, *by: str
) -> tuple[Folder, Folder]:
    """Write accepted and rejected rows in one pass and return their folders, in that order."""
    df.withColumn("set_aside", is_rejected).write.partitionBy("set_aside", *by).parquet(
        stage.uri
    )
    folders = stage / "set_aside=false", stage / "set_aside=true"
    for folder in folders:
        folder.make()
    return folders


class VersionedFolder:
    """Base class for tables stored as numbered versions, where the highest is current."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.folder = folder

    def exists(self) -> bool:
        return bool(self._version_numbers())

    def version_number(self) -> int:
        """Return the current version number, which increments on every overwrite and reset."""
        return max(self._version_numbers(), default=0)

    def _version_numbers(self) -> list[int]:
        matches = map(VERSION_PATTERN.fullmatch, self.folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def _version(self, version: int) -> Folder:
        return self.folder / f"v{version:06d}"

    def _current(self) -> Folder:
        return self._version(self.version_number())

    def _next(self) -> Folder:
        return self._version(self.version_number() + 1)


class Table(VersionedFolder):
    """A table that supports full overwrites and appends, one labelled load at a time.

    A load's files may include extra metadata columns (``notes``), such as row lineage, which are
    only read on request. ``subfolders`` is a (column name, SQL expression) pair used to partition
    the files within each load.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        catalog_name: str | None = None,
        subfolders: tuple[str, str] | None = None,
    ):
        super().__init__(folder)
        self.schema = dict(schema)
        self.catalog_name = catalog_name
        self.subfolders = subfolders

    def read(
        self, notes: Schema | None = None, only: Collection | None = None
    ) -> DataFrame:
        """Read the current rows (empty if the table is missing). ``only`` selects partitions."""
        schema = {**self.schema, **(notes or {})}
        current = self._current()
        if not current.exists():
            return empty_dataframe(self.spark, schema)
        rows = self.spark.read.schema(to_ddl(schema)).parquet(
            current.uri, recursiveFileLookup=True
        )
        if only is None:
            return rows
        column, _ = self.subfolders
        subfolder = F.regexp_extract(
            "_metadata.file_path", f"/({column}=[^/]*)/[^/]*$", 1
        )
        return rows.filter(
            subfolder.isin("", *[partition_folder(column, value) for value in only])
        )

    def load_folder(self, label: str) -> Folder:
        """Return the folder containing a load's files."""
        return self._current() / label

    def read_load(self, label: str) -> DataFrame:
        """Read the rows written by a single load."""
        reader = self.spark.read.schema(to_ddl(self.schema))
        return reader.parquet(self.load_folder(label).uri, recursiveFileLookup=True)

    def holds(self, label: str | None) -> bool:
        """Return whether the table contains this load, without listing the other loads."""
        return label is not None and self.load_folder(label).exists()

    def loads(self) -> list[str]:
        """Return the labels of the loads in the current version."""
        return self._current().names()

    def write(self, df: DataFrame, files: Folder, notes: Schema | None = None) -> int:
        """Stage rows for a later ``publish`` and return the row count."""
        schema = {**self.schema, **(notes or {})}
        rows, observation = observe_metrics(
            conform_to_schema(df, schema), rows=F.count("*")
        )
        if self.subfolders:
            column, expression = self.subfolders
            rows.withColumn(column, F.expr(expression)).write.partitionBy(
                column
            ).parquet(files.uri)
        else:
            rows.write.parquet(files.uri)
        return observation.get["rows"]

    def publish(self, files: Folder, label: str, append: bool = False) -> None:
        """Commit staged files as a new version, or append them unless the load already exists."""
        if not append:
            with self.folder.staging() as stage:
                stage.make()
                files.move_to(stage / label)
                stage.move_to(self._next())
        elif not self.holds(label):
            current = self._current()
            current.make()
            files.move_to(current / label)
        self._register()

    def replace(
        self, df: DataFrame, label: str | None = None, notes: Schema | None = None
    ) -> int:
        """Overwrite the table and return the row count. ``df`` may read from this table."""
        with self.folder.staging() as stage:
            row_count = self.write(df, stage, notes)
            self.publish(stage, label or uuid4().hex)
        return row_count

    def append(self, df: DataFrame, label: str | None = None) -> int:
        """Append rows atomically and return the number written. Idempotent for a given label."""
        if self.holds(label):
            return 0
        with self.folder.staging() as stage:
            row_count = self.write(df, stage)
            self.publish(stage, label or uuid4().hex, append=True)
        return row_count

    def create(self, reset: bool = False) -> None:
        """Create the table, or register an existing one in the catalog. ``reset`` truncates it."""
        if reset and self.catalog_name:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name}")
        (self._next() if reset else self._current()).make()
        self._register()

    def superseded(self) -> list[Folder]:
        """List folders that new readers no longer use, for a retention job to delete."""
        return [self._version(version) for version in self._version_numbers()[:-1]]

    def _register(self) -> None:
        if not self.catalog_name:
            return
        location = sql_string(self._current().uri)
        if self.spark.catalog.tableExists(self.catalog_name):
            self.spark.sql(f"ALTER TABLE {self.catalog_name} SET LOCATION {location}")
        else:
            self.spark.sql(
                f"CREATE TABLE {self.catalog_name} ({to_ddl(self.schema)}) USING parquet "
                f"OPTIONS (recursiveFileLookup 'true') LOCATION {location}"
            )
