"""A table partitioned by year or month that supports overwriting individual partitions."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.predicates import null_safe_isin
from starmart.operators.frames import conform_to_schema, empty_dataframe
from starmart.schemas import Schema
from starmart.scratch import observe_metrics
from starmart.sources.folders import Folder
from starmart.sources.tables import VersionedFolder, partition_folder, read_partitions

INDEX_FILE = "_partitions.json"


class PartitionedTable(VersionedFolder):
    """A table partitioned by an integer or date column of its schema.

    Each version stores only the partitions it rewrote, plus an index that locates the others. One
    rename therefore commits multiple partitions atomically and leaves the rest untouched.

    Writes are rebalanced to coalesce each small partition into one file and split skewed ones.
    """

    def __init__(self, folder: Folder, schema: Schema, by: str):
        super().__init__(folder)
        self.schema = dict(schema)
        self.by = by

    def partitions(self) -> dict[str, int]:
        """Map each partition folder name to the version that stores it."""
        current = self._current()
        return json.loads(current.read_text(INDEX_FILE)) if current.exists() else {}

    def read(self) -> DataFrame:
        """Read the current rows. A filter on the partition column prunes partitions."""
        base_folders = {
            name: self._version(version) for name, version in self.partitions().items()
        }
        if not base_folders:
            return empty_dataframe(self.spark, self.schema)
        return read_partitions(base_folders, self.schema)

    def write(self, df: DataFrame, files: Folder) -> int:
        """Stage rows for a later ``publish`` and return the row count."""
        rows = conform_to_schema(df, self.schema).hint("rebalance", self.by)
        rows, observation = observe_metrics(rows, rows=F.count("*"))
        rows.write.partitionBy(self.by).parquet(files.uri)
        return observation.get["rows"]

    def publish(self, files: Folder, only: Collection | None = None) -> None:
        """Commit staged files, replacing the whole table or just the partitions in ``only``."""
        old_index = self.partitions()
        replaced = (
            old_index
            if only is None
            else {partition_folder(self.by, value) for value in only}
        )
        new_version = self.version_number() + 1
        index = {
            name: version for name, version in old_index.items() if name not in replaced
        }
        index |= {
            name: new_version
            for name in files.names()
            if name.startswith(f"{self.by}=")
        }
        files.write_text(INDEX_FILE, json.dumps(index))
        files.move_to(self._version(new_version))

    def replace(self, df: DataFrame, only: Collection | None = None) -> int:
        """Overwrite the table, or just the partitions in ``only``, dropping any left empty."""
        rows = df if only is None else df.filter(null_safe_isin(F.col(self.by), only))
        with self.folder.staging() as stage:
            row_count = self.write(rows, stage)
            self.publish(stage, only)
        return row_count

    def superseded(self) -> list[Folder]:
        """List folders that new readers no longer use, for a retention job to delete."""
        current_partitions = self.partitions()
        return [
            self._version(version) / name
            for version in self._version_numbers()
            for name in self._version(version).names()
            if name.startswith(f"{self.by}=")
            and current_partitions.get(name) != version
        ]
