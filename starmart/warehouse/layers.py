"""Warehouse storage layout and table setup."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.layer import Layer
from starmart.scratch import scratch_folder
from starmart.sources.conform import REJECTED_LINES_SCHEMA
from starmart.sources.folders import Folder
from starmart.sources.tables import Table, sql_string
from starmart.warehouse.audit import Run, read_audit

LAYERS = ("bronze", "silver", "gold")

# Silver sales are partitioned by order year so that a single year can be read without a full scan.
PARTITION_SPECS = {("silver", schemas.SALES): ("order_year", "year(sls_order_dt)")}

# ``source_table`` is null for files that map to no table.
SOURCE_FILES_SCHEMA = {
    "run_id": "string",
    "file_name": "string",
    "source_table": "string",
    "bytes": "bigint",
}
FILE_AUDIT_SCHEMA = {
    "run_id": "string",
    "file_name": "string",
    "source_table": "string",
    "data_lines": "bigint",
    "bad_lines": "bigint",
    "status": "string",
    "rows_loaded": "bigint",
}


class Warehouse:
    """The warehouse tables stored under one root directory.

    Layers are registered in the Spark catalog as ``<catalog_prefix>bronze`` and so on. If the
    prefix is ``None``, nothing is registered and tables are only accessible through this object.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str | None = ""):
        self.spark = spark
        self.root = Folder(spark, root).qualified()
        self.catalog_prefix = catalog_prefix
        self.bronze = self._tables("bronze", schemas.BRONZE)
        self.silver = self._tables("silver", schemas.SILVER)
        self.rejected_lines = {
            name: self.quarantine(f"{name}_lines", REJECTED_LINES_SCHEMA)
            for name in schemas.BRONZE
        }
        self.source_files = Table(
            self.root / "audit" / "source_files", SOURCE_FILES_SCHEMA
        )
        self.file_audit = Table(self.root / "audit" / "files", FILE_AUDIT_SCHEMA)

    def _tables(
        self, layer: str, table_schemas: Mapping[str, schemas.Schema]
    ) -> dict[str, Table]:
        return {
            name: Table(
                self.root / layer / name,
                schema,
                self.catalog_name(layer, name),
                PARTITION_SPECS.get((layer, name)),
            )
            for name, schema in table_schemas.items()
        }

    def catalog_name(self, layer: str, name: str) -> str | None:
        """Return the qualified name of a table or view, or ``None`` if the catalog is not used."""
        return (
            None
            if self.catalog_prefix is None
            else f"{self.catalog_prefix}{layer}.{name}"
        )

    def quarantine(self, name: str, schema: schemas.Schema) -> Table:
        """Return a quarantine table for rows rejected by a job."""
        return Table(self.root / "quarantine" / name, schema)

    def full_load_label(self, name: str) -> str:
        """Return the label of the silver table's baseline: its full load or initial empty state."""
        table = self.silver[name]
        return min(table.loads(), default=f"empty-{table.version_number()}")

    def working_folder(self, name: str) -> Folder:
        """Return the directory where merges keep their working copy of the silver table.

        The path changes with each full load, so later merges start from a fresh copy.
        """
        return self.root / "working" / name / self.full_load_label(name)

    def define_layers(self, reset: bool = False) -> None:
        """Create the three databases and twelve typed tables if they do not exist.

        Existing tables keep their data and are registered in a new session's catalog. With
        ``reset``, they are dropped and recreated empty.
        """
        if self.catalog_prefix is not None:
            for layer in LAYERS:
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {self.catalog_prefix}{layer} "
                    f"LOCATION {sql_string((self.root / layer).uri)}"
                )
        for table in (*self.bronze.values(), *self.silver.values()):
            table.create(reset)

    def read_bronze(self) -> Layer:
        """Return a snapshot of the bronze layer that is unaffected by later loads."""
        return Layer(
            {name: table.read() for name, table in self.bronze.items()}.__getitem__
        )

    def read_silver(self, deliveries: bool = False) -> Layer:
        """Return a snapshot of the silver layer that is unaffected by later loads.

        With ``deliveries``, sales include ``delivered_at``, null unless a merge loaded the row.
        """
        metadata_schemas = {schemas.SALES: schemas.DELIVERY} if deliveries else {}
        tables = {
            name: table.read(metadata_schemas.get(name))
            for name, table in self.silver.items()
        }
        return Layer(tables.__getitem__)

    def run(self, run_id: str | None = None) -> Run:
        """Create a new audited run, or open the one with the given ``run_id``."""
        return Run(self.root / "audit" / "runs", run_id)

    def audit(self) -> DataFrame:
        """Read the audit entries of all runs."""
        return read_audit(self.root / "audit" / "runs")


def create_temp_warehouse(spark: SparkSession, in_catalog: bool = False) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the Spark application."""
    prefix = f"starmart_{uuid4().hex[:12]}_" if in_catalog else None
    return Warehouse(spark, scratch_folder(spark, "warehouse").uri, prefix)
