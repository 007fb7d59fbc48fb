"""Append sales deliveries to bronze exactly once, even if they are replayed.

Each append commits a manifest of all deliveries stored so far in its own folder. The next append
reads that manifest instead of scanning the stored lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.sources.tables import Table
from starmart.warehouse.layers import Warehouse

# Table readers skip folders whose names start with an underscore.
DELIVERY_MANIFEST_PATH = "_deliveries/all"


def delivered_sales(warehouse: Warehouse) -> Table:
    """Return the table of raw order lines, tagged with their delivery time and run number."""
    schema = schemas.SALES_FEED | {"run_no": "int"}
    return Table(warehouse.root / "bronze" / "delivered_sales", schema)


def initialize_deliveries(warehouse: Warehouse, raw_sales: DataFrame) -> int:
    """Overwrite the table with a full extract as run 0 and return the number of lines written."""
    lines = raw_sales.withColumns({"delivered_at": F.lit(None), "run_no": F.lit(0)})
    return delivered_sales(warehouse).replace(lines, _format_run_label(0))


def append_deliveries(warehouse: Warehouse, feed: DataFrame) -> int:
    """Atomically append deliveries not yet stored and return the number of lines written."""
    table = delivered_sales(warehouse)
    audit_context = warehouse.run().recording("append_deliveries", schemas.SALES)
    with audit_context as audit_entry, table.folder.staging() as stage:
        run_no = len(table.loads())
        stored_deliveries = _load_stored_deliveries(table, run_no - 1)
        new_lines = feed.join(
            stored_deliveries, "delivered_at", "left_anti"
        ).withColumn("run_no", F.lit(run_no))
        audit_entry["rows_written"] = table.write(new_lines, stage)
        manifest = stored_deliveries.union(
            _read_deliveries(table, stage.uri)
        ).distinct()
        manifest.write.parquet((stage / DELIVERY_MANIFEST_PATH).uri)
        table.publish(stage, _format_run_label(run_no), append=True)
    return audit_entry["rows_written"]


def _format_run_label(run_no: int) -> str:
    return f"run-{run_no:08d}"


def _load_stored_deliveries(table: Table, last_run_no: int) -> DataFrame:
    """Read the last run's manifest, or scan the table if a full extract or rewrite left none."""
    manifest_folder = (
        table.load_folder(_format_run_label(last_run_no)) / DELIVERY_MANIFEST_PATH
    )
    if manifest_folder.exists():
        return _read_deliveries(table, manifest_folder.uri)
    return (
        table.read()
        .select("delivered_at")
        .filter("delivered_at IS NOT NULL")
        .distinct()
    )


def _read_deliveries(table: Table, path: str) -> DataFrame:
    return table.spark.read.schema(schemas.to_ddl(schemas.DELIVERY)).parquet(path)
