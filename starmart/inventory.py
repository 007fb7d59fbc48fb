"""Catalog of the warehouse tables written by the library's jobs, for browsing and retention."""

from starmart import schemas
from starmart.incremental import curated, customers, deliveries, orders
from starmart.incremental.products import ProductHistory
from starmart.quality import gate
from starmart.reports import estimates
from starmart.sources.folders import Folder
from starmart.sources.keyed import KeyedTable
from starmart.sources.partitioned import PartitionedTable
from starmart.sources.releases import Release, ReleasedTable
from starmart.sources.tables import Table
from starmart.streaming import master_data, sales
from starmart.warehouse import export, silver
from starmart.warehouse.layers import Warehouse

StoredTable = Table | PartitionedTable | KeyedTable | ReleasedTable


def _get_release_tables(release: Release, prefix: str) -> dict[str, ReleasedTable]:
    return {
        f"{prefix}_{name}": ReleasedTable(release, name) for name in release.schemas
    }


def list_stored_tables(warehouse: Warehouse) -> dict[str, StoredTable]:
    """The tables that exist, under names such as ``silver.crm_cust_info``."""
    history = ProductHistory(warehouse)
    tables_by_namespace = {
        "bronze": {
            **warehouse.bronze,
            "delivered_sales": deliveries.delivered_sales(warehouse),
        },
        "silver": {
            **warehouse.silver,
            "merged_sales": orders.merged_sales(warehouse),
            "product_history": history.table,
            "latest_customers": master_data.latest_customers(warehouse),
            "current_orders": sales.current_orders(warehouse),
        },
        "gold": {
            **_get_release_tables(export.get_exported_star(warehouse), "stored"),
            **_get_release_tables(curated.get_curated_release(warehouse), "curated"),
            "sound_sales": gate.sound_sales(warehouse),
            "monthly_sales": orders.monthly_sales(warehouse),
            "monthly_sketches": estimates.monthly_sketches(warehouse),
            "customer_keys": customers.get_key_map_table(warehouse),
            "customer_placeholders": customers.placeholders(warehouse),
            "daily_revenue": sales.daily_revenue(warehouse),
            "quality_windows": sales.quality_windows(warehouse),
        },
        "quarantine": {
            **{
                f"{name}_lines": table
                for name, table in warehouse.rejected_lines.items()
            },
            "unconvertible_sales": silver.get_strict_rejects_table(warehouse),
            "bad_sales": gate.quarantined_sales(warehouse),
            "unnumbered_sales": orders.get_unnumbered_lines_table(warehouse),
            "product_changes": history.unidentified,
        },
        "audit": {
            "source_files": warehouse.source_files,
            "files": warehouse.file_audit,
        },
    }
    return {
        f"{namespace}.{name}": table
        for namespace, tables in tables_by_namespace.items()
        for name, table in tables.items()
        if table.exists()
    }


def list_superseded_folders(warehouse: Warehouse) -> list[Folder]:
    """Return folders from earlier loads that no new reader uses. The library never deletes them."""
    tables = list_stored_tables(warehouse).values()
    folders = [folder for table in tables for folder in table.superseded()]
    for name in (schemas.SALES, schemas.PRODUCTS):
        working_dir, current_label = (
            warehouse.root / "working" / name,
            warehouse.full_load_label(name),
        )
        folders += [
            working_dir / label
            for label in working_dir.names()
            if label != current_label
        ]
    return folders
