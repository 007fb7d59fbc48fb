"""Warehouse-wide operations: full refresh and catalog registration."""

from datetime import date, datetime, time

from starmart.warehouse import export
from starmart.warehouse.audit import Run
from starmart.warehouse.bronze import load_bronze
from starmart.warehouse.layers import Warehouse
from starmart.warehouse.silver import load_silver
from starmart.warehouse.views import publish_views


def full_refresh(
    warehouse: Warehouse,
    source_dir: str,
    as_of: date,
    load_time: datetime | None = None,
    max_errors: int | None = None,
    require_all: bool = False,
) -> Run:
    """Load the CSV extracts under ``source_dir`` into bronze, silver and gold.

    ``load_time`` defaults to the start of ``as_of``. Each table's outcome is recorded in the audit
    log, and a failed step stops the run before the next layer.
    """
    run = warehouse.run()
    with run.recording("full_refresh"):
        warehouse.define_layers()
        load_bronze(warehouse, source_dir, max_errors, run=run, require_all=require_all)
        load_silver(
            warehouse, as_of, load_time or datetime.combine(as_of, time()), run=run
        )
        export.export_star(warehouse, run=run)
        if warehouse.catalog_prefix is not None:
            publish_views(warehouse)
    return run


def register_in_catalog(warehouse: Warehouse) -> Warehouse:
    """Register the layers, views and any exported star schema in the session catalog."""
    warehouse.define_layers()
    publish_views(warehouse)
    export.get_exported_star(warehouse).register()
    return warehouse
