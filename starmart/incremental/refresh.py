"""Incrementally refresh a loaded warehouse with CRM changes received since the last load."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmart import schemas
from starmart.concurrency import run_concurrently
from starmart.incremental.customers import merge_customers
from starmart.incremental.orders import merge_orders
from starmart.incremental.products import ProductHistory
from starmart.incremental.publishing import publish_merges
from starmart.scratch import scratch_scope
from starmart.sizing import bounded_tasks
from starmart.warehouse.audit import Run
from starmart.warehouse.export import export_star
from starmart.warehouse.layers import Warehouse

JOB_NAME = "incremental_refresh"


class ChangeBatch(NamedTuple):
    """Raw inputs: a full ``customers`` extract, changed ``products`` and the ``sales`` feed."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame


def merge_changes(
    warehouse: Warehouse,
    changes: ChangeBatch,
    load_time: datetime,
    run: Run | None = None,
) -> Run:
    """Merge all three inputs concurrently into the stored silver tables."""
    run = run or warehouse.run()
    bronze_products = warehouse.bronze[schemas.PRODUCTS]
    silver_products = warehouse.silver[schemas.PRODUCTS]
    if silver_products.loads() and not bronze_products.loads():
        raise ValueError(
            "product changes are merged into bronze's versions, and bronze has none"
        )
    with scratch_scope(warehouse.spark), bounded_tasks(*changes):
        run_concurrently(
            warehouse.spark,
            lambda: merge_customers(warehouse, changes.customers, load_time, run),
            lambda: ProductHistory(warehouse).merge(changes.products, run),
            lambda: merge_orders(warehouse, changes.sales, run=run),
        )
        return publish_merges(warehouse, load_time, run)


def incremental_refresh(
    warehouse: Warehouse, changes: ChangeBatch, load_time: datetime
) -> Run:
    """Merge the changes into silver, then publish the star schema and flat table as one release.

    Each table's outcome is recorded in the audit log, and a failed step stops the run. The merges
    are idempotent, so a failed run can be completed by rerunning it.
    """
    run = warehouse.run()
    with run.recording(JOB_NAME):
        merge_changes(warehouse, changes, load_time, run)
        export_star(warehouse, run=run, flat=True)
    return run
