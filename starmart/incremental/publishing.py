"""Publish merged orders and product versions to silver for downstream consumers.

Merges run frequently and rewrite only the affected data, in working tables designed for that.
Publishing copies an entire working table, so it suits a less frequent schedule, such as nightly.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starmart import schemas
from starmart.incremental.orders import merged_sales
from starmart.incremental.products import ProductHistory
from starmart.plans.silver import add_load_time
from starmart.sizing import bounded_tasks
from starmart.warehouse.audit import Counts, Run
from starmart.warehouse.layers import Warehouse

JOB_NAME = "publish_merges"


def publish_merges(
    warehouse: Warehouse, load_time: datetime, run: Run | None = None
) -> Run:
    """Overwrite silver sales and products with their working tables, where those exist."""
    working_tables = {
        schemas.SALES: merged_sales(warehouse),
        schemas.PRODUCTS: ProductHistory(warehouse),
    }
    merged = {
        name: table.read() for name, table in working_tables.items() if table.exists()
    }

    def publish_table(name: str, df: DataFrame) -> Counts:
        # Reuse the full load's label so later merges keep using the same working table.
        label = warehouse.full_load_label(name)
        metadata_schema = schemas.DELIVERY if name == schemas.SALES else None
        with bounded_tasks(df):
            rows_written = warehouse.silver[name].replace(
                add_load_time(df, load_time), label, metadata_schema
            )
        return {"rows_written": rows_written}

    run = run or warehouse.run()
    with run.recording(JOB_NAME):
        run.steps(
            JOB_NAME,
            {name: partial(publish_table, name, df) for name, df in merged.items()},
        )
    return run
