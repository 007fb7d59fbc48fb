"""Resumable full refresh of the silver layer from bronze."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.measures import total
from starmart.functions.text import UNKNOWN
from starmart.layer import Layer
from starmart.operators.frames import add_literal_columns, union_all
from starmart.plans.silver import clean_table, add_load_time
from starmart.quality.gate import UNCONVERTIBLE_SALES_SCHEMA, unconvertible_sales
from starmart.sizing import bounded_tasks
from starmart.sources.tables import Table
from starmart.warehouse.audit import Counts, Run
from starmart.warehouse.layers import Warehouse

JOB = "load_silver"


class StrictLoadError(Exception):
    """Raised in strict mode for unconvertible order line values that would otherwise become null."""


def load_silver(
    warehouse: Warehouse,
    as_of: date,
    load_time: datetime,
    bronze: Layer | None = None,
    tables: Iterable[str] = tuple(schemas.SILVER),
    strict: bool = False,
    workers: int | None = None,
    run: Run | None = None,
) -> Run:
    """Overwrite each silver table with its cleaned bronze table, stamped with ``load_time``.

    ``bronze`` defaults to the warehouse's bronze layer. With ``strict``, an unconvertible order
    line fails the sales load. Tables load concurrently, at most ``workers`` at a time if set.
    Failures are recorded and re-raised; unfinished tables keep their existing rows until
    ``resume_silver_load`` is called.
    """
    run = run or warehouse.run()
    parameters = {
        "as_of": as_of.isoformat(),
        "load_time": load_time.isoformat(),
        "tables": list(tables),
        "strict": strict,
    }
    run.remember(JOB, parameters)
    resume_silver_load(warehouse, run.id, bronze, workers)
    return run


def resume_silver_load(
    warehouse: Warehouse,
    run_id: str,
    bronze: Layer | None = None,
    workers: int | None = None,
) -> list[str]:
    """Load the run's pending tables using its stored parameters and return their names."""
    run = warehouse.run(run_id)
    parameters = run.recall(JOB)
    as_of = date.fromisoformat(parameters["as_of"])
    load_time = datetime.fromisoformat(parameters["load_time"])
    completed_tables = run.finished(JOB)
    pending_tables = [
        name for name in parameters["tables"] if name not in completed_tables
    ]

    def load_table(source: Layer, name: str) -> Counts:
        raw_df = source[name]
        with bounded_tasks(raw_df):
            if parameters["strict"] and name == schemas.SALES:
                _validate_sales_convertible(warehouse, raw_df)
            cleaned_df = add_load_time(clean_table(name, raw_df, as_of), load_time)
            rows_written = warehouse.silver[name].replace(cleaned_df, run.id)
        # Cleaning only drops rows from customers, so the other tables need no separate input count.
        rows_read = raw_df.count() if name == schemas.CUSTOMERS else rows_written
        return {"rows_read": rows_read, "rows_written": rows_written}

    with run.recording(JOB):
        source = bronze or warehouse.read_bronze()
        run.steps(
            JOB,
            {name: partial(load_table, source, name) for name in pending_tables},
            workers,
        )
    return pending_tables


def get_last_load_as_of_date(warehouse: Warehouse) -> date:
    """Return the as-of date of the latest full load of the silver sales table."""
    run = warehouse.run(warehouse.full_load_label(schemas.SALES))
    if not run.folder.exists():
        raise ValueError(f"no silver load has filled the sales in {warehouse.root.uri}")
    return date.fromisoformat(run.recall(JOB)["as_of"])


def get_strict_rejects_table(warehouse: Warehouse) -> Table:
    """Return the table of order lines rejected by the latest strict load, with their ``errors``."""
    return warehouse.quarantine("unconvertible_sales", UNCONVERTIBLE_SALES_SCHEMA)


def _validate_sales_convertible(warehouse: Warehouse, raw_sales_df: DataFrame) -> None:
    rejects_table = get_strict_rejects_table(warehouse)
    reject_count = rejects_table.replace(unconvertible_sales(raw_sales_df))
    if reject_count:
        raise StrictLoadError(
            f"{reject_count} order lines cannot be converted; see {rejects_table.folder.uri}"
        )


def get_silver_stats(warehouse: Warehouse) -> DataFrame:
    """Return each silver table's row count, count of null or ``n/a`` values, and load time."""

    def compute_stats(table: Table) -> DataFrame:
        column_exprs = [
            f"nullif({name}, '{UNKNOWN}')" if data_type == "string" else name
            for name, data_type in table.schema.items()
        ]
        unknown_count = F.expr(
            " + ".join(f"int({expr} IS NULL)" for expr in column_exprs)
        )
        return table.read().agg(
            F.count("*").alias("row_count"),
            total(unknown_count).alias("unknown_values"),
            F.max(schemas.LOAD_TIME_COLUMN).alias("load_time"),
        )

    return union_all(
        add_literal_columns(compute_stats(table), table_name=name)
        for name, table in warehouse.silver.items()
    )
