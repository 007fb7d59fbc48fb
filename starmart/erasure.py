"""Erase customers from warehouse tables, retaining their sales with a null customer reference.

Tables are rewritten, but the library never deletes published files. ``list_folders_to_purge``
lists the folders that may still contain erased data. Erasure is complete only once their owner
has deleted them.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.concurrency import run_concurrently
from starmart.functions.text import normalize_key
from starmart.incremental import curated, customers
from starmart.inventory import StoredTable, list_stored_tables, list_superseded_folders
from starmart.operators.frames import add_literal_columns, union_all
from starmart.operators.joins import join_on, unmatched
from starmart.plans.silver import demographics_key, location_key
from starmart.scratch import materialize, scratch_scope
from starmart.sizing import bounded_tasks
from starmart.sources.folders import Folder
from starmart.sources.releases import ReleasedTable
from starmart.sources.tables import Table
from starmart.streaming.runner import checkpoint_folder
from starmart.warehouse import export
from starmart.warehouse.audit import Counts, Run
from starmart.warehouse.bronze import LINEAGE_SCHEMA
from starmart.warehouse.layers import Warehouse
from starmart.warehouse.silver import load_silver, get_last_load_as_of_date

JOB_NAME = "erase_customers"
ID_COLUMNS = {"cst_id", "sls_cust_id", "customer_id"}
ERP_KEY_FUNCTIONS = {
    schemas.DEMOGRAPHICS: demographics_key,
    schemas.LOCATIONS: location_key,
}
# Customer foreign key of each sales table; null for anonymous sales.
SALES_CUSTOMER_COLUMNS = {schemas.SALES: "sls_cust_id", export.FACT: "customer_key"}
ERASURE_AUDIT_SCHEMA = {
    "run_id": "string",
    "layer": "string",
    "table_name": "string",
    "rows_before": "bigint",
    "rows_after": "bigint",
    "anonymous_rows": "bigint",
}


class ErasureError(Exception):
    """Raised when a stored table still contains an erased ID."""


def get_erasure_audit_table(warehouse: Warehouse) -> Table:
    """Return the table of row counts per layer before and after each erasure (no customer IDs)."""
    return Table(warehouse.root / "audit" / "erasures", ERASURE_AUDIT_SCHEMA)


def erase_customers(
    warehouse: Warehouse, customer_ids: DataFrame, load_time: datetime
) -> Run:
    """Erase the IDs in a single-column DataFrame, plus ERP rows for customer numbers only they use.

    Silver and gold are rebuilt from the remaining bronze data, so later changes must be merged
    again, as after any full load. Rerun an interrupted erasure to complete it.
    """
    run = warehouse.run()
    raw_sales = warehouse.bronze[schemas.SALES].read()
    with run.recording(JOB_NAME), scratch_scope(warehouse.spark), bounded_tasks(
        raw_sales
    ):
        as_of = get_last_load_as_of_date(warehouse)
        ids = materialize(customer_ids.toDF("erased").dropna().distinct())
        counts_before = materialize(
            _count_layer_rows(warehouse, "rows_before").drop("anonymous_rows")
        )
        _erase_from_bronze(warehouse, ids, run)
        load_silver(warehouse, as_of, load_time, run=run)
        export.export_star(warehouse, run=run)
        if curated.get_curated_release(warehouse).exists():
            curated.publish_curated_star(
                warehouse, run, forgotten=ids.toDF("customer_id")
            )
        _erase_from_other_tables(warehouse, ids, run)
        counts = counts_before.join(
            _count_layer_rows(warehouse, "rows_after"), ["layer", "table_name"]
        )
        get_erasure_audit_table(warehouse).append(
            add_literal_columns(counts, run_id=run.id), run.id
        )
    return run


def list_folders_to_purge(warehouse: Warehouse) -> list[Folder]:
    """List the folders of superseded table versions and of data not keyed by customer.

    The latter are rejected CSV lines, quality check findings and the customer stream's checkpoint.
    """
    unkeyed = [table.folder for table in warehouse.rejected_lines.values()]
    unkeyed += [
        warehouse.root / "findings",
        checkpoint_folder(warehouse, "latest_customers"),
    ]
    return [
        folder
        for folder in list_superseded_folders(warehouse) + unkeyed
        if folder.exists()
    ]


def _erase_from_bronze(warehouse: Warehouse, ids: DataFrame, run: Run) -> None:
    raw = {name: table.read(LINEAGE_SCHEMA) for name, table in warehouse.bronze.items()}
    flagged_customers = join_on(
        raw[schemas.CUSTOMERS], F.col("cst_id"), ids, F.col("erased"), "left"
    )
    numbers_to_erase = materialize(
        flagged_customers.groupBy(normalize_key("cst_key").alias("number"))
        .agg(F.bool_and(F.col("erased").isNotNull()).alias("is_given_up"))
        .filter("is_given_up")
    )
    retained = {
        name: unmatched(
            raw[name], normalize_key(key_fn()), numbers_to_erase, F.col("number")
        )
        for name, key_fn in ERP_KEY_FUNCTIONS.items()
    }
    retained[schemas.SALES] = _nullify_erased_ids(
        raw[schemas.SALES], "sls_cust_id", ids
    )
    retained[schemas.CUSTOMERS] = flagged_customers.filter(F.col("erased").isNull())

    def rewrite_table(name: str) -> Counts:
        return {
            "rows_written": warehouse.bronze[name].replace(
                retained[name], run.id, LINEAGE_SCHEMA
            )
        }

    # Rewrite the customer table last: a retry needs it to look up the customer numbers.
    for names in ([*ERP_KEY_FUNCTIONS, schemas.SALES], [schemas.CUSTOMERS]):
        run.steps(JOB_NAME, {name: partial(rewrite_table, name) for name in names})


def _erase_from_other_tables(warehouse: Warehouse, ids: DataFrame, run: Run) -> None:
    """Scan all stored tables, rewrite those containing erased IDs, and verify that none remain."""
    placeholders_uri = customers.placeholders(warehouse).folder.uri

    def rewrite_table(table: StoredTable, column: str) -> Counts:
        df = table.read()
        is_customer_table = column == "cst_id" or table.folder.uri == placeholders_uri
        if is_customer_table:
            table.replace(unmatched(df, F.col(column), ids, F.col("erased")))
        else:
            table.replace(_nullify_erased_ids(df, column, ids))
        return {}

    tables = list_stored_tables(warehouse)
    affected = _find_tables_with_ids(tables, ids)
    rewritable = [
        name for name in affected if not isinstance(tables[name], ReleasedTable)
    ]
    run.steps(
        JOB_NAME,
        {
            name: partial(rewrite_table, tables[name], affected[name])
            for name in rewritable
        },
    )
    if still_affected := _find_tables_with_ids(
        {name: tables[name] for name in affected}, ids
    ):
        raise ErasureError(f"erased ids remain in {', '.join(still_affected)}")


def _find_tables_with_ids(
    tables: dict[str, StoredTable], ids: DataFrame
) -> dict[str, str]:
    """Map the name of each table containing any of the IDs to the matching column."""

    def find_id_column(table: StoredTable) -> str | None:
        df = table.read()
        for column in ID_COLUMNS.intersection(df.columns):
            # Deduplicate first: repeated IDs compress so well that one task could get any number.
            distinct_ids = df.select(column).distinct()
            if not join_on(distinct_ids, F.col(column), ids, F.col("erased")).isEmpty():
                return column
        return None

    columns = run_concurrently(
        ids.sparkSession, *[partial(find_id_column, table) for table in tables.values()]
    )
    return {name: column for name, column in zip(tables, columns) if column}


def _nullify_erased_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    joined = join_on(df, F.col(column), ids, F.col("erased"), "left")
    return joined.withColumn(column, F.nullif(column, "erased")).drop("erased")


def _count_layer_rows(warehouse: Warehouse, count_col: str) -> DataFrame:
    layers = {
        "bronze": {
            table_name: table.read() for table_name, table in warehouse.bronze.items()
        },
        "silver": {
            table_name: table.read() for table_name, table in warehouse.silver.items()
        },
        "gold": export.get_exported_star(warehouse).read(*schemas.GOLD),
    }

    def count_rows(table_name: str, df: DataFrame) -> DataFrame:
        customer_col = SALES_CUSTOMER_COLUMNS.get(table_name)
        null_count = (
            F.count_if(F.col(customer_col).isNull())
            if customer_col
            else F.lit(None).cast("bigint")
        )
        return df.agg(F.count("*").alias(count_col), null_count.alias("anonymous_rows"))

    return union_all(
        add_literal_columns(
            count_rows(table_name, df), layer=layer, table_name=table_name
        )
        for layer, tables in layers.items()
        for table_name, df in tables.items()
    )
