"""Incremental customer loads: upserts, SCD Type 2 history, surrogate keys and placeholders."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.measures import total
from starmart.functions.predicates import concat_matching_names
from starmart.operators.intervals import join_as_of, build_validity_periods
from starmart.operators.joins import join_on, orphans
from starmart.operators.ordering import first_per_key, number_rows
from starmart.plans.silver import (
    CUSTOMER_ATTRIBUTES,
    clean_customers,
    customer_ids,
    add_load_time,
    tidy_customers,
)
from starmart.sources.tables import Table
from starmart.warehouse.audit import Run
from starmart.warehouse.layers import Warehouse

MERGE_OUTCOME_SCHEMA = {"action": "string", "changed_columns": "string"}
KEY_MAP_SCHEMA = {"customer_id": "bigint", "customer_key": "bigint"}
# Maps placeholder columns to their source columns in the customer master record.
MASTER_DATA_COLUMNS = {
    "customer_number": "cst_key",
    "first_name": "cst_firstname",
    "last_name": "cst_lastname",
}
PLACEHOLDER_SCHEMA = {
    "customer_id": "bigint",
    "line_count": "bigint",
    "revenue": "bigint",
    "first_order_date": "date",
    "resolved": "boolean",
} | dict.fromkeys(MASTER_DATA_COLUMNS, "string")


def merge_customers(
    warehouse: Warehouse,
    extract: DataFrame,
    load_time: datetime,
    run: Run | None = None,
) -> DataFrame:
    """Upsert a raw extract into the silver customers and return each row with its merge outcome.

    ``action`` is inserted, updated, unchanged or missing. Customers missing from the extract are
    retained. Only inserted and updated rows are stamped with ``load_time``.
    """
    table = warehouse.silver[schemas.CUSTOMERS]
    with (run or warehouse.run()).recording(
        "merge_customers", schemas.CUSTOMERS
    ) as audit_entry:
        merged = _merge_customer_records(
            table.read(), add_load_time(clean_customers(extract), load_time)
        )
        audit_entry["rows_written"] = table.replace(merged, notes=MERGE_OUTCOME_SCHEMA)
    return table.read(MERGE_OUTCOME_SCHEMA)


def _merge_customer_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per id in either input, with the ``MERGE_OUTCOME_SCHEMA`` columns."""
    compared_cols = (*CUSTOMER_ATTRIBUTES, "cst_create_date")
    values = F.struct(*compared_cols, schemas.LOAD_TIME_COLUMN)
    old, new = F.col("old"), F.col("new")
    changed_cols = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in compared_cols}
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "missing")
        .when(F.col("changed_columns").isNotNull(), "updated")
        .otherwise("unchanged")
    )
    return (
        existing.select("cst_id", values.alias("old"))
        .join(incoming.select("cst_id", values.alias("new")), "cst_id", "full")
        .withColumn(
            "changed_columns", F.when(old.isNotNull() & new.isNotNull(), changed_cols)
        )
        .withColumn("action", action)
        .withColumn(
            "kept",
            F.when(F.col("action").isin("inserted", "updated"), new).otherwise(old),
        )
        .select("cst_id", "kept.*", *MERGE_OUTCOME_SCHEMA)
    )


def build_customer_history(raw_customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from dated records, versioning on cleaned attribute changes.

    Deduplicating to one record per id and day first limits each window to one row per calendar day.
    """
    dated = raw_customers.dropna(subset=["cst_id", "cst_create_date"])
    daily = tidy_customers(
        first_per_key(dated, ["cst_id", "cst_create_date"], CUSTOMER_ATTRIBUTES)
    )
    window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    attributes = F.struct(*CUSTOMER_ATTRIBUTES)
    return (
        daily.withColumn(
            "repeats", attributes.eqNullSafe(F.lag(attributes).over(window))
        )
        .filter(~F.col("repeats"))
        .select(
            "cst_id",
            F.row_number().over(window).alias("version"),
            *CUSTOMER_ATTRIBUTES,
            F.col("cst_create_date").alias("valid_from"),
            F.date_sub(F.lead("cst_create_date").over(window), 1).alias("valid_to"),
        )
    )


def join_customer_as_of(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Join each cleaned line to the ``build_customer_history`` version valid on its order date.

    Attributes are null if the line has no order date or predates the customer's first record.
    """
    attribute_cols = ["version", "cst_key", "cst_marital_status", "cst_gndr"]
    periods = build_validity_periods(
        history, F.col("cst_id"), "valid_from", attribute_cols
    )
    return join_as_of(
        sales, F.col("sls_cust_id"), F.col("sls_order_dt"), periods
    ).selectExpr(
        "sls_ord_num AS order_number",
        "sls_prd_key AS product_number",
        "sls_order_dt AS order_date",
        "sls_sales AS sales_amount",
        "sls_cust_id AS customer_id",
        "version AS customer_version",
        "cst_key AS customer_number",
        "cst_marital_status AS marital_status",
        "cst_gndr AS gender",
    )


def get_key_map_table(warehouse: Warehouse) -> Table:
    """Return the table that maps every customer id ever seen to its stable surrogate key."""
    return Table(warehouse.root / "gold" / "customer_keys", KEY_MAP_SCHEMA)


def issue_keys(warehouse: Warehouse, customers: DataFrame) -> int:
    """Assign the next keys to new ids in id order and return the count. Keys are never reused."""
    table = get_key_map_table(warehouse)
    known_keys = table.read()
    new_ids = customer_ids(customers).join(known_keys, "customer_id", "left_anti")
    return table.append(
        number_rows(new_ids, ["customer_id"], "customer_key", known_keys.count() + 1)
    )


def placeholders(warehouse: Warehouse) -> Table:
    """Return the placeholder table for customers whose sales arrived before their master record."""
    return Table(warehouse.root / "gold" / "customer_placeholders", PLACEHOLDER_SCHEMA)


def hold_placeholders(
    warehouse: Warehouse, silver_sales: DataFrame, customers: DataFrame
) -> int:
    """Write one placeholder per customer id that appears only in sales, and return the count."""
    customer_id = F.col("sls_cust_id")
    lines = silver_sales.filter(customer_id.isNotNull())
    return placeholders(warehouse).replace(
        orphans(lines, customer_id, customers, F.col("cst_id"), null_aware=False)
        .groupBy(customer_id.alias("customer_id"))
        .agg(
            F.count("*").alias("line_count"),
            total("sls_sales").alias("revenue"),
            F.min("sls_order_dt").alias("first_order_date"),
        )
        .withColumns(
            {"resolved": F.lit(False)} | dict.fromkeys(MASTER_DATA_COLUMNS, F.lit(None))
        )
    )


def resolve_placeholders(warehouse: Warehouse, extract: DataFrame) -> None:
    """Backfill placeholders whose id appears in a later raw extract, leaving the rest unchanged."""
    table = placeholders(warehouse)
    existing = table.read()
    extract_id = F.col("cst_id")
    placeholder_id = F.col("customer_id")
    matched = join_on(extract, extract_id, existing, placeholder_id).select(
        *extract.columns
    )
    is_matched = extract_id.isNotNull()
    backfilled_cols = {
        name: F.when(is_matched, F.col(source)).otherwise(F.col(name))
        for name, source in MASTER_DATA_COLUMNS.items()
    }
    joined = existing.join(
        clean_customers(matched), extract_id == placeholder_id, "left"
    )
    table.replace(
        joined.withColumns(
            backfilled_cols | {"resolved": F.col("resolved") | is_matched}
        )
    )
