"""Incremental load queries: load the snapshot's initial extracts, then apply the later ones."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import erasure, schemas
from starmart.concurrency import run_concurrently
from starmart.datasets import open_bronze, open_dataset
from starmart.functions.dates import timestamp_literal
from starmart.functions.measures import total
from starmart.incremental import curated, customers, deliveries, orders, refresh
from starmart.incremental.products import ProductHistory
from starmart.operators.ordering import number_rows
from starmart.plans.silver import clean_sales
from starmart.sources.snapshot import AS_OF, LOADED_AT, NEXT_LOADED_AT, Snapshot
from starmart.warehouse import export
from starmart.warehouse.layers import Warehouse, create_temp_warehouse
from starmart.warehouse.silver import load_silver

FIRST_APPEND_AT = datetime(2025, 2, 1)


def append_sales_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append January's deliveries, replay the full feed and return stored totals per delivery."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    feed = snapshot.sales_feed
    deliveries.initialize_deliveries(warehouse, snapshot.bronze.sales)
    for batch in (
        feed.filter(feed.delivered_at < timestamp_literal(FIRST_APPEND_AT)),
        feed,
    ):
        deliveries.append_deliveries(warehouse, batch)
    return (
        deliveries.delivered_sales(warehouse)
        .read()
        .groupBy("delivered_at", "run_no")
        .agg(F.count("*").alias("row_count"), total("sls_sales").alias("raw_amount"))
    )


def merge_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned sales, merge the feed's orders into them and return all lines."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    table = orders.merged_sales(warehouse)
    table.replace(orders.to_merged_sales_schema(clean_sales(snapshot.bronze.sales)))
    orders.merge_orders(warehouse, snapshot.sales_feed)
    return table.read().drop("order_month")


def refresh_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales per month and product, refresh months affected by the feed and return all rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    sales = orders.to_merged_sales_schema(clean_sales(snapshot.bronze.sales))
    table = orders.monthly_sales(warehouse)
    _, changes = run_concurrently(
        spark,
        lambda: table.replace(orders.aggregate_monthly_sales(sales)),
        lambda: orders.find_changes(sales, snapshot.sales_feed),
    )
    orders.refresh_months(warehouse, sales, changes)
    return table.read()


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver customers, upsert the next extract and return each row's merge outcome."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    load_silver(warehouse, AS_OF, LOADED_AT, snapshot.bronze, [schemas.CUSTOMERS])
    return customers.merge_customers(warehouse, snapshot.next_customers, NEXT_LOADED_AT)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's attribute history, using the records that deduplication discards."""
    return customers.build_customer_history(open_bronze(spark, data_dir).customers)


def sales_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line with its customer's attributes as of the order date."""
    bronze, silver, _ = open_dataset(spark, data_dir)
    history = customers.build_customer_history(bronze.customers)
    return customers.join_customer_as_of(silver.sales, history)


def stable_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stable surrogate keys across both extracts; return them alongside renumbered keys."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    extracts = snapshot.bronze.customers, snapshot.next_customers
    issued_counts, renumbered = run_concurrently(
        spark,
        lambda: [customers.issue_keys(warehouse, extract) for extract in extracts],
        lambda: number_rows(
            customers.customer_ids(extracts[1]), ["customer_id"], "renumbered_key"
        ),
    )
    status = (
        F.when(F.col("customer_key") > issued_counts[0], "new")
        .when(F.col("renumbered_key").isNull(), "gone")
        .otherwise("kept")
    )
    return (
        customers.get_key_map_table(warehouse)
        .read()
        .join(renumbered, "customer_id", "left")
        .select("customer_id", "customer_key", status.alias("status"), "renumbered_key")
    )


def late_arriving_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and return placeholders for unknown customers, backfilled from the next extract."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    bronze = snapshot.bronze
    customers.hold_placeholders(warehouse, clean_sales(bronze.sales), bronze.customers)
    customers.resolve_placeholders(warehouse, snapshot.next_customers)
    return customers.placeholders(warehouse).read()


def merge_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product history, merge the later changes into it and return all versions."""
    snapshot = Snapshot(spark, data_dir)
    history = ProductHistory(create_temp_warehouse(spark))
    history.replace(snapshot.bronze.products)
    history.merge(snapshot.product_changes)
    return history.read()


def _create_scratch_warehouse(
    snapshot: Snapshot, bronze_tables: Iterable[str]
) -> Warehouse:
    """Create a temporary warehouse with the snapshot's silver layer and the given bronze tables."""
    warehouse = create_temp_warehouse(snapshot.spark)
    bronze = snapshot.bronze
    write_tasks = [
        partial(warehouse.bronze[name].replace, bronze[name]) for name in bronze_tables
    ]
    run_concurrently(
        snapshot.spark,
        partial(load_silver, warehouse, AS_OF, LOADED_AT, bronze),
        *write_tasks
    )
    return warehouse


def _changes(snapshot: Snapshot) -> refresh.ChangeBatch:
    return refresh.ChangeBatch(
        snapshot.next_customers, snapshot.product_changes, snapshot.sales_feed
    )


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and gold, apply all later changes in one run and return the flat table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _create_scratch_warehouse(snapshot, [schemas.PRODUCTS])
    export.export_star(warehouse)
    refresh.incremental_refresh(warehouse, _changes(snapshot), NEXT_LOADED_AT)
    return export.get_exported_star(warehouse).read()[export.FLAT].drop("order_year")


def publish_curated_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated star before and after merging changes; return the final sales fact."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _create_scratch_warehouse(snapshot, [schemas.PRODUCTS])
    curated.publish_curated_star(warehouse)
    refresh.merge_changes(warehouse, _changes(snapshot), NEXT_LOADED_AT)
    curated.publish_curated_star(warehouse)
    return curated.read_curated_sales(warehouse)


def erase_departed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all layers, erase ids missing from the next extract and return the audit counts."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = _create_scratch_warehouse(snapshot, schemas.BRONZE)
    export.export_star(warehouse)
    missing_ids = snapshot.bronze.customer_ids.join(
        snapshot.next_customers, "cst_id", "left_anti"
    )
    erasure.erase_customers(warehouse, missing_ids, LOADED_AT)
    return erasure.get_erasure_audit_table(warehouse).read().drop("run_id")
