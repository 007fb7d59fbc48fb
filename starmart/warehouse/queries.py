"""Queries that run full loads from the snapshot in ``data_dir`` into a temporary warehouse."""

from collections.abc import Collection
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.concurrency import run_concurrently
from starmart.datasets import open_bronze, open_silver
from starmart.functions.measures import total
from starmart.operators.frames import add_literal_columns, union_all
from starmart.operators.profiling import count_by
from starmart.plans.silver import clean_customers, add_load_time
from starmart.scratch import scratch_folder
from starmart.sources.archive import restore_source_folder
from starmart.sources.snapshot import AS_OF, LOADED_AT, NEXT_LOADED_AT, Snapshot
from starmart.warehouse import bronze, export, silver, views
from starmart.warehouse.layers import create_temp_warehouse
from starmart.warehouse.refresh import full_refresh
from starmart.warehouse.sampling import copy_customer_sample


def _restore_extracts(
    spark: SparkSession, data_dir: str, tables: Collection[str] = tuple(schemas.BRONZE)
) -> str:
    """Restore the archived CSV files for ``tables`` to a scratch directory and return its URI."""
    source_dir = scratch_folder(spark, "extracts")
    lines_df = Snapshot(spark, data_dir).extract_lines
    restore_source_folder(
        lines_df.filter(F.col("source_table").isin(*tables)), source_dir
    )
    return source_dir.uri


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV files through all layers; return sales with customer attributes."""
    warehouse = create_temp_warehouse(spark, in_catalog=True)
    full_refresh(warehouse, _restore_extracts(spark, data_dir), AS_OF)
    attributes = ["country", "gender", "birthdate"]
    star = export.get_exported_star(warehouse).read("fact_sales", "dim_customers")
    return (
        star["fact_sales"]
        .join(
            star["dim_customers"].select("customer_key", *attributes),
            "customer_key",
            "left",
        )
        .select(*schemas.GOLD["fact_sales"], *attributes)
    )


def define_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup with bronze populated; return table row counts after a rerun and after a reset."""
    warehouse = create_temp_warehouse(spark, in_catalog=True)
    warehouse.define_layers()
    bronze_layer = open_bronze(spark, data_dir)
    run_concurrently(
        spark,
        *[
            partial(warehouse.bronze[name].replace, bronze_layer[name])
            for name in bronze_layer.names
        ]
    )

    def run_setup(reset: bool) -> dict[tuple[str, str], DataFrame]:
        warehouse.define_layers(reset)
        table_ids = [
            (layer, name)
            for layer in ("bronze", "silver")
            for name in bronze_layer.names
        ]
        return {
            table_id: spark.table(warehouse.catalog_name(*table_id))
            for table_id in table_ids
        }

    def summarize_table(layer: str, name: str) -> DataFrame:
        rerun_df = after_rerun[layer, name]
        reset_df = after_reset[layer, name]
        flagged_df = rerun_df.selectExpr("false AS was_reset").union(
            reset_df.selectExpr("true")
        )
        counts_df = flagged_df.selectExpr(
            "count_if(NOT was_reset) AS rows_after_rerun",
            "count_if(was_reset) AS rows_after_reset",
        )
        return add_literal_columns(
            counts_df,
            layer=layer,
            table_name=name,
            column_names=",".join(reset_df.columns),
        )

    after_rerun = run_setup(reset=False)
    after_reset = run_setup(reset=True)
    return union_all(summarize_table(*table_id) for table_id in after_reset)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV files into bronze; return each table's audit entry."""
    run = bronze.load_bronze(
        create_temp_warehouse(spark), _restore_extracts(spark, data_dir)
    )
    return (
        run.entries()
        .filter(F.col("table_name").isNotNull())
        .withColumnRenamed("rows_written", "rows_loaded")
        .select(
            "table_name",
            "rows_loaded",
            "rows_rejected",
            "null_values",
            "status",
            "error",
        )
    )


def bronze_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived lines directly into bronze; return the quarantined lines with reasons."""
    warehouse = create_temp_warehouse(spark)
    load_table = partial(
        bronze.load_lines, warehouse, Snapshot(spark, data_dir).extract_lines
    )
    run_concurrently(
        spark, *[partial(load_table, name, "archive") for name in schemas.BRONZE]
    )
    return bronze.rejected_lines(warehouse)


def bronze_error_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, rejecting files with over ten malformed lines; return each file's outcome."""
    warehouse = create_temp_warehouse(spark)
    source_dir = _restore_extracts(spark, data_dir)
    bronze.load_bronze(warehouse, source_dir, max_errors=bronze.DEFAULT_ERROR_LIMIT)
    return warehouse.file_audit.read().drop("run_id")


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the archived sales files; return the typed, uncleaned table."""
    warehouse = create_temp_warehouse(spark)
    tables = [schemas.SALES]
    bronze.load_bronze(
        warehouse, _restore_extracts(spark, data_dir, tables), tables=tables
    )
    return warehouse.bronze[schemas.SALES].read()


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh an already loaded silver layer; return the audit entries joined to table stats."""
    warehouse = create_temp_warehouse(spark)
    bronze_layer = open_bronze(spark, data_dir)
    silver.load_silver(warehouse, AS_OF, LOADED_AT, bronze_layer)
    refresh_run = silver.load_silver(warehouse, AS_OF, LOADED_AT, bronze_layer)
    rows_written = F.col("row_count").alias("rows_written")
    return (
        silver.get_silver_stats(warehouse)
        .join(refresh_run.entries(), "table_name")
        .select(
            "table_name", "rows_read", rows_written, "unknown_values", "status", "error"
        )
    )


def strict_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver sales in strict mode; return the rows that fail the load, if any."""
    warehouse = create_temp_warehouse(spark)
    bronze_layer = open_bronze(spark, data_dir)
    with suppress(silver.StrictLoadError):
        silver.load_silver(
            warehouse, AS_OF, LOADED_AT, bronze_layer, [schemas.SALES], strict=True
        )
    return silver.get_strict_rejects_table(warehouse).read()


def _refresh_silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = create_temp_warehouse(spark)
    silver.load_silver(
        warehouse, AS_OF, LOADED_AT, open_bronze(spark, data_dir), [name]
    )
    return warehouse.silver[name].read()


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return each customer's latest record, with names trimmed and codes expanded."""
    return _refresh_silver_table(spark, data_dir, schemas.CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return all product versions, with split keys and recomputed validity periods."""
    return _refresh_silver_table(spark, data_dir, schemas.PRODUCTS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return all order lines, with parsed dates and corrected amounts and prices."""
    return _refresh_silver_table(spark, data_dir, schemas.SALES)


def silver_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return ERP birth dates and genders, keyed by CRM customer number."""
    return _refresh_silver_table(spark, data_dir, schemas.DEMOGRAPHICS)


def silver_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return standardized ERP countries, keyed by CRM customer number."""
    return _refresh_silver_table(spark, data_dir, schemas.LOCATIONS)


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the category lookup table, adding only the load timestamp."""
    return _refresh_silver_table(spark, data_dir, schemas.CATEGORIES)


def publish_gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the views once; return their stats before and after the next customer load."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_temp_warehouse(spark, in_catalog=True)
    warehouse.define_layers()
    silver.load_silver(warehouse, AS_OF, LOADED_AT, snapshot.bronze)
    views.publish_views(warehouse)
    before_df = views.get_view_stats(warehouse)
    customers_df = add_load_time(
        clean_customers(snapshot.next_customers), NEXT_LOADED_AT
    )
    warehouse.silver[schemas.CUSTOMERS].replace(customers_df)
    return add_literal_columns(before_df, stage="before").union(
        add_literal_columns(views.get_view_stats(warehouse), stage="after")
    )


def export_fact_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema and reload the last full year; return yearly fact table totals."""
    warehouse = create_temp_warehouse(spark)
    silver_layer = open_silver(spark, data_dir)
    export.export_star(warehouse, silver_layer)
    export.reload_year(warehouse, AS_OF.year - 1, silver_layer)
    return (
        export.get_exported_star(warehouse)
        .read()["fact_sales"]
        .groupBy("order_year")
        .agg(
            F.count("*").alias("row_count"),
            total("sales_amount").alias("revenue"),
            F.count_distinct("customer_key").alias("customers"),
            F.count_distinct("product_number").alias("products"),
        )
    )


def sample_customer_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a deterministic 10% customer sample; return record and line counts per customer."""
    sample_warehouse = create_temp_warehouse(spark)
    copy_customer_sample(open_bronze(spark, data_dir), sample_warehouse)
    record_counts_df = count_by(
        sample_warehouse.bronze[schemas.CUSTOMERS].read(), "cst_id"
    )
    line_counts_df = count_by(
        sample_warehouse.bronze[schemas.SALES].read(), "sls_cust_id"
    )
    return (
        record_counts_df.toDF("customer_id", "record_count")
        .join(line_counts_df.toDF("customer_id", "line_count"), "customer_id", "left")
        .fillna({"line_count": 0})
    )
