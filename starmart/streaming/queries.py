"""Backfill the streaming loads from the snapshot in ``data_dir`` into a temporary warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.datasets import open_silver
from starmart.incremental.products import ProductHistory
from starmart.plans.gold import build_dimensions
from starmart.sources.snapshot import Snapshot
from starmart.streaming import master_data, sales
from starmart.streaming.bronze import watch_extracts
from starmart.streaming.replay import replay_extracts, replay_rows
from starmart.warehouse.bronze import count_rows_per_file
from starmart.warehouse.layers import create_temp_warehouse


def stream_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived CSV files and return loaded and rejected line counts per file."""
    warehouse = create_temp_warehouse(spark)
    archived_lines = Snapshot(spark, data_dir).extract_lines
    lines = archived_lines.filter(F.col("source_table").isin(*schemas.BRONZE))
    replay_extracts(lines, partial(watch_extracts, warehouse))
    return count_rows_per_file(warehouse)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales feed, join it to the dimensions and return the fact log."""
    warehouse = create_temp_warehouse(spark)
    start_stream = partial(
        sales.log_facts, warehouse, build_dimensions(open_silver(spark, data_dir))
    )
    replay_rows(Snapshot(spark, data_dir).sales_feed, start_stream)
    return sales.fact_log(warehouse)


def stream_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert resent and corrected orders from the feed and return the current row per order."""
    warehouse = create_temp_warehouse(spark)
    replay_rows(
        Snapshot(spark, data_dir).sales_feed, partial(sales.track_orders, warehouse)
    )
    return sales.current_orders(warehouse).read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales feed and return revenue by order date, using each order's latest delivery."""
    warehouse = create_temp_warehouse(spark)
    replay_rows(
        Snapshot(spark, data_dir).sales_feed,
        partial(sales.track_daily_revenue, warehouse),
    )
    return sales.daily_revenue(warehouse).read()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales feed and return data quality issue counts per sliding 24-hour window."""
    warehouse = create_temp_warehouse(spark)
    replay_rows(
        Snapshot(spark, data_dir).sales_feed, partial(sales.monitor_quality, warehouse)
    )
    return sales.quality_windows(warehouse).read()


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both customer extracts and return the latest cleaned record for each customer."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    records = snapshot.bronze.customers.unionByName(snapshot.next_customers)
    replay_rows(records, partial(master_data.track_customers, warehouse))
    return master_data.latest_customers(warehouse).read()


def stream_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream out-of-order product versions and return the resulting product history."""
    warehouse = create_temp_warehouse(spark)
    versions = Snapshot(spark, data_dir).bronze.products
    replay_rows(versions, partial(master_data.track_product_versions, warehouse))
    return ProductHistory(warehouse).read()
