"""The gold tables, computed from the warehouse or snapshot in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from starmart.datasets import open_silver
from starmart.plans import gold, marts


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the CRM and both ERP tables."""
    return gold.dim_customers(open_silver(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from current products and their categories."""
    return gold.dim_products(open_silver(spark, data_dir))


def preview_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview current products joined to their categories, before surrogate keys are assigned."""
    return gold.CURRENT_PRODUCTS.rows(open_silver(spark, data_dir))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every cleaned order line to its current product and its customer's surrogate key."""
    silver = open_silver(spark, data_dir)
    return gold.fact_sales(silver.sales, gold.build_dimensions(silver))


def flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize sales with customer and product attributes, for tools that cannot join."""
    silver = open_silver(spark, data_dir)
    return gold.flat_sales(silver.sales, gold.build_dimensions(silver))


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for all years with sales, to join on order, shipping or due date."""
    return marts.dim_dates(open_silver(spark, data_dir).sales)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its customer, dates and totals, for order-level analysis."""
    return marts.fact_orders(open_silver(spark, data_dir).sales)
