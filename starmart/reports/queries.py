"""Report entry points that read from the warehouse or snapshot in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from starmart.datasets import open_bronze, open_dataset, open_silver
from starmart.plans import gold
from starmart.reports import (
    backlog,
    baskets,
    bridge,
    customers,
    estimates,
    products,
    sales,
)
from starmart.warehouse.layers import create_temp_warehouse


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime orders, revenue and recency per customer, including non-buyers."""
    _, silver, as_of = open_dataset(spark, data_dir)
    return customers.lifetime_report(silver.customer_ids, silver.sales, as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-order-month cohort."""
    return customers.cohort_retention(open_silver(spark, data_dir).sales)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to 5 relative to all other buyers."""
    _, silver, as_of = open_dataset(spark, data_dir)
    return customers.rfm_scores(silver.sales, as_of)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active customers for every calendar day."""
    return customers.rolling_active(open_silver(spark, data_dir).sales)


def product_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders, buyers and revenue per current product, including unsold products."""
    silver = open_silver(spark, data_dir)
    return products.lifetime_report(gold.dim_products(silver), silver.sales)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each category and year."""
    return products.best_sellers(open_silver(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: the top 80% (A), next 15% (B) and the rest (C)."""
    silver = open_silver(spark, data_dir)
    return products.abc_classes(silver.sales, silver.products)


def sales_margin_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's margin using the product cost as of the order date."""
    silver = open_silver(spark, data_dir)
    return products.line_margins(silver.sales, silver.products)


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and customers by month, country and category, with all subtotals."""
    return sales.sales_cube(open_silver(spark, data_dir))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with year-to-date totals and year-over-year growth."""
    return sales.monthly_trend(open_silver(spark, data_dir).sales)


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping lead times and the late shipment rate per order month."""
    return sales.shipping_performance(open_silver(spark, data_dir).sales)


def reconcile_sales_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts and amounts across bronze, silver and gold."""
    bronze, silver, _ = open_dataset(spark, data_dir)
    return sales.reconcile_layers(bronze.sales, silver)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily backlog of unshipped orders, with its total and overdue value."""
    _, silver, as_of = open_dataset(spark, data_dir)
    return backlog.open_order_backlog(silver.sales, as_of)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's yearly revenue change by volume, price, new and lost products."""
    return bridge.revenue_bridge(open_silver(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with confidence and lift."""
    return baskets.frequent_product_pairs(open_bronze(spark, data_dir).sales)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products as bundle candidates."""
    return baskets.product_sets(open_bronze(spark, data_dir).sales)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per month; return estimated buyers and orders per month, year and overall."""
    sketches = estimates.monthly_sketches(create_temp_warehouse(spark))
    sketches.replace(
        estimates.build_monthly_sketches(open_silver(spark, data_dir).sales)
    )
    return estimates.estimate_distinct_buyers(sketches.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value per year."""
    return estimates.order_value_quantiles(open_silver(spark, data_dir).sales)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot customer and product keys in the order lines, with estimated counts."""
    return estimates.estimate_hot_keys(open_bronze(spark, data_dir).sales)
