"""Entry points that train and run the models on the warehouse or snapshot in ``data_dir``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from starmart.datasets import open_dataset, open_silver
from starmart.models import (
    anomalies,
    categories,
    demand,
    recommendations,
    repeat_purchase,
    segments,
)
from starmart.plans.gold import dim_products
from starmart.reports.customers import rfm_measures
from starmart.sources.snapshot import Snapshot

# The period before the as-of date that is held out for model evaluation.
HOLDOUT_PERIOD = timedelta(days=184)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments by recency, frequency and monetary value."""
    _, silver, as_of = open_dataset(spark, data_dir)
    return segments.segment_customers(rfm_measures(silver.sales, as_of))


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each existing buyer's purchase probability and outcome for the holdout period."""
    _, silver, as_of = open_dataset(spark, data_dir)
    end_date = as_of - timedelta(days=1)
    return repeat_purchase.predict_repeat_purchase(
        silver.sales, as_of - HOLDOUT_PERIOD, end_date
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products to each customer who bought before the holdout period."""
    _, silver, as_of = open_dataset(spark, data_dir)
    return recommendations.recommend_products(silver.sales, as_of - HOLDOUT_PERIOD)


def forecast_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per category for each of the last 13 full weeks."""
    _, silver, as_of = open_dataset(spark, data_dir)
    first_monday = as_of - timedelta(days=as_of.weekday(), weeks=demand.FORECAST_WEEKS)
    return demand.forecast_demand(
        demand.weekly_demand(silver, first_monday), first_monday
    )


def classify_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current product's category, to help fix missing or incorrect ones."""
    return categories.classify_products(dim_products(open_silver(spark, data_dir)))


def detect_delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivery in a snapshot's feed and inbox for volume, mix and defect anomalies."""
    snapshot = Snapshot(spark, data_dir)
    deliveries = snapshot.sales_feed.union(snapshot.sales_inbox)
    products = snapshot.bronze.products.union(snapshot.product_changes)
    return anomalies.score_deliveries(snapshot.bronze.sales, deliveries, products)
