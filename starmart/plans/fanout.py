"""Join fan-out in the star schema, represented as row weights.

Duplicate lookup keys fan out dimension rows, which in turn fan out sales. Aggregates over the star
schema need neither the expanded rows nor surrogate keys: a weight per row gives the same totals
without a global sort or a row explosion on hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.concurrency import run_concurrently
from starmart.functions.measures import total
from starmart.functions.text import normalize_key
from starmart.layer import Layer
from starmart.operators.joins import left_join
from starmart.operators.skew import COPIES_COLUMN
from starmart.operators.star import Enrichment
from starmart.plans import gold
from starmart.scratch import materialize


def multiplied_customers(silver: Layer) -> DataFrame:
    """Return each ``cst_id`` that has multiple dimension rows, with the row count as ``copies``."""
    customer_number = normalize_key("cid").alias("number")
    erp_rows = silver.demographics.select(
        customer_number, F.lit(True).alias("is_demographic")
    ).union(silver.locations.select(customer_number, F.lit(False)))
    demographic_count, location_count = (
        F.greatest(F.count_if(F.col("is_demographic") == flag), F.lit(1))
        for flag in (True, False)
    )
    fanout_counts = (
        erp_rows.groupBy("number")
        .agg((demographic_count * location_count).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    customers = silver.customers.select(
        "cst_id", normalize_key("cst_key").alias("number")
    )
    return customers.join(materialize(fanout_counts), "number").select(
        "cst_id", "copies"
    )


def weighted_sales(
    silver: Layer,
    product_labels: Sequence[str] = (),
    customer_labels: Sequence[str] = (),
    sales: DataFrame | None = None,
) -> DataFrame:
    """Add a ``weight`` to cleaned ``sales``: the number of fact rows each line represents.

    ``sales`` defaults to the silver table. ``product_number`` comes from the matched product, and
    the labels are dimension columns; all are normalized, and null if unmatched. ``customer_id`` is
    included only when ``customer_labels`` is given.
    """

    def count_copies(
        members: Enrichment, count_column: str, labels: Sequence[str], *exact_keys: str
    ) -> DataFrame:
        normalized_labels = [normalize_key(label).alias(label) for label in labels]
        weighted = members.weighted_rows(silver)
        return materialize(
            weighted.groupBy(*exact_keys, *normalized_labels).agg(
                F.sum(COPIES_COLUMN).alias(count_column)
            )
        )

    def build_product_weights() -> DataFrame:
        members = gold.CURRENT_PRODUCTS.only("product_number", *product_labels)
        return count_copies(
            members, "product_copies", ["product_number", *product_labels]
        )

    def build_customer_weights() -> DataFrame:
        if not customer_labels:
            return materialize(
                multiplied_customers(silver).toDF("customer_id", "customer_copies")
            )
        members = gold.DIM_CUSTOMERS.members.only("customer_id", *customer_labels)
        return count_copies(members, "customer_copies", customer_labels, "customer_id")

    sales = silver.sales if sales is None else sales
    product_weights, customer_weights = run_concurrently(
        sales.sparkSession, build_product_weights, build_customer_weights
    )
    lines = left_join(
        sales, normalize_key("sls_prd_key"), product_weights, F.col("product_number")
    )
    lines = left_join(
        lines, F.col("sls_cust_id"), customer_weights, F.col("customer_id")
    )
    weight = F.expr("coalesce(product_copies, 1) * coalesce(customer_copies, 1)")
    lines = lines.withColumn("weight", weight).drop("product_copies", "customer_copies")
    return lines if customer_labels else lines.drop("customer_id")


def weighted_total(measure: str) -> Column:
    """Return the weighted sum of a ``weighted_sales`` measure, or 0 if there are no values."""
    return total(F.col(measure) * F.col("weight"))
