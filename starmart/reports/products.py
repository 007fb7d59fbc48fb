"""Product sales and margin reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import total
from starmart.functions.text import normalize_key
from starmart.layer import Layer
from starmart.operators.intervals import join_as_of, build_validity_periods
from starmart.operators.joins import null_safe_equal
from starmart.operators.ordering import running_totals, top_per_key
from starmart.plans.fanout import weighted_sales, weighted_total
from starmart.scratch import materialize, materialize_with_metrics
from starmart.sizing import bounded_tasks

TOP_N = 5

# Cumulative revenue cutoffs in percent. A product gets the first class whose cutoff exceeds the
# combined revenue share of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def lifetime_report(dim_products: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute orders, buyers and revenue per dimension row, with zeros for unsold products."""
    aggregations = {
        "line_count": F.count("*"),
        "order_count": F.count_distinct(normalize_key("sls_ord_num")),
        "customer_count": F.count_distinct("sls_cust_id"),
        "quantity": F.sum("sls_quantity"),
        "revenue": F.sum("sls_sales"),
    }
    product_totals = (
        sales.filter(F.col("sls_prd_key").isNotNull())
        .groupBy(normalize_key("sls_prd_key").alias("sold"))
        .agg(
            *[expr.alias(name) for name, expr in aggregations.items()],
            F.max("sls_order_dt").alias("last_order_date"),
        )
    )
    with bounded_tasks(sales):
        product_totals = materialize(product_totals)
    return (
        dim_products.select("product_key", "product_number", "product_name", "category")
        .withColumn("listed", normalize_key("product_number"))
        .join(product_totals, null_safe_equal("listed", "sold"), "left")
        .drop("listed", "sold")
        .fillna(0, list(aggregations))
        .withColumn("avg_price", F.try_divide("revenue", "quantity"))
    )


def best_sellers(silver: Layer, top_n: int = TOP_N) -> DataFrame:
    """Return the ``top_n`` products by revenue for each order year and category."""
    totals = (
        weighted_sales(silver, product_labels=["category"])
        .filter(F.col("sls_order_dt").isNotNull() & F.col("product_number").isNotNull())
        .groupBy(
            F.year("sls_order_dt").alias("order_year"), "category", "product_number"
        )
        .agg(
            weighted_total("sls_sales").alias("revenue"),
            weighted_total("sls_quantity").alias("quantity"),
        )
    )
    group_keys = ["order_year", "category"]
    ranked = top_per_key(
        totals, group_keys, [F.desc("revenue"), "product_number"], top_n, "position"
    )
    return ranked.select(
        *group_keys, "position", "product_number", "revenue", "quantity"
    )


def abc_classes(sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Rank known products with positive revenue and assign ABC classes by cumulative share."""
    product_keys = silver_products.select(
        normalize_key("prd_key").alias("product_number")
    ).distinct()
    product_revenue, metrics = materialize_with_metrics(
        sales.groupBy(normalize_key("sls_prd_key").alias("product_number"))
        .agg(F.sum("sls_sales").alias("revenue"))
        .filter(F.col("revenue") > 0)
        .join(product_keys, "product_number"),
        revenue=total("revenue"),
    )
    ranked = running_totals(
        product_revenue,
        [F.desc("revenue"), "product_number"],
        {"position": F.lit(1), "through": F.col("revenue")},
    )

    def is_prior_share_below(percent: int) -> Column:
        prior_revenue = "CAST(through - revenue AS DECIMAL(20))"
        return F.expr(f"{prior_revenue} * 100 < {metrics['revenue'] * percent}")

    classes = [
        F.when(is_prior_share_below(percent), name)
        for name, percent in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_number",
        "revenue",
        "position",
        F.try_divide("through", F.lit(metrics["revenue"])).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def line_margins(sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Compute each order line's margin using the product cost valid on its order date.

    Silver validity ranges have no gaps, so after excluding empty ranges, the version with the
    latest start as of the order date is the valid one. It also takes precedence when a product
    number appears in multiple categories.
    """
    valid_versions = silver_products.filter(
        "prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt"
    )
    periods = build_validity_periods(
        valid_versions,
        normalize_key("prd_key"),
        "prd_start_dt",
        values=["prd_id", "prd_cost"],
    )
    return join_as_of(
        sales, normalize_key("sls_prd_key"), F.col("sls_order_dt"), periods
    ).selectExpr(
        "sls_ord_num AS order_number",
        "sls_prd_key AS product_number",
        "sls_order_dt AS order_date",
        "sls_quantity AS quantity",
        "sls_sales AS sales_amount",
        "prd_id AS product_id",
        "prd_cost AS unit_cost",
        "sls_sales - bigint(sls_quantity) * prd_cost AS margin",
    )
