"""Year-over-year revenue bridge by product category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import total
from starmart.functions.text import normalize_key
from starmart.layer import Layer
from starmart.plans.gold import CURRENT_PRODUCTS
from starmart.scratch import materialize_with_metrics


def revenue_bridge(silver: Layer) -> DataFrame:
    """Decompose each category's yearly revenue change into volume, price, new and lost products.

    For a product sold in both years, the volume effect is its change in units at the prior year's
    mean price, truncated toward zero. The price effect is the remainder, so the parts sum exactly.
    """
    lines = silver.sales.dropna(subset=["sls_order_dt", "sls_prd_key", "sls_sales"])
    sales_totals = F.struct(
        F.sum("sls_quantity").alias("units"), F.sum("sls_sales").alias("amount")
    )
    yearly_sales, year_range = materialize_with_metrics(
        lines.filter("sls_quantity > 0")
        .groupBy(
            normalize_key("sls_prd_key").alias("product"),
            F.year("sls_order_dt").alias("year"),
        )
        .agg(sales_totals.alias("sold")),
        first=F.min("year"),
        last=F.max("year"),
    )
    product_categories = (
        CURRENT_PRODUCTS.only("product_number", "category")
        .weighted_rows(silver)
        .groupBy(normalize_key("product_number").alias("product"))
        .agg(F.min(normalize_key("category")).alias("category"))
    )
    stack_years_expr = (
        "stack(2, year, sold, NULL, year + 1, NULL, sold) AS (order_year, this, prior)"
    )
    volume_effect = F.expr(
        "CAST(this.units - prior.units AS decimal(19)) * prior.amount div prior.units"
    )
    return (
        yearly_sales.selectExpr("product", stack_years_expr)
        .filter(
            (F.col("order_year") > year_range["first"])
            & (F.col("order_year") <= year_range["last"])
        )
        .groupBy("product", "order_year")
        .agg(F.max("this").alias("this"), F.max("prior").alias("prior"))
        .join(product_categories, "product", "left")
        .groupBy("order_year", "category")
        .agg(
            total("prior.amount").alias("prior_revenue"),
            total("this.amount").alias("revenue"),
            total(volume_effect).alias("volume_effect"),
            total(F.expr("this.amount - prior.amount") - volume_effect).alias(
                "price_effect"
            ),
            total(F.expr("IF(prior IS NULL, this.amount, 0)")).alias("new_revenue"),
            total(F.expr("IF(this IS NULL, prior.amount, 0)")).alias("lost_revenue"),
        )
    )
