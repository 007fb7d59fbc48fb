"""Approximate aggregates from mergeable sketches, whose size is bounded regardless of row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.text import normalize_key
from starmart.plans.marts import fact_orders
from starmart.sources.tables import Table
from starmart.warehouse.layers import Warehouse

MERGE_GROUPS = 512

# 2**15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
SKETCHED_MEASURES = ("buyers", "order_count")
MONTHLY_SKETCHES_SCHEMA = {"order_month": "date", "line_count": "bigint"}
MONTHLY_SKETCHES_SCHEMA |= dict.fromkeys(SKETCHED_MEASURES, "binary")

# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (25, 50, 75, 90, 99)

# Tracking this many values keeps the frequent-items sketch error below 0.03% of the row count.
MAX_TRACKED_VALUES = 10_000
HOT_KEY_THRESHOLD = 0.01
HOT_KEY_MARGIN = 0.0005


def monthly_sketches(warehouse: Warehouse) -> Table:
    """Return the table that stores the output of ``build_monthly_sketches``."""
    return Table(warehouse.root / "gold" / "monthly_sketches", MONTHLY_SKETCHES_SCHEMA)


def _assign_merge_groups(df: DataFrame) -> DataFrame:
    """Add a key for two-stage aggregation, so no single task merges every partition's sketch."""
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)


def build_monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of buyers and orders per order month, with exact line counts."""
    lines = sales.filter(F.col("sls_order_dt").isNotNull()).select(
        month_start("sls_order_dt").alias("order_month"),
        F.col("sls_cust_id").alias("buyers"),
        # Prefix the order number because the sketch ignores empty strings.
        F.concat(F.lit("#"), normalize_key("sls_ord_num")).alias("order_count"),
    )
    sketches = [
        F.hll_sketch_agg(name, DISTINCT_SKETCH_BITS).alias(name)
        for name in SKETCHED_MEASURES
    ]
    unions = [F.hll_union_agg(name).alias(name) for name in SKETCHED_MEASURES]
    return (
        _assign_merge_groups(lines)
        .groupBy("order_month", "merge_group")
        .agg(F.count("*").alias("line_count"), *sketches)
        .groupBy("order_month")
        .agg(F.sum("line_count").alias("line_count"), *unions)
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers and orders per month, per year and overall from monthly sketches."""
    periods = F.expr(
        "stack(3, 'month', order_month, 'year', trunc(order_month, 'year'), 'all', NULL)"
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in SKETCHED_MEASURES
    ]
    return (
        sketches.select("*", periods.alias("level", "period_start"))
        .groupBy("level", "period_start")
        .agg(F.sum("line_count").alias("line_count"), *estimates)
    )


def order_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate order value percentiles per year, using each order's earliest order date."""
    values = F.percentile_approx(
        "sales_amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "values"))
    return (
        fact_orders(sales)
        .filter(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(F.count("*").alias("order_count"), values.alias("values"))
        .select("*", by_percentile.alias("percentile", "order_value"))
        .select("order_year", "percentile", "order_count", "order_value")
    )


def estimate_hot_keys(sales: DataFrame) -> DataFrame:
    """Estimate which customer and product keys occur in at least 1% of lines, in a single scan."""
    keys = {
        "sls_cust_id": F.col("sls_cust_id"),
        "sls_prd_key": normalize_key("sls_prd_key"),
    }
    min_share = HOT_KEY_THRESHOLD - HOT_KEY_MARGIN
    # At most 1 / min_share values can reach the threshold; reserve one extra slot for null.
    top_k = int(1 / min_share) + 1

    def build_partial_summary(name: str) -> Column:
        sketch = f"approx_top_k_accumulate({name}, {MAX_TRACKED_VALUES})"
        return F.expr(f"struct(count({name}) AS lines, {sketch} AS sketch)").alias(name)

    def merge_summaries(name: str) -> Column:
        sketch = f"approx_top_k_combine({name}.sketch, {MAX_TRACKED_VALUES})"
        top_values = F.expr(f"approx_top_k_estimate({sketch}, {top_k})")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.sum(f"{name}.lines").alias("total_lines"),
            top_values.cast("array<struct<value: string, line_count: bigint>>").alias(
                "leaders"
            ),
        )

    return (
        _assign_merge_groups(
            sales.select(*[key.alias(name) for name, key in keys.items()])
        )
        .groupBy("merge_group")
        .agg(*map(build_partial_summary, keys))
        # Group by a constant so that empty input yields no row, unlike a global aggregate.
        .groupBy(F.lit("all"))
        .agg(F.array(*map(merge_summaries, keys)).alias("summaries"))
        .select(F.inline("summaries"))
        .select("column_name", F.inline("leaders"), "total_lines")
        .filter(
            F.col("value").isNotNull()
            & (F.col("line_count") >= F.col("total_lines") * min_share)
        )
    )
