"""Anomaly detection signals over the order lines of a day or delivery, and their baselines.

Every line is counted, with weights that sum to 1 per order: an order's lines share dates, customer
and preferences, so they form a single observation. A *signal* is the total weight of the lines
with a given property.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import int_to_date, month_start
from starmart.functions.text import normalize_key
from starmart.operators.frames import union_all
from starmart.operators.joins import join_on
from starmart.plans.silver import extract_category_id, extract_product_number
from starmart.quality import checks
from starmart.scratch import materialize

DEFECT_RULES = {
    "no_order_number": lambda: F.col("sls_ord_num").isNull(),
    "no_customer": lambda: F.col("sls_cust_id").isNull(),
    "no_product": lambda: F.col("sls_prd_key").isNull(),
    "no_order_date": lambda: int_to_date("sls_order_dt").isNull(),
    "no_shipping_date": lambda: int_to_date("sls_ship_dt").isNull(),
    "no_due_date": lambda: int_to_date("sls_due_dt").isNull(),
    "misordered_dates": checks.has_misordered_dates,
    "bad_measure": checks.has_bad_measure,
    "inconsistent_amount": checks.has_inconsistent_amount,
}
# Given a product's ``lines`` in an order of ``size`` lines: its duplicate lines, and its share of
# the order's lines beyond the first.
EXTRA_LINE_EXPRS = {
    "repeated_lines": "lines - 1",
    "long_orders": "lines - lines / size",
}
# The order count at which a month's own rate and the overall rate are weighted equally.
SEASON_PRIOR_ORDERS = 500


def product_categories(raw_products: DataFrame) -> DataFrame:
    """Return each known product's ``category``, taking the minimum if it has several."""
    return materialize(
        raw_products.groupBy(
            normalize_key(extract_product_number("prd_key")).alias("known")
        ).agg(F.min(F.upper(extract_category_id("prd_key"))).alias("category"))
    )


def product_weights(raw_lines: DataFrame, period: Column) -> DataFrame:
    """Aggregate ``lines``, their ``weight`` and signal weights per ``period`` and ``product``."""
    order_key = F.xxhash64(
        period, F.coalesce(normalize_key("sls_ord_num"), F.expr("string(sls_cust_id)"))
    )
    order_items = materialize(
        raw_lines.groupBy(
            period.alias("period"),
            order_key.alias("order"),
            normalize_key("sls_prd_key").alias("product"),
        ).agg(
            F.count("*").alias("lines"),
            *[F.count_if(rule()).alias(name) for name, rule in DEFECT_RULES.items()],
        )
    )
    sizes = order_items.groupBy(F.col("order").alias("sized")).agg(
        F.sum("lines").alias("size")
    )
    count_exprs = (
        {"weight": "lines"} | EXTRA_LINE_EXPRS | {name: name for name in DEFECT_RULES}
    )
    weights = [
        _deterministic_sum(F.expr(f"({sql}) / size")).alias(name)
        for name, sql in count_exprs.items()
    ]
    return materialize(
        join_on(order_items, F.col("order"), materialize(sizes), F.col("sized"))
        .groupBy("period", "product")
        .agg(F.sum("lines").alias("lines"), *weights)
    )


def period_totals(weights: DataFrame) -> DataFrame:
    """Return the number of ``lines`` and ``orders`` in each period."""
    orders = F.bround(F.sum("weight")).cast("bigint")
    return weights.groupBy("period").agg(
        F.sum("lines").alias("lines"), orders.alias("orders")
    )


def compute_signals(weights: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each period's non-zero signals with ``kind``, ``weight`` and total ``orders``."""

    def sum_signals(kind: str, *names: str) -> DataFrame:
        sums = weights.groupBy("period").agg(
            *[F.sum(name).alias(name) for name in names]
        )
        return sums.unpivot("period", names, "signal", "weight").withColumn(
            "kind", F.lit(kind)
        )

    with_product = weights.filter(F.col("product").isNotNull())
    by_category = (
        join_on(with_product, F.col("product"), categories, F.col("known"), "left")
        .groupBy(
            "period", F.coalesce("category", F.lit("unknown_product")).alias("signal")
        )
        .agg(F.sum("weight").alias("weight"))
    )
    top_product = with_product.groupBy("period").agg(
        F.lit("leading_product").alias("signal"), F.max("weight").alias("weight")
    )
    mix = by_category.unionByName(top_product).withColumn("kind", F.lit("mix"))
    parts = [
        sum_signals("defect", *DEFECT_RULES),
        sum_signals("line", *EXTRA_LINE_EXPRS),
        mix,
    ]
    return (
        union_all(parts)
        .filter("weight > 0")
        .join(period_totals(weights).drop("lines"), "period")
    )


def baseline_rates(daily_weights: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute each signal's ``rate`` per order, seasonal rates (``by_month``) and ``drift``.

    Drift measures day-to-day variation in the true rate, as the correlation between two orders on
    the same day. It is the median across historical months, so it is robust to a few outlier days.
    """
    month = month_start("period").alias("month")
    monthly_totals = (
        period_totals(daily_weights)
        .groupBy(month)
        .agg(F.count("*").alias("days"), F.sum("orders").alias("orders"))
    )
    season = F.coalesce(F.month("month"), F.lit(0))
    orders_by_season = dict(
        monthly_totals.groupBy(season).agg(F.sum("orders")).collect()
    )
    season_orders = F.lit(
        [orders_by_season.get(month_num, 0) for month_num in range(13)]
    )
    squared_term = F.col("weight").cast("double") ** 2 / F.col("orders")
    monthly_signals = materialize(
        compute_signals(daily_weights, categories)
        .groupBy("signal", month)
        .agg(
            F.sum("weight").alias("weight"),
            _deterministic_sum(squared_term).alias("square"),
        )
        .withColumn("season", season)
    )
    overall_rates = monthly_signals.groupBy("signal").agg(
        (
            (F.sum("weight").cast("double") + 1) / (sum(orders_by_season.values()) + 2)
        ).alias("rate")
    )
    seasonal_rate = (F.sum("weight") + SEASON_PRIOR_ORDERS * F.col("rate")) / (
        season_orders[F.col("season")] + SEASON_PRIOR_ORDERS
    )
    rates = (
        monthly_signals.join(overall_rates, "signal")
        .groupBy("signal", "rate", "season")
        .agg(seasonal_rate.alias("seasonal"))
    )
    squared_error = F.expr(
        "square - 2 * seasonal * weight + seasonal * seasonal * orders"
    )
    overdispersion = (
        squared_error / F.expr("seasonal * (1 - seasonal)") - F.col("days")
    ) / F.col("orders")
    return (
        monthly_signals.join(rates, ["signal", "season"])
        .join(monthly_totals, "month", "left")
        .groupBy("signal", "rate")
        .agg(
            F.map_from_entries(F.collect_set(F.struct("season", "seasonal"))).alias(
                "by_month"
            ),
            F.greatest(
                F.percentile(overdispersion, 0.5, F.col("orders")), F.lit(0.0)
            ).alias("drift"),
        )
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum values as decimals, so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(18, 6)"))
