"""Reports on sales over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.measures import total
from starmart.functions.text import normalize_key
from starmart.layer import Layer
from starmart.operators.cubes import cube
from starmart.operators.quantiles import cumulative_histogram, percentile
from starmart.plans.fanout import weighted_sales, weighted_total
from starmart.plans.silver import clean_sales
from starmart.scratch import materialize
from starmart.sizing import bounded_tasks

# Maps each cube dimension to the flag column indicating whether a row is grouped by it.
CUBE_DIMENSIONS = {
    "order_month": "by_month",
    "country": "by_country",
    "category": "by_category",
}


def sales_cube(silver: Layer) -> DataFrame:
    """Build a cube of lines, units, revenue, orders and customers by month, country and category."""
    with bounded_tasks(silver.sales):
        totals = cube(
            materialize(_cube_lines(silver)),
            CUBE_DIMENSIONS,
            sums=["line_count", "quantity", "revenue"],
            counts={"order_count": "order_number", "customer_count": "customer_id"},
        )
        return materialize(totals)


def _cube_lines(silver: Layer) -> DataFrame:
    weight = F.col("weight")
    return weighted_sales(
        silver, product_labels=["category"], customer_labels=["country"]
    ).select(
        month_start("sls_order_dt").alias("order_month"),
        "country",
        "category",
        normalize_key("sls_ord_num").alias("order_number"),
        "customer_id",
        weight.alias("line_count"),
        (weight * F.col("sls_quantity")).alias("quantity"),
        (weight * F.col("sls_sales")).alias("revenue"),
    )


def monthly_trend(sales: DataFrame) -> DataFrame:
    """Compute monthly orders, revenue, YTD revenue and YoY growth, zero-filling missing months."""
    monthly = materialize(
        sales.filter(F.col("sls_order_dt").isNotNull())
        .groupBy(month_start("sls_order_dt").alias("order_month"))
        .agg(
            F.count_distinct(normalize_key("sls_ord_num")).alias("order_count"),
            F.sum("sls_sales").alias("revenue"),
        )
    )
    calendar = monthly.selectExpr(
        "sequence(min(order_month), max(order_month), INTERVAL 1 MONTH) AS months"
    ).select(F.explode("months").alias("order_month"))
    ytd_window = Window.partitionBy(F.year("order_month")).orderBy("order_month")
    yoy_window = Window.partitionBy(F.month("order_month")).orderBy("order_month")
    prior_year = F.col("prior_year_revenue")
    return (
        calendar.join(monthly, "order_month", "left")
        .fillna(0)
        .withColumn("ytd_revenue", F.sum("revenue").over(ytd_window))
        .withColumn("prior_year_revenue", F.lag("revenue").over(yoy_window))
        .withColumn(
            "growth",
            F.when(prior_year > 0, (F.col("revenue") - prior_year) / prior_year),
        )
    )


def shipping_performance(sales: DataFrame) -> DataFrame:
    """Compute late line counts and the mean, median and p95 days to ship per order month."""
    shipped = sales.select(
        month_start("sls_order_dt").alias("order_month"),
        F.datediff("sls_ship_dt", "sls_order_dt").alias("days"),
        (F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("is_late"),
    ).filter((F.col("days") >= 0) & F.col("is_late").isNotNull())
    line_count = F.sum("rows")
    return (
        cumulative_histogram(
            shipped, "order_month", "days", F.count_if("is_late").alias("late")
        )
        .groupBy("order_month")
        .agg(
            line_count.alias("line_count"),
            F.sum("late").alias("late_lines"),
            (F.sum("late") / line_count).alias("late_share"),
            (F.sum(F.col("days") * F.col("rows")) / line_count).alias("avg_days"),
            percentile("days", 50).alias("p50_days"),
            percentile("days", 95).alias("p95_days"),
        )
    )


def reconcile_layers(raw_sales: DataFrame, silver: Layer) -> DataFrame:
    """Measure how cleaning and star-schema join fan-out affect monthly totals, in a single scan."""
    raw_measures = {"raw_amount": F.col("sls_sales"), "raw_price": F.col("sls_price")}
    lines = weighted_sales(
        silver, sales=clean_sales(raw_sales.withColumns(raw_measures))
    )
    return lines.groupBy(month_start("sls_order_dt").alias("order_month")).agg(
        F.count("*").alias("bronze_rows"),
        total("raw_amount").alias("bronze_amount"),
        total("sls_sales").alias("silver_amount"),
        F.count_if(~F.equal_null("raw_amount", "sls_sales")).alias("amounts_repaired"),
        F.count_if(~F.equal_null("raw_price", "sls_price")).alias("prices_repaired"),
        F.sum("weight").alias("gold_rows"),
        weighted_total("sls_sales").alias("gold_amount"),
    )
