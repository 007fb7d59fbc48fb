"""Customer lifetime, retention, RFM and activity reports. All take cleaned order lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal, month_start
from starmart.functions.measures import total
from starmart.functions.text import normalize_key
from starmart.operators.ordering import running_totals
from starmart.plans.silver import customer_ids
from starmart.scratch import materialize, materialize_with_metrics

SCORE_LEVELS = 5
ACTIVITY_WINDOWS = (1, 7, 30)


def dated_purchases(sales: DataFrame) -> DataFrame:
    """Return order lines with a non-null order date and customer, renamed to ``customer_id``."""
    lines = sales.filter(
        F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()
    )
    return lines.withColumnRenamed("sls_cust_id", "customer_id")


def lifetime_report(customers: DataFrame, sales: DataFrame, as_of: date) -> DataFrame:
    """Compute orders, revenue and recency per customer, with zero totals for non-buyers."""
    aggregations = {
        "line_count": F.count("*"),
        "order_count": F.count_distinct(normalize_key("sls_ord_num")),
        "product_count": F.count_distinct(normalize_key("sls_prd_key")),
        "quantity": F.sum("sls_quantity"),
        "revenue": F.sum("sls_sales"),
    }
    customer_totals = sales.groupBy(F.col("sls_cust_id").alias("customer_id")).agg(
        *[expr.alias(name) for name, expr in aggregations.items()],
        F.min("sls_order_dt").alias("first_order_date"),
        F.max("sls_order_dt").alias("last_order_date"),
    )
    return (
        customer_ids(customers)
        .join(customer_totals, "customer_id", "left")
        .fillna(0, list(aggregations))
        .withColumn("recency_days", F.datediff(date_literal(as_of), "last_order_date"))
        .withColumn("avg_order_value", F.try_divide("revenue", "order_count"))
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for each first-order-month cohort."""
    monthly = (
        dated_purchases(sales)
        .groupBy("customer_id", month_start("sls_order_dt").alias("month"))
        .agg(total("sls_sales").alias("revenue"))
    )
    months_since = F.expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month", "months_since", "cohort_size", "active_customers", "revenue"
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def rfm_measures(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's days since the last order, order count and total spend."""
    return (
        dated_purchases(sales)
        .groupBy("customer_id")
        .agg(
            F.datediff(date_literal(as_of), F.max("sls_order_dt")).alias(
                "recency_days"
            ),
            F.count_distinct(normalize_key("sls_ord_num")).alias("frequency"),
            total("sls_sales").alias("monetary"),
        )
    )


def rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score each RFM measure from 1 to 5 by the exact fraction of buyers who rank lower.

    Cumulative counts over the distinct values give the minimum value for each score. These
    thresholds, at most fifteen, are then applied to the buyers without a sort or a join.
    """
    buyers, metrics = materialize_with_metrics(
        rfm_measures(sales, as_of), buyers=F.count("*")
    )
    measures = {
        "r_score": -F.col("recency_days").cast("bigint"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    columns = [measure.alias(name) for name, measure in measures.items()]
    histogram = (
        buyers.unpivot([], columns, "score", "merit").groupBy("score", "merit").count()
    )
    # Each measure counts every buyer once, so its running count starts at a multiple of n_buyers.
    n_buyers = max(metrics["buyers"], 1)
    level = F.expr(
        f"(through - count) % {n_buyers} * {SCORE_LEVELS} div {n_buyers}"
    ).alias("level")
    thresholds = (
        running_totals(histogram, ["score", "merit"], {"through": F.col("count")})
        .groupBy("score", level)
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def build_score(name: str) -> Column:
        cutoffs = [row for row in thresholds if row.score == name]
        candidates = [
            F.when(measures[name] >= row.least, row.level + 1) for row in cutoffs
        ]
        return F.array_max(F.array(F.lit(1), *candidates))

    return buyers.withColumns({name: build_score(name) for name in measures})


def rolling_active(
    sales: DataFrame, windows: tuple[int, ...] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Compute exact daily counts of active customers over each trailing window of days.

    On any day, only a customer's latest purchase counts. It is therefore enough to aggregate
    purchases by date and by how many days they remain the latest, so the number of groups is
    bounded by the date range.
    """
    days = dated_purchases(sales).select(
        "customer_id", F.col("sls_order_dt").alias("day")
    )
    next_day = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    duration = F.least(F.datediff(next_day, "day"), F.lit(max(windows))).alias("lasts")
    intervals = materialize(
        days.distinct().select("day", duration).groupBy("day", "lasts").count()
    )
    active_counts = (
        intervals.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .groupBy(F.date_add("day", "age").alias("calendar_date"))
        .agg(
            *[
                F.sum(F.when(F.col("age") < length, F.col("count"))).alias(
                    f"active_{length}d"
                )
                for length in windows
            ]
        )
    )
    date_range = intervals.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    calendar = date_range.select(F.explode("days").alias("calendar_date"))
    return calendar.join(active_counts, "calendar_date", "left").fillna(0)
