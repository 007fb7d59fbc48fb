"""Additional gold tables: a date dimension and an order-grain fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.measures import total
from starmart.functions.text import normalize_key


def dim_dates(sales: DataFrame) -> DataFrame:
    """Build one row per day for each year with an order, shipping or due date in cleaned sales.

    Years in between are skipped, so a mistyped century adds 365 rows rather than a hundred times
    as many. Weeks start on Monday and use ISO 8601 numbering.
    """
    years = sales.select(
        F.explode(F.array(*map(F.year, schemas.SALES_DATES))).alias("year")
    )
    return (
        years.distinct()
        .selectExpr(
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day"
        )
        .selectExpr(
            "year(day) * 10000 + month(day) * 100 + day(day) AS date_key",
            "day AS calendar_date",
            "year(day) AS year",
            "quarter(day) AS quarter",
            "month(day) AS month",
            "trunc(day, 'week') AS week_start",
            "weekofyear(day) AS week_number",
            "weekday(day) + 1 AS day_of_week",
            "weekday(day) >= 5 AS is_weekend",
        )
    )


def fact_orders(sales: DataFrame) -> DataFrame:
    """Aggregate cleaned order lines to one row per normalized order number.

    ``customer_id`` is null if the lines have no customer id or conflicting ones. Each order takes
    the earliest order date and the latest shipping date of its lines.
    """
    min_customer_id = F.min("sls_cust_id")
    max_customer_id = F.max("sls_cust_id")
    return (
        sales.filter(F.col("sls_ord_num").isNotNull())
        .groupBy(normalize_key("sls_ord_num").alias("order_number"))
        .agg(
            F.when(min_customer_id == max_customer_id, min_customer_id).alias(
                "customer_id"
            ),
            F.min("sls_order_dt").alias("order_date"),
            F.max("sls_ship_dt").alias("shipping_date"),
            F.count("*").alias("line_count"),
            F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("sales_amount"),
        )
    )
