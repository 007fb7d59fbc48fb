"""Daily snapshot of order lines that have been placed but not yet shipped.

Lines are not exploded into one row per open day. Each contributes a positive delta when it opens
and a negative delta when it closes, and running sums over a date spine give the daily totals.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_literal
from starmart.functions.measures import total
from starmart.functions.text import normalize_key
from starmart.operators.frames import union_all
from starmart.operators.ordering import running_totals
from starmart.scratch import materialize

MEASURES = (
    "open_lines",
    "open_orders",
    "open_amount",
    "overdue_lines",
    "overdue_amount",
)


def open_order_backlog(sales: DataFrame, as_of: date) -> DataFrame:
    """Return daily open lines, orders and amount through ``as_of``, with overdue totals.

    A line is open from its order date until the day before it ships, and overdue on any open day
    after its due date. Lines missing an order or ship date, or shipped on or before the order date,
    are excluded.
    """
    lines = sales.filter("sls_ship_dt > sls_order_dt").withColumnsRenamed(
        {"sls_order_dt": "opens", "sls_ship_dt": "closes"}
    )
    open_intervals = materialize(
        lines.groupBy("opens", "closes", "sls_due_dt").agg(
            F.count("*").alias("lines"), total("sls_sales").alias("amount")
        )
    )
    overdue_intervals = open_intervals.dropna().withColumn(
        "opens", F.greatest("opens", F.date_add("sls_due_dt", 1))
    )
    order_intervals = lines.select(
        normalize_key("sls_ord_num").alias("order"), "opens", "closes"
    ).dropna()
    # Also group all lines under a null order key to derive the oldest open order date.
    disjoint_intervals = _trim_overlapping_intervals(
        union_all([order_intervals, open_intervals.select("opens", "closes")])
    )
    is_order = F.col("order").isNotNull()
    oldest_epoch_day = F.when(~is_order, F.unix_date("ordered"))
    deltas = [
        _changes(
            open_intervals,
            {"open_lines": F.col("lines"), "open_amount": F.col("amount")},
        ),
        _changes(
            overdue_intervals,
            {"overdue_lines": F.col("lines"), "overdue_amount": F.col("amount")},
        ),
        _changes(
            disjoint_intervals,
            {"open_orders": is_order.cast("int"), "oldest": oldest_epoch_day},
        ),
    ]
    sum_columns = (*MEASURES, "oldest")
    sum_exprs = [F.sum(name).alias(name) for name in sum_columns]
    daily_deltas = materialize(
        union_all(deltas).groupBy("snapshot_date").agg(*sum_exprs)
    )
    start_date = F.min("snapshot_date")
    end_date = date_literal(as_of)
    date_spine = daily_deltas.agg(
        F.when(start_date <= end_date, F.sequence(start_date, end_date)).alias("days")
    ).select(F.explode("days").alias("snapshot_date"))
    totals = running_totals(
        date_spine.join(daily_deltas, "snapshot_date", "left"),
        ["snapshot_date"],
        {name: F.zeroifnull(name) for name in sum_columns},
    )
    oldest_order_date = F.when(
        F.col("open_lines") > 0, F.date_from_unix_date(F.col("oldest").cast("int"))
    )
    return totals.select(
        "snapshot_date", *MEASURES, oldest_order_date.alias("oldest_order_date")
    )


def _trim_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Trim overlap with each order's earlier intervals, keeping the original start as ``ordered``.

    An order has at most one interval per start date, which bounds the window partition size.
    """
    order_window = Window.partitionBy("order").orderBy("ordered")
    preceding_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        intervals.groupBy("order", F.col("opens").alias("ordered"))
        .agg(F.max("closes").alias("closes"))
        .withColumn(
            "opens", F.greatest("ordered", F.max("closes").over(preceding_window))
        )
    )


def _changes(intervals: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Emit two delta rows per interval: its measures when it opens, negated when it closes."""
    return (
        intervals.filter("opens < closes")
        .selectExpr("*", "stack(2, opens, 1, closes, -1) AS (snapshot_date, sign)")
        .select(
            "snapshot_date",
            *[(value * F.col("sign")).alias(name) for name, value in measures.items()]
        )
    )
