"""Streaming loads from the order line feed.

An order can be corrected arbitrarily late, so its state cannot be expired with a watermark.
Per-order aggregates stay in the on-disk state store, where each micro-batch looks up only the
orders it updates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.functions.measures import total
from starmart.functions.text import normalize_key
from starmart.plans import gold
from starmart.plans.silver import clean_sales
from starmart.quality import checks
from starmart.sources.keyed import KeyedTable
from starmart.sources.tables import Table
from starmart.streaming.runner import (
    LandingZone,
    checkpoint_folder,
    for_each_batch,
    stateful_session,
    skip_if_committed,
)
from starmart.warehouse.layers import Warehouse

FACT_LOG_SCHEMA = schemas.GOLD["fact_sales"] | schemas.DELIVERY
ORDER_TOTALS_SCHEMA = {
    "line_count": "bigint",
    "quantity": "bigint",
    "revenue": "bigint",
}
ORDERS_SCHEMA = {
    "order_number": "string",
    "delivery_count": "bigint",
    "first_delivered_at": "timestamp_ntz",
    "last_delivered_at": "timestamp_ntz",
} | ORDER_TOTALS_SCHEMA
DAILY_REVENUE_SCHEMA = {
    "order_date": "date",
    "line_count": "bigint",
    "revenue": "bigint",
}

DEFECT_RULES = {
    "bad_dates": checks.has_short_order_date,
    "misordered_dates": checks.has_misordered_dates,
    "bad_measures": checks.has_bad_measure,
}
QUALITY_WINDOWS_SCHEMA = {"window_start": "timestamp_ntz", "line_count": "bigint"}
QUALITY_WINDOWS_SCHEMA |= dict.fromkeys(DEFECT_RULES, "bigint")
WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"
WINDOW_STATE_PARTITIONS = 2
# Spark rejects chained aggregations because a watermark could drop rows between them.
# These streams have no watermark, so the check is safe to disable.
CORRECTNESS_CHECK_SETTING = (
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"
)


def _fact_log_path(warehouse: Warehouse) -> str:
    return (warehouse.root / "gold" / "fact_log").uri


def fact_log(warehouse: Warehouse) -> DataFrame:
    """Read the fact rows from all committed micro-batches."""
    return warehouse.spark.read.schema(schemas.to_ddl(FACT_LOG_SCHEMA)).parquet(
        _fact_log_path(warehouse)
    )


def log_facts(
    warehouse: Warehouse, dimensions: gold.Dimensions, inbox: LandingZone
) -> StreamingQuery:
    """Clean incoming order lines, join them to the dimensions and append them to the fact log."""
    sales_df = clean_sales(inbox.rows(warehouse.spark, schemas.SALES_FEED))
    fact_df = gold.fact_sales(sales_df, dimensions, "delivered_at")
    writer = fact_df.writeStream.format("parquet").option(
        "path", _fact_log_path(warehouse)
    )
    return inbox.start(writer, checkpoint_folder(warehouse, "fact_log"))


def _changed_orders(warehouse: Warehouse, inbox: LandingZone) -> DataFrame:
    """Return a stream of the orders updated in each micro-batch, with all their ``entries`` so far.

    An entry holds the running totals for one delivery and order date as of one batch. Lines are
    pre-aggregated before the shuffle, so even a very large order adds only a few entries.
    """
    session = stateful_session(warehouse.spark)
    session.conf.set(CORRECTNESS_CHECK_SETTING, "false")
    totals_struct = F.struct(
        F.count("*").alias("line_count"),
        total("sls_quantity").alias("quantity"),
        total("sls_sales").alias("revenue"),
    )
    entry_struct = F.struct("order_date", "delivered_at", "sums", "batch")
    return (
        clean_sales(
            inbox.rows(session, schemas.SALES_FEED).filter("sls_ord_num IS NOT NULL")
        )
        .groupBy(
            normalize_key("sls_ord_num").alias("order_number"),
            F.col("sls_order_dt").alias("order_date"),
            "delivered_at",
        )
        .agg(totals_struct.alias("sums"))
        # In a streaming query this is the batch timestamp, which is stable across replays.
        .withColumn("batch", F.current_timestamp())
        .groupBy("order_number")
        .agg(F.collect_list(entry_struct).alias("entries"))
        .withColumn("this_batch", F.current_timestamp())
    )


def _order_subtotals(changed_orders_df: DataFrame) -> DataFrame:
    """Return the current and previous totals per order, delivery and order date.

    ``now`` includes this batch. ``before`` excludes it and is null if there are no earlier totals.
    """
    return (
        changed_orders_df.select("order_number", "this_batch", F.inline("entries"))
        .groupBy("order_number", "delivered_at", "order_date")
        .agg(
            F.max("sums").alias("now"),
            F.max(F.when(F.expr("batch != this_batch"), F.col("sums"))).alias("before"),
        )
    )


def current_orders(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by ``track_orders``."""
    return KeyedTable(
        warehouse.root / "silver" / "current_orders", ORDERS_SCHEMA, "order_number"
    )


def track_orders(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    """Upsert one row per order with its delivery count and the totals of its latest delivery."""
    table = current_orders(warehouse)

    def upsert_orders(batch_df: DataFrame, label: str) -> None:
        orders_df = (
            _order_subtotals(batch_df)
            .groupBy("order_number", "delivered_at")
            .agg(*[F.sum(f"now.{name}").alias(name) for name in ORDER_TOTALS_SCHEMA])
            .groupBy("order_number")
            .agg(
                F.count("*").alias("delivery_count"),
                F.min("delivered_at").alias("first_delivered_at"),
                F.max("delivered_at").alias("last_delivered_at"),
                *[
                    F.max_by(name, "delivered_at").alias(name)
                    for name in ORDER_TOTALS_SCHEMA
                ],
            )
        )
        table.upsert(orders_df, label)

    changed_orders_df = _changed_orders(warehouse, inbox)
    write_batch = skip_if_committed(table, upsert_orders)
    return for_each_batch(
        warehouse, "current_orders", inbox, changed_orders_df, write_batch, "update"
    )


def daily_revenue(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``track_daily_revenue``."""
    return Table(warehouse.root / "gold" / "daily_revenue", DAILY_REVENUE_SCHEMA)


def track_daily_revenue(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    """Maintain line count and revenue per order date, retracting superseded deliveries."""
    table = daily_revenue(warehouse)

    def get_contribution(totals_col: str, measure: str) -> Column:
        """Return the subtotal's measure if it belongs to the order's latest delivery, else 0."""
        delivered_at = F.when(F.col(totals_col).isNotNull(), F.col("delivered_at"))
        is_latest = delivered_at == F.max(delivered_at).over(
            Window.partitionBy("order_number")
        )
        return F.when(is_latest, F.col(totals_col)[measure]).otherwise(0)

    def apply_deltas(batch_df: DataFrame, label: str) -> None:
        measures = ("line_count", "revenue")
        delta_cols = [
            get_contribution("now", name) - get_contribution("before", name)
            for name in measures
        ]
        deltas_df = _order_subtotals(batch_df).select("order_date", *delta_cols)
        table.replace(
            table.read()
            .union(deltas_df)
            .groupBy("order_date")
            .agg(
                F.sum("line_count").alias("line_count"),
                F.sum("revenue").alias("revenue"),
            )
            .filter(F.col("line_count") > 0),
            label,
        )

    changed_orders_df = _changed_orders(warehouse, inbox)
    write_batch = skip_if_committed(table, apply_deltas)
    return for_each_batch(
        warehouse, "daily_revenue", inbox, changed_orders_df, write_batch, "update"
    )


def quality_windows(warehouse: Warehouse) -> Table:
    """Return the table maintained by ``monitor_quality``."""
    return Table(warehouse.root / "gold" / "quality_windows", QUALITY_WINDOWS_SCHEMA)


def monitor_quality(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    """Maintain defect counts for raw order lines over sliding windows of delivery time.

    State grows by four rows a day regardless of volume, so it needs no watermark and only a few
    partitions.
    """
    session = stateful_session(warehouse.spark, WINDOW_STATE_PARTITIONS)
    defect_aggs = [
        F.count_if(rule()).alias(name) for name, rule in DEFECT_RULES.items()
    ]
    counts_df = (
        inbox.rows(session, schemas.SALES_FEED)
        .groupBy(F.window("delivered_at", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(F.count("*").alias("line_count"), *defect_aggs)
        .withColumn("window_start", F.col("window.start"))
    )
    write_batch = quality_windows(warehouse).replace
    return for_each_batch(
        warehouse, "quality_windows", inbox, counts_df, write_batch, "complete"
    )
