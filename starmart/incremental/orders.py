"""Merge orders from the sales feed into the cleaned sales and refresh the monthly aggregate.

Both tables are partitioned by order month, and a merge overwrites only the affected partitions.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.concurrency import run_concurrently
from starmart.functions.dates import month_start
from starmart.functions.measures import total
from starmart.functions.text import normalize_key
from starmart.operators.joins import join_on, unmatched
from starmart.plans.silver import clean_sales
from starmart.scratch import materialize, materialize_with_metrics
from starmart.sizing import bounded_tasks
from starmart.sources.partitioned import PartitionedTable
from starmart.sources.tables import Table
from starmart.warehouse.audit import Run
from starmart.warehouse.layers import Warehouse

MERGED_SALES_SCHEMA = (
    schemas.CLEANED[schemas.SALES] | schemas.DELIVERY | {"order_month": "date"}
)
MONTHLY_SALES_SCHEMA = {
    "order_month": "date",
    "product_number": "string",
    "line_count": "bigint",
    "quantity": "bigint",
    "revenue": "bigint",
}


def merged_sales(warehouse: Warehouse) -> PartitionedTable:
    """Return the working table of silver sales plus all orders merged since the last full load."""
    folder = warehouse.working_folder(schemas.SALES) / "lines"
    return PartitionedTable(folder, MERGED_SALES_SCHEMA, by="order_month")


def monthly_sales(warehouse: Warehouse) -> PartitionedTable:
    """Return the table that stores the ``aggregate_monthly_sales`` output for the merged sales."""
    folder = warehouse.working_folder(schemas.SALES) / "monthly"
    return PartitionedTable(folder, MONTHLY_SALES_SCHEMA, by="order_month")


def get_unnumbered_lines_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table for feed lines that have no order number to merge on."""
    return warehouse.quarantine("unnumbered_sales", schemas.SALES_FEED)


def to_merged_sales_schema(silver_sales: DataFrame) -> DataFrame:
    """Conform the cleaned lines of a full extract to ``MERGED_SALES_SCHEMA``."""
    added_cols = {
        "delivered_at": F.lit(None).cast("timestamp_ntz"),
        "order_month": month_start("sls_order_dt"),
    }
    return silver_sales.withColumns(added_cols).select(*MERGED_SALES_SCHEMA)


def aggregate_monthly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate line count, quantity and revenue by order month and product."""
    return sales.groupBy(
        "order_month", normalize_key("sls_prd_key").alias("product_number")
    ).agg(
        F.count("*").alias("line_count"),
        total("sls_quantity").alias("quantity"),
        total("sls_sales").alias("revenue"),
    )


def _join_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return join_on(lines, normalize_key("sls_ord_num"), orders, F.col("order_number"))


@dataclass(frozen=True)
class OrderChanges:
    """The ``orders`` to upsert from a feed, their new ``lines``, and the affected ``months``."""

    orders: DataFrame
    lines: DataFrame
    line_count: int
    months: frozenset[date | None]

    def applied_to(self, sales: DataFrame) -> DataFrame:
        """Return ``sales`` with these orders' old lines removed and their new lines added."""
        unchanged = unmatched(
            sales, normalize_key("sls_ord_num"), self.orders, F.col("order_number")
        )
        return unchanged.unionByName(self.lines)


def find_changes(sales: DataFrame, feed: DataFrame) -> OrderChanges:
    """Find the changes the raw ``feed`` makes to ``sales``, which follows ``MERGED_SALES_SCHEMA``.

    Each order's latest delivery is used, unless ``sales`` already has that delivery or a later one.
    """
    # Wrap the month in a struct so collect_set keeps the null month of undated lines.
    month_struct = F.struct("order_month")
    orders = materialize(
        feed.filter(F.col("sls_ord_num").isNotNull())
        .groupBy(normalize_key("sls_ord_num").alias("order_number"))
        .agg(F.max("delivered_at").alias("latest"))
    )
    is_current = F.coalesce(F.col("delivered_at") >= F.col("latest"), F.lit(False))
    existing_orders, existing_metrics = materialize_with_metrics(
        _join_orders(sales, orders)
        .select("order_number", "order_month", is_current.alias("is_current"))
        .distinct(),
        current=F.count_if("is_current"),
        months=F.collect_set(F.when(~F.col("is_current"), month_struct)),
    )
    if existing_metrics["current"]:
        orders = materialize(
            orders.join(
                existing_orders.filter("is_current"), "order_number", "left_anti"
            )
        )
    new_lines, new_metrics = materialize_with_metrics(
        clean_sales(_join_orders(feed, orders).filter("delivered_at = latest"))
        .withColumn("order_month", month_start("sls_order_dt"))
        .select(*MERGED_SALES_SCHEMA),
        lines=F.count("*"),
        months=F.collect_set(month_struct),
    )
    affected_months = frozenset(
        row[0] for row in [*existing_metrics["months"], *new_metrics["months"]]
    )
    return OrderChanges(orders, new_lines, new_metrics["lines"], affected_months)


def refresh_months(
    warehouse: Warehouse, sales: DataFrame, changes: OrderChanges
) -> None:
    """Recompute the aggregate's affected partitions from ``sales`` with ``changes`` applied."""
    monthly_sales(warehouse).replace(
        aggregate_monthly_sales(changes.applied_to(sales)), changes.months
    )


def merge_orders(
    warehouse: Warehouse,
    feed: DataFrame,
    create_aggregate: bool = False,
    run: Run | None = None,
) -> OrderChanges:
    """Upsert each order in the feed as a whole. The first merge initializes from silver sales.

    ``create_aggregate`` creates ``monthly_sales``, which every later merge then refreshes. The
    sales table is written last, so a merge that fails at any step can be completed by rerunning it.
    """
    sales_table = merged_sales(warehouse)
    monthly_table = monthly_sales(warehouse)
    with (run or warehouse.run()).recording(
        "merge_orders", schemas.SALES
    ) as audit_entry:
        if not sales_table.exists():
            silver_sales = warehouse.silver[schemas.SALES].read()
            with bounded_tasks(silver_sales):
                sales_table.replace(to_merged_sales_schema(silver_sales))
        sales = sales_table.read()
        with bounded_tasks(sales, feed):
            if create_aggregate and not monthly_table.exists():
                monthly_table.replace(aggregate_monthly_sales(sales))

            changes, audit_entry["rows_rejected"] = run_concurrently(
                warehouse.spark,
                lambda: find_changes(sales, feed),
                lambda: _quarantine_unnumbered(warehouse, feed),
            )
            if changes.months:
                if monthly_table.exists():
                    refresh_months(warehouse, sales, changes)
                sales_table.replace(changes.applied_to(sales), changes.months)
        audit_entry["rows_written"] = changes.line_count
    return changes


def _quarantine_unnumbered(warehouse: Warehouse, feed: DataFrame) -> int:
    """Quarantine lines without an order number, skipping deliveries already quarantined."""
    quarantine_table = get_unnumbered_lines_table(warehouse)
    quarantined_deliveries = quarantine_table.read().select("delivered_at").distinct()
    unnumbered = feed.filter(F.col("sls_ord_num").isNull())
    return quarantine_table.append(
        unnumbered.join(quarantined_deliveries, "delivered_at", "left_anti")
    )
