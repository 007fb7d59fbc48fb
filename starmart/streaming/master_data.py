"""Maintain customers and product versions from streams of out-of-order records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart import schemas
from starmart.incremental.products import RAW_VERSION_SCHEMA, ProductHistory
from starmart.plans.silver import CUSTOMER_ATTRIBUTES, tidy_customers
from starmart.sources.keyed import KeyedTable
from starmart.streaming.runner import (
    LandingZone,
    for_each_batch,
    stateful_session,
    skip_if_committed,
)
from starmart.warehouse.layers import Warehouse

RAW_CUSTOMER_SCHEMA = schemas.BRONZE[schemas.CUSTOMERS]


def latest_customers(warehouse: Warehouse) -> KeyedTable:
    """Return the table that stores the latest cleaned record for each customer."""
    return KeyedTable(
        warehouse.root / "silver" / "latest_customers",
        RAW_CUSTOMER_SCHEMA,
        key="cst_id",
    )


def track_customers(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    """Upsert raw customer records. An older record never replaces a newer one.

    The state store holds each customer's latest raw record, so a micro-batch processes only its
    own rows and needs no lookup against the target table.
    """
    table = latest_customers(warehouse)
    write_batch = skip_if_committed(table, table.upsert)
    create_date = F.col("cst_create_date")
    # These structs sort like ``latest_record_order``, so the minimum is the latest record.
    sortable_record = F.struct(
        create_date.isNull().alias("is_undated"),
        (-F.unix_date(create_date)).alias("age"),
        *CUSTOMER_ATTRIBUTES,
        create_date,
    )
    latest_records = (
        inbox.rows(stateful_session(warehouse.spark), RAW_CUSTOMER_SCHEMA)
        .filter(F.col("cst_id").isNotNull())
        .groupBy("cst_id")
        .agg(F.min(sortable_record).alias("record"))
        .select("cst_id", "record.*")
        .transform(tidy_customers)
    )
    return for_each_batch(
        warehouse, "latest_customers", inbox, latest_records, write_batch, "update"
    )


def track_product_versions(warehouse: Warehouse, inbox: LandingZone) -> StreamingQuery:
    """Add raw product versions to the history table and end-date the preceding versions."""

    def write_batch(batch: DataFrame, label: str) -> None:
        ProductHistory(warehouse).add(batch, label)

    versions = inbox.rows(warehouse.spark, RAW_VERSION_SCHEMA)
    return for_each_batch(warehouse, "product_history", inbox, versions, write_batch)
