"""Incremental load tests: idempotency, split and out-of-order batches, and failure recovery."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import timestamp_literal
from starmart.incremental import customers, deliveries, orders
from starmart.incremental.products import RAW_VERSION_SCHEMA, ProductHistory
from starmart.incremental.publishing import publish_merges
from starmart.inventory import list_superseded_folders
from starmart.plans.silver import clean_sales
from starmart.sources.partitioned import PartitionedTable
from starmart.sources.snapshot import AS_OF, LOADED_AT, NEXT_LOADED_AT
from starmart.warehouse.refresh import full_refresh
from starmart.warehouse.silver import load_silver
from tests.extract_files import write_files
from tests.odd_rows import DELIVERY_TIMESTAMPS
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    make_bronze_layer,
    with_injected_failure,
    frame,
    run_reference_sql,
)


def store_sales_with_aggregate(warehouse, raw_sales):
    sales = orders.to_merged_sales_schema(clean_sales(raw_sales))
    orders.merged_sales(warehouse).replace(sales)
    orders.monthly_sales(warehouse).replace(orders.aggregate_monthly_sales(sales))


def test_append_deliveries_is_atomic_and_idempotent(warehouse, odd):
    initial_count = deliveries.initialize_deliveries(warehouse, odd.bronze.sales)
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        deliveries.append_deliveries(warehouse, with_injected_failure(odd.sales_feed))
    assert deliveries.delivered_sales(warehouse).read().count() == initial_count
    appended_counts = [
        deliveries.append_deliveries(warehouse, odd.sales_feed) for _ in range(2)
    ]
    assert appended_counts == [odd.sales_feed.count(), 0]


def test_append_does_not_scan_existing_rows(spark, warehouse, tasks_of):
    def make_delivery(day, num_rows):
        return frame(
            spark,
            schemas.SALES_FEED,
            [{"delivered_at": datetime(2025, 1, day)}] * num_rows,
        )

    for day in (1, 2):
        deliveries.append_deliveries(warehouse, make_delivery(day, 5_000))
    with tasks_of() as tasks:
        assert (
            deliveries.append_deliveries(
                warehouse, make_delivery(1, 2).union(make_delivery(3, 3))
            )
            == 3
        )
    assert sum(task.scanned for task in tasks) < 20


def test_merge_result_is_independent_of_delivery_order(warehouse, odd, odd_dir):
    store_sales_with_aggregate(warehouse, odd.bronze.sales)
    is_after_cutoff = F.col("delivered_at") > timestamp_literal(DELIVERY_TIMESTAMPS[1])
    for batch_filter in (is_after_cutoff, ~is_after_cutoff):
        orders.merge_orders(warehouse, odd.sales_feed.filter(batch_filter))
    assert not orders.merge_orders(warehouse, odd.sales_feed).months

    merged = orders.merged_sales(warehouse).read().drop("order_month")
    assert to_multiset(merged) == to_multiset(
        run_reference_sql("FROM {merge_sales_orders}", odd_dir)
    )
    monthly = orders.monthly_sales(warehouse).read()
    assert to_multiset(monthly) == to_multiset(
        run_reference_sql("FROM {refresh_monthly_sales}", odd_dir)
    )
    unnumbered_lines = odd.sales_feed.filter("sls_ord_num IS NULL")
    assert to_multiset(
        orders.get_unnumbered_lines_table(warehouse).read()
    ) == to_multiset(unnumbered_lines)


def test_redated_order_moves_partition_when_failed_merge_is_retried(
    spark, warehouse, monkeypatch
):
    def make_order_line(order_number, order_date):
        return {
            "sls_ord_num": order_number,
            "sls_order_dt": order_date,
            "delivered_at": NEXT_LOADED_AT,
        }

    raw_sales = frame(
        spark,
        schemas.BRONZE[schemas.SALES],
        [make_order_line("A", 20240105), make_order_line("B", 20240205)],
    )
    feed = frame(spark, schemas.SALES_FEED, [make_order_line("a ", 20240305)])
    store_sales_with_aggregate(warehouse, raw_sales)
    rows_before = to_multiset(orders.merged_sales(warehouse).read())
    original_write = PartitionedTable.write

    def fail_on_sales_write(table, df, files):
        return original_write(
            table,
            with_injected_failure(df) if "sls_ord_num" in table.schema else df,
            files,
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(PartitionedTable, "write", fail_on_sales_write)
        orders.merge_orders(warehouse, feed)
    assert to_multiset(orders.merged_sales(warehouse).read()) == rows_before

    assert orders.merge_orders(warehouse, feed).months == {
        date(2024, 1, 1),
        date(2024, 3, 1),
    }
    for table in (orders.merged_sales(warehouse), orders.monthly_sales(warehouse)):
        partition_versions = table.partitions()
        assert sorted(partition_versions) == [
            "order_month=2024-02-01",
            "order_month=2024-03-01",
        ]
        assert partition_versions["order_month=2024-02-01"] == 1


def test_merge_customers_is_idempotent(warehouse, odd):
    load_silver(warehouse, AS_OF, LOADED_AT, odd.bronze, [schemas.CUSTOMERS])
    first = customers.merge_customers(warehouse, odd.next_customers, NEXT_LOADED_AT)
    second = customers.merge_customers(
        warehouse, odd.next_customers, datetime(2025, 4, 1)
    )
    assert to_multiset(second.drop(*customers.MERGE_OUTCOME_SCHEMA)) == to_multiset(
        first.drop(*customers.MERGE_OUTCOME_SCHEMA)
    )
    assert {row.action for row in second.collect()} == {"unchanged", "missing"}


def test_surrogate_keys_are_assigned_once_and_never_reused(spark, warehouse):
    extracts = [[30, 10, 10, None], [20, 30, 5], [20, 30, 5], [10]]
    new_key_counts = [
        customers.issue_keys(
            warehouse, frame(spark, {"cst_id": "bigint"}, list(zip(ids)))
        )
        for ids in extracts
    ]
    assert new_key_counts == [2, 2, 0, 0]
    assert to_multiset(customers.get_key_map_table(warehouse).read()) == to_multiset(
        [(10, 1), (30, 2), (5, 3), (20, 4)]
    )


def test_resolved_placeholder_stays_resolved(spark, warehouse):
    def make_extract(*records):
        return frame(spark, schemas.BRONZE[schemas.CUSTOMERS], list(records))

    sales = make_bronze_layer(
        spark, crm_sales_details=[{"sls_cust_id": 1}, {"sls_cust_id": 2}, {}]
    ).sales
    assert (
        customers.hold_placeholders(warehouse, clean_sales(sales), make_extract({}))
        == 2
    )
    for next_extract in (
        make_extract({"cst_id": 1, "cst_firstname": " Ana"}),
        make_extract(),
    ):
        customers.resolve_placeholders(warehouse, next_extract)
    columns = ["customer_id", "resolved", "first_name"]
    stored = customers.placeholders(warehouse).read().select(*columns)
    assert to_multiset(stored) == to_multiset([(1, True, "Ana"), (2, False, None)])


def test_key_correction_moves_version_to_another_product(spark, warehouse):
    def make_versions(*rows):
        records = [
            {"prd_id": version_id, "prd_key": key, "prd_start_dt": datetime(year, 1, 1)}
            for version_id, key, year in rows
        ]
        return frame(spark, RAW_VERSION_SCHEMA, records)

    history = ProductHistory(warehouse)
    history.replace(make_versions((1, "AB-CD-X", 2020), (2, "AB-CD-Y", 2022)))
    for _ in range(2):
        history.merge(
            make_versions(
                (2, "AB-CD-X", 2023), (2, "AB-CD-X", 2023), (None, "AB-CD-Z", 2024)
            )
        )
        stored = history.read().select("prd_id", "prd_key", "prd_end_dt")
        assert to_multiset(stored) == to_multiset(
            [(1, "X", date(2022, 12, 31)), (2, "X", None)]
        )
        assert history.unidentified.read().count() == 1


def test_merges_propagate_to_gold_views_and_reset_on_full_refresh(
    spark, cataloged, tmp_path
):
    def upsert_and_publish(order_number, quantity):
        line = {
            "sls_ord_num": order_number,
            "sls_prd_key": "P7",
            "sls_quantity": quantity,
        }
        feed = frame(
            spark, schemas.SALES_FEED, [line | {"delivered_at": NEXT_LOADED_AT}]
        )
        orders.merge_orders(cataloged, feed)
        publish_merges(cataloged, NEXT_LOADED_AT)
        fact_sales = spark.table(cataloged.catalog_name("gold", "fact_sales"))
        return to_multiset(
            fact_sales.select("order_number", "product_number", "quantity")
        )

    source = write_files(tmp_path / "source")
    full_refresh(cataloged, source, AS_OF)
    initial_folder = cataloged.working_folder(schemas.SALES)
    new_product = frame(
        spark, RAW_VERSION_SCHEMA, [{"prd_id": 9, "prd_key": "AB-CD-P7"}]
    )
    ProductHistory(cataloged).merge(new_product)
    assert upsert_and_publish("SO2", 5) == to_multiset(
        [("SO1", "P1", 2), ("SO2", "P7", 5)]
    )
    assert upsert_and_publish("SO3", 6) == to_multiset(
        [("SO1", "P1", 2), ("SO2", "P7", 5), ("SO3", "P7", 6)]
    )
    assert cataloged.working_folder(schemas.SALES).uri == initial_folder.uri

    full_refresh(cataloged, source, AS_OF)
    assert upsert_and_publish("SO1", 7) == to_multiset(
        [("SO1", None, 7), ("SO2", None, 1)]
    )
    assert initial_folder.uri in [
        folder.uri for folder in list_superseded_folders(cataloged)
    ]


def test_reset_clears_rows_merged_into_empty_tables(warehouse, odd):
    warehouse.define_layers()
    assert orders.merge_orders(warehouse, odd.sales_feed).line_count > 0
    warehouse.define_layers(reset=True)
    assert orders.merged_sales(warehouse).read().isEmpty()
