"""Test atomic gold releases: star export, curated star, incremental refresh and erasure."""

from datetime import date, datetime
from itertools import count
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import SparkSession

from starmart import erasure
from starmart.incremental import curated, customers, deliveries, refresh
from starmart.plans.silver import CleanedLayer
from starmart.quality.gate import ReconciliationError
from starmart.sources.folders import Folder
from starmart.sources.releases import Release
from starmart.sources.snapshot import AS_OF, LOADED_AT, NEXT_LOADED_AT
from starmart.sources.tables import Table
from starmart.warehouse import export
from starmart.warehouse.silver import load_silver
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    make_bronze_layer,
    with_injected_failure,
    frame,
    get_physical_plan,
    run_reference_sql,
)

TABLE_SCHEMAS = {
    "names": {"name": "string"},
    "facts": {"name": "string", "year": "int"},
}


def local(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def load(warehouse, raw_layer) -> None:
    for name, table in warehouse.bronze.items():
        table.replace(raw_layer[name])
    load_silver(warehouse, AS_OF, LOADED_AT)


def make_sales_row(
    order_number: str, product_key: str, customer_id: int, date_key: int = 20240105
) -> tuple:
    return (
        order_number,
        product_key,
        customer_id,
        date_key,
        date_key,
        date_key,
        10,
        1,
        10,
    )


@pytest.fixture
def release(cataloged) -> Release:
    prefix = cataloged.catalog_name("gold", "tried_")
    return Release(cataloged.root / "gold" / "tried", TABLE_SCHEMAS, "year", prefix)


def publish(release: Release, only=None, **tables: list) -> None:
    with release.folder.staging() as staging_dir:
        for name, rows in tables.items():
            release.write(
                name, frame(release.spark, TABLE_SCHEMAS[name], rows), staging_dir
            )
        release.publish(staging_dir, only)


def test_readers_see_consistent_version_when_any_publish_step_fails(
    spark, release, monkeypatch
):
    def publish_version(name: str) -> None:
        publish(release, names=[(name,)], facts=[(name, 2023), (name, None)])

    def collect_version_names(dfs: list) -> set:
        names = [row.name for df in dfs for row in df.collect()]
        assert len(names) == 3
        return set(names)

    def fail_at_step(func, step_counter, failing_step: int):
        def wrapper(*args, **kwargs):
            if next(step_counter) == failing_step:
                raise OSError(INJECTED_FAILURE_MESSAGE)
            return func(*args, **kwargs)

        return wrapper

    publish_version("first")
    for failing_step in count():
        step_counter, published = count(), False
        with monkeypatch.context() as patch:
            for cls, name in [(Folder, "move_to"), (SparkSession, "sql")]:
                patch.setattr(
                    cls,
                    name,
                    fail_at_step(getattr(cls, name), step_counter, failing_step),
                )
            try:
                publish_version(str(failing_step))
                published = True
            except OSError as error:
                assert INJECTED_FAILURE_MESSAGE in str(error)
        storage_versions = collect_version_names(release.read().values())
        catalog_versions = collect_version_names(
            [spark.table(release.catalog_prefix + name) for name in TABLE_SCHEMAS]
        )
        assert len(storage_versions) == len(catalog_versions) == 1
        if published:
            break
    assert failing_step > 5 and storage_versions == catalog_versions == {
        str(failing_step)
    }


def test_publish_overwrites_only_specified_partitions(spark, release):
    publish(release, names=[("a",)], facts=[("kept", 1), ("emptied", 2), ("old", None)])
    publish(release, only=[2, 3, None], facts=[("new", None), ("added", 3)])
    facts_df = spark.table(f"{release.catalog_prefix}facts")
    expected = to_multiset([("kept", 1), ("new", None), ("added", 3)])
    assert to_multiset(release.read()["facts"]) == to_multiset(facts_df) == expected
    assert to_multiset(spark.table(f"{release.catalog_prefix}names")) == to_multiset(
        [("a",)]
    )
    assert len(release.superseded("facts")) == 2
    plan = get_physical_plan(facts_df.filter("year = 3"))
    assert plan.count("FileScan") == 1 and "PartitionFilters: [isnotnull(year" in plan


def test_failed_export_keeps_customer_keys_consistent(spark, cataloged, monkeypatch):
    def export_with_customers(*customer_ids: int) -> None:
        raw_layer = make_bronze_layer(
            spark,
            crm_cust_info=list(zip(customer_ids)),
            crm_sales_details=[make_sales_row("A", "P", 20)],
        )
        export.export_star(cataloged, CleanedLayer(raw_layer, AS_OF))

    export_with_customers(20)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Release, "register", lambda release: 1 / 0)
        export_with_customers(10, 20)
    table_names = ["fact_sales", "dim_customers"]
    catalog_dfs = [
        spark.table(cataloged.catalog_name("gold", f"stored_{name}"))
        for name in table_names
    ]
    storage_dfs = export.get_exported_star(cataloged).read(*table_names).values()
    for expected_key, (fact_df, customers_df) in enumerate(
        [catalog_dfs, storage_dfs], 1
    ):
        joined_df = fact_df.join(customers_df, "customer_key").select(
            "customer_key", "customer_id"
        )
        assert to_multiset(joined_df) == to_multiset([(expected_key, 20)])


def test_reload_year_reads_and_writes_only_target_partition(warehouse, odd):
    load_silver(warehouse, AS_OF, LOADED_AT, odd.bronze)
    export.export_star(warehouse, flat=True)
    original_dfs = export.get_exported_star(warehouse).read()
    # Corrupt the other years' sales files so that reading any of them fails the test.
    for path in warehouse.read_silver().sales.inputFiles():
        if "order_year=2023" not in path:
            local(path).write_text("unreadable")
    export.reload_year(warehouse, 2023)
    for name, reloaded_df in export.get_exported_star(warehouse).read().items():
        changed_files = set(original_dfs[name].inputFiles()) ^ set(
            reloaded_df.inputFiles()
        )
        assert bool(changed_files) == ("sales" in name)
        assert all("order_year=2023" in path for path in changed_files)
        assert to_multiset(reloaded_df) == to_multiset(original_dfs[name])


def test_curated_star_keeps_surrogate_keys_stable_and_quarantines_invalid_sales(
    spark, warehouse
):
    def load_and_publish(customer_ids: list, products: list, sales: list) -> dict:
        raw_layer = make_bronze_layer(
            spark,
            crm_cust_info=[
                (customer_id, f"K{customer_id}") for customer_id in customer_ids
            ],
            crm_prd_info=[
                (1, key, "Tent", 5, "M", datetime(year, 1, 1)) for key, year in products
            ],
            crm_sales_details=sales,
            erp_loc_a101=[("K-30", "DE"), ("K-30", "US"), ("K-20", "DE")],
        )
        load_silver(warehouse, AS_OF, LOADED_AT, raw_layer)
        curated.publish_curated_star(warehouse)
        columns = [
            "order_number",
            "product_key",
            "customer_key",
            "is_placeholder",
            "country",
        ]
        return to_multiset(curated.read_curated_sales(warehouse).select(*columns))

    sales = [
        make_sales_row("A", "x ", 30),
        make_sales_row("B", "Y", 20),
        make_sales_row("C", "Z", 30),
        make_sales_row("D", "X", 30, 0),
    ]
    products = [("AB-CD-X", 2020), ("EF-GH-X", 2022), ("AB-CD-Y", 2021)]
    unchanged_row = ("A", 2, 2, False, "United States")
    assert load_and_publish([30], products, sales) == to_multiset(
        [unchanged_row, ("B", 1, 1, True, None)]
    )

    second_load = load_and_publish(
        [10, 20, 30],
        [("AB-CD-Z", 2019), *products],
        [*sales, make_sales_row("E", "Y", 10)],
    )
    resolved_rows = [("B", 1, 1, False, "Germany"), ("C", 3, 2, False, "United States")]
    assert second_load == to_multiset(
        [unchanged_row, *resolved_rows, ("E", 1, 3, False, None)]
    )
    quarantined_df = curated.get_curated_release(warehouse).read()["quarantined_sales"]
    assert to_multiset(quarantined_df.select("sls_ord_num", "reasons")) == to_multiset(
        [("D", "no_order_date")]
    )


def test_curated_star_is_not_published_when_reconciliation_fails(
    warehouse, odd, monkeypatch
):
    load_silver(warehouse, AS_OF, LOADED_AT, odd.bronze)
    monkeypatch.setattr(curated, "first_per_key", lambda df, keys, order: df)
    with pytest.raises(ReconciliationError):
        curated.publish_curated_star(warehouse)
    assert not curated.get_curated_release(warehouse).exists()


def test_failed_refresh_leaves_gold_unchanged_and_rerun_is_idempotent(
    warehouse, odd, odd_dir
):
    load(warehouse, odd.bronze)
    export.export_star(warehouse)
    star = export.get_exported_star(warehouse)
    changes = refresh.ChangeBatch(
        odd.next_customers, odd.product_changes, odd.sales_feed
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        failing_changes = changes._replace(sales=with_injected_failure(odd.sales_feed))
        refresh.incremental_refresh(warehouse, failing_changes, NEXT_LOADED_AT)
    assert star.version_number() == 1

    expected = to_multiset(
        run_reference_sql("FROM {warehouse_incremental_refresh}", odd_dir)
    )
    for _ in range(2):
        run = refresh.incremental_refresh(warehouse, changes, NEXT_LOADED_AT)
        assert to_multiset(star.read()[export.FLAT].drop("order_year")) == expected
    table_entries = run.entries().dropna(subset=["table_name"]).collect()
    assert len(table_entries) == 9 and all(
        entry.rows_written is not None for entry in table_entries
    )


def test_erasure_completes_on_retry_and_pii_remains_only_in_folders_to_purge(
    spark, warehouse, monkeypatch
):
    raw_layer = make_bronze_layer(
        spark,
        crm_cust_info=[
            (1, "OWN", "Zephyrine"),
            (1, "SHARED"),
            (2, "shared "),
            (None, "ANON"),
        ],
        crm_prd_info=[(1, "AB-CD-P")],
        crm_sales_details=[make_sales_row("A", "P", 1), make_sales_row("B", "P", 2)],
        erp_cust_az12=[("NASown", date(1980, 1, 1)), ("SHARED",), (None,)],
        erp_loc_a101=[("O-WN", "Zephyria"), ("ANON", "DE")],
    )
    load(warehouse, raw_layer)
    export.export_star(warehouse, flat=True)
    curated.publish_curated_star(warehouse)
    customers.issue_keys(warehouse, raw_layer.customers)
    deliveries.initialize_deliveries(warehouse, raw_layer.sales)
    ids_df = frame(spark, {"id": "bigint"}, [(1,), (1,), (None,), (7,)])
    original_write = Table.write

    def fail_on_sales_write(table, df, *args):
        return original_write(
            table,
            with_injected_failure(df) if "sls_ord_num" in table.schema else df,
            *args,
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Table, "write", fail_on_sales_write)
        erasure.erase_customers(warehouse, ids_df, LOADED_AT)
    erasure.erase_customers(warehouse, ids_df, LOADED_AT)

    bronze = warehouse.read_bronze()
    assert to_multiset(bronze.customers.select("cst_id")) == to_multiset(
        [(2,), (None,)]
    )
    assert to_multiset(bronze.demographics.select("cid")) == to_multiset(
        [("SHARED",), (None,)]
    )
    assert to_multiset(bronze.locations) == to_multiset([("ANON", "DE")])
    assert to_multiset(bronze.sales.select("sls_cust_id", "sls_sales")) == to_multiset(
        [(None, 10), (2, 10)]
    )
    assert to_multiset(customers.get_key_map_table(warehouse).read()) == to_multiset(
        [(None, 1), (2, 2)]
    )
    assert to_multiset(
        curated.get_curated_release(warehouse).read()["customer_keys"]
    ) == to_multiset([(1, None), (2, 2)])

    purge_dirs = [
        local(folder.uri) for folder in erasure.list_folders_to_purge(warehouse)
    ]
    files = [path for path in local(warehouse.root.uri).rglob("*") if path.is_file()]
    pii_files = [path for path in files if b"Zephyri" in path.read_bytes()]
    assert pii_files and all(
        any(map(path.is_relative_to, purge_dirs)) for path in pii_files
    )
