from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starmart import schemas
from starmart.layer import Layer
from starmart.plans import gold
from starmart.plans.silver import CleanedLayer
from starmart.quality import gate, suites
from starmart.scratch import materialize
from starmart.sources.snapshot import AS_OF, LOADED_AT, NEXT_LOADED_AT, Snapshot
from starmart.sources.tables import Table
from starmart.warehouse import bronze, export, silver
from starmart.warehouse.layers import Warehouse
from starmart.warehouse.refresh import register_in_catalog, full_refresh
from starmart.warehouse.views import publish_views
from tests.extract_files import write_files
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    to_multiset,
    make_bronze_layer,
    with_injected_failure,
    get_physical_plan,
    run_reference_sql,
)

EXPECTED_FACT_ROWS = [
    ("SO1", "P1", 1, date(2023, 1, 5), date(2023, 1, 7), date(2023, 1, 10), 20, 2, 10),
    ("SO2", None, None, date(2024, 1, 5), None, date(2024, 1, 10), 7, 1, 7),
]


def with_failing_sales(layer):
    return Layer(
        lambda name: (
            with_injected_failure(layer.sales) if name == schemas.SALES else layer[name]
        )
    )


def get_table_statuses(run, job):
    entries = run.entries().filter(f"job = '{job}'").collect()
    return {entry.table_name: entry.status for entry in entries}


def test_full_refresh_is_idempotent_audited_and_can_be_reregistered(
    spark, cataloged, tmp_path
):
    source_dir = write_files(tmp_path / "source")
    for _ in range(2):
        run = full_refresh(cataloged, source_dir, AS_OF)
    entries = run.entries().collect()
    assert all(
        entry.status == "ok" and entry.seconds > 0 and entry.started_at
        for entry in entries
    )
    assert sum(entry.rows_written is not None for entry in entries) == 15
    assert to_multiset(
        bronze.rejected_lines(cataloged).select("file_name", "line_no", "reason")
    ) == to_multiset(
        [
            ("source_crm/sales_details_1.csv", line_no, "field_count")
            for line_no in (3, 4)
        ]
    )
    reopened_warehouse = register_in_catalog(
        Warehouse(spark, cataloged.root.uri, f"again_{cataloged.catalog_prefix}")
    )
    for name in ("fact_sales", "stored_fact_sales"):
        assert to_multiset(
            spark.table(reopened_warehouse.catalog_name("gold", name)).drop(
                "order_year"
            )
        ) == to_multiset(EXPECTED_FACT_ROWS)


def test_failed_step_aborts_refresh_and_preserves_existing_rows(warehouse, tmp_path):
    bronze.load_bronze(warehouse, write_files(tmp_path / "source"))
    with pytest.raises(AnalysisException):
        full_refresh(warehouse, str(tmp_path / "absent"), AS_OF)
    failures_df = warehouse.audit().filter(
        "status = 'failed' AND error LIKE '%PATH_NOT_FOUND%'"
    )
    assert to_multiset(failures_df.select("job")) == to_multiset(
        [("full_refresh",), ("load_bronze",)]
    )
    assert warehouse.bronze[schemas.SALES].read().count() == 2
    assert warehouse.silver[schemas.SALES].read().isEmpty()


@pytest.mark.parametrize(
    "max_errors, orders, refused", [(1, ["SO2"], 1), (2, ["SO1", "SO2"], 0)]
)
def test_bronze_load_rejects_entire_file_exceeding_max_errors(
    warehouse, tmp_path, max_errors, orders, refused
):
    source_dir = write_files(tmp_path / "source")
    run = bronze.load_bronze(warehouse, source_dir, max_errors, [schemas.SALES])
    assert to_multiset(
        warehouse.read_bronze().sales.select("sls_ord_num")
    ) == to_multiset(list(zip(orders)))
    entry = run.entries().dropna(subset=["table_name"]).first()
    assert (entry.rows_read, entry.rows_written, entry.files_refused) == (
        4,
        len(orders),
        refused,
    )


def test_failed_silver_load_resumes_with_remaining_tables(spark, warehouse, odd):
    silver.load_silver(warehouse, AS_OF, LOADED_AT, odd.bronze)
    failing_layer = with_failing_sales(odd.bronze)
    run = warehouse.run()
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        silver.load_silver(
            warehouse, AS_OF, NEXT_LOADED_AT, failing_layer, workers=1, run=run
        )
    completed_tables = Layer.names[:2]
    remaining_tables = Layer.names[2:]
    failed_statuses = {schemas.SALES: "failed", None: "failed"}
    assert (
        get_table_statuses(run, silver.JOB)
        == dict.fromkeys(completed_tables, "ok") | failed_statuses
    )
    stats_after_failure = silver.get_silver_stats(warehouse).collect()
    assert [row.load_time for row in stats_after_failure] == [NEXT_LOADED_AT] * 2 + [
        LOADED_AT
    ] * 4

    reopened_warehouse = Warehouse(spark, warehouse.root.uri, catalog_prefix=None)
    assert silver.resume_silver_load(reopened_warehouse, run.id, odd.bronze) == list(
        remaining_tables
    )
    assert silver.resume_silver_load(reopened_warehouse, run.id, odd.bronze) == []
    expected_stats = [(*row[:-1], NEXT_LOADED_AT) for row in stats_after_failure]
    assert to_multiset(silver.get_silver_stats(reopened_warehouse)) == to_multiset(
        expected_stats
    )


def test_strict_load_overwrites_sales_only_if_all_rows_convert(spark, warehouse):
    def run_strict_load(order_date, run):
        sales_rows = [{"sls_order_dt": order_date}, {"sls_order_dt": 0}]
        bronze_layer = make_bronze_layer(spark, crm_sales_details=sales_rows)
        silver.load_silver(
            warehouse,
            AS_OF,
            LOADED_AT,
            bronze_layer,
            [schemas.SALES],
            strict=True,
            run=run,
        )

    run_strict_load(20240229, warehouse.run())
    failed_run = warehouse.run()
    with pytest.raises(silver.StrictLoadError):
        run_strict_load(20230229, failed_run)
    stored_df = warehouse.silver[schemas.SALES].read().select("sls_order_dt")
    assert to_multiset(stored_df) == to_multiset([(date(2024, 2, 29),), (None,)])
    assert get_table_statuses(failed_run, silver.JOB)[schemas.SALES] == "failed"
    rejects_df = silver.get_strict_rejects_table(warehouse).read()
    assert to_multiset(rejects_df.select("errors")) == to_multiset(
        [("impossible_date",)]
    )


def test_load_timestamp_is_independent_of_session_time_zone(
    spark, configure, warehouse
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30)
    bronze_layer = make_bronze_layer(spark, erp_px_cat_g1v2=[{}])
    silver.load_silver(
        warehouse, AS_OF, dst_gap_timestamp, bronze_layer, [schemas.CATEGORIES]
    )
    load_times_df = warehouse.read_silver().categories.select(schemas.LOAD_TIME_COLUMN)
    assert to_multiset(load_times_df) == to_multiset([(dst_gap_timestamp,)])


@pytest.mark.parametrize("snapshot", ["odd_dir", "sample_dir"])
def test_gold_views_match_schemas_and_reference_sql(
    request, spark, cataloged, snapshot
):
    data_dir = request.getfixturevalue(snapshot)
    for _ in range(2):
        publish_views(cataloged)
    silver.load_silver(cataloged, AS_OF, LOADED_AT, Snapshot(spark, data_dir).bronze)
    for name, columns in schemas.GOLD.items():
        view_df = spark.sql(f"SELECT * FROM {cataloged.catalog_name('gold', name)}")
        assert view_df.dtypes == list(columns.items())
        assert to_multiset(view_df) == to_multiset(
            run_reference_sql(f"FROM {{{name}}}", data_dir)
        )


def test_failed_export_does_not_publish_partial_star_schema(warehouse, odd):
    failing_layer = with_failing_sales(CleanedLayer(odd.bronze, AS_OF))
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        export.export_star(warehouse, failing_layer)
    assert all(
        dimension_df.isEmpty()
        for dimension_df in export.read_exported_dimensions(warehouse)
    )


def test_valid_and_quarantined_rows_reconcile_with_input(warehouse, odd):
    cleaned_layer = CleanedLayer(odd.bronze, AS_OF)
    gate.gate_sales(warehouse, cleaned_layer)
    valid_rows = to_multiset(gate.sound_sales(warehouse).read())
    quarantined_rows = to_multiset(
        gate.quarantined_sales(warehouse).read().drop("reasons")
    )
    assert valid_rows and valid_rows + quarantined_rows == to_multiset(
        cleaned_layer.sales
    )


def test_quality_gate_does_not_publish_when_reconciliation_fails(
    warehouse, odd, monkeypatch
):
    original_screen_sales = gate.screen_sales
    monkeypatch.setattr(
        gate, "screen_sales", lambda layer: original_screen_sales(layer).distinct()
    )
    with pytest.raises(gate.ReconciliationError):
        gate.gate_sales(warehouse, CleanedLayer(odd.bronze, AS_OF))
    assert not gate.sound_sales(warehouse).exists()


def test_run_checks_persists_violations(warehouse, odd):
    suite = suites.source_checks(odd.bronze, CleanedLayer(odd.bronze, AS_OF), AS_OF)
    findings_dir = warehouse.root / "findings"
    suites.run_checks(suite, findings_dir)
    violations_df = suite["check_measures"]()
    assert to_multiset(
        Table(findings_dir / "check_measures", dict(violations_df.dtypes)).read()
    ) == to_multiset(violations_df)


def test_source_checks_scan_sales_twice(spark, warehouse, tasks_of):
    valid_row = ("A", "P", 1, 20240105, 20240106, 20240107, 10, 1, 10)
    base_layer = make_bronze_layer(
        spark, crm_cust_info=[(1,)], crm_prd_info=[(1, "AB-CD-P")]
    )
    sales_df = materialize(
        make_bronze_layer(spark, crm_sales_details=[valid_row] * 10_000).sales
    )
    bronze_layer = Layer(
        lambda name: sales_df if name == schemas.SALES else base_layer[name]
    )
    with tasks_of() as tasks:
        suite = suites.source_checks(
            bronze_layer, CleanedLayer(bronze_layer, AS_OF), AS_OF
        )
        suites.run_checks(suite, warehouse.root / "findings")
    assert sum(task.scanned for task in tasks) // 10_000 == 2


def test_large_dimensions_use_shuffle_joins_with_skew_handling(
    spark, configure, sample_dir
):
    cleaned_layer = CleanedLayer(Snapshot(spark, sample_dir).bronze, AS_OF)
    dimensions = gold.build_dimensions(cleaned_layer)
    skewed_join_keys = {
        "sls_cust_id": F.expr("IF(sls_quantity = 1, 4500000000, sls_cust_id)"),
        "sls_prd_key": F.expr("IF(sls_quantity = 1, NULL, sls_prd_key)"),
    }
    sales_df = cleaned_layer.sales.repartition(8).withColumns(skewed_join_keys)
    expected = to_multiset(gold.fact_sales(sales_df, dimensions))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    fact_df = gold.fact_sales(sales_df, dimensions)
    assert to_multiset(fact_df) == expected
    assert get_physical_plan(fact_df).count(
        "skew=true"
    ) == 2 and "Broadcast" not in get_physical_plan(fact_df)


def test_product_attributes_are_not_shuffled_with_sales(configure, odd):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    cleaned_layer = CleanedLayer(odd.bronze, AS_OF)
    plan = get_physical_plan(
        gold.flat_sales(cleaned_layer.sales, gold.build_dimensions(cleaned_layer))
    )
    shuffle_projections = [node for node in plan.splitlines() if "AS _left_key" in node]
    assert len(shuffle_projections) == 2 and not any(
        "product_name" in node for node in shuffle_projections
    )
