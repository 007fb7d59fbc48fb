"""Check that a hot key with a third of all rows is never shuffled to a single task."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import schemas
from starmart.layer import Layer
from starmart.operators import skew
from starmart.operators.intervals import add_end_date
from starmart.operators.joins import left_join, orphans
from starmart.operators.ordering import number_rows, number_within
from starmart.operators.skew import (
    DEFAULT_ROWS_PER_TASK,
    ROWS_PER_TASK_SETTING,
    find_hot_keys,
)
from starmart.plans import gold
from starmart.plans.silver import CleanedLayer
from starmart.quality import profiles, suites
from starmart.reports.sales import sales_cube
from starmart.scratch import materialize
from starmart.sources.snapshot import AS_OF, LOADED_AT
from starmart.warehouse.silver import load_silver
from starmart.warehouse.views import SPANS_CONFIG_KEY, publish_views
from tests.support import to_multiset, make_bronze_layer, frame, get_physical_plan

NUM_ROWS = 19_200
NUM_HOT_KEY_ROWS = NUM_ROWS // 3
SKEWED_KEY_EXPR = "IF(id % 3 = 0, 'hot', string(id)) AS key"


@pytest.fixture(autouse=True)
def large_cluster(configure, many_tasks) -> None:
    """Simulate large inputs: disable broadcast joins and make the hot key exceed the task limit."""
    configure({ROWS_PER_TASK_SETTING: 200, "spark.sql.autoBroadcastJoinThreshold": -1})


def materialize_as_single_file(df: DataFrame) -> DataFrame:
    materialized_df = materialize(df.coalesce(1))
    assert len(materialized_df.inputFiles()) == 1
    return materialized_df


@pytest.fixture
def rows(spark) -> DataFrame:
    start_expr = "date_add(DATE '2024-01-01', int(id % 3)) AS start"
    return materialize_as_single_file(
        spark.range(NUM_ROWS).selectExpr(SKEWED_KEY_EXPR, start_expr)
    )


@pytest.fixture
def spread(tasks_of, configure):
    """Collect a result, asserting that each task receives under half the hot key's row count."""
    configure({"spark.sql.shuffle.partitions": 16})

    def collect_and_check_skew(build_result):
        with tasks_of() as tasks:
            result = to_multiset(build_result())
        assert 0 < max(task.received for task in tasks) < NUM_HOT_KEY_ROWS / 2
        return result

    return collect_and_check_skew


def test_find_hot_keys_includes_null(rows):
    assert find_hot_keys(rows, F.when(F.day("start") < 3, F.col("key"))).values == {
        "hot",
        None,
    }


def test_find_hot_keys_detects_duplicates_regardless_of_file_size(spark, configure):
    configure({ROWS_PER_TASK_SETTING: DEFAULT_ROWS_PER_TASK})
    duplicates_df = materialize_as_single_file(
        spark.range(3 * DEFAULT_ROWS_PER_TASK).selectExpr("'hot' AS key")
    )
    assert find_hot_keys(duplicates_df, F.col("key")).values == {"hot"}


def test_all_keys_are_salted_when_hot_key_limit_is_exceeded(
    spark, rows, spread, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 0)
    expected_df = rows.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("start"))
    )
    assert spread(
        lambda: number_within(rows, F.col("key"), ["start"], "n")
    ) == to_multiset(expected_df)
    left_df = frame(
        spark, {"number": "string"}, [("hot",), ("1",), ("absent",), (None,)]
    )
    joined_rows = spread(
        lambda: left_join(left_df, F.col("number"), rows, F.col("key"))
    )
    assert joined_rows == to_multiset(
        left_df.join(rows, F.expr("number = key"), "left")
    )


def test_duplicate_versions_get_same_end_date_except_last(rows, spread):
    closed_versions = spread(
        lambda: add_end_date(rows, F.col("key"), "start", [], "end").dropna()
    )
    assert list(closed_versions.values()) == [NUM_HOT_KEY_ROWS - 1]


def test_add_end_date_distributes_hot_key_versions_across_tasks(spark, spread):
    versions_df = materialize_as_single_file(
        spark.range(NUM_ROWS).selectExpr(
            SKEWED_KEY_EXPR, "date_from_unix_date(int(id)) AS start"
        )
    )
    closed_versions = spread(
        lambda: add_end_date(versions_df, F.col("key"), "start", [], "end").dropna()
    )
    assert [(end - start).days for _, start, end in closed_versions] == [2] * (
        NUM_HOT_KEY_ROWS - 1
    )


def test_row_numbering_distributes_duplicates_across_tasks(rows, spread):
    numbered_globally = spread(
        lambda: number_rows(rows, ["key"], "place").select("place", "key")
    )
    assert numbered_globally == to_multiset(
        list(enumerate(sorted(row.key for row in rows.collect()), 1))
    )
    numbered_per_key = spread(
        lambda: number_within(rows, F.col("key"), ["start"], "place")
    )
    assert sorted(
        row_number for key, _, row_number in numbered_per_key if key == "hot"
    ) == [*range(1, NUM_HOT_KEY_ROWS + 1)]


def test_left_join_distributes_hot_lookup_key_across_tasks(spark, rows, spread):
    customers_df = frame(
        spark, {"number": "string"}, [("hot",), ("1",), ("absent",), (None,)]
    )

    def get_hot_key_partition_ids() -> DataFrame:
        joined_df = left_join(customers_df, F.col("number"), rows, F.col("key"))
        return joined_df.select("key", F.spark_partition_id()).filter("key = 'hot'")

    rows_per_task = spread(get_hot_key_partition_ids)
    assert (
        rows_per_task.total() == NUM_HOT_KEY_ROWS
        and max(rows_per_task.values()) < NUM_HOT_KEY_ROWS / 3
    )


def test_hot_orphan_key_uses_skew_join_despite_downstream_aggregation(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    lines_df = spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        SKEWED_KEY_EXPR, "sha2(string(id), 512) AS payload"
    )
    lookup_df = frame(spark, {"key": "string"}, [("1",), ("2",)])
    unmatched_df = orphans(lines_df, F.col("key"), lookup_df, F.col("key"))
    totals_df = unmatched_df.groupBy("key").agg(F.count("*"), F.max("payload"))
    assert sum(count for _, count, _ in to_multiset(totals_df)) == NUM_ROWS - 2
    assert "skew=true" in get_physical_plan(totals_df)


def with_appended_rows(layer: Layer, **extra_dfs: DataFrame) -> Layer:
    return Layer(
        lambda name: (
            layer[name].union(extra_dfs[name]) if name in extra_dfs else layer[name]
        )
    )


def test_duplicate_keys_in_both_erp_tables_are_counted_without_join_explosion(
    spark, warehouse
):
    range_df = spark.range(50_000)
    customer = {"cst_id": 1, "cst_key": "K1", "cst_gndr": "M"}
    raw_layer = with_appended_rows(
        make_bronze_layer(
            spark, crm_cust_info=[customer], crm_sales_details=[{"sls_cust_id": 1}]
        ),
        erp_cust_az12=range_df.selectExpr("'NASK1'", "DATE '1980-01-01'", "'F'"),
        erp_loc_a101=range_df.selectExpr("'K-1'", "'DE'"),
    )
    silver = CleanedLayer(raw_layer, AS_OF)
    fanout_count = 50_000**2
    genders_df = profiles.gender_combinations(silver)
    assert to_multiset(genders_df) == to_multiset(
        [("Male", "Female", "Male", fanout_count)]
    )
    assert {row.line_count for row in sales_cube(silver).collect()} == {fanout_count}
    report_df = suites.run_checks(
        suites.gold_checks(silver), warehouse.root / "findings"
    )
    violation_counts = dict(report_df.drop("passed").collect())
    assert (
        violation_counts["gender_conflict"]
        == violation_counts["fact_extra_rows"] + 1
        == fanout_count
    )


def test_views_distribute_hot_lookup_key_across_tasks(
    spark, configure, cataloged, odd, spread
):
    hot_key_layer = make_bronze_layer(
        spark, crm_cust_info=[(99, "H")], crm_sales_details=[("A", "P-1", 99)]
    )
    raw_layer = with_appended_rows(
        odd.bronze,
        crm_cust_info=hot_key_layer.customers,
        crm_sales_details=hot_key_layer.sales,
        erp_cust_az12=spark.range(160).selectExpr(
            "'H'", "date_from_unix_date(int(id))", "'F'"
        ),
        erp_loc_a101=spark.range(120).selectExpr("'h '", "concat('Land ', id % 40)"),
    )
    load_silver(cataloged, AS_OF, LOADED_AT, raw_layer)
    configure({SPANS_CONFIG_KEY: 200})
    publish_views(cataloged)
    silver = cataloged.read_silver()
    dimensions = gold.build_dimensions(silver)
    expected_dfs = dimensions._asdict() | {
        "fact_sales": gold.fact_sales(silver.sales, dimensions)
    }
    for name, schema in schemas.GOLD.items():
        view_df = spark.table(cataloged.catalog_name("gold", name))
        assert view_df.dtypes == list(schema.items())
        assert spread(view_df.toArrow) == to_multiset(expected_dfs[name])
