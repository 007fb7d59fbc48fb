"""Check each named query against its reference SQL and its plans for unscalable operators."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from starmart.catalog import QUERIES
from starmart.operators.skew import ROWS_PER_TASK_SETTING
from starmart.plain_sql import has_plain_sql, plain_sql
from tests.support import to_multiset, get_physical_plan, run_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
# Together, these queries cover every code path that handles hot keys separately.
SALTED_QUERIES = [
    "flat_sales",
    "sales_cube",
    "gold_quality_report",
    "rank_customer_records",
    "compare_product_end_dates",
    "stream_fact_sales",
    "stream_product_versions",
    "warehouse_full_refresh",
]

UNSCALABLE_OPERATOR_PATTERN = re.compile("CartesianProduct|NestedLoopJoin|EvalPython")
GLOBAL_WINDOW_PATTERN = re.compile(
    r"windowspecdefinition\(((?!span#)[^,]* (ASC|DESC) |specifiedwindowframe)"
)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


def assert_matches_reference_sql(result_df, name, data_dir):
    actual = result_df.toArrow()
    expected = run_reference_sql(plain_sql(name), data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
    return len(actual)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_snapshot_matches_sql_with_scalable_plans(
    spark, sample_dir, written_plans, name
):
    result_df = QUERIES[name](spark, sample_dir)
    for plan in [*written_plans, get_physical_plan(result_df)]:
        assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
        assert not GLOBAL_WINDOW_PATTERN.search(plan)
    assert assert_matches_reference_sql(result_df, name, sample_dir) > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_snapshot_matches_sql(spark, odd_dir, name):
    assert_matches_reference_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", SALTED_QUERIES)
def test_edge_case_snapshot_matches_sql_when_most_keys_are_hot(
    spark, configure, odd_dir, name
):
    configure({ROWS_PER_TASK_SETTING: 1, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_reference_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_empty_snapshot_matches_sql(spark, empty_dir, name):
    assert_matches_reference_sql(QUERIES[name](spark, empty_dir), name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_estimates_and_models_handle_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir, written_plans, name
):
    result_df = QUERIES[name](spark, odd_dir)
    for plan in [*written_plans, get_physical_plan(result_df)]:
        assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
        assert not GLOBAL_WINDOW_PATTERN.search(plan)
    assert to_multiset(result_df)
    empty_df = QUERIES[name](spark, empty_dir)
    assert empty_df.dtypes == result_df.dtypes
    assert not to_multiset(empty_df)


def test_global_window_pattern_detects_unpartitioned_windows(spark):
    for window_expr in ("rank() OVER (ORDER BY id)", "sum(id) OVER ()"):
        assert GLOBAL_WINDOW_PATTERN.search(
            get_physical_plan(spark.range(3).selectExpr(window_expr))
        )
