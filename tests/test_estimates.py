"""Validate approximate aggregations and sampling against exact counts."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.reports import queries
from starmart.warehouse.queries import sample_customer_subset
from starmart.warehouse.sampling import copy_customer_sample, is_sampled
from tests.support import to_multiset, run_reference_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    lines_by_period = defaultdict(list)
    lines_sql = "SELECT order_month, buyer, order_number FROM {order_lines} WHERE day IS NOT NULL"
    for month, *keys in to_multiset(run_reference_sql(lines_sql, data_dir)).elements():
        for period in (
            ("month", month),
            ("year", month.replace(month=1)),
            ("all", None),
        ):
            lines_by_period[period].append(keys)
    estimates = queries.approx_distinct_buyers(spark, data_dir).collect()
    line_counts = [(*period, len(lines)) for period, lines in lines_by_period.items()]
    assert to_multiset([row[:3] for row in estimates]) == to_multiset(line_counts)
    for row in estimates:
        for estimate, values in zip(row[3:], zip(*lines_by_period[row[:2]])):
            exact_count = len(set(values) - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    orders_sql = """
        SELECT year(min(day)) AS year, ifnull(sum(amount), 0)::BIGINT FROM {order_lines}
        WHERE order_number IS NOT NULL GROUP BY order_number HAVING year IS NOT NULL"""
    values_by_year = defaultdict(list)
    for year, value in to_multiset(run_reference_sql(orders_sql, data_dir)).elements():
        values_by_year[year].append(value)
    estimates = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert (
        len({row[:2] for row in estimates}) == len(estimates) == 5 * len(values_by_year)
    )
    for year, percentile, count, estimate in estimates:
        assert count == len(values_by_year[year]) and estimate in values_by_year[year]
        assert (
            100 * sum(value < estimate for value in values_by_year[year])
            <= (percentile + 0.5) * count
        )
        assert (
            100 * sum(value <= estimate for value in values_by_year[year])
            >= (percentile - 0.5) * count
        )


def test_detects_all_hot_keys_with_counts_within_tolerance(spark, data_dir):
    counts_sql = """
        SELECT name, value, count(*), (sum(count(*)) OVER (PARTITION BY name))::BIGINT
        FROM (SELECT buyer::VARCHAR AS sls_cust_id, product AS sls_prd_key FROM {order_lines})
        UNPIVOT (value FOR name IN (sls_cust_id, sls_prd_key)) GROUP BY 1, 2"""
    hot_keys = {
        row[:2]: row for row in queries.approx_hot_keys(spark, data_dir).collect()
    }
    assert hot_keys
    for name, value, count, total_lines in to_multiset(
        run_reference_sql(counts_sql, data_dir)
    ):
        row = hot_keys.pop((name, value), None)
        if row is None:
            assert count < 0.01 * total_lines
        else:
            assert count >= 0.009 * total_lines and row.total_lines == total_lines
            assert abs(row.line_count - count) <= 0.001 * total_lines
    assert not hot_keys


def test_samples_about_ten_percent_across_id_ranges(spark):
    for start, step in ((0, 1), (4_500_000_000, 10), (-(2**40), 1024)):
        sampled_df = spark.range(start, start + 10_000 * step, step).filter(
            is_sampled(F.col("id"))
        )
        assert abs(sampled_df.count() - 1000) <= 121


def test_customer_sample_has_complete_counts_and_is_deterministic(spark, data_dir):
    all_customers_sql = """
        SELECT cst_id, count(*), (SELECT count(*) FROM crm_sales_details WHERE sls_cust_id = cst_id)
        FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY 1"""
    sample = to_multiset(sample_customer_subset(spark, data_dir))
    assert sample and sample < to_multiset(
        run_reference_sql(all_customers_sql, data_dir)
    )
    assert sample == to_multiset(sample_customer_subset(spark, data_dir))


def test_full_sample_copies_all_known_customer_rows_unchanged(warehouse, odd, odd_dir):
    copy_customer_sample(odd.bronze, warehouse, share=1.0)
    reference_queries = {
        schemas.CUSTOMERS: "FROM crm_cust_info WHERE cst_id IS NOT NULL",
        schemas.SALES: "FROM crm_sales_details SEMI JOIN crm_cust_info ON cst_id = sls_cust_id",
    }
    for name, statement in reference_queries.items():
        assert to_multiset(warehouse.bronze[name].read()) == to_multiset(
            run_reference_sql(statement, odd_dir)
        )
