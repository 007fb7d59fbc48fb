"""Run a suite of checks as one job on a consistent snapshot and persist the findings."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.concurrency import run_concurrently, run_once
from starmart.functions.measures import total
from starmart.functions.text import is_padded
from starmart.layer import Layer
from starmart.operators.skew import COPIES_COLUMN
from starmart.plans.gold import CURRENT_PRODUCTS
from starmart.quality import checks
from starmart.quality.profiles import gender_sources
from starmart.scratch import materialize, observe_metrics
from starmart.sources.folders import Folder
from starmart.sources.tables import Table

CheckSuite = dict[str, Callable[[], DataFrame]]

OCCURRENCES_COLUMN = "occurrences"


def run_checks(suite: CheckSuite, findings_folder: Folder) -> DataFrame:
    """Write each check's failing rows to a table under ``findings_folder`` and return the counts.

    Each row is weighted by its ``occurrences`` column if present, and otherwise counts once.
    """

    def run_check(check_name: str) -> int:
        failing_rows = suite[check_name]()
        count_expr = (
            total(OCCURRENCES_COLUMN)
            if OCCURRENCES_COLUMN in failing_rows.columns
            else F.count("*")
        )
        observed_df, observation = observe_metrics(failing_rows, findings=count_expr)
        Table(findings_folder / check_name, dict(failing_rows.dtypes)).replace(
            observed_df
        )
        return observation.get["findings"]

    spark = findings_folder.spark
    counts = run_concurrently(
        spark, *[partial(run_check, check_name) for check_name in suite]
    )
    values_sql = ", ".join(
        f"('{check_name}', {count}L)" for check_name, count in zip(suite, counts)
    )
    return spark.sql(
        f"SELECT *, findings = 0 AS passed FROM VALUES {values_sql} AS results(check_name, findings)"
    )


def _suspect_lines(raw_sales: DataFrame, silver: Layer) -> DataFrame:
    """Prefilter raw sales to lines that may fail a check, scanning the largest table only once."""
    lines = checks.with_dimension_match_counts(
        raw_sales, silver.products.select("prd_key"), silver.customer_ids
    )
    failure_conditions = [
        F.expr("products = 0 OR customers = 0"),
        *[
            is_padded(F.col(name))
            for name in checks.PADDING_CHECK_COLUMNS[schemas.SALES]
        ],
        checks.has_short_order_date(),
        checks.has_misordered_dates(),
        checks.has_bad_measure(),
    ]
    return materialize(
        lines.filter(reduce(or_, failure_conditions)).select(*raw_sales.columns)
    )


def source_checks(bronze: Layer, silver: Layer, as_of: date) -> CheckSuite:
    """Build the check suite for the raw extracts and the cleaned tables.

    The whole suite scans the raw sales once and the cleaned sales once.
    """
    get_suspect_lines = run_once(lambda: _suspect_lines(bronze.sales, silver))
    filtered_bronze = Layer(
        lambda name: get_suspect_lines() if name == schemas.SALES else bronze[name]
    )
    return {
        "check_duplicate_customer_ids": lambda: checks.duplicate_customer_ids(
            bronze.customers
        ),
        "check_product_ids": lambda: checks.invalid_product_ids(bronze.products),
        "check_missing_first_names": lambda: checks.missing_first_names(
            bronze.customers
        ),
        "check_whitespace": lambda: checks.padded_values(filtered_bronze),
        "check_product_cost": lambda: checks.invalid_product_costs(bronze.products),
        "check_validity_order": lambda: checks.inverted_validity(bronze.products),
        "check_birthdates": lambda: checks.implausible_birthdates(
            bronze, silver, as_of
        ),
        "check_sales_products": lambda: checks.sales_without_product(
            get_suspect_lines(), silver.products
        ),
        "check_sales_customers": lambda: checks.sales_without_customer(
            get_suspect_lines(), silver.customer_ids
        ),
        "check_erp_customers": lambda: checks.demographics_without_customer(
            bronze.demographics, silver.customers
        ),
        "check_unused_categories": lambda: checks.unused_categories(
            bronze.categories, silver.products
        ),
        "check_order_dates": lambda: checks.short_order_dates(get_suspect_lines()),
        "check_date_order": lambda: checks.misordered_dates(get_suspect_lines()),
        "check_measures": lambda: checks.bad_measures(get_suspect_lines()),
        "check_amount_identity": lambda: checks.inconsistent_amounts(silver.sales),
    }


def gold_checks(silver: Layer) -> CheckSuite:
    """Build the check suite for star schema joins: fan-out, source conflicts and unmatched keys."""
    # All seven checks share one join per dimension and a single scan of the sales.
    product_columns = ["product_id", "product_number", "category_id", "category"]
    customers, products = run_concurrently(
        silver.sales.sparkSession,
        lambda: materialize(gender_sources(silver)),
        lambda: materialize(CURRENT_PRODUCTS.only(*product_columns).rows(silver)),
    )
    lines = checks.with_dimension_match_counts(
        silver.sales,
        products.select("product_number"),
        customers.select("cst_id", COPIES_COLUMN),
    )
    invalid_keys = materialize(checks.unmatched_or_ambiguous_sales_keys(lines))
    fact_row_count = F.expr("lines * greatest(products, 1) * greatest(customers, 1)")

    def get_fact_findings(
        condition: str, count_expr: Column = fact_row_count
    ) -> DataFrame:
        failing_keys = invalid_keys.filter(condition)
        return failing_keys.select(
            "sls_prd_key", "sls_cust_id", count_expr.alias(OCCURRENCES_COLUMN)
        )

    rows_per_customer = customers.groupBy("cst_id").agg(
        F.sum(COPIES_COLUMN).alias("row_count")
    )
    conflicts = checks.gender_conflicts(customers)
    return {
        "customer_fanout": lambda: rows_per_customer.filter("row_count > 1"),
        "product_fanout": lambda: checks.product_fanout(products),
        "gender_conflict": lambda: conflicts.withColumnRenamed(
            COPIES_COLUMN, OCCURRENCES_COLUMN
        ),
        "product_without_category": lambda: checks.products_without_category(products),
        "fact_without_product": lambda: get_fact_findings("products = 0"),
        "fact_without_customer": lambda: get_fact_findings("customers = 0"),
        "fact_extra_rows": lambda: get_fact_findings(
            "products > 1 OR customers > 1", fact_row_count - F.col("lines")
        ),
    }
