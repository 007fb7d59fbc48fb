"""Entry points for running checks and profiles on the warehouse or snapshot in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from starmart.datasets import open_bronze, open_dataset, open_silver
from starmart.plans.gold import CURRENT_PRODUCTS
from starmart.quality import checks, gate, profiles, suites
from starmart.quality.relationships import key_coverage
from starmart.scratch import scratch_folder
from starmart.warehouse.layers import create_temp_warehouse


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of findings for each of the fifteen bronze and silver checks."""
    suite = suites.source_checks(*open_dataset(spark, data_dir))
    return suites.run_checks(suite, scratch_folder(spark, "findings"))


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of findings for each of the seven star schema join checks."""
    suite = suites.gold_checks(open_silver(spark, data_dir))
    return suites.run_checks(suite, scratch_folder(spark, "findings"))


def quarantine_bad_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned order lines the quality gate excludes from gold, with all their reasons."""
    warehouse = create_temp_warehouse(spark)
    gate.gate_sales(warehouse, open_silver(spark, data_dir))
    return gate.quarantined_sales(warehouse).read()


def check_duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer ids in the raw extract."""
    return checks.duplicate_customer_ids(open_bronze(spark, data_dir).customers)


def check_missing_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw customer records with a null first name."""
    return checks.missing_first_names(open_bronze(spark, data_dir).customers)


def check_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate or null product version ids."""
    return checks.invalid_product_ids(open_bronze(spark, data_dir).products)


def check_product_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product versions with a negative or null cost."""
    return checks.invalid_product_costs(open_bronze(spark, data_dir).products)


def check_validity_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw product versions whose end date is before their start date."""
    return checks.inverted_validity(open_bronze(spark, data_dir).products)


def check_rebuilt_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned product versions that are never valid because another starts the same day."""
    return checks.inverted_validity(open_silver(spark, data_dir).products)


def check_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw names, keys and category labels with leading or trailing spaces."""
    return checks.padded_values(open_bronze(spark, data_dir))


def check_birthdates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze and silver birth dates that are implausibly old or in the future."""
    return checks.implausible_birthdates(*open_dataset(spark, data_dir))


def check_sales_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order lines with no matching product version."""
    bronze, silver, _ = open_dataset(spark, data_dir)
    return checks.sales_without_product(bronze.sales, silver.products)


def check_sales_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order lines with no matching CRM customer."""
    bronze, silver, _ = open_dataset(spark, data_dir)
    return checks.sales_without_customer(bronze.sales, silver.customer_ids)


def check_erp_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP demographics keys with no matching cleaned customer."""
    bronze, silver, _ = open_dataset(spark, data_dir)
    return checks.demographics_without_customer(bronze.demographics, silver.customers)


def check_unused_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category ids that no product version references."""
    bronze, silver, _ = open_dataset(spark, data_dir)
    return checks.unused_categories(bronze.categories, silver.products)


def check_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product category ids missing from the lookup, with affected version counts."""
    silver = open_silver(spark, data_dir)
    return checks.missing_categories(silver.products, silver.categories)


def check_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw order lines, which may double-count revenue."""
    return checks.repeated_lines(open_bronze(spark, data_dir).sales)


def check_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose cleaned lines conflict on order number spelling, customer or dates."""
    return checks.conflicting_orders(open_silver(spark, data_dir).sales)


def check_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order lines whose order date is zero, negative or too short."""
    return checks.short_order_dates(open_bronze(spark, data_dir).sales)


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines whose order date is after the ship or due date, compared as integers."""
    return checks.misordered_dates(open_bronze(spark, data_dir).sales)


def check_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order lines with a negative or null measure, and their repaired values."""
    return checks.bad_measures(open_bronze(spark, data_dir).sales)


def check_amount_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned order lines whose amount is still negative or not quantity times price."""
    return checks.inconsistent_amounts(open_silver(spark, data_dir).sales)


def check_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines priced over five times, or under a fifth of, their product's median."""
    return checks.price_outliers(open_bronze(spark, data_dir).sales)


def check_customer_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that fan out to multiple dimension rows in the ERP lookup joins."""
    return checks.customer_fanout(open_silver(spark, data_dir))


def check_product_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product numbers that appear on multiple dimension rows."""
    return checks.product_fanout(CURRENT_PRODUCTS.rows(open_silver(spark, data_dir)))


def profile_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for code, key and label columns, before and after cleaning."""
    bronze, silver, _ = open_dataset(spark, data_dir)
    return profiles.domains(bronze, silver)


def profile_unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return codes that decode to ``n/a``, as candidates to add to the code mappings."""
    return profiles.unmapped_codes(open_bronze(spark, data_dir))


def profile_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact matches, normalized matches and orphans for each foreign key in silver."""
    return key_coverage(open_silver(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, range and max string length for every raw column."""
    return profiles.columns(open_bronze(spark, data_dir))


def profile_gender_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each CRM and ERP gender combination, with its resolved value in the dimension."""
    return profiles.gender_combinations(open_silver(spark, data_dir))


def list_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cleaned countries in ascending order, to help spot unmapped spellings."""
    return profiles.countries(open_silver(spark, data_dir).locations)


def rank_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw records of each customer id. Deduplication keeps the first."""
    return profiles.ranked_customer_records(open_bronze(spark, data_dir).customers)


def preview_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated raw customer records, before any other cleaning."""
    return profiles.deduplicate_customer_records(open_bronze(spark, data_dir).customers)


def compare_product_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product version's source end date and the one derived from the next version."""
    return profiles.product_end_dates(open_bronze(spark, data_dir).products)


def map_erp_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crosswalk from both ERP tables' raw keys to CRM customer numbers."""
    return profiles.erp_key_crosswalk(open_bronze(spark, data_dir))
