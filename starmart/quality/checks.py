"""Data quality checks for bronze and silver. Each returns its failing rows; empty means it passed."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.concurrency import run_concurrently
from starmart.functions.dates import date_literal, int_to_date
from starmart.functions.predicates import is_negative_or_null, concat_matching_names
from starmart.functions.text import UNKNOWN, is_padded, normalize_key, padded_side
from starmart.layer import Layer
from starmart.operators.frames import add_literal_columns, union_all
from starmart.operators.joins import key_counts, orphans, with_match_count
from starmart.operators.profiling import count_by, duplicate_keys, value_counts
from starmart.operators.quantiles import cumulative_histogram, median
from starmart.plans import silver as rules
from starmart.plans.fanout import multiplied_customers
from starmart.scratch import materialize

EARLIEST_BIRTHDATE = date(1924, 1, 1)
OUTLIER_FACTOR = 5
ORDER_HEADER = ("sls_ord_num", "sls_cust_id", "sls_order_dt", "sls_due_dt")

PADDING_CHECK_COLUMNS = {
    schemas.CUSTOMERS: ("cst_firstname", "cst_lastname"),
    schemas.PRODUCTS: ("prd_nm",),
    schemas.SALES: ("sls_ord_num", "sls_prd_key"),
    schemas.CATEGORIES: tuple(schemas.BRONZE[schemas.CATEGORIES]),
}


def has_short_order_date() -> Column:
    """True if the raw order date is zero, negative or shorter than eight digits."""
    return F.col("sls_order_dt") < 10_000_000


def has_misordered_dates() -> Column:
    """True if the order date is after the ship or due date. Works on raw and cleaned lines."""
    order_date, ship_date, due_date = map(F.col, schemas.SALES_DATES)
    return (order_date > ship_date) | (order_date > due_date)


def has_bad_measure() -> Column:
    """True if the amount, quantity or price is negative or null."""
    invalid_amount, invalid_quantity, invalid_price = map(
        is_negative_or_null, schemas.SALES_MEASURES
    )
    return invalid_amount | invalid_quantity | invalid_price


def has_inconsistent_amount() -> Column:
    """True if the amount is negative or differs from quantity times price (not null-safe)."""
    amount, quantity, price = map(F.col, schemas.SALES_MEASURES)
    return (amount < 0) | (amount != quantity.cast("bigint") * price)


def duplicate_customer_ids(raw_customers: DataFrame) -> DataFrame:
    """Return duplicate customer ids. Null ids are grouped together."""
    return duplicate_keys(raw_customers, "cst_id")


def missing_first_names(raw_customers: DataFrame) -> DataFrame:
    """Return customer records whose first name is null."""
    return raw_customers.filter(F.col("cst_firstname").isNull())


def invalid_product_ids(products: DataFrame) -> DataFrame:
    """Return duplicate or null product version ids, which violate the primary key."""
    return duplicate_keys(products, "prd_id", flag_null=True)


def invalid_product_costs(products: DataFrame) -> DataFrame:
    """Return product versions whose cost is negative or null."""
    return products.filter(is_negative_or_null("prd_cost"))


def inverted_validity(products: DataFrame) -> DataFrame:
    """Return product versions whose end date is before their start date."""
    return products.filter(F.col("prd_end_dt") < F.col("prd_start_dt"))


def padded_values(bronze: Layer) -> DataFrame:
    """Return space-padded names, keys and labels, with the padded ``side`` and row count."""
    counts = union_all(
        add_literal_columns(
            value_counts(bronze[table_name], columns), table_name=table_name
        )
        for table_name, columns in PADDING_CHECK_COLUMNS.items()
    )
    value = F.col("value")
    return counts.filter(is_padded(value)).select(
        "table_name",
        "column_name",
        value,
        padded_side(value).alias("side"),
        "row_count",
    )


def implausible_birthdates(bronze: Layer, silver: Layer, as_of: date) -> DataFrame:
    """Return bronze and silver birth dates before ``EARLIEST_BIRTHDATE`` or after ``as_of``."""
    birthdate = F.col("bdate")
    is_too_old = birthdate < date_literal(EARLIEST_BIRTHDATE)
    is_future = birthdate > date_literal(as_of)
    birthdates = union_all(
        add_literal_columns(layer.demographics.select("bdate"), layer=layer_name)
        for layer_name, layer in (("bronze", bronze), ("silver", silver))
    )
    problem = F.when(is_too_old, "too_old").otherwise("future")
    invalid_rows = birthdates.filter(is_too_old | is_future).withColumn(
        "problem", problem
    )
    return count_by(invalid_rows, "layer", "bdate", "problem")


def sales_without_product(sales: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Return order lines whose product number matches no product version (null-aware)."""
    return orphans(
        sales, normalize_key("sls_prd_key"), silver_products, normalize_key("prd_key")
    )


def sales_without_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return order lines with no matching customer. Customers with a null id are ignored."""
    customers_with_id = customers.filter(F.col("cst_id").isNotNull())
    return orphans(sales, F.col("sls_cust_id"), customers_with_id, F.col("cst_id"))


def demographics_without_customer(
    raw_demographics: DataFrame, silver_customers: DataFrame
) -> DataFrame:
    """Return ERP keys, raw and cleaned, that match no customer number (null-aware)."""
    erp_keys = raw_demographics.select("cid", rules.demographics_key().alias("cid_new"))
    return orphans(
        erp_keys, normalize_key("cid_new"), silver_customers, normalize_key("cst_key")
    )


def unused_categories(categories: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Return unnormalized category ids that no product version references (null-aware)."""
    category_ids = categories.select("id").distinct()
    return orphans(
        category_ids, normalize_key("id"), silver_products, normalize_key("cat_id")
    )


def missing_categories(silver_products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return normalized category ids used by product versions but missing from the lookup."""
    category_counts = count_by(
        silver_products.withColumn("category_id", normalize_key("cat_id")),
        "category_id",
    )
    category_id = F.col("category_id")
    return orphans(
        category_counts.dropna(),
        category_id,
        categories,
        normalize_key("id"),
        null_aware=False,
    )


def repeated_lines(raw_sales: DataFrame) -> DataFrame:
    """Return order lines duplicated across all columns. Silver does not deduplicate them."""
    return count_by(raw_sales, *raw_sales.columns).filter(F.col("row_count") > 1)


def conflicting_orders(silver_sales: DataFrame) -> DataFrame:
    """Return orders whose lines have conflicting header values, with the affected column names.

    Null counts as a distinct value: a null customer id conflicts with a non-null one.
    """
    conflict_conditions = {
        name: (F.min(name) < F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in ORDER_HEADER
    }
    return (
        silver_sales.filter(F.col("sls_ord_num").isNotNull())
        .groupBy(normalize_key("sls_ord_num").alias("order_number"))
        .agg(
            F.count("*").alias("line_count"),
            concat_matching_names(conflict_conditions).alias("conflicts"),
        )
        .filter(F.col("conflicts").isNotNull())
    )


def short_order_dates(raw_sales: DataFrame) -> DataFrame:
    """Return lines whose order date is too short, with its raw (0 as null) and parsed values."""
    return raw_sales.filter(has_short_order_date()).select(
        "sls_ord_num",
        "sls_prd_key",
        F.nullif("sls_order_dt", F.lit(0)).alias("raw_order_dt"),
        int_to_date("sls_order_dt").alias("parsed_order_dt"),
    )


def misordered_dates(sales: DataFrame) -> DataFrame:
    """Return order lines whose order date is after their ship or due date."""
    return sales.filter(has_misordered_dates())


def bad_measures(raw_sales: DataFrame) -> DataFrame:
    """Return order lines with a negative or null measure, along with the repaired values."""
    repaired_columns = [
        value.alias(f"{name}_new") for name, value in rules.repaired_measures().items()
    ]
    return raw_sales.filter(has_bad_measure()).select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_quantity",
        "sls_price",
        "sls_sales",
        *repaired_columns,
    )


def inconsistent_amounts(silver_sales: DataFrame) -> DataFrame:
    """Return cleaned order lines whose amount is still negative or inconsistent after repair."""
    return silver_sales.filter(has_inconsistent_amount()).select(
        *schemas.CLEANED[schemas.SALES]
    )


def price_outliers(raw_sales: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their product's exact median.

    The amount repair accepts any positive price, so these would silently inflate revenue.
    """
    price = F.col("sls_price")
    priced_lines = raw_sales.filter(
        F.col("sls_prd_key").isNotNull() & (price > 0)
    ).select(
        "sls_ord_num",
        "sls_prd_key",
        price,
        normalize_key("sls_prd_key").alias("product"),
    )
    medians = (
        cumulative_histogram(priced_lines, "product", "sls_price")
        .groupBy("product")
        .agg(median("sls_price").alias("median_price"))
    )
    price_double = price.cast("double")
    median_price = F.col("median_price")
    return (
        priced_lines.join(materialize(medians), "product")
        .filter(
            (price_double > median_price * factor)
            | (price_double * factor < median_price)
        )
        .drop("product")
    )


def customer_fanout(silver: Layer) -> DataFrame:
    """Return customers that fan out to multiple dimension rows because of duplicate ERP keys."""
    return multiplied_customers(silver).select(
        "cst_id", F.col("copies").alias("row_count")
    )


def product_fanout(current_products: DataFrame, max_count: int = 1) -> DataFrame:
    """Return product numbers on over ``max_count`` dimension rows, which fan out sales joins."""
    product_numbers = current_products.select(
        normalize_key("product_number").alias("product_number")
    )
    duplicates = duplicate_keys(product_numbers, "product_number", max_count)
    return duplicates.withColumn("over_two", F.col("row_count") > 2)


def gender_conflicts(gender_sources: DataFrame) -> DataFrame:
    """Return ``gender_sources`` rows where the CRM and ERP genders are both known and differ."""
    crm_gender = F.col("crm_gender")
    erp_gender = F.col("erp_gender")
    return gender_sources.filter(
        (crm_gender != erp_gender) & (crm_gender != UNKNOWN) & (erp_gender != UNKNOWN)
    )


def products_without_category(current_products: DataFrame) -> DataFrame:
    """Return product dimension rows whose category is null after the lookup."""
    products = current_products.filter(F.col("category").isNull())
    return products.select("product_id", "product_number", "category_id")


def with_dimension_match_counts(
    sales: DataFrame, product_numbers: DataFrame, customer_ids: DataFrame
) -> DataFrame:
    """Add each order line's dimension match counts as ``products`` and ``customers``.

    The first column of each lookup must be its join key, which may contain duplicates.
    """
    product_number = normalize_key(product_numbers.columns[0])
    customer_id = F.col(customer_ids.columns[0])
    product_counts, customer_counts = run_concurrently(
        sales.sparkSession,
        lambda: key_counts(product_numbers, product_number, "products"),
        lambda: key_counts(customer_ids, customer_id, "customers"),
    )
    lines = with_match_count(sales, normalize_key("sls_prd_key"), product_counts)
    return with_match_count(lines, F.col("sls_cust_id"), customer_counts)


def unmatched_or_ambiguous_sales_keys(sales_with_counts: DataFrame) -> DataFrame:
    """Return key pairs without exactly one match in each dimension, with their ``lines`` count."""
    return (
        sales_with_counts.filter("products != 1 OR customers != 1")
        .groupBy("sls_prd_key", "sls_cust_id", "products", "customers")
        .agg(F.count("*").alias("lines"))
    )
