"""Bronze-to-silver cleaning. Each table depends on one bronze table and never on the current time."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import int_to_date, null_if_future, timestamp_literal
from starmart.functions.measures import repair_amount, repair_price
from starmart.functions.text import (
    decode,
    normalize_key,
    remove_separator,
    standardize,
    strip_prefix,
)
from starmart.layer import Layer
from starmart.operators.intervals import add_end_date
from starmart.operators.ordering import SortOrder, first_per_key

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "US": "United States",
    "USA": "United States",
    "UNITED STATES": "United States",
    "DE": "Germany",
}
ERP_KEY_PREFIX = "NAS"

# The sources don't order records with the same date, so the other raw columns break ties.
CUSTOMER_ATTRIBUTES = (
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
)
VERSION_TIEBREAK = ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt")


def customer_ids(customers: DataFrame) -> DataFrame:
    """Return the distinct non-null customer ids as ``customer_id``."""
    return customers.select(F.col("cst_id").alias("customer_id")).dropna().distinct()


def latest_record_order() -> SortOrder:
    """Return the sort order that puts a customer's latest raw record first."""
    return [F.desc_nulls_last("cst_create_date"), *CUSTOMER_ATTRIBUTES]


def latest_customer_records(raw: DataFrame) -> DataFrame:
    """Return the latest raw record for each customer id, dropping records with a null id."""
    return first_per_key(
        raw.filter(F.col("cst_id").isNotNull()), ["cst_id"], latest_record_order()
    )


def tidy_customers(records: DataFrame) -> DataFrame:
    """Trim the names and decode marital status and gender."""
    return records.withColumns(
        {
            "cst_firstname": F.trim("cst_firstname"),
            "cst_lastname": F.trim("cst_lastname"),
            "cst_marital_status": decode("cst_marital_status", MARITAL_STATUSES),
            "cst_gndr": decode("cst_gndr", CRM_GENDERS),
        }
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Deduplicate customers by id and standardize their attributes."""
    return tidy_customers(latest_customer_records(raw))


def extract_category_id(raw_key: Column | str) -> Column:
    """Extract the category id from a raw product key: ``KI-PT-VP-1`` gives ``KI_PT``."""
    return F.translate(F.substring(raw_key, 1, 5), "-", "_")


def extract_product_number(raw_key: Column | str) -> Column:
    """Extract the product number from a raw product key: ``KI-PT-VP-1`` gives ``VP-1``."""
    return F.substr(raw_key, F.lit(7))


def add_product_end_dates(raw: DataFrame) -> DataFrame:
    """Derive ``valid_to`` from the next version's start date. Source end dates are unreliable."""
    return add_end_date(
        raw, normalize_key("prd_key"), "prd_start_dt", VERSION_TIEBREAK, "valid_to"
    )


def standardize_products(versions: DataFrame) -> DataFrame:
    """Split the key, fill null costs and decode the product line. Requires ``valid_to``."""
    return versions.withColumns(
        {
            "cat_id": extract_category_id("prd_key"),
            "prd_key": extract_product_number("prd_key"),
            "prd_cost": F.coalesce("prd_cost", F.lit(0)),
            "prd_line": decode("prd_line", PRODUCT_LINES),
            "prd_start_dt": F.col("prd_start_dt").cast("date"),
            "prd_end_dt": F.col("valid_to"),
        }
    ).select(*schemas.CLEANED[schemas.PRODUCTS])


def clean_products(raw: DataFrame) -> DataFrame:
    """Standardize every product version and rebuild its validity interval."""
    return standardize_products(add_product_end_dates(raw))


def repaired_measures() -> dict[str, Column]:
    """Return the repaired amount and price. Both read the raw values, so apply them in one step."""
    measures = [F.col(name) for name in schemas.SALES_MEASURES]
    return {"sls_sales": repair_amount(*measures), "sls_price": repair_price(*measures)}


def clean_sales(raw: DataFrame) -> DataFrame:
    """Parse the dates and repair the measures of every order line. Other columns pass through."""
    dates = {name: int_to_date(name) for name in schemas.SALES_DATES}
    return raw.withColumns(dates | repaired_measures())


def demographics_key() -> Column:
    """Extract the CRM customer number from the raw demographics key."""
    return strip_prefix(F.col("cid"), ERP_KEY_PREFIX)


def location_key() -> Column:
    """Extract the CRM customer number from the raw location key."""
    return remove_separator("cid", "-")


def clean_demographics(raw: DataFrame, as_of: date) -> DataFrame:
    """Convert keys to the CRM format, null out birth dates after ``as_of`` and decode gender."""
    return raw.withColumns(
        {
            "cid": demographics_key(),
            "bdate": null_if_future(F.col("bdate"), as_of),
            "gen": decode("gen", ERP_GENDERS),
        }
    )


def clean_locations(raw: DataFrame) -> DataFrame:
    """Convert keys to the CRM format and standardize country names."""
    return raw.withColumns(
        {"cid": location_key(), "cntry": standardize(F.col("cntry"), COUNTRIES)}
    )


def clean_table(table_name: str, raw: DataFrame, as_of: date) -> DataFrame:
    """Clean the named bronze table. Categories need no cleaning."""
    cleaners = {
        schemas.CUSTOMERS: clean_customers,
        schemas.PRODUCTS: clean_products,
        schemas.SALES: clean_sales,
        schemas.DEMOGRAPHICS: lambda df: clean_demographics(df, as_of),
        schemas.LOCATIONS: clean_locations,
        schemas.CATEGORIES: lambda df: df,
    }
    return cleaners[table_name](raw)


class CleanedLayer(Layer):
    """A silver layer computed from ``bronze``. It is not persisted and has no load timestamps."""

    def __init__(self, bronze: Layer, as_of: date):
        super().__init__(
            lambda table_name: clean_table(table_name, bronze[table_name], as_of)
        )
        self._bronze = bronze

    @property
    def customer_ids(self) -> DataFrame:
        """Return the ids directly from bronze, since deduplication preserves every id."""
        return self._bronze.customer_ids


def add_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load timestamp to every row."""
    return df.withColumn(schemas.LOAD_TIME_COLUMN, timestamp_literal(load_time))
