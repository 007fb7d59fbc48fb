"""Data profiles and previews of the cleaning rules' output."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import UNKNOWN, decode, normalize_key
from starmart.layer import Layer
from starmart.operators.frames import add_literal_columns, union_all
from starmart.operators.ordering import (
    first_per_key,
    lead_within,
    number_rows,
    number_within,
)
from starmart.operators.profiling import column_statistics, value_counts
from starmart.operators.skew import COPIES_COLUMN
from starmart.plans import gold
from starmart.plans import silver as rules

# Code, key and label columns whose distinct values are profiled.
DOMAIN_COLUMNS = {
    "bronze": {
        schemas.CUSTOMERS: ("cst_gndr", "cst_marital_status"),
        schemas.PRODUCTS: ("prd_line",),
        schemas.DEMOGRAPHICS: ("gen",),
        schemas.LOCATIONS: ("cid", "cntry"),
        schemas.CATEGORIES: tuple(schemas.BRONZE[schemas.CATEGORIES]),
    },
    "silver": {schemas.DEMOGRAPHICS: ("gen",), schemas.LOCATIONS: ("cid", "cntry")},
}

# Raw columns that are decoded in silver, with their code-to-label mappings.
CODE_MAPPINGS = {
    schemas.CUSTOMERS: {
        "cst_marital_status": rules.MARITAL_STATUSES,
        "cst_gndr": rules.CRM_GENDERS,
    },
    schemas.PRODUCTS: {"prd_line": rules.PRODUCT_LINES},
    schemas.DEMOGRAPHICS: {"gen": rules.ERP_GENDERS},
}


def preview_rows(df: DataFrame, key: str, values: Collection) -> DataFrame:
    """Return rows whose ``key`` is in ``values``. Strings are normalized like warehouse keys."""
    key_type = dict(df.dtypes)[key]
    key_literals = [F.lit(value).cast(key_type) for value in values]
    if key_type == "string":
        return df.filter(
            normalize_key(key).isin([normalize_key(value) for value in key_literals])
        )
    return df.filter(F.col(key).isin(key_literals))


def domains(bronze: Layer, silver: Layer) -> DataFrame:
    """Return value counts for ``DOMAIN_COLUMNS``, without normalizing spelling variants."""
    layers = {"bronze": bronze, "silver": silver}
    return union_all(
        add_literal_columns(
            value_counts(layers[layer][table_name], column_names),
            layer=layer,
            table_name=table_name,
        )
        for layer, tables in DOMAIN_COLUMNS.items()
        for table_name, column_names in tables.items()
    )


def unmapped_codes(bronze: Layer) -> DataFrame:
    """Return non-blank raw codes that decode to ``n/a``, with their counts."""
    value = F.col("value")
    return union_all(
        add_literal_columns(
            value_counts(bronze[table_name], [column]), table_name=table_name
        ).filter((F.trim(value) != "") & (decode(value, labels) == UNKNOWN))
        for table_name, column_mappings in CODE_MAPPINGS.items()
        for column, labels in column_mappings.items()
    )


def columns(layer: Layer) -> DataFrame:
    """Profile nulls, distinct values, range and max string length per column of all six tables."""
    return union_all(
        add_literal_columns(column_statistics(layer[table_name]), table_name=table_name)
        for table_name in schemas.BRONZE
    )


def countries(silver_locations: DataFrame) -> DataFrame:
    """Return the distinct countries with their ``position`` in ascending order."""
    return number_rows(
        silver_locations.select("cntry").distinct(), ["cntry"], "position"
    )


def ranked_customer_records(raw_customers: DataFrame) -> DataFrame:
    """Rank the records of each customer id as ``flag_last``. Deduplication keeps the first."""
    return number_within(
        raw_customers, F.col("cst_id"), rules.latest_record_order(), "flag_last"
    )


def deduplicate_customer_records(raw_customers: DataFrame) -> DataFrame:
    """Return the latest raw record per customer id. Unlike silver, keep one null-id record."""
    return first_per_key(raw_customers, ["cst_id"], rules.latest_record_order())


def product_end_dates(raw_products: DataFrame) -> DataFrame:
    """Return each version's source end date and the next version's start date minus one day."""
    order_by = ["prd_start_dt", *rules.VERSION_TIEBREAK]
    day_before_start = F.expr("prd_start_dt - INTERVAL 1 DAY")
    versions = lead_within(
        raw_products,
        normalize_key("prd_key"),
        order_by,
        day_before_start,
        "rebuilt_end_dt",
    )
    return versions.drop("prd_cost", "prd_line")


def erp_key_crosswalk(bronze: Layer) -> DataFrame:
    """Map each raw ERP key to the customer number derived from it."""
    demographics = bronze.demographics.select(
        "cid", rules.demographics_key().alias("cid_new")
    )
    locations = bronze.locations.select(
        "cid", rules.location_key().alias("cid_new"), "cntry"
    )
    return add_literal_columns(
        demographics, table_name=schemas.DEMOGRAPHICS
    ).unionByName(
        add_literal_columns(locations, table_name=schemas.LOCATIONS),
        allowMissingColumns=True,
    )


def gender_sources(silver: Layer) -> DataFrame:
    """Return each customer's CRM, ERP and resolved gender, and dimension row count (``copies``)."""
    gender_columns = {
        "cst_id": "cst_id",
        "crm_gender": "cst_gndr",
        "erp_gender": "gen",
        "resolved_gender": gold.RESOLVED_GENDER,
    }
    return gold.DIM_CUSTOMERS.members.showing(gender_columns).weighted_rows(silver)


def gender_combinations(silver: Layer) -> DataFrame:
    """Count dimension rows for each combination of CRM, ERP and resolved gender."""
    combinations = gender_sources(silver).groupBy(
        "crm_gender", "erp_gender", "resolved_gender"
    )
    return combinations.agg(F.sum(COPIES_COLUMN).alias("row_count"))
