"""The star schema built from silver: customer and product dimensions and the sales fact table."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from starmart import schemas
from starmart.concurrency import run_concurrently
from starmart.functions.text import UNKNOWN, normalize_key_sql
from starmart.layer import Layer
from starmart.operators.star import Dimension, Enrichment, Lookup
from starmart.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

# The CRM is the source of truth for gender; fall back to the ERP when the CRM value is unknown.
RESOLVED_GENDER = f"coalesce(nullif(cst_gndr, '{UNKNOWN}'), gen, '{UNKNOWN}')"


def _text_key_lookup(table: str, key: str, base_key: str) -> Lookup:
    """Build a lookup on string join keys, ignoring case and trailing spaces."""
    columns = tuple((schemas.CLEANED | schemas.GOLD)[table])
    return Lookup(
        table, normalize_key_sql(f"{table}.{key}"), normalize_key_sql(base_key), columns
    )


# In each definition, ``columns`` maps consumer-facing business names to their source expressions.
DIM_CUSTOMERS = Dimension(
    members=Enrichment(
        base=CUSTOMERS,
        lookups=[
            _text_key_lookup(DEMOGRAPHICS, "cid", "cst_key"),
            _text_key_lookup(LOCATIONS, "cid", "cst_key"),
        ],
        columns={
            "customer_id": "cst_id",
            "customer_number": "cst_key",
            "first_name": "cst_firstname",
            "last_name": "cst_lastname",
            "country": "cntry",
            "marital_status": "cst_marital_status",
            "gender": RESOLVED_GENDER,
            "birthdate": "bdate",
            "create_date": "cst_create_date",
        },
    ),
    key="customer_key",
    order=["customer_id", "country", "gender", "birthdate"],
)

CURRENT_PRODUCTS = Enrichment(
    base=PRODUCTS,
    where="prd_end_dt IS NULL",
    lookups=[_text_key_lookup(CATEGORIES, "id", "cat_id")],
    columns={
        "product_id": "prd_id",
        "product_number": "prd_key",
        "product_name": "prd_nm",
        "category_id": "cat_id",
        "category": "cat",
        "subcategory": "subcat",
        "maintenace": "maintenace",
        "cost": "prd_cost",
        "product_line": "prd_line",
        "start_date": "prd_start_dt",
    },
)

DIM_PRODUCTS = Dimension(
    members=CURRENT_PRODUCTS,
    key="product_key",
    order=[
        "start_date",
        normalize_key_sql("product_number"),
        *[name for name in CURRENT_PRODUCTS.columns if name != "start_date"],
    ],
)

CUSTOMER_COLUMNS = tuple(schemas.GOLD["dim_customers"])
FACT_SALES = Enrichment(
    base=SALES,
    lookups=[
        Lookup(
            "dim_customers",
            "customer_id",
            "sls_cust_id",
            CUSTOMER_COLUMNS,
            "customer_key",
        ),
        # Join products last to avoid shuffling their long names and labels with every sale.
        _text_key_lookup("dim_products", "product_number", "sls_prd_key"),
    ],
    columns={
        "order_number": "sls_ord_num",
        "product_number": "product_number",
        "customer_key": "customer_key",
        "order_date": "sls_order_dt",
        "shipping_date": "sls_ship_dt",
        "due_date": "sls_due_dt",
        "sales_amount": "sls_sales",
        "quantity": "sls_quantity",
        "price": "sls_price",
    },
)

FLAT_ATTRIBUTES = (
    *("customer_id", "country", "gender", "marital_status", "birthdate"),
    *("product_key", "product_name", "category", "subcategory", "product_line", "cost"),
)


class Dimensions(NamedTuple):
    """The customer and product dimensions, built from the same version of silver."""

    dim_customers: DataFrame
    dim_products: DataFrame


def dim_customers(silver: Layer) -> DataFrame:
    """Enrich CRM customers with ERP birth date, gender and country; assign dense surrogate keys."""
    return DIM_CUSTOMERS.rows(silver)


def dim_products(silver: Layer) -> DataFrame:
    """Enrich each product's current version with its category; assign dense surrogate keys."""
    return DIM_PRODUCTS.rows(silver)


def build_dimensions(silver: Layer) -> Dimensions:
    """Build both dimensions concurrently."""
    spark = silver.customers.sparkSession
    return Dimensions(
        *run_concurrently(
            spark, lambda: dim_customers(silver), lambda: dim_products(silver)
        )
    )


def fact_sales(
    sales: DataFrame, dimensions: Dimensions, *extra_columns: str
) -> DataFrame:
    """Join cleaned order lines to both dimensions. Unmatched products or customers yield nulls.

    ``extra_columns`` lists additional order line or dimension columns to include.
    """
    fact = FACT_SALES.showing(
        {**FACT_SALES.columns, **{name: name for name in extra_columns}}
    )
    return fact.rows({SALES: sales, **dimensions._asdict()})


def flat_sales(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Denormalize the sales fact with attributes of the exact dimension rows each sale matched."""
    return fact_sales(sales, dimensions, *FLAT_ATTRIBUTES)
