"""Table names and schemas for the bronze, silver and gold layers."""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types. Every column is nullable."""

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

MAX_TEXT_LENGTH = 50
LOAD_TIME_COLUMN = "dwh_create_date"

# Source schemas of the CRM and ERP extracts. "maintenace" is the established spelling.
BRONZE: dict[str, dict[str, str]] = {
    CUSTOMERS: {
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
    PRODUCTS: {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "timestamp_ntz",
        "prd_end_dt": "timestamp_ntz",
    },
    SALES: {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
    DEMOGRAPHICS: {"cid": "string", "bdate": "date", "gen": "string"},
    LOCATIONS: {"cid": "string", "cntry": "string"},
    CATEGORIES: {
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenace": "string",
    },
}

SALES_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURES = ("sls_sales", "sls_quantity", "sls_price")

CLEANED: dict[str, dict[str, str]] = BRONZE | {
    PRODUCTS: {"prd_id": "bigint", "cat_id": "string"}
    | BRONZE[PRODUCTS]
    | {"prd_start_dt": "date", "prd_end_dt": "date"},
    SALES: BRONZE[SALES] | dict.fromkeys(SALES_DATES, "date") | {"sls_sales": "bigint"},
}

SILVER = {
    name: columns | {LOAD_TIME_COLUMN: "timestamp_ntz"}
    for name, columns in CLEANED.items()
}

GOLD = {
    "dim_customers": {
        "customer_key": "bigint",
        "customer_id": "bigint",
        "customer_number": "string",
        "first_name": "string",
        "last_name": "string",
        "country": "string",
        "marital_status": "string",
        "gender": "string",
        "birthdate": "date",
        "create_date": "date",
    },
    "dim_products": {
        "product_key": "bigint",
        "product_id": "bigint",
        "product_number": "string",
        "product_name": "string",
        "category_id": "string",
        "category": "string",
        "subcategory": "string",
        "maintenace": "string",
        "cost": "int",
        "product_line": "string",
        "start_date": "date",
    },
    "fact_sales": {
        "order_number": "string",
        "product_number": "string",
        "customer_key": "bigint",
        "order_date": "date",
        "shipping_date": "date",
        "due_date": "date",
        "sales_amount": "bigint",
        "quantity": "int",
        "price": "int",
    },
}

DELIVERY = {"delivered_at": "timestamp_ntz"}
SALES_FEED = BRONZE[SALES] | DELIVERY

EXTRACT_LINES = {
    "file_name": "string",
    "line_no": "bigint",
    "source_table": "string",
    "line_text": "string",
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
