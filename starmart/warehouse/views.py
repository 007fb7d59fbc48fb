"""Publish the star schema as catalog views that always reflect the latest silver data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.frames import add_literal_columns, union_all
from starmart.plans import gold
from starmart.scratch import materialize_all
from starmart.warehouse.layers import Warehouse

SPANS_CONFIG_KEY = "spark.starmart.viewSpans"
DEFAULT_SPANS = 1_000

# View name -> (column that is null when a lookup has no match, surrogate key column).
MONITORED_COLUMNS = {
    "dim_customers": ("country", "customer_key"),
    "dim_products": ("category", "product_key"),
    "fact_sales": ("customer_key", "customer_key"),
}


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the three gold views over the silver tables. This is idempotent.

    The views recompute surrogate keys on every read, so keys can change when silver changes.
    Prefer ``export_star`` for read-heavy workloads.
    """
    if warehouse.catalog_prefix is None:
        raise ValueError("views need a warehouse that is entered in the catalog")
    catalog_names = {
        name: table.catalog_name for name, table in warehouse.silver.items()
    }
    catalog_names |= {
        name: warehouse.catalog_name("gold", name) for name in schemas.GOLD
    }
    num_spans = int(warehouse.spark.conf.get(SPANS_CONFIG_KEY, str(DEFAULT_SPANS)))
    definitions = {
        "dim_customers": gold.DIM_CUSTOMERS.sql(catalog_names, num_spans),
        "dim_products": gold.DIM_PRODUCTS.sql(catalog_names, num_spans),
        "fact_sales": gold.FACT_SALES.sql(catalog_names),
    }
    for name, definition in definitions.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {catalog_names[name]} AS {definition}"
        )


def get_view_stats(warehouse: Warehouse) -> DataFrame:
    """Return each view's current row count, unmatched lookup count and maximum surrogate key."""

    def compute_stats(name: str, lookup_column: str, key_column: str) -> DataFrame:
        stats_df = warehouse.spark.table(warehouse.catalog_name("gold", name)).agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col(lookup_column).isNull()).alias("unmatched_rows"),
            F.max(key_column).alias("max_key"),
        )
        return add_literal_columns(stats_df, view_name=name)

    stats_dfs = [
        compute_stats(name, *columns) for name, columns in MONITORED_COLUMNS.items()
    ]
    return union_all(materialize_all(*stats_dfs))
