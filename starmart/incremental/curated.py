"""A curated star schema that stays stable across loads for reporting tools.

Unlike the base star schema, it has one dimension row per customer and per product, so joins never
fan out. Surrogate keys never change, late-arriving customers get a placeholder, and only lines that
pass the quality gate become facts. The key maps and the quarantine are part of the same release.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.text import normalize_key
from starmart.layer import Layer
from starmart.operators.joins import join_on, unmatched
from starmart.operators.ordering import first_per_key, number_rows
from starmart.operators.skew import COPIES_COLUMN
from starmart.operators.star import Dimension
from starmart.plans import gold
from starmart.quality.gate import (
    QUARANTINED_SALES_SCHEMA,
    ReconciliationError,
    quarantine_reasons,
)
from starmart.scratch import materialize, scratch_scope
from starmart.sizing import bounded_tasks
from starmart.sources.folders import Folder
from starmart.sources.releases import Release
from starmart.sources.tables import split_write
from starmart.warehouse.audit import Counts, Run
from starmart.warehouse.export import ORDER_YEAR_SCHEMA
from starmart.warehouse.layers import Warehouse

JOB_NAME = "publish_curated_star"

_FACT_COLUMN_MAPPING = {
    name: source for name, source in gold.FACT_SALES.columns.items() if source != name
}
CURATED_STAR_SCHEMAS = {
    "dim_customers": schemas.GOLD["dim_customers"] | {"is_placeholder": "boolean"},
    "dim_products": schemas.GOLD["dim_products"],
    "fact_sales": {
        "order_number": "string",
        "product_key": "bigint",
        "customer_key": "bigint",
    }
    | {name: schemas.GOLD["fact_sales"][name] for name in _FACT_COLUMN_MAPPING}
    | ORDER_YEAR_SCHEMA,
    "quarantined_sales": QUARANTINED_SALES_SCHEMA | ORDER_YEAR_SCHEMA,
    "customer_keys": {"customer_key": "bigint", "customer_id": "bigint"},
    "product_keys": {"product_key": "bigint", "product": "string"},
}


def get_curated_release(warehouse: Warehouse) -> Release:
    """Return the release of curated tables, named ``gold.curated_<name>`` in the catalog."""
    prefix = warehouse.catalog_name("gold", "curated_")
    return Release(
        warehouse.root / "gold" / "curated", CURATED_STAR_SCHEMAS, "order_year", prefix
    )


def publish_curated_star(
    warehouse: Warehouse, run: Run | None = None, forgotten: DataFrame | None = None
) -> Run:
    """Publish a release from stored silver after checking row counts and referential integrity.

    ``customer_id`` values in ``forgotten`` are erased from the key map. Their keys are not reused.
    """
    run = run or warehouse.run()
    release = get_curated_release(warehouse)
    with run.recording(JOB_NAME), scratch_scope(
        warehouse.spark
    ), release.folder.staging() as stage:
        silver = warehouse.read_silver()
        loader = _CuratedLoader(release, stage, silver)
        steps = {
            "dim_customers": lambda: loader.customers(forgotten),
            "dim_products": loader.products,
        }
        with bounded_tasks(silver.sales):
            run.steps(JOB_NAME, steps)
            run.steps(JOB_NAME, {"fact_sales": loader.sales})
        release.publish(stage)
    return run


def read_curated_sales(warehouse: Warehouse) -> DataFrame:
    """Read the published sales fact with customer and product attributes from the same release."""
    tables = get_curated_release(warehouse).read(
        "fact_sales", "dim_customers", "dim_products"
    )
    fact = tables["fact_sales"].drop("order_year")
    dimension_cols = [
        "customer_id",
        "is_placeholder",
        "country",
        "product_number",
        "category",
    ]
    return (
        fact.join(tables["dim_customers"], "customer_key")
        .join(tables["dim_products"], "product_key")
        .select(*fact.columns, *dimension_cols)
    )


class _CuratedLoader:
    """Writes the curated tables of a single load to a staging folder."""

    def __init__(self, release: Release, stage: Folder, silver: Layer):
        self._star = release
        self._stage = stage
        self._silver = silver
        self._known_keys = release.read("customer_keys", "product_keys")

    def customers(self, forgotten: DataFrame | None) -> Counts:
        """Stage one row per customer, with placeholders for ids that appear only in sales."""
        customer_id = F.col("customer_id")
        known_customers = _deduplicate_dimension(
            gold.DIM_CUSTOMERS, self._silver, customer_id
        )
        buyer_ids = (
            self._silver.sales.selectExpr("sls_cust_id AS customer_id")
            .dropna()
            .distinct()
        )
        members = (
            known_customers.withColumn("is_placeholder", F.lit(False))
            .join(buyer_ids, "customer_id", "full")
            .fillna({"is_placeholder": True})
        )
        known_keys = self._known_keys["customer_keys"]
        if forgotten is not None:
            erased_ids = forgotten.selectExpr("customer_id AS gone")
            known_keys = join_on(
                known_keys, customer_id, erased_ids, F.col("gone"), "left"
            ).selectExpr("customer_key", "nullif(customer_id, gone) AS customer_id")
        return self._write_keyed(
            "dim_customers", members, "customer_keys", known_keys, [customer_id]
        )

    def products(self) -> Counts:
        """Stage one row per product number."""
        product_number = normalize_key("product_number")
        current_products = _deduplicate_dimension(
            gold.DIM_PRODUCTS, self._silver, product_number
        )
        members = current_products.withColumn("product", product_number)
        known_keys = self._known_keys["product_keys"]
        sort_keys = gold.DIM_PRODUCTS.sort_keys()
        return self._write_keyed(
            "dim_products", members, "product_keys", known_keys, sort_keys
        )

    def _write_keyed(
        self,
        name: str,
        members: DataFrame,
        key_map_name: str,
        known_keys: DataFrame,
        order: Sequence[Column],
    ) -> Counts:
        """Assign surrogate keys to new members in ``order``; stage the key map and dimension."""
        surrogate_key, natural_key = known_keys.columns
        members = materialize(members)
        new_members = members.join(known_keys, natural_key, "left_anti")
        new_keys = number_rows(
            new_members, order, surrogate_key, start=known_keys.count() + 1
        )
        self._star.write(
            key_map_name,
            known_keys.union(new_keys.select(surrogate_key, natural_key)),
            self._stage,
        )
        keyed_members = members.join(self._staged(key_map_name), natural_key)
        return {"rows_written": self._star.write(name, keyed_members, self._stage)}

    def sales(self) -> Counts:
        """Look up both surrogate keys, then write facts and quarantined lines in one pass."""
        products = self._staged("dim_products").select("product_key", "product_number")
        customers = self._staged("dim_customers").select("customer_key", "customer_id")
        sales_join_key = normalize_key("sls_prd_key")
        product_join_key = normalize_key("product_number")
        lines = join_on(
            self._silver.sales, sales_join_key, products, product_join_key, "left"
        )
        lines = join_on(
            lines, F.col("sls_cust_id"), customers, F.col("customer_id"), "left"
        )
        reasons = quarantine_reasons(
            F.col("product_key").isNull(), F.col("customer_key").isNull()
        )
        is_quarantined = F.col("reasons").isNotNull()
        rows = lines.withColumn("reasons", reasons).select(
            "product_key",
            "customer_key",
            *[
                F.col(source).alias(name)
                for name, source in _FACT_COLUMN_MAPPING.items()
            ],
            *[
                F.when(is_quarantined, F.col(name)).alias(name)
                for name in QUARANTINED_SALES_SCHEMA
            ],
            F.year("sls_order_dt").alias("order_year"),
        )
        with self._stage.staging() as split_folder:
            valid_folder, quarantine_folder = split_write(
                rows, is_quarantined, split_folder, "order_year"
            )
            valid_folder.move_to(self._stage / "fact_sales")
            quarantine_folder.move_to(self._stage / "quarantined_sales")
        return self._verified()

    def _verified(self) -> Counts:
        fact = self._staged("fact_sales")
        rows_read = self._silver.sales.count()
        rows_written = fact.count()
        rows_rejected = self._staged("quarantined_sales").count()
        if rows_written + rows_rejected != rows_read:
            raise ReconciliationError(
                f"read {rows_read} order lines but wrote {rows_written + rows_rejected}"
            )
        for name, key in (
            ("dim_customers", "customer_key"),
            ("dim_products", "product_key"),
        ):
            unique_keys = self._staged(name).groupBy(key).count().filter("count = 1")
            if not unmatched(
                fact.select(key).distinct(), F.col(key), unique_keys, F.col(key)
            ).isEmpty():
                raise ReconciliationError(
                    f"a {key} does not find exactly one row of {name}"
                )
        return {
            "rows_read": rows_read,
            "rows_written": rows_written,
            "rows_rejected": rows_rejected,
        }

    def _staged(self, name: str) -> DataFrame:
        return self._star.staged(name, self._stage)


def _deduplicate_dimension(
    dimension: Dimension, silver: Layer, natural_key: Column
) -> DataFrame:
    """Per natural key, keep the base dimension row that would get the highest surrogate key."""
    members = (
        dimension.members.weighted_rows(silver)
        .filter(natural_key.isNotNull())
        .drop(COPIES_COLUMN)
    )
    return first_per_key(
        members, [natural_key], [key.desc() for key in dimension.sort_keys()]
    )
