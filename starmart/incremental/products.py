"""Maintain the stored product history, recomputing end dates only for changed products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.concurrency import run_concurrently
from starmart.functions.text import normalize_key
from starmart.plans.silver import add_product_end_dates, standardize_products
from starmart.scratch import materialize, scratch_scope
from starmart.sources.keyed import KeyedTable
from starmart.sources.tables import Table
from starmart.warehouse.audit import Run
from starmart.warehouse.layers import Warehouse

RAW_VERSION_SCHEMA = schemas.BRONZE[schemas.PRODUCTS]


class ProductHistory:
    """All product versions and their validity periods, from bronze and from later changes.

    Versions are stored raw because their ordering depends on the exact start time and spelling.
    """

    def __init__(self, warehouse: Warehouse):
        schema = RAW_VERSION_SCHEMA | {"product": "string", "valid_to": "date"}
        self.warehouse = warehouse
        self.table = KeyedTable(
            warehouse.working_folder(schemas.PRODUCTS), schema, key="product"
        )
        self.unidentified: Table = warehouse.quarantine(
            "product_changes", RAW_VERSION_SCHEMA
        )

    def exists(self) -> bool:
        return self.table.exists()

    def read(self) -> DataFrame:
        """Return all versions, standardized as in silver."""
        return standardize_products(self.table.read())

    def replace(self, raw_versions: DataFrame) -> None:
        """Overwrite the history with a full extract."""
        self.table.replace(_close_versions(raw_versions))

    def add(self, raw_versions: DataFrame, label: str | None = None) -> None:
        """Insert versions into each product's history in order, including late-arriving ones."""
        self._start_from_bronze()
        affected_keys = _get_distinct_product_keys(raw_versions)
        versions = (
            self.table.read(affected_keys)
            .select(*RAW_VERSION_SCHEMA)
            .unionByName(raw_versions)
        )
        self.table.upsert(_close_versions(versions), label)

    def merge(self, raw_changes: DataFrame, run: Run | None = None) -> None:
        """Upsert changes into the history by version id.

        Identical changes are deduplicated, and changes without an id are quarantined.
        """
        has_id = F.col("prd_id").isNotNull()
        spark = self.warehouse.spark
        run = run or self.warehouse.run()
        with run.recording(
            "merge_products", schemas.PRODUCTS
        ) as audit_entry, scratch_scope(spark):
            self._start_from_bronze()
            rejected = raw_changes.filter(~has_id).exceptAll(self.unidentified.read())
            changes, audit_entry["rows_rejected"] = run_concurrently(
                spark,
                lambda: materialize(raw_changes.filter(has_id).distinct()),
                lambda: self.unidentified.append(rejected),
            )
            changed_ids, audit_entry["rows_written"] = (
                changes.select("prd_id"),
                changes.count(),
            )
            superseded = self.table.read().join(changed_ids, "prd_id", "left_semi")
            affected_keys = _get_distinct_product_keys(
                changes.select("prd_key").union(superseded.select("prd_key"))
            )
            unchanged = (
                self.table.read(affected_keys)
                .join(changed_ids, "prd_id", "left_anti")
                .select(*RAW_VERSION_SCHEMA)
            )
            self.table.upsert(
                _close_versions(unchanged.unionByName(changes)), clear=affected_keys
            )

    def _start_from_bronze(self) -> None:
        bronze_table = self.warehouse.bronze[schemas.PRODUCTS]
        if not self.exists() and bronze_table.loads():
            self.replace(bronze_table.read())


def _get_distinct_product_keys(raw_versions: DataFrame) -> DataFrame:
    return materialize(
        raw_versions.select(normalize_key("prd_key").alias("product")).distinct()
    )


def _close_versions(raw_versions: DataFrame) -> DataFrame:
    return add_product_end_dates(raw_versions).withColumn(
        "product", normalize_key("prd_key")
    )
