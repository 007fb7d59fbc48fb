"""Export the star schema for reporting tools, with the fact table partitioned by order year.

Surrogate keys are not stable across exports, so the tables are published atomically as one release:
readers see either all of the old tables or all of the new ones.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.layer import Layer
from starmart.plans import gold
from starmart.scratch import scratch_scope
from starmart.sizing import bounded_tasks
from starmart.sources.folders import Folder
from starmart.sources.releases import Release
from starmart.warehouse.audit import Counts, Run
from starmart.warehouse.layers import Warehouse

JOB, RELOAD_JOB = "export_star", "reload_year"
DIMENSION_BUILDERS = {
    "dim_customers": gold.dim_customers,
    "dim_products": gold.dim_products,
}
FACT, FLAT = "fact_sales", "flat_sales"

ORDER_YEAR_SCHEMA = {"order_year": "int"}
_ATTRIBUTE_TYPES = schemas.GOLD["dim_customers"] | schemas.GOLD["dim_products"]
_FLAT_ATTRIBUTE_TYPES = {name: _ATTRIBUTE_TYPES[name] for name in gold.FLAT_ATTRIBUTES}
EXPORT_SCHEMAS = schemas.GOLD | {
    FACT: schemas.GOLD[FACT] | ORDER_YEAR_SCHEMA,
    FLAT: schemas.GOLD[FACT]
    | _FLAT_ATTRIBUTE_TYPES
    | schemas.DELIVERY
    | ORDER_YEAR_SCHEMA,
}


def get_exported_star(warehouse: Warehouse) -> Release:
    """Return the exported tables, named ``gold.stored_<name>`` in the catalog."""
    prefix = warehouse.catalog_name("gold", "stored_")
    return Release(
        warehouse.root / "gold" / "star", EXPORT_SCHEMAS, "order_year", prefix
    )


def read_exported_dimensions(warehouse: Warehouse) -> gold.Dimensions:
    """Read both dimensions from the latest export."""
    return gold.Dimensions(**get_exported_star(warehouse).read(*DIMENSION_BUILDERS))


def export_star(
    warehouse: Warehouse,
    silver: Layer | None = None,
    run: Run | None = None,
    flat: bool = False,
) -> Run:
    """Publish both dimensions and the fact table from a single silver snapshot.

    ``silver`` defaults to the warehouse's silver layer. ``flat`` adds the denormalized sales table,
    which is then included in every later export.
    """
    run = run or warehouse.run()
    star = get_exported_star(warehouse)

    def write_dimension(name: str) -> Counts:
        return {
            "rows_written": star.write(
                name, DIMENSION_BUILDERS[name](source), staging_dir
            )
        }

    with run.recording(JOB), scratch_scope(
        warehouse.spark
    ), star.folder.staging() as staging_dir:
        source = silver or warehouse.read_silver(deliveries=True)
        with bounded_tasks(source.customers, source.products):
            run.steps(
                JOB,
                {name: partial(write_dimension, name) for name in DIMENSION_BUILDERS},
            )
        dimensions = gold.Dimensions(
            *[star.staged(name, staging_dir) for name in DIMENSION_BUILDERS]
        )
        _write_sales(run, JOB, star, staging_dir, source.sales, dimensions, flat)
        star.publish(staging_dir)
    return run


def reload_year(
    warehouse: Warehouse, year: int | None, silver: Layer | None = None
) -> Run:
    """Overwrite one order year's sales partition using the exported dimensions.

    A ``year`` of ``None`` selects rows with no order date. When the source is the warehouse's own
    silver layer, only that year's partition is read.
    """
    run = warehouse.run()
    star = get_exported_star(warehouse)
    with run.recording(RELOAD_JOB), scratch_scope(
        warehouse.spark
    ), star.folder.staging() as staging_dir:
        if not star.exists():
            raise ValueError("a year can only be reloaded after an export")
        sales_table = warehouse.silver[schemas.SALES]
        sales_df = (
            silver.sales if silver else sales_table.read(schemas.DELIVERY, only=[year])
        )
        year_sales_df = sales_df.filter(F.year("sls_order_dt").eqNullSafe(year))
        _write_sales(
            run,
            RELOAD_JOB,
            star,
            staging_dir,
            year_sales_df,
            read_exported_dimensions(warehouse),
        )
        star.publish(staging_dir, only=[year])
    return run


def _write_sales(
    run: Run,
    job: str,
    star: Release,
    staging_dir: Folder,
    sales_df: DataFrame,
    dimensions: gold.Dimensions,
    flat: bool = False,
) -> None:
    """Stage the fact table and, if needed, the denormalized sales table.

    When both are written, the fact table is derived from the denormalized one to join only once.
    """
    if "delivered_at" not in sales_df.columns:
        sales_df = sales_df.withColumn("delivered_at", F.lit(None))
    enriched_df = gold.fact_sales(
        sales_df, dimensions, *gold.FLAT_ATTRIBUTES, "delivered_at"
    )
    enriched_df = enriched_df.withColumn("order_year", F.year("order_date"))
    with bounded_tasks(sales_df):
        if flat or FLAT in star.names():
            with run.recording(job, FLAT) as entry:
                entry["rows_written"] = star.write(FLAT, enriched_df, staging_dir)
            enriched_df = star.staged(FLAT, staging_dir)
        with run.recording(job, FACT) as entry:
            entry["rows_written"] = star.write(FACT, enriched_df, staging_dir)
