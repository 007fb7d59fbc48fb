"""Quality gates that quarantine invalid order lines before they are loaded into a layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import schemas
from starmart.functions.dates import int_to_date
from starmart.functions.measures import line_amount
from starmart.functions.predicates import concat_matching_names
from starmart.layer import Layer
from starmart.quality.checks import (
    has_inconsistent_amount,
    has_misordered_dates,
    with_dimension_match_counts,
)
from starmart.sizing import bounded_tasks
from starmart.sources.tables import Table, split_write
from starmart.warehouse.audit import Run
from starmart.warehouse.layers import Warehouse

UNCONVERTIBLE_SALES_SCHEMA = schemas.BRONZE[schemas.SALES] | {"errors": "string"}
QUARANTINED_SALES_SCHEMA = schemas.CLEANED[schemas.SALES] | {"reasons": "string"}


class ReconciliationError(Exception):
    """Raised when the number of rows written differs from the number of rows read."""


def _is_invalid_date(name: str) -> Column:
    """True if the value has eight characters, including any minus sign, but is not a valid date."""
    raw_date = F.col(name)
    has_eight_chars = raw_date.between(10_000_000, 99_999_999) | raw_date.between(
        -9_999_999, -1_000_000
    )
    return has_eight_chars & int_to_date(name).isNull()


def unconvertible_sales(raw_sales: DataFrame) -> DataFrame:
    """Return raw order lines that would fail a strict load, with all their ``errors``."""
    amount, quantity, price = map(F.col, schemas.SALES_MEASURES)
    invalid_order_date, invalid_ship_date, invalid_due_date = map(
        _is_invalid_date, schemas.SALES_DATES
    )
    error_conditions = {
        "impossible_date": invalid_order_date | invalid_ship_date | invalid_due_date,
        "overflow": ~line_amount(quantity, price).between(-(2**31), 2**31 - 1),
        "division_by_zero": (quantity == 0)
        & amount.isNotNull()
        & (price.isNull() | (price <= 0)),
    }
    # The explode stops predicate pushdown from inlining the conditions into the filter, which would
    # make the generated method too large for the JVM to compile.
    sales_with_errors = raw_sales.withColumn(
        "errors", F.explode(F.array(concat_matching_names(error_conditions)))
    )
    return sales_with_errors.filter(F.col("errors").isNotNull())


def quarantine_reasons(
    has_unknown_product: Column, has_unknown_customer: Column
) -> Column:
    """Return the reasons a cleaned order line is excluded from gold, or null if it is valid."""
    rules = {
        "no_order_date": F.col("sls_order_dt").isNull(),
        "date_order": has_misordered_dates(),
        "bad_amount": F.col("sls_sales").isNull() | has_inconsistent_amount(),
        "unknown_product": has_unknown_product,
        "unknown_customer": has_unknown_customer,
    }
    return concat_matching_names(rules)


def screen_sales(silver: Layer) -> DataFrame:
    """Return every cleaned order line with its ``quarantine_reasons`` in a ``reasons`` column."""
    lines = with_dimension_match_counts(
        silver.sales, silver.products.select("prd_key"), silver.customer_ids
    )
    reasons = quarantine_reasons(F.col("products") == 0, F.col("customers") == 0)
    return lines.withColumn("reasons", reasons).select(*QUARANTINED_SALES_SCHEMA)


def sound_sales(warehouse: Warehouse) -> Table:
    """Return the table of cleaned order lines that passed the quality gate."""
    return Table(
        warehouse.root / "gold" / "sound_sales", schemas.CLEANED[schemas.SALES]
    )


def quarantined_sales(warehouse: Warehouse) -> Table:
    """Return the table of cleaned order lines rejected by the gate, with their ``reasons``."""
    return warehouse.quarantine("bad_sales", QUARANTINED_SALES_SCHEMA)


def gate_sales(warehouse: Warehouse, silver: Layer | None = None) -> Run:
    """Publish valid order lines and quarantine the rest, after reconciling row counts."""
    run = warehouse.run()
    valid_table = sound_sales(warehouse)
    with run.recording(
        "gate_sales", schemas.SALES
    ) as audit_entry, valid_table.folder.staging() as staging_folder:
        source = silver or warehouse.read_silver()
        with bounded_tasks(source.sales):
            valid_output, rejected_output = split_write(
                screen_sales(source), F.col("reasons").isNotNull(), staging_folder
            )
            staged_df = warehouse.spark.read.schema("reasons string").parquet(
                valid_output.uri, rejected_output.uri
            )
            staged_count, rejected_count = staged_df.agg(
                F.count("*"), F.count("reasons")
            ).first()
            source_count = source.sales.count()
        audit_entry.update(
            rows_read=source_count,
            rows_written=staged_count - rejected_count,
            rows_rejected=rejected_count,
        )
        if staged_count != source_count:
            raise ReconciliationError(
                f"read {source_count} order lines but wrote {staged_count}"
            )
        quarantined_sales(warehouse).publish(rejected_output, run.id)
        valid_table.publish(valid_output, run.id)
    return run
