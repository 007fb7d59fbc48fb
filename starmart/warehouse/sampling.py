"""Sample customers with all their records and order lines to build a consistent test dataset."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart import schemas
from starmart.layer import Layer
from starmart.plans.silver import customer_ids
from starmart.scratch import materialize
from starmart.warehouse.layers import Warehouse

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = "test copy"


def is_sampled(
    key: Column, share: float = SAMPLE_FRACTION, seed: str = SAMPLE_SEED
) -> Column:
    """Return whether the key is sampled, based only on its seeded hash. Null keys are excluded."""
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(
        2**53
    )
    return key.isNotNull() & (normalized_hash < share)


def copy_customer_sample(
    bronze: Layer,
    target: Warehouse,
    share: float = SAMPLE_FRACTION,
    seed: str = SAMPLE_SEED,
) -> None:
    """Copy the sampled customers' raw records and order lines unchanged to bronze in ``target``."""
    customers_table = target.bronze[schemas.CUSTOMERS]
    customer_id = F.col("sls_cust_id")
    customers_table.replace(
        bronze.customers.filter(is_sampled(F.col("cst_id"), share, seed))
    )
    sampled_ids_df = materialize(customer_ids(customers_table.read()))
    # The same predicate filters sales at scan time; the semi join only drops unknown customers.
    sales_df = bronze.sales.filter(is_sampled(customer_id, share, seed))
    target.bronze[schemas.SALES].replace(
        sales_df.join(
            sampled_ids_df, customer_id == sampled_ids_df.customer_id, "left_semi"
        )
    )
