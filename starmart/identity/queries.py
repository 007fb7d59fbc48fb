"""Identity resolution on the warehouse or snapshot in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from starmart.datasets import open_bronze, open_dataset, open_silver
from starmart.identity import golden, links


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids linked transitively by shared customer numbers, e.g. after account migrations."""
    return links.cluster_by_customer_number(open_bronze(spark, data_dir).customers)


def duplicate_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers: pairs with the same birth date and similar names."""
    return links.find_duplicate_pairs(open_silver(spark, data_dir))


def golden_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per person, resolving malformed keys, extra ids and name typos."""
    bronze, _, as_of = open_dataset(spark, data_dir)
    return golden.build_golden_records(golden.resolve_identities(bronze, as_of))


def golden_customer_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer id and number to its golden record, for re-keying sales by person."""
    bronze, _, as_of = open_dataset(spark, data_dir)
    return golden.build_crosswalk(golden.resolve_identities(bronze, as_of))
