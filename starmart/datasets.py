"""Input datasets for named queries: a loaded warehouse, or a snapshot cleaned on read."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from starmart.layer import Layer
from starmart.plans.silver import CleanedLayer
from starmart.sources.folders import Folder
from starmart.sources.snapshot import AS_OF, Snapshot
from starmart.warehouse.layers import Warehouse
from starmart.warehouse.silver import get_last_load_as_of_date


class Dataset(NamedTuple):
    """One version of the bronze and silver layers, with the as-of date used for cleaning."""

    bronze: Layer
    silver: Layer
    as_of: date


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Open the layers in ``data_dir``, which is either a warehouse root or a snapshot folder."""
    if (Folder(spark, data_dir) / "silver").exists():
        warehouse = Warehouse(spark, data_dir, catalog_prefix=None)
        return Dataset(
            warehouse.read_bronze(),
            warehouse.read_silver(),
            get_last_load_as_of_date(warehouse),
        )
    bronze = Snapshot(spark, data_dir).bronze
    return Dataset(bronze, CleanedLayer(bronze, AS_OF), AS_OF)


def open_bronze(spark: SparkSession, data_dir: str) -> Layer:
    """Return the dataset's six raw bronze tables."""
    return open_dataset(spark, data_dir).bronze


def open_silver(spark: SparkSession, data_dir: str) -> Layer:
    """Return the dataset's six cleaned silver tables."""
    return open_dataset(spark, data_dir).silver
