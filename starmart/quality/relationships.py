"""Referential integrity profile of the silver tables.

The orphan checks treat null as unknown, so a single null key suppresses their findings. This profile
counts orphans regardless, and also shows how many matches rely on ignoring case and trailing spaces.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import total
from starmart.functions.text import normalize_key
from starmart.layer import Layer
from starmart.operators.frames import add_literal_columns, union_all
from starmart.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


class Relationship(NamedTuple):
    """A foreign key relationship between two silver tables."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


RELATIONSHIPS = (
    Relationship(SALES, "sls_cust_id", CUSTOMERS, "cst_id"),
    Relationship(SALES, "sls_prd_key", PRODUCTS, "prd_key"),
    Relationship(CUSTOMERS, "cst_key", DEMOGRAPHICS, "cid"),
    Relationship(CUSTOMERS, "cst_key", LOCATIONS, "cid"),
    Relationship(PRODUCTS, "cat_id", CATEGORIES, "id"),
)


def key_coverage(silver: Layer) -> DataFrame:
    """Count each relationship's child rows by null key, exact match, normalized match or orphan."""
    return union_all(
        add_literal_columns(_relationship_coverage(silver, rel), **rel._asdict())
        for rel in RELATIONSHIPS
    )


def _relationship_coverage(silver: Layer, relationship: Relationship) -> DataFrame:
    """Compute coverage without a join, aggregating both tables by exact and then normalized key."""
    child_keys = silver[relationship.child_table].selectExpr(
        f"{relationship.child_column} AS spelling", "false AS is_parent"
    )
    parent_keys = silver[relationship.parent_table].selectExpr(
        relationship.parent_column, "true"
    )
    key = F.col("key")
    row_count = F.col("rows")
    has_parent = F.col("is_known")
    key_stats = (
        child_keys.union(parent_keys.dropna())
        .groupBy("spelling")
        .agg(
            F.count_if(~F.col("is_parent")).alias("rows"),
            F.max("is_parent").alias("is_known"),
        )
        .groupBy(normalize_key(F.col("spelling").cast("string")).alias("key"))
        .agg(
            F.sum(row_count).alias("rows"),
            total(F.when(has_parent, row_count)).alias("exact_rows"),
            F.max(has_parent).alias("is_known"),
        )
    )
    return key_stats.agg(
        total(row_count).alias("row_count"),
        total(F.when(key.isNull(), row_count)).alias("null_keys"),
        total("exact_rows").alias("exact_matches"),
        total(F.when(has_parent, row_count - F.col("exact_rows"))).alias(
            "loose_matches"
        ),
        total(F.when(key.isNotNull() & ~has_parent, row_count)).alias("orphans"),
    )
