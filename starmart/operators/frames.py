"""Helpers for creating, reshaping and combining DataFrames."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schemas import Schema, to_ddl


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def add_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Prepend literal columns, to identify the source of each row in a union."""
    return df.select(
        *[F.lit(value).alias(name) for name, value in literals.items()], "*"
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns by name, raising on a missing column or unsafe cast."""
    return df.select(*schema).to(StructType.fromDDL(to_ddl(schema)))


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).filter("false")
