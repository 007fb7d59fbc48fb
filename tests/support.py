"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.layer import Layer
from starmart.plain_sql import expand_placeholders

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
INJECTED_FAILURE_MESSAGE = "made-up failure"


def make_arrow_table(schema: schemas.Schema, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    fields = [(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    return pa.Table.from_pylist(records, pa.schema(fields))


def frame(spark: SparkSession, schema: schemas.Schema, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def make_bronze_layer(spark: SparkSession, **tables: list) -> Layer:
    return Layer(lambda name: frame(spark, schemas.BRONZE[name], tables.get(name, [])))


def to_multiset(rows: DataFrame | pa.Table | list) -> Counter:
    """Return the rows as a multiset of tuples, rounding floats to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def run_reference_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(expand_placeholders(statement)).to_arrow_table()


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Append a partition to ``df`` that raises an error, simulating a failure in a separate task."""
    failing_columns = [
        F.when(F.col("id") == 0, F.raise_error(INJECTED_FAILURE_MESSAGE))
        .cast(dtype)
        .alias(name)
        for name, dtype in df.dtypes
    ]
    return df.union(df.sparkSession.range(1, numPartitions=1).select(*failing_columns))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()
