"""Parse CSV lines and validate them against a table's schema.

Extracts are comma-delimited with no quoting, and fields map to columns by position. Spark's CSV
reader is unsuitable: it silently drops empty lines and does not report which field was invalid.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import strip_trailing_char
from starmart.schemas import MAX_TEXT_LENGTH, Schema

REJECTED_LINES_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "source_table": "string",
    "reason": "string",
    "column_name": "string",
    "line_text": "string",
}

# The only accepted formats. A cast alone would also accept "2024-1-5" or a tab-prefixed number.
_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}


def _field_sql(position: int, dtype: str) -> str:
    field = f"get(fields, {position})"
    return field if dtype == "string" else f"trim({field})"


def _cast_sql(field: str, dtype: str) -> str:
    if dtype == "string":
        return (
            f"IF({field} != '' AND length({field}) <= {MAX_TEXT_LENGTH}, {field}, NULL)"
        )
    return rf"IF({field} RLIKE r'\A{TYPE_PATTERNS[dtype]}\z', try_cast({field} AS {dtype}), NULL)"


def parse_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Parse non-header lines into the columns of ``schema`` and ``REJECTED_LINES_SCHEMA``.

    Valid lines have a null ``reason`` and ``line_text``. For invalid lines, the reason is
    ``field_count``, or ``too_long`` or ``bad_value`` with the first invalid ``column_name``.
    """
    fields = [
        f"{_field_sql(i, dtype)} AS raw_{name}"
        for i, (name, dtype) in enumerate(schema.items())
    ]
    casts = [
        f"{_cast_sql(f'raw_{name}', dtype)} AS {name}" for name, dtype in schema.items()
    ]
    error_cases = " ".join(
        f"WHEN raw_{name} != '' AND {name} IS NULL "
        f"THEN array('{'too_long' if dtype == 'string' else 'bad_value'}', '{name}')"
        for name, dtype in schema.items()
    )
    error_sql = f"CASE WHEN field_count != {len(schema)} THEN array('field_count', NULL) {error_cases} END"
    return (
        lines.filter(F.col("line_no") > 1)
        .withColumn("line_text", strip_trailing_char(F.col("line_text"), "\r"))
        .withColumn("fields", F.split("line_text", ","))
        .selectExpr(*lines.columns, "size(fields) AS field_count", *fields)
        .selectExpr("*", *casts)
        .selectExpr("*", f"{error_sql} AS fault")
        .selectExpr(
            *schema,
            *[name for name in lines.columns if name != "line_text"],
            "fault[0] AS reason",
            "fault[1] AS column_name",
            "IF(fault IS NULL, NULL, line_text) AS line_text",
        )
    )
