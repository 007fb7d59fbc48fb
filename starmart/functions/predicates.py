"""Null-safe predicates and a helper for labeling rows with the conditions they match."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_safe_isin(column: Column, values: Collection) -> Column:
    """Like ``isin``, but ``None`` in ``values`` matches null."""
    is_in_values = column.isin([value for value in values if value is not None])
    return is_in_values | column.isNull() if None in values else is_in_values


def equals_any(column: Column, values: Sequence) -> Column:
    """Like ``null_safe_isin``, but built as a balanced OR tree of equality predicates.

    Parquet can skip pages for equality predicates, but not for an IN list.
    """
    if len(values) < 2:
        return column.eqNullSafe(values[0]) if values else F.lit(False)
    mid = len(values) // 2
    return equals_any(column, values[:mid]) | equals_any(column, values[mid:])


def is_negative_or_null(name: str) -> Column:
    """Return whether the column is negative or null. Zero is not flagged."""
    return (F.col(name) < 0) | F.col(name).isNull()


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of matching conditions in order, or null if none match."""
    matching_names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.nullif(F.concat_ws(",", *matching_names), F.lit(""))
