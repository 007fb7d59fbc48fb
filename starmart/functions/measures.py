"""Repair rules and aggregates for monetary amounts and quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(quantity: Column, price: Column) -> Column:
    """Multiply quantity by the absolute price using 64-bit arithmetic."""
    return quantity * F.abs(price.cast("bigint"))


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Recompute the amount from quantity and price, falling back to ``amount`` if positive."""
    return F.coalesce(line_amount(quantity, price), F.when(amount > 0, amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the price if positive, otherwise the amount per unit truncated toward zero."""
    units = F.when(quantity != 0, F.abs(quantity.cast("bigint")))
    return F.when(price > 0, price).otherwise(
        F.call_function("div", amount, units).cast("int")
    )


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))
