"""Monetary expressions. Amounts are summed as decimals and cast to double only after rounding for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY_TOTAL


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal amount to cents (half away from zero) and cast it to double."""
    return F.round(amount, 2).cast("double")


def to_decimal(column: str) -> Column:
    """Cast a reported amount or count to decimal so it can be summed without precision loss."""
    return F.col(column).cast("decimal(26,2)")


def exact_mean(total: Column, count: Column) -> Column:
    """Return `total / count` to 14 decimal places, or null if there are no values.

    `avg` keeps only 8 decimal places, which is too few to round a large group's mean correctly to cents.
    """
    return F.try_divide(total.cast(MONEY_TOTAL), count)


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))
