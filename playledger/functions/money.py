"""Exact monetary arithmetic and safe division.

Amounts arrive as doubles but are summed as decimals, so totals, ranks and ties do not depend
on partitioning. They are cast back to doubles only in final reports.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

from playledger.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(28,8)"


def to_money(amount: ColumnOrName) -> Column:
    """Cast a dollar amount to a decimal with scale 8."""
    return as_column(amount).cast(MONEY_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate the exact sum of the amounts matching ``where``, returning 0 if there are none."""
    amount = to_money(amount) if where is None else when(where, to_money(amount))
    return to_money(coalesce(F.sum(amount), lit(0)))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert dollars to integer cents, rounding half away from zero."""
    return F.round(to_money(amount) * 100).cast("long")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimal_places: int
) -> Column:
    """Divide counts or monetary amounts, rounding half away from zero to ``decimal_places``.

    Integer division determines the last digit, so precision loss cannot misround an exact tie.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    scale = 10**decimal_places
    magnitude = call_function(
        "div",
        F.abs(numerator) * (2 * scale) + F.abs(denominator),
        F.abs(denominator) * 2,
    )
    scaled_ratio = when((numerator < 0) == (denominator < 0), magnitude).otherwise(
        -magnitude
    )
    return when(denominator != 0, scaled_ratio / scale)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, the output type for monetary amounts in reports."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        df.withColumns({name: col(name).cast("double") for name in decimal_cols})
        if decimal_cols
        else df
    )
