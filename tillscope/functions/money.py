"""Exact decimal arithmetic for monetary amounts.

Amounts stay decimal through every sum and comparison, so results do not depend on how the rows are
partitioned. Values are rounded half away from zero (HALF_UP).
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide
from pyspark.sql.types import DecimalType

from tillscope.functions.columns import column

MONEY_SUM_TYPE = "decimal(28,2)"


def decimal_lit(number: float | Decimal) -> Column:
    """Create a decimal literal from the number's string form to avoid floating-point representation error."""
    return lit(Decimal(str(number)))


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, places: int = 2
) -> Column:
    """Divide an exact amount by an integer and round the result, returning null if the denominator is 0."""
    quotient = try_divide(
        column(numerator).cast("decimal(30,6)"),
        column(denominator).cast("decimal(20,0)"),
    )
    return F.round(quotient, places).cast(f"decimal(28,{places})")


def rounded_mean(amount: Column | str, places: int = 2) -> Column:
    """Return the rounded mean of the non-null amounts in a group, using decimal arithmetic."""
    return rounded_ratio(F.sum(amount), count(amount), places)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast a final report's decimal columns to double, for tools without decimal support."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
