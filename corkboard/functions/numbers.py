"""Integer arithmetic that stays exact beyond the 53-bit precision of a double."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(dividend: Column, divisor: int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function(
        "div", dividend.cast("bigint"), F.lit(divisor).cast("bigint")
    )


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return the ceiling of ``dividend / divisor`` for non-negative dividends."""
    return int_div(dividend + (divisor - 1), divisor)
