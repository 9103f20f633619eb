"""Exact integer arithmetic. Ids and large counts are never cast to double."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, when

WIDE_INTEGER = "decimal(38,0)"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide a bigint, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def percentage(part: Column, total: Column) -> Column:
    """Return 100 * part / total, rounded half up to one decimal place, or null if the total is zero.

    Rounding uses integer arithmetic because floating-point error can put a value just below an exact half.
    """
    tenths = call_function("div", part.cast("bigint") * 2000 + total, total * 2)
    return when(total != 0, tenths / 10)
