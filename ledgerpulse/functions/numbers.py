"""Ratios, flags and totals with explicit null and zero handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(value: Column | str) -> Column:
    """Cast the value to double."""
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Return `part / whole` as a double; null when `whole` is 0 or either operand is null."""
    return F.try_divide(as_double(part), as_double(whole))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0).cast("long")


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum decimal amounts exactly, then cast the total to double."""
    return sum_or_zero(amount).cast("double")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform truncating integer division without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_quotient(dividend: Column, divisor: Column, places: int = 2) -> Column:
    """Divide two integers, rounding half away from zero; null for a zero divisor.

    Uses integer arithmetic so ties round correctly: as a double, 29 / 200 is just below 0.145.
    """
    scale = 10**places
    abs_divisor = F.abs(divisor)
    magnitude = integer_divide(
        F.abs(dividend).cast("long") * (2 * scale) + abs_divisor, abs_divisor * 2
    )
    scaled_quotient = F.when((dividend < 0) == (divisor < 0), magnitude).otherwise(
        -magnitude
    )
    return F.when(divisor != 0, scaled_quotient / scale)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to `[lower, upper]`; null stays null."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
