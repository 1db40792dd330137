"""Overflow-safe arithmetic on 64-bit metric values, with results independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substitute for a zero divisor in reports.
EPSILON = 1e-9

_HALF_WORD = 2**32


def guard_zero(divisor: Column, epsilon: float | None = EPSILON) -> Column:
    """Cast a divisor to double, replacing zero with ``epsilon``. ``None`` gives a null quotient."""
    return F.when(divisor == 0, F.lit(epsilon)).otherwise(divisor.cast("double"))


def positive(value: Column) -> Column:
    """Return the value if it is greater than zero, otherwise null."""
    return F.when(value > 0, value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def growth_pct(current: Column, previous: Column) -> Column:
    """Return the percentage growth over ``previous``, which must be non-zero."""
    return (current / previous - 1) * 100


def to_decimal(value: Column) -> Column:
    """Cast an integer to decimal, for sums and differences that can exceed 64 bits."""
    return value.cast("decimal(38,0)")


def change_pct(new: Column, old: Column) -> Column:
    """Return the percentage change relative to ``abs(old)``, or null if ``old`` is zero or null."""
    # Subtraction risks overflow only for opposite signs, and cancellation only for equal signs.
    change = F.when((new < 0) == (old < 0), (new - old).cast("double")).otherwise(
        new.cast("double") - old.cast("double")
    )
    return F.try_divide(change, F.abs(old.cast("double"))) * 100


def exact_sum(value: Column) -> Column:
    """Aggregate function: return the exact sum as a decimal."""
    return F.sum(to_decimal(value))


def deterministic_sum(value: Column) -> Column:
    """Aggregate function: sum doubles as decimals so the result is independent of row order."""
    return F.sum(value.cast("decimal(38,10)")).cast("double")


def exact_mean(value: Column) -> Column:
    """Aggregate function: return the mean as a double, bit-identical for any row order.

    ``avg`` sums doubles and loses precision beyond 2**53. Summing the high and low 32 bits as
    separate integers is exact and much faster than a decimal sum, for up to two billion values.
    """
    high_sum = F.sum(F.shiftright(value, 32)).cast("double")
    low_sum = F.sum(value.bitwiseAND(_HALF_WORD - 1))
    return F.try_divide(high_sum * _HALF_WORD + low_sum, F.count(value))


def sum_if(condition: Column, count_col: str) -> Column:
    """Aggregate function: sum ``count_col`` over matching rows, or return 0 if there are none."""
    return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))
