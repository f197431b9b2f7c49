"""Monetary expressions. Source documents use doubles; the warehouse uses exact decimals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(20,2)"


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0.0))


def to_money(amount: Column | str) -> Column:
    """Cast to ``MONEY_TYPE``, rounding half away from zero. Null becomes 0; overflow gives null."""
    return zero_if_null(amount).try_cast(MONEY_TYPE)


def overflows(deductible: Column, copay: Column) -> Column:
    """Check whether either amount, or their sum, overflows ``MONEY_TYPE`` after rounding."""
    # Decimal casts are expensive, so only evaluate them for values near the limit.
    near_limit = F.abs(zero_if_null(deductible)) + F.abs(zero_if_null(copay)) > 9.9e7
    return (
        near_limit
        & (to_money(deductible) + to_money(copay)).try_cast(MONEY_TYPE).isNull()
    )


def sum_money(column: str) -> Column:
    """Return the exact sum of a ``MONEY_TYPE`` column."""
    return F.sum(column).cast(MONEY_TOTAL_TYPE)


def unrounded_mean(column: str) -> Column:
    """Return the mean of a ``MONEY_TYPE`` column as a double; ``avg`` would round to 6 decimals."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def rounded_mean(column: str) -> Column:
    """Return the exact mean of a ``MONEY_TYPE`` column, rounded half away from zero to cents."""
    return rounded_ratio(f"sum({column})", f"count({column})")


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions to 2 decimals, using integer division to avoid double rounding."""
    rounding_offset = f"if({numerator} < 0, -{denominator}, {denominator})"
    return F.expr(
        f"CAST(({numerator} * 200 + {rounding_offset}) div nullif(2 * {denominator}, 0) * 0.01 AS {MONEY_TYPE})"
    )
