"""Division helpers and the three rounding modes used for published metrics.

The modes differ only on ties, but ties are common in ratios of small counts:

=====================  ====  ====  ====
function               1/8   1/40  3/40
=====================  ====  ====  ====
``round_scaled``       0.12  0.02  0.08
``round_binary``       0.12  0.03  0.07
``divide_half_up``     0.13  0.03  0.08
=====================  ====  ====  ====
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    format_number,
    lit,
    nullif,
    rint,
    try_divide,
    when,
)

WIDE_INTEGER = "decimal(38,0)"


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, e.g. after a left join or an empty aggregate."""
    return coalesce(value, lit(0))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide exactly and truncate toward zero to a bigint; null if the divisor is null."""
    return call_function("div", dividend, lit(divisor))


def round_scaled(value: Column) -> Column:
    """Round a double to two decimals: multiply by 100, round half to even, divide by 100."""
    return rint(value * 100) / 100


def round_binary(rate: Column) -> Column:
    """Round a rate's exact binary value to two decimals, half to even.

    Scaling by 100 can only round incorrectly when the product is an exact tie, so only those
    rows incur the cost of exact decimal formatting.
    """
    is_tie = (rate * 100) % 1 == 0.5
    return when(is_tie, format_number(rate, 2).cast("double")).otherwise(
        round_scaled(rate)
    )


def divide_half_up(count: Column, total: Column, decimals: int) -> Column:
    """Divide two counts exactly and round half up; null if the total is 0."""
    scale = 10**decimals
    total = nullif(total, lit(0)).cast(WIDE_INTEGER)
    return (
        integer_divide(count.cast(WIDE_INTEGER) * (2 * scale) + total, total * 2)
        / scale
    )


def amount_per_unit(amount: Column | str, units: Column | str) -> Column:
    """Divide an exact decimal sum by ``units`` as an unrounded double; null if ``units`` is 0."""
    amount = col(amount) if isinstance(amount, str) else amount
    return try_divide(amount.cast("double"), units)
