"""Exact money arithmetic.

Amounts are summed as integer cents and converted back to decimals for output. A sum of longs
fits in a machine word, whereas a sum of decimals does not and takes about twice as long.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(20, 2)
_INTEGRAL_TYPE = DecimalType(19, 0)
_DIVIDEND_TYPE = DecimalType(28, 6)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (_to_column(amount) * 100).cast("long")


def line_total_cents() -> Column:
    """Return an order line's total in cents: unit price times quantity."""
    return to_cents("unit_price") * col("quantity")


def cents_to_decimal(amount_cents: Column | str) -> Column:
    """Convert integer cents to an amount with two decimal places."""
    return (_to_column(amount_cents).cast(_INTEGRAL_TYPE) * lit(Decimal("0.01"))).cast(
        MONEY_TYPE
    )


def safe_divide(
    dividend: Column | str, divisor: Column | str, places: int = 2
) -> Column:
    """Divide by an integer, rounding half away from zero. Return null if the divisor is zero."""
    quotient = try_divide(
        _to_column(dividend).cast(_DIVIDEND_TYPE),
        _to_column(divisor).cast(_INTEGRAL_TYPE),
    )
    return quotient.cast(DecimalType(18 + places, places))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return integer ``part`` as a percentage of integer ``total``, to two decimal places."""
    return safe_divide(_to_column(part).cast(_INTEGRAL_TYPE) * 100, total)


def rounded_mean(value: Column | str) -> Column:
    """Aggregate function: return the exact mean of non-null values, to two decimal places."""
    return safe_divide(F.sum(value), count(value))


def mean_money(amount_cents: Column | str) -> Column:
    """Aggregate function: return the exact mean of non-null amounts, rounded to the cent."""
    return safe_divide(cents_to_decimal(F.sum(amount_cents)), count(amount_cents))
