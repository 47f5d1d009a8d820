"""Money arithmetic, using decimals to avoid floating-point rounding errors."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from starloom.model import MONEY_TOTAL

# Fraction of each order's price that the platform keeps.
PLATFORM_FEE_RATE = Decimal("0.1")


def platform_fee(total: Column) -> Column:
    """Return the platform's share of ``total``, unrounded."""
    return total * F.lit(PLATFORM_FEE_RATE)


def craftsman_payout(total: Column) -> Column:
    """Return the sellers' share of ``total``, unrounded."""
    return total * F.lit(1 - PLATFORM_FEE_RATE)


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_TOTAL)


def total_money(amount: Column | str) -> Column:
    """Aggregate: sum ``amount``, returning 0 if there are no non-null values."""
    return money_or_zero(F.sum(amount))


def mean_price(total: Column, count: Column) -> Column:
    """Return the mean of ``count`` prices to 15 decimal places, or null if there are none.

    Spark's ``avg`` keeps only six places, which can cause double-rounding errors when the result
    is later rounded to cents.
    """
    return F.try_divide(total.cast(MONEY_TOTAL), count)


def round_to_type(value: Column, data_type: DataType) -> Column:
    """Round half away from zero and cast to a decimal or integer type; null on overflow."""
    scale = data_type.scale if isinstance(data_type, DecimalType) else 0
    return F.round(value, scale).try_cast(data_type)
