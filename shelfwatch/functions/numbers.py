"""Parse numbers and prices from text, and compare prices with costs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import ColumnOrName, to_column

# Integers of up to 15 digits are exactly representable as both long and double.
_INTEGER_PATTERN = r"^ *\d{1,15} *\z"
_FLOAT_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"


def number(text: ColumnOrName) -> Column:
    """Parse 1 to 15 digits with optional surrounding spaces as a long; null for other text."""
    return F.regexp_substr(text, F.lit(_INTEGER_PATTERN)).cast("long")


def real_number(text: ColumnOrName) -> Column:
    """Parse a number such as `4.9` as a double; null for invalid text, `NaN` and overflow."""
    value = F.regexp_substr(text, F.lit(_FLOAT_PATTERN)).cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def strip_currency(price: ColumnOrName) -> Column:
    """Remove the rupiah symbol and thousands separators from a price string."""
    return F.replace(F.replace(price, F.lit("Rp")), F.lit("."))


def amount(price: ColumnOrName) -> Column:
    """Parse a rupiah price, so `Rp12.500` becomes 12500; null for ranges and non-numeric text."""
    return number(strip_currency(price))


def saving_ratio(
    cost: ColumnOrName, price: ColumnOrName, pack_count: ColumnOrName | int = 1
) -> Column:
    """Return the fraction of our unit `cost` saved by buying a pack of `pack_count` at `price`.

    Dividing only once, in whole hundredths, keeps a saving of exactly 10% equal to 0.1, so
    floating-point error cannot push it over a threshold.
    """
    pack_cost = (to_column(cost) * 100).cast("double") * to_column(pack_count)
    return F.try_divide(pack_cost - to_column(price) * 100, pack_cost)


def rounded_saving_ratio(cost: ColumnOrName, price: ColumnOrName) -> Column:
    """Return the single-item `saving_ratio`, rounded HALF_UP to two places without float error."""
    decimal_cost = to_column(cost).cast("decimal(18,2)")
    ratio = F.try_divide(
        decimal_cost - to_column(price).cast("decimal(15,0)"), decimal_cost
    )
    return F.round(ratio, 2).cast("double")
