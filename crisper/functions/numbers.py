"""Arithmetic and numeric parsing that tolerate null and malformed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
NUMBER_PATTERN = r"\A[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
PRICE_PATTERN = r"\A[0-9]{1,12}(\.[0-9]{1,2})?\z"

# Wide enough for the product of two row counts, which can overflow a bigint.
LARGE_INTEGER_TYPE = "decimal(38,0)"


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite, preserving nulls. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def positive_part(value: Column) -> Column:
    """Clip negative values to 0. Unlike `greatest`, this preserves nulls."""
    return F.when(value < 0, 0).otherwise(value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Null becomes `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def units_to_cover(shortfall: Column) -> Column:
    """Return the smallest non-negative integer quantity that covers a shortfall.

    Rounds to nine decimal places first so that floating-point error never adds an extra unit.
    """
    return positive_part(F.ceil(F.round(shortfall, 9)))


def mean_to_hundredths(amount: Column, count: Column) -> Column:
    """Round `amount / count` half-to-even to two decimal places using exact integer arithmetic."""
    scaled = amount.cast(LARGE_INTEGER_TYPE) * 100
    divisor = F.nullif(count, F.lit(0)).cast(LARGE_INTEGER_TYPE)
    remainder = F.pmod(scaled, divisor)
    floor = ((scaled - remainder) / divisor).cast(LARGE_INTEGER_TYPE)
    round_up = (remainder * 2 > divisor) | (
        (remainder * 2 == divisor) & (F.pmod(floor, 2) == 1)
    )
    return (floor + round_up.cast("int")).cast("double") / 100


def parse_plain_number(text: Column, dtype: str) -> Column:
    """Parse a string as `dtype`, allowing only a minus sign, digits and, for doubles, decimals."""
    if dtype == "double":
        return finite_or_null(F.when(text.rlike(DECIMAL_PATTERN), text).try_cast(dtype))
    return F.when(text.rlike(INTEGER_PATTERN), text).try_cast(dtype)


def parse_measure(text: Column) -> Column:
    """Parse a string in decimal or scientific notation as a finite double."""
    return finite_or_null(F.when(text.rlike(NUMBER_PATTERN), text).try_cast("double"))


def parse_count(text: Column) -> Column:
    """Parse a string as an integer: 12.0 becomes 12, while 12.5 becomes null."""
    decimal_value = F.when(text.rlike(NUMBER_PATTERN), text).try_cast("decimal(38,18)")
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")).when(
        decimal_value == F.floor(decimal_value), decimal_value.try_cast("bigint")
    )


def parse_price(text: Column) -> Column:
    """Parse a price such as `$1,149.00` as an exact decimal, returning null if invalid."""
    stripped = F.translate(text, "$, ", "")
    return F.when(stripped.rlike(PRICE_PATTERN), stripped).cast("decimal(14,2)")
