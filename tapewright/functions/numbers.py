"""Column functions for parsing numbers from untrusted strings and handling NaN and infinite doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

# Spark's casts also accept "1.5d", "0x1p3" and "NaN", so the format is validated before casting.
DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def is_finite(value: Column | str) -> Column:
    """Check that a double is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid or not finite."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a decimal string as a long, rounding half away from zero.

    Returns null if the string is invalid or the result overflows 64 bits.
    """
    rounded = text.try_cast("decimal(38,0)").try_cast("long")
    # Rescaling a decimal such as 1e-999999999 would stall the task, so near-zero values skip the decimal cast.
    is_near_zero = F.abs(text.try_cast("double")) < 0.25
    return when(text.rlike(DECIMAL_PATTERN), when(is_near_zero, 0).otherwise(rounded))


def safe_double(text: Column, default: float | None = 0.0) -> Column:
    """Parse with ``parse_double``, falling back to ``default`` for null or invalid input."""
    return coalesce(parse_double(text), lit(default))


def safe_integer(text: Column, default: int | None = 0) -> Column:
    """Parse with ``parse_integer``, falling back to ``default`` for null or invalid input."""
    return coalesce(parse_integer(text), lit(default))


def has_ambiguous_rounding(value: Column) -> Column:
    """Check whether a double in long range may be too imprecise to round correctly: very large, or ending in .5."""
    return F.abs(value).between(2.0**52, 2.0**63) | (F.abs(value % 1) == 0.5)


def nearest_integer(value: Column) -> Column:
    """Round a double to a long, half away from zero. Returns null for NaN or on 64-bit overflow."""
    # Casts truncate towards zero. Unlike ``F.round()``, they avoid allocating a BigDecimal for every value.
    rounded = value.cast("long") + (value % 1 * 2).cast("long")
    return when((value >= -(2.0**63)) & (value < 2.0**63), rounded)
