"""Exact arithmetic on amounts that are stored as doubles."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, get, lit, log10, rint, signum, split, when

# Amounts and rates at or above these magnitudes are treated as corrupt.
AMOUNT_LIMIT = 10**10
RATE_LIMIT = 100

# One step beyond the base-10 exponents of the smallest and the largest double.
_LEAST_EXPONENT, _GREATEST_EXPONENT = -324, 309


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def hundredths(value: Column, limit: int = AMOUNT_LIMIT) -> Column:
    """Convert a double to integer hundredths, or null if it is non-finite or rounds to ``limit`` or beyond.

    Rounds the decimal representation half away from zero, so 1.005 gives 101 even though the double is
    slightly below the midpoint. Casting to decimal does the same, but formats every value as a string.
    This instead compares the value with the double nearest to the midpoint, which is exact for limits up
    to 10^12 and several times faster.
    """
    magnitude = F.abs(value)
    truncated = floor(magnitude * 100)
    rounded = truncated + (magnitude >= (truncated + 0.5) / 100).cast("bigint")
    return when(
        magnitude < (limit * 100 - 0.5) / 100, signum(value).cast("bigint") * rounded
    )


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to decimal so that its sums and products are not limited to 64 bits."""
    return value.cast("decimal(19,0)")


def fixed_point_to_double(unscaled_value: Column, scale: int) -> Column:
    """Return the double nearest to ``unscaled_value`` / 10^``scale``, for a scale of up to six."""
    return (unscaled_value * lit(Decimal(1).scaleb(-scale))).cast("double")


def decade(magnitude: Column) -> Column:
    """Return the integer d such that 10^d <= ``magnitude`` < 10^(d+1), for a positive finite double.

    ``log10`` alone can be off by one near a power of ten, so the result is checked against a lookup table of powers.
    """
    powers = ",".join(
        f"1e{exponent}" for exponent in range(_LEAST_EXPONENT, _GREATEST_EXPONENT + 1)
    )
    nearest_exponent = rint(log10(magnitude)).cast("int")
    power = get(
        split(lit(powers), ",").cast("array<double>"),
        nearest_exponent - _LEAST_EXPONENT,
    )
    return nearest_exponent - (magnitude < power).cast("int")
