"""Vector functions for numeric arrays that may contain nulls, NaN and infinities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    forall,
    isnotnull,
    lit,
    size,
    sqrt,
    transform,
    when,
)

from tallyhouse.functions.numbers import is_finite


def finite_magnitudes(vector: Column) -> Column:
    """Return the absolute value of each element as a double. Null and non-finite elements become null."""
    return transform(
        vector, lambda element: when(is_finite(element), F.abs(element).cast("double"))
    )


def l2_norm(magnitudes: Column) -> Column:
    """Return the Euclidean norm, ignoring nulls."""
    return sqrt(
        aggregate(magnitudes, lit(0.0), lambda acc, x: acc + coalesce(x * x, lit(0.0)))
    )


def argmax_position(magnitudes: Column) -> Column:
    """Return the 1-based position of the first maximum, or null if all elements are null."""
    return array_position(magnitudes, array_max(magnitudes)).cast("int")


def is_finite_vector(vector: Column) -> Column:
    """Check whether a vector is non-empty and all its elements are finite. Returns null for a null vector."""
    return (size(vector) > 0) & forall(
        vector, lambda element: isnotnull(element) & is_finite(element)
    )
