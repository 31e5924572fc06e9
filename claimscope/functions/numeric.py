"""Numeric expressions with explicit handling of nulls, division by zero and infinities."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    count,
    expr,
    lit,
    log10,
    try_divide,
    try_element_at,
    when,
)

from claimscope.functions.columns import ColumnOrName, as_column, quoted

# Billions of values of this bit width can be summed in a double without rounding error.
SLICE_BITS = 20


def finite_or_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def all_finite(col_names: Sequence[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    predicate = " AND ".join(
        f"abs({quoted(name)}) < double('infinity')" for name in col_names
    )
    return expr(f"({predicate}) IS TRUE")


def safe_ratio(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning null if the divisor is zero."""
    return try_divide(numerator, divisor)


def ratio_or_zero(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning 0 if the divisor is zero, as is conventional for precision and recall."""
    return coalesce(safe_ratio(numerator, divisor), lit(0.0))


def clip(
    value: ColumnOrName, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clamp a value to the given bounds. Unlike `least` and `greatest`, this preserves nulls."""
    value = clipped = as_column(value)
    if lower is not None:
        clipped = when(value < lower, lower).otherwise(clipped)
    if upper is not None:
        clipped = when(value > upper, upper).otherwise(clipped)
    return clipped


def as_flag(condition: Column, unknown: int = 0) -> Column:
    """Convert a boolean condition to 1 or 0, filling nulls with `unknown`."""
    return coalesce(condition.cast("int"), lit(unknown))


def in_list_flag(value: ColumnOrName, options: Sequence[str]) -> Column:
    """Return 1 if the value exactly matches one of `options`, else 0."""
    return as_flag(as_column(value).isin(*options))


def bucket_number(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the value's 1-based bucket index, or null if it is out of range.

    Each bucket includes its upper edge; the first also includes its lower edge.
    """
    value = as_column(value)
    bucket = when(value < edges[0], None)
    for index, upper in enumerate(edges[1:], start=1):
        bucket = bucket.when(value <= upper, index)
    return bucket


def bucketize(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the bucket assigned by `bucket_number`."""
    if len(labels) != len(edges) - 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) - 1} labels, got {len(labels)}"
        )
    return try_element_at(lit(list(labels)), bucket_number(value, edges))


def log_scale(value: ColumnOrName) -> Column:
    """Return the base-10 logarithm, or null for zero and negative values."""
    return log10(value)


def round_half_even(value: ColumnOrName, scale: int) -> Column:
    """Apply banker's rounding, as used for published metrics and scores."""
    return bround(value, scale)


def stable_sum(col_name: str, total_bits: int = 53) -> Column:
    """Sum a double column independently of row order, returning 0 if there are no values.

    The low-order bits of a plain sum vary with partitioning, which is enough to train a different
    tree from the same seed. Here each value is split into 20-bit slices. Slices of the same scale
    sum exactly, so the result is deterministic while the total stays below 2 ** `total_bits`.
    Beyond that it is as accurate as a plain sum.
    """
    column = quoted(col_name)
    max_exponent = math.ceil((total_bits - 53) / SLICE_BITS) * SLICE_BITS
    scales = (
        2.0**exponent
        for exponent in range(-2 * SLICE_BITS, max_exponent + 1, SLICE_BITS)
    )
    rounded = [f"rint({column} * {1 / scale}d) * {scale}d" for scale in scales]
    slice_sum = " + ".join(
        f"sum({finer} - {coarser})" for finer, coarser in pairwise([column, *rounded])
    )
    # Low-order slices overflow only when values are large enough to make them negligible.
    residual = f"if(abs({slice_sum}) < double('infinity'), {slice_sum}, 0d)"
    return expr(f"coalesce({residual} + sum({rounded[-1]}), 0d)")


def stable_mean(col_name: str, total_bits: int = 53) -> Column:
    """Compute a column's mean using `stable_sum`, returning null if there are no values."""
    return safe_ratio(stable_sum(col_name, total_bits), count(as_column(col_name)))
