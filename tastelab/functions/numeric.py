"""Numeric expressions with well-defined results for nulls, zeros and constants, with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are rounded to nine decimal places for ranking, because the last digits of a sum depend on the partitioning.
SCORE_SCALE = 1e9
SCORE_STEP = 1 / SCORE_SCALE


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def threshold_label(count: Column, threshold: int) -> Column:
    """Return a binary label: 1 if ``count`` is at least ``threshold``, 0 if it is below."""
    return (count >= threshold).cast("int")


def score_desc(score_col: str) -> Column:
    """Return a descending sort expression for a score rounded to nine decimal places."""
    return F.rint(F.col(score_col) * SCORE_SCALE).desc_nulls_last()


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: check for at least two distinct values.

    Compares min and max, because rounding error can give a constant column a non-zero variance.
    """
    return F.min(value) < F.max(value)


def pearson_corr(x: Column | str, y: Column | str) -> Column:
    """Aggregate: compute the Pearson correlation, or null if either column is constant.

    Both columns must be null in the same rows.
    """
    return F.when(
        is_non_constant(x) & is_non_constant(y),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def sample_stddev(value: Column | str) -> Column:
    """Aggregate: compute the sample standard deviation; exactly 0 for a constant, null for fewer than two values."""
    return F.stddev_samp(value) * is_non_constant(value).cast("int")
