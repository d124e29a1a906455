"""Equi-joins that stay parallel when the join key is skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``left.join(right, on, how)`` with a plan that lets Spark split a hot key across tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. Joining to a table that was just deduplicated or
    aggregated by the same key meets neither condition, so the hot key ends up in a single task. Adding the
    key's hash as an extra join column forces dedicated shuffles for the join. A small side is still broadcast,
    subject to Spark's broadcast threshold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if left.select(join_keys).dtypes != right.select(join_keys).dtypes:
        raise TypeError(
            f"The join key {join_keys} must have the same type on both sides, or its hashes would differ."
        )
    key_hash = F.hash(*join_keys)
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")
