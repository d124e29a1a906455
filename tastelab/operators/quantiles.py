"""Exact quantiles for columns of any cardinality."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.operators.running import with_running_total


def exact_quantiles(df: DataFrame, probabilities: Mapping[str, float]) -> DataFrame:
    """Compute quantiles of ``value`` per ``feature`` of an unpivoted table, one column per ``probabilities`` entry.

    Quantile p is linearly interpolated at position p(n - 1) of the sorted non-null values. Spark's built-in
    ``percentile`` collects all distinct values of a column in one task; this function ranks them in parallel.
    """
    value_counts = (
        df.filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("copies"))
    )
    cumulative_counts = with_running_total(
        value_counts, ["feature"], ["value"], "copies", "through", total="n"
    )

    def value_at(position):
        return F.min(F.when(F.col("through") > position, F.col("value")))

    def quantile(p):
        position = (F.col("n") - 1) * p
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return cumulative_counts.groupBy("feature").agg(
        *[quantile(p).alias(name) for name, p in probabilities.items()]
    )
