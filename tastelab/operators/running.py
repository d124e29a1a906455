"""Running totals and row numbers over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastelab.sources.storage import checkpoint


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: Column | str,
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add ``output_col`` with the inclusive cumulative sum of ``value_col`` per group, ordered by ``order_by``.

    ``total`` optionally names an additional column for the group total.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned, the window
    runs within each partition, and only the partition totals are accumulated across partitions.
    Group columns must not be null, and ``order_by`` must have no ties within a group.
    """
    # Range boundaries are sampled, so checkpoint to keep them consistent across both uses below.
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_cols = [*group_cols, "_range"]
    preceding_ranges = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(*partition_cols)
        .agg(F.sum(value_col).alias("_total"))
        .withColumn(
            "_offset", F.coalesce(F.sum("_total").over(preceding_ranges), F.lit(0))
        )
    )
    if total:
        offsets = offsets.withColumn(
            total, F.sum("_total").over(Window.partitionBy(*group_cols))
        )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(offsets, partition_cols)
        .withColumn(
            output_col, F.col("_offset") + F.sum(value_col).over(running_window)
        )
        .drop("_range", "_total", "_offset")
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group, ordered by ``order_by``."""
    return with_running_total(df, group_cols, order_by, F.lit(1), output_col)
