"""Top-k selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastelab.functions.numeric import score_desc

_MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 256


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with a 1-based row number in the ``rank`` column.

    No task receives an entire group: Spark limits each group to ``k`` rows map-side, before the shuffle
    (a partial ``WindowGroupLimit``). If ``k`` exceeds the threshold for that, salted subgroups are limited first.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")

    def limit_groups(input_df: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy(*group_cols, *salt).orderBy(*order_by)
        return input_df.withColumn(rank, F.row_number().over(window)).filter(
            f"{rank} <= {k}"
        )

    if k > int(df.sparkSession.conf.get(_MAP_SIDE_LIMIT_SETTING)):
        df = limit_groups(df, F.pmod(F.xxhash64(*df.columns), _SALT_BUCKETS))
    return limit_groups(df)


def top_scored_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, tiebreaker: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by score (nine decimal places), then ``tiebreaker``, with their ``rank``."""
    return top_k_per_group(df, group_cols, [score_desc(score_col), tiebreaker], k)


def keep_first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``key_cols``, keeping the first row by ``order_by``. Rows with a null key column are dropped."""
    valid_df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in key_cols))
    return top_k_per_group(valid_df, key_cols, order_by, 1, rank="_place").drop(
        "_place"
    )


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows of the whole DataFrame by ``order_by``, with a 1-based ``rank`` column."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )
