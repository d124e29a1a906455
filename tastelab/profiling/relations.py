"""Feature correlations and feature statistics by group or label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.functions.numeric import (
    finite,
    pearson_corr,
    sample_stddev,
    is_non_constant,
)
from tastelab.functions.text import quote_identifier
from tastelab.operators.columns import fill_missing_features, unpivot_numeric_columns
from tastelab.profiling.summary import get_numeric_columns


def compute_correlations(df: DataFrame) -> DataFrame:
    """Compute Pearson's ``r`` for each pair of numeric or boolean columns, over the ``n`` rows where both are finite."""
    numeric_columns = get_numeric_columns(df)
    columns = [
        name
        for name, dtype in df.dtypes
        if name in numeric_columns or dtype == "boolean"
    ]
    values = F.array(*[finite(F.col(quote_identifier(name))) for name in columns]).cast(
        "array<double>"
    )
    lower_triangle = (
        df.select(values.alias("values"))
        .select("values", F.posexplode("values").alias("later", "x"))
        .withColumn("earlier", F.expr("explode(sequence(0, later))"))
        .withColumn("y", F.expr("values[earlier]"))
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("earlier", "later")
        .agg(F.count("*").alias("n"), pearson_corr("x", "y").alias("r"))
    )
    column_names = F.lit(columns).cast("array<string>")
    column_pairs = (
        df.sparkSession.range(1)
        .select(F.posexplode(column_names).alias("a", "column_a"))
        .select("*", F.posexplode(column_names).alias("b", "column_b"))
        .withColumns({"earlier": F.least("a", "b"), "later": F.greatest("a", "b")})
    )
    return column_pairs.join(lower_triangle, ["earlier", "later"], "left").selectExpr(
        "column_a", "column_b", "coalesce(n, 0) AS n", "r"
    )


def compute_group_profiles(
    df: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's mean and standard deviation per group; ``z`` is the mean's z-score in the whole table."""
    values = unpivot_numeric_columns(df, features, keep=[group_col])
    overall_stats = values.groupBy("feature").agg(
        F.avg("value").alias("overall_mean"),
        F.when(is_non_constant("value"), F.stddev_pop("value")).alias("overall_std"),
    )
    return (
        values.filter(F.col(group_col).isNotNull())
        .groupBy(group_col, "feature")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            sample_stddev("value").alias("std"),
        )
        .join(F.broadcast(overall_stats), "feature")
        .selectExpr(
            group_col,
            "feature",
            "n",
            "mean",
            "std",
            "(mean - overall_mean) / overall_std AS z",
        )
    )


def compare_features_by_label(
    df: DataFrame, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's missing count, per-class count and mean, and correlation with a 0/1 label."""
    value, label = F.col("value"), F.col(label_col)
    positive_value = F.when(label == 1, value)
    negative_value = F.when(label == 0, value)
    stats = (
        unpivot_numeric_columns(df, features, keep=[label_col])
        .groupBy("feature")
        .agg(
            F.count_if(value.isNull()).alias("n_missing"),
            F.count(positive_value).alias("n_preferred"),
            F.avg(positive_value).alias("mean_preferred"),
            F.count(negative_value).alias("n_other"),
            F.avg(negative_value).alias("mean_other"),
            pearson_corr(value, F.when(value.isNotNull(), label)).alias("r"),
        )
    )
    return fill_missing_features(
        stats, features, ["n_missing", "n_preferred", "n_other"]
    )
