"""Per-column summary statistics for any table. NaN and infinite values are treated as missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tastelab.functions.numeric import finite, sample_stddev
from tastelab.functions.text import quote_identifier
from tastelab.operators.columns import (
    fill_missing_features,
    unpivot_columns,
    unpivot_numeric_columns,
)
from tastelab.operators.quantiles import exact_quantiles

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, sorted by all columns so that the result is deterministic."""
    return df.orderBy(
        *[F.asc_nulls_last(quote_identifier(name)) for name in df.columns]
    ).limit(n)


def get_column_info(df: DataFrame) -> DataFrame:
    """Return each column's type, row count and non-null count, computed in a single pass."""

    def build_info_struct(name: str, dtype: str) -> Column:
        value = F.col(quote_identifier(name))
        non_null_count = F.count(
            finite(value) if dtype in ("double", "float") else value
        )
        return F.struct(F.lit(name), F.lit(dtype), F.count("*"), non_null_count)

    column_info = df.agg(
        F.array(*[build_info_struct(name, dtype) for name, dtype in df.dtypes]).alias(
            "columns"
        )
    )
    return column_info.select(F.inline("columns")).toDF(
        "column_name", "data_type", "n_rows", "n_non_null"
    )


def compute_column_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's type and exact row, non-null and distinct counts."""
    counts = (
        _value_counts(df, df.columns)
        .groupBy("feature")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.expr("sum(copies) FILTER (WHERE value IS NOT NULL)").alias("n_non_null"),
            F.count("value").alias("n_distinct"),
        )
    )
    count_columns = counts.columns[1:]
    dtype_map = F.create_map(
        *[F.lit(item) for name_and_type in df.dtypes for item in name_and_type]
    )
    return fill_missing_features(counts, df.columns, count_columns).select(
        F.col("feature").alias("column_name"),
        dtype_map[F.col("feature")].alias("data_type"),
        *count_columns,
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Compute moments and exact quartiles for numeric columns, and the most frequent value for the rest."""
    numeric_columns = get_numeric_columns(df)
    categorical_stats = _describe_categorical_columns(
        df, [name for name in df.columns if name not in numeric_columns]
    )
    stats = categorical_stats.unionByName(
        _describe_numeric_columns(df, numeric_columns), allowMissingColumns=True
    )
    return stats.withColumnRenamed("feature", "column_name")


def compute_approx_quartiles(
    df: DataFrame, features: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Compute each feature's exact count, min and max, and quartiles within a relative rank error of 1/``accuracy``."""
    stats = (
        unpivot_numeric_columns(df, features)
        .groupBy("feature")
        .agg(
            F.count("value").alias("n"),
            F.min("value").alias("min"),
            F.percentile_approx("value", list(QUARTILES.values()), accuracy).alias(
                "quartiles"
            ),
            F.max("value").alias("max"),
        )
    )
    quartiles = [F.col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)]
    return fill_missing_features(stats, features, ["n"]).select(
        "feature", "n", "min", *quartiles, "max"
    )


def _describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values = unpivot_numeric_columns(df, columns)
    moments = values.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        sample_stddev("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    stats = fill_missing_features(
        moments.join(exact_quantiles(values, QUARTILES), "feature"), columns, ["n"]
    )
    return stats.select("feature", "n", "mean", "std", "min", *QUARTILES, "max")


def _describe_categorical_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    stats = (
        _value_counts(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(
            F.sum("copies").alias("n"),
            F.count("*").alias("n_unique"),
            F.min_by("value", F.struct(-F.col("copies"), "value")).alias("top"),
            F.max("copies").alias("freq"),
        )
    )
    return fill_missing_features(stats, columns, ["n", "n_unique"])


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's values, cast to string. Timestamps are formatted in UTC to avoid DST ambiguity."""
    utc_timestamps = {
        name: F.expr(
            f"timestampadd(MICROSECOND, unix_micros({quote_identifier(name)}), TIMESTAMP_NTZ '1970-01-01')"
        )
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    values = unpivot_columns(df.withColumns(utc_timestamps), columns, "string")
    return values.groupBy("feature", "value").agg(F.count("*").alias("copies"))
