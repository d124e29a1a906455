"""Helpers for renaming, adding and unpivoting DataFrame columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.functions.numeric import finite
from tastelab.functions.text import quote_identifier


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prepend ``prefix`` to every column name."""
    return df.toDF(*[prefix + name for name in df.columns])


def ensure_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add each missing column with its default value."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: F.lit(value)
            for name, value in defaults.items()
            if name not in existing_cols
        }
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value`` (cast to ``value_type``), retaining the ``keep`` columns."""
    cast_exprs = [
        f"CAST({quote_identifier(name)} AS {value_type}) AS {quote_identifier(name)}"
        for name in columns
    ]
    if not cast_exprs:
        return df.selectExpr(
            *keep, "'' AS feature", f"CAST(NULL AS {value_type}) AS value"
        ).limit(0)
    return df.selectExpr(*keep, *cast_exprs).unpivot(
        list(keep), None, "feature", "value"
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric and boolean columns as doubles, replacing NaN and infinite values with null."""
    return unpivot_columns(df, columns, "double", keep).withColumn(
        "value", finite(F.col("value"))
    )


def fill_missing_features(
    stats_df: DataFrame, features: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Ensure every feature has a row in ``stats_df``, with ``count_cols`` set to 0 for features without values."""
    feature_names = F.lit(list(features)).cast("array<string>")
    features_df = stats_df.sparkSession.range(1).select(
        F.explode(feature_names).alias("feature")
    )
    return features_df.join(stats_df, "feature", "left").fillna(0, list(count_cols))
