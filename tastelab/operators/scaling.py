"""Imputation and standardization of numeric features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from tastelab.operators.columns import unpivot_numeric_columns
from tastelab.operators.quantiles import exact_quantiles


class FeatureScale(NamedTuple):
    """Parameters for one feature: impute missing values with ``fill``, then apply ``(value - mean) / deviation``."""

    fill: float
    mean: float
    deviation: float


@dataclass(frozen=True)
class FeatureScaler:
    """Fitted fill values, means and population standard deviations. Constant features are scaled to 0.

    MLlib's built-in stages are avoided because they use an approximate median and the sample standard deviation.
    """

    scales: Mapping[str, FeatureScale]

    @classmethod
    def fit_zero_filled(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Fit the scaler, imputing null, NaN and infinite values with 0."""
        return cls._fit(df, dict.fromkeys(features, 0.0))

    @classmethod
    def fit_median_filled(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Fit the scaler, imputing missing values with the exact median. Features with no values are skipped."""
        medians = dict(
            exact_quantiles(
                unpivot_numeric_columns(df, features), {"median": 0.5}
            ).collect()
        )
        return cls._fit(
            df, {name: medians[name] for name in features if name in medians}
        )

    @classmethod
    def _fit(cls, df: DataFrame, fill_values: Mapping[str, float]) -> Self:
        if not fill_values:
            return cls({})
        imputed_df = df.selectExpr(
            *[
                f"{_impute_sql(name, fill)} AS {name}"
                for name, fill in fill_values.items()
            ]
        )
        stats_df = imputed_df.selectExpr(
            *[
                f"array(min({c}), max({c}), avg({c}), stddev_pop({c}))"
                for c in fill_values
            ]
        )
        scales = {}
        for (name, fill), (low, high, mean, stddev) in zip(
            fill_values.items(), stats_df.first(), strict=True
        ):
            scales[name] = (
                FeatureScale(fill, low or 0.0, 1.0)
                if low == high
                else FeatureScale(fill, mean, stddev)
            )
        return cls(scales)

    def expressions(self) -> dict[str, str]:
        """Return the SQL expression that imputes and standardizes each feature."""
        return {
            name: f"({_impute_sql(name, scale.fill)} - ({scale.mean!r}D)) / {scale.deviation!r}D"
            for name, scale in self.scales.items()
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted feature with its standardized value."""
        exprs = self.expressions()
        return df.selectExpr(
            *[
                f"{exprs[name]} AS {name}" if name in exprs else name
                for name in df.columns
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the fitted parameters as a Parquet table with one row per feature."""
        rows = [
            (index, name, *scale)
            for index, (name, scale) in enumerate(self.scales.items())
        ]
        df = spark.createDataFrame(
            rows,
            "place int, feature string, fill double, mean double, deviation double",
        )
        df.repartition(1).write.parquet(path, mode="overwrite")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a scaler written by ``save``."""
        return cls(
            {
                name: FeatureScale(*scale)
                for _, name, *scale in sorted(spark.read.parquet(path).collect())
            }
        )


def _impute_sql(name: str, fill_value: float) -> str:
    return f"if(abs(double({name})) < double('inf'), double({name}), {fill_value!r}D)"
