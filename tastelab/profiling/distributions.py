"""Histograms and kernel density estimates.

Both compute each feature's range in a first pass and broadcast the result, which has one row per feature.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.operators.columns import unpivot_numeric_columns

# Audio features that are plotted individually.
PLOTTED_AUDIO_FEATURES = (
    "danceability",
    "energy",
    "valence",
    "acousticness",
    "instrumentalness",
    "liveness",
    "speechiness",
    "tempo",
)
DEFAULT_BINS = 20
CURVE_POINTS = 200
# Densities below this are reported as 0.
DENSITY_FLOOR = 1e-12
# Kernel cutoff in bandwidths. At this distance a Gaussian is 1e-49 of its peak, negligible in a double-precision sum.
_KERNEL_RADIUS = 15


def compute_histograms(
    df: DataFrame, features: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute an equal-width histogram per feature, including empty bins. The last bin includes the maximum."""
    values = unpivot_numeric_columns(df, features).filter("value IS NOT NULL")
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy("feature").agg(
        (F.min("value") - padding).alias("lo"), (F.max("value") + padding).alias("hi")
    )
    counts = (
        values.join(F.broadcast(ranges), "feature")
        .withColumn(
            "bin",
            F.expr(
                f"int(least(1 + floor(try_divide({bins} * (value - lo), hi - lo)), {bins}))"
            ),
        )
        .groupBy("feature", "bin")
        .agg(F.count("*").alias("n"))
    )
    return (
        ranges.withColumn("bin", F.expr(f"explode(sequence(1, {bins}))"))
        .join(counts, ["feature", "bin"], "left")
        .selectExpr(
            "feature",
            "bin",
            f"lo + (bin - 1) * (hi - lo) / {bins} AS bin_low",
            f"lo + bin * (hi - lo) / {bins} AS bin_high",
            "coalesce(n, 0) AS n",
        )
    )


def compute_density_curves(
    df: DataFrame,
    features: Sequence[str],
    num_points: int = CURVE_POINTS,
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute Gaussian kernel density estimates using Scott's rule; ``curve`` is scaled to histogram counts.

    Each distinct value contributes only to grid points within the kernel radius. Constant features produce
    no rows.
    """
    values = unpivot_numeric_columns(df, features).filter("value IS NOT NULL")
    grid_params = (
        values.groupBy("feature")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("lo"),
            F.expr("max(value) - min(value)").alias("width"),
            F.expr("stddev_samp(value) * pow(count(*), -0.2D)").alias("bandwidth"),
        )
        .filter("width > 0")
    )
    max_index = num_points - 1
    x = F.expr(f"lo + point * width / {max_index}")
    start_index = F.expr(
        f"int(greatest(floor((value - lo - {_KERNEL_RADIUS} * bandwidth) / width * {max_index}), 0))"
    )
    end_index = F.expr(
        f"int(least(ceil((value - lo + {_KERNEL_RADIUS} * bandwidth) / width * {max_index}), {max_index}))"
    )
    kernel_sums = (
        values.groupBy("feature", "value")
        .agg(F.count("*").alias("copies"))
        .join(F.broadcast(grid_params), "feature")
        .withColumn("point", F.explode(F.sequence(start_index, end_index)))
        .withColumn("z", (x - F.col("value")) / F.col("bandwidth"))
        .groupBy("feature", "point")
        .agg(
            (F.expr("sum(copies * exp(-z * z / 2))") / math.sqrt(2 * math.pi)).alias(
                "kernel_sum"
            )
        )
    )
    density = F.expr("kernel_sum / (n * bandwidth)")
    return (
        grid_params.withColumn("point", F.expr(f"explode(sequence(0, {max_index}))"))
        .join(kernel_sums, ["feature", "point"], "left")
        .withColumns(
            {
                "x": x,
                "density": F.when(density >= DENSITY_FLOOR, density).otherwise(0.0),
            }
        )
        .selectExpr(
            "feature", "point", "x", "density", f"density * n * width / {bins} AS curve"
        )
    )
