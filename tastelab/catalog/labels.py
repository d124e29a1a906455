"""Preference labels from play counts, and the taste profile of the preferred tracks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.functions.numeric import threshold_label

# Minimum play count for a track to be labelled as preferred.
PLAYCOUNT_THRESHOLD = 2

# Columns averaged to build a taste profile.
TASTE_COLUMNS = ("popularity", "duration_ms")


def track_playcounts(plays: DataFrame) -> DataFrame:
    """Compute ``playcount`` per played track across all users. The input is not deduplicated."""
    return (
        plays.filter("track_id IS NOT NULL")
        .groupBy("track_id")
        .agg(F.count("*").alias("playcount"))
    )


def label_items(
    items: DataFrame, plays: DataFrame, threshold: int = PLAYCOUNT_THRESHOLD
) -> DataFrame:
    """Add each item's ``playcount`` and the binary label ``preferred``."""
    return (
        items.join(track_playcounts(plays), "track_id", "left")
        .fillna(0, ["playcount"])
        .withColumn("preferred", threshold_label(F.col("playcount"), threshold))
    )


def taste_profiles(labeled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count and unweighted means of the preferred items, overall or grouped by ``by``.

    Groups with no preferred items are omitted.
    """
    means = [F.avg(name).alias(f"avg_{name}") for name in TASTE_COLUMNS]
    preferred = labeled.filter("preferred = 1")
    return (
        preferred.groupBy(*by)
        .agg(F.count("*").alias("n_preferred"), *means)
        .filter("n_preferred > 0")
    )


def taste_metrics(labeled: DataFrame) -> DataFrame:
    """Unpivot the overall taste profile into ``metric`` and ``value`` rows."""
    return (
        taste_profiles(labeled).drop("n_preferred").unpivot([], None, "metric", "value")
    )


def class_sizes_by_threshold(labeled: DataFrame, max_threshold: int) -> DataFrame:
    """Compute the class sizes at each threshold from 1 to ``max_threshold`` in a single pass."""
    counts_sql = ", ".join(
        f"count_if(playcount >= {threshold})"
        for threshold in range(1, max_threshold + 1)
    )
    return (
        labeled.selectExpr("count(*) AS n", f"array({counts_sql}) AS reached")
        .select("n", F.posexplode("reached").alias("index", "n_preferred"))
        .selectExpr(
            "index + 1 AS threshold", "n_preferred", "n - n_preferred AS n_other"
        )
        .withColumn(
            "n_classes",
            threshold_label(F.col("n_preferred"), 1)
            + threshold_label(F.col("n_other"), 1),
        )
        .withColumn("can_stratify", F.least("n_preferred", "n_other") >= 2)
    )


def compare_labels_with_new_plays(
    labels: DataFrame,
    plays: DataFrame,
    how: str = "inner",
    threshold: int = PLAYCOUNT_THRESHOLD,
) -> DataFrame:
    """Return each labelled track's play count and label before and after adding the ``plays`` flagged ``is_new``.

    The remaining plays are included in both counts. With ``how='left'``, tracks absent from ``plays`` are kept too.
    """
    increments = plays.groupBy("track_id").agg(
        F.expr("count_if(NOT is_new) AS logged"), F.count("*").alias("added")
    )
    play_counts = labels.join(increments, "track_id", how).selectExpr(
        "track_id",
        "playcount + ifnull(logged, 0) AS playcount_before",
        "playcount + ifnull(added, 0) AS playcount",
    )
    return play_counts.withColumns(
        {
            f"preferred{suffix}": threshold_label(
                F.col(f"playcount{suffix}"), threshold
            )
            for suffix in ("_before", "")
        }
    )
