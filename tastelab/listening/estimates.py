"""Approximate audience metrics from fixed-size sketches, computed in a single pass over the raw log."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.functions.text import first_listed
from tastelab.functions.times import utc_month

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_REGISTER_BITS = 13
# Frequent-item sketches are merged in two stages, so that no single task merges the sketches of all input partitions.
_MERGE_GROUPS = 256
# A frequent-item sketch with m counters overestimates a count by at most 3.5 N / m.
_ERROR_PER_COUNTER = 3.5


def estimate_artist_listeners(listens: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct listeners per primary artist, by month and overall ('all')."""
    monthly = (
        listens.filter("artist_ids IS NOT NULL")
        .groupBy(
            first_listed("artist_ids").alias("primary_artist_id"),
            utc_month("played_at").alias("month"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("sketch"),
        )
    )
    periods = (
        monthly.withColumn(
            "period", F.expr("explode(array_compact(array(month, 'all')))")
        )
        .groupBy("primary_artist_id", "period")
        .agg(F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch"))
    )
    # The estimate of an unmerged sketch depends on row order. Union it with itself to make the result deterministic.
    return periods.withColumn(
        "listeners", F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    ).drop("sketch")


def find_heavy_hitter_tracks(
    listens: DataFrame, min_share: float, error: float
) -> DataFrame:
    """Find every track that accounts for at least ``min_share`` of the rows.

    Counts are overestimated by at most ``error`` times the total row count.
    """
    if not 0 < error < min_share:
        raise ValueError(
            "The error must lie between 0 and the smallest share to report."
        )
    n_counters = math.ceil(_ERROR_PER_COUNTER / error)
    top_k = min(math.ceil(1 / (min_share - error)), n_counters)
    return (
        listens.filter("track_id IS NOT NULL")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(track_id, {n_counters}) AS sketch"),
            F.count("*").alias("n"),
        )
        .groupBy(F.lit("whole log"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
            F.sum("n").alias("total_plays"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_plays")
        .toDF("track_id", "est_plays", "total_plays")
        .filter(F.col("est_plays") / F.col("total_plays") >= min_share)
    )
