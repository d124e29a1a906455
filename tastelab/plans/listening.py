"""Queries on listening behaviour."""

from pyspark.sql import DataFrame, SparkSession

from tastelab.catalog.items import distinct_track_ids
from tastelab.catalog.labels import class_sizes_by_threshold, label_items, taste_metrics
from tastelab.ingest.records import get_latest_users
from tastelab.listening import estimates, reports
from tastelab.listening.plays import build_play_matrix, with_time_features, with_l2_norm
from tastelab.plans.inputs import (
    read_catalog,
    read_interactions,
    read_items,
    read_plays,
)
from tastelab.sources.storage import checkpoint
from tastelab.sources.tables import read_table


def listens_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned play log with each play's UTC hour and weekday."""
    return with_time_features(read_plays(spark, data_dir))


def taste_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean popularity and duration of preferred tracks as (metric, value) rows."""
    return taste_metrics(
        label_items(read_catalog(spark, data_dir), read_plays(spark, data_dir))
    )


def user_taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean popularity and duration of each user's replayed tracks."""
    return reports.taste_by_user(
        read_catalog(spark, data_dir), read_plays(spark, data_dir)
    )


def user_track_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening behaviour, the replay label, and track and artist features per user-track pair."""
    return read_interactions(spark, data_dir)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse user-track play count matrix with the L2 norm of each user's vector."""
    return with_l2_norm(
        checkpoint(build_play_matrix(read_plays(spark, data_dir))),
        "user_id",
        "user_norm",
    )


def most_played_tracks(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most played preferred tracks with their artists and repeat listener counts."""
    return reports.most_played(
        read_items(spark, data_dir), read_plays(spark, data_dir), k
    )


def artist_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of tracks, preferred tracks, plays and distinct listeners per primary artist."""
    return reports.artist_totals(
        read_items(spark, data_dir), read_plays(spark, data_dir)
    )


def user_top_genres(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each user's ``k`` most played genres, based on the genres of each track's primary artist."""
    return reports.top_genres(
        read_items(spark, data_dir), read_plays(spark, data_dir), k
    )


def listening_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by context, UTC weekday and hour."""
    return reports.plays_by_weekday_hour(read_plays(spark, data_dir))


def repeat_rate_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute track replay rates by country and subscription product."""
    users = get_latest_users(read_table(spark, data_dir, "profile_pages"))
    return reports.repeat_rates(users, read_plays(spark, data_dir))


def label_threshold_sweep(
    spark: SparkSession, data_dir: str, highest: int = 10
) -> DataFrame:
    """Compute the preference label's class sizes at each play-count threshold, to help choose a learnable label."""
    catalog = distinct_track_ids(read_table(spark, data_dir, "tracks"))
    return class_sizes_by_threshold(
        label_items(catalog, read_plays(spark, data_dir)), highest
    )


def approx_listener_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct listeners per primary artist."""
    return estimates.estimate_artist_listeners(read_table(spark, data_dir, "listens"))


def approx_heavy_tracks(
    spark: SparkSession, data_dir: str, min_share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find heavy-hitter tracks that account for at least ``min_share`` of all plays, with estimated counts."""
    return estimates.find_heavy_hitter_tracks(
        read_table(spark, data_dir, "listens"), min_share, error
    )
