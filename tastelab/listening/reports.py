"""Listening reports by track, artist, user and time of play.

Plays are aggregated to user-track pairs before any join, so a popular track adds one row per listener, not per play.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastelab.catalog.labels import PLAYCOUNT_THRESHOLD, taste_profiles
from tastelab.functions.text import genre_name
from tastelab.listening.plays import (
    count_user_track_plays,
    replayed_pairs,
    with_time_features,
)
from tastelab.operators.joins import skew_join
from tastelab.operators.ranking import top_k, top_k_per_group
from tastelab.sources.storage import checkpoint


def most_played(items: DataFrame, plays: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most played preferred tracks, with their listener and repeat listener counts."""
    track_stats = (
        count_user_track_plays(plays)
        .groupBy("track_id")
        .agg(
            F.sum("plays").alias("playcount"),
            F.count("*").alias("listeners"),
            F.count_if(F.col("plays") >= PLAYCOUNT_THRESHOLD).alias("repeat_listeners"),
        )
        .filter(F.col("playcount") >= PLAYCOUNT_THRESHOLD)
    )
    tracks = items.selectExpr(
        "track_id", "track_name", "artist_artist_name AS artist_name"
    ).join(track_stats, "track_id")
    return top_k(tracks, [F.desc("playcount"), "track_id"], k).select(
        "rank", *tracks.columns
    )


def artist_totals(items: DataFrame, plays: DataFrame) -> DataFrame:
    """Count the tracks, preferred tracks, plays and exact distinct listeners of each primary artist."""
    artist_tracks = items.filter("primary_artist_id IS NOT NULL")
    pairs = checkpoint(count_user_track_plays(plays))
    totals = (
        artist_tracks.join(
            pairs.groupBy("track_id").agg(F.sum("plays").alias("plays")),
            "track_id",
            "left",
        )
        .groupBy("primary_artist_id", F.col("artist_artist_name").alias("artist_name"))
        .agg(
            F.count("*").alias("n_tracks"),
            F.count_if(F.col("plays") >= PLAYCOUNT_THRESHOLD).alias("n_preferred"),
            F.sum("plays").alias("playcount"),
        )
    )
    listeners = (
        skew_join(
            pairs, artist_tracks.select("track_id", "primary_artist_id"), "track_id"
        )
        .groupBy("primary_artist_id")
        .agg(F.count_distinct("user_id").alias("listeners"))
    )
    return totals.join(listeners, "primary_artist_id", "left").fillna(
        0, ["playcount", "listeners"]
    )


def top_genres(items: DataFrame, plays: DataFrame, k: int) -> DataFrame:
    """Return each user's ``k`` most played genres, with their share of the user's plays that have any genre."""
    genres = F.array_distinct(
        F.array_compact(F.transform(F.split("artist_genres", ","), genre_name))
    )
    track_genres = items.select("track_id", genres.alias("genres")).filter(
        "size(genres) > 0"
    )
    genre_plays = checkpoint(
        skew_join(count_user_track_plays(plays), track_genres, "track_id").drop(
            "track_id"
        )
    )
    per_genre = (
        genre_plays.select("user_id", F.explode("genres").alias("genre"), "plays")
        .groupBy("user_id", "genre")
        .agg(F.sum("plays").alias("plays"))
    )
    return (
        top_k_per_group(per_genre, ["user_id"], [F.desc("plays"), "genre"], k)
        .join(
            genre_plays.groupBy("user_id").agg(F.sum("plays").alias("total")), "user_id"
        )
        .selectExpr("user_id", "rank", "genre", "plays", "plays / total AS share")
    )


def taste_by_user(catalog: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute each user's taste profile from the catalogue tracks that the user replayed."""
    replayed_tracks = skew_join(replayed_pairs(plays), catalog, "track_id")
    return taste_profiles(
        replayed_tracks.withColumn("preferred", F.lit(1)), by=["user_id"]
    )


def plays_by_weekday_hour(plays: DataFrame) -> DataFrame:
    """Count plays and listeners per context, weekday and hour, with each hour's share of its context's plays."""
    # The window runs after aggregation, so each partition has at most 168 rows, one per hour of the week.
    context_total = F.sum("plays").over(Window.partitionBy("context_type"))
    return (
        with_time_features(plays.filter("played_at IS NOT NULL"))
        .groupBy("context_type", "dow", "hour")
        .agg(
            F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
        )
        .withColumn("share", F.col("plays") / context_total)
    )


def repeat_rates(users: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute the share of user-track pairs that were replayed, per country and subscription product."""
    per_user = (
        count_user_track_plays(plays)
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("n_pairs"),
            F.count_if(F.col("plays") >= PLAYCOUNT_THRESHOLD).alias("n_repeated"),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("plays", "n_pairs", "n_repeated")]
    return (
        per_user.join(users, "user_id", "left")
        .groupBy("country", "product")
        .agg(F.count("*").alias("n_users"), *sums)
        .withColumn("repeat_rate", F.col("n_repeated") / F.col("n_pairs"))
    )
