"""Grouping of tracks, artists and users: audio clustering, genre label propagation and connected components."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.functions.text import first_listed, genre_name
from tastelab.functions.vectors import mean_vector, vector_length
from tastelab.ml.splits import SEED
from tastelab.operators.graph import connected_components, propagate_labels
from tastelab.operators.joins import skew_join
from tastelab.recommend.content import track_vectors
from tastelab.schemas import AUDIO_MEASURES
from tastelab.sources.storage import checkpoint

_TRACKS_PER_PARTITION = 20_000
_KMEANS_ITERATIONS = 40
_KMEANS_TOLERANCE = 0.01


def cluster_audio_features(audio: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Run k-means on standardized audio features.

    Returns each track's ``cluster`` and ``distance`` to its centroid, and each cluster's size and centroid.
    """
    vectors = track_vectors(audio, AUDIO_MEASURES)
    num_tracks = vectors.count()
    assignments = vectors.withColumn("cluster", F.lit(0))
    if num_tracks:
        # Initial centroids are sampled by position, so partitioning and row order must depend only on the data.
        num_partitions = math.ceil(num_tracks / _TRACKS_PER_PARTITION)
        partitioned_vectors = vectors.repartition(
            num_partitions, "track_id"
        ).sortWithinPartitions("track_id")
        features_df = checkpoint(partitioned_vectors).withColumn(
            "features", array_to_vector(F.col("vector"))
        )
        # Unlike the block solver, the row solver handles fewer distinct tracks than clusters.
        kmeans = KMeans(
            k=k,
            seed=SEED,
            maxIter=_KMEANS_ITERATIONS,
            tol=_KMEANS_TOLERANCE,
            solver="row",
        )
        assignments = (
            kmeans.setPredictionCol("cluster").fit(features_df).transform(features_df)
        )
    centroid = mean_vector("vector", len(AUDIO_MEASURES))
    clusters = checkpoint(
        assignments.groupBy("cluster").agg(
            F.count("*").alias("size"), centroid.alias("mean")
        )
    )
    distance = vector_length(F.zip_with("vector", "mean", lambda x, mean: x - mean))
    tracks = assignments.join(F.broadcast(clusters), "cluster").select(
        "track_id", "cluster", distance.alias("distance")
    )
    return tracks, clusters


def propagate_genres(artists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Label each artist with their first genre, falling back to the nearest labeled collaborator's, ``hops`` away."""
    seed_labels = checkpoint(
        artists.select("artist_id", genre_name(first_listed("genres"))).toDF(
            "member", "label"
        )
    )
    track_artists = catalog.filter(F.col("artist_ids").contains(",")).select(
        F.col("track_id").alias("group"),
        F.explode(F.split("artist_ids", ",")).alias("member"),
    )
    propagated_labels = propagate_labels(
        seed_labels, skew_join(track_artists, seed_labels.select("member"), "member")
    )
    return (
        seed_labels.select("member")
        .join(propagated_labels, "member", "left")
        .toDF("artist_id", "genre", "hops")
    )


def find_user_components(replays: DataFrame) -> DataFrame:
    """Find each user's connected component in the user-track replay graph, identified by its smallest user id."""
    # Prefix the node ids so that a user and a track with the same id do not collide.
    nodes = connected_components(
        replays.selectExpr("concat('u', user_id) AS a", "concat('t', track_id) AS b")
    )
    nodes = nodes.selectExpr(
        "component", "if(startswith(node, 'u'), substring(node, 2), NULL) AS user_id"
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("user_id").alias("component_id"),
        F.count("user_id").alias("n_users"),
        F.count_if(F.isnull("user_id")).alias("n_tracks"),
    )
    return skew_join(
        nodes.filter("user_id IS NOT NULL"), component_stats, "component"
    ).drop("component")
