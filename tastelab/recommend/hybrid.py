"""Hybrid recommender that re-ranks content-based candidates with collaborative filtering scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelab.listening.plays import USER_TRACK_KEY
from tastelab.operators.joins import skew_join
from tastelab.operators.ranking import top_scored_per_group
from tastelab.recommend.collaborative import CollaborativeRecommender
from tastelab.recommend.content import ContentRecommender, liked_tracks
from tastelab.schemas import TRACK_METADATA_COLUMNS
from tastelab.session import run_concurrently

TOP_K = 20
CONTENT_WEIGHT = 0.6
COLLABORATIVE_WEIGHT = 0.4
# Each recommender generates this many candidates per final recommendation.
CANDIDATE_MULTIPLIER = 10


def blended_score(
    content_weight: Column | float, collaborative_weight: Column | float
) -> Column:
    """Return the weighted sum of both unscaled scores, falling back to ``score_cb`` where ``score_cf`` is null."""
    return F.coalesce(
        content_weight * F.col("score_cb") + collaborative_weight * F.col("score_cf"),
        "score_cb",
    )


def with_track_names(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``track_name`` and ``artist_names`` after ``track_id``. Apply last to avoid shuffling long strings."""
    name_columns = ("track_name", "artist_names")
    insert_index = df.columns.index("track_id") + 1
    joined_df = skew_join(df, catalog.select("track_id", *name_columns), "track_id")
    return joined_df.select(
        *df.columns[:insert_index], *name_columns, *df.columns[insert_index:]
    )


class HybridRecommender:
    """Recommends tracks for a table of requests with ``request_id``, ``target_user_id`` and ``liked_track_ids``.

    ``catalog`` has one row per track and ``play_matrix`` comes from ``build_play_matrix``. Both are preprocessed once.
    """

    def __init__(self, catalog: DataFrame, play_matrix: DataFrame):
        self._content, self._collaborative = run_concurrently(
            catalog.sparkSession,
            lambda: ContentRecommender(catalog, TRACK_METADATA_COLUMNS),
            lambda: CollaborativeRecommender(play_matrix),
        )

    def candidates(self, requests: DataFrame, k: int) -> DataFrame:
        """Return each request's content-based candidates with the target ``user_id``, ``score_cb`` and ``score_cf``.

        ``score_cf`` is 0 for a track outside the user's collaborative recommendations, and null if the user has none.
        """
        num_candidates = CANDIDATE_MULTIPLIER * k
        target_users = requests.selectExpr("request_id", "target_user_id AS user_id")
        content_recs, collaborative_recs = run_concurrently(
            requests.sparkSession,
            lambda: self._content.recommend(
                liked_tracks(requests), "request_id", num_candidates
            ),
            lambda: self._collaborative.recommend(
                target_users.filter("user_id != ''"), num_candidates
            ),
        )
        # Collect each user's scores into one map row and join it to the requests, to avoid reshuffling content candidates.
        entries = F.collect_list(F.struct("track_id", "score_cf"))
        user_scores = (
            collaborative_recs.repartition("user_id")
            .groupBy("user_id")
            .agg(F.map_from_entries(entries).alias("scores"))
        )
        # Force a sort-merge join: Spark decides to broadcast based on file size, but the maps are far larger in memory.
        request_scores = skew_join(
            target_users, user_scores.hint("merge"), "user_id", "left"
        )
        score_expr = "if(scores IS NULL, NULL, ifnull(try_element_at(scores, track_id), 0D)) AS score_cf"
        return content_recs.join(request_scores.hint("merge"), "request_id").selectExpr(
            "request_id", *USER_TRACK_KEY, "score_cb", score_expr
        )

    def recommend(
        self,
        requests: DataFrame,
        k: int = TOP_K,
        content_weight: float = CONTENT_WEIGHT,
        collaborative_weight: float = COLLABORATIVE_WEIGHT,
    ) -> DataFrame:
        """Return each request's top ``k`` candidates by blended ``score``, omitting requests with no known liked track."""
        scored_candidates = self.candidates(requests, k).withColumn(
            "score", blended_score(content_weight, collaborative_weight)
        )
        recommendations = top_scored_per_group(
            scored_candidates.drop("user_id"), ["request_id"], "score", "track_id", k
        )
        return recommendations.select(
            "request_id", "rank", "track_id", "score_cb", "score_cf", "score"
        )
