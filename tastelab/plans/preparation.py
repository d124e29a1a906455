"""Queries that prepare training data: splits, weights, scaling and encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelab.catalog.items import distinct_track_ids
from tastelab.listening.interactions import REPLAY_FEATURES, pair_behaviour
from tastelab.listening.plays import USER_TRACK_KEY
from tastelab.ml import replay_models, splits, track_models
from tastelab.ml.categories import OneHot
from tastelab.operators.scaling import FeatureScaler
from tastelab.plans.inputs import read_interactions, read_labeled_items_with_audio
from tastelab.schemas import AUDIO_CATEGORIES
from tastelab.sources.storage import checkpoint, resolve_output_folder
from tastelab.sources.tables import read_table, read_tables, write_table


def random_holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = track_models.TEST_SHARE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Return a seeded, reproducible train/test split of the catalogue with an exact test size."""
    catalog = checkpoint(distinct_track_ids(read_table(spark, data_dir, "tracks")))
    return splits.random_holdout(catalog, ["track_id"], test_share, seed)


def stratified_holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = replay_models.TEST_SHARE,
    seed: int = splits.SEED,
) -> DataFrame:
    """Return a seeded, reproducible train/test split of user-track pairs, stratified by the replay label."""
    return splits.stratified_holdout(
        _build_labeled_pairs(spark, data_dir),
        USER_TRACK_KEY,
        "preference",
        test_share,
        seed,
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight user-track pairs so that the replayed and non-replayed classes contribute equally to training."""
    return splits.with_balanced_weights(
        _build_labeled_pairs(spark, data_dir), "preference"
    )


def impute_and_scale(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing interaction features with their medians, standardize them, and save the fitted scaler."""
    examples = replay_models.replay_examples(read_interactions(spark, data_dir))
    scaler = FeatureScaler.fit_median_filled(examples, REPLAY_FEATURES)
    scaler.save(
        spark, f"{resolve_output_folder(spark, out_dir, 'preparation')}/scaling.parquet"
    )
    return scaler.apply(examples).withColumns(
        {name: F.col(name).cast("double") for name in REPLAY_FEATURES}
    )


def item_feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the item model's feature vector for each track, and return the features as separate columns."""
    examples = checkpoint(
        track_models.build_item_examples(read_labeled_items_with_audio(spark, data_dir))
    )
    preprocessor = track_models.fit_item_preprocessor(examples)
    vectors = (
        preprocessor.as_vector()
        .transform(examples)
        .select("track_id", "preferred", "features")
    )
    write_table(
        vectors, resolve_output_folder(spark, out_dir, "preparation"), "item_vectors"
    )
    slot_exprs = [
        f"{preprocessor.one_hot.slot(name)} AS {name}_slot" for name in AUDIO_CATEGORIES
    ]
    return (
        preprocessor.scaling.apply(examples)
        .selectExpr("*", *slot_exprs)
        .drop(*AUDIO_CATEGORIES)
    )


def one_hot_audio_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoder for mode, key and time signature on the playlist dataset and encode all audio rows."""
    train_df, audio_df = read_tables(
        spark, data_dir, "playlist_tracks", "audio_features"
    )
    encoder = OneHot.fit(train_df, AUDIO_CATEGORIES)
    return audio_df.selectExpr(
        "line_no",
        "track_id",
        *[f"{encoder.code(name)} AS {name}_code" for name in AUDIO_CATEGORIES],
    )


def _build_labeled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(
        pair_behaviour(read_table(spark, data_dir, "listens")).select(
            *USER_TRACK_KEY, "preference"
        )
    )
