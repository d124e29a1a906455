"""Random forest classifiers that predict which catalogue tracks are preferred."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tastelab.ml.categories import UNKNOWN, OneHot
from tastelab.ml.evaluation import Evaluation, evaluate_models
from tastelab.ml.models import Forest, Preparation, fit_forest, predict
from tastelab.ml.splits import random_holdout, stratified_holdout
from tastelab.operators.columns import ensure_columns
from tastelab.operators.scaling import FeatureScaler
from tastelab.schemas import AUDIO_CATEGORIES, AUDIO_MEASURES, TRACK_METADATA_COLUMNS
from tastelab.session import run_concurrently, ensure_parallelism
from tastelab.sources.storage import checkpoint

LABEL = "preferred"
TEST_SHARE = 0.2
ARTIST_FEATURES = ("followers", "popularity_artist")
ITEM_NUMERIC_FEATURES = (*AUDIO_MEASURES, "popularity", *ARTIST_FEATURES)

# Both forests use Spark's maximum tree depth. They are trained on a capped sample but score every track.
ITEM_FOREST = Forest(trees=300, depth=30, max_rows=5_000)
METADATA_FOREST = Forest(trees=100, depth=30, max_rows=100_000)


class TrainedModel(NamedTuple):
    """A fitted pipeline including preprocessing, each track's split and score, and the test-set metrics."""

    model: PipelineModel
    scored: DataFrame
    evaluation: Evaluation


def build_item_examples(labeled_df: DataFrame) -> DataFrame:
    """Select the item model's columns from a labelled catalogue, defaulting missing features to 0 or unknown."""
    renames = {
        f"artist_{name}": name
        for name in ARTIST_FEATURES
        if name not in labeled_df.columns
    }
    defaults = dict.fromkeys(ITEM_NUMERIC_FEATURES, 0.0) | dict.fromkeys(
        AUDIO_CATEGORIES, UNKNOWN
    )
    return ensure_columns(labeled_df.withColumnsRenamed(renames), defaults).select(
        "track_id", LABEL, *defaults
    )


def fit_item_preprocessor(examples: DataFrame) -> Preparation:
    """Fit a zero-imputing scaler for the numeric features and a one-hot encoder for the categorical features."""
    transformers = run_concurrently(
        examples.sparkSession,
        lambda: FeatureScaler.fit_zero_filled(examples, ITEM_NUMERIC_FEATURES),
        lambda: OneHot.fit(examples, AUDIO_CATEGORIES),
    )
    return Preparation(*transformers)


def train_item_forest(
    labeled_df: DataFrame, config: Forest = ITEM_FOREST, save_path: str | None = None
) -> TrainedModel:
    """Train on audio, popularity and artist features, using a stratified 20% holdout."""
    examples = stratified_holdout(
        checkpoint(build_item_examples(labeled_df)), ["track_id"], LABEL, TEST_SHARE
    )
    return _train(
        examples,
        fit_item_preprocessor(examples.filter("split = 'train'")),
        "item_forest",
        config,
        save_path,
    )


def train_metadata_forest(
    labeled_df: DataFrame,
    config: Forest = METADATA_FOREST,
    save_path: str | None = None,
) -> TrainedModel:
    """Train on popularity, duration and the explicit flag only, using a random 20% holdout."""
    examples = random_holdout(
        checkpoint(labeled_df.select("track_id", LABEL, *TRACK_METADATA_COLUMNS)),
        ["track_id"],
        TEST_SHARE,
    )
    scaler = FeatureScaler.fit_zero_filled(
        examples.filter("split = 'train'"), TRACK_METADATA_COLUMNS
    )
    return _train(examples, Preparation(scaler), "metadata_forest", config, save_path)


def _train(
    examples: DataFrame,
    preprocessor: Preparation,
    model_name: str,
    config: Forest,
    save_path: str | None,
) -> TrainedModel:
    """Fit, score and evaluate a forest. Saving a deep forest takes as long as scoring, so they run concurrently."""
    train_df = examples.filter("split = 'train'")
    if train_df.isEmpty():
        raise ValueError("Cannot train: the catalogue needs two tracks or more.")
    model = fit_forest(train_df, preprocessor, LABEL, config)
    scored_df, _ = run_concurrently(
        examples.sparkSession,
        lambda: checkpoint(
            predict(model, ensure_parallelism(examples)).select(
                "track_id", LABEL, "split", "score", "prediction"
            )
        ),
        lambda: save_path and model.write().overwrite().save(save_path),
    )
    return TrainedModel(
        model,
        scored_df,
        evaluate_models({model_name: scored_df.filter("split = 'test'")}, LABEL),
    )
