"""Evaluate a retrained replay model against the currently served model on user-track pairs held out from both."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.functions.numeric import safe_divide
from tastelab.listening.plays import USER_TRACK_KEY
from tastelab.ml.evaluation import Evaluation
from tastelab.ml.replay_models import LABEL, TEST_SHARE, replay_examples
from tastelab.ml.splits import class_sizes, random_holdout, require_learnable
from tastelab.sources.storage import checkpoint


def extend_split(previous_split_df: DataFrame, interactions_df: DataFrame) -> DataFrame:
    """Return the current examples with a ``split``. Existing pairs keep their assignment; new ones are split randomly."""
    examples_df = replay_examples(interactions_df)
    require_learnable(class_sizes(examples_df, LABEL), LABEL)
    joined_df = checkpoint(
        examples_df.join(
            previous_split_df.select(*USER_TRACK_KEY, "split"),
            list(USER_TRACK_KEY),
            "left",
        )
    )
    return joined_df.filter("split IS NOT NULL").union(
        random_holdout(joined_df.filter("split IS NULL"), USER_TRACK_KEY, TEST_SHARE)
    )


def compare_models_by_class(
    evaluation: Evaluation, train_sizes: Mapping[str, int], class_names: Sequence[str]
) -> DataFrame:
    """Return metrics per model and class. ``is_served`` flags the higher macro F1, with ties going to the earlier model."""
    class_counts_expr = "stack(2, 0, tn + fp, tn + fn, tn, 1, tp + fn, tp + fp, tp) AS (label, support, n_predicted, n_right)"
    train_size_col = F.coalesce(
        *(F.when(F.col("model") == name, size) for name, size in train_sizes.items())
    )
    return evaluation.scorecard.selectExpr("*", class_counts_expr).select(
        "model",
        "label",
        F.get(F.lit(list(class_names)), F.col("label")).alias("class_name"),
        train_size_col.cast("bigint").alias("n_train"),
        "support",
        "n_predicted",
        "n_right",
        safe_divide(
            2 * F.col("n_right"), F.col("support") + F.col("n_predicted")
        ).alias("f1"),
        "f1_macro",
        "roc_auc",
        F.col("is_best").alias("is_served"),
    )
