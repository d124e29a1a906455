"""Pairwise scoring of two DataFrames in NumPy, using tiles of bounded size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tastelab.functions.numeric import SCORE_SCALE, SCORE_STEP
from tastelab.session import register_pickle_by_value, get_task_count

register_pickle_by_value(__name__)


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by ``tile`` and apply ``func`` to each pair of groups.

    Tiles are assigned to tasks round-robin. They are small in bytes but expensive to score, so Spark would
    otherwise coalesce too many of them into one task.
    """
    num_tasks = get_task_count(left.sparkSession)

    def group_by_tile(df: DataFrame) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        with_task = df.toDF(*df.columns).withColumn(
            "task", F.pmod("tile", num_tasks).cast("int")
        )
        return with_task.repartitionById(num_tasks, "task").groupBy("task", "tile")

    return (
        group_by_tile(left)
        .cogroup(group_by_tile(right))
        .applyInArrow(lambda lhs, rhs: func(lhs, rhs), schema)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // len(vectors))


def top_k_indices(
    scores: np.ndarray, wanted: int, min_score: float = -np.inf
) -> np.ndarray:
    """Return the indices of the top ``wanted`` scores that reach ``min_score``, highest first, excluding ``-inf``.

    Scores are compared at nine decimal places and ties go to the lower index, as in ``ranking.top_scored_per_group``.
    """
    if wanted < np.count_nonzero(scores >= min_score):
        min_score = np.partition(scores, -wanted)[-wanted]
    candidates = np.flatnonzero(scores > min_score - 2 * SCORE_STEP)
    return candidates[
        np.argsort(-np.rint(scores[candidates] * SCORE_SCALE), kind="stable")[:wanted]
    ]
