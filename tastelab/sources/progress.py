"""Track the progress of a multi-stage job so that it can be resumed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tastelab.sources.storage import create_marker, list_names


@dataclass(frozen=True)
class StageLog:
    """A progress log stored as numbered marker files, such as ``000003-preprocess-finished``.

    The latest marker determines the job's state. A stage is complete only once its ``finished`` marker is written,
    regardless of whether its output files exist.
    """

    spark: SparkSession
    folder: str
    stages: tuple[str, ...]

    def pending(self) -> tuple[str, ...]:
        """Return the remaining stages in execution order."""
        markers = list_names(self.spark, self.folder)
        if not markers:
            return self.stages
        _, stage, state = markers[-1].split("-")
        return self.stages[self.stages.index(stage) + (state == "finished") :]

    def run(self, stage: str, action: Callable[[], DataFrame]) -> DataFrame:
        """Run a stage, writing its ``started`` and ``finished`` markers. All upstream stages must have finished."""
        unfinished = [
            name
            for name in self.pending()
            if self.stages.index(name) < self.stages.index(stage)
        ]
        if unfinished:
            raise FileNotFoundError(
                f"Stage '{stage}' has no input: stage '{unfinished[0]}' has not finished."
            )
        self._mark(stage, "started")
        result = action()
        self._mark(stage, "finished")
        return result

    def _mark(self, stage: str, state: str) -> None:
        sequence_number = len(list_names(self.spark, self.folder))
        create_marker(
            self.spark, f"{self.folder}/{sequence_number:06d}-{stage}-{state}"
        )
