"""Helpers for reading corpus tables, materializing intermediate results, and joining decisions to large text tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelab.operators.joins import skew_join
from tastelab.sources.storage import LoopState, scratch_table

# Row limit for broadcasting a decisions table, assuming a few dozen bytes per row.
MAX_BROADCAST_ROWS = 1_000_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table, such as ``documents``, ``pages`` or ``benchmark``, from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def use_small_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB, unless already configured, to limit Python worker memory on text data."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def materialize(df: DataFrame, state: LoopState | None = None) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and let Spark clean up the upstream shuffle files.

    If a loop ``state`` is given, the result replaces its contents.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return state.replace(df) if state else scratch_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def join_decisions(
    df: DataFrame, join_key: Column, decisions_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``decisions_df`` on its ``key``, which must be unique, and add its ``decision`` as ``output_col``.

    The decisions are materialized and counted first. Up to ``MAX_BROADCAST_ROWS`` rows are broadcast to avoid
    shuffling the text; above that, both sides are shuffled and hot keys are split. Decisions must be fixed-width.
    """
    decisions_df = materialize(decisions_df.select("key", "decision"))
    if decisions_df.count() <= MAX_BROADCAST_ROWS:
        decisions_df = F.broadcast(decisions_df)
    return join_wide_decisions(df, join_key, decisions_df, output_col)


def join_wide_decisions(
    df: DataFrame, join_key: Column, decisions_df: DataFrame, output_col: str
) -> DataFrame:
    """Like ``join_decisions``, but accept decisions of any width and let Spark choose the join strategy."""
    keyed_df = df.select(
        F.struct("*").alias("row"),
        join_key.cast(decisions_df.schema["key"].dataType).alias("key"),
    )
    return skew_join(keyed_df, decisions_df, "key", "left").select(
        "row.*", F.col("decision").alias(output_col)
    )


def with_struct_fields(df: DataFrame, struct_col: Column, *fields: str) -> DataFrame:
    """Add the given struct fields as columns, evaluating the struct once. Same-named columns are overwritten."""
    temp_col = unique_column_name(df, "record")
    return (
        df.withColumn(temp_col, struct_col)
        .withColumns({field: F.col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )
