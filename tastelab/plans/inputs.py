"""Readers for the cleaned input tables shared across jobs.

The tables are derived from the raw tables on read, so they are never stale. A processed directory (one with no
``tracks`` table) can be used in place of the raw one, in which case its ``items`` and ``listens`` are read.
"""

from pyspark.sql import DataFrame, SparkSession

from tastelab.catalog.items import (
    build_items,
    keep_first_collected,
    with_audio_features,
)
from tastelab.catalog.labels import label_items
from tastelab.listening.interactions import build_interactions
from tastelab.listening.plays import deduplicate_plays, build_play_matrix
from tastelab.schemas import TRACK_SCHEMA
from tastelab.sources.tables import has_table, is_parquet, read_table, read_tables


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated play log."""
    return deduplicate_plays(
        read_table(spark, data_dir, "listens"), is_parquet(spark, data_dir, "listens")
    )


def read_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse user-by-track matrix of play counts."""
    return build_play_matrix(read_plays(spark, data_dir))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue with one row per track."""
    if _has_processed_layout(spark, data_dir):
        return read_table(spark, data_dir, "items").select(*TRACK_SCHEMA)
    return keep_first_collected(read_table(spark, data_dir, "tracks"), "track_id")


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per track, joined with its primary artist."""
    if _has_processed_layout(spark, data_dir):
        return read_table(spark, data_dir, "items")
    return build_items(*read_tables(spark, data_dir, "tracks", "artists"))


def read_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audio features, deduplicated by track."""
    return keep_first_collected(
        read_table(spark, data_dir, "audio_features"), "track_id"
    )


def read_labeled_items_with_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per track, with its primary artist, preference label and audio features."""
    labeled_df = label_items(read_items(spark, data_dir), read_plays(spark, data_dir))
    return with_audio_features(
        labeled_df, read_table(spark, data_dir, "audio_features")
    )


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and track, with the replay label and features."""
    return build_interactions(
        *read_tables(spark, data_dir, "listens", "tracks", "artists")
    )


def _has_processed_layout(spark: SparkSession, data_dir: str) -> bool:
    return not has_table(spark, data_dir, "tracks") and has_table(
        spark, data_dir, "items"
    )
