"""The cleaned catalogue: one item per track, with its primary artist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.functions.text import first_listed
from tastelab.operators.columns import prefix_columns
from tastelab.operators.joins import skew_join
from tastelab.operators.ranking import keep_first_per_key
from tastelab.schemas import ITEM_SCHEMA


def keep_first_collected(records: DataFrame, key: str) -> DataFrame:
    """Deduplicate by non-null ``key``, keeping the first collected record."""
    return keep_first_per_key(records, [key], ["line_no"]).drop("line_no")


def distinct_track_ids(tracks: DataFrame) -> DataFrame:
    """Return the distinct non-null track ids of a table."""
    return tracks.select("track_id").filter("track_id IS NOT NULL").distinct()


def build_items(tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Return one row per track, joined with its primary artist's columns, prefixed with ``artist_``."""
    catalog = keep_first_collected(tracks, "track_id").withColumn(
        "primary_artist_id", first_listed("artist_ids")
    )
    artist_lookup = prefix_columns(
        keep_first_collected(artists, "artist_id"), "artist_"
    )
    artist_lookup = artist_lookup.withColumn(
        "primary_artist_id", F.col("artist_artist_id")
    )
    return skew_join(catalog, artist_lookup, "primary_artist_id", "left").select(
        *ITEM_SCHEMA
    )


def with_audio_features(items: DataFrame, audio_features: DataFrame) -> DataFrame:
    """Add each item's first collected audio features, or nulls if it has none."""
    return items.join(
        keep_first_collected(audio_features, "track_id"), "track_id", "left"
    )
