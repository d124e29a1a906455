"""Change detection between newly fetched track details and the stored catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.functions.text import empty_as_null
from tastelab.ingest.records import keep_latest_fetched, parse_track_records
from tastelab.schemas import TRACK_SCHEMA


def nullify_empty_strings(tracks: DataFrame) -> DataFrame:
    """Replace empty strings with null so that records from JSON and CSV compare equal."""
    string_cols = [
        name
        for name, dtype in TRACK_SCHEMA.items()
        if dtype == "string" and name != "track_id"
    ]
    return tracks.withColumns({name: empty_as_null(name) for name in string_cols})


def classify_track_updates(
    stored_tracks: DataFrame, detail_batches: DataFrame
) -> DataFrame:
    """Return the latest fetched record per track, with its ``outcome``: 'inserted', 'updated' or 'unchanged'."""
    latest = keep_latest_fetched(parse_track_records(detail_batches), "track_id")
    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("stored") == F.struct(*TRACK_SCHEMA), "unchanged")
        .otherwise("updated")
    )
    return (
        nullify_empty_strings(latest)
        .join(
            stored_tracks.select("track_id", F.struct(*TRACK_SCHEMA).alias("stored")),
            "track_id",
            "left",
        )
        .select(*TRACK_SCHEMA, outcome.alias("outcome"))
    )
