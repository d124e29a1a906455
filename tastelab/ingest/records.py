"""Flatten raw responses into users, tracks, artists, audio features and plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.functions.text import join_filled, join_list
from tastelab.functions.times import parse_instant
from tastelab.operators.ranking import keep_first_per_key
from tastelab.schemas import ARTIST_SCHEMA, AUDIO_SCHEMA, TRACK_SCHEMA, to_ddl
from tastelab.sources.responses import explode_records, parse_records, with_payload

# Read schema for each record type. Any other fields the service sends are ignored.
_USER_FIELDS = "id string, display_name string, country string, product string"
_TRACK_FIELDS = """
    id string, name string, album struct<id string, name string, release_date string>,
    artists array<struct<id string, name string>>, duration_ms bigint, popularity bigint, explicit boolean
"""
_ARTIST_FIELDS = "id string, name string, genres array<string>, followers struct<total bigint>, popularity bigint"
_AUDIO_FIELDS = f"id string, {to_ddl(AUDIO_SCHEMA)}"
_PLAY_FIELDS = """
    played_at string, track struct<id string, artists array<struct<id string>>>, context struct<type string>
"""

# Sort ascending by these columns to put the earliest ingested record first.
INGESTION_ORDER = ("response_id", "position")
# Sort descending by these columns to put the most recently fetched record first.
FETCH_ORDER = ("fetched_at", "response_id", "position")


def get_latest_users(profile_pages: DataFrame) -> DataFrame:
    """Return one row per user, from the latest usable profile response."""
    profiles = with_payload(profile_pages, _USER_FIELDS).select(
        "fetched_at", "response_id", "payload.*"
    )
    latest = keep_first_per_key(
        profiles, ["id"], [F.desc("fetched_at"), F.desc("response_id")]
    )
    return latest.select(
        F.col("id").alias("user_id"), "display_name", "country", "product"
    )


def parse_track_records(detail_batches: DataFrame) -> DataFrame:
    """Flatten all fetched track records with a non-null id, keeping the ``FETCH_ORDER`` columns."""
    return _parse_detail_records(detail_batches, "tracks", _TRACK_FIELDS).select(
        *FETCH_ORDER,
        F.col("id").alias("track_id"),
        F.col("name").alias("track_name"),
        F.col("album.id").alias("album_id"),
        F.col("album.name").alias("album_name"),
        F.col("album.release_date").alias("album_release_date"),
        join_filled("artists.id").alias("artist_ids"),
        join_filled("artists.name").alias("artist_names"),
        "duration_ms",
        "popularity",
        "explicit",
    )


def parse_artist_records(detail_batches: DataFrame) -> DataFrame:
    """Flatten all fetched artist records with a non-null id, keeping the ``FETCH_ORDER`` columns."""
    return _parse_detail_records(detail_batches, "artists", _ARTIST_FIELDS).select(
        *FETCH_ORDER,
        F.col("id").alias("artist_id"),
        F.col("name").alias("artist_name"),
        join_list("genres").alias("genres"),
        F.col("followers.total").alias("followers"),
        F.col("popularity").alias("popularity_artist"),
    )


def parse_audio_records(detail_batches: DataFrame) -> DataFrame:
    """Parse all fetched audio feature records with a non-null id, keeping the ``INGESTION_ORDER`` columns."""
    records = _parse_detail_records(detail_batches, "audio_features", _AUDIO_FIELDS)
    return records.select(
        *INGESTION_ORDER, F.col("id").alias("track_id"), *AUDIO_SCHEMA
    )


def deduplicate_tracks(detail_batches: DataFrame) -> DataFrame:
    """Return the earliest ingested record for each track."""
    return keep_first_per_key(
        parse_track_records(detail_batches), ["track_id"], INGESTION_ORDER
    ).select(*TRACK_SCHEMA)


def deduplicate_artists(detail_batches: DataFrame) -> DataFrame:
    """Return the earliest ingested record for each artist."""
    return keep_first_per_key(
        parse_artist_records(detail_batches), ["artist_id"], INGESTION_ORDER
    ).select(*ARTIST_SCHEMA)


def deduplicate_audio_features(detail_batches: DataFrame) -> DataFrame:
    """Return the earliest ingested audio feature record for each track that has one."""
    return keep_first_per_key(
        parse_audio_records(detail_batches), ["track_id"], INGESTION_ORDER
    ).select("track_id", *AUDIO_SCHEMA)


def keep_latest_fetched(records: DataFrame, key: str) -> DataFrame:
    """Return the most recently fetched record for each ``key``, regardless of when it was ingested."""
    return keep_first_per_key(records, [key], [F.desc(name) for name in FETCH_ORDER])


def parse_recent_plays(recent_pages: DataFrame) -> DataFrame:
    """Return one row per play in each recently-played response. Polls overlap, so expect duplicates."""
    return _flatten_plays(parse_records(recent_pages, "items", _PLAY_FIELDS))


def get_latest_response_plays(recent_pages: DataFrame) -> DataFrame:
    """Return the plays from each user's latest non-empty response."""
    responses = with_payload(recent_pages, f"items array<struct<{_PLAY_FIELDS}>>")
    non_empty = responses.filter("exists(payload.items, item -> item IS NOT NULL)")
    latest = keep_first_per_key(
        non_empty, ["user_id"], [F.desc("fetched_at"), F.desc("response_id")]
    )
    return _flatten_plays(explode_records(latest, "payload.items"))


def parse_top_items(
    top_pages: DataFrame, time_range: str, offset: int, limit: int
) -> DataFrame:
    """Return the top-list items with a non-null id at ranks ``offset + 1`` to ``offset + limit``.

    Conflicts between pages are not resolved.
    """
    pages = top_pages.filter(
        (F.col("time_range") == time_range) & (F.col("page_offset") < offset + limit)
    )
    return (
        parse_records(pages, "items", "id string, name string")
        .selectExpr(
            "user_id",
            "entity",
            "page_offset + position AS rank",
            "record.*",
            "response_id",
        )
        .filter(
            F.col("id").isNotNull() & F.col("rank").between(offset + 1, offset + limit)
        )
    )


def filter_to_top_items(
    details: DataFrame, key: str, top_items: DataFrame, entity: str
) -> DataFrame:
    """Keep the rows of ``details`` whose ``key`` appears in any user's top list for ``entity``."""
    top_ids = (
        top_items.filter(F.col("entity") == entity)
        .select(F.col("id").alias(key))
        .distinct()
    )
    return details.join(top_ids, key, "left_semi")


def _parse_detail_records(
    detail_batches: DataFrame, entity: str, fields: str
) -> DataFrame:
    records = parse_records(
        detail_batches.filter(F.col("entity") == entity), entity, fields
    )
    return records.select(*FETCH_ORDER, "record.*").filter("id IS NOT NULL")


def _flatten_plays(records: DataFrame) -> DataFrame:
    return records.select(
        *FETCH_ORDER,
        "user_id",
        parse_instant(F.col("record.played_at")).alias("played_at"),
        F.col("record.track.id").alias("track_id"),
        join_filled("record.track.artists.id").alias("artist_ids"),
        F.col("record.context.type").alias("context_type"),
    )
