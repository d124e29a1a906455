"""Schemas of the tables that the library reads."""

from collections.abc import Mapping

AUDIO_MEASURES = (
    "danceability",
    "energy",
    "acousticness",
    "instrumentalness",
    "liveness",
    "speechiness",
    "valence",
    "tempo",
    "loudness",
)
AUDIO_CATEGORIES = ("mode", "key", "time_signature")
AUDIO_SCHEMA = dict.fromkeys(AUDIO_MEASURES, "double") | dict.fromkeys(
    AUDIO_CATEGORIES, "int"
)

TRACK_SCHEMA = {
    "track_id": "string",
    "track_name": "string",
    "album_id": "string",
    "album_name": "string",
    "album_release_date": "string",
    "artist_ids": "string",
    "artist_names": "string",
    "duration_ms": "bigint",
    "popularity": "bigint",
    "explicit": "boolean",
}
TRACK_METADATA_COLUMNS = ("popularity", "duration_ms", "explicit")
ARTIST_SCHEMA = {
    "artist_id": "string",
    "artist_name": "string",
    "genres": "string",
    "followers": "bigint",
    "popularity_artist": "bigint",
}
PLAY_SCHEMA = {
    "user_id": "string",
    "played_at": "timestamp",
    "track_id": "string",
    "artist_ids": "string",
    "context_type": "string",
}
ITEM_SCHEMA = (
    TRACK_SCHEMA
    | {"primary_artist_id": "string"}
    | {f"artist_{name}": dtype for name, dtype in ARTIST_SCHEMA.items()}
)

_LINE_NO_SCHEMA = {"line_no": "bigint"}
_RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "user_id": "string",
    "fetched_at": "timestamp",
    "body": "string",
}

TABLE_SCHEMAS = {
    "tracks": _LINE_NO_SCHEMA | TRACK_SCHEMA,
    "artists": _LINE_NO_SCHEMA | ARTIST_SCHEMA,
    "audio_features": _LINE_NO_SCHEMA | {"track_id": "string"} | AUDIO_SCHEMA,
    "listens": PLAY_SCHEMA,
    "items": ITEM_SCHEMA,
    "items_labeled": ITEM_SCHEMA | {"playcount": "bigint", "preferred": "int"},
    "listens_temporal": PLAY_SCHEMA | {"hour": "int", "dow": "int"},
    "playlist_tracks": {
        "id": "string",
        "name": "string",
        "artist": "string",
        "playlist": "string",
        "popularity": "bigint",
        "explicit": "boolean",
        **AUDIO_SCHEMA,
    },
    "rec_requests": {
        "request_id": "bigint",
        "target_user_id": "string",
        "liked_track_ids": "string",
    },
    "holdout_scores": {
        "example_id": "bigint",
        "run_id": "bigint",
        "model": "string",
        "model_order": "int",
        "label": "int",
        "prediction": "int",
        "score": "double",
    },
    "profile_pages": _RESPONSE_SCHEMA,
    "top_pages": _RESPONSE_SCHEMA
    | {"entity": "string", "time_range": "string", "page_offset": "int"},
    "detail_batches": _RESPONSE_SCHEMA | {"entity": "string"},
    "playlist_pages": _RESPONSE_SCHEMA
    | {"entity": "string", "playlist_id": "string", "page_no": "int"},
    "recent_pages": _RESPONSE_SCHEMA,
    "csv_files": {"file_id": "bigint", "export_name": "string", "body": "string"},
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
