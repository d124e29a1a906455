"""Playlists and their entries, parsed from paginated responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.ingest.records import INGESTION_ORDER, deduplicate_audio_features
from tastelab.operators.joins import skew_join
from tastelab.operators.ranking import keep_first_per_key
from tastelab.operators.running import with_running_total
from tastelab.schemas import AUDIO_SCHEMA
from tastelab.sources.responses import explode_records, parse_records, with_payload

_LISTING_FIELDS = "id string, name string, tracks struct<total bigint>"
_ENTRY_PAGE_FIELDS = """
    items array<struct<track struct<id string, name string, artists array<struct<name string>>>>>, next string
"""


def playlists_by_user(playlist_pages: DataFrame) -> DataFrame:
    """Return one row per user and listed playlist, with the playlist's name and declared track total."""
    return keep_first_per_key(
        _parse_listings(playlist_pages), ["user_id", "playlist_id"], INGESTION_ORDER
    ).drop(*INGESTION_ORDER)


def numbered_entries(playlist_pages: DataFrame) -> DataFrame:
    """Number each playlist's tracks from 1 across its pages, skipping removed tracks and keeping duplicates."""
    valid_tracks = F.expr(
        "filter(tracks, track -> track.id IS NOT NULL OR track.name IS NOT NULL)"
    )
    pages = _entry_pages(playlist_pages).select(
        "playlist_id", "page_no", valid_tracks.alias("tracks")
    )
    pages = with_running_total(
        pages, ["playlist_id"], ["page_no"], F.size("tracks"), "through"
    )
    entries = _explode_entries(
        pages.withColumn("before", F.col("through") - F.size("tracks"))
    )
    entry_no = (F.col("before") + F.col("position")).cast("int")
    return entries.select(
        "playlist_id", entry_no.alias("entry_no"), "track_id", "track_name", "artist"
    )


def entries_with_audio(
    playlist_pages: DataFrame, detail_batches: DataFrame
) -> DataFrame:
    """Join the entries of listed playlists with their audio features, dropping entries that have none."""
    entries = skew_join(
        _explode_entries(_entry_pages(playlist_pages)),
        _distinct_playlists(playlist_pages),
        "playlist_id",
    )
    return skew_join(
        entries, deduplicate_audio_features(detail_batches), "track_id"
    ).selectExpr(
        "playlist_id",
        "page_no",
        "position",
        "track_id AS id",
        "track_name AS name",
        "artist",
        "playlist_name AS playlist",
        *AUDIO_SCHEMA,
    )


def pagination_status(playlist_pages: DataFrame) -> DataFrame:
    """Return the fetched page and entry counts and the completeness ``status`` of each listed playlist."""
    page_stats = (
        _entry_pages(playlist_pages)
        .groupBy("playlist_id")
        .agg(
            F.count("*").alias("n_pages"),
            F.sum("page_size").alias("n_entries"),
            F.expr("min(page_no) = 0 AND max(page_no) = count(*) - 1").alias("gapless"),
            F.max_by("has_next", "page_no").alias("continues"),
        )
    )
    status = (
        F.when(F.col("n_pages").isNull(), "not_fetched")
        .when(~F.col("gapless") | F.col("continues"), "pages_missing")
        .when(F.col("track_total") != F.col("n_entries"), "total_differs")
        .otherwise("complete")
    )
    return (
        _distinct_playlists(playlist_pages)
        .join(page_stats, "playlist_id", "left")
        .withColumn("status", status)
        .selectExpr(
            "playlist_id",
            "track_total AS declared_total",
            "n_pages",
            "n_entries",
            "status",
        )
        .fillna(0, ["n_pages", "n_entries"])
    )


def _parse_listings(playlist_pages: DataFrame) -> DataFrame:
    return parse_records(
        playlist_pages.filter("entity = 'playlists'"), "items", _LISTING_FIELDS
    ).selectExpr(
        *INGESTION_ORDER,
        "user_id",
        "record.id AS playlist_id",
        "record.name AS playlist_name",
        "record.tracks.total AS track_total",
    )


def _distinct_playlists(playlist_pages: DataFrame) -> DataFrame:
    playlists = keep_first_per_key(
        _parse_listings(playlist_pages), ["playlist_id"], INGESTION_ORDER
    )
    return playlists.select("playlist_id", "playlist_name", "track_total")


def _entry_pages(playlist_pages: DataFrame) -> DataFrame:
    """Return one row per playlist and page number, from the first response that contains a list of entries."""
    pages = (
        with_payload(playlist_pages.filter("entity = 'entries'"), _ENTRY_PAGE_FIELDS)
        .filter("payload.items IS NOT NULL")
        .selectExpr(
            "playlist_id",
            "page_no",
            "response_id",
            "payload.items.track AS tracks",
            "size(payload.items) AS page_size",
            "payload.next IS NOT NULL AS has_next",
        )
    )
    return keep_first_per_key(pages, ["playlist_id", "page_no"], ["response_id"])


def _explode_entries(pages: DataFrame) -> DataFrame:
    entry_cols = {
        "track_id": F.col("record.id"),
        "track_name": F.col("record.name"),
        "artist": F.get("record.artists.name", 0),
    }
    return explode_records(pages, "tracks").withColumns(entry_cols).drop("record")
