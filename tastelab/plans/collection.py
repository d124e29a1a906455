"""Ingestion jobs that flatten raw API responses into tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tastelab.ingest import playlists, quarantine, records
from tastelab.operators.ranking import keep_first_per_key
from tastelab.schemas import PLAY_SCHEMA
from tastelab.session import run_concurrently
from tastelab.sources.csv_files import export_csv, write_csv
from tastelab.sources.storage import checkpoint, resolve_output_folder, is_same_location
from tastelab.sources.tables import read_table, read_tables, write_table
from tastelab.sources.versioned import VersionedTable

# Default page to collect from each user's top lists: medium-term ranks 101 to 150.
TIME_RANGE = "medium_term"
OFFSET = 100
LIMIT = 50


def collect_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    time_range: str = TIME_RANGE,
    offset: int = OFFSET,
    limit: int = LIMIT,
) -> DataFrame:
    """Write the raw CSV tables of top tracks, top artists and recent plays, and return the tracks.

    If no plays were collected, the existing listens are not overwritten, so an outage cannot erase them.
    """
    top_pages, batches, recent_pages = read_tables(
        spark, data_dir, "top_pages", "detail_batches", "recent_pages"
    )
    out_dir = resolve_output_folder(spark, out_dir, "raw")
    top_items = records.parse_top_items(top_pages, time_range, offset, limit)

    def write_tracks() -> DataFrame:
        tracks = checkpoint(
            records.filter_to_top_items(
                records.deduplicate_tracks(batches), "track_id", top_items, "tracks"
            )
        )
        write_csv(tracks, f"{out_dir}/tracks.csv")
        return tracks

    def write_artists() -> None:
        artists = records.filter_to_top_items(
            records.deduplicate_artists(batches), "artist_id", top_items, "artists"
        )
        write_csv(artists, f"{out_dir}/artists.csv")

    def write_listens() -> None:
        listens = records.parse_recent_plays(recent_pages).select(*PLAY_SCHEMA)
        if not listens.isEmpty():
            write_csv(listens, f"{out_dir}/listens.csv")

    return run_concurrently(spark, write_tracks, write_artists, write_listens)[0]


def collect_playlist_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the entries of all listed playlists, joined with their audio features, to CSV."""
    pages, batches = read_tables(spark, data_dir, "playlist_pages", "detail_batches")
    features_df = checkpoint(playlists.entries_with_audio(pages, batches))
    write_csv(
        features_df,
        f"{resolve_output_folder(spark, out_dir, 'playlists')}/playlist_features.csv",
    )
    return features_df


def normalize_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user from their latest valid profile response."""
    return records.get_latest_users(read_table(spark, data_dir, "profile_pages"))


def normalize_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and deduplicate the fetched tracks, keeping the earliest ingested record for each."""
    return records.deduplicate_tracks(read_table(spark, data_dir, "detail_batches"))


def normalize_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten and deduplicate the fetched artists, keeping the earliest ingested record for each."""
    return records.deduplicate_artists(read_table(spark, data_dir, "detail_batches"))


def normalize_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per play in each recently-played response, with its user id and without deduplication."""
    return records.parse_recent_plays(read_table(spark, data_dir, "recent_pages")).drop(
        "fetched_at"
    )


def top_ranked_page(
    spark: SparkSession,
    data_dir: str,
    time_range: str = TIME_RANGE,
    offset: int = OFFSET,
    limit: int = LIMIT,
) -> DataFrame:
    """Return one page of each user's top tracks and top artists, keeping the earliest response on conflict."""
    top_items = records.parse_top_items(
        read_table(spark, data_dir, "top_pages"), time_range, offset, limit
    )
    return keep_first_per_key(
        top_items, ["user_id", "entity", "rank"], ["response_id"]
    ).drop("response_id")


def flatten_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's playlists across all listing pages, with name and declared track count."""
    return playlists.playlists_by_user(read_table(spark, data_dir, "playlist_pages"))


def flatten_playlist_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's ordered track list, excluding removed tracks and preserving duplicates."""
    return playlists.numbered_entries(read_table(spark, data_dir, "playlist_pages"))


def flatten_audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all fetched audio features, skipping failed batches."""
    return records.parse_audio_records(read_table(spark, data_dir, "detail_batches"))


def playlist_paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each listed playlist was fully fetched, using its pagination links and declared total."""
    return playlists.pagination_status(read_table(spark, data_dir, "playlist_pages"))


def quarantine_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid responses with their body and rejection reason, and write counts per source."""
    source_dfs = [
        quarantine.validate_responses(read_table(spark, data_dir, name), name)
        for name in quarantine.DATA_FIELDS
    ]
    validated_df = checkpoint(reduce(DataFrame.unionByName, source_dfs))
    out_dir = resolve_output_folder(spark, out_dir, "quarantine")
    invalid_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            validated_df.filter("reason IS NOT NULL"), out_dir, "quarantine"
        ),
        lambda: write_table(
            quarantine.count_by_source(validated_df), out_dir, "response_counts"
        ),
    )
    return invalid_df.select("source", "response_id", "user_id", "reason")


def latest_listen_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest plays into the snapshot. Only a newer, non-empty response replaces existing plays."""
    plays = records.get_latest_response_plays(
        read_table(spark, data_dir, "recent_pages")
    )
    path = f"{resolve_output_folder(spark, out_dir, 'snapshot')}/latest_listens"
    snapshot = VersionedTable(
        spark, path, key=("user_id",), recency=("fetched_at", "response_id")
    )
    snapshot.commit(plays)
    return snapshot.read().select(
        "user_id", "position", "response_id", "played_at", "track_id", "context_type"
    )


def raw_csv_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw tables to CSV, read each back to verify a lossless round trip, and return the tracks."""
    out_dir = resolve_output_folder(spark, out_dir, "export")
    if is_same_location(spark, data_dir, out_dir):
        raise ValueError(
            "The export needs a folder of its own, or it would replace the tables it reads."
        )
    raw_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("tracks", "artists", "listens")
    }
    export_jobs = [
        partial(export_csv, df, f"{out_dir}/{name}.csv")
        for name, df in raw_tables.items()
    ]
    return run_concurrently(spark, *export_jobs)[0]
