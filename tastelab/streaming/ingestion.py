"""Incrementally ingest a stream of raw responses into flat tables."""

from pyspark.sql import DataFrame

from tastelab.functions.text import empty_as_null
from tastelab.ingest.records import (
    FETCH_ORDER,
    parse_artist_records,
    keep_latest_fetched,
    parse_recent_plays,
)
from tastelab.schemas import ARTIST_SCHEMA, PLAY_SCHEMA, to_ddl
from tastelab.sources.versioned import VersionedTable, hash_bucket_expr
from tastelab.streaming.arrivals import deduplicate_stream
from tastelab.streaming.runner import StreamRun

_WEEK_PARTITION_EXPR = "ifnull(unix_seconds(played_at) DIV (7 * 86400), 0)"


def ingest_plays(recent_pages: DataFrame, run: StreamRun) -> DataFrame:
    """Append deduplicated plays from the stream to the plays table, and return the table."""
    plays = deduplicate_stream(parse_recent_plays(recent_pages).select(*PLAY_SCHEMA))
    table = VersionedTable(
        plays.sparkSession,
        f"{run.folder}/polled_plays",
        schema=plays.schema.toDDL(),
        partition=_WEEK_PARTITION_EXPR,
    )
    run.for_each_batch(plays, "polled_plays", table.commit)
    return table.read()


def upsert_artists(
    detail_batches: DataFrame, artists: DataFrame, run: StreamRun
) -> DataFrame:
    """Upsert the latest fetched record for each artist, and return the table.

    The table is initialized from ``artists``, which must have one row per artist.
    """
    table = VersionedTable(
        artists.sparkSession,
        f"{run.folder}/artists",
        key=("artist_id",),
        recency=FETCH_ORDER,
        schema=f"{to_ddl(ARTIST_SCHEMA)}, fetched_at timestamp, response_id bigint, position int",
        partition=hash_bucket_expr(run.buckets, "artist_id"),
    )
    table.initialize(artists)

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        table.commit(
            keep_latest_fetched(batch_df, "artist_id").withColumn(
                "genres", empty_as_null("genres")
            ),
            version,
        )

    run.for_each_batch(parse_artist_records(detail_batches), "artists", upsert_batch)
    return table.read().select(*ARTIST_SCHEMA, "fetched_at")
