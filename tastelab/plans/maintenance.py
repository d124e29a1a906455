"""Jobs that update and audit the stored catalogue, play history and labels.

Update jobs are incremental: a rerun with the same ``out_dir`` resumes from the tables stored there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelab.catalog import audits
from tastelab.catalog.items import keep_first_collected, distinct_track_ids
from tastelab.catalog.labels import compare_labels_with_new_plays, label_items
from tastelab.catalog.updates import classify_track_updates, nullify_empty_strings
from tastelab.ingest import play_logs
from tastelab.ingest.records import parse_recent_plays
from tastelab.listening.plays import normalize_plays, find_new_plays
from tastelab.schemas import PLAY_SCHEMA
from tastelab.sources.storage import checkpoint, resolve_output_folder
from tastelab.sources.tables import has_table, read_table, read_tables, write_table
from tastelab.sources.versioned import VersionedTable


def upsert_track_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly fetched track details into the stored catalogue; ``outcome`` holds each row's merge result."""
    tracks, batches = read_tables(spark, data_dir, "tracks", "detail_batches")
    catalog = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir, 'catalog')}/catalog",
        key=("track_id",),
    )
    catalog.initialize(
        nullify_empty_strings(keep_first_collected(tracks, "track_id")).withColumn(
            "outcome", F.lit("kept")
        )
    )
    catalog.commit(classify_track_updates(catalog.read(), batches))
    outcome = F.when(F.col("version") == catalog.version(), F.col("outcome")).otherwise(
        "kept"
    )
    return (
        catalog.read(version_column="version")
        .withColumn("outcome", outcome)
        .drop("version")
    )


def merge_new_plays(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge newly collected plays into the stored history exactly once; ``is_new`` flags plays seen only in polls."""
    return (
        _merge_play_history(
            spark, data_dir, resolve_output_folder(spark, out_dir, "history")
        )
        .read()
        .drop("was_stored")
    )


def refresh_labels_incrementally(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored play counts and labels with newly collected plays, and return the tracks that changed.

    Labels are committed with the history version they reflect, so each play is counted exactly once even if
    runs of this job and ``merge_new_plays`` are interrupted or interleaved.
    """
    catalog = distinct_track_ids(read_table(spark, data_dir, "tracks"))
    out_dir = resolve_output_folder(spark, out_dir, "history")
    history = _merge_play_history(spark, data_dir, out_dir)
    labels = VersionedTable(spark, f"{out_dir}/history_labels", key=("track_id",))
    labels.initialize(label_items(catalog, history.written_after(-1, up_to=0)))
    unprocessed_plays = history.written_after(labels.version()).filter("NOT was_stored")
    unlabeled_tracks = catalog.join(labels.read(), "track_id", "left_anti").selectExpr(
        "track_id", "0L AS playcount"
    )
    changes = compare_labels_with_new_plays(labels.read(), unprocessed_plays)
    changes = checkpoint(
        changes.union(
            compare_labels_with_new_plays(unlabeled_tracks, history.read(), "left")
        )
    )
    labels.commit(
        changes.select("track_id", "playcount", "preferred"), version=history.version()
    )
    return changes.filter("playcount > playcount_before")


def import_play_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_on_error: bool = False,
) -> DataFrame:
    """Import external CSV play logs as ``listens`` and return each file's validation status.

    A file is reported as loaded, refused (invalid timestamp) or malformed. ``data_dir`` either contains the
    ``csv_files`` table or is itself a CSV file or a folder of CSV files. With ``stop_on_error``, an unparseable
    timestamp fails the job before anything is written.
    """
    if has_table(spark, data_dir, "csv_files"):
        files = read_table(spark, data_dir, "csv_files").filter(
            "export_name = 'play_log'"
        )
    else:
        whole_files = spark.read.text(
            data_dir, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
        )
        files = whole_files.selectExpr(
            "_metadata.file_path AS file_id", "value AS body"
        )
    records = checkpoint(play_logs.parse_logs(files))
    file_statuses = checkpoint(play_logs.validate_logs(files, records))
    if stop_on_error and (
        rejected := file_statuses.filter("status = 'refused'")
        .orderBy("file_id")
        .first()
    ):
        raise ValueError(
            f"File {rejected.file_id}, record {rejected.first_bad_row}: unreadable time {rejected.first_bad_value!r}."
        )
    write_table(
        play_logs.accepted_listens(records, file_statuses),
        resolve_output_folder(spark, out_dir, "imported"),
        "listens",
    )
    return file_statuses


def missing_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the track, artist and audio ids that are referenced but have yet to be fetched."""
    listens, *catalog_tables = read_tables(
        spark, data_dir, "listens", "tracks", "artists", "audio_features"
    )
    return audits.find_missing_ids(listens, *catalog_tables)


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate track and artist ids and the columns in which their records conflict."""

    def find_conflicts(table: str, key: str) -> DataFrame:
        return audits.find_conflicting_records(
            read_table(spark, data_dir, table), key
        ).select(F.lit(table).alias("source"), "*")

    return find_conflicts("tracks", "track_id").unionByName(
        find_conflicts("artists", "artist_id")
    )


def _merge_play_history(
    spark: SparkSession, data_dir: str, out_dir: str
) -> VersionedTable:
    """Insert logged and polled plays that are missing from the history table.

    A polled play that later appears in the log is rewritten with ``is_new`` cleared and ``was_stored`` set.
    """
    listens, recent_pages = read_tables(spark, data_dir, "listens", "recent_pages")
    history = VersionedTable(spark, f"{out_dir}/history", key=tuple(PLAY_SCHEMA))
    logged_plays = normalize_plays(listens)
    polled_plays = checkpoint(normalize_plays(parse_recent_plays(recent_pages)))
    is_first_run = history.version() < 0
    history.initialize(
        logged_plays.selectExpr("*", "false AS is_new", "false AS was_stored")
    )
    stored_plays = history.read()
    changes = find_new_plays(polled_plays, stored_plays).selectExpr(
        "*", "true AS is_new", "false AS was_stored"
    )
    if not is_first_run:
        newly_logged_plays = checkpoint(
            logged_plays.subtract(
                stored_plays.filter("NOT is_new").select(*PLAY_SCHEMA)
            )
        )
        confirmed_plays = newly_logged_plays.intersect(
            stored_plays.filter("is_new").select(*PLAY_SCHEMA)
        )
        flagged_plays = changes.union(
            newly_logged_plays.selectExpr("*", "false", "false")
        )
        flagged_plays = flagged_plays.union(
            confirmed_plays.selectExpr("*", "false", "true")
        )
        changes = flagged_plays.groupBy(*PLAY_SCHEMA).agg(
            F.min("is_new").alias("is_new"), F.max("was_stored").alias("was_stored")
        )
    history.commit(changes, all_new=is_first_run)
    return history
