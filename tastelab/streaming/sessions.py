"""Streaming sessionization in which late-arriving plays can extend or merge existing sessions.

Plays are pre-aggregated into time slots the length of the inactivity gap. All of a user's plays in a slot belong to
one session, so the window that merges sessions processes at most a row or two per slot, even for very active users.
"""

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastelab.functions.times import MICROS_PER_SECOND
from tastelab.operators.joins import skew_join
from tastelab.sources.storage import materialize_with_shuffle_cleanup, scratch_scope
from tastelab.sources.versioned import VersionedTable
from tastelab.streaming.arrivals import deduplicate_stream
from tastelab.streaming.runner import StreamRun

IDLE_MINUTES = 30
_SESSION_KEY = ("user_id", "session_start")
# One day per partition with the default inactivity gap.
_SLOTS_PER_PARTITION = 48
# Sessions with more plays than this are salted to spread the distinct track count across tasks.
_PLAYS_PER_PART = 100_000


def maintain_sessions(
    listens: DataFrame, run: StreamRun, idle_minutes: int = IDLE_MINUTES
) -> DataFrame:
    """Maintain each user's listening sessions. A session ends after more than ``idle_minutes`` of inactivity."""
    spark = listens.sparkSession
    gap_micros = idle_minutes * 60 * MICROS_PER_SECOND
    slot_tracks = VersionedTable(
        spark,
        f"{run.folder}/slot_tracks",
        schema="user_id string, slot bigint, track_id string",
        partition=f"floor(slot / {_SLOTS_PER_PARTITION})",
    )
    # Partition by end time so that sessions that closed before a batch's earliest play can be pruned.
    sessions = VersionedTable(
        spark,
        f"{run.folder}/sessions",
        key=("user_id", "session_end"),
        schema="user_id string, session_start timestamp, session_end timestamp, plays bigint, n_tracks bigint",
        partition=f"floor(unix_micros(session_end) / {gap_micros * _SLOTS_PER_PARTITION})",
    )

    @scratch_scope(spark)
    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        slots = materialize_with_shuffle_cleanup(_slots(batch_df, gap_micros))
        slot_tracks.commit(
            slots.select(
                "user_id", "slot", F.explode_outer("tracks").alias("track_id")
            ),
            version,
        )
        spans = materialize_with_shuffle_cleanup(
            _merge_spans(slots, sessions, gap_micros)
        )
        updated_sessions = materialize_with_shuffle_cleanup(
            spans.groupBy(*_SESSION_KEY)
            .agg(
                F.max("last").alias("session_end"),
                F.sum("plays").alias("plays"),
                F.max("is_new").alias("is_new"),
            )
            .filter("is_new")
            .drop("is_new")
        )
        superseded_keys = (
            spans.filter("NOT is_new")
            .join(updated_sessions, list(_SESSION_KEY))
            .filter("last != session_end")
            .selectExpr("user_id", "last AS session_end")
        )
        sessions.commit(
            _with_track_counts(updated_sessions, slot_tracks, gap_micros),
            version,
            removed=superseded_keys,
        )

    run.for_each_batch(
        deduplicate_stream(listens.filter("played_at IS NOT NULL")),
        "sessions",
        upsert_batch,
    )
    return sessions.read()


def _time_slot(timestamp_col: str, gap_micros: int) -> Column:
    micros_expr = f"unix_micros({timestamp_col})"
    return F.expr(
        f"({micros_expr} - pmod({micros_expr}, {gap_micros})) DIV {gap_micros}"
    )


def _read_from_slot(table: VersionedTable, slot: int | None) -> DataFrame:
    """Read the partition containing ``slot`` and all later partitions. Return no rows if ``slot`` is None."""
    return table.read(
        partitions=(
            () if slot is None else range(slot // _SLOTS_PER_PARTITION, sys.maxsize)
        )
    )


def _slots(plays: DataFrame, gap_micros: int) -> DataFrame:
    """Aggregate plays by user and slot into first and last timestamps, a play count and the set of tracks."""
    slotted_plays = plays.select(
        "user_id",
        _time_slot("played_at", gap_micros).alias("slot"),
        "played_at",
        "track_id",
    )
    time_aggs = F.min("played_at").alias("first"), F.max("played_at").alias("last")
    play_aggs = F.count("*").alias("plays"), F.collect_set("track_id").alias("tracks")
    return (
        slotted_plays.repartition("user_id", "slot")
        .groupBy("user_id", "slot")
        .agg(*time_aggs, *play_aggs)
    )


def _merge_spans(
    new_slots: DataFrame, sessions: VersionedTable, gap_micros: int
) -> DataFrame:
    """Union new slots with their users' existing sessions, assigning each time span its merged ``session_start``."""
    earliest_micros = new_slots.agg(F.unix_micros(F.min("first"))).first()[0]
    recent_df = _read_from_slot(
        sessions, None if earliest_micros is None else earliest_micros // gap_micros - 1
    )
    candidates = recent_df.filter(
        F.col("session_end")
        >= F.timestamp_micros(F.lit((earliest_micros or 0) - gap_micros))
    )
    existing_sessions = candidates.join(
        new_slots.select("user_id").distinct(), "user_id", "left_semi"
    )
    user_window = Window.partitionBy("user_id").orderBy("first", "is_new")
    max_previous_end = F.max(F.unix_micros("last")).over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        F.unix_micros("first") - max_previous_end > gap_micros, F.lit(True)
    )
    return (
        new_slots.selectExpr("user_id", "first", "last", "plays", "true AS is_new")
        .union(
            existing_sessions.selectExpr(
                "user_id", "session_start", "session_end", "plays", "false"
            )
        )
        .withColumn("opening", F.when(is_session_start, F.col("first")))
        .withColumn(
            "session_start",
            F.max("opening").over(
                user_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .drop("opening")
    )


def _with_track_counts(
    sessions: DataFrame, slot_tracks: VersionedTable, gap_micros: int
) -> DataFrame:
    first_slot = _time_slot("session_start", gap_micros)
    last_slot = _time_slot("session_end", gap_micros)
    recent_tracks = _read_from_slot(
        slot_tracks, sessions.agg(F.min(first_slot)).first()[0]
    )
    session_slots = sessions.withColumn(
        "slot", F.explode(F.sequence(first_slot, last_slot))
    )
    salt = F.pmod(
        F.xxhash64("track_id"), F.ceil(F.col("plays") / _PLAYS_PER_PART)
    ).alias("part")
    tracks = skew_join(session_slots, recent_tracks, ["user_id", "slot"]).select(
        *sessions.columns, salt, "track_id"
    )
    salted_groups = tracks.repartition(*_SESSION_KEY, "part").groupBy(
        *sessions.columns, "part"
    )
    partial_counts = salted_groups.agg(F.count_distinct("track_id").alias("n_tracks"))
    return partial_counts.groupBy(*sessions.columns).agg(
        F.sum("n_tracks").alias("n_tracks")
    )
