"""Play log cleaning and aggregation. *Listens* are the raw log rows; *plays* are the deduplicated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.catalog.labels import PLAYCOUNT_THRESHOLD
from tastelab.functions.text import empty_as_null
from tastelab.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    utc_hour,
    utc_weekday,
)
from tastelab.operators.joins import skew_join
from tastelab.operators.repeats import split_duplicate_candidates
from tastelab.schemas import PLAY_SCHEMA

USER_TRACK_KEY = ("user_id", "track_id")


def deduplicate_plays(listens: DataFrame, prefilter: bool = False) -> DataFrame:
    """Remove the duplicate plays caused by overlapping polls.

    Duplicates are rare, so map-side aggregation would only make each task buffer or spill its entire input.
    Rows are partitioned by user and hour, which compresses well and still spreads a heavy user across many tasks.
    With ``prefilter``, only candidate duplicates are shuffled; use it when the log is cheap to rescan.
    """
    if prefilter:
        unique_rows, candidates = split_duplicate_candidates(
            listens.select(*PLAY_SCHEMA)
        )
        return unique_rows.union(deduplicate_plays(candidates))
    bucket = F.expr(
        f"coalesce(unix_micros(played_at) DIV {3600 * MICROS_PER_SECOND}, xxhash64(track_id)) AS _lot"
    )
    return (
        listens.select(*PLAY_SCHEMA, bucket)
        .repartition("user_id", "_lot")
        .distinct()
        .drop("_lot")
    )


def normalize_plays(listens: DataFrame) -> DataFrame:
    """Replace empty artist lists with null so that plays from JSON and CSV match, then apply ``deduplicate_plays``."""
    return deduplicate_plays(
        listens.withColumn("artist_ids", empty_as_null("artist_ids"))
    )


def find_new_plays(incoming: DataFrame, history: DataFrame) -> DataFrame:
    """Return the incoming plays that are not already in ``history``.

    History older than the earliest incoming timestamp cannot match, so a pushed-down filter skips it in the scan.
    """
    earliest_micros = incoming.agg(F.min(F.unix_micros("played_at"))).first()[0]
    overlap = F.col("played_at") >= F.timestamp_micros(
        F.lit(earliest_micros).cast("bigint")
    )
    return incoming.select(*PLAY_SCHEMA).subtract(
        history.filter(overlap | F.isnull("played_at")).select(*PLAY_SCHEMA)
    )


def with_time_features(plays: DataFrame) -> DataFrame:
    """Add the UTC ``hour`` and day of week ``dow`` (Monday = 0) of each play."""
    return plays.withColumns(
        {"hour": utc_hour("played_at"), "dow": utc_weekday("played_at")}
    )


def count_user_track_plays(plays: DataFrame) -> DataFrame:
    """Count ``plays`` per user and non-null track. The input is not deduplicated."""
    return (
        plays.filter("track_id IS NOT NULL")
        .groupBy(*USER_TRACK_KEY)
        .agg(F.count("*").alias("plays"))
    )


def replayed_pairs(plays: DataFrame) -> DataFrame:
    """Return the user-track pairs with at least ``PLAYCOUNT_THRESHOLD`` plays."""
    return (
        count_user_track_plays(plays)
        .filter(F.col("plays") >= PLAYCOUNT_THRESHOLD)
        .select(*USER_TRACK_KEY)
    )


def build_play_matrix(plays: DataFrame) -> DataFrame:
    """Build the sparse user-track play count matrix. A play with a null timestamp adds its pair but counts as 0."""
    return (
        plays.filter("track_id IS NOT NULL")
        .groupBy(*USER_TRACK_KEY)
        .agg(F.count("played_at").alias("plays"))
    )


def with_l2_norm(matrix: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the L2 norm of each row's user or track vector, depending on ``key``."""
    norms = matrix.groupBy(key).agg(
        F.expr("sqrt(sum(double(plays) * plays))").alias(output_col)
    )
    return skew_join(matrix, norms, key).select(*matrix.columns, output_col)


def split_by_time(
    listens: DataFrame, holdout_days: int, prefilter: bool = False
) -> DataFrame:
    """Count ``plays`` per user and track before the last ``holdout_days`` days of the log.

    A count of 0 means the user first played the track during the holdout period.
    """
    valid_listens = listens.filter("track_id IS NOT NULL AND played_at IS NOT NULL")
    latest_micros = valid_listens.agg(F.unix_micros(F.max("played_at"))).first()[0] or 0
    is_history = (
        F.unix_micros("played_at")
        < latest_micros - holdout_days * SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    return (
        deduplicate_plays(valid_listens, prefilter)
        .groupBy(*USER_TRACK_KEY)
        .agg(F.count_if(is_history).alias("plays"))
    )
