"""Incrementally maintain play counts, labels and charts from a stream of listens."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.catalog.labels import PLAYCOUNT_THRESHOLD, track_playcounts
from tastelab.functions.numeric import threshold_label
from tastelab.functions.times import utc_date
from tastelab.listening.interactions import pair_behaviour
from tastelab.listening.plays import USER_TRACK_KEY
from tastelab.operators.ranking import top_k_per_group
from tastelab.sources.versioned import VersionedTable, hash_bucket_expr
from tastelab.streaming.arrivals import deduplicate_stream
from tastelab.streaming.runner import StreamRun


def maintain_pair_behaviour(listens: DataFrame, run: StreamRun) -> DataFrame:
    """Upsert ``pair_behaviour`` for the user-track pairs updated in each micro-batch, and return the table."""
    behaviour = pair_behaviour(listens)
    table = VersionedTable(
        listens.sparkSession,
        f"{run.folder}/pairs",
        key=USER_TRACK_KEY,
        schema=behaviour.schema.toDDL(),
        partition=hash_bucket_expr(run.buckets, *USER_TRACK_KEY),
    )
    run.for_each_batch(behaviour, "pairs", table.commit)
    return table.read()


def maintain_labels(
    listens: DataFrame,
    track_ids: DataFrame,
    run: StreamRun,
    threshold: int = PLAYCOUNT_THRESHOLD,
) -> DataFrame:
    """Maintain each catalogue track's play count, its label and the timestamp at which it became preferred.

    The earliest ``threshold`` play timestamps are stored per track, since a late-arriving play can change
    ``preferred_since``.
    """
    table = VersionedTable(
        listens.sparkSession,
        f"{run.folder}/labels",
        key=("track_id",),
        schema="track_id string, playcount bigint, preferred int, preferred_since timestamp, earliest array<timestamp>",
        partition=hash_bucket_expr(run.buckets, "track_id"),
    )
    table.initialize(
        track_ids.selectExpr("track_id", "0L AS playcount", "0 AS preferred")
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        batch_counts = track_playcounts(batch_df).toDF("track_id", "added")
        batch_play_times = (
            top_k_per_group(
                batch_df.filter("played_at IS NOT NULL"),
                ["track_id"],
                ["played_at"],
                threshold,
            )
            .groupBy("track_id")
            .agg(F.collect_list("played_at").alias("added_times"))
        )
        earliest_expr = f"slice(array_sort(flatten(array_compact(array(earliest, added_times)))), 1, {threshold})"
        updated_labels = (
            batch_counts.join(table.lookup(batch_counts), "track_id")
            .join(batch_play_times, "track_id", "left")
            .selectExpr(
                "track_id",
                "playcount + added AS playcount",
                f"{earliest_expr} AS earliest",
            )
            .withColumn("preferred", threshold_label(F.col("playcount"), threshold))
            .withColumn("preferred_since", F.get("earliest", threshold - 1))
        )
        table.commit(updated_labels, version)

    run.for_each_batch(
        deduplicate_stream(listens.filter("track_id IS NOT NULL")),
        "labels",
        upsert_batch,
    )
    return table.read().drop("earliest")


def maintain_daily_chart(listens: DataFrame, run: StreamRun, k: int) -> DataFrame:
    """Maintain the ``k`` most played tracks per UTC day, with exact play and distinct listener counts.

    Counts never decrease, so only tracks in the day's existing chart or updated by the batch need to be re-ranked.
    """
    spark = listens.sparkSession
    key = ["play_date", "track_id"]
    counts_ddl = "track_id string, plays bigint, listeners bigint"
    daily_table = partial(VersionedTable, spark, partition="unix_date(play_date)")
    totals = daily_table(
        f"{run.folder}/daily_totals",
        key=tuple(key),
        schema=f"play_date date, {counts_ddl}",
    )
    chart = daily_table(
        f"{run.folder}/chart",
        key=("play_date",),
        schema=f"play_date date, rank int, {counts_ddl}",
    )
    # Emit two rows per listen: one for the play, and one with a null play that deduplicates to a single row per
    # day, user and track for the listener count.
    plays_and_listeners = listens.filter(
        "track_id IS NOT NULL AND played_at IS NOT NULL"
    ).select(
        utc_date("played_at").alias("play_date"),
        *USER_TRACK_KEY,
        F.expr("explode(array((played_at, artist_ids, context_type), NULL)) AS play"),
    )

    def upsert_batch(df: DataFrame, version: int) -> None:
        deltas = df.groupBy(*key).agg(
            F.count("play").alias("plays"),
            F.count_if(F.isnull("play")).alias("listeners"),
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("plays", "listeners")]
        totals.commit(
            deltas.unionByName(totals.lookup(deltas)).groupBy(*key).agg(*sum_exprs),
            version,
        )

        updated_totals = totals.written_after(version - 1)
        existing_chart = chart.lookup(
            updated_totals.select("play_date").distinct()
        ).drop("rank")
        candidates = updated_totals.unionByName(
            existing_chart.join(updated_totals, key, "left_anti")
        )
        chart.commit(
            top_k_per_group(
                candidates, ["play_date"], [F.desc("plays"), "track_id"], k
            ),
            version,
        )

    run.for_each_batch(deduplicate_stream(plays_and_listeners), "chart", upsert_batch)
    return chart.read()
