"""Tests that jobs keep intermediate data small. Long synthetic IDs make every extra copy of the data measurable."""

import re
from pathlib import Path

import numpy as np
import pytest

from tastelab.cli import discover_jobs
from tastelab.listening.plays import deduplicate_plays
from tastelab.sources.storage import materialize_with_shuffle_cleanup, get_shared_folder
from tastelab.sources.tables import read_table, stream_table
from tastelab.streaming.arrivals import deduplicate_stream
from tests.support import (
    make_listen,
    get_physical_plan,
    append_rows,
    make_response,
    rows_of,
)

USERS = 150
TRACKS = 300
PLAYS_EACH = 80
ID_BYTES = 500
# Size of one copy of the play log's track IDs, which compress poorly.
SINGLE_COPY_BYTES = USERS * PLAYS_EACH * ID_BYTES


@pytest.fixture(scope="module")
def long_ids(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("long_ids")
    rng = np.random.default_rng(0)
    users, tracks = (
        [rng.bytes(ID_BYTES // 2).hex() for _ in range(n)] for n in (USERS, TRACKS)
    )
    features = [
        {"popularity": n % 97, "duration_ms": n, "explicit": n % 2 == 0}
        for n in range(TRACKS)
    ]
    append_rows(
        folder,
        "tracks",
        [
            {"line_no": n, "track_id": track, **features[n]}
            for n, track in enumerate(tracks)
        ],
    )
    append_rows(
        folder,
        "audio_features",
        [{"line_no": n, "track_id": track} for n, track in enumerate(tracks[1:])],
    )
    append_rows(folder, "artists", [{"line_no": 0, "artist_id": "a"}])
    append_rows(
        folder,
        "rec_requests",
        [{"request_id": 1, "target_user_id": users[0], "liked_track_ids": tracks[0]}],
    )
    listens = [
        make_listen(user, tracks[n])
        for user in users
        for n in rng.choice(TRACKS, PLAYS_EACH, replace=False)
    ]
    return append_rows(
        folder, "listens", [*listens, make_listen(users[0], "later", "2024-03-01")]
    )


def get_working_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file and each file in the shared folder."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    sizes = {}
    for folder in (*local_dirs, get_shared_folder(spark).removeprefix("file:")):
        for path in Path(folder).rglob("*"):
            try:
                sizes[path] = path.stat().st_size if path.is_file() else 0
            except FileNotFoundError:
                continue
    return sizes


def measure_leftover_bytes(spark, job_name: str, *folders: str) -> int:
    files_before = get_working_file_sizes(spark)
    result_df = discover_jobs()[job_name](spark, *folders)
    assert rows_of(result_df)
    return sum(
        size
        for path, size in get_working_file_sizes(spark).items()
        if path not in files_before
    )


def test_materialize_removes_shuffle_files_and_restores_config(spark):
    files_before = get_working_file_sizes(spark)
    original_setting = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    materialized_df = materialize_with_shuffle_cleanup(spark.range(100).repartition(3))
    assert not [
        path
        for path in get_working_file_sizes(spark)
        if path not in files_before and path.name.startswith("shuffle_")
    ]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_setting
    )
    assert materialized_df.count() == 100


def test_missing_catalog_ids_shuffles_only_unmatched_plays(spark, long_ids):
    assert (
        measure_leftover_bytes(spark, "missing_catalog_ids", long_ids)
        < SINGLE_COPY_BYTES / 10
    )


def test_merge_new_plays_avoids_map_side_aggregation_of_history(
    spark, tmp_path, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    response_body = {
        "items": [{"played_at": "2024-02-01T00:00:00Z", "track": {"id": "new"}}]
    }
    append_rows(tmp_path, "recent_pages", [make_response(1, response_body)])
    history_df = discover_jobs()["merge_new_plays"](
        spark, append_rows(tmp_path, "listens", [make_listen("ann", "t")] * 2)
    )
    assert rows_of(history_df, "track_id", "is_new") == [("new", True), ("t", False)]
    assert "Exchange" not in get_physical_plan(history_df)
    assert "Aggregate" not in plans[0].rpartition("Exchange")[2]


def test_deduplicate_plays_shuffles_once_without_map_side_aggregation(spark, tmp_path):
    listens = [
        make_listen("ann", track, played_at)
        for track in ("t", None)
        for played_at in ("2024-01-01", None)
    ]
    plays_df = deduplicate_plays(
        read_table(spark, append_rows(tmp_path, "listens", listens * 2), "listens")
    )
    assert re.findall("Exchange|Aggregate", get_physical_plan(plays_df)) == [
        "Aggregate",
        "Aggregate",
        "Exchange",
    ]
    assert plays_df.count() == len(listens)


def test_deduplicate_stream_uses_only_the_dedupe_state_operator(spark, tmp_path):
    listens = [make_listen("ann", "t"), make_listen("ann", None, None)]
    plays_df = deduplicate_stream(
        stream_table(spark, append_rows(tmp_path, "listens", listens * 2), "listens")
    )
    output_rows = []
    writer = plays_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: output_rows.extend(batch_df.collect())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/progress"
    )
    query.awaitTermination()
    assert len(output_rows) == len(listens)
    assert [
        operator["operatorName"] for operator in query.lastProgress["stateOperators"]
    ] == ["dedupe"]
