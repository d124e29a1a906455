"""Tests for batch job outputs and for job behavior on rerun or interruption."""

import pytest
from tastelab.plans import collection, evaluation, maintenance, preparation, profiling
from tastelab.plans.sql import get_equivalent_sql
from tastelab.sources.tables import read_dataset, read_table
from tastelab.sources.versioned import VersionedTable
from tests.support import (
    assert_rows_equal,
    make_listen,
    append_rows,
    read_text,
    make_response,
    rows_of,
    run_sql,
)


def make_poll_response(response_id, *track_ids, **columns):
    items = [
        {"played_at": f"2024-01-0{day}T00:00:00Z", "track": {"id": track_id}}
        for day, track_id in enumerate(track_ids, 1)
    ]
    return make_response(response_id, {"items": items}, **columns)


def write_collection_responses(folder, track_id, poll_responses):
    page_params = {"time_range": "medium_term", "page_offset": 100}
    track = {"id": track_id, "artists": [{"id": "a"}]}
    artist = {"id": "a", "name": "Ada", "genres": ["x", "y"]}
    top_items = [(1, "tracks", track), (2, "artists", artist)]
    append_rows(
        folder,
        "top_pages",
        [
            make_response(n, {"items": [item]}, entity=entity, **page_params)
            for n, entity, item in top_items
        ],
    )
    details = {
        "tracks": [track, {"id": "unranked"}],
        "artists": [artist, {"id": "unranked"}],
    }
    append_rows(
        folder,
        "detail_batches",
        [
            make_response(n, {entity: details[entity]}, entity=entity)
            for n, entity in enumerate(details)
        ],
    )
    return append_rows(folder, "recent_pages", poll_responses)


def test_collection_without_plays_preserves_existing_listens(spark, tmp_path):
    output_dir = str(tmp_path / "raw")
    collection.collect_snapshot(
        spark,
        write_collection_responses(
            tmp_path / "monday", "old", [make_poll_response(1, "old")]
        ),
        output_dir,
    )
    collection.collect_snapshot(
        spark,
        write_collection_responses(
            tmp_path / "tuesday", "new", [make_poll_response(2), make_response(3, None)]
        ),
        output_dir,
    )
    assert rows_of(read_table(spark, output_dir, "tracks"), "track_id") == [("new",)]
    assert rows_of(read_table(spark, output_dir, "artists"), "artist_id", "genres") == [
        ("a", "x,y")
    ]
    assert rows_of(read_table(spark, output_dir, "listens"), "user_id", "track_id") == [
        ("ann", "old")
    ]


def test_user_snapshot_is_replaced_only_by_newer_non_empty_collection(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    first_batch = [
        make_poll_response(n, "a", "b", user_id=user, fetched_at="2024-04-02")
        for n, user in enumerate(["ann", "bob", "cat"])
    ]
    collection.latest_listen_snapshot(
        spark, append_rows(tmp_path / "first", "recent_pages", first_batch), output_dir
    )
    second_batch = [
        make_poll_response(4, "c", user_id="ann", fetched_at="2024-04-03"),
        make_poll_response(5, user_id="bob", fetched_at="2024-04-03"),
        make_poll_response(6, "c", user_id="cat", fetched_at="2024-04-01"),
    ]
    snapshot_df = collection.latest_listen_snapshot(
        spark,
        append_rows(tmp_path / "second", "recent_pages", second_batch),
        output_dir,
    )
    unchanged_rows = [(user, track) for user in ("bob", "cat") for track in "ab"]
    assert rows_of(snapshot_df, "user_id", "track_id") == [
        ("ann", "c"),
        *unchanged_rows,
    ]


def test_quarantine_preserves_bodies_and_counts_valid_and_invalid_responses(
    spark, awkward_tables, tmp_path
):
    collection.quarantine_responses(spark, awkward_tables, str(tmp_path))
    quarantined_df = read_dataset(spark, f"{tmp_path}/quarantine.parquet").filter(
        "source = 'top_pages'"
    )
    raw_rows = rows_of(
        read_table(spark, awkward_tables, "top_pages"), "response_id", "body"
    )
    assert set(rows_of(quarantined_df, "response_id", "body")) < set(raw_rows)
    counts = rows_of(read_dataset(spark, f"{tmp_path}/response_counts.parquet"))
    assert (
        "top_pages",
        len(raw_rows) - quarantined_df.count(),
        quarantined_df.count(),
    ) in counts


def test_export_raises_when_output_would_overwrite_input(spark, tmp_path):
    with pytest.raises(ValueError, match="folder of its own"):
        collection.raw_csv_round_trip(spark, str(tmp_path), f"file:{tmp_path}/")


def test_upsert_track_catalog_is_idempotent(spark, awkward_tables, tmp_path):
    first_run = rows_of(
        maintenance.upsert_track_catalog(spark, awkward_tables, str(tmp_path))
    )
    second_run = rows_of(
        maintenance.upsert_track_catalog(spark, awkward_tables, str(tmp_path))
    )
    assert second_run == [
        (*row, "kept" if outcome == "kept" else "unchanged")
        for *row, outcome in first_run
    ]


def test_incremental_label_refresh_counts_each_play_once(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    append_rows(data_dir, "tracks", [{"track_id": track_id} for track_id in "abc"])
    append_rows(data_dir, "listens", [make_listen("ann", "a")] * 2)
    input_dir = append_rows(
        data_dir, "recent_pages", [make_poll_response(1, "a", "a", "unknown")]
    )
    assert rows_of(
        maintenance.refresh_labels_incrementally(spark, input_dir, output_dir)
    ) == [("a", 1, 2, 0, 1)]
    assert (
        rows_of(maintenance.refresh_labels_incrementally(spark, input_dir, output_dir))
        == []
    )

    append_rows(data_dir, "recent_pages", [make_poll_response(2, "a", "a", "b")])
    assert maintenance.merge_new_plays(spark, input_dir, output_dir).count() == 4
    assert rows_of(
        maintenance.refresh_labels_incrementally(spark, input_dir, output_dir)
    ) == [("b", 0, 1, 0, 0)]
    labels_df = VersionedTable(
        spark, f"{output_dir}/history_labels", key=("track_id",)
    ).read()
    assert rows_of(labels_df) == [("a", 2, 1), ("b", 1, 0), ("c", 0, 0)]


def test_profile_skips_plots_for_missing_columns(spark, tiny_tables, tmp_path):
    features_df = collection.collect_playlist_features(
        spark, tiny_tables, str(tmp_path)
    )
    profiling.profile_playlist_dataset(
        spark, str(tmp_path), str(tmp_path), table="playlist_features"
    )
    assert read_dataset(spark, f"{tmp_path}/preview.parquet").count() == 5
    assert read_dataset(spark, f"{tmp_path}/histograms.parquet").count() == 8 * 20
    assert read_dataset(spark, f"{tmp_path}/density_curves.parquet").count() == 8 * 200
    assert read_dataset(spark, f"{tmp_path}/correlations.parquet").count() == 14 * 14
    column_stats = rows_of(read_dataset(spark, f"{tmp_path}/columns.parquet"))
    assert ("id", "string", features_df.count(), features_df.count()) in column_stats


def test_collected_playlist_profile_treats_empty_strings_as_null(
    spark, tiny_tables, tmp_path
):
    rows = run_sql(
        get_equivalent_sql("collect_playlist_features"), tiny_tables
    ).to_pylist()
    normalized_rows = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in rows
    ]
    full_profile = run_sql(
        get_equivalent_sql("profile_playlist_dataset"),
        append_rows(tmp_path, "playlist_tracks", normalized_rows),
    )
    expected = [
        row for row in rows_of(full_profile) if row[0] not in ("popularity", "explicit")
    ]
    assert_rows_equal(
        rows_of(profiling.profile_collected_playlists(spark, tiny_tables)), expected
    )


def test_profile_csv_handles_arbitrary_column_names_and_types(spark, tmp_path):
    path = tmp_path / "export.csv"
    header = "my name,value,a.b,feature,day,blank\n"
    path.write_text(
        header + '"x,\ny",1,0.5,True,2024-01-01,\nNone,4,NaN,True,2024-01-02,\n'
    )
    assert_rows_equal(
        rows_of(
            profiling.profile_csv(spark, str(path)),
            "column_name",
            "data_type",
            "n",
            "top",
            "q50",
        ),
        [
            ("my name", "string", 2, "None", None),
            ("value", "int", 2, None, 2.5),
            ("a.b", "double", 1, None, 0.5),
            ("feature", "boolean", 2, "true", None),
            ("day", "date", 2, "2024-01-01", None),
            ("blank", "string", 0, None, None),
        ],
    )


def test_profile_csv_without_numeric_columns(spark, tmp_path):
    (tmp_path / "words.csv").write_text("word\na\nb\na\n")
    assert rows_of(
        profiling.profile_csv(spark, str(tmp_path / "words.csv")), "top", "freq"
    ) == [("a", 2)]


def test_item_vectors_concatenate_numeric_and_one_hot_features(
    spark, awkward_tables, tmp_path
):
    feature_rows = rows_of(
        preparation.item_feature_matrix(spark, awkward_tables, str(tmp_path))
    )
    vectors_df = spark.read.parquet(f"{tmp_path}/item_vectors.parquet")
    vectors = {
        row.track_id: list(row.features.toArray()) for row in vectors_df.collect()
    }
    category_sizes = [
        max(row[column] for row in feature_rows) + 1 for column in (-3, -2, -1)
    ]
    for track_id, _, *values in feature_rows:
        one_hot = [
            float(i == category_index)
            for category_index, size in zip(values[12:], category_sizes, strict=True)
            for i in range(size)
        ]
        assert vectors[track_id] == values[:12] + one_hot


def test_metrics_report_lists_runs_and_models_in_order(spark, awkward_tables, tmp_path):
    evaluation.model_metrics_report(spark, awkward_tables, str(tmp_path))
    headings = [
        line
        for line in read_text(tmp_path / "report").splitlines()
        if line.startswith("run_id")
    ]
    assert headings == [
        f"run_id: {run}, model: {model}" for run in range(5) for model in "ba"
    ]
