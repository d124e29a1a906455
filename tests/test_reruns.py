"""Rerunning a job into the same output directory after new input arrives must match a fresh run."""

from tastelab.plans import maintenance
from tastelab.sources.versioned import VersionedTable
from tests.support import make_listen, append_rows, rows_of
from tests.test_jobs import make_poll_response


def test_rerun_updates_history_and_labels_with_new_tracks_listens_and_polls(
    spark, tmp_path
):
    input_path = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    append_rows(input_path, "tracks", [{"track_id": "a"}])
    append_rows(
        input_path, "listens", [make_listen("bob", "a"), make_listen("bob", "c")]
    )
    data_dir = append_rows(input_path, "recent_pages", [make_poll_response(1, "a")])
    maintenance.refresh_labels_incrementally(spark, data_dir, output_dir)

    append_rows(input_path, "tracks", [{"track_id": track_id} for track_id in "bcd"])
    append_rows(
        input_path, "listens", [make_listen("cat", "a"), make_listen("ann", "a")]
    )
    append_rows(input_path, "recent_pages", [make_poll_response(2, "b", "b")])
    assert rows_of(
        maintenance.refresh_labels_incrementally(spark, data_dir, output_dir)
    ) == [("b", 0, 2, 0, 1)]
    labels_df = VersionedTable(
        spark, f"{output_dir}/history_labels", key=("track_id",)
    ).read()
    assert rows_of(labels_df) == [("a", 3, 1), ("b", 2, 1), ("c", 1, 0), ("d", 0, 0)]
    history = rows_of(maintenance.merge_new_plays(spark, data_dir, output_dir))
    assert history == rows_of(maintenance.merge_new_plays(spark, data_dir))
    assert [track_id for _, _, track_id, _, _, is_new in history if is_new] == [
        "b",
        "b",
    ] and len(history) == 6
