"""Small test cases with expected results computed by hand, independently of both the jobs and their SQL."""

import math

import pytest

from tastelab.plans import collection, evaluation, listening, maintenance, profiling
from tests.support import (
    assert_rows_equal,
    make_listen,
    append_rows,
    make_response,
    rows_of,
)


@pytest.fixture(scope="module")
def playlist_dataset(tmp_path_factory) -> str:
    values = [
        (0, 0.0, 1.0),
        (5, 1.0, None),
        (5, math.nan, 3.0),
        (100, None, 2.0),
        (None, math.inf, None),
    ]
    rows = [
        {"id": "t", "popularity": p, "energy": e, "loudness": loudness, "tempo": 90.0}
        for p, e, loudness in values
    ]
    return append_rows(tmp_path_factory.mktemp("dataset"), "playlist_tracks", rows)


@pytest.fixture(scope="module")
def landed_playlists(tmp_path_factory) -> str:
    def make_page(response_id, playlist_id, page_no, tracks, next_url=None):
        body = {"items": [{"track": track} for track in tracks], "next": next_url}
        return make_response(
            response_id,
            body,
            entity="entries",
            playlist_id=playlist_id,
            page_no=page_no,
        )

    song = {"id": "s", "name": "Song", "artists": [{"name": "Ada"}, {"name": "Bo"}]}
    local_track = {"name": "Local"}
    track_totals = {"gap": 4, "whole": 1, "stale": 2, "open": 0, "unfetched": 3}
    playlists = [
        {"id": name, "name": name.title(), "tracks": {"total": total}}
        for name, total in track_totals.items()
    ]
    pages = [
        make_page(3, "gap", 2, [song]),
        make_page(4, "gap", 0, [None, local_track, song]),
        make_page(5, "gap", 0, [song] * 5),
    ]
    pages += [
        make_page(6, "whole", 0, [{"id": "silent"}]),
        make_page(7, "stale", 0, [None]),
        make_page(8, "open", 0, [], "more"),
    ]
    data_dir = tmp_path_factory.mktemp("landed")
    append_rows(
        data_dir,
        "playlist_pages",
        [make_response(1, {"items": playlists}, entity="playlists", page_no=0), *pages],
    )
    audio_payload = {
        "audio_features": [None, {"id": "s", "tempo": 100.0}, {"id": "s", "tempo": 1.0}]
    }
    return append_rows(
        data_dir,
        "detail_batches",
        [make_response(1, audio_payload, entity="audio_features")],
    )


def test_popularity_bins_include_lower_bound_and_last_bin_includes_upper_bound(
    spark, playlist_dataset
):
    bins = rows_of(profiling.popularity_histogram(spark, playlist_dataset))
    assert len(bins) == 20 and [row for row in bins if row[3]] == [
        (1, 0, 5, 1),
        (2, 5, 10, 2),
        (20, 95, 100, 1),
    ]


def test_audio_histograms_skip_null_and_non_finite_values_and_widen_constant_range(
    spark, playlist_dataset
):
    nonempty_bins = rows_of(
        profiling.audio_feature_histograms(spark, playlist_dataset).filter("n > 0")
    )
    assert_rows_equal(
        nonempty_bins,
        [
            ("energy", 1, 0.0, 0.05, 1),
            ("energy", 20, 0.95, 1.0, 1),
            ("tempo", 11, 90.0, 90.05, 5),
        ],
    )


def test_kernel_density_estimate_for_two_values(spark, playlist_dataset):
    first_points = rows_of(
        profiling.feature_density_curves(spark, playlist_dataset).filter("point = 0")
    )
    bandwidth = math.sqrt(0.5) * 2**-0.2
    density = (1 + math.exp(-0.5 / bandwidth**2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    assert [row[0] for row in first_points] == ["energy", "popularity"]
    assert_rows_equal(first_points[:1], [("energy", 0, 0.0, density, density / 10)])


def test_correlations_use_pairwise_complete_rows(spark, playlist_dataset):
    pairs = {
        (a, b): (n, r)
        for a, b, n, r in rows_of(profiling.correlation_matrix(spark, playlist_dataset))
    }
    assert len(pairs) == 196 and pairs["popularity", "loudness"] == (
        3,
        pytest.approx(5 / math.sqrt(6350 * 2)),
    )
    assert (pairs["energy", "loudness"], pairs["tempo", "popularity"]) == (
        (1, None),
        (4, None),
    )


def test_keeps_latest_valid_profile_without_merging_fields(spark, tmp_path):
    pages = [
        make_response(1, {"id": "007", "country": "BR"}, fetched_at="2024-04-02"),
        make_response(2, {"id": "007", "country": "NA"}, fetched_at="2024-04-02"),
        make_response(3, {"id": "007", "product": "free"}),
        make_response(4, '{"id": "007", "coun', fetched_at="2024-04-03"),
    ]
    users_df = collection.normalize_users(
        spark, append_rows(tmp_path, "profile_pages", pages)
    )
    assert rows_of(users_df) == [("007", None, "NA", None)]


def test_entries_are_numbered_consecutively_across_missing_page(
    spark, landed_playlists
):
    expected = [
        ("gap", 1, None, "Local", None),
        ("gap", 2, "s", "Song", "Ada"),
        ("gap", 3, "s", "Song", "Ada"),
    ]
    entries = rows_of(collection.flatten_playlist_entries(spark, landed_playlists))
    assert entries == [*expected, ("whole", 1, "silent", None, None)]


def test_entries_join_first_audio_record_and_preserve_position(spark, landed_playlists):
    features_df = collection.collect_playlist_features(spark, landed_playlists)
    assert rows_of(features_df, "playlist", "page_no", "position", "tempo") == [
        ("Gap", 0, 3, 100),
        ("Gap", 2, 1, 100),
    ]


def test_paging_audit_reports_each_status(spark, landed_playlists):
    assert rows_of(collection.playlist_paging_audit(spark, landed_playlists)) == [
        ("gap", 4, 2, 4, "pages_missing"),
        ("open", 0, 1, 0, "pages_missing"),
        ("stale", 2, 1, 1, "total_differs"),
        ("unfetched", 3, 0, 0, "not_fetched"),
        ("whole", 1, 1, 1, "complete"),
    ]


def test_catalog_conflicts_treat_null_as_distinct_value(spark, tmp_path):
    first = {"track_id": "t", "track_name": "x"}
    second = {"track_id": "t", "track_name": "X", "popularity": 1}
    append_rows(
        tmp_path, "tracks", [{"track_id": "once"}, first, second, first, {}, {}]
    )
    conflicts_df = maintenance.catalog_conflicts(
        spark, append_rows(tmp_path, "artists", [{"artist_id": "a"}] * 2)
    )
    assert rows_of(conflicts_df) == [
        ("artists", "a", 2, 1, 1, ""),
        ("tracks", "t", 3, 2, 2, "track_name,popularity"),
    ]


def test_missing_ids_count_each_play_once(spark, tmp_path):
    append_rows(tmp_path, "tracks", [{"track_id": "t"}])
    append_rows(tmp_path, "artists", [{"artist_id": "a"}])
    append_rows(tmp_path, "audio_features", [{"track_id": "T"}])
    listens = [make_listen("ann", "T", artist_ids="b,b,,a")] * 2 + [
        make_listen("bob", "T", artist_ids="b, a"),
        make_listen("cat", ""),
    ]
    expected = [
        ("artists", " a", 1, 1),
        ("artists", "b", 2, 2),
        ("audio_features", "t", 0, 0),
        ("tracks", "T", 2, 2),
    ]
    assert (
        rows_of(
            maintenance.missing_catalog_ids(
                spark, append_rows(tmp_path, "listens", listens)
            )
        )
        == expected
    )


def test_play_counts_fully_toward_each_genre_of_primary_artist(spark, tmp_path):
    append_rows(
        tmp_path,
        "tracks",
        [{"track_id": "s", "artist_ids": "a,b"}, {"track_id": "t", "artist_ids": "b"}],
    )
    append_rows(
        tmp_path,
        "artists",
        [
            {"artist_id": "a", "genres": "Rock, rock,,pop"},
            {"artist_id": "b", "genres": "pop,dub"},
        ],
    )
    data_dir = append_rows(
        tmp_path,
        "listens",
        [make_listen("ann", track_id) for track_id in ("s", "s", "t", "unknown")],
    )
    expected = [
        ("ann", 1, "pop", 2, 1.0),
        ("ann", 2, "dub", 1, 0.5),
        ("ann", 3, "rock", 1, 0.5),
    ]
    assert rows_of(listening.user_top_genres(spark, data_dir)) == expected


def test_listening_clock_uses_utc_and_starts_week_on_monday(spark, tmp_path):
    monday_listens = [make_listen("ann", "t", "2024-01-01 00:10")] * 2 + [
        make_listen("ann", None, "2024-01-01 00:59")
    ]
    data_dir = append_rows(
        tmp_path,
        "listens",
        [
            *monday_listens,
            make_listen("bob", "t", "2024-01-07 23:00"),
            make_listen("bob", "t", None),
        ],
    )
    clock_df = listening.listening_clock(spark, data_dir)
    assert_rows_equal(
        rows_of(clock_df), [(None, 0, 0, 2, 1, 2 / 3), (None, 6, 23, 1, 1, 1 / 3)]
    )


def test_score_threshold_is_exclusive(spark, tmp_path):
    scores = [(1, 0.5), (1, 0.51), (0, 0.9), (0, 0.0), (1, math.nan), (0, None)]
    data_dir = append_rows(
        tmp_path,
        "holdout_scores",
        [{"run_id": 1, "model": "m", "label": y, "score": s} for y, s in scores],
    )
    sweep = [
        row[2:] for row in rows_of(evaluation.score_threshold_sweep(spark, data_dir))
    ]
    expected = [
        (0, 2, 1, 0, 1, 2 / 3, 1.0, 11 / 15),
        (50, 1, 1, 1, 1, 0.5, 0.5, 0.5),
        (100, 0, 0, 2, 2, 0, 0, 1 / 3),
    ]
    assert_rows_equal(sweep[::50], expected)


@pytest.fixture(scope="module")
def later_plays(tmp_path_factory) -> str:
    """Create a history where Ann and Bob play track a, Bob also plays z, and Ann later plays z and an unseen track.

    Two other users play twenty tracks with the same features as a, whereas z has much lower popularity.
    """
    data_dir = tmp_path_factory.mktemp("later")
    similar_track_ids = [f"m{n:02}" for n in range(20)]
    popularity = dict.fromkeys(["a", *similar_track_ids], 90) | {"z": 10}
    constant_features = {"duration_ms": 1, "explicit": False}
    append_rows(
        data_dir,
        "tracks",
        [
            {"track_id": t, "popularity": p, **constant_features}
            for t, p in popularity.items()
        ],
    )
    append_rows(
        data_dir,
        "rec_requests",
        [{"request_id": 1, "target_user_id": "ann", "liked_track_ids": "a"}],
    )
    history = [
        make_listen("ann", "a"),
        make_listen("bob", "a"),
        make_listen("bob", "z"),
    ]
    history += [
        make_listen(user_id, track_id)
        for user_id in ("cat", "dan")
        for track_id in similar_track_ids
    ]
    return append_rows(
        data_dir,
        "listens",
        [
            *history,
            make_listen("ann", "z", "2024-03-01"),
            make_listen("ann", "new", "2024-03-15"),
        ],
    )
