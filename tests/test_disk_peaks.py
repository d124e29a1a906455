"""Tests that searches and play counts keep peak disk usage low. The logs and their long IDs are synthetic."""

import re

import numpy as np
import pytest

from tastelab.operators import repeats
from tastelab.operators.grid import QueryPass
from tastelab.plans.inputs import read_plays
from tastelab.recommend.hybrid import HybridRecommender
from tastelab.sources.tables import write_table
from tests.support import (
    assert_rows_equal,
    create_df,
    make_listen,
    get_physical_plan,
    append_rows,
    rows_of,
)

MATRIX_SCHEMA = "user_id string, track_id string, plays bigint"
USERS, LOG_ROWS, ID_BYTES = 40, 2_000, 1_000


@pytest.fixture(scope="module")
def entries() -> list[tuple]:
    rng = np.random.default_rng(0)
    user_track_pairs = [
        (user, track)
        for user in range(USERS)
        for track in rng.choice(20, 4, replace=False)
    ]
    return [
        (f"u{user:02d}", f"t{track:02d}", int(rng.integers(1, 9)))
        for user, track in user_track_pairs
    ]


@pytest.fixture(scope="module")
def wide_log(tmp_path_factory) -> str:
    """Write a play log with poorly compressible artist lists and ten duplicate rows."""
    folder = tmp_path_factory.mktemp("wide_log")
    rng = np.random.default_rng(0)
    listens = [
        make_listen(
            f"u{n % 7}",
            f"t{n % 400}",
            f"2024-0{1 + n % 2}-01",
            artist_ids=rng.bytes(ID_BYTES // 2).hex(),
        )
        for n in range(LOG_ROWS)
    ]
    append_rows(folder, "tracks", [{"track_id": "t0"}])
    append_rows(folder, "artists", [{"artist_id": "a"}])
    return append_rows(folder, "listens", listens + listens[:10])


@pytest.fixture
def turns(monkeypatch) -> dict[str, list[int]]:
    """Record the number of queries in each ``QueryPass.apply`` call, keyed by the last output column name."""
    batch_sizes, original_apply = {}, QueryPass.apply

    def spy_apply(query_pass, vectors, function, schema):
        batch_sizes.setdefault(schema.names[-1], []).append(query_pass.queries.count())
        return original_apply(query_pass, vectors, function, schema)

    monkeypatch.setattr(QueryPass, "apply", spy_apply)
    return batch_sizes


def get_total_shuffle_bytes(spark) -> int:
    """Return the cumulative shuffle write bytes for the session."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_unique_plays_are_not_shuffled(spark, wide_log):
    bytes_before = get_total_shuffle_bytes(spark)
    assert len(rows_of(read_plays(spark, wide_log))) == LOG_ROWS
    assert 0 < get_total_shuffle_bytes(spark) - bytes_before < LOG_ROWS * ID_BYTES / 10


def test_fingerprint_collisions_do_not_drop_rows_or_miss_duplicates(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_FINGERPRINT_BITS", 8)
    monkeypatch.setattr(repeats, "_ADDRESS_BITS", 2)
    duplicate_rows = [(None, None), ("x", "y")]
    rows = [
        *((str(n), None) for n in range(200)),
        (None, "0"),
        *duplicate_rows,
        *duplicate_rows,
    ]
    unique_rows, candidate_rows = map(
        rows_of,
        repeats.split_duplicate_candidates(
            create_df(spark, rows, "a string, b string")
        ),
    )
    assert_rows_equal(unique_rows + candidate_rows, rows)
    assert unique_rows and not set(unique_rows) & set(duplicate_rows)


def test_hybrid_candidates_are_not_shuffled_by_user_and_track(spark):
    tracks = [(f"t{n}", n, n * n, n % 2 == 0) for n in range(3)]
    catalog_df = create_df(
        spark,
        tracks,
        "track_id string, popularity bigint, duration_ms bigint, explicit boolean",
    )
    matrix_df = create_df(
        spark, [("ann", "t0", 1), ("bob", "t0", 3), ("bob", "t1", 4)], MATRIX_SCHEMA
    )
    request_rows = [(1, "ann", "t0"), (2, "nobody", "t0")]
    requests_df = create_df(
        spark,
        request_rows,
        "request_id bigint, target_user_id string, liked_track_ids string",
    )
    candidates_df = HybridRecommender(catalog_df, matrix_df).candidates(requests_df, 2)
    assert not re.search(
        r"hashpartitioning\(user_id#\d+, track_id", get_physical_plan(candidates_df)
    )
    expected = [(1, "t1", 2.4), (1, "t2", 0.0), (2, "t1", None), (2, "t2", None)]
    assert_rows_equal(
        rows_of(candidates_df, "request_id", "track_id", "score_cf"), expected
    )


def test_write_table_dictionary_encodes_repeated_ids(spark, tmp_path):
    num_ids, id_bytes = 30_000, 64
    log_df = spark.range(0, 20 * num_ids, 1, 1).selectExpr(
        f"sha2(string((id DIV 2) % {num_ids}), 256) AS track_id"
    )
    assert write_table(log_df, str(tmp_path), "log").count() == 20 * num_ids
    assert (
        sum(part.stat().st_size for part in tmp_path.rglob("part-*"))
        < 2 * num_ids * id_bytes
    )
