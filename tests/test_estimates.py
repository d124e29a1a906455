"""Tests that approximate and iterative queries match brute-force results within their error bounds."""

import math

import numpy as np
import pytest

from tastelab.plans import listening, profiling
from tests.support import append_rows, rows_of, run_sql


@pytest.fixture(params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def lookup_exact_values(pairs_pdf, row_ids, column_ids, matrix):
    """Look up matrix entries using the first two columns of ``pairs_pdf`` as row and column IDs."""
    return matrix[
        np.searchsorted(row_ids, pairs_pdf.iloc[:, 0]),
        np.searchsorted(column_ids, pairs_pdf.iloc[:, 1]),
    ]


def test_approx_listener_counts_are_within_tolerance(spark, tables):
    sql = """
        SELECT split_part(artist_ids, ',', 1) AS primary_artist_id, period, count(*) AS n_rows,
               count(DISTINCT user_id) AS exact
        FROM (SELECT *, unnest([strftime(make_timestamp(epoch_us(played_at)), '%Y-%m'), 'all']) AS period FROM listens)
        WHERE artist_ids IS NOT NULL AND period IS NOT NULL GROUP BY ALL
    """
    exact_pdf = run_sql(sql, tables).to_pandas()
    estimated_pdf = listening.approx_listener_counts(spark, tables).toPandas()
    joined_pdf = exact_pdf.merge(estimated_pdf)
    assert len(joined_pdf) == len(exact_pdf) == len(estimated_pdf)
    abs_error = (joined_pdf.listeners - joined_pdf.exact).abs()
    assert (abs_error <= np.maximum(0.05 * joined_pdf.exact, 2)).mean() >= 0.99
    assert (abs_error <= np.maximum(0.15 * joined_pdf.exact, 3)).all()


def test_approx_heavy_tracks_finds_all_heavy_hitters(spark, tables):
    exact_counts = dict(
        rows_of(
            run_sql(
                "SELECT track_id, count(*) FROM listens WHERE track_id NOTNULL GROUP BY 1",
                tables,
            )
        )
    )
    total = sum(exact_counts.values())
    heavy_hitters = rows_of(listening.approx_heavy_tracks(spark, tables))
    assert {track for track, n in exact_counts.items() if n >= 0.001 * total} <= {
        track for track, *_ in heavy_hitters
    }
    for track, estimate, total_plays in heavy_hitters:
        assert total_plays == total
        assert exact_counts[track] >= 0.0008 * total
        assert abs(estimate - exact_counts[track]) <= 0.0002 * total


def test_approx_quartiles_are_within_rank_error(spark, tables):
    audio_pdf = run_sql("FROM audio_features", tables).to_pandas()
    for feature, n, min_value, *quartiles, max_value in rows_of(
        profiling.approx_feature_quartiles(spark, tables)
    ):
        values = np.sort(audio_pdf[feature][np.isfinite(audio_pdf[feature])])
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                values[math.floor((probability - 0.001) * n) - 1]
                <= quartile
                <= values[math.ceil((probability + 0.001) * n)]
            )


def test_empty_log_has_no_heavy_tracks(spark, tmp_path):
    assert (
        rows_of(
            listening.approx_heavy_tracks(spark, append_rows(tmp_path, "listens", []))
        )
        == []
    )
