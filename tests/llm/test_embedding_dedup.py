import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastelab.llm.embedding_dedup import NNDescentConfig, find_near_duplicates
from tests.llm.brute_force import min_id_per_component
from tests.support import create_df, rows_of

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_clustered_embeddings(cluster_sizes: list[int], noise: float) -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((len(cluster_sizes), 32)).repeat(
        cluster_sizes, axis=0
    )
    vectors = centroids + noise * rng.standard_normal(centroids.shape)
    labels = (np.arange(len(cluster_sizes)) % 2).repeat(cluster_sizes)
    ids = rng.permutation(len(vectors))
    return list(zip(ids.tolist(), vectors.tolist(), labels.tolist(), strict=True))


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = min_id_per_component(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (n, degree, component_ids[n], n == component_ids[n])
        for n, degree in zip(ids, adjacency.sum(axis=1), strict=True)
    )


def test_pairs_saturated_neighbor_lists_dense_groups_and_exact_duplicates_match_brute_force(
    spark,
):
    rows = make_clustered_embeddings([300, 25, 12, *[2] * 40, *[1] * 400], noise=0.1)
    rows += [
        (1_000 + n, *rows[index][1:])
        for n, index in enumerate([0, 0, 310, 340, *[800] * 50])
    ]
    rows.append((2_000, rows[0][1], 1))
    result = find_near_duplicates(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), descent=NNDescentConfig(tile=100)
    )
    assert rows_of(result.vectors) == brute_force_dedup(rows)
    assert result.recall > 0.99
    assert (
        result.edges.count() < 40 * 300
        and result.edges.agg(F.min("cosine")).first()[0] >= 0.98
    )


def test_dense_groups_connected_by_one_edge_match_brute_force(spark):
    """Each label has groups at 0 and 29 degrees, connected only by the edge between their outliers at 9 and 20 degrees."""
    rng = np.random.default_rng(2)
    angles = np.radians(np.tile([*[0] * 150, 9, 20, *[29] * 150], 4))
    vectors = 0.002 * rng.standard_normal((len(angles), 32))
    vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    ids = rng.permutation(len(angles))
    labels = np.arange(4).repeat(302)
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.tolist(), strict=True))
    result = find_near_duplicates(
        create_df(spark, rows, EMBEDDINGS_SCHEMA), descent=NNDescentConfig(tile=100)
    )
    n_mismatches = sum(
        actual != expected
        for actual, expected in zip(
            rows_of(result.vectors), brute_force_dedup(rows), strict=True
        )
    )
    assert n_mismatches == 0


def test_nn_descent_and_extra_passes_improve_recall_after_poor_initialization(spark):
    rows = make_clustered_embeddings([6] * 150, noise=0.08)
    total_degree = sum(row[1] for row in brute_force_dedup(rows))
    low_recall_config = NNDescentConfig(
        orders=1, order_window=2, max_rounds=0, max_passes=1
    )
    recalls = []
    for config in (
        low_recall_config,
        replace(low_recall_config, max_rounds=2),
        replace(low_recall_config, max_rounds=1, max_passes=6, target_recall=0.99),
    ):
        result = find_near_duplicates(
            create_df(spark, rows, EMBEDDINGS_SCHEMA), descent=config
        )
        recalls.append(2 * result.edges.count() / total_degree)
        assert result.recall == pytest.approx(recalls[-1], abs=0.12)
    assert recalls[0] + 0.2 < recalls[1] < recalls[2] and recalls[2] >= 0.99


def test_dense_group_does_not_inflate_recall_estimate(spark):
    sparse_rows = [
        (2_000 + n, vector, 1)
        for n, vector, _ in make_clustered_embeddings(
            [*[2] * 20, *[1] * 400], noise=0.12
        )
    ]
    rows = make_clustered_embeddings([1_500], noise=0.02) + sparse_rows
    embeddings_df = create_df(spark, rows, EMBEDDINGS_SCHEMA)
    total_degree = sum(row[1] for row in brute_force_dedup(sparse_rows))
    low_recall_config = NNDescentConfig(
        neighbors=2, max_neighbors=2, orders=1, order_window=2, max_rounds=0
    )
    single_pass_result = find_near_duplicates(
        embeddings_df, descent=replace(low_recall_config, max_passes=1)
    )
    true_recall = (
        single_pass_result.vectors.filter("vec_id >= 2000")
        .agg(F.sum("n_links"))
        .first()[0]
        / total_degree
    )
    assert true_recall < 0.9 and single_pass_result.recall == pytest.approx(
        true_recall, abs=0.1
    )
    result = find_near_duplicates(embeddings_df, descent=low_recall_config)
    assert result.recall == 1.0 and rows_of(
        result.vectors.filter("vec_id >= 2000")
    ) == brute_force_dedup(sparse_rows)


@pytest.mark.parametrize("outlier", [0, 30])
def test_pairs_near_the_threshold_are_verified_with_full_vectors(spark, outlier):
    """A single outlier value reduces the precision of the sketches."""
    rng, rows = np.random.default_rng(1), []
    for n in range(120):
        directions = rng.standard_normal((48, 2))
        directions[n % 48, 0] += outlier
        base, orthogonal = np.linalg.qr(directions)[0].T
        cosine = 0.98 + (-1) ** n * 10.0 ** -(3 + n % 9)
        rotated = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        rows += [(2 * n, base.tolist(), 0), (2 * n + 1, rotated.tolist(), 0)]
    assert rows_of(
        find_near_duplicates(create_df(spark, rows, EMBEDDINGS_SCHEMA)).vectors
    ) == brute_force_dedup(rows)


def test_invalid_and_incomparable_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)] + [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
    ]
    rows += [(22, [1.0, 0.0, 0.0], 0), (23, [0.9799, math.sqrt(1 - 0.9799**2)], 0)]
    duplicate_rows = [
        (31, [1e300, 0.0], 0),
        (30, [1e-300, 0.0], 0),
        (30, [1e-300, 0.0], 0),
        (None, [1.0, 0.0], 0),
    ]
    embeddings_df = create_df(
        spark, rows + duplicate_rows, EMBEDDINGS_SCHEMA
    ).withColumns({"vector": F.lit(1), "node": F.lit(2)})
    expected = [(n, 0, n, True) for n, _, _ in rows] + [
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert rows_of(find_near_duplicates(embeddings_df).vectors) == expected


def test_handles_empty_input(spark):
    result = find_near_duplicates(create_df(spark, [], EMBEDDINGS_SCHEMA))
    assert (rows_of(result.vectors), result.recall) == ([], 1.0)
