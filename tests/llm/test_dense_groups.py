import math

import numpy as np
import pytest

from tastelab.llm.dense_groups import (
    compute_degrees,
    find_bridge_edges,
    find_external_candidates,
    mark_core_members,
)
from tests.support import create_df, rows_of

MEMBERS_SCHEMA = "node bigint, component bigint, copies bigint, vector array<double>"
NODES_SCHEMA = "node bigint, space bigint, component bigint, vector array<double>"


def make_component_rows(component: int, noise_scales: list[float]) -> list[tuple]:
    rng = np.random.default_rng(component)
    vectors = 1 + np.array(noise_scales)[:, None] * rng.standard_normal(
        (len(noise_scales), 16 + component)
    )
    return [
        (1_000 * component + n, component, 1 + n % 3, vector)
        for n, vector in enumerate(vectors.tolist())
    ]


def brute_force_neighbor_counts(rows: list[tuple], threshold: float) -> list[tuple]:
    nodes, _, copies, vectors = map(np.array, zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(
        zip(
            nodes,
            ((unit_vectors @ unit_vectors.T >= threshold) & (nodes[:, None] != nodes))
            @ copies,
            strict=True,
        )
    )


@pytest.mark.parametrize("threshold", [0.98, -0.5])
def test_degrees_match_brute_force_for_dense_sparse_and_mixed_groups(spark, threshold):
    antipodal_rows = [(9_000, 9, 1, [1.0, 0.0]), (9_001, 9, 2, [-1.0, 0.0])]
    groups = [
        make_component_rows(0, [0.01] * 90),
        make_component_rows(1, [0.2] * 70),
        make_component_rows(2, np.linspace(0, 0.2, 200).tolist()),
        antipodal_rows,
    ]
    members_df = create_df(
        spark, [row for rows in groups for row in rows], MEMBERS_SCHEMA
    )
    expected = [
        row for rows in groups for row in brute_force_neighbor_counts(rows, threshold)
    ]
    assert rows_of(compute_degrees(members_df, threshold, tile=32)) == expected


@pytest.mark.parametrize("threshold", [0.98, -0.5])
def test_bridge_edges_cover_all_external_neighbors(spark, threshold):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((30, 3)).repeat(
        5, axis=0
    ) + 0.2 * rng.standard_normal((150, 3))
    rows = [
        (n, n // 5 % 2, n // 5 if n < 100 else None, vector)
        for n, vector in enumerate(vectors.tolist())
    ]
    nodes_df = create_df(spark, rows, NODES_SCHEMA)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = np.argwhere(unit_vectors @ unit_vectors.T >= threshold).tolist()
    external_edges = {
        (a, b)
        for a, b in pairs
        if a < 100 and a // 5 < b // 5 and rows[a][1] == rows[b][1]
    }
    bridge_edges = rows_of(
        find_bridge_edges(nodes_df.dropna(), nodes_df, threshold, tile=3), "a", "b"
    )
    assert bridge_edges and set(bridge_edges) <= external_edges
    assert sorted((a // 5, b) for a, b in bridge_edges) == sorted(
        {(a // 5, b) for a, b in external_edges}
    )


def test_prunes_external_candidates_too_far_from_the_group(spark):
    angles = np.radians([-3, 3, 14, 15, 180]).tolist()
    rows = [
        (n, 0, 0 if n < 2 else None, [math.cos(angle), math.sin(angle)])
        for n, angle in enumerate(angles)
    ]
    nodes_df = create_df(spark, rows, NODES_SCHEMA)
    assert rows_of(
        find_external_candidates(nodes_df.dropna(), nodes_df, 0.98, tile=32)
    ) == [(0, 2)]


def test_only_outliers_of_a_dense_group_are_non_core(spark):
    members_df = create_df(
        spark, make_component_rows(0, [0.02] * 500 + [0.3] * 3), MEMBERS_SCHEMA
    )
    assert rows_of(
        mark_core_members(members_df, 0.98).filter("NOT in_core"), "node"
    ) == [(500,), (501,), (502,)]
