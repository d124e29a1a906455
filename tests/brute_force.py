"""Single-machine, brute-force reference implementations of the library's algorithms, for small inputs only."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence

import numpy as np

from tastelab.schemas import AUDIO_MEASURES
from tests.support import rows_of, run_sql


def roc_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    negatives = np.sort(scores[labels != 1])
    positives = scores[labels == 1]
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.sum() / 2 / len(positives) / len(negatives)


def to_dense_matrix(entries: Iterable[tuple]) -> tuple[list, list, np.ndarray]:
    """Convert (row id, column id, value) entries to sorted row ids, sorted column ids and a dense matrix."""
    entries = list(entries)
    ids = [sorted({entry[axis] for entry in entries}) for axis in (0, 1)]
    row_index, column_index = (
        {key: i for i, key in enumerate(axis_ids)} for axis_ids in ids
    )
    matrix = np.zeros((len(row_index), len(column_index)))
    for row, column, value in entries:
        matrix[row_index[row], column_index[column]] = value
    return list(row_index), list(column_index), matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def top_k_per_query(
    queries: Sequence, items: Sequence, scores: np.ndarray, allowed: np.ndarray, k: int
) -> list[tuple]:
    """Return the top k allowed items for each query as (query, rank, item, score) rows.

    Items are ranked by score rounded to nine decimal places, with ties broken by item. `items` must be sorted.
    """
    results = []
    for query, query_scores, mask in zip(queries, scores, allowed, strict=True):
        order = np.argsort(-query_scores.round(9), kind="stable")
        results += [
            (query, rank, items[i], float(query_scores[i]))
            for rank, i in enumerate(order[mask[order]][:k], 1)
        ]
    return results


def collaborative_scores(plays: np.ndarray) -> np.ndarray:
    similarities = normalize_rows(plays) @ normalize_rows(plays).T
    return (similarities - np.diag(similarities.diagonal())) @ plays


def random_walk_scores(plays: np.ndarray, stop_probability: float) -> np.ndarray:
    """Compute each user's probability of stopping on each track by solving the random walk's linear system."""
    user_to_track = plays / plays.sum(axis=1, keepdims=True)
    track_to_user = (plays / plays.sum(axis=0)).T
    return stop_probability * np.linalg.solve(
        np.eye(len(plays)) - (1 - stop_probability) * user_to_track @ track_to_user,
        user_to_track,
    )


def shortest_path_lengths(source, neighbors: Mapping[object, Collection]) -> dict:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in neighbors[node]:
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def components(edges: Iterable[tuple]) -> list[set]:
    neighbors = defaultdict(set)
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    result, unvisited = [], set(neighbors)
    while unvisited:
        result.append(set(shortest_path_lengths(unvisited.pop(), neighbors)))
        unvisited -= result[-1]
    return result


def load_play_counts(folder: str) -> tuple[list, list, np.ndarray]:
    """Return user ids, track ids and the play count matrix, counting distinct plays with a non-null timestamp."""
    sql = """
        SELECT user_id, track_id, count(*) FROM (SELECT DISTINCT * FROM listens)
        WHERE track_id IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL
    """
    return to_dense_matrix(rows_of(run_sql(sql, folder)))


def load_audio_vectors(folder: str) -> tuple[list, np.ndarray]:
    """Return sorted track ids and standardized audio measures for the tracks whose measures are all finite."""
    sql = f"""
        SELECT track_id, {", ".join(AUDIO_MEASURES)} FROM audio_features WHERE track_id IS NOT NULL
        QUALIFY line_no = min(line_no) OVER (PARTITION BY track_id) ORDER BY track_id
    """
    measures = run_sql(sql, folder).to_pandas().set_index("track_id")
    measures = measures[np.isfinite(measures).all(axis=1)]
    return (
        list(measures.index),
        ((measures - measures.mean()) / measures.std(ddof=0)).to_numpy(),
    )
