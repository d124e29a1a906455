"""Double-precision cosine similarity kernels for the bounded tiles of the near-duplicate embedding search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CODE_BITS = 62
_SLICE_ROWS = 1_024


@dataclass(frozen=True)
class NeighborSelector:
    """Selects up to ``links`` neighbours per vector from a tile.

    A candidate qualifies if its cosine is at least ``possible`` or if it ranks among the top ``others``.
    """

    threshold: float
    possible: float
    links: int
    others: int

    def pick(
        self, nodes: np.ndarray, candidates: np.ndarray, cosines: np.ndarray
    ) -> pa.RecordBatch:
        """Select each node's neighbours from ``candidates`` by its row of ``cosines``, skipping entries of ``-inf``."""
        candidates = np.broadcast_to(candidates, cosines.shape)
        # Rank matches randomly. Ranked by cosine, all members of a dense group would select its few central vectors.
        random_keys = np.random.default_rng(0).random(cosines.shape)
        top_indices = np.argsort(
            np.where(cosines >= self.threshold, -2 - random_keys, -cosines), axis=1
        )[:, : self.links]
        top_cosines = np.take_along_axis(cosines, top_indices, axis=1)
        is_top_ranked = np.arange(top_indices.shape[1]) < self.others
        rows, ranks = np.nonzero(
            (top_cosines >= self.possible) | (is_top_ranked & (top_cosines > -np.inf))
        )
        columns = top_indices[rows, ranks]
        return pa.record_batch(
            {
                "node": nodes[rows],
                "near": candidates[rows, columns],
                "cosine": cosines[rows, columns],
            }
        )


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """L2-normalize finite, non-zero vectors into matrix rows, zero-padded to the longest vector or ``min_width``."""
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring extreme values.
    matrix = np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def unit_lists(vectors: pa.Array) -> pa.Array:
    """Return ``normalize_vectors`` as a list array, preserving each vector's dimension."""
    return _to_list_array_like(vectors, normalize_vectors(vectors))


def byte_sketches(vectors: pa.Array) -> pa.Array:
    """Quantize each vector to an int8 ``sketch``, with the angle between vector and sketch as its ``error``."""
    unit_vectors = normalize_vectors(vectors)
    quantized = np.rint(
        127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True, initial=0)
    )
    chord_lengths = np.linalg.norm(
        unit_vectors - quantized / np.linalg.norm(quantized, axis=1, keepdims=True),
        axis=1,
    )
    fields = _to_list_array_like(vectors, quantized.astype(np.int8)), 2 * np.arcsin(
        chord_lengths / 2
    )
    return pa.StructArray.from_arrays(fields, ["sketch", "error"])


def row_cosines(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """Compute row-wise cosine similarity. The two vectors in each row must have the same dimension."""
    return pa.array(np.vecdot(normalize_vectors(ours), normalize_vectors(theirs)))


def hyperplane_codes(vectors: pa.Array, orders: int, seed: tuple[int, ...]) -> pa.Array:
    """Compute one random-hyperplane LSH code per vector and sort order, with one sign bit per hyperplane."""
    unit_vectors = normalize_vectors(vectors)
    normals = np.random.default_rng(seed).standard_normal(
        (unit_vectors.shape[1], orders * _CODE_BITS)
    )
    codes = (unit_vectors @ normals > 0).reshape(-1, _CODE_BITS) @ (
        1 << np.arange(_CODE_BITS)
    )
    return pa.ListArray.from_arrays(np.arange(0, len(codes) + 1, orders), codes)


def scan_order(
    batches: Iterator[pa.RecordBatch], window: int, keeper: NeighborSelector
) -> Iterator[pa.RecordBatch]:
    """Compare each block of ``window`` consecutive rows with itself and with half a window on either side."""
    for batch in batches:
        nodes = batch["node"].to_numpy()
        spaces = batch["space"].to_numpy()
        unit_vectors = normalize_vectors(batch["vector"])
        neighbor_batches = []
        for start in range(0, len(batch), window):
            queries = slice(start, start + window)
            candidates = slice(
                max(queries.start - window // 2, 0), queries.stop + window // 2
            )
            is_comparable = (spaces[queries, None] == spaces[candidates]) & (
                nodes[queries, None] != nodes[candidates]
            )
            cosines = np.where(
                is_comparable,
                unit_vectors[queries] @ unit_vectors[candidates].T,
                -np.inf,
            )
            neighbor_batches.append(
                keeper.pick(nodes[queries], nodes[candidates], cosines)
            )
        if neighbor_batches:
            yield pa.concat_batches(neighbor_batches)


def introduce(
    batches: Iterator[pa.RecordBatch], keeper: NeighborSelector
) -> Iterator[pa.RecordBatch]:
    """Compare the candidates in each row's ``guests`` list pairwise, skipping pairs in which neither is new."""
    for batch in _slice_batches(batches):
        sizes = pc.list_value_length(batch["guests"]).to_numpy()
        nodes, is_new, vectors = pc.list_flatten(batch["guests"]).flatten()
        # Pad shorter lists by repeating their last element.
        positions = np.arange(sizes.max())
        is_valid = positions < sizes[:, None]
        flat_idx = (sizes.cumsum() - sizes)[:, None] + np.minimum(
            positions, sizes[:, None] - 1
        )
        nodes = nodes.to_numpy()[flat_idx]
        is_new = is_new.to_numpy(zero_copy_only=False)[flat_idx]
        unit_vectors = normalize_vectors(vectors)[flat_idx]
        pair_mask = (
            is_valid[:, None]
            & (is_new[:, None] | is_new[..., None])
            & (nodes[:, None] != nodes[..., None])
        )
        cosines = np.where(
            pair_mask, unit_vectors @ unit_vectors.transpose(0, 2, 1), -np.inf
        )
        yield keeper.pick(
            nodes[is_valid], nodes.repeat(sizes, axis=0), cosines[is_valid]
        )


def count_probe_links(
    batches: Iterator[pa.RecordBatch], probes: Broadcast, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Count each probe's neighbours in this partition, omitting probes that have none."""
    nodes = probes.value["node"].to_numpy()
    spaces = probes.value["space"].to_numpy()
    probe_vectors = normalize_vectors(probes.value["vector"])
    counts = np.zeros(len(nodes), np.int64)
    for batch in _slice_batches(batches):
        batch_vectors = normalize_vectors(batch["vector"], probe_vectors.shape[1])[
            :, : probe_vectors.shape[1]
        ]
        probe_idx, match_idx = np.nonzero(probe_vectors @ batch_vectors.T >= threshold)
        matches = batch.select(["node", "space"]).take(match_idx)
        is_edge = (spaces[probe_idx] == matches["space"].to_numpy()) & (
            nodes[probe_idx] != matches["node"].to_numpy()
        )
        counts += np.bincount(probe_idx[is_edge], minlength=len(nodes))
    yield pa.record_batch({"node": nodes[counts > 0], "n": counts[counts > 0]})


def count_tile_links(rows: pa.Table, threshold: float) -> pa.Table:
    """Sum the ``copies`` of each vector's neighbours, within a single block or between the tile's two blocks.

    ``n_distinct`` counts the same neighbours without weighting them by ``copies``.
    """
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    unit_vectors = normalize_vectors(rows["vector"])
    left, right = (
        np.flatnonzero(pc.equal(rows["block"], rows[side]).to_numpy())
        for side in ("down", "across")
    )
    adjacency = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        left[:, None] != right
    )
    weighted_counts, distinct_counts = np.zeros((2, len(nodes)), np.int64)
    weighted_counts[left], weighted_counts[right] = (
        adjacency @ copies[right],
        copies[left] @ adjacency,
    )
    distinct_counts[left], distinct_counts[right] = adjacency.sum(
        axis=1
    ), adjacency.sum(axis=0)
    return pa.table(
        {"node": nodes, "copies": weighted_counts, "n_distinct": distinct_counts}
    )


def within_reach(rows: pa.Table) -> pa.Table:
    """Pair each ``component`` with every candidate ``node`` whose cosine to its ``centre`` is at least its ``reach``.

    ``is_host`` marks the component rows. A candidate that belongs to a component is paired only with components of
    smaller id, so that each pair of groups is compared once.
    """
    groups, candidates, cosines = _host_guest_cosines(rows, "centre")
    group_idx, candidate_idx = np.nonzero(
        cosines >= groups["reach"].to_numpy()[:, None]
    )
    pairs = pa.table(
        {
            "component": groups["component"].take(group_idx),
            "node": candidates["node"].take(candidate_idx),
        }
    )
    return pairs.filter(
        pc.less(
            pairs["component"], candidates["component"].take(candidate_idx)
        ).fill_null(True)
    )


def closest_links(rows: pa.Table, threshold: float) -> pa.Table:
    """Return each candidate ``node``'s nearest group member (``is_host``) as ``near``, if it meets ``threshold``."""
    members, candidates, cosines = _host_guest_cosines(rows, "vector")
    candidate_idx = np.flatnonzero((cosines >= threshold).any(axis=0))
    member_idx = (
        cosines[:, candidate_idx].argmax(axis=0)
        if len(candidate_idx)
        else candidate_idx
    )
    endpoints = {
        "node": candidates["node"].take(candidate_idx),
        "near": members["node"].take(member_idx),
    }
    return pa.table(
        {
            "component": members["component"].take(member_idx),
            **endpoints,
            "cosine": cosines[member_idx, candidate_idx],
        }
    )


def _host_guest_cosines(
    rows: pa.Table, column: str
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    left = rows.filter(rows["is_host"])
    right = rows.filter(pc.invert(rows["is_host"]))
    if not (len(left) and len(right)):
        return left, right, np.empty((len(left), len(right)))
    return (
        left,
        right,
        normalize_vectors(left[column]) @ normalize_vectors(right["vector"]).T,
    )


def _to_list_array_like(vectors: pa.Array, matrix: np.ndarray) -> pa.Array:
    sizes = pc.list_value_length(vectors).to_numpy()
    return pa.ListArray.from_arrays(
        np.append(0, sizes.cumsum()),
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]],
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, _SLICE_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _SLICE_ROWS)
    )
