"""Tiled cross join of sparse queries and sparse vectors, with bounded tile size and disk usage.

Both inputs are *packed*: one row per ``id``, with ``terms`` and ``weights`` arrays. Queries are hash-partitioned into
shards and vectors into parts, and each tile pairs one shard with one part. The parts are replicated for every shard,
so shards are processed in passes, allowing one pass's replicas to be dropped before the next pass is shuffled.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelab.functions.numeric import SCORE_SCALE
from tastelab.operators.sparse import SparseRows, factorize_ids
from tastelab.operators.tiles import apply_to_tiles
from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum shards per pass, unless more are needed to give every core a tile.
_SHARDS_PER_PASS = 8
# Per-pass budget of query and result values for each stored vector entry.
_VALUES_PER_ENTRY = 8
# The per-pass budget is never lower than this, so small jobs run in a single pass.
MAX_VALUES_PER_PASS = 32_000_000


def pack_sparse_vectors(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Collect ``term`` and ``weight`` into arrays per ``id``. Any ``extra_cols`` become arrays of the same name."""
    entry = F.struct("term", "weight", *extra_cols)
    packed = (
        entries.repartition("id")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    exprs = (
        "entries.term AS terms",
        "entries.weight AS weights",
        *(f"entries.{name} AS {name}" for name in extra_cols),
    )
    return packed.selectExpr("id", *exprs)


def top_k_by_score(candidates: Column, k: int) -> Column:
    """Return the top ``k`` structs in an array by ``score`` (nine decimal places), breaking ties by ``item``."""
    keyed = F.transform(
        candidates,
        lambda x: F.struct(F.rint(x.score * -SCORE_SCALE), x.item, x.alias("entry")),
    )
    return F.slice(F.sort_array(keyed), 1, k).getField("entry")


class QueryPass(NamedTuple):
    """A batch of packed ``queries`` processed in one pass, and the dimensions of its tile grid."""

    queries: DataFrame
    shards: int
    parts: int

    @classmethod
    def filling_cores(
        cls, queries: DataFrame, min_shards: float, num_parts: int
    ) -> Self:
        """Create a pass with at least ``min_shards`` shards, rounded up so that every core gets a tile."""
        parallel_shards = math.ceil(
            queries.sparkSession.sparkContext.defaultParallelism / num_parts
        )
        return cls(
            queries,
            parallel_shards * max(math.ceil(min_shards / parallel_shards), 1),
            num_parts,
        )

    def apply(
        self,
        vectors: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to the queries and vectors of each tile."""
        first_tile = f"pmod(xxhash64(id), {self.shards}) * {self.parts}"
        part = f"pmod(xxhash64(id, 1), {self.parts})"
        query_tiles = (
            f"explode(sequence({first_tile}, {first_tile} + {self.parts - 1}))"
        )
        vector_tiles = (
            f"explode(sequence({part}, {self.shards * self.parts - 1}L, {self.parts}L))"
        )
        queries = self.queries.withColumn("tile", F.expr(query_tiles))
        vectors = vectors.withColumn("tile", F.expr(vector_tiles))
        return apply_to_tiles(queries, vectors, func, schema)


def estimate_num_passes(
    num_values: float, num_entries: int, values_per_pass: int
) -> int:
    """Estimate the passes needed to shuffle ``num_values`` query and result values for ``num_entries`` vector entries."""
    return max(
        math.ceil(num_values / max(_VALUES_PER_ENTRY * num_entries, values_per_pass)), 1
    )


def split_into_passes(
    queries: DataFrame, shards: float, parts: float, min_passes: int = 1
) -> Iterator[QueryPass]:
    """Hash-partition the queries into passes. ``shards`` (across all passes) and ``parts`` are lower bounds."""
    parts = max(math.ceil(parts), 1)
    parallel_shards = math.ceil(
        queries.sparkSession.sparkContext.defaultParallelism / parts
    )
    num_passes = max(
        math.ceil(shards / max(_SHARDS_PER_PASS, parallel_shards)), min_passes, 1
    )
    for i in range(num_passes):
        yield QueryPass.filling_cores(
            queries.filter(F.pmod(F.hash("id"), num_passes) == i),
            shards / num_passes,
            parts,
        )


class Tile:
    """A tile's ``queries`` and ``vectors`` as sparse matrices over the vectors' terms. Vectors are sorted by id."""

    def __init__(self, queries: pa.Table, vectors: pa.Table):
        self.table = vectors.sort_by("id")
        self.term_ids, vector_cols = factorize_ids(pc.list_flatten(self.table["terms"]))
        vector_rows, weights = _flatten_with_row_indices(self.table["weights"])
        self.vectors = SparseRows(
            vector_rows,
            vector_cols.astype(np.intp),
            weights,
            (len(vectors), len(self.term_ids)),
        )
        (query_rows, weights), query_cols = _flatten_with_row_indices(
            queries["weights"]
        ), self.positions(queries["terms"])
        mask = query_cols >= 0
        self.queries = SparseRows(
            query_rows[mask],
            query_cols[mask],
            weights[mask],
            (len(queries), len(self.term_ids)),
        )

    def positions(self, term_lists: pa.ChunkedArray) -> np.ndarray:
        """Return the column index of each term in ``term_lists``, or -1 if the term occurs in none of the vectors."""
        return (
            pc.index_in(pc.list_flatten(term_lists), self.term_ids)
            .fill_null(-1)
            .to_numpy()
            .astype(np.intp)
        )


def _flatten_with_row_indices(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.arange(len(lists)).repeat(pc.list_value_length(lists).to_numpy()),
        pc.list_flatten(lists).to_numpy(),
    )
