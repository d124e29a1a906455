"""Compute exact node degrees within large groups of similar vectors, and find the edges that leave those groups.

Angular distance satisfies the triangle inequality. The vectors within half the threshold angle of their group's
centroid, its *core*, therefore form a clique whose edges can be counted with a single sum. This makes the cost linear
for a tight group of near-duplicates of any size. Only pairs with a vector outside the core are compared, in bounded
tiles that return counts per vector.

Likewise, a vector can have an edge to a group only if its angle to the centroid is at most the group's radius plus
the threshold angle. Only those vectors are compared with the group's members.
"""

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.llm import cosine_tiles
from tastelab.llm.tables import materialize
from tastelab.operators.joins import skew_join

# Well above the rounding error of a cosine. Vectors this close to the core boundary are excluded from the core.
_COSINE_TOLERANCE = 1e-9


def compute_degrees(
    members: DataFrame, threshold: float, tile: int, with_distinct: bool = False
) -> DataFrame:
    """Compute each ``node``'s ``degree``: the total ``copies`` of its neighbours in the same ``component``.

    ``members`` must be materialized, with ``node``, ``component``, ``copies`` and a finite, non-zero ``vector``.
    ``with_distinct`` adds ``n_distinct``, the neighbour count without weighting by ``copies``.
    """
    members = materialize(mark_core_members(members, threshold))
    group_stats = members.groupBy("component").agg(
        F.ceil(F.count_if("in_core") / tile).alias("core_blocks"),
        F.ceil(F.count_if(~F.col("in_core")) / tile).alias("outer_blocks"),
        F.sum(F.when(F.col("in_core"), F.col("copies"))).alias("core_copies"),
        F.count_if("in_core").alias("core_size"),
    )
    members = skew_join(members, materialize(group_stats), "component")
    core_counts = members.filter("in_core").selectExpr(
        "node", "core_copies - copies", "core_size - 1"
    )

    # Outer blocks are numbered first and paired with every block. Core blocks are paired only with outer blocks.
    replicated = members.filter("outer_blocks > 0").selectExpr(
        "component",
        "node",
        "copies",
        "vector",
        "if(in_core, outer_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), outer_blocks)) AS block",
        "explode(sequence(0L, outer_blocks + if(in_core, 0, core_blocks) - 1)) AS other",
    )
    tiles = replicated.withColumns(
        {"down": F.least("block", "other"), "across": F.greatest("block", "other")}
    )
    count_edges = partial(cosine_tiles.count_tile_links, threshold=threshold)
    tile_counts = tiles.groupBy("component", "down", "across").applyInArrow(
        lambda rows: count_edges(rows), "node bigint, copies bigint, n_distinct bigint"
    )
    counts = tile_counts.union(core_counts).groupBy("node")
    counts = counts.agg(
        F.sum("copies").alias("degree"), F.sum("n_distinct").alias("n_distinct")
    )
    return counts if with_distinct else counts.drop("n_distinct")


def find_bridge_edges(
    members: DataFrame, nodes: DataFrame, threshold: float, tile: int
) -> DataFrame:
    """Find the edges ``a`` < ``b``, with their ``cosine``, that connect each group to its external neighbours.

    ``nodes`` holds all vectors: ``node``, ``space`` and a finite, non-zero ``vector``. ``members`` holds those that
    belong to a group, with their ``component``. Both must be materialized. A vector gets at most one edge per group.
    """
    candidates = find_external_candidates(members, nodes, threshold, tile)
    candidate_vectors = materialize(
        skew_join(candidates, nodes.select("node", "vector"), "node")
    )
    find_nearest = partial(cosine_tiles.closest_links, threshold=threshold)
    schema = "component bigint, node bigint, near bigint, cosine double"
    edges = _compare_blocks(
        members.select("component", "node", "vector"),
        candidate_vectors,
        "component",
        tile,
        find_nearest,
        schema,
    )
    edges = edges.groupBy("component", "node").agg(
        F.max(F.struct("cosine", "near")).alias("best")
    )
    return edges.selectExpr(
        "least(node, best.near) AS a", "greatest(node, best.near) AS b", "best.cosine"
    )


def find_external_candidates(
    members: DataFrame, nodes: DataFrame, threshold: float, tile: int
) -> DataFrame:
    """Pair each ``component`` with every external ``node`` that cannot be pruned by its centroid and radius.

    For any two groups, only the one with the smaller id gets the other's members as candidates.
    """
    radius = F.acos(F.greatest(F.min("cosine") - _COSINE_TOLERANCE, F.lit(-1.0)))
    min_cosine = (
        F.cos(
            F.least(
                radius + math.acos(max(threshold - _COSINE_TOLERANCE, -1)),
                F.lit(math.pi),
            )
        )
        - _COSINE_TOLERANCE
    )
    bounds = _with_centroids(members).groupBy("space", "component")
    bounds = materialize(
        bounds.agg(
            F.min("node").alias("node"),
            F.first("centre").alias("centre"),
            min_cosine.alias("reach"),
        )
    )
    candidates = nodes.select("node", "space", "vector").join(
        members.select("node", "component"), "node", "left"
    )
    return _compare_blocks(
        bounds,
        candidates,
        "space",
        tile,
        cosine_tiles.within_reach,
        "component bigint, node bigint",
    )


def mark_core_members(members: DataFrame, threshold: float) -> DataFrame:
    """Add the ``in_core`` flag. Counts are correct for any centre; the mean direction usually gives a large core."""
    in_core = F.col("cosine") >= math.sqrt((1 + threshold) / 2) + _COSINE_TOLERANCE
    return (
        _with_centroids(members).withColumn("in_core", in_core).drop("centre", "cosine")
    )


def _with_centroids(members: DataFrame) -> DataFrame:
    """Add the mean direction of each ``component`` as ``centre``, and each vector's ``cosine`` to it."""
    unit_vector = F.arrow_udf(cosine_tiles.unit_lists, "array<double>")("vector")
    coordinates = members.select(
        "component", F.posexplode(unit_vector).alias("axis", "x")
    )
    # Replace zero sums with the tolerance, so that the centroid is non-zero even if the vectors cancel out.
    sums = coordinates.groupBy("component", "axis").agg(
        F.expr(f"ifnull(nullif(sum(x), 0), {_COSINE_TOLERANCE}D) AS x")
    )
    centroids = sums.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("axis", "x")))["x"].alias("centre")
    )
    cosine = F.arrow_udf(cosine_tiles.row_cosines, "double")("vector", "centre")
    return skew_join(members, centroids, "component").withColumn("cosine", cosine)


def _compare_blocks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile: int,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every pair of a ``left`` block and a ``right`` block with the same ``key``.

    Each block has about ``tile`` rows. ``is_host`` marks the rows from ``left``.
    """
    n_blocks = F.ceil(F.count("*") / tile)
    left_counts = left.groupBy(key).agg(n_blocks.alias("n_down"))
    right_counts = right.groupBy(key).agg(n_blocks.alias("n_across"))
    block_counts = materialize(left_counts.join(right_counts, key))

    def replicate_to_tiles(
        df: DataFrame, block_axis: str, other_axis: str
    ) -> DataFrame:
        with_block = skew_join(df, block_counts, key).withColumn(
            block_axis, F.expr(f"pmod(xxhash64(node), n_{block_axis})")
        )
        return with_block.withColumn(
            other_axis, F.expr(f"explode(sequence(0L, n_{other_axis} - 1))")
        ).drop("n_down", "n_across")

    left = replicate_to_tiles(left, "down", "across").withColumn("is_host", F.lit(True))
    right = replicate_to_tiles(right, "across", "down").withColumn(
        "is_host", F.lit(False)
    )
    tiles = left.unionByName(right, allowMissingColumns=True).groupBy(
        key, "down", "across"
    )
    return tiles.applyInArrow(lambda rows: compare(rows), schema)
