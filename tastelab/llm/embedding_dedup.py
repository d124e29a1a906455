"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li 2011).

Each vector has a short neighbor list, initialized from adjacent vectors in several random-hyperplane orderings.
Each round compares a vector's neighbors with each other and keeps the best candidates in every list. A list doubles
in capacity when it fills up with links (pairs at or above the threshold). Recall is estimated on a sample of probe
vectors that are compared with all vectors, and the search repeats with new orderings until it reaches the target.

Each vector is shuffled many times, so the search uses sketches quantized to one byte per value. The angle between a
vector and its sketch is known, so the triangle inequality resolves all pairs except those close to the threshold.
Only those pairs are joined with their full-precision vectors.

Identical vectors are deduplicated before the search. A group too dense for the maximum list size is compared exactly
with all vectors that could link to it, and merged with those that do. Its links are then counted exactly without
being materialized.
"""

import logging
import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastelab.llm import cosine_tiles
from tastelab.llm.components import min_id_components
from tastelab.llm.dense_groups import compute_degrees, find_bridge_edges
from tastelab.llm.tables import materialize, with_struct_fields
from tastelab.operators.joins import skew_join
from tastelab.operators.ranking import keep_first_per_key, top_k_per_group
from tastelab.sources.storage import LoopState

_PAIR_SCHEMA = "node bigint, near bigint, cosine double"
# Angular tolerance, well above any floating-point rounding error.
_COSINE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NNDescentConfig:
    """Tuning parameters for the NN-descent search.

    Neighbor lists start with ``neighbors`` entries and can grow to ``max_neighbors``. Each pass starts from ``orders``
    hyperplane orderings and runs until a round adds less than a ``min_gain`` fraction of the links, or for
    ``max_rounds``. Each round compares up to ``introductions`` neighbors of each vector with each other. Recall is
    estimated on ``probes`` sampled vectors, excluding those whose lists overflow. Passes repeat until it reaches
    ``target_recall``, up to ``max_passes`` times.
    """

    neighbors: int = 8
    max_neighbors: int = 32
    introductions: int = 10
    orders: int = 6
    order_window: int = 64
    min_gain: float = 0.005
    max_rounds: int = 8
    probes: int = 2_000
    target_recall: float = 0.98
    max_passes: int = 10
    tile: int = 1_024
    seed: int = 0


class NearDuplicateResult(NamedTuple):
    """Result of a near-duplicate search.

    ``vectors`` has ``vec_id``, ``n_links``, ``component_id`` and ``kept``. ``edges`` has the links ``a`` < ``b``
    between distinct vectors that appear in a neighbor list or connect a dense group to other vectors. Their ``cosine``
    may be approximate if the sketches were enough to confirm the link. ``recall`` is the mean fraction of each probe's
    true links that were found, computed separately for overflowing and non-overflowing probes, whichever is lower.
    """

    vectors: DataFrame
    edges: DataFrame
    recall: float


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    descent: NNDescentConfig | None = None,
) -> NearDuplicateResult:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and a cosine of at least ``threshold``.

    Pairs whose double-precision cosine is below the threshold are never linked. Each vector gets its link count and
    the minimum id of its connected component, and is marked as kept if that id is its own.

    A vector has no links if it or its label is null, or if it is empty, all zeros, or contains a null or non-finite
    value. Vectors of different lengths are not compared. The output has one row per id: duplicate ids resolve to the
    first row ordered by label and embedding, and rows with a null id are dropped. Other columns are ignored.
    """
    if not -1 < threshold <= 1:
        raise ValueError(f"The threshold must be a cosine above -1, not {threshold}.")
    descent = descent or NNDescentConfig()
    rows = embeddings.select(
        F.col("vec_id").cast("bigint"), "label", F.col("embedding").alias("vector")
    )
    rows = keep_first_per_key(
        rows, ["vec_id"], [F.asc_nulls_last("label"), F.asc_nulls_last("vector")]
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    is_valid = F.expr(
        f"label IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    dedup_key = F.expr(
        "(xxhash64(label, size(vector)) AS space, xxhash64(0, vector) AS a, xxhash64(1, vector) AS b)"
    )
    rows = materialize(
        rows.select("vec_id", F.when(is_valid, dedup_key).alias("content"), "vector")
    )
    exact_groups = rows.groupBy("content").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    deduped = rows.join(exact_groups, ["vec_id", "content"])
    deduped = deduped.selectExpr(
        "vec_id AS node", "content", "content.space", "copies", "vector"
    )
    sketch_udf = F.arrow_udf(
        cosine_tiles.byte_sketches, "sketch array<tinyint>, error double"
    )
    sketched = materialize(
        with_struct_fields(deduped, sketch_udf("vector"), "sketch", "error")
    )
    nodes = sketched.drop("sketch", "error")

    neighbors, probes = _NeighborSearch(sketched, threshold, descent).run()
    links = neighbors.filter(F.col("cosine") >= threshold)
    edges = links.groupBy(
        F.least("node", "near").alias("a"), F.greatest("node", "near").alias("b")
    )
    edges = materialize(edges.agg(F.max("cosine").alias("cosine")))
    overflow_nodes = neighbors.filter("is_overflowing").select("node").distinct()
    edges, components, dense_nodes = _build_components(
        nodes, edges, overflow_nodes, threshold, descent.tile
    )
    degrees = materialize(
        _node_degrees(nodes, edges, dense_nodes, threshold, descent.tile)
    )
    recall = _estimate_recall(probes, degrees)
    if recall < descent.target_recall:
        logging.getLogger(__name__).warning(
            "The audited recall is %.3f after the last pass.", recall
        )

    results = nodes.join(components, "node", "left").join(degrees, "node", "left")
    results = results.selectExpr(
        "content",
        "copies - 1 + ifnull(degree, 0) AS n",
        "ifnull(component, node) AS id",
    )
    vectors = skew_join(rows.drop("vector"), results, "content", "left").selectExpr(
        "vec_id", "ifnull(n, 0) AS n_links", "ifnull(id, vec_id) AS component_id"
    )
    return NearDuplicateResult(
        vectors.withColumn("kept", F.expr("vec_id = component_id")), edges, recall
    )


class _NeighborSearch:
    """NN-descent search over quantized sketches.

    Neighbor lists are stored as rows of ``node``, ``near``, ``cosine`` and the ``step`` that added the entry.
    A sketch cosine below ``possible`` rules out a link, and one above ``certain`` guarantees it.
    """

    def __init__(self, nodes: DataFrame, threshold: float, descent: NNDescentConfig):
        self.threshold = threshold
        self.descent = descent
        self.step = 0
        self.state = LoopState()
        self.nodes = nodes.select("node", "space", "vector")
        self.sketches = nodes.selectExpr("node", "space", "sketch AS vector")
        angle = math.acos(threshold)
        max_error = 2 * (nodes.agg(F.max("error")).first()[0] or 0) + _COSINE_TOLERANCE
        self.possible = math.cos(min(angle + max_error, math.pi))
        self.certain = math.cos(angle - max_error) if max_error < angle else math.inf

    def run(self) -> tuple[DataFrame, DataFrame]:
        """Return the neighbor lists and the probes (``node``, true degree ``n`` and ``is_overflowing``)."""
        neighbors = None
        true_degrees = self._true_degrees()
        for _ in range(self.descent.max_passes):
            neighbors = self._merge(neighbors, self._ordered_neighbors())
            for _ in range(self.descent.max_rounds):
                neighbors = self._merge(
                    neighbors, self._neighbors_of_neighbors(neighbors)
                )
                links = neighbors.filter(
                    (F.col("cosine") >= self.threshold) & ~F.col("is_overflowing")
                )
                n_links, n_new_links = links.agg(
                    F.count("*"), F.count_if(F.col("step") == self.step)
                ).first()
                if n_new_links <= self.descent.min_gain * n_links:
                    break
            neighbors = self._confirm(neighbors)
            overflow_nodes = (
                neighbors.filter("is_overflowing")
                .select("node", "is_overflowing")
                .distinct()
            )
            probes = true_degrees.join(overflow_nodes, "node", "left").fillna(
                {"is_overflowing": False}
            )
            # Exclude overflowing lists: their links are counted exactly later, so they do not reflect search quality.
            if (
                _estimate_recall(
                    probes.filter("NOT is_overflowing"),
                    self._listed(neighbors, true_degrees),
                )
                >= self.descent.target_recall
            ):
                break
        return neighbors, probes

    def _keeper(self, others: int) -> cosine_tiles.NeighborSelector:
        return cosine_tiles.NeighborSelector(
            self.threshold, self.possible, self.descent.max_neighbors, others
        )

    def _ordered_neighbors(self) -> DataFrame:
        """Generate candidate pairs by sorting on random-hyperplane hashes, which tends to group similar vectors.

        Rows are range-partitioned evenly so that a large label or cluster does not cause task skew.
        """
        encode = partial(
            cosine_tiles.hyperplane_codes,
            orders=self.descent.orders,
            seed=(self.descent.seed, self.step),
        )
        hashed = self.sketches.withColumn(
            "codes",
            F.arrow_udf(lambda vectors: encode(vectors), "array<bigint>")("vector"),
        )
        exploded = hashed.select(
            "node", "space", "vector", F.posexplode("codes").alias("order", "code")
        )
        sort_keys = ["order", "space", "code", F.xxhash64("order", "node")]
        scan = partial(
            cosine_tiles.scan_order,
            window=self.descent.order_window,
            keeper=self._keeper(others=3),
        )
        ordered = exploded.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return ordered.select("node", "space", "vector").mapInArrow(scan, _PAIR_SCHEMA)

    def _neighbors_of_neighbors(self, neighbors: DataFrame) -> DataFrame:
        """Run the local join: compare pairs of each node's forward and reverse neighbors if at least one is new."""
        symmetric = neighbors.selectExpr(
            "stack(2, node, near, near, node) AS (host, node)", "cosine", "step"
        )
        adjacency = symmetric.groupBy("host", "node").agg(
            (F.max("cosine") >= self.threshold).alias("is_link"),
            (F.min("step") == self.step).alias("is_new"),
        )
        order_by = [
            F.desc("is_link"),
            F.desc("is_new"),
            F.xxhash64(F.lit(self.step), "host", "node"),
        ]
        sampled = top_k_per_group(
            adjacency, ["host"], order_by, self.descent.introductions
        )
        neighborhoods = skew_join(sampled, self.sketches, "node").groupBy("host")
        neighborhoods = neighborhoods.agg(
            F.collect_list(F.struct("node", "is_new", "vector")).alias("guests")
        )
        active = neighborhoods.filter(
            "size(guests) > 1 AND array_contains(guests.is_new, true)"
        ).select("guests")
        return active.mapInArrow(
            partial(cosine_tiles.introduce, keeper=self._keeper(others=1)), _PAIR_SCHEMA
        )

    def _merge(self, neighbors: DataFrame | None, candidates: DataFrame) -> DataFrame:
        """Merge candidates into the neighbor lists and keep the top entries per node.

        All links rank equally regardless of cosine, so dense lists stay diverse and converge.
        """
        self.step += 1
        entries = candidates.withColumn("step", F.lit(self.step))
        if neighbors is not None:
            entries = entries.unionByName(neighbors.drop("is_overflowing"))
        deduped = entries.groupBy("node", "near").agg(
            F.max("cosine").alias("cosine"), F.min("step").alias("step")
        )
        order_by = [
            F.desc(F.least("cosine", F.lit(self.threshold))),
            "step",
            F.xxhash64("node", "near"),
        ]
        top_k = top_k_per_group(deduped, ["node"], order_by, self.descent.max_neighbors)
        n_links = F.count_if(F.col("cosine") >= self.possible).over(
            Window.partitionBy("node")
        )
        doublings = F.greatest(
            F.ceil(F.log2((F.col("links") + 1) / self.descent.neighbors)), F.lit(0)
        )
        capped = top_k.withColumn("links", n_links).filter(
            F.col("rank") <= self.descent.neighbors * F.pow(2.0, doublings)
        )
        is_overflowing = (F.col("links") >= self.descent.max_neighbors).alias(
            "is_overflowing"
        )
        return materialize(
            capped.select("node", "near", "cosine", "step", is_overflowing), self.state
        )

    def _confirm(self, neighbors: DataFrame) -> DataFrame:
        """Recompute the cosine from full-precision vectors for pairs whose sketch cosine is inconclusive."""
        is_borderline = F.col("cosine").between(self.possible, self.certain)
        borderline = materialize(neighbors.filter(is_borderline))
        if borderline.isEmpty():
            return neighbors
        vectors = self.nodes.select("node", "vector")
        pairs = skew_join(borderline, vectors.toDF("node", "ours"), "node")
        pairs = skew_join(pairs, vectors.toDF("near", "theirs"), "near")
        rescored = pairs.withColumn(
            "cosine", F.arrow_udf(cosine_tiles.row_cosines, "double")("ours", "theirs")
        )
        return materialize(
            neighbors.filter(~is_borderline).union(rescored.select(neighbors.columns)),
            self.state,
        )

    def _true_degrees(self) -> DataFrame:
        """Return the exact degree of each probe with links, by comparing all vectors with the broadcast probes."""
        probes = (
            self.nodes.orderBy(F.xxhash64(F.lit(self.descent.seed), "node"))
            .limit(self.descent.probes)
            .toArrow()
        )
        broadcast_probes = self.nodes.sparkSession.sparkContext.broadcast(probes)
        count_links = partial(
            cosine_tiles.count_probe_links,
            probes=broadcast_probes,
            threshold=self.threshold,
        )
        counts = self.nodes.mapInArrow(count_links, "node bigint, n bigint")
        return materialize(counts.groupBy("node").agg(F.sum("n").alias("n")))

    def _listed(self, neighbors: DataFrame, probes: DataFrame) -> DataFrame:
        """Count the distinct vectors linked to each probe in either direction, as ``n_distinct``."""
        links = neighbors.filter(F.col("cosine") >= self.threshold)
        probe_links = links.selectExpr(
            "stack(2, node, near, near, node) AS (node, near)"
        ).join(probes, "node", "left_semi")
        return probe_links.groupBy("node").agg(
            F.count_distinct("near").alias("n_distinct")
        )


def _estimate_recall(probes: DataFrame, found_degrees: DataFrame) -> float:
    """Return the lower mean ``n_distinct`` / ``n`` of the overflowing and non-overflowing probes, or 1 if no probes."""
    recalls = probes.join(found_degrees, "node", "left").groupBy("is_overflowing")
    recalls = recalls.agg(F.expr("avg(ifnull(n_distinct, 0) / n) AS share"))
    return min((row.share for row in recalls.collect()), default=1.0)


def _build_components(
    nodes: DataFrame,
    edges: DataFrame,
    overflow_nodes: DataFrame,
    threshold: float,
    tile_size: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add the bridge edges missed by full neighbor lists, and return the edges, components and dense nodes."""
    components = min_id_components(edges)
    dense_nodes = _dense_members(nodes, components, overflow_nodes)
    if (
        dense_nodes.isEmpty()
        or (
            bridges := materialize(
                find_bridge_edges(dense_nodes, nodes, threshold, tile_size)
            )
        ).isEmpty()
    ):
        return edges, components, dense_nodes
    edges = edges.unionByName(bridges)
    components = min_id_components(edges)
    return edges, components, _dense_members(nodes, components, overflow_nodes)


def _dense_members(
    nodes: DataFrame, components: DataFrame, overflow_nodes: DataFrame
) -> DataFrame:
    """Return the nodes of every ``component`` that contains an overflowing neighbor list.

    A node whose list is full of pairs just below the threshold may be a singleton component.
    """
    assignments = components.join(
        overflow_nodes.withColumn("is_overflowing", F.lit(True)), "node", "full"
    )
    assignments = assignments.withColumn("component", F.coalesce("component", "node"))
    dense_components = (
        assignments.filter("is_overflowing").select("component").distinct()
    )
    members = skew_join(
        assignments.drop("is_overflowing"), dense_components, "component"
    )
    return materialize(nodes.join(members, "node").drop("content"))


def _node_degrees(
    nodes: DataFrame,
    edges: DataFrame,
    dense_nodes: DataFrame,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Count each linked node's neighbors, including exact duplicates (``degree``) and excluding them (``n_distinct``).

    Counts are computed exactly for ``dense_nodes`` and derived from ``edges`` for all other nodes.
    """
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, near)").join(
        dense_nodes, "node", "left_anti"
    )
    sparse_degrees = skew_join(
        adjacency, nodes.selectExpr("node AS near", "copies"), "near"
    )
    sparse_degrees = sparse_degrees.groupBy("node").agg(
        F.sum("copies").alias("degree"), F.count("*").alias("n_distinct")
    )
    return sparse_degrees.union(
        compute_degrees(dense_nodes, threshold, tile_size, with_distinct=True)
    )
