"""Connected components of the duplicate graph, each labelled with its minimum node id."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.llm.tables import materialize
from tastelab.operators.joins import skew_join
from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_BLOCK = 500_000
_STAR_EDGE_SCHEMA = "node bigint, root bigint"


def min_id_components(
    edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` of the edge list (``a``, ``b``) with the minimum reachable id as its ``component``.

    The input is read twice. Edges are hash-partitioned into blocks of about ``block_links`` and contracted to stars.
    A node that appears in several stars connects their roots in the next iteration. Later iterations partition each
    edge by the smaller of its endpoint hashes, so adjacent edges tend to share a block and long paths shrink by a
    constant factor per iteration.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * block_links:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.Table.from_batches(buffer))

    parents, n_edges = [], edges.count()
    edges = (
        edges.selectExpr("bigint(a)", "bigint(b)")
        .mapInArrow(contract, _STAR_EDGE_SCHEMA)
        .toDF("a", "b")
    )
    while n_edges or not parents:
        # The first iteration partitions by leaf node, which spreads a high-degree node's edges over all blocks.
        endpoint_hashes = [
            F.xxhash64(F.lit(len(parents)), endpoint) for endpoint in "ab"
        ]
        edge_hash = F.least(*endpoint_hashes) if parents else endpoint_hashes[0]
        partitioned = edges.withColumn(
            "block", F.pmod(edge_hash, max(math.ceil(n_edges / block_links), 1))
        )
        stars = partitioned.groupBy("block").applyInArrow(contract, _STAR_EDGE_SCHEMA)
        nodes = materialize(
            stars.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            )
        )
        parents.append(nodes.selectExpr("node", "roots[0] AS component"))
        edges = nodes.selectExpr(
            "explode(slice(roots, 2, size(roots))) AS a", "roots[0] AS b"
        )
        n_edges, edges = edges.count(), edges.distinct()

    labels = parents.pop()
    for level in reversed(parents):
        joined = skew_join(
            level, labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(labels) if parents else labels


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    (a, b), root = endpoints.reshape(2, -1), np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return pa.record_batch({"node": nodes, "root": nodes[root]})
