"""Iterative graph algorithms built from joins and aggregations, checkpointed after every iteration."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.operators.joins import skew_join
from tastelab.sources.storage import checkpoint, scratch_scope, scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the edge list (``a``, ``b``) a ``component`` id, which is one of the component's nodes.

    Each iteration merges the nodes that choose the same pseudo-random representative among their neighbours
    (randomised contraction; Bögeholz, Brand and Todor 2020). The graph shrinks by a constant factor per iteration
    regardless of topology, so long chains and high-degree nodes are both handled efficiently.
    """
    with scratch_scope(edges.sparkSession):
        return checkpoint(_contract(checkpoint(edges.select("a", "b"))))


def _contract(edges: DataFrame) -> DataFrame:
    mappings = []
    while not edges.isEmpty():
        mapping = scratch_table(
            edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, near)")
            .groupBy("node")
            .agg(
                F.min_by("near", F.xxhash64(F.lit(len(mappings)), "near")).alias(
                    "component"
                )
            )
        )
        mappings.append(mapping)
        relabeled = skew_join(
            skew_join(edges, mapping.toDF("a", "x"), "a"), mapping.toDF("b", "y"), "b"
        )
        edges = checkpoint(
            relabeled.filter("x != y")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
            .distinct()
        )

    labels = edges.selectExpr("a AS node", "b AS component")
    for mapping in reversed(mappings):
        joined = skew_join(
            mapping, labels.toDF("component", "final"), "component", "left"
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def propagate_labels(members: DataFrame, memberships: DataFrame) -> DataFrame:
    """Propagate ``label`` to each unlabelled ``member`` from its nearest labelled members by breadth-first search.

    Members are one hop apart if they share a ``group`` in ``memberships``. Ties in distance are broken by the
    smallest label. The search traverses groups, so member pairs are never materialized. Returns
    ``member``, ``label`` and ``hops`` for every reachable member.
    """
    frontier = checkpoint(members.filter("label IS NOT NULL").select("member", "label"))
    levels = []
    for hops in count():
        levels.append(frontier.withColumn("hops", F.lit(hops)))
        if frontier.isEmpty():
            return reduce(DataFrame.union, levels)
        joined = checkpoint(skew_join(memberships, frontier, "member", "left"))
        group_labels = (
            joined.filter("label IS NOT NULL")
            .groupBy("group")
            .agg(F.min("label").alias("label"))
        )
        memberships = joined.filter("label IS NULL").drop("label")
        candidate_labels = skew_join(memberships, group_labels, "group")
        frontier = scratch_table(
            candidate_labels.groupBy("member").agg(F.min("label").alias("label"))
        )
