"""Near-duplicate document grouping using an exact Jaccard self-join on word shingles.

The join uses adaptive prefix filtering. With shingles sorted rarest first, two sets that overlap in ``o`` tokens must
still share ``l`` tokens after the last ``o - l`` of each are removed (Wang, Li and Feng, "Can we beat the prefix
filtering?", 2012). The level ``l`` is chosen per document: a longer prefix matches more postings, but leaves fewer
candidate pairs to verify.

Three optimizations avoid generating all pairs of a large group, without changing the connected components:

* Identical sets are deduplicated and joined through a single representative.
* Documents that share a hot token are first compared only with a pivot, the token's most central document.
* Documents that are already connected are not compared. The remaining pairs are compared in tiles of bounded size.
"""

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelab.llm.components import min_id_components
from tastelab.llm.shingle_census import SHINGLES_PER_CHUNK, build_shingle_sets
from tastelab.llm.tables import join_decisions, materialize, unique_column_name
from tastelab.operators.joins import skew_join
from tastelab.operators.ranking import top_k_per_group

# Approximate cost of verifying one token of a candidate pair, relative to the cost of matching two postings.
_VERIFY_COST = 0.25


@dataclass(frozen=True)
class JoinTuning:
    """Performance settings for the join. They do not affect the result."""

    max_level: int = 6
    crowd: int = 16
    tile: int = 1_000
    chunk_shingles: int = SHINGLES_PER_CHUNK


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    tuning: JoinTuning | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the group's minimum id) for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least ``min_percent`` percent, and groups are the connected components. A text with
    fewer than ``shingle_words`` words is a single shingle. A null or blank text has no shingles and no links.
    Rows with the same id are treated as one document with several texts. A row with a null id has no links
    and a null ``component_id``. Other columns are ignored, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and min_percent must be from 1 to 100."
        )
    tuning = tuning or JoinTuning()
    sets = materialize(
        build_shingle_sets(documents, shingle_words, min_percent, tuning.chunk_shingles)
    )
    valid_sets = sets.filter("doc_id IS NOT NULL AND size(tokens) > 0")
    first_doc = F.min(F.struct("doc_id", "serial")).alias("first")
    n_copies = F.count("*").alias("copies")
    exact_groups = valid_sets.groupBy(F.col("digest").alias("key")).agg(
        F.struct(first_doc, n_copies).alias("decision")
    )
    annotated = join_decisions(
        valid_sets, F.col("digest"), exact_groups.filter("decision.copies > 1"), "class"
    )
    representatives = annotated.filter(
        "class IS NULL OR serial = class.first.serial"
    ).withColumns(
        {"node": F.col("doc_id"), "copies": F.expr("ifnull(class.copies, 1)")}
    )
    prefixed = materialize(
        adaptive_prefixes(representatives, min_percent, tuning.max_level)
    )

    duplicate_edges = annotated.filter("doc_id != class.first.doc_id").selectExpr(
        "class.first.doc_id AS a", "doc_id AS b"
    )
    edges = _find_spanning_edges(prefixed, min_percent, tuning).union(duplicate_edges)
    components = min_id_components(edges).toDF("doc_id", "component")
    return skew_join(
        sets.select("doc_id", "size"), components, "doc_id", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``near_duplicate_groups``, preserving all columns.

    For duplicate ids, the row whose text sorts first is kept. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, min_percent).filter(
        "doc_id IS NOT NULL"
    )
    decisions = (
        groups.groupBy("doc_id", "component_id")
        .count()
        .filter("doc_id != component_id OR count > 1")
    )
    decisions = materialize(
        decisions.selectExpr("doc_id AS key", "doc_id = component_id AS decision")
    )
    repeated_col = unique_column_name(documents, "is_repeated")
    rank_col = unique_column_name(documents, "place")
    flagged = join_decisions(documents, F.col("doc_id"), decisions, repeated_col)
    deduped = flagged.filter(F.isnull(repeated_col))
    if not decisions.filter("decision").isEmpty():
        first_per_id = top_k_per_group(
            flagged.filter(repeated_col),
            ["doc_id"],
            [F.asc_nulls_last("text")],
            1,
            rank_col,
        )
        deduped = deduped.union(first_per_id.drop(rank_col))
    return deduped.drop(repeated_col)


def adaptive_prefixes(sets: DataFrame, min_percent: int, max_level: int) -> DataFrame:
    """Choose the ``level`` and ``prefix`` length of each distinct set, and drop sets that cannot reach the threshold.

    Each prefix token matches one posting per other document that contains it. At level ``l`` a candidate pair needs
    ``l`` matches, which bounds the number of pairs to verify. The level with the lowest estimated cost of matching
    plus verification is chosen. The estimate assumes that both sets have the same size, as near duplicates mostly do.
    """
    with_counts = sets.withColumn(
        "others",
        F.expr("transform(filter(frequencies, n -> n > copies), n -> n - copies)"),
    )
    eligible = with_counts.selectExpr(
        "node",
        "size",
        "others",
        "size(others) AS shared",
        "slice(tokens, size(tokens) - size(others) + 1, size(others)) AS tokens",
        f"int(({min_percent} * size + 99) DIV 100) AS least_overlap",
    ).filter("shared >= least_overlap")
    slack = F.greatest(
        F.col("shared") - _min_overlap("size", "size", min_percent), F.lit(0)
    ).cast("int")
    n_matches = "aggregate(slice(others, 1, spare + l), 0L, (total, n) -> total + n)"
    cost = f"{n_matches} * (1 + {_VERIFY_COST}D * shared / l)"
    costs = f"transform(sequence(1, least({max_level}, least_overlap)), l -> named_struct('cost', {cost}, 'l', l))"
    with_level = eligible.withColumn("spare", slack).withColumn(
        "level", F.expr(f"array_min({costs}).l")
    )
    return with_level.selectExpr(
        "node",
        "size",
        "shared",
        "tokens",
        "level",
        "shared - least_overlap + level AS prefix",
    )


def _find_spanning_edges(
    sets: DataFrame, min_percent: int, tuning: JoinTuning
) -> DataFrame:
    """Return enough verified edges (``a``, ``b``) to produce the same connected components as the full edge set.

    Postings of hot tokens are compared with their pivots while each round at least halves the remaining pairs and
    those pairs cost more than another round. That cost threshold rises every round. A final round then compares
    all remaining pairs.
    """
    postings = _build_postings(sets, min_percent)
    edges = sets.limit(0).selectExpr("node AS a", "node AS b")
    prev_n_pairs = math.inf
    is_hot_token = F.col("outsiders") > tuning.crowd
    for iteration in itertools.count():
        unresolved = materialize(_unresolved_postings(postings))
        pair_count = F.sum(F.when(is_hot_token & F.col("early"), F.col("outsiders")))
        n_postings, n_pairs = unresolved.agg(F.count("*"), pair_count).first()
        is_last = (
            not n_postings * tuning.crowd**iteration < (n_pairs or 0) < prev_n_pairs / 2
        )
        matches = (
            _tiled_matches(unresolved, tuning.tile)
            if is_last
            else _pivot_matches(unresolved.filter(is_hot_token))
        )
        edges = edges.union(
            materialize(_verified(_candidate_pairs(matches, min_percent), sets))
        )
        prev_n_pairs = n_pairs
        if is_last:
            return edges
        relabeled = skew_join(
            unresolved.drop("component"), min_id_components(edges), "node", "left"
        )
        postings = relabeled.withColumn(
            "component", F.coalesce("component", "node")
        ).select(postings.columns)


def _min_overlap(size: str, other_size: str, min_percent: int) -> Column:
    return F.expr(
        f"({min_percent} * ({size} + {other_size}) + {99 + min_percent}) DIV {100 + min_percent}"
    )


def _build_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one posting per prefix token, where ``left`` counts the tokens from that position to the end of the set.

    The smaller set of a pair needs a larger fraction of its tokens in the overlap, which implies a shorter prefix.
    Tokens in that prefix are flagged ``early``, and at least one posting of a match must have the flag.
    """
    tokens = sets.select(
        "node",
        "size",
        "shared",
        "level",
        F.posexplode(F.slice("tokens", 1, F.col("prefix"))),
    )
    postings = tokens.selectExpr(
        "col AS token",
        "node",
        "node AS component",
        "size",
        "shared",
        "level",
        "shared - pos AS left",
    )
    overlap = _min_overlap("size", "size", min_percent)
    return postings.withColumn(
        "early",
        (F.col("shared") >= overlap) & (F.col("left") + F.col("level") > overlap),
    )


def _unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of tokens that could still connect two components.

    ``outside`` flags the postings that are not in the token's largest component.
    """
    counts = postings.groupBy("token", "component").agg(
        F.count("*").alias("n"), F.max("early").alias("early")
    )
    token_stats = counts.groupBy("token").agg(
        F.sum("n").alias("holders"),
        F.max(F.struct("n", "component")).alias("largest"),
        F.max("early").alias("early"),
    )
    unresolved_tokens = token_stats.filter("early AND holders > largest.n").drop(
        "early"
    )
    derived_cols = {
        "outsiders": F.expr("holders - largest.n"),
        "outside": F.expr("component != largest.component"),
    }
    return (
        skew_join(postings, unresolved_tokens, "token")
        .withColumns(derived_cols)
        .drop("largest")
    )


def _posting_struct(name: str) -> Column:
    return F.struct(
        "node", "component", "size", "shared", "level", "left", "outside"
    ).alias(name)


def _pivot_matches(postings: DataFrame) -> DataFrame:
    """Pair each posting with its token's pivot.

    The pivot is the ``outside`` posting with the smallest fraction of rarer tokens, which makes it the most central.
    """
    centrality = F.struct(F.expr("left / size"), F.bitwise_not("node"))
    pivots = (
        postings.filter("outside")
        .groupBy("token")
        .agg(F.max_by(_posting_struct("x"), centrality).alias("x"))
    )
    return skew_join(postings.select("token", _posting_struct("y")), pivots, "token")


def _tiled_matches(postings: DataFrame, tile: int) -> DataFrame:
    """Pair each token's ``outside`` postings with all its postings, in tiles of about ``tile`` postings per side."""

    def hash_bucket(count_col: str) -> Column:
        return F.expr(f"pmod(xxhash64(node), ceil({count_col} / {tile}))")

    def explode_buckets(count_col: str) -> Column:
        return F.expr(f"explode(sequence(0L, ceil({count_col} / {tile}) - 1))")

    early_join_key = F.expr("explode(if(early, array(true, false), array(true)))")
    left_df = (
        postings.filter("outside")
        .withColumn("early", early_join_key)
        .withColumn("across", explode_buckets("holders"))
    )
    left_df = left_df.select(
        "token",
        "early",
        hash_bucket("outsiders").alias("down"),
        "across",
        _posting_struct("x"),
    )
    right_df = postings.withColumn("down", explode_buckets("outsiders"))
    right_df = right_df.select(
        "token",
        "early",
        "down",
        hash_bucket("holders").alias("across"),
        _posting_struct("y"),
    )
    return skew_join(left_df, right_df, ["token", "early", "down", "across"]).filter(
        "NOT y.outside OR x.node < y.node"
    )


def _candidate_pairs(matches: DataFrame, min_percent: int) -> DataFrame:
    """Return the pairs from different components that pass the prefix filter.

    A pair needs at least as many matches as the lower of its two levels, within the prefixes implied by the set sizes.
    """
    bounds = {
        "overlap": _min_overlap("x.size", "y.size", min_percent),
        "level": F.least("x.level", "y.level"),
    }
    return (
        matches.withColumns(bounds)
        .filter("x.component != y.component AND least(x.shared, y.shared) >= overlap")
        .filter("least(x.left, y.left) + level > overlap")
        .selectExpr(
            "least(x.node, y.node) AS a",
            "greatest(x.node, y.node) AS b",
            "overlap",
            "level",
        )
        .groupBy("a", "b", "overlap", "level")
        .count()
        .filter("count >= level")
        .select("a", "b", "overlap")
    )


def _verified(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    tokens = sets.select("node", "tokens")
    pairs = skew_join(
        skew_join(candidates, tokens.toDF("a", "ours"), "a"),
        tokens.toDF("b", "theirs"),
        "b",
    )
    return pairs.filter("size(array_intersect(ours, theirs)) >= overlap").select(
        "a", "b"
    )
