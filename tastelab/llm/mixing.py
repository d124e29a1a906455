"""Mix sources to target weights by allocating a token budget top-down over a domain-language-source tree.

Each node splits its budget among its children in proportion to their weights, capped at each child's capacity.
Any excess is redistributed to the child's siblings, and spills over to the parent's siblings only when all the
children are at capacity. Each leaf then samples its documents epoch by epoch, with a different seeded shuffle per
epoch, until its budget is reached.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastelab.llm.tables import join_decisions, materialize, unique_column_name
from tastelab.operators.joins import skew_join
from tastelab.operators.running import with_row_number

LEVELS = ("domain", "lang", "source")
WILDCARD = "*"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    ``weights`` maps a node path, such as ``("web",)``, ``("web", "en")`` or ``("*", "*", "forum")``, to the node's
    weight relative to its siblings. The matching path with the fewest wildcards applies, with ties going to the first
    listed. Unmatched nodes have weight 1, and a weight of 0 excludes a branch. ``domains`` maps sources to domains.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of the corpus's tokens. No leaf is sampled for
    more than ``max_epochs`` epochs.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        values = [
            *self.weights.values(),
            self.total_tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "Weights, the budget and max_epochs must be finite and not negative."
            )
        if not all(
            isinstance(path, tuple) and 1 <= len(path) <= len(LEVELS)
            for path in self.weights
        ):
            raise ValueError(
                f"A weight's path is a tuple of up to three names: {', '.join(LEVELS)}."
            )


class Mixture:
    """A weighted sample of ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), as specified by ``config``.

    ``tokens`` is each document's token count. A null language or source is treated as ``unknown``. Documents with
    no tokens, such as those with null or empty text, are never sampled. Duplicate rows are sampled consecutively and
    counted separately, and ids may be null. An empty input produces no budgets and no draws.
    """

    def __init__(self, documents: DataFrame, tokens: Column, config: MixtureConfig):
        self._documents, self._recipe = documents, config
        lang, source = (
            F.coalesce(F.col(name).cast("string"), F.lit(UNKNOWN))
            for name in ("lang", "source")
        )
        domain_map = F.create_map(
            *(F.lit(name) for pair in config.domains.items() for name in pair)
        )
        domain = F.coalesce(
            F.try_element_at(domain_map.cast("map<string, string>"), source),
            F.lit(config.default_domain),
        )
        self._key = F.struct(
            "doc_id", F.xxhash64(lang, source, "text").alias("content")
        )
        token_counts = documents.select(
            self._key, domain, lang, source, tokens.cast("bigint")
        ).toDF("key", *LEVELS, "n")
        unique_docs = token_counts.groupBy("key", *LEVELS).agg(
            F.max("n").alias("n_tokens"), F.count("*").alias("rows")
        )
        self._units = materialize(unique_docs.filter("n_tokens > 0"))
        self._leaves = materialize(self._hand_down())

    def budgets(self) -> DataFrame:
        """Return each leaf's available tokens (``supply``), uncapped weighted ``target`` and allocated ``budget``.

        Budgets are integers that sum to the requested total, or to the total leaf capacity if that is smaller.
        """
        return self._leaves.select(*LEVELS, "supply", "target", "budget")

    def draws(self) -> DataFrame:
        """Return one row per draw: ``doc_id``, the leaf columns, ``epoch``, ``token_offset`` and ``n_tokens``.

        The offset is the number of tokens already sampled from the leaf. A document is sampled in full if its offset
        is below the leaf's budget, so a leaf exceeds its budget by less than one document.
        """
        return self._draw().select(
            "key.doc_id", *LEVELS, "epoch", "token_offset", "n_tokens"
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents, one row per draw. The ``epoch`` column is added or overwritten."""
        # Draws of duplicate rows are indistinguishable, so those rows need row numbers; unique rows need only a count.
        draw_counts = (
            self._draw().groupBy("key", "rows").agg(F.count("*").alias("draws"))
        )
        decisions = draw_counts.selectExpr("key", "struct(rows, draws) AS decision")
        decision_col = unique_column_name(self._documents, "drawn")
        row_number_col = unique_column_name(self._documents, "place")
        joined = join_decisions(self._documents, self._key, decisions, decision_col)
        n_rows = F.col(decision_col)["rows"]
        n_draws = F.col(decision_col)["draws"]
        numbered = joined.filter(n_rows == 1).withColumn(row_number_col, F.lit(1))
        if not self._units.filter("rows > 1").isEmpty():
            duplicates = joined.filter(n_rows > 1).select(
                F.struct("*").alias("row"), self._key.alias("key")
            )
            numbered_duplicates = with_row_number(
                duplicates.withColumn("tie", F.monotonically_increasing_id()),
                ["key"],
                ["tie"],
                "n",
            )
            numbered = numbered.union(numbered_duplicates.select("row.*", "n"))
        n_epochs = F.floor((n_draws - F.col(row_number_col)) / n_rows) + 1
        sampled = numbered.filter(n_epochs > 0).withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), (n_epochs - 1).cast("int")))
        )
        return sampled.drop(decision_col, row_number_col)

    def _hand_down(self) -> DataFrame:
        config = self._recipe
        leaves = self._units.groupBy(*LEVELS).agg(
            F.expr("sum(n_tokens * rows) AS supply"), F.count("*").alias("units")
        )
        is_included = F.least(*(self._weight(depth) for depth in (1, 2, 3))) > 0
        capacity = F.when(
            is_included, F.floor(F.col("supply") * config.max_epochs)
        ).otherwise(0)
        leaves = materialize(leaves.withColumn("capacity", capacity))
        total_supply, total_capacity = (
            total or 0
            for total in leaves.agg(F.sum("supply"), F.sum("capacity")).first()
        )
        requested_tokens = (
            int(total_supply * config.corpus_share)
            if config.total_tokens is None
            else config.total_tokens
        )

        parents = None
        for depth in (1, 2, 3):
            *parent_cols, level_col = LEVELS[:depth]
            nodes = (
                leaves.filter("capacity > 0")
                .groupBy(*parent_cols, level_col)
                .agg(F.sum("capacity").alias("capacity"))
            )
            if parents is None:
                nodes = nodes.withColumns(
                    {
                        "target": F.lit(float(requested_tokens)),
                        "budget": F.lit(min(requested_tokens, total_capacity)),
                    }
                )
            else:
                nodes = nodes.join(parents, parent_cols)
            parents = _allocate_budget(
                nodes.withColumn("weight", self._weight(depth)), parent_cols, level_col
            )
        return leaves.join(parents, list(LEVELS), "left").fillna(
            0, ["target", "budget"]
        )

    def _weight(self, depth: int) -> Column:
        paths = sorted(
            (path for path in self._recipe.weights if len(path) == depth),
            key=lambda path: path.count(WILDCARD),
        )
        cases = []
        for path in paths:
            matches = F.lit(True)
            for level, name in zip(LEVELS, path, strict=False):
                matches = (
                    matches if name == WILDCARD else matches & (F.col(level) == name)
                )
            cases.append(F.when(matches, float(self._recipe.weights[path])))
        return F.coalesce(*cases, F.lit(1.0))

    def _draw(self) -> DataFrame:
        """Order each epoch by a seeded hash, split into about sqrt(n) ranges to avoid sorting a leaf in one task."""
        epochs = self._leaves.filter("budget > 0").selectExpr(
            *LEVELS,
            "supply",
            "budget",
            "ceil(sqrt(units)) AS ranges",
            "explode(sequence(0, int((budget - 1) DIV supply))) AS epoch",
        )
        hashed = (
            skew_join(self._units, epochs, LEVELS)
            .withColumn(
                "lot",
                F.shiftrightunsigned(
                    F.xxhash64(F.lit(self._recipe.seed), "epoch", "key"), 1
                ),
            )
            .withColumn("range", F.expr("shiftright(shiftright(lot, 31) * ranges, 32)"))
            .withColumn("size", F.expr("n_tokens * rows"))
        )
        epoch_keys = [*LEVELS, "epoch"]
        range_keys = [*LEVELS, "epoch", "range"]
        range_sizes = hashed.groupBy(*range_keys).agg(F.sum("size").alias("size"))
        range_offsets = range_sizes.select(
            *range_keys,
            _exclusive_running_sum("size", epoch_keys, "range").alias("start"),
        )
        candidates = (
            hashed.join(range_offsets, range_keys)
            .withColumn("start", F.expr("epoch * supply + start"))
            .filter("start < budget")
        )
        return (
            candidates.withColumn(
                "start",
                F.col("start")
                + _exclusive_running_sum("size", range_keys, "lot", "key"),
            )
            .withColumn(
                "token_offset",
                F.expr("explode(sequence(start, start + size - 1, n_tokens))"),
            )
            .filter("token_offset < budget")
        )


def _exclusive_running_sum(
    value_col: str, partition_by: list[str], *order_by: Column | str
) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _allocate_budget(
    children: DataFrame, parent_cols: list[str], level_col: str
) -> DataFrame:
    """Replace the parent's ``budget`` and ``target`` on each child row with that child's share.

    Uses weighted water-filling: children saturate in order of capacity per unit weight. Assuming the first k are
    saturated gives a candidate budget per unit weight for the rest, and the largest candidate is the correct one.
    Fractional budgets are rounded by the largest remainder method.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    saturation_order = (F.expr("capacity / weight"), level_col)
    reverse_window = sibling_window.orderBy(
        F.desc(saturation_order[0]), F.desc(level_col)
    ).rowsBetween(Window.unboundedPreceding, 0)
    budget_per_weight = (
        F.col("budget")
        - _exclusive_running_sum("capacity", parent_cols, *saturation_order)
    ) / F.sum("weight").over(reverse_window)
    remainder_window = sibling_window.orderBy(
        F.expr("whole = capacity"), F.desc(F.expr("exact - whole")), level_col
    )
    rounds_up = F.row_number().over(remainder_window) <= F.col("budget") - F.sum(
        "whole"
    ).over(sibling_window)
    return (
        children.withColumn("per_weight", budget_per_weight)
        .withColumn(
            "exact",
            F.least(
                "capacity", F.col("weight") * F.max("per_weight").over(sibling_window)
            ),
        )
        .withColumn("whole", F.floor("exact"))
        .select(
            *parent_cols,
            level_col,
            (
                F.col("target") * F.col("weight") / F.sum("weight").over(sibling_window)
            ).alias("target"),
            (F.col("whole") + rounds_up.cast("int")).alias("budget"),
        )
    )
