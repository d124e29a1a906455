"""Allow or block URLs by host and path rules, using only built-in DataFrame functions.

Each URL is expanded into candidate expressions: every host suffix combined with every path prefix. The candidates
are joined to the rules on a SHA-256 hash prefix, and the few matches are verified against the full digest.
Expansion is limited by the lengths that occur in the rules, so even long URLs produce few candidates.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelab.llm.tables import join_wide_decisions, materialize, unique_column_name
from tastelab.operators.joins import skew_join

ALLOW, BLOCK = "allow", "block"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(verdict, host, path)`` rules. Read large rule lists from files instead."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rules_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add the ``host``, ``path``, matched ``rule`` (null if none) and ``verdict`` for each ``url``.

    The host extends from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased. The path extends
    from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule (``verdict``, ``host``,
    ``path``) matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule wins;
    ties go to ``block``, then to the longer host. URLs that match no rule get the ``default`` verdict.

    A null rule path matches every path, and rules without a host or verdict are ignored. A verdict other than allow
    or block raises ``ValueError``. All rows and other columns of ``pages_df`` are preserved; existing columns named
    like the four outputs are overwritten. ``prefix_bytes`` affects only performance.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "The default verdict must be allow or block, and prefix_bytes from 1 to 7."
        )
    rules_df = rules_df.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        F.expr("ifnull(path, '') AS path"),
    )
    rules_df = materialize(rules_df.filter("host != '' AND verdict IS NOT NULL"))
    host_suffixes, path_prefixes = _host_path_expansions(rules_df)

    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed_df = pages_df.withColumns({"host": _ascii_lower(host), "path": path})
    join_key = F.struct("host", "path")
    candidates_df = (
        parsed_df.select(
            join_key.alias("key"),
            F.explode(host_suffixes).alias("host"),
            path_prefixes.alias("paths"),
        )
        .select("key", "host", F.explode("paths").alias("path"))
        .select(
            "key",
            _hash_prefix(prefix_bytes),
            *(F.length(part).alias(f"{part}_length") for part in ("host", "path")),
        )
    )
    matches_df = skew_join(
        candidates_df, _rules_by_hash_prefix(rules_df, prefix_bytes), "hash_prefix"
    ).select(
        "key",
        F.expr("right(key.host, host_length) AS host"),
        F.expr("left(key.path, path_length) AS path"),
        F.inline("rules"),
    )
    decisions_df = (
        matches_df.filter(F.col("digest") == _host_path_digest())
        .groupBy("key")
        .agg(F.max("rule").alias("decision"))
    )

    best_rule_col = unique_column_name(parsed_df, "best")
    output_cols = {
        "rule": F.col(best_rule_col)["text"],
        "verdict": F.coalesce(F.col(best_rule_col)["verdict"], F.lit(default)),
    }
    return (
        join_wide_decisions(parsed_df, join_key, decisions_df, best_rule_col)
        .withColumns(output_cols)
        .drop(best_rule_col)
    )


def _host_path_expansions(rules_df: DataFrame) -> tuple[Column, Column]:
    """Return array columns of the ``host`` suffixes and ``path`` prefixes whose depth or length could match a rule."""
    is_directory = F.col("path").endswith("/")
    max_labels, max_depth, non_directory_lengths, invalid_verdict = rules_df.agg(
        F.max(F.regexp_count("host", F.lit(r"\.")) + 1),
        F.max(F.when(is_directory, F.regexp_count("path", F.lit("/")))),
        F.sort_array(F.collect_set(F.when(~is_directory, F.length("path")))),
        F.max(F.when(~F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))),
    ).first()
    if invalid_verdict is not None:
        raise ValueError(
            f"A rule's verdict must be allow or block, not {invalid_verdict!r}."
        )
    host_suffixes = F.expr(
        f"transform(sequence(1, {max_labels or 1}), n -> substring_index(host, '.', -n))"
    )
    directory_lengths = F.expr(
        f"transform(sequence(1, {max_depth or 1}), n -> length(substring_index(path, '/', n)) + 1)"
    )
    prefix_lengths = F.array_union(
        directory_lengths,
        F.array(*map(F.lit, non_directory_lengths)).cast("array<int>"),
    )
    path_prefixes = F.transform(
        F.filter(prefix_lengths, lambda n: n <= F.length("path")),
        lambda n: F.left("path", n),
    )
    return F.array_distinct(host_suffixes), path_prefixes


def _rules_by_hash_prefix(rules_df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate the rules and group them by hash prefix. The greater rule struct takes precedence."""
    rule = F.expr(
        "(length(host || path) AS length, verdict, length(host) AS host_length, host || path AS text)"
    )
    deduplicated_df = rules_df.groupBy(
        _hash_prefix(prefix_bytes), _host_path_digest().alias("digest")
    ).agg(F.max(rule).alias("rule"))
    return materialize(
        deduplicated_df.groupBy("hash_prefix").agg(
            F.collect_list(F.struct("digest", "rule")).alias("rules")
        )
    )


def _host_path_digest() -> Column:
    # "#" is a safe separator because it cannot occur in a URL's host or path.
    return F.sha2(F.concat_ws("#", "host", "path"), 256)


def _hash_prefix(prefix_bytes: int) -> Column:
    return (
        F.conv(F.substring(_host_path_digest(), 1, 2 * prefix_bytes), 16, 10)
        .cast("bigint")
        .alias("hash_prefix")
    )


def _ascii_lower(text_col: Column) -> Column:
    return F.translate(text_col, _UPPER, _UPPER.lower())
