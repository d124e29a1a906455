"""Tests for relational operators: results against plain Python references, and query plans under key skew."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastelab.operators.graph import connected_components, propagate_labels
from tastelab.operators.joins import skew_join
from tastelab.operators.quantiles import exact_quantiles
from tastelab.operators.ranking import (
    keep_first_per_key,
    top_k_per_group,
    top_scored_per_group,
)
from tastelab.operators.running import with_running_total
from tastelab.operators.scaling import FeatureScaler
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    configured,
    create_df,
    get_physical_plan,
    rows_of,
)


def test_keep_first_per_key_keeps_entire_row_and_drops_null_keys(spark):
    records = [("a", 2, "later"), ("a", 1, None), (None, 0, "x"), ("A", 3, "y")]
    df = create_df(spark, records, "id string, n int, v string")
    assert rows_of(keep_first_per_key(df, ["id"], ["n"])) == [
        ("A", 3, "y"),
        ("a", 1, None),
    ]


def test_scores_equal_to_nine_decimal_places_are_tied(spark):
    df = create_df(
        spark,
        [(1, "b", 0.3 + 1e-12), (1, "a", 0.3), (1, "c", 0.3 + 1e-8)],
        "g int, id string, score double",
    )
    assert rows_of(top_scored_per_group(df, ["g"], "score", "id", 2), "rank", "id") == [
        (1, "c"),
        (2, "a"),
    ]


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_k_df = top_k_per_group(
        spark.range(0, 100, 1, 4).selectExpr("id % 2 AS g", "id"), ["g"], ["id"], 3
    )
    assert "row_number(), 3, Partial" in get_physical_plan(top_k_df)


def test_top_k_uses_salting_for_large_k(spark):
    top_k_df = top_k_per_group(
        spark.range(5_000).selectExpr("id % 2 AS g", "id"), ["g"], [F.desc("id")], 1_200
    )
    assert rows_of(top_k_df, "id", "rank") == [
        (n, (4_999 - n) // 2 + 1) for n in range(2_600, 5_000)
    ]
    assert "xxhash64" in get_physical_plan(top_k_df)


def test_skew_join_splits_hot_key_unlike_plain_join(spark):
    fact_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS padding"
    )
    dimension_df = spark.range(90_000).groupBy((F.col("id") * 1).alias("k")).count()
    large_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with configured(spark, large_join_conf):
        plain_join_df, skew_join_df = (
            joined_df.groupBy("k").agg(F.max("padding"), F.sum("count"))
            for joined_df in (
                fact_df.join(dimension_df, "k", "left"),
                skew_join(fact_df, dimension_df, "k", "left"),
            )
        )
        assert rows_of(plain_join_df) == rows_of(skew_join_df)
        assert "skew=true" in get_physical_plan(skew_join_df)
        assert "skew=true" not in get_physical_plan(plain_join_df)


def test_skew_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_running_total_accumulates_across_range_partitions(spark):
    rows = [("hot" if n % 3 == 0 else f"g{n % 20}", n, n % 7) for n in range(900)]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        running_totals = list(accumulate(amount for *_, amount in group_rows))
        expected += [
            (*row, running_totals[-1], total)
            for row, total in zip(group_rows, running_totals, strict=True)
        ]
    result_df = with_running_total(
        create_df(spark, rows, "g string, n int, amount int"),
        ["g"],
        ["n"],
        "amount",
        "so_far",
        "total",
    )
    assert_rows_equal(
        rows_of(result_df, "g", "n", "amount", "total", "so_far"), expected
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.floats(-1e6, 1e6) | st.sampled_from([0.0, 1.0]), min_size=1),
        min_size=4,
        max_size=8,
    )
)
def test_exact_quantiles_match_numpy_interpolation(spark, columns):
    unpivoted_rows = [
        (str(index), value)
        for index, values in enumerate(columns)
        for value in [*values, None]
    ]
    probabilities = {"low": 0.0, "q25": 0.25, "median": 0.5, "q90": 0.9, "high": 1.0}
    result_df = exact_quantiles(
        create_df(spark, unpivoted_rows, "feature string, value double"), probabilities
    )
    expected = [
        (str(index), *np.quantile(values, list(probabilities.values())))
        for index, values in enumerate(columns)
    ]
    assert_rows_equal(rows_of(result_df), expected, 1e-7)


def test_saved_scaler_applies_fitted_statistics_to_new_rows(spark, tmp_path):
    schema = "x double, constant double, unknown double"
    train_df = create_df(
        spark, [(value, 0.1, None) for value in (1.0, 2.0, 3.0, 10.0, None)], schema
    )
    FeatureScaler.fit_median_filled(train_df, ["x", "constant", "unknown"]).save(
        spark, str(tmp_path / "scaling")
    )
    scaler = FeatureScaler.load(spark, str(tmp_path / "scaling"))
    imputed_values = np.array([1, 2, 3, 10, 2.5])
    assert list(scaler.scales) == ["x", "constant"]
    assert_rows_equal(
        rows_of(scaler.apply(create_df(spark, [(float("nan"), None, None)], schema))),
        [((2.5 - imputed_values.mean()) / imputed_values.std(), 0.0, None)],
    )


def test_connected_components_handles_chains_hubs_and_self_loops(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1_000, 1_001 + n) for n in range(200)]
        + [(5_000, 5_000)]
    )
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(150)
    ]
    components_pdf = connected_components(
        create_df(spark, edges, "a int, b int")
    ).toPandas()
    nodes_by_component = components_pdf.groupby("component").node.agg(set)
    assert sorted(map(sorted, nodes_by_component)) == sorted(
        map(sorted, brute_force.components(edges))
    )


def test_label_propagation_prefers_fewest_hops_and_breaks_ties_by_label(spark):
    members = [
        (0, "z"),
        (1, None),
        (2, None),
        (3, None),
        (4, "a"),
        (5, None),
        (6, None),
    ]
    memberships = [
        (group, member) for group in (0, 1, 2, 3, 5) for member in (group, group + 1)
    ]
    propagated_df = propagate_labels(
        create_df(spark, members, "member int, label string"),
        create_df(spark, memberships, "group int, member int"),
    )
    assert rows_of(propagated_df) == [
        (0, "z", 0),
        (1, "z", 1),
        (2, "a", 2),
        (3, "a", 1),
        (4, "a", 0),
    ]
