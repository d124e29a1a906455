"""Check that each query with a SQL equivalent returns the same rows and avoids plan nodes that scale poorly."""

import re

import pytest

from tastelab.cli import discover_jobs
from tastelab.plans.sql import list_sql_queries
from tastelab.session import run_concurrently
from tastelab.sources.storage import checkpoint
from tests.support import assert_matches_sql, get_physical_plan

DISALLOWED_PLAN_NODES = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


@pytest.fixture
def earlier_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each checkpointed or written DataFrame, since the result's plan omits them."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget

    def record_plan(df):
        plans.append(get_physical_plan(df))
        return df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(record_plan(df))
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: original_write(record_plan(df)))
    )
    return plans


def test_detects_cross_join_upstream_of_checkpoint(spark, earlier_plans):
    assert not DISALLOWED_PLAN_NODES.search(
        get_physical_plan(checkpoint(spark.range(2).crossJoin(spark.range(2))))
    )
    assert DISALLOWED_PLAN_NODES.search(earlier_plans[0])


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(
    spark, sample_tables, awkward_tables, earlier_plans, name
):
    def run_and_compare(data_dir):
        result_df = discover_jobs()[name](spark, data_dir)
        assert_matches_sql(result_df, name, data_dir)
        return result_df

    result_df, _ = run_concurrently(
        spark,
        lambda: run_and_compare(sample_tables),
        lambda: run_and_compare(awkward_tables),
    )
    assert not [
        plan
        for plan in (*earlier_plans, get_physical_plan(result_df))
        if DISALLOWED_PLAN_NODES.search(plan)
    ]
