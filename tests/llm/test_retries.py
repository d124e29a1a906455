"""Tests that operators return the same results when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastelab.llm import warc
from tastelab.llm.decontamination import find_contamination
from tastelab.llm.jaccard_join import near_duplicate_groups
from tastelab.llm.mixing import Mixture, MixtureConfig
from tastelab.llm.tables import read_corpus_table
from tests.support import rows_of


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Make each task fail after half a batch on its first attempt, then emit each batch in reverse row order on retry."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, len(batch) // 2)
                raise ConnectionError("simulated loss of a task")
            yield batch[::-1]

    return df.mapInArrow(fail_first_attempt, df.schema)


OPERATORS = {
    "near duplicates": lambda documents_df, _: near_duplicate_groups(documents_df),
    "contamination": lambda documents_df, benchmark_df: find_contamination(
        documents_df, benchmark_df
    ).drop("spans"),
    "mixing": lambda documents_df, _: Mixture(
        documents_df, F.length("text"), MixtureConfig(corpus_share=0.5)
    ).draws(),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_deterministic_under_task_retries(spark, tiny_tables, name):
    documents_df, benchmark_df = (
        read_corpus_table(spark, tiny_tables, table)
        for table in ("documents", "benchmark")
    )
    operator = OPERATORS[name]
    assert rows_of(
        operator(inject_task_failures(documents_df), benchmark_df)
    ) == rows_of(operator(documents_df, benchmark_df))


def test_archive_contains_each_page_exactly_once_after_task_retries(
    spark, tiny_tables, tmp_path
):
    pages_df = read_corpus_table(spark, tiny_tables, "pages")
    archived_df = warc.resolve_archived_pages(
        warc.read_archives(
            warc.write_archives(inject_task_failures(pages_df), str(tmp_path))
        )
    )
    expected_df = pages_df.selectExpr(
        "page_id", "binary(ifnull(html, ''))", "string(NULL)"
    )
    assert rows_of(archived_df, "page_id", "payload", "error") == rows_of(expected_df)
