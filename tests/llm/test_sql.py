import duckdb
import pytest

from tastelab.llm import jobs, sql
from tests.support import rows_of


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(jobs.url_verdicts, sql.URL_VERDICTS, id="url_verdicts"),
        pytest.param(
            jobs.benchmark_overlap, sql.BENCHMARK_OVERLAP, id="benchmark_overlap"
        ),
        pytest.param(jobs.text_duplicates, sql.TEXT_DUPLICATES, id="text_duplicates"),
    ],
)
def test_job_matches_reference_sql(spark, sample_tables, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_tables}/{name}.parquet'"
            )
        expected = connection.sql(statement).to_arrow_table()
    actual = job(spark, sample_tables).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert rows_of(actual) == rows_of(expected)
