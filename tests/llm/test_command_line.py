import runpy
import sys

from tastelab import cli
from tastelab.llm import jobs
from tests.llm.brute_force import read_sample_rows
from tests.support import rows_of, list_scratch_tables


def test_corpus_job_saves_output_and_drops_scratch_tables(
    spark, tiny_tables, tmp_path, monkeypatch
):
    tables_before = list_scratch_tables(spark)
    output_path = str(tmp_path / "verdicts")
    monkeypatch.setattr(cli, "create_session", lambda name: spark)
    monkeypatch.setattr(
        sys,
        "argv",
        ["tastelab.llm", "url_verdicts", tiny_tables, "--save", output_path],
    )
    runpy.run_module("tastelab.llm")
    assert rows_of(spark.read.parquet(output_path), "page_id") == sorted(
        read_sample_rows(tiny_tables, "pages", "page_id")
    )
    assert list_scratch_tables(spark) == tables_before


def test_discovers_only_functions_that_take_a_spark_session():
    commands = cli.discover_jobs([jobs])
    assert "mixture_draws" in commands and "training_mixture" not in commands
