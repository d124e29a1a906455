from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tastelab.llm.tables import read_corpus_table
from tests.llm.brute_force import jaccard_groups, read_sample_rows, find_ngram_matches
from tests.support import create_df, rows_of, list_scratch_tables


def run_stages(spark, documents_df, tables_dir: str, folder) -> list:
    documents_df.write.parquet(f"{folder}/documents.parquet")
    read_corpus_table(spark, tables_dir, "benchmark").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    tables_before = list_scratch_tables(spark)
    corpus_pipeline.run(spark, str(folder), f"{folder}/out")
    assert list_scratch_tables(spark) == tables_before
    return [
        read_corpus_table(spark, f"{folder}/out", name)
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_consumes_previous_stage_output(spark, tiny_tables, tmp_path):
    documents_df = read_corpus_table(spark, tiny_tables, "documents")
    # Synthetic rows with no text, no letters, no id or no labels; one is very long and duplicated.
    edge_case_rows = [
        (-1, None, None, None, None),
        (-2, "", "en", "a", 0),
        (-3, "1 2 3", "en", None, 5),
    ]
    edge_case_rows += [
        (None, "the and of that is", None, None, None),
        *[(-4, "der die und nicht " * 50_000, None, None, 0)] * 2,
    ]
    documents_df = documents_df.union(
        create_df(
            spark,
            edge_case_rows,
            "doc_id bigint, text string, lang string, source string, n bigint",
        )
    )
    documents_df = documents_df.withColumns(
        dict.fromkeys(["row", "key", "decision", "score", "n_tokens"], F.lit("own"))
    )
    identified_df, deduplicated_df, decontaminated_df, mixed_df = run_stages(
        spark, documents_df, tiny_tables, tmp_path
    )
    assert (
        identified_df.columns
        == deduplicated_df.columns
        == decontaminated_df.columns
        == documents_df.columns
        == mixed_df.columns[:-1]
    )

    languages = dict(rows_of(identified_df, "doc_id", "lang"))
    assert not {-1, -2, -3} & set(languages) and (languages[None], languages[-4]) == (
        "en",
        "de",
    )
    assert len(languages) >= 200

    texts = dict(rows_of(identified_df, "doc_id", "text"))
    canonical_ids = [
        doc_id
        for doc_id, _, component_id in jaccard_groups(list(texts.items()), 5, 80)
        if doc_id == component_id
    ]
    assert rows_of(deduplicated_df, "doc_id") == list(zip(canonical_ids)) and len(
        canonical_ids
    ) < len(texts)

    benchmark = read_sample_rows(tiny_tables, "benchmark", "item_id", "text")
    uncontaminated_ids = [
        row[0]
        for row in find_ngram_matches([(n, texts[n]) for n in canonical_ids], benchmark)
        if not row[2]
    ]
    assert rows_of(decontaminated_df, "doc_id") == list(
        zip(uncontaminated_ids)
    ) and len(uncontaminated_ids) < len(canonical_ids)

    draw_counts = Counter(rows_of(mixed_df, "doc_id", "text", "key"))
    assert set(draw_counts) <= {
        (n, texts[n], "own") for n in uncontaminated_ids
    } and set(draw_counts.values()) == {1, 2}


def test_all_stages_handle_empty_corpus(spark, tiny_tables, tmp_path):
    documents_df = read_corpus_table(spark, tiny_tables, "documents").limit(0)
    assert all(
        stage_df.isEmpty()
        for stage_df in run_stages(spark, documents_df, tiny_tables, tmp_path)
    )
