import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastelab.llm import jobs
from tastelab.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_identified_languages,
    make_codewords,
)
from tastelab.llm.tables import read_corpus_table
from tests.llm.brute_force import DOCUMENTS_SCHEMA, read_sample_rows
from tests.support import create_df, get_physical_plan, rows_of


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return fit_language_model(
        read_corpus_table(spark, sample_tables, "documents"), examples_per_language=60
    )


@pytest.fixture(scope="module")
def prose(sample_tables):
    """Return a 3,000-character text sample for each language."""
    rows = read_sample_rows(sample_tables, "documents", "lang", "text")
    return {lang: text[:3000] for lang, text in rows if len(text) > 3000}


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_tables, tmp_path
):
    labels = dict(read_sample_rows(sample_tables, "documents", "doc_id", "lang"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    corrupted_label = F.when(F.col("doc_id").isin(held_out_ids), "xx").otherwise(
        F.col("lang")
    )
    documents_df = read_corpus_table(spark, sample_tables, "documents").withColumn(
        "lang", corrupted_label
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = rows_of(
        jobs.document_languages(spark, str(tmp_path)),
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
    )
    assert (
        len(rows) == len(labels) and {row[0] for row in rows if row[1]} == held_out_ids
    )
    assert (
        np.mean(
            [
                labels[doc_id] == lang
                for doc_id, is_held_out, lang, _ in rows
                if is_held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def test_handles_edge_case_multilingual_and_very_long_texts(spark, model, prose):
    texts = [
        None,
        "",
        "12 + 3 — !",
        "漢字仮名",
        prose["de"],
        prose["de"],
        prose["en"] + prose["fr"] * 400,
    ]
    documents_df = create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).withColumns(
        {"score": F.lit("old"), "record": F.lit(7)}
    )
    predictions = identify_languages(documents_df, model).toArrow()
    _, languages, scores, ambiguous, passthrough_values = zip(
        *rows_of(predictions, "doc_id", "lang_pred", "score", "ambiguous", "record")
    )
    assert (
        languages[:3] == ("und",) * 3
        and languages[3] in model.languages
        and languages[4:] == ("de", "de", "fr")
    )
    assert (
        scores[:4] == pytest.approx((0, 0, 0, 0.25), abs=0.1) and min(scores[4:]) > 0.9
    )
    assert ambiguous == (True,) * 4 + (False,) * 3 and set(passthrough_values) == {7}


def test_bilingual_text_is_ambiguous_between_its_two_languages(spark, model, prose):
    bilingual_rows = [
        (
            de_percent,
            prose["de"][: 30 * de_percent] + " " + prose["fr"][30 * de_percent :],
        )
        for de_percent in range(101)
    ]
    ambiguous_rows = rows_of(
        identify_languages(
            create_df(spark, bilingual_rows, DOCUMENTS_SCHEMA), model
        ).filter("ambiguous")
    )
    assert ambiguous_rows and all(
        25 < row[0] < 75 and {row[2], row[4]} == {"de", "fr"} for row in ambiguous_rows
    )


def test_filter_drops_unidentified_documents_and_evaluates_udf_once(
    spark, model, prose
):
    rows = [
        (1, prose["es"], None, "own"),
        (2, "1234", "en", "own"),
        (3, None, None, None),
    ]
    filtered_df = filter_identified_languages(
        create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, lang string, ambiguous string"),
        model,
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert rows_of(filtered_df) == [(1, prose["es"], "es", "own")]


@pytest.mark.parametrize(
    ("labels", "expected"), [([None], ("und", 0.0)), (["en"], ("en", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, labels, expected):
    documents_df = create_df(
        spark, [("some words", label) for label in labels], "text string, lang string"
    )
    assert rows_of(
        identify_languages(documents_df, fit_language_model(documents_df)),
        "lang_pred",
        "score",
    ) == [expected]


@pytest.mark.parametrize(("languages", "wrong_bits"), [(4, 1), (6, 7), (40, 8)])
def test_decoding_corrects_bit_errors(languages, wrong_bits):
    codewords = make_codewords(languages)
    bit_flips = np.tile(
        np.where(np.arange(codewords.shape[1]) < wrong_bits, -1, 1), (languages, 1)
    )
    margins = codewords * np.random.default_rng(0).permuted(bit_flips, axis=1)
    model = LanguageModel(
        (), codewords, np.empty(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    assert list(model.decode(margins).argmax(axis=1)) == list(range(languages))


def test_weighted_decoding_ignores_bits_unreliable_for_a_language():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[1.0, 1.0, -4.0]])
    uniform_weights = np.full((2, 3), 1 / 3)
    learned_weights = np.array([[0.5, 0.5, 0], [1 / 3] * 3])
    predictions = [
        LanguageModel((), codewords, np.empty(0), weights).decode(margins).argmax()
        for weights in (uniform_weights, learned_weights)
    ]
    assert predictions == [1, 0]
