import os
from collections import defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastelab.llm.token_ledger import TokenLedger
from tastelab.llm.tokenizing import Vocabulary
from tastelab.sources.versioned import VersionedTable
from tests.llm.brute_force import DOCUMENTS_SCHEMA
from tests.support import assert_rows_equal, create_df, rows_of, list_scratch_tables

CHANGES_SCHEMA = f"{DOCUMENTS_SCHEMA}, source string, lang string"


@pytest.fixture(scope="module")
def ranks():
    return Vocabulary.load("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def count():
    """Return a reference token counter that uses the same vocabulary as ``ranks`` but a different library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def compute_expected_totals(documents, versions, count_tokens) -> list[tuple]:
    texts_by_group = defaultdict(list)
    for _, text, source, lang in documents:
        texts_by_group[source, lang].append(text or "")
    return [
        (
            *group,
            version,
            len(texts),
            sum(map(count_tokens, texts)),
            len("".join(texts).encode()),
        )
        for group, texts in texts_by_group.items()
        for version in versions
    ]


def test_token_counts_match_reference_for_all_vocabulary_formats(spark, ranks, count):
    texts = [
        None,
        "",
        "It's <|endoftext|> für 漢字\n\n  x",
        "long words, " * 20_000,
        " " * 1_100_000 + "x",
    ]
    sentencepiece_vocab = Vocabulary.load("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=sentencepiece_vocab.content
    )
    vocabularies = {
        "ranks": ranks,
        "json": Vocabulary.load("byte_bpe_50k.json"),
        "pieces": sentencepiece_vocab,
    }
    count_cols = [
        vocabulary.count_tokens(spark, "text").alias(name)
        for name, vocabulary in vocabularies.items()
    ]
    expected = [
        (doc_id, count(text), count(text), len(processor.encode(text or "")))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        rows_of(
            create_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).select(
                "doc_id", *count_cols
            )
        )
        == expected
    )


def test_totals_reflect_inserts_updates_and_deletes(spark, tmp_path, ranks, count):
    ledger = TokenLedger(spark, str(tmp_path), buckets=2)
    new_vocab = Vocabulary.load("byte_bpe_50k.json")
    first_batch = [
        (1, "one two", "a", "en"),
        (2, "drei", "a", "de"),
        (3, None, None, None),
        (4, "four", "b", "en"),
    ]
    ignored_rows = [
        (1, "one two", "a", "en"),
        (2, "x", "z", "de"),
        (None, "no id", "a", "en"),
    ]
    ledger.apply(
        0,
        [ranks],
        create_df(spark, first_batch + ignored_rows, CHANGES_SCHEMA).withColumn(
            "tokens", F.lit("clash")
        ),
    )
    assert_rows_equal(
        rows_of(ledger.totals()),
        compute_expected_totals(first_batch, [ranks.version], count),
    )

    second_batch = [
        (2, "now in English", "c", "en"),
        (5, "", "c", None),
        (6, "deleted at once", "c", "en"),
    ]
    deletes_df = create_df(spark, [(4,), (4,), (6,), (99,), (None,)], "doc_id int")
    assert ledger.apply(
        5,
        [ranks, new_vocab],
        create_df(spark, second_batch, CHANGES_SCHEMA),
        deletes_df,
    )
    expected = compute_expected_totals(
        first_batch[::2], [ranks.version], count
    ) + compute_expected_totals(
        second_batch[:2], [ranks.version, new_vocab.version], count
    )
    assert not ledger.apply(0, [ranks], create_df(spark, first_batch, CHANGES_SCHEMA))
    assert_rows_equal(rows_of(ledger.totals()), expected)
    assert {row[0] for row in rows_of(ledger.counts())} == {1, 2, 3, 5}
    with pytest.raises(ValueError, match="out of order"):
        ledger.apply(3, [ranks], create_df(spark, first_batch, CHANGES_SCHEMA))


def test_partially_committed_batch_is_applied_exactly_once_on_retry(
    spark, tmp_path, ranks, count, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    rows = [(1, "one two", "a", "en")]
    original_commit = VersionedTable.commit
    assert (
        ledger.apply(0, [ranks], create_df(spark, [], CHANGES_SCHEMA))
        and rows_of(ledger.totals()) == []
    )

    def fail_on_documents_commit(table, *args, **kwargs):
        if table.path.endswith("documents"):
            raise RuntimeError("stop")
        original_commit(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stop"):
        patch.setattr(VersionedTable, "commit", fail_on_documents_commit)
        ledger.apply(1, [ranks], create_df(spark, rows, CHANGES_SCHEMA))
    with pytest.raises(ValueError, match="out of order"):
        ledger.apply(2, [ranks], create_df(spark, rows, CHANGES_SCHEMA))
    assert ledger.apply(1, [ranks], create_df(spark, rows, CHANGES_SCHEMA))
    assert_rows_equal(
        rows_of(ledger.totals()), compute_expected_totals(rows, [ranks.version], count)
    )


def test_apply_cleans_up_scratch_tables(spark, tmp_path, ranks, count):
    ledger = TokenLedger(spark, str(tmp_path))
    tables_before = list_scratch_tables(spark)
    documents = [(1, "one two", "a", "en")]
    assert ledger.apply(0, [ranks], create_df(spark, documents, CHANGES_SCHEMA))
    assert list_scratch_tables(spark) == tables_before
    assert_rows_equal(
        rows_of(ledger.totals()),
        compute_expected_totals(documents, [ranks.version], count),
    )
