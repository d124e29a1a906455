import random

import pytest
from pyspark.sql import functions as F

from tastelab.llm import jaccard_join, jobs
from tastelab.llm.components import min_id_components
from tastelab.llm.jaccard_join import (
    JoinTuning,
    adaptive_prefixes,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tastelab.llm.shingle_census import build_shingle_sets
from tests.llm.brute_force import (
    DOCUMENTS_SCHEMA,
    generate_random_words,
    jaccard_groups,
    read_sample_rows,
    min_id_per_component,
)
from tests.support import assert_rows_equal, create_df, rows_of


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus of near-duplicate clusters with similarities above and below the threshold.

    Also includes texts that share a passage, a chain of overlapping texts, and texts with a three-word vocabulary.
    """
    rng = random.Random(1)
    shared_passage = generate_random_words(1, 60)
    chain_words = generate_random_words(2, 200)
    texts = [
        apply_random_edits(generate_random_words(size, size), rng.randint(0, 5), rng)
        for size in (12, 45, 120) * 60
    ]
    texts += [
        " ".join(shared_passage + generate_random_words(100 + n, n % 14))
        for n in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 4)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 200))) for _ in range(60)]
    rng.shuffle(texts)
    return list(enumerate(texts, -5))


@pytest.mark.parametrize(
    ("width", "percent", "tuning"),
    [
        (4, 85, JoinTuning(crowd=2, tile=7, chunk_shingles=900)),
        (2, 60, JoinTuning(max_level=12, crowd=10**6)),
    ],
)
def test_groups_match_brute_force(spark, width, percent, tuning):
    documents = make_near_duplicate_corpus()
    groups_df = near_duplicate_groups(
        create_df(spark, documents, DOCUMENTS_SCHEMA).repartition(3),
        width,
        percent,
        tuning,
    )
    assert_rows_equal(rows_of(groups_df), jaccard_groups(documents, width, percent))


def test_sample_corpus_matches_brute_force(spark, sample_tables):
    documents = read_sample_rows(sample_tables, "documents", "doc_id", "text")
    assert_rows_equal(
        rows_of(jobs.text_duplicates(spark, sample_tables)),
        jaccard_groups(documents, 4, 85),
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_random_words(3, 24)
    long_doc_words = generate_random_words(4, 300_000)
    documents = [
        (1, " ".join(words[:20])),
        (2, " ".join(words[:23])),
        (3, " ".join(["x", "y", "z", "zz", *words[:20]])),
        (4, None),
        (5, ""),
        (6, " \t\n"),
        (7, "Two\x0bWORDS"),
        (8, "two words"),
        (8, "two words"),
        (9, "É"),
        (10, "é"),
        (None, "two words"),
        (11, " ".join(long_doc_words)),
        (12, " ".join(long_doc_words[1000:])),
        (13, "q" * 100 + "a"),
        (14, "q" * 100 + "b"),
    ]
    colliding_df = create_df(spark, documents, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["size", "node", "tokens"], F.lit("x"))
    )
    expected = [
        (1, 17, 1),
        (2, 20, 1),
        (3, 21, 3),
        (4, 0, 4),
        (5, 0, 5),
        (6, 0, 6),
        (7, 1, 7),
        (8, 1, 7),
        (8, 1, 7),
    ]
    expected += [
        (9, 1, 9),
        (10, 1, 10),
        (None, 1, None),
        (11, 299_997, 11),
        (12, 298_997, 11),
    ]
    assert_rows_equal(
        rows_of(near_duplicate_groups(colliding_df, 4, 85)),
        [*expected, (13, 1, 13), (14, 1, 14)],
    )


def test_large_near_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(2)
    words = generate_random_words(5, 200)
    candidate_counts = []
    original_verify = jaccard_join._verified
    documents = [
        (n, f"{apply_random_edits(words, 1, rng)} copy{n}") for n in range(600)
    ]

    def count_and_verify(candidates_df, shingle_sets_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, shingle_sets_df)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    assert set(
        rows_of(
            near_duplicate_groups(create_df(spark, documents, DOCUMENTS_SCHEMA)),
            "component_id",
        )
    ) == {(0,)}
    assert sum(candidate_counts) < 3 * len(documents)


def test_adaptive_prefix_extends_only_while_estimated_cost_decreases(spark):
    frequencies = {1: [2] * 20, 2: [2] * 4 + [10**6] * 16, 3: [2] * 3 + [10**6] * 17}
    rows = [
        (node, 20, 1, list(range(20)), counts) for node, counts in frequencies.items()
    ]
    shingle_sets_df = create_df(
        spark,
        rows,
        "node int, size bigint, copies bigint, tokens array<bigint>, frequencies array<bigint>",
    )
    # A matching set of equal size may lack two tokens. With only rare tokens, level l costs (2 + l) (1 + 5 / l), minimized at l = 3.
    assert rows_of(
        adaptive_prefixes(shingle_sets_df, 80, 6), "node", "level", "prefix"
    ) == [(1, 3, 7), (2, 2, 6), (3, 1, 5)]


def test_frequencies_are_counted_across_chunks(spark):
    documents_df = create_df(
        spark,
        [(1, "a b c a"), (2, "a b d"), (3, "a e f"), (4, "a b")],
        DOCUMENTS_SCHEMA,
    )
    shingle_sets_df = build_shingle_sets(
        documents_df.coalesce(1), width=1, min_percent=50, chunk_shingles=5
    )
    expected = [(1, 3, [3, 4]), (2, 3, [3, 4]), (3, 3, []), (4, 2, [3, 4])]
    assert rows_of(shingle_sets_df, "doc_id", "size", "frequencies") == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b", 1),
        (2, "A b", 2),
        (2, "A b", 2),
        (4, None, 3),
        (5, None, 4),
        (None, "a b", 5),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, f"{DOCUMENTS_SCHEMA}, is_repeated int")
    )
    assert_rows_equal(
        rows_of(deduplicated_df),
        [(2, "A b", 2), (4, None, 3), (5, None, 4), (None, "a b", 5)],
    )


def test_connected_components_of_path_and_star_graphs_across_blocks(spark):
    ids = random.Random(3).sample(range(-500, 500), 400)
    edges = [
        *zip(ids[:149], ids[1:150]),
        *((ids[150], leaf) for leaf in ids[151:300]),
        *zip(ids[300::2], ids[301::2]),
    ]
    components_df = min_id_components(
        create_df(spark, edges, "a bigint, b bigint").repartition(4), block_links=20
    )
    assert dict(rows_of(components_df)) == min_id_per_component(ids, edges)
