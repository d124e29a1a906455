"""Brute-force reference implementations of the corpus operators, and helpers for building their test data."""

import random
import re
import string
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def generate_random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 12)))
        for _ in range(count)
    ]


def min_id_per_component(ids, edges) -> dict:
    component_by_node = {node: {node} for node in ids}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def jaccard_groups(documents: list[tuple], width: int, min_percent: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in documents:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
        )
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append(
            (doc_id, {" ".join(words[start : start + width]) for start in starts})
        )
    valid_sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(valid_sets, 2)
        if 100 * min(len(shingles_a), len(shingles_b))
        >= min_percent * max(len(shingles_a), len(shingles_b))
        and (100 + min_percent) * len(shingles_a & shingles_b)
        >= min_percent * (len(shingles_a) + len(shingles_b))
    ]
    component_ids = min_id_per_component(
        {doc_id for doc_id, _ in shingle_sets} - {None}, edges
    )
    return [
        (doc_id, len(shingles), component_ids.get(doc_id))
        for doc_id, shingles in shingle_sets
    ]


def tokenize_for_benchmark(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def find_ngram_matches(
    documents: list[tuple], benchmark: list[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return (doc id, word count, matched word count, sorted ids of matched benchmark items) for each document."""
    ngram_index = defaultdict(set)
    for item_id, text in benchmark:
        words = tokenize_for_benchmark(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for doc_id, text in documents:
        words = tokenize_for_benchmark(text)
        matched_positions = set()
        matched_items = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_items - {None}))
        )
    return results
