"""Detect benchmark contamination in a corpus with a prefix-filtered containment join on word shingles.

Benchmark items are split into passages. A document window that contains enough of a passage's shingles must contain
one of its rarest few (the prefix), so only those are joined. The corpus is scanned twice and never shuffled: once to
count the corpus frequency of the benchmark's shingles, and once to emit each occurrence of a prefix shingle with its
surrounding words. A size-bounded Bloom filter keeps other shingles out of the join; an oversized benchmark raises
the false positive rate but does not change the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastelab.llm.tables import (
    join_decisions,
    join_wide_decisions,
    materialize,
    unique_column_name,
    use_small_batches,
)
from tastelab.llm.words import SYMBOL_SPLIT_TABLE, TokenizedTexts, slice_batches_by_size
from tastelab.operators.joins import skew_join
from tastelab.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of 64-bit cells in the Bloom filter (32 MB). Each shingle sets four bits in one cell.
_MAX_FILTER_CELLS = 1 << 22
_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item in a document.

    Passages are sliding windows of ``passage_words`` words over an item. If the item is shorter, or
    ``passage_words`` is None, the whole item is one passage. A document window of the same length matches if it
    contains at least ``min_percent`` percent of the passage's distinct shingles. If ``verbatim`` is set, it must
    also equal the passage word for word.
    """

    passage_words: int | None = 10
    shingle_words: int = 5
    min_percent: int = 100
    verbatim: bool = True

    def __post_init__(self):
        if (
            min(
                self.shingle_words,
                self.min_percent,
                1 if self.passage_words is None else self.passage_words,
            )
            < 1
        ):
            raise ValueError(
                "Passages and shingles need at least one word, and min_percent must be positive."
            )
        if self.min_percent > 100 or (self.verbatim and self.min_percent < 100):
            raise ValueError(
                "min_percent cannot exceed 100, and must be 100 for verbatim matches."
            )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig | None = None
) -> DataFrame:
    """Report where each row of ``documents`` matches the ``text`` of ``benchmark`` items.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Returns one row per input
    row, with ``doc_id``, ``text_hash``, ``n_words``, the merged ``spans`` of matching windows as word offset ranges
    [``start``, ``end``), their word count ``n_hit``, the sorted matching ``item_ids`` and a ``contaminated`` flag.

    Null and empty texts in either input have no words and match nothing. Each row is evaluated on its own text, even
    if its id is null or duplicated. An item with a null id contributes to ``spans`` but not to ``item_ids``. Other
    columns are ignored, and an empty benchmark flags no documents.
    """
    use_small_batches(documents.sparkSession)
    matching = matching or MatchConfig()
    items = benchmark.select("item_id", F.col("text").cast("binary"))
    passage_schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, words binary, shingles array<bigint>"
    passages = materialize(
        items.mapInArrow(partial(_extract_passages, matching=matching), passage_schema)
        .distinct()
        .withColumn("words", _split_words("words"))
        .withColumn("width", F.expr("size(words) - size(shingles) + 1"))
    )
    widths, max_passage_words = passages.agg(
        F.collect_set("width"), F.max(F.size("words"))
    ).first()
    texts = documents.select(document_key().alias("key"), F.col("text").cast("binary"))

    bloom_filter = _build_bloom_filter(
        passages.select(F.explode("shingles").alias("shingle"))
    )
    counts = texts.drop("key").mapInArrow(
        partial(_count, wanted=bloom_filter, widths=widths), "shingle bigint, n bigint"
    )
    prefixes = materialize(
        _passage_prefixes(
            passages, counts.groupBy("shingle").agg(F.sum("n").alias("n")), matching
        )
    )

    scan = partial(
        _probe_documents,
        wanted=_build_bloom_filter(prefixes),
        widths=widths,
        reach=max_passage_words,
    )
    probe_schema = "row struct<doc_id: bigint, text_hash: bigint>, n_words bigint, shingle bigint, at bigint, "
    scanned = materialize(
        texts.mapInArrow(scan, probe_schema + "excerpt_start bigint, excerpt binary")
    )
    matches = _verified(
        skew_join(scanned.filter("shingle IS NOT NULL"), prefixes, "shingle"), matching
    )
    decisions = matches.groupBy(F.col("row").alias("key")).agg(
        F.struct(
            _merge_spans(F.sort_array(F.collect_set(F.struct("start", "end")))).alias(
                "spans"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        ).alias("decision")
    )
    report = join_wide_decisions(
        scanned.filter("shingle IS NULL").select("row", "n_words"),
        F.col("row"),
        decisions,
        "found",
    )
    return report.selectExpr(
        "row.*",
        "n_words",
        "coalesce(found.spans, array()) AS spans",
        "coalesce(aggregate(found.spans, 0L, (total, span) -> total + span.end - span.start), 0) AS n_hit",
        "coalesce(found.item_ids, array()) AS item_ids",
        "found IS NOT NULL AS contaminated",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig | None = None
) -> DataFrame:
    """Drop the rows of ``documents`` that ``find_contamination`` flags, preserving all columns."""
    contaminated = find_contamination(documents, benchmark, matching).filter(
        "contaminated"
    )
    decisions = contaminated.selectExpr(
        "struct(doc_id, text_hash) AS key", "contaminated AS decision"
    ).distinct()
    flag_column = unique_column_name(documents, "contaminated")
    return (
        join_decisions(documents, document_key(), decisions, flag_column)
        .filter(F.isnull(flag_column))
        .drop(flag_column)
    )


def document_key() -> Column:
    """Build a join key from the document id and text hash. The key is never null, and null ids compare equal."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _passage_prefixes(
    passages: DataFrame, corpus_counts: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Select each passage's rarest shingles, taking one more than a matching window is allowed to miss."""
    passages = passages.withColumn(
        "passage", F.sha2(F.to_json(F.struct("item_id", "shingles")), 256)
    )
    shingles = passages.select(
        "passage", F.posexplode("shingles").alias("offset", "shingle")
    )
    distinct_shingles = shingles.groupBy("passage", "shingle").agg(
        F.min("offset").alias("offset")
    )
    passage_window = Window.partitionBy("passage")
    ranked = skew_join(distinct_shingles, corpus_counts, "shingle", "left").withColumns(
        {
            "rank": F.row_number().over(passage_window.orderBy("n", "shingle")),
            "size": F.count("*").over(passage_window),
        }
    )
    with_min_overlap = ranked.withColumn(
        "needed", F.expr(f"({matching.min_percent} * size + 99) DIV 100")
    )
    prefixes = with_min_overlap.filter("rank <= size - needed + 1").join(
        passages, "passage"
    )
    return prefixes.select("shingle", "offset", "needed", "item_id", "words", "width")


def _verified(candidates: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the windows around each matched prefix shingle that pass the length, position and containment checks."""
    length_filtered = candidates.filter("n_words - width + 1 >= needed")
    # A window must contain the matched shingle and lie within the document.
    # In a verbatim match, the shingle has the same offset as in the passage.
    min_start, max_start = (
        ("at - offset",) * 2
        if matching.verbatim
        else ("at + width - size(words)", "at")
    )
    with_bounds = length_filtered.withColumns(
        {
            "earliest": F.expr(f"greatest({min_start}, 0)"),
            "latest": F.expr(f"least({max_start}, greatest(n_words - size(words), 0))"),
            "excerpt": _split_words("excerpt"),
        }
    )
    windows = (
        with_bounds.filter("earliest <= latest")
        .withColumn("start", F.explode(F.sequence("earliest", "latest")))
        .withColumn(
            "window",
            F.expr("slice(excerpt, int(start - excerpt_start + 1), size(words))"),
        )
    )
    if matching.verbatim:
        windows = windows.filter("window = words")
    overlap = F.size(
        F.array_intersect(_shingle_strings("words"), _shingle_strings("window"))
    )
    matches = windows.filter(overlap >= F.col("needed"))
    return matches.selectExpr("row", "item_id", "start", "start + size(window) AS end")


def _split_words(column: str) -> Column:
    return F.split(F.col(column).cast("string"), " ")


def _shingle_strings(column: str) -> Column:
    starts = F.sequence(F.lit(1), F.size(column) - F.col("width") + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice(column, start, F.col("width")), " ")
    )


def _merge_spans(sorted_spans: Column) -> Column:
    def merge_span(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        extended_last = last.withField("end", F.greatest(last["end"], span["end"]))
        extended = F.array_append(F.slice(merged, 1, F.size(merged) - 1), extended_last)
        return F.when(span["start"] <= last["end"], extended).otherwise(
            F.array_append(merged, span)
        )

    return F.aggregate(
        sorted_spans,
        F.array().cast("array<struct<start: bigint, end: bigint>>"),
        merge_span,
    )


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    n_cells = min(1 << (4 * shingles.count()).bit_length(), _MAX_FILTER_CELLS)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    nonzero_cells = (
        shingles.groupBy(F.expr(f"shingle & {n_cells - 1} AS cell"))
        .agg(F.expr(f"bit_or({bitmask}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(cells)


def _extract_passages(
    batches: Iterator[pa.RecordBatch], matching: MatchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text"):
        tokens = TokenizedTexts(batch["text"], SYMBOL_SPLIT_TABLE)
        passages = []
        for row in np.flatnonzero(np.diff(tokens.first)):
            start, stop = tokens.first[row : row + 2]
            passage_length = min(matching.passage_words or stop - start, stop - start)
            width = min(matching.shingle_words, passage_length)
            shingles = tokens.shingles(width, start, stop).view(np.int64)
            for offset in range(stop - start - passage_length + 1):
                text = tokens.spelled(start + offset, start + offset + passage_length)
                passages.append(
                    (row, text, shingles[offset : offset + passage_length - width + 1])
                )
        if passages:
            rows, text, shingles = map(list, zip(*passages, strict=True))
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"].take(rows),
                    "words": text,
                    "shingles": shingles,
                }
            )


def _find_candidate_shingles(
    tokens: TokenizedTexts, bloom_filter: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start position and hash of every shingle that passes the Bloom filter."""
    shingles = tokens.shingles(width).view(np.int64)
    cells = bloom_filter[shingles & (len(bloom_filter) - 1)]
    positions = np.flatnonzero(cells)
    for shift in _BIT_SHIFTS:
        positions = positions[
            (cells[positions] >> (shingles[positions] >> shift & 63)) & 1 == 1
        ]
    rows = tokens.first.searchsorted(positions, side="right") - 1
    within_text = positions + width <= tokens.first[rows + 1]
    return rows[within_text], positions[within_text], shingles[positions[within_text]]


def _count(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast, widths: list[int]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text"):
        tokens = TokenizedTexts(batch["text"], SYMBOL_SPLIT_TABLE)
        for width in widths:
            shingles, counts = np.unique(
                _find_candidate_shingles(tokens, wanted.value, width)[2],
                return_counts=True,
            )
            yield pa.record_batch({"shingle": shingles, "n": counts})


def _probe_documents(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast, widths: list[int], reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row with a null shingle per document, plus one row per occurrence of a candidate prefix shingle."""
    names = ["row", "n_words", "shingle", "at", "excerpt_start", "excerpt"]
    for batch in slice_batches_by_size(batches, "text"):
        tokens = TokenizedTexts(batch["text"], SYMBOL_SPLIT_TABLE)
        word_counts = np.diff(tokens.first)
        nulls = pa.nulls(len(batch), pa.int64())
        yield pa.record_batch(
            [
                batch["key"],
                word_counts,
                nulls,
                nulls,
                nulls,
                pa.nulls(len(batch), pa.binary()),
            ],
            names,
        )
        for width in widths:
            rows, positions, shingles = _find_candidate_shingles(
                tokens, wanted.value, width
            )
            doc_starts = tokens.first[rows]
            starts = np.maximum(positions + width - reach, doc_starts)
            stops = np.minimum(positions + reach, tokens.first[rows + 1])
            excerpts = pa.array(map(tokens.spelled, starts, stops), pa.binary())
            columns = [
                batch["key"].take(rows),
                word_counts[rows],
                shingles,
                positions - doc_starts,
                starts - doc_starts,
                excerpts,
            ]
            yield pa.record_batch(columns, names)
