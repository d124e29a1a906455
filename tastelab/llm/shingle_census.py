"""Compute exact document frequencies for all shingles in a corpus and attach them to the documents that share them.

Texts are read once, in chunks. Each chunk pre-aggregates its shingles and sends each distinct one to its hash
bucket, so even a shingle found in a third of all documents is shuffled only once per chunk. Buckets return only
shingles that occur in two or more documents. The vast majority occur once, cannot contribute to an intersection,
and are dropped before the next shuffle. Shingles are shuffled as arrays of 8-byte values rather than as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastelab.llm.tables import use_small_batches
from tastelab.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    TokenizedTexts,
    slice_batches_by_size,
)
from tastelab.session import register_pickle_by_value, get_task_count

register_pickle_by_value(__name__)

SHINGLES_PER_CHUNK = 1_000_000
_BUCKET_TEXT_BYTES = 8 << 20
_MIN_BUCKETS = 256
# An entry packs the fingerprint bits not implied by its bucket, then the in-chunk index of one document containing it.
_DOC_INDEX_BITS = 16
_DOC_INDEX_MASK = (1 << _DOC_INDEX_BITS) - 1
# A chunk id is the partition id followed by this many bits for the chunk's index within the partition.
_CHUNK_BITS = 20

_LONGS = pa.list_(pa.int64())
_INTS = pa.list_(pa.int32())
_DOCUMENT_TYPE = pa.struct(
    {"doc_id": pa.int64(), "size": pa.int64(), "digest": pa.binary()}
)
# Metadata for decoding a chunk's responses: its documents, and the (token, document index) pairs not in its entries.
_CHUNK_MANIFEST_TYPE = pa.struct(
    {"documents": pa.list_(_DOCUMENT_TYPE), "tokens": _LONGS, "holders": _INTS}
)
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "chunk": pa.int64(),
        "entries": _LONGS,
        "counts": _INTS,
        "roster": _CHUNK_MANIFEST_TYPE,
    }
)
_RESPONSE_SCHEMA = _MESSAGE_SCHEMA.set(
    _MESSAGE_SCHEMA.get_field_index("counts"), pa.field("counts", _LONGS)
)
_SHINGLE_SET_SCHEMA = pa.schema(
    [
        ("serial", pa.int64()),
        *_DOCUMENT_TYPE,
        ("tokens", _LONGS),
        ("frequencies", _LONGS),
    ]
)


def build_shingle_sets(
    documents: DataFrame,
    width: int,
    min_percent: int,
    chunk_shingles: int = SHINGLES_PER_CHUNK,
) -> DataFrame:
    """Build each document's set of ``width``-word shingles; a shorter text counts as a single shingle.

    Returns a unique ``serial``, ``doc_id``, the set's ``size`` and 128-bit ``digest``, and the shingles shared with
    other documents as ``tokens``, rarest first, with their document ``frequencies``. Both lists are empty unless
    at least ``min_percent`` of the set is shared. A token is a 56-bit fingerprint, or wider for a large corpus.
    """
    use_small_batches(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    )
    text_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = max(
        text_bytes / _BUCKET_TEXT_BYTES,
        2 * get_task_count(texts.sparkSession),
        _MIN_BUCKETS,
    )
    counter = _ShingleCounter(
        width, min_percent, chunk_shingles, bucket_bits=math.ceil(math.log2(n_buckets))
    )
    # Sort so that a retried task produces the same chunks, regardless of input row order.
    messages = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        counter.ask, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    responses = messages.groupBy("bucket").applyInArrow(
        lambda table: counter.count(table), from_arrow_schema(_RESPONSE_SCHEMA)
    )
    return responses.groupBy("chunk").applyInArrow(
        lambda table: counter.assemble(table), from_arrow_schema(_SHINGLE_SET_SCHEMA)
    )


@dataclass(frozen=True)
class _ShingleCounter:
    width: int
    min_percent: int
    chunk_shingles: int
    bucket_bits: int

    @property
    def _rest_bits(self) -> int:
        return min(64 - _DOC_INDEX_BITS, 63 - self.bucket_bits)

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split a partition's documents into chunks and emit each chunk's messages."""
        chunk_id = TaskContext.get().partitionId() << _CHUNK_BITS
        doc_ids = []
        token_sets = []
        n_buffered = 0
        for doc_id, tokens in self._token_sets(batches):
            doc_ids.append(doc_id)
            token_sets.append(tokens)
            n_buffered += len(tokens)
            if n_buffered >= self.chunk_shingles or len(doc_ids) > _DOC_INDEX_MASK:
                yield from self._messages(chunk_id, doc_ids, token_sets)
                chunk_id = chunk_id + 1
                doc_ids = []
                token_sets = []
                n_buffered = 0
        if doc_ids:
            yield from self._messages(chunk_id, doc_ids, token_sets)

    def count(self, messages: pa.Table) -> pa.Table:
        """Sum one bucket's counts per shingle and keep entries with a total above one. Chunk manifests pass through."""
        if messages["bucket"][0].as_py() < 0:
            return messages.cast(_RESPONSE_SCHEMA)
        entries = _flatten_to_numpy(messages["entries"])
        row_indices = pc.list_parent_indices(messages["entries"]).to_numpy()
        group_ids = np.unique(entries >> _DOC_INDEX_BITS, return_inverse=True)[1]
        totals = np.bincount(group_ids, _flatten_to_numpy(messages["counts"])).astype(
            np.int64
        )[group_ids]
        is_shared = totals > 1
        offsets = row_indices[is_shared].searchsorted(np.arange(len(messages) + 1))
        return _build_message_table(
            _RESPONSE_SCHEMA,
            messages["bucket"],
            messages["chunk"],
            offsets,
            entries[is_shared],
            totals[is_shared],
        )

    def assemble(self, responses: pa.Table) -> pa.Table:
        """Convert one chunk's responses into one row per document."""
        manifest = responses["roster"].drop_null()[0]
        doc_ids, sizes, digests = manifest["documents"].values.flatten()
        entries, frequencies = _flatten_to_numpy(
            responses["entries"]
        ), _flatten_to_numpy(responses["counts"])
        buckets = (
            responses["bucket"]
            .take(pc.list_parent_indices(responses["entries"]))
            .to_numpy()
        )
        tokens = buckets << self._rest_bits | (entries >> _DOC_INDEX_BITS) & (
            (1 << self._rest_bits) - 1
        )

        token_order = tokens.argsort()
        duplicate_indices = token_order[
            tokens[token_order].searchsorted(manifest["tokens"].values.to_numpy())
        ]
        doc_indices = np.append(
            entries & _DOC_INDEX_MASK, manifest["holders"].values.to_numpy()
        )
        tokens, frequencies = np.append(tokens, tokens[duplicate_indices]), np.append(
            frequencies, frequencies[duplicate_indices]
        )

        meets_threshold = (
            100 * np.bincount(doc_indices, minlength=len(doc_ids))
            >= self.min_percent * sizes.to_numpy()
        )
        selected = np.flatnonzero(meets_threshold[doc_indices])
        selected = selected[
            np.lexsort((tokens[selected], frequencies[selected], doc_indices[selected]))
        ]
        offsets = doc_indices[selected].searchsorted(np.arange(len(doc_ids) + 1))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values[selected])
            for values in (tokens, frequencies)
        ]
        serials = responses["chunk"][0].as_py() << _DOC_INDEX_BITS | np.arange(
            len(doc_ids)
        )
        return pa.table(
            [serials, doc_ids, sizes, digests, *list_arrays], schema=_SHINGLE_SET_SCHEMA
        )

    def _token_sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        unused_bits = 64 - self.bucket_bits - self._rest_bits
        for batch in slice_batches_by_size(batches, "text"):
            words = TokenizedTexts(batch["text"], WHITESPACE_SPLIT_TABLE)
            for doc_id, start, stop in zip(
                batch["doc_id"].to_pylist(),
                words.first[:-1],
                words.first[1:],
                strict=True,
            ):
                hashes = words.shingles(
                    max(min(self.width, stop - start), 1), start, stop
                )
                tokens = np.sort((hashes >> unused_bits).view(np.int64))
                yield doc_id, tokens[_run_start_mask(tokens)]

    def _messages(
        self, chunk_id: int, doc_ids: list[int | None], token_sets: list[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        sizes, tokens = [len(tokens) for tokens in token_sets], np.concatenate(
            token_sets
        )
        token_order = tokens.argsort()
        tokens, doc_indices = (
            tokens[token_order],
            np.repeat(np.arange(len(doc_ids), dtype=np.int32), sizes)[token_order],
        )
        is_first = _run_start_mask(tokens)
        documents = list(
            zip(doc_ids, sizes, map(xxhash.xxh3_128_digest, token_sets), strict=True)
        )
        manifest = {
            "documents": documents,
            "tokens": tokens[~is_first],
            "holders": doc_indices[~is_first],
        }
        yield pa.RecordBatch.from_pylist(
            [{"bucket": ~chunk_id, "chunk": chunk_id, "roster": manifest}],
            _MESSAGE_SCHEMA,
        )

        counts = np.diff(np.flatnonzero(is_first), append=len(tokens)).astype(np.int32)
        buckets, remainders = np.divmod(tokens[is_first], 1 << self._rest_bits)
        bucket_starts = np.flatnonzero(_run_start_mask(buckets))
        offsets = np.append(bucket_starts, len(remainders))
        entries = remainders << _DOC_INDEX_BITS | doc_indices[is_first]
        yield from _build_message_table(
            _MESSAGE_SCHEMA,
            buckets[bucket_starts],
            np.full(len(bucket_starts), chunk_id),
            offsets,
            entries,
            counts,
        ).to_batches()


def _build_message_table(
    schema: pa.Schema,
    buckets,
    chunk_ids,
    offsets: np.ndarray,
    entries: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    list_arrays = [
        pa.ListArray.from_arrays(offsets, values) for values in (entries, counts)
    ]
    table = pa.table(
        [
            buckets,
            chunk_ids,
            *list_arrays,
            pa.nulls(len(buckets), _CHUNK_MANIFEST_TYPE),
        ],
        schema=schema,
    )
    return table.filter(np.diff(offsets) > 0)


def _flatten_to_numpy(list_array: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy()


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask
