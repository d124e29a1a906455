"""Incrementally maintained token totals by source, language and tokenizer version.

The ledger stores per-document counts and their totals. Each batch tokenizes only its own documents. The stored
counts of replaced or deleted documents become negative deltas, the counts of upserted documents become positive
deltas, and the net change is added to the totals.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelab.llm.tables import materialize
from tastelab.llm.tokenizing import Vocabulary
from tastelab.operators.ranking import top_k_per_group
from tastelab.sources.storage import scratch_scope
from tastelab.sources.versioned import VersionedTable, hash_bucket_expr

_MEASURES = ("n_docs", "n_tokens", "n_bytes")
_GROUP_KEY_TYPE = "struct<source: string, lang: string, tokenizer: string>"


@dataclass(frozen=True)
class TokenLedger:
    """A token count ledger stored in ``folder``. Supports only one writer at a time.

    Per-document counts are hash-partitioned by id into ``buckets`` partitions; a batch reads only those it affects.
    """

    spark: SparkSession
    folder: str
    buckets: int = 16

    def totals(self) -> DataFrame:
        """Return ``n_docs``, ``n_tokens`` and ``n_bytes`` per non-empty (``source``, ``lang``, ``tokenizer``) group."""
        return self._totals.read().filter("n_docs > 0").select("group.*", *_MEASURES)

    def counts(self) -> DataFrame:
        """Return ``n_tokens`` and ``n_bytes`` for each current document and each ``tokenizer`` applied to it."""
        return _explode_token_counts(self._documents.read())

    def apply(
        self,
        batch_id: int,
        vocabularies: Sequence[Vocabulary],
        upserts_df: DataFrame,
        deletes_df: DataFrame | None = None,
    ) -> bool:
        """Apply a batch of changes idempotently. Return True if it was new, or False if it was already committed.

        ``upserts_df`` holds new or updated documents: ``doc_id``, ``text``, ``source`` and ``lang``; other columns are
        ignored. An update replaces all of a document's previous counts with those computed from ``vocabularies``.
        ``deletes_df`` needs only ``doc_id``. Deletes override upserts in the same batch, and unknown ids are ignored.

        Null text has zero tokens, and a null source or language forms its own group. Rows are deduplicated by id,
        keeping the longest text and breaking ties by ascending source and language. Rows with a null id are skipped
        because they could not be updated later. Empty batches are committed like any other.

        Batch ids must be increasing. A failed batch must be retried before the next one is applied.
        """
        committed_batches = self._documents.versions()
        if batch_id in committed_batches:
            return False
        last_committed = max(committed_batches, default=-1)
        last_started = self._totals.version()
        if batch_id <= last_committed or last_started not in (last_committed, batch_id):
            raise ValueError(
                f"Batch {batch_id} is out of order: {last_committed} is booked and {last_started} was begun."
            )
        with scratch_scope(self.spark):
            self._book(
                batch_id, materialize(self._count(upserts_df, vocabularies)), deletes_df
            )
        return True

    def _book(
        self, batch_id: int, counts_df: DataFrame, deletes_df: DataFrame | None
    ) -> None:
        deleted_ids_df = (
            counts_df.limit(0) if deletes_df is None else deletes_df
        ).selectExpr("bigint(doc_id)")
        deleted_ids_df = materialize(deleted_ids_df.dropna().distinct())
        upserts_df = counts_df.join(deleted_ids_df, "doc_id", "left_anti")
        previous_df = self._documents.lookup(
            counts_df.select("doc_id").union(deleted_ids_df)
        )
        deltas_df = materialize(
            _sum_by_group(
                _signed_deltas(upserts_df, 1).union(_signed_deltas(previous_df, -1))
            )
        )
        # Commit the totals first: until the documents are committed, a retry computes the same deltas.
        self._totals.commit(
            _sum_by_group(deltas_df.unionByName(self._totals.lookup(deltas_df))),
            batch_id,
        )
        self._documents.commit(upserts_df, batch_id, removed=deleted_ids_df)

    @property
    def _documents(self) -> VersionedTable:
        schema = "doc_id bigint, source string, lang string, n_bytes bigint, tokens map<string, bigint>"
        partition = hash_bucket_expr(self.buckets, "doc_id")
        return VersionedTable(
            self.spark,
            f"{self.folder}/documents",
            ("doc_id",),
            schema=schema,
            partition=partition,
        )

    @property
    def _totals(self) -> VersionedTable:
        schema = (
            f"group {_GROUP_KEY_TYPE}, n_docs bigint, n_tokens bigint, n_bytes bigint"
        )
        return VersionedTable(
            self.spark, f"{self.folder}/totals", ("group",), schema=schema
        )

    def _count(
        self, documents_df: DataFrame, vocabularies: Sequence[Vocabulary]
    ) -> DataFrame:
        count_cols = {
            vocabulary.version: vocabulary.count_tokens(self.spark, "text")
            for vocabulary in vocabularies
        }
        tokens_map = F.create_map(
            *(
                col
                for version, count in count_cols.items()
                for col in (F.lit(version), count)
            )
        )
        counts_df = documents_df.filter("doc_id IS NOT NULL").select(
            *map(F.expr, ("bigint(doc_id)", "string(source)", "string(lang)")),
            F.coalesce(F.octet_length("text"), F.lit(0))
            .cast("bigint")
            .alias("n_bytes"),
            tokens_map.cast("map<string, bigint>").alias("tokens"),
        )
        dedup_order = [F.desc("n_bytes"), "source", "lang", F.map_values("tokens")]
        return top_k_per_group(counts_df, ["doc_id"], dedup_order, 1).drop("rank")


def _explode_token_counts(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        "doc_id",
        "source",
        "lang",
        F.explode("tokens").alias("tokenizer", "n_tokens"),
        "n_bytes",
    )


def _signed_deltas(documents_df: DataFrame, sign: int) -> DataFrame:
    counts_df = _explode_token_counts(documents_df).withColumn("n_docs", F.lit(1))
    group_key = (
        F.struct("source", "lang", "tokenizer").cast(_GROUP_KEY_TYPE).alias("group")
    )
    return counts_df.select(
        group_key, *((F.col(name) * sign).alias(name) for name in _MEASURES)
    )


def _sum_by_group(df: DataFrame) -> DataFrame:
    return df.groupBy("group").agg(*(F.sum(name).alias(name) for name in _MEASURES))
