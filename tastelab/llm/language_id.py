"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 bits. Each bit splits the languages into two classes and has its own naive
Bayes classifier over hashed byte n-grams. The predicted language is the one whose codeword has the lowest logistic
loss against the classifier margins, with each bit weighted by its training accuracy on that language (loss-weighted
decoding; Escalera, Pujol and Radeva 2010). Codewords are far apart in Hamming distance, so a few misclassified bits
do not change the prediction.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastelab.llm.tables import materialize, use_small_batches, with_struct_fields
from tastelab.operators.joins import skew_join
from tastelab.operators.ranking import top_k_per_group
from tastelab.session import register_pickle_by_value, ensure_parallelism

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
EXAMPLES_PER_LANGUAGE = 2_000

_FEATURE_HASH_BITS = 17
_NGRAM_BYTES = (2, 3, 4)
_CHUNK_BYTES = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
# Additive smoothing of n-gram probabilities, which bounds the log-odds of an n-gram unseen in one class.
_SMOOTHING = 1e-6
# N-grams overlap and repeat, so they are not independent evidence. A margin is their mean log-odds times a saturating
# factor that reaches half of _MAX_EVIDENCE at _HALF_EVIDENCE_NGRAMS, so a long bilingual text stays ambiguous.
_MAX_EVIDENCE = 4.0
_HALF_EVIDENCE_NGRAMS = 20
_MAX_EXHAUSTIVE_LANGUAGES = 6
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model: codewords (languages x bits), classifier log-odds (n-grams x bits) and per-language bit weights."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    log_odds: np.ndarray
    bit_weights: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's signed margin for each text, without truncating the text."""
        margins = np.zeros((len(texts), self.codewords.shape[1]))
        for row, text in enumerate(texts):
            n_ngrams = 0
            for features in _hash_ngrams(text.as_py()):
                margins[row] += np.ones(len(features), np.float32) @ self.log_odds.take(
                    features, axis=0
                )
                n_ngrams += len(features)
            margins[row] *= _MAX_EVIDENCE / (n_ngrams + _HALF_EVIDENCE_NGRAMS)
        return margins

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to normalized language scores using a softmax over the negated weighted codeword losses."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.bit_weights * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        # Scale by 2 because any two codewords differ in about half of their bits.
        scores = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return scores / scores.sum(axis=1, keepdims=True)


def make_codewords(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for a small number of languages, otherwise the best separated of 200 random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 0))
        return np.where(splits >> np.arange(n_languages)[:, None] & 1, 1, -1)
    rng = np.random.default_rng(n_languages)
    balanced_code = np.tile(
        np.resize([1, -1], n_languages)[:, None], math.ceil(10 * math.log2(n_languages))
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max()
    )


def fit_language_model(
    labeled_df: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, using at most ``examples_per_language`` distinct texts per language.

    Examples are sampled by text hash and are not truncated. Rows with no language or no letters are skipped, and empty
    input produces a model with no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    use_small_batches(labeled_df.sparkSession)
    valid_df = labeled_df.select(
        "lang", _valid_text().alias("text"), F.xxhash64("text").alias("lot")
    )
    valid_df = valid_df.filter(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    cutoffs = dict(
        _sampling_cutoffs(valid_df, examples_per_language)
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    languages = tuple(cutoffs)
    codewords = make_codewords(len(cutoffs))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            codewords,
            np.zeros((1 << _FEATURE_HASH_BITS, 0), np.float32),
            codewords,
        )

    indexed_df = valid_df.withColumn(
        "language", F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    )
    cutoff = F.get(F.lit(list(cutoffs.values())), F.col("language").cast("int"))
    examples = ensure_parallelism(
        materialize(
            indexed_df.filter(F.col("lot") <= cutoff)
            .select("language", "text")
            .distinct()
        )
    )
    profiles = np.zeros((len(languages), 1 << _FEATURE_HASH_BITS), np.float32)
    for language, features, counts in _ngram_counts(examples).toLocalIterator():
        profiles[language, features] = np.divide(counts, sum(counts))
    pos_mask, neg_mask = ((codewords == sign).astype(np.float32) for sign in (1, -1))
    pos_probs, neg_probs = (
        profiles.T @ (mask / mask.sum(axis=0)) + _SMOOTHING
        for mask in (pos_mask, neg_mask)
    )
    model = LanguageModel(
        languages, codewords, np.log(pos_probs / neg_probs), np.ones(codewords.shape)
    )
    return replace(model, bit_weights=_fit_bit_weights(examples, model))


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Classify the full ``text`` and add ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_score_gap``. Ties go to the
    language that sorts first. If the text is null or has no letters, or the model has no languages, the result is
    ``und`` with score 0 and is ambiguous. All rows and other columns are preserved, and existing columns with the
    output names are overwritten.
    """
    use_small_batches(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, LanguageModel(**broadcast_model.value), min_score_gap)

    # Mark the UDF nondeterministic so that filters on the prediction are not pushed down, which would run it twice.
    predict_udf = predict.asNondeterministic()
    return with_struct_fields(
        documents,
        predict_udf(_valid_text()),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def filter_identified_languages(
    documents: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Drop documents with an undetermined or ambiguous language, and set ``lang`` to the prediction for the rest."""
    predictions = identify_languages(
        documents.select(F.struct("*").alias("row"), "text"), model, min_score_gap
    )
    relabeled_row = F.col("row").withField("lang", F.col("lang_pred"))
    return (
        predictions.filter("NOT ambiguous")
        .select(relabeled_row.alias("row"))
        .select("row.*")
    )


def _valid_text() -> Column:
    return F.make_valid_utf8("text")


def _sampling_cutoffs(valid_df: DataFrame, wanted: int) -> DataFrame:
    """Return each language's sampling cutoff: the largest of its ``wanted`` smallest text hashes (``lot``).

    A prefilter limits the sort to about twice that many hashes per language.
    """
    hashes = materialize(valid_df.select("lang", "lot").distinct())
    with_counts = skew_join(hashes, hashes.groupBy("lang").count(), "lang")
    candidates = with_counts.filter(
        f"(lot / pow(2, 64) + 0.5) * count <= {2 * wanted + 100}"
    )
    return (
        top_k_per_group(candidates, ["lang"], ["lot"], wanted)
        .groupBy("lang")
        .agg(F.max("lot"))
    )


def _ngram_counts(examples: DataFrame) -> DataFrame:
    """Return one row per language with its hashed n-gram features and their counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                counts = np.zeros(1 << _FEATURE_HASH_BITS, np.int64)
                for text in batch["text"].filter(pc.equal(batch["language"], language)):
                    for features in _hash_ngrams(text.as_py()):
                        np.add.at(counts, features, 1)
                seen = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(seen)),
                        "feature": seen,
                        "n": counts[seen],
                    }
                )

    partial_counts = examples.mapInArrow(
        count_partition, "language bigint, feature bigint, n bigint"
    )
    totals = partial_counts.groupBy("language", "feature").agg(F.sum("n").alias("n"))
    per_language = totals.groupBy("language").agg(
        F.collect_list(F.struct("feature", "n")).alias("seen")
    )
    return per_language.select("language", "seen.feature", "seen.n")


def _fit_bit_weights(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    broadcast_model = examples.sparkSession.sparkContext.broadcast(vars(model))
    partial_counts = examples.mapInArrow(
        partial(_count_correct_bits, shared=broadcast_model), "cell bigint, n bigint"
    )
    correct_counts = np.ones(model.codewords.shape)
    for flat_index, count in partial_counts.groupBy("cell").agg(F.sum("n")).collect():
        correct_counts.flat[flat_index] += count
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _count_correct_bits(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    model = LanguageModel(**shared.value)
    correct_counts = np.zeros(model.codewords.shape, np.int64)
    for batch in batches:
        labels = batch["language"].to_numpy()
        np.add.at(
            correct_counts,
            labels,
            model.margins(batch["text"]) * model.codewords[labels] > 0,
        )
    yield pa.record_batch(
        {"cell": np.arange(correct_counts.size), "n": correct_counts.ravel()}
    )


def _hash_ngrams(text: str | None) -> Iterator[np.ndarray]:
    """Yield hashed byte n-grams in bounded chunks, after lowercasing and replacing ASCII non-letters with spaces."""
    normalized = (
        b" "
        + b" ".join((text or "").lower().encode().translate(_LETTERS_ONLY).split())
        + b" "
    )
    byte_windows = np.ndarray(
        len(normalized), "<u4", normalized + bytes(3), strides=(1,)
    )
    for start in range(0, len(normalized), _CHUNK_BYTES):
        chunk = byte_windows[start : start + _CHUNK_BYTES].copy()
        ngrams = [
            chunk[: max(len(normalized) - start - n + 1, 0)] & np.uint32(256**n - 1)
            for n in _NGRAM_BYTES
        ]
        yield np.concatenate(ngrams) * _HASH_MULTIPLIER >> (32 - _FEATURE_HASH_BITS)


def _predict(
    texts: pa.Array, model: LanguageModel, min_score_gap: float
) -> pa.StructArray:
    # Append two placeholder labels (undetermined and null) so that there is always a top prediction and a runner-up.
    labels = pa.array([*model.languages, UNDETERMINED, None], pa.string())
    scores = np.zeros((len(texts), len(labels)))
    if model.languages:
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        scores[:, :-2] = np.where(
            has_letter[:, None], model.decode(model.margins(texts)), -1
        )
        scores[has_letter, -2] = -1
    top_indices = np.argsort(-scores.round(12), axis=1, kind="stable")[:, :2]
    top_score, second_score = np.take_along_axis(scores, top_indices, axis=1).T
    is_ambiguous = (top_score - second_score < min_score_gap) | (top_score == 0)
    fields = [
        labels.take(top_indices[:, 0]),
        top_score,
        labels.take(top_indices[:, 1]),
        is_ambiguous,
    ]
    return pa.StructArray.from_arrays(
        fields, ["lang_pred", "score", "runner_up", "ambiguous"]
    )
