"""From raw documents to a training mix: identify languages, drop near duplicates and benchmark leaks, then mix."""

from pyspark.sql import DataFrame, SparkSession

from tastelab.llm.decontamination import drop_contaminated
from tastelab.llm.jaccard_join import drop_near_duplicates
from tastelab.llm.jobs import training_mixture
from tastelab.llm.language_id import fit_language_model, filter_identified_languages
from tastelab.llm.tables import read_corpus_table
from tastelab.sources.storage import resolve_output_folder, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents, relabel all documents, and drop unidentified ones."""
    return filter_identified_languages(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with an item of the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target weights, returning one row per document and sampled ``epoch``."""
    return training_mixture(docs).documents()


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written under ``out_dir`` and read by the next stage. A stage's temporary tables are
    deleted as soon as its output is written.
    """
    out_dir = resolve_output_folder(spark, out_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}.parquet")
        docs = read_corpus_table(spark, out_dir, name)
    return docs
