"""Jobs that run the corpus operators with production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastelab.llm import warc
from tastelab.llm.chat_rotation import rotate_perspectives
from tastelab.llm.decontamination import find_contamination
from tastelab.llm.embedding_dedup import find_near_duplicates
from tastelab.llm.jaccard_join import near_duplicate_groups
from tastelab.llm.language_id import fit_language_model, identify_languages
from tastelab.llm.main_text import extract_main_text
from tastelab.llm.mixing import WILDCARD, Mixture, MixtureConfig
from tastelab.llm.tables import read_corpus_table
from tastelab.llm.tokenizing import Vocabulary
from tastelab.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rules_df
from tastelab.session import ensure_parallelism
from tastelab.sources.storage import resolve_output_folder

TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"

# URL filter rules as (verdict, host, path) tuples.
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Training mixture: 80% of the corpus, with curated sources and non-English languages upweighted.
RECIPE = MixtureConfig(
    domains={
        "src1": "books",
        "src2": "books",
        "src3": "news",
        "src4": "news",
        "src5": "news",
        "src6": "news",
    },
    weights={
        ("web",): 0.65,
        ("news",): 0.2,
        ("books",): 0.15,
        (WILDCARD, "en"): 3.0,
        ("web", WILDCARD, "src0"): 4.0,
    },
    corpus_share=0.8,
    max_epochs=2,
    seed=42,
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing markup and boilerplate such as menus, notices and ads."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, with duplicate payloads as revisit records, and read back the record metadata."""
    files = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        resolve_output_folder(spark, out_dir, "warc"),
    )
    pages = warc.resolve_archived_pages(warc.read_archives(files, payloads=False))
    return pages.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    urls = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(urls, create_rules_df(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def mixture_draws(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per document draw in the training mixture, with its leaf, epoch and token offset."""
    return training_mixture(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).draws()


def training_mixture(documents: DataFrame, tokenizer_dir: str | None = None) -> Mixture:
    """Build the training mixture defined by ``RECIPE``, counting tokens with ``TOKENIZER_FILE``."""
    token_count = Vocabulary.load(TOKENIZER_FILE, tokenizer_dir).count_tokens(
        documents.sparkSession, "text"
    )
    return Mixture(ensure_parallelism(documents), token_count, RECIPE)


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.98
) -> DataFrame:
    """Every embedding's near duplicates within its label, its group, and whether it is the one to keep."""
    result = find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )
    return result.vectors.withColumn("audited_recall", F.lit(result.recall))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, using a model trained without the 25% ``held_out`` split."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out()
    )
    predictions = identify_languages(
        ensure_parallelism(documents.drop("lang")),
        fit_language_model(documents.filter("NOT held_out")),
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "runner_up", "ambiguous"
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant's training spans."""
    return rotate_perspectives(
        read_corpus_table(spark, data_dir, "conversations")
    ).drop("messages")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def text_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, min_percent: int = 85
) -> DataFrame:
    """Every document's group of near duplicates, by exact Jaccard similarity of word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words, min_percent
    )


def _is_held_out() -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4)
        .eqNullSafe(2)
        .alias("held_out")
    )
