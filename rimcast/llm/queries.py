"""Queries that run each operator with its production settings on a directory of tables.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``benchmark.parquet``
(item_id, text) and ``pages.parquet`` (page_id, url, html).
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from rimcast.llm import (
    decontamination,
    extraction,
    language,
    line_dedup,
    mixing,
    quality,
    simhash,
    substrings,
    token_counts,
    token_files,
)
from rimcast.sources.inputs import spread
from rimcast.sources.scratch import new_scratch_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
REPEAT_WORDS = 13
SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
COUNTING_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
OUTPUT_VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2

# DuckDB equivalent of ``substring_dedup``, run against a view named documents.
REPEATED_WINDOWS_SQL = (files(__package__) / "sql/repeated_windows.sql").read_text(
    encoding="utf-8"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder`` without enforcing a schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or re-parameterised."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return decontamination.detect_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )


def line_chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_chunks(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest ID among its near duplicates."""
    docs = spread(read_table(spark, data_dir, "documents"))
    groups = simhash.find_near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates and a digest of the remainder."""
    docs = spread(read_table(spark, data_dir, "documents"))
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return substrings.remove_repeats(docs, REPEAT_WORDS).select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.build_mixing_plan(docs, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS).select(
        "document.key.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies") * col("repeats")).alias("taken"),
        "document.source",
        "repeats",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    docs = spread(read_table(spark, data_dir, "documents"))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = token_counts.count_tokens(docs, COUNTING_VOCABULARY)
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def fertility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return quality.assess_quality(spread(read_table(spark, data_dir, "documents")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on a subset of the same pages."""
    pages = read_table(spark, data_dir, "pages")
    model = extraction.train_extractor(extraction.label_by_landmarks(pages))
    texts = extraction.extract_main_text(spread(pages), model)
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    model = language.train_language_model(docs.filter(~held_out))
    return language.identify_languages(spread(docs), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and return the index read back from those files."""
    return write_and_index_tokens(read_table(spark, data_dir, "documents"), output_dir)


def write_and_index_tokens(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write token files, by default to the shared checkpoint directory, and return their index."""
    output_path = output_dir or new_scratch_path(docs.sparkSession)
    token_files.write_token_files(docs, output_path, OUTPUT_VOCABULARY, EOS_TOKEN_ID)
    return token_files.read_token_files(docs.sparkSession, output_path)
