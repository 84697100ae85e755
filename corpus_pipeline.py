"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes the session, the previous stage's output and the input table directory. All but the
last preserve the input columns. The first stage drops null and empty texts, and the second removes
duplicate rows. Rows with a null id, language or source are processed like any other.
"""

from pyspark.sql import DataFrame, SparkSession

from rimcast.llm import queries
from rimcast.llm.decontamination import drop_contaminated
from rimcast.llm.documents import checkpoint_and_cleanup
from rimcast.llm.mixing import mix_sources
from rimcast.llm.quality import drop_low_quality
from rimcast.llm.simhash import drop_near_duplicates
from rimcast.sources.inputs import spread


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(spread(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. A document may be repeated or dropped."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS, max_epochs=queries.MAX_EPOCHS)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files, and return their index."""
    return queries.write_and_index_tokens(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing after each stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir))
    return docs
