"""Document row keys and checkpointing helpers for long-running jobs.

Ids may be null or duplicated, so operators identify a row by a composite ``key`` of its id and a
hash of its text. Rows with equal keys are treated as one document and get the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from rimcast.sources.scratch import materialize

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
KEY_FIELD = f"key {KEY_TYPE}"
_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is held off-heap and again in Python, and neither releases that memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def row_key() -> Column:
    """Build the row key. It is a struct, so equality holds even when the id is null."""
    fields = col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias(
        "text_hash"
    )
    return struct(*fields).alias("key")


def key_order() -> Column:
    """Build a sort key that orders rows by id, with nulls last."""
    return struct(col("key.doc_id").isNull().alias("unnamed"), "key")


def sanitize_text(column: str = "text") -> Column:
    """Make text safe for Python: replace null with an empty string and bad UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias(column)


def to_keyed_text(docs: DataFrame) -> DataFrame:
    """Return ``(key, text)`` for every row."""
    return docs.select(row_key(), sanitize_text())


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``, nesting the input columns in ``row`` to avoid name collisions."""
    # Match the stored key type exactly so rows grouped by key can join without another shuffle.
    return docs.select(row_key().cast(KEY_TYPE).alias("key"), struct("*").alias("row"))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow table that grows with the corpus.

    Each task builds a hash table from its partition and streams the documents against it. This
    avoids sorting the text, and stops Spark from broadcasting the table just because its
    compressed files look small.
    """
    return df.hint("shuffle_hash")


def exclude_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys`` on ``key`` and return the remaining rows unchanged."""
    return pack_rows(docs).join(keys, "key", "left_anti").select("row.*")


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and delete its upstream shuffle files.

    The shuffle files are no longer needed, but Spark would keep them until a later garbage
    collection. Deleting them limits disk usage to the largest step instead of the sum of all steps.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _CHECKPOINT_CONF}
    try:
        for name, value in _CHECKPOINT_CONF.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)
