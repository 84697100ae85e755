"""Helpers for building small test corpora. All texts are synthetic."""

import os
import re
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    """key row spans hash count fingerprint document repeats size quality reason n_words
    start number origin draw keeper""".split()
)
SYLLABLES = "an ble ed en er es ha he in ing ly nd on or ou re st th ti tion".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = Random(str(seed))
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def make_corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a corpus from full or partial ``(doc_id, text, lang, source)``, plus extra columns."""
    defaults = {"lang": "en", "source": "web"}
    table = pa.Table.from_pylist(
        [defaults | dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows],
        DOCUMENT_SCHEMA,
    )
    docs = spark.createDataFrame(table).repartition(partitions)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, duplicate rows and ids."""
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\r\n\x0b\x0c ", "en", None),
        (9004, generate_text("long", 30_000), "en", "books"),
        (9005, generate_text("twice", 40), "en", "web"),
        (9005, generate_text("twice", 40), "en", "web"),
        (9006, generate_text("one id", 40), "en", "web"),
        (9006, generate_text("two texts", 40), None, None),
        (None, generate_text("no id", 40), "en", "web"),
        (None, generate_text("twice", 40), "en", "web"),
        (None, None, None, None),
        (-7, "Ünïcode\xa0İ ß 中文 😀\0 x y", "de", "web"),
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the selected columns as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
