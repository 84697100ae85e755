"""Extract the main text of web pages by classifying blocks with a conditional random field.

A page is a sequence of leaf blocks, each with features from its text and its ancestors' tags and
names. The model learns from labelled pages which blocks are main text, and that adjacent blocks in
a container usually share a label. It has a few hundred weights, so extraction needs no shuffle.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, broadcast, xxhash64

from rimcast.llm.crf import LinearChainCRF, TrainingExample, fit_crf
from rimcast.llm.documents import sanitize_text
from rimcast.llm.html_blocks import Block, extract_leaf_blocks
from rimcast.llm.page_layouts import generate_layout_examples
from rimcast.llm.words import Batches, split_batches

# For training, longer pages are split into sequences of this many blocks.
BLOCKS_PER_SEQUENCE = 48
_EXAMPLE_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "linked": pa.list_(pa.bool_()),
        "labels": pa.list_(pa.bool_()),
    }
)


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row of ``(page_id, url, html)``.

    The text consists of the blocks classified as main text, in page order, one per line.
    Scripts, styles, comments and hidden elements are skipped. Null or empty HTML, or a page
    without an article, yields an empty string. Pages of any length are parsed in full, even with
    mismatched tags. Rows are processed independently, so ids and URLs may be null or duplicated.
    Other columns are ignored, and empty input returns no rows.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            texts = [
                extract_page_text(html, model) for html in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, pa.string()))

    sanitized_pages = pages.select(
        "page_id", "url", sanitize_text("html").alias("text")
    )
    return sanitized_pages.mapInArrow(extract_batches, sanitized_pages.schema)


def extract_page_text(html: str, model: LinearChainCRF) -> str:
    """Extract the main text of a single page."""
    blocks = extract_leaf_blocks(html)
    labels = model.decode(*_get_crf_inputs(blocks))
    return "\n".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def label_by_landmarks(pages: DataFrame, max_pages: int = 200) -> DataFrame:
    """Sample ``max_pages`` pages by hash and return ``(html, labels)`` for those with landmarks.

    Blocks inside an ``article`` or ``main`` element and outside any menu, advert or other
    boilerplate are labelled as main text. These weak labels adapt the model to the crawl.
    """
    hashed_pages = pages.select(xxhash64("html").alias("draw"), sanitize_text("html"))
    sampled_hashes = (
        hashed_pages.select("draw").distinct().orderBy("draw").limit(max_pages)
    )

    def label_batches(batches: Batches) -> Batches:
        for batch in batches:
            labels = [
                [
                    block.in_article and not block.in_furniture
                    for block in extract_leaf_blocks(html)
                ]
                for html in batch["html"].to_pylist()
            ]
            labels = pa.array(labels, pa.list_(pa.bool_()))
            yield pa.record_batch({"html": batch["html"], "labels": labels})

    sampled_pages = hashed_pages.join(
        broadcast(sampled_hashes), "draw", "left_semi"
    ).distinct()
    labelled_pages = sampled_pages.mapInArrow(
        label_batches, "html string, labels array<boolean>"
    )
    return labelled_pages.filter(array_contains("labels", True))


def train_extractor(
    labelled_pages: DataFrame, max_sequences: int = 2000, n_layout_pages: int = 300
) -> LinearChainCRF:
    """Fit a model to ``(html, labels)``, with one label per block from ``extract_leaf_blocks``.

    Up to ``max_sequences`` sequences are sampled by hash and collected to the driver. They are
    combined with ``n_layout_pages`` synthetic pages in common layouts, so even empty input yields
    a usable model. Rows with nulls or the wrong number of labels are skipped.
    """

    def generate_sequences(batches: Batches) -> Batches:
        for batch in batches:
            pages = zip(batch["html"].to_pylist(), batch["labels"].to_pylist())
            records = [
                sequence._asdict()
                for page in pages
                for sequence in _build_training_sequences(*page)
            ]
            yield pa.RecordBatch.from_pylist(records, _EXAMPLE_SCHEMA)

    schema = (
        "features array<array<string>>, linked array<boolean>, labels array<boolean>"
    )
    sequences = labelled_pages.select(sanitize_text("html"), "labels").mapInArrow(
        generate_sequences, schema
    )
    examples = [
        TrainingExample(*row)
        for row in sequences.orderBy(F.hash(*sequences.columns)).take(max_sequences)
    ]
    examples += [
        sequence
        for page in generate_layout_examples(n_layout_pages)
        for sequence in _build_training_sequences(*page)
    ]
    return fit_crf(examples)


def _get_crf_inputs(blocks: list[Block]) -> tuple[list[list[str]], list[bool]]:
    return [block.features for block in blocks], [
        block.follows_sibling for block in blocks
    ]


def _build_training_sequences(
    html: str, labels: list[bool] | None
) -> list[TrainingExample]:
    blocks = extract_leaf_blocks(html)
    if labels is None or None in labels or len(labels) != len(blocks):
        return []
    spans = (
        slice(start, start + BLOCKS_PER_SEQUENCE)
        for start in range(0, len(blocks), BLOCKS_PER_SEQUENCE)
    )
    return [
        TrainingExample(*_get_crf_inputs(blocks[span]), labels[span]) for span in spans
    ]
