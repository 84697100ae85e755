"""Exact token counts, including for documents too long to encode in a single call.

Long documents are split into overlapping chunks that are encoded independently, with offsets.
Tokens near a chunk boundary may be wrong, so adjacent chunks are spliced inside their overlap, at a
point where both start a new word with the same token. This splice point is provably stable. The
left chunk is correct up to it, because it is correct from its previous splice point and the
tokenizer's lookahead does not reach the end of the chunk. The right chunk is correct from it
onward, because the tokenizer carries no state across words. If an overlap has no splice point, the
document is retried with a larger overlap.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    every,
    lead,
    map_keys,
    monotonically_increasing_id,
    octet_length,
    when,
)

from rimcast.llm.documents import sanitize_text, checkpoint_and_cleanup
from rimcast.llm.shared import WorkerLocal
from rimcast.llm.vocabulary import Vocabulary, load_vocabulary
from rimcast.llm.words import Batches, split_batches

# Safety margin in characters, longer than any tokenizer's lookahead or any special token.
EDGE_CHARS = 64
OVERLAP_GROWTH_FACTOR = 8
_SPLICE_POINTS_TYPE = pa.map_(pa.int64(), pa.int64())


def count_tokens(
    docs: DataFrame,
    vocabulary_file: str,
    chunk_chars: int = 1 << 15,
    overlap: int = 256,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens, n_chunks)`` for every row of ``docs``.

    The count matches the tokenizer library's for the full text, without added special tokens.
    Texts over ``chunk_chars`` bytes are split into chunks of that many characters, plus ``overlap``
    on each side; neither setting affects the count. A text that is one very long word ends up as a
    single chunk. Null texts are treated as empty. Rows are counted independently, so ids may be
    null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if overlap <= EDGE_CHARS:
        raise ValueError(f"The overlap must be more than {EDGE_CHARS} characters.")
    vocabulary = load_vocabulary(docs.sparkSession, vocabulary_file)
    texts = docs.select(col("doc_id").cast("long").alias("doc_id"), sanitize_text())
    is_long = octet_length("text") > chunk_chars
    count_dfs = [_count_unchunked(texts.filter(~is_long), vocabulary)]
    pending = checkpoint_and_cleanup(
        texts.filter(is_long).withColumn("row", monotonically_increasing_id())
    )
    while not pending.isEmpty():
        chunks = _split_into_chunks(pending, max(chunk_chars, 2 * overlap), overlap)
        merged = checkpoint_and_cleanup(
            _merge_chunk_counts(
                _encode_chunks(chunks.hint("rebalance"), vocabulary, overlap)
            )
        )
        count_dfs.append(merged.filter("aligned").drop("row", "aligned"))
        pending = pending.join(merged.filter("NOT aligned"), "row", "left_semi")
        overlap *= OVERLAP_GROWTH_FACTOR
    return reduce(DataFrame.unionByName, count_dfs)


def _count_unchunked(
    texts: DataFrame, vocabulary: WorkerLocal[Vocabulary]
) -> DataFrame:
    def count_batch_tokens(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            _, bounds = vocabulary.get().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": np.diff(bounds),
                    "n_chunks": np.ones(len(batch), np.int64),
                }
            )

    return texts.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long, n_chunks long"
    )


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split each text into chunks. Adjacent chunks share exactly ``2 * overlap`` characters."""

    def split_texts(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            chunks = [
                (
                    row_index,
                    chunk_index,
                    text[max(start - overlap, 0) : start + stride + overlap],
                )
                for row_index, text in enumerate(batch["text"].to_pylist())
                for chunk_index, start in enumerate(
                    range(0, max(len(text) - overlap, 1), stride)
                )
            ]
            row_indices, chunk_indices, chunk_texts = map(pa.array, zip(*chunks))
            doc_metadata = batch.drop_columns("text").take(row_indices)
            yield doc_metadata.append_column("number", chunk_indices).append_column(
                "text", chunk_texts
            )

    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    return texts.select("row", "doc_id", n_bytes, "text").mapInArrow(
        split_texts, "row long, doc_id long, n_bytes long, number long, text string"
    )


def _encode_chunks(
    chunks: DataFrame, vocabulary: WorkerLocal[Vocabulary], overlap: int
) -> DataFrame:
    """Return each chunk's token count and the candidate splice points in its two overlaps.

    Each splice point is keyed by its offset in the overlap packed with its token id, and maps to
    the number of preceding tokens in the chunk.
    """

    def encode_chunk(text: str) -> tuple[int, list, list]:
        token_ids, token_indices, offsets = vocabulary.get().word_starts(text)

        def find_splice_points(overlap_start: int) -> list[tuple[int, int]]:
            rel_offsets = offsets - overlap_start
            is_safe = (rel_offsets >= EDGE_CHARS) & (
                rel_offsets <= 2 * overlap - EDGE_CHARS
            )
            entries = zip(
                (rel_offsets << 32 | token_ids[token_indices])[is_safe].tolist(),
                token_indices[is_safe].tolist(),
            )
            return list(dict(entries).items())

        return (
            len(token_ids),
            find_splice_points(0),
            find_splice_points(len(text) - 2 * overlap),
        )

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            n_tokens, heads, tails = zip(*map(encode_chunk, batch["text"].to_pylist()))
            yield (
                batch.drop_columns("text")
                .append_column("n_tokens", pa.array(n_tokens))
                .append_column("head", pa.array(heads, _SPLICE_POINTS_TYPE))
                .append_column("tail", pa.array(tails, _SPLICE_POINTS_TYPE))
            )

    added_fields = "n_tokens long, head map<long, long>, tail map<long, long>"
    return chunks.mapInArrow(
        encode_batches, f"{chunks.drop('text').schema.toDDL()}, {added_fields}"
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum the chunk token counts for each document without double-counting overlaps."""
    chunk_window = Window.partitionBy("row").orderBy("number")
    tail = col("tail")
    next_head = col("next_head")
    splice_point = array_min(array_intersect(map_keys(tail), map_keys(next_head)))
    tokens_before_next = tail[splice_point] - next_head[splice_point]
    net_tokens = when(next_head.isNull(), col("n_tokens")).otherwise(tokens_before_next)
    return (
        chunks.withColumn("next_head", lead("head").over(chunk_window))
        .withColumn("share", net_tokens)
        .groupBy("row", "doc_id", "n_bytes")
        .agg(
            F.sum("share").alias("n_tokens"),
            count("*").alias("n_chunks"),
            every(col("share").isNotNull()).alias("aligned"),
        )
    )
