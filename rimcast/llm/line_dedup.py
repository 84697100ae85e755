"""Deduplicate blocks of lines across a corpus, using only built-in Spark functions.

Documents are split by content-defined chunking: a rolling hash runs over the line hashes, and a
chunk ends at each local minimum. Boundaries depend on nearby lines rather than on position, so a
block shared by many documents is chunked the same way in all of them. Unlike modulus-based
boundaries, local minima are never adjacent, so every chunk spans several lines.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rimcast.llm.documents import (
    hint_shuffle_hash,
    key_order,
    row_key,
    checkpoint_and_cleanup,
)
from rimcast.llm.words import WORD
from rimcast.operators.joins import lookup_join


def remove_repeated_chunks(
    docs: DataFrame, hash_lines: int = 2, min_lines: int = 2
) -> DataFrame:
    """Remove duplicate chunks of lines, keeping the first occurrence of each.

    Returns ``(doc_id, text, n_lines, n_removed_lines, n_removed_chunks)`` for each row of ``docs``.

    Byte-identical chunks are ordered by ``doc_id`` (nulls last, ties broken by text hash), then by
    position in the text. The rolling hash spans ``hash_lines`` lines. Chunks have at least
    ``min_lines`` lines and average about ``2 * min_lines - 1``. Texts shorter than ``min_lines``
    and whitespace-only chunks are never removed.

    Null texts stay null; null and empty texts both have zero lines. Rows with the same ID and text
    count as one document and get identical results. Texts are never truncated. Other columns are
    ignored, and empty input gives empty output.
    """
    if hash_lines < 1 or min_lines < 2:
        raise ValueError("The hash needs one line at least, and a chunk two.")
    texts = docs.select(row_key(), "text")
    duplicate_spans = _collect_spans_by_document(
        find_repeated_chunks(texts, hash_lines, min_lines)
    )
    spans = coalesce("spans", array())
    return texts.join(duplicate_spans, "key", "left").select(
        "key.doc_id",
        when(col("spans").isNull(), col("text"))
        .otherwise(
            _let(_split_lines(), lambda lines: _remove_line_spans(lines, col("spans")))
        )
        .alias("text"),
        when(col("text") != "", size(_split_lines()))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        aggregate(
            spans, lit(0).cast("long"), lambda total, span: total + span.n_lines
        ).alias("n_removed_lines"),
        size(spans).cast("long").alias("n_removed_chunks"),
    )


def find_repeated_chunks(
    texts: DataFrame, hash_lines: int, min_lines: int
) -> DataFrame:
    """Return ``(key, first, n_lines)`` for chunks of ``(key, text)`` that duplicate an earlier one.

    Candidates are selected by hash. Only those are then compared byte for byte, using an
    aggregation that combines copies of a frequent chunk before the shuffle.
    """
    chunk_array = _let(
        _split_lines(), lambda lines: _split_into_chunks(lines, hash_lines, min_lines)
    )
    chunks = checkpoint_and_cleanup(
        texts.select("key", inline(chunk_array)).filter("hash IS NOT NULL")
    )
    repeated_hashes = chunks.groupBy("hash").count().filter("count > 1")
    candidates = checkpoint_and_cleanup(
        lookup_join(chunks, repeated_hashes, "hash", "left_semi").drop("hash")
    )

    def add_span_text(lines: Column) -> Column:
        return transform(
            "spans", lambda span: span.withField("bytes", _get_span_text(lines, span))
        )

    first_occurrences = (
        texts.join(_collect_spans_by_document(candidates), "key")
        .select("key", inline(_let(_split_lines(), add_span_text)))
        .groupBy("bytes")
        .agg(F.min(key_order().withField("first", col("first"))).alias("earliest"))
        .select("earliest.key", "earliest.first")
    )
    return candidates.join(first_occurrences, ["key", "first"], "left_anti")


def _split_lines() -> Column:
    return split("text", "\n")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per array element."""
    return transform(array(value), body)[0]


def _get_span_text(lines: Column, span: Column) -> Column:
    return array_join(F.slice(lines, span["first"] + 1, span["n_lines"]), "\n")


def _split_into_chunks(lines: Column, hash_lines: int, min_lines: int) -> Column:
    """Return ``(first, n_lines, hash)`` per chunk, with a null hash if it must not be removed."""

    def hash_span(span: Column) -> Column:
        def add_hash(content: Column) -> Column:
            is_removable = (span["n_lines"] >= min_lines) & content.rlike(WORD)
            return span.withField("hash", when(is_removable, xxhash64(content)))

        return _let(_get_span_text(lines, span), add_hash)

    line_hashes = transform(lines, lambda line: xxhash64(line))
    rolling_hashes = _let(
        line_hashes, lambda values: _rolling_hashes(values, hash_lines)
    )
    boundaries = _let(rolling_hashes, lambda values: _local_minima(values, min_lines))
    return transform(
        _let(boundaries, lambda offsets: _spans_between(offsets, offsets, size(lines))),
        hash_span,
    )


def _rolling_hashes(hashes: Column, window_size: int) -> Column:
    """Compute the cyclic polynomial hash of the last ``window_size`` line hashes at each line."""

    def rotate_lagged_hash(index: Column, lag: int) -> Column:
        value = coalesce(get(hashes, index - lag), lit(0))
        return shiftleft(value, lag).bitwiseOR(shiftrightunsigned(value, 64 - lag))

    def hash_window(value: Column, index: Column) -> Column:
        for lag in range(1, window_size):
            value = value.bitwiseXOR(rotate_lagged_hash(index, lag))
        return value

    return transform(hashes, hash_window)


def _local_minima(rolling_hashes: Column, min_lines: int) -> Column:
    """Return boundary line offsets, at least ``min_lines`` from each other and from either end."""

    def get_boundary(value: Column, index: Column) -> Column:
        in_bounds = (index + 1 >= min_lines) & (
            index + min_lines < size(rolling_hashes)
        )
        offsets = [offset for offset in range(1 - min_lines, min_lines) if offset]
        comparisons = (
            value < get(rolling_hashes, index + offset) for offset in offsets
        )
        return when(reduce(and_, comparisons, in_bounds), index + 1)

    return F.filter(
        transform(rolling_hashes, get_boundary), lambda boundary: boundary.isNotNull()
    )


def _spans_between(ends: Column, starts: Column, n_lines: Column) -> Column:
    """Build line spans by pairing ``[0, *starts]`` with ``[*ends, n_lines]``."""
    return zip_with(
        concat(array(lit(0)), starts),
        concat(ends, array(n_lines)),
        lambda first, end: struct(first.alias("first"), (end - first).alias("n_lines")),
    )


def _collect_spans_by_document(chunks: DataFrame) -> DataFrame:
    spans = sort_array(collect_set(struct("first", "n_lines")))
    return hint_shuffle_hash(chunks.groupBy("key").agg(spans.alias("spans")))


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    ends = transform(spans, lambda span: span["first"] + span["n_lines"])
    gaps = _spans_between(spans["first"], ends, size(lines))
    retained_lines = transform(
        gaps, lambda gap: F.slice(lines, gap["first"] + 1, gap["n_lines"])
    )
    return array_join(flatten(retained_lines), "\n")
