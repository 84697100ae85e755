"""Cross-document substring deduplication using prefix-partitioned suffix trees.

The suffix tree of a corpus does not fit on one machine, so it is partitioned by prefix as in
Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings"
(2011). Each prefix is extended word by word until few enough suffixes share it, and each task
builds the subtrees for a group of prefixes in memory. An internal node at depth ``min_words``
indicates a repeat. Deeper nodes do not change what is removed, so suffixes are truncated at that
depth, and the leaves of adjacent suffixes are merged into maximal repeats.

Most suffixes become unique well before that depth. A cheap first pass filters these out so that
they are never shuffled. Short hashes are used only for partitioning and pruning: the trees compare
actual words, and whole passages are deduplicated by SHA-256.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    sha2,
    shiftleft,
    when,
    xxhash64,
)

from rimcast.llm.documents import (
    KEY_FIELD,
    hint_shuffle_hash,
    to_keyed_text,
    checkpoint_and_cleanup,
)
from rimcast.llm.shared import BloomFilter
from rimcast.llm.words import (
    Batches,
    WordBatch,
    counts_to_offsets,
    mark_covered,
    segment_ids,
    remaining_in_segment,
    mark_run_starts,
    mix_bits,
    split_batches,
    window_hashes,
)
from rimcast.operators.joins import lookup_join
from rimcast.session import SHUFFLE_PARTITIONS

_LEAF = np.dtype([("doc_id", "<i8"), ("text_hash", "<i8"), ("start", "<i4")])
# Load-balancing parameters; these do not affect the result.
_PREFIXES_PER_GROUP = 8
_SAMPLES_PER_PREFIX = 32
_SCOUT_EVERY = 64
_MAX_FREQUENT = 1 << 16
_BLOCK_BYTES = 4 << 20


def remove_repeats(
    docs: DataFrame, min_words: int = 13, group_size: int = 1 << 16
) -> DataFrame:
    """Remove passages that also appear in a document with a lower ``doc_id``.

    Returns ``(doc_id, text, n_words, n_removed, repeats)`` for every row of ``docs``. A word and
    its trailing whitespace are removed if it is part of ``min_words`` consecutive words found in
    such a document. ``repeats`` lists the maximal runs of removed words as zero-based, half-open
    ``(start, end)`` ranges. ``group_size`` is the approximate number of suffixes a task builds
    subtrees for at a time and does not affect the result.

    Null texts are treated as empty, and texts are processed in full at any length. Repeats within
    a document or between rows with the same id are kept. Rows with a null id are excluded from
    matching. Other columns are ignored, and empty input produces empty output.
    """

    def remove_spans(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words, spans = WordBatch(batch["text"]), batch["spans"].flatten().to_numpy()
            n_spans = batch["spans"].value_lengths().fill_null(0).to_numpy()
            starts = np.repeat(words.bounds[:-1], n_spans) + (spans >> 32)
            is_removed = mark_covered(len(words), starts, starts + (spans & 0xFFFFFFFF))
            text_indices, starts, ends = words.runs(is_removed)
            offsets = [
                (bound - words.bounds[text_indices]).astype(np.int32)
                for bound in (starts, ends)
            ]
            repeats = pa.ListArray.from_arrays(
                np.searchsorted(text_indices, np.arange(len(batch) + 1)).astype(
                    np.int32
                ),
                pa.StructArray.from_arrays(offsets, ["start", "end"]),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["key"].field("doc_id"),
                    "text": words.texts_without(text_indices, starts, ends),
                    "n_words": words.counts,
                    "n_removed": np.diff(counts_to_offsets(is_removed)[words.bounds]),
                    "repeats": repeats,
                }
            )

    texts = to_keyed_text(docs)
    spans = _find_repeated_spans(
        texts.filter("key.doc_id IS NOT NULL"), min_words, group_size
    )
    base_schema = "doc_id long, text string, n_words long, n_removed long"
    return texts.join(hint_shuffle_hash(spans), "key", "left").mapInArrow(
        remove_spans, f"{base_schema}, repeats array<struct<start: int, end: int>>"
    )


def _find_repeated_spans(texts: DataFrame, depth: int, group_size: int) -> DataFrame:
    """Return ``(key, spans)``, with each repeated span's start and length packed into a long."""

    def pack_span(length: Column) -> Column:
        return (shiftleft(col("start").cast("long"), 32) + length).alias("span")

    passages = checkpoint_and_cleanup(
        _find_candidate_passages(texts, depth).withColumn("digest", sha2("text", 256))
    )
    # Duplicate passages would add identical leaves, so only index the first occurrence.
    first_ids = passages.groupBy("digest").agg(F.min("key.doc_id").alias("first_id"))
    is_first = col("key.doc_id") == col("first_id")
    passages = checkpoint_and_cleanup(
        lookup_join(passages, first_ids, "digest").select(
            "key", "start", "n_words", when(is_first, col("text")).alias("text")
        )
    )
    leaves = _find_repeated_leaves(
        passages.filter("text IS NOT NULL"), depth, group_size
    )
    duplicate_spans = passages.filter("text IS NULL").select(
        "key", pack_span(col("n_words"))
    )
    spans = leaves.select("key", pack_span(lit(depth))).union(duplicate_spans)
    return checkpoint_and_cleanup(
        spans.groupBy("key").agg(collect_set("span").alias("spans"))
    )


def _compute_anchors(words: WordBatch, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and anchor of each suffix with at least ``depth`` words.

    The anchor is a minimizer: the lowest hash of any half-length window in the first ``depth``
    words. Suffixes that match to that depth share an anchor, as do most adjacent suffixes in a text.
    """
    width = (depth + 1) // 2
    hashes = window_hashes(words.hashes(), width)
    min_hashes = hashes.copy()
    for step in range(1, depth - width + 1):
        np.minimum(min_hashes[:-step], hashes[step:], out=min_hashes[:-step])
    starts = np.flatnonzero(remaining_in_segment(words.bounds) >= depth)
    return starts, mix_bits(min_hashes[starts]).view(np.int64)


def _find_shared_anchors(texts: DataFrame, depth: int) -> DataFrame:
    """Return ``(doc_id, anchors)`` for anchors shared across documents, with some false positives.

    The most frequent anchors would cause partition skew. They are detected in a small sample,
    salted, and assumed to be shared. Any that the sample misses go through the regular check.
    """

    def extract_anchors(
        df: DataFrame, frequent_anchors: BloomFilter | None = None
    ) -> DataFrame:
        def extract_from_batches(batches: Batches) -> Batches:
            for batch in split_batches(batches):
                words = WordBatch(batch["text"])
                starts, anchors = _compute_anchors(words, depth)
                doc_ids = batch["doc_id"].to_numpy()[segment_ids(words.bounds)[starts]]
                is_run_start = mark_run_starts(anchors, doc_ids)
                anchors = anchors[is_run_start]
                doc_ids = doc_ids[is_run_start]
                is_frequent = (
                    frequent_anchors is not None
                    and frequent_anchors.may_hold(anchors.view(np.uint64))
                )
                salts = (doc_ids | 1) * is_frequent
                yield pa.record_batch(
                    {"anchor": anchors, "salt": salts, "doc_id": doc_ids}
                )

        schema = "anchor long, salt long, doc_id long"
        return df.select("key.doc_id", "text").mapInArrow(extract_from_batches, schema)

    sampled_anchors = extract_anchors(
        texts.filter(xxhash64("key.doc_id") % _SCOUT_EVERY == 0)
    )
    counts = sampled_anchors.groupBy("anchor").count().filter("count > 2")
    frequent_anchors = BloomFilter(
        counts.orderBy(desc("count")).limit(_MAX_FREQUENT), "anchor"
    )

    anchor_window = Window.partitionBy("anchor", "salt")
    in_multiple_docs = F.min("doc_id").over(anchor_window) < F.max("doc_id").over(
        anchor_window
    )
    return checkpoint_and_cleanup(
        extract_anchors(texts, frequent_anchors)
        .withColumn("shared", (col("salt") != 0) | in_multiple_docs)
        .filter("shared")
        .groupBy("doc_id")
        .agg(collect_set("anchor").alias("anchors"))
    )


def _find_candidate_passages(texts: DataFrame, depth: int) -> DataFrame:
    """Return ``(key, start, n_words, text)`` for each run of suffixes with shared anchors."""

    def extract_passages(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = WordBatch(batch["text"])
            starts, anchors = _compute_anchors(words, depth)
            is_candidate = np.zeros(len(words), bool)
            is_candidate[starts] = pc.is_in(anchors, batch["anchors"].flatten())
            text_indices, starts, ends = words.runs(is_candidate)
            ends = ends + depth - 1
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indices),
                    "start": (starts - words.bounds[text_indices]).astype(np.int32),
                    "n_words": (ends - starts).astype(np.int32),
                    "text": pa.array(
                        map(bytes, words.phrases(starts, ends)), pa.string()
                    ),
                }
            )

    return (
        texts.withColumn("doc_id", col("key.doc_id"))
        .join(hint_shuffle_hash(_find_shared_anchors(texts, depth)), "doc_id")
        .mapInArrow(
            extract_passages, f"{KEY_FIELD}, start int, n_words int, text string"
        )
    )


def _prefix_hashes(
    words: WordBatch, starts: np.ndarray, depth: int
) -> Iterator[np.ndarray]:
    """Yield the prefix hashes of all suffixes for each prefix length from 1 to ``depth`` words."""
    hashes = words.hashes()
    prefixes = np.zeros(len(starts), np.uint64)
    for step in range(depth):
        prefixes = mix_bits(prefixes + hashes[starts + step])
        yield prefixes


def _find_skewed_prefixes(
    passages: DataFrame, depth: int, capacity: int
) -> BloomFilter:
    """Find the prefixes shared by more than about ``capacity`` suffixes, which must be extended.

    As with range partitioning bounds, counts are estimated from a sample, here of evenly spaced
    suffixes. Estimation errors only affect group sizes; equal suffixes always stay together.
    """
    stride = max(1, capacity // _SAMPLES_PER_PREFIX)

    def sample_prefixes(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = WordBatch(batch["text"])
            starts = np.flatnonzero(remaining_in_segment(words.bounds) >= depth)[
                ::stride
            ]
            prefixes = np.concatenate(list(_prefix_hashes(words, starts, depth)))
            yield pa.record_batch({"prefix": prefixes.view(np.int64)})

    counts = (
        passages.select("text")
        .mapInArrow(sample_prefixes, "prefix long")
        .groupBy("prefix")
        .count()
    )
    return BloomFilter(counts.filter(col("count") * stride > capacity), "prefix")


def _find_repeated_leaves(
    passages: DataFrame, depth: int, group_size: int
) -> DataFrame:
    """Return ``(key, start)`` of suffixes whose first ``depth`` words occur in a lower ``doc_id``."""
    n_suffixes = passages.agg(F.sum(col("n_words") - depth + 1)).first()[0] or 0
    n_groups = n_suffixes // group_size + 1
    skewed_prefixes = _find_skewed_prefixes(
        passages, depth, max(1, group_size // _PREFIXES_PER_GROUP)
    )

    def partition_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, _BLOCK_BYTES, _BLOCK_BYTES):
            yield _partition_suffixes(batch, depth, skewed_prefixes, n_groups)

    def find_repeats_in_group(blocks: pa.Table) -> pa.Table:
        leaves = np.frombuffer(b"".join(_decompress_blocks(blocks["leaves"])), _LEAF)
        suffixes = WordBatch(
            pa.array(_decompress_blocks(blocks["suffixes"]), pa.binary())
        ).ids()
        repeated_leaves = leaves[
            _mark_repeated_suffixes(suffixes.reshape(-1, depth), leaves["doc_id"])
        ]
        key_fields = ["doc_id", "text_hash"]
        key = pa.StructArray.from_arrays(
            [repeated_leaves[name].copy() for name in key_fields], key_fields
        )
        return pa.table({"key": key, "start": repeated_leaves["start"].copy()})

    # Assign groups to tasks round-robin. Hash partitioning would give some tasks twice the load.
    n_tasks = min(n_groups, int(passages.sparkSession.conf.get(SHUFFLE_PARTITIONS)))
    blocks = passages.mapInArrow(
        partition_batches, "group int, leaves binary, suffixes binary"
    )
    groups = blocks.repartitionById(n_tasks, "group").groupBy("group")
    return groups.applyInArrow(find_repeats_in_group, f"{KEY_FIELD}, start int")


def _partition_suffixes(
    batch: pa.RecordBatch, depth: int, skewed_prefixes: BloomFilter, n_groups: int
) -> pa.RecordBatch:
    """Partition a batch's suffixes by prefix into one compressed block per group."""
    words = WordBatch(batch["text"])
    starts = np.flatnonzero(remaining_in_segment(words.bounds) >= depth)
    text_indices = segment_ids(words.bounds)[starts]
    leaves = np.empty(len(starts), _LEAF)
    for name in ("doc_id", "text_hash"):
        leaves[name] = batch["key"].field(name).to_numpy()[text_indices]
    leaves["start"] = (
        batch["start"].to_numpy()[text_indices] + starts - words.bounds[text_indices]
    )

    prefixes = np.zeros(len(starts), np.uint64)
    skewed_indices = np.arange(len(starts))
    for extended_prefixes in _prefix_hashes(words, starts, depth):
        prefixes[skewed_indices] = extended_prefixes[skewed_indices]
        skewed_indices = skewed_indices[
            skewed_prefixes.may_hold(prefixes[skewed_indices])
        ]

    # Copies of a frequent suffix cannot be split by prefix, so salt them per batch. Only the
    # earliest occurrences also go to the unsalted group, for comparison across batches.
    output_indices = np.arange(len(starts))
    if len(skewed_indices):
        frequent_suffixes = words.ids()[starts[skewed_indices, None] + np.arange(depth)]
        earliest = skewed_indices[
            ~_mark_repeated_suffixes(
                frequent_suffixes, leaves["doc_id"][skewed_indices]
            )
        ]
        output_indices, prefixes = np.append(output_indices, earliest), np.append(
            prefixes, prefixes[earliest]
        )
        prefixes[skewed_indices] += leaves["text_hash"][:1].astype(np.uint64)

    group_ids = (prefixes % n_groups).astype(np.int32)
    order = np.argsort(group_ids, kind="stable")
    group_starts = np.flatnonzero(mark_run_starts(group_ids[order]))
    indices_by_group = [
        output_indices[order[start:end]]
        for start, end in pairwise([*group_starts, len(order)])
    ]
    compress = zstandard.ZstdCompressor(level=1).compress
    suffixes_by_group = (
        words.phrases(starts[indices], starts[indices] + depth)
        for indices in indices_by_group
    )
    return pa.record_batch(
        {
            "group": group_ids[order[group_starts]],
            "leaves": [
                compress(leaves[indices].tobytes()) for indices in indices_by_group
            ],
            "suffixes": [
                compress(b" ".join(suffixes)) for suffixes in suffixes_by_group
            ],
        }
    )


def _decompress_blocks(blocks: pa.ChunkedArray) -> Iterable[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, blocks.to_pylist())


def _mark_repeated_suffixes(suffixes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the suffixes (rows of word ids) that also occur in a lower ``doc_id``.

    The suffix tree is represented by its sorted leaves and the longest common prefix (LCP) of each
    adjacent pair. A run of identical leaves is the subtree of an internal node at full depth.
    """
    depth = suffixes.shape[1]
    order = np.argsort(suffixes.view(f"S{depth * suffixes.itemsize}").ravel())
    leaves, doc_ids = suffixes[order], doc_ids[order]
    mismatches = leaves[1:] != leaves[:-1]
    lcp_lengths = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)
    node_bounds = np.flatnonzero(np.concatenate([[True], lcp_lengths < depth, [True]]))
    is_repeated = np.empty(len(order), bool)
    is_repeated[order] = (
        doc_ids
        > np.minimum.reduceat(doc_ids, node_bounds[:-1])[segment_ids(node_bounds)]
    )
    return is_repeated
