"""Near-duplicate detection using SimHash fingerprints and pigeonring similarity search.

The search follows Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity
Search" (2018). The bits are arranged in a ring of m segments. If two fingerprints differ in at most
t bits, there is a starting segment from which every chain of l segments differs in at most
l * t / m bits. The leading segments of such a chain must match exactly, so they serve as the bucket
key. Longer chains prune the candidate pairs in each bucket before the full Hamming distance check.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    from_json,
    inline,
    lit,
    min_by,
    sort_array,
    xxhash64,
)

from rimcast.llm.documents import (
    KEY_FIELD,
    key_order,
    to_keyed_text,
    pack_rows,
    checkpoint_and_cleanup,
)
from rimcast.llm.words import (
    Batches,
    WordBatch,
    counts_to_offsets,
    segment_ids,
    remaining_in_segment,
    split_batches,
)
from rimcast.operators.components import find_component_roots
from rimcast.operators.joins import lookup_join

SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_COMPARISON_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. ``component_id`` is the lowest id in the connected component.
    ``max_bucket_size`` limits the work per task and does not affect the result.

    A text shorter than ``shingle_size`` words is treated as one shingle. Null texts and texts with
    no words have fingerprint 0, so they are grouped together. Texts are never truncated. Rows with
    null or duplicate ids are included; ``component_id`` is null if all ids in the group are null.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = checkpoint_and_cleanup(compute_fingerprints(docs, shingle_size))
    return lookup_join(
        fingerprints,
        _select_representatives(fingerprints, max_distance, max_bucket_size),
        "fingerprint",
    ).select("key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the lowest id is kept. Ties are broken by text hash, then by row hash.
    """
    fingerprints = checkpoint_and_cleanup(compute_fingerprints(docs, shingle_size))
    representatives = _select_representatives(
        fingerprints, max_distance, max_bucket_size
    ).select(col("keeper").alias("key"))
    min_hash_row = min_by("row", xxhash64(col("row").dropFields("text").cast("string")))
    deduplicated = pack_rows(docs).groupBy("key").agg(min_hash_row.alias("row"))
    return deduplicated.join(representatives.distinct(), "key", "left_semi").select(
        "row.*"
    )


def compute_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return ``(key, fingerprint)``: the SimHash of XXH64-hashed, ASCII-lowercased shingles."""

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            fingerprints = _simhash(
                WordBatch(pc.ascii_lower(batch["text"])), shingle_size
            )
            yield pa.record_batch({"key": batch["key"], "fingerprint": fingerprints})

    return to_keyed_text(docs).mapInArrow(
        fingerprint_batches, f"{KEY_FIELD}, fingerprint long"
    )


def _simhash(words: WordBatch, shingle_size: int) -> np.ndarray:
    n_texts = len(words.counts)
    text_indices = segment_ids(words.bounds)
    widths = np.minimum(words.counts, shingle_size)[text_indices]
    starts = np.flatnonzero(remaining_in_segment(words.bounds) >= widths)
    shingles = words.phrases(starts, starts + widths[starts])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )
    bin_offsets = text_indices[starts] * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=n_texts * 256).reshape(n_texts, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices[starts], minlength=n_texts)[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _select_representatives(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Map each distinct fingerprint to the first key in its group, as ``(fingerprint, keeper)``."""
    distinct = checkpoint_and_cleanup(
        fingerprints.groupBy("fingerprint").agg(F.min(key_order()).alias("first"))
    )
    edges = link_similar_fingerprints(
        distinct.select("fingerprint"), max_distance, max_bucket_size
    )
    roots = find_component_roots(edges, "left", "right").withColumnRenamed(
        "node", "fingerprint"
    )
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = members.groupBy("root").agg(F.min("first")["key"].alias("keeper"))
    return lookup_join(members, representatives, "root").select("fingerprint", "keeper")


class Chain(NamedTuple):
    """Fingerprint bit masks for consecutive ring segments from a given starting segment.

    ``masks[i]`` has a distance threshold of ``i``: at most ``i`` of its bits may differ.
    """

    masks: tuple[int, ...]

    def branches(self, max_distance: int) -> list["Chain"]:
        """Return the child chains of a new ring over the bits outside this chain's bucket key."""
        free_bits = [1 << bit for bit in range(64) if not self.masks[0] >> bit & 1]
        n_segments = min(3 * max_distance + 1, len(free_bits))
        bounds = [
            segment * len(free_bits) // n_segments for segment in range(n_segments + 1)
        ]
        ring = [sum(free_bits[start:end]) for start, end in pairwise(bounds)]
        lengths = [
            max(
                length
                for length in range(n_segments + 1)
                if length * max_distance // n_segments <= threshold
            )
            for threshold in range(max(max_distance, 1))
        ]
        return [
            Chain(
                tuple(
                    self.masks[0] + sum((ring * 2)[start : start + n]) for n in lengths
                )
            )
            for start in range(n_segments)
        ]


def link_similar_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return ``(left, right)`` edges that give the same connected components as all similar pairs.

    Buckets larger than ``max_bucket_size`` are split instead of collected. Their members share the
    bucket key bits, so the pigeonring principle applies again to a new ring over the remaining bits.
    """
    # With at most max_distance free bits, no segment has to match, so the bucket cannot be split.
    max_bucket_size = max(max_bucket_size, 1 << max_distance)
    pending, oversized_chains = distinct_fingerprints.withColumn("chain", lit(0)), {
        0: Chain((0,))
    }
    edge_dfs = []
    while oversized_chains:
        bucketed, chains = _assign_buckets(pending, oversized_chains, max_distance)
        bucket_sizes = bucketed.groupBy("chain", "bucket").count().filter("count > 1")
        bucketed = checkpoint_and_cleanup(
            lookup_join(bucketed, bucket_sizes, ["chain", "bucket"])
        )
        within_limit = col("count") <= max_bucket_size
        edge_dfs.append(
            _link_within_buckets(bucketed.filter(within_limit), chains, max_distance)
        )
        pending = bucketed.filter(~within_limit)
        oversized_chains = {
            chain_id: chains[chain_id]
            for chain_id in pending.agg(collect_set("chain")).first()[0]
        }
    return reduce(DataFrame.union, edge_dfs)


def _assign_buckets(
    fingerprints: DataFrame, parent_chains: Mapping[int, Chain], max_distance: int
) -> tuple[DataFrame, list[Chain]]:
    """Assign each fingerprint to one bucket per child chain; return the rows and the chains by id.

    Each chain has at most ``3 * max_distance + 1`` children, regardless of the input size.
    """
    chains, rings = [], {}
    for parent_id in sorted(parent_chains):
        for child in parent_chains[parent_id].branches(max_distance):
            mask = int(np.uint64(child.masks[0]).view(np.int64))
            rings.setdefault(parent_id, []).append({"chain": len(chains), "mask": mask})
            chains.append(child)
    ring_type = "array<struct<chain: int, mask: long>>"
    rings_by_parent = from_json(lit(json.dumps(rings)), f"map<string, {ring_type}>")
    bucket = col("fingerprint").bitwiseAND(col("mask")).alias("bucket")
    exploded = fingerprints.select(
        "fingerprint", inline(rings_by_parent[col("chain").cast("string")])
    )
    return exploded.select("chain", bucket, "fingerprint"), chains


def _link_within_buckets(
    bucketed: DataFrame, chains: Sequence[Chain], max_distance: int
) -> DataFrame:
    masks = np.array([chain.masks for chain in chains], np.uint64)

    def build_edges(batches: Batches) -> Batches:
        for batch in batches:
            chunk_ids = (
                np.cumsum(batch["members"].value_lengths()) // _COMPARISON_BATCH_SIZE
            )
            for chunk_id in np.unique(chunk_ids):
                buckets = batch.filter(chunk_ids == chunk_id)
                fingerprints = buckets["members"].flatten().to_numpy()
                bounds = counts_to_offsets(
                    buckets["members"].value_lengths().to_numpy()
                )
                member_masks = masks[buckets["chain"].to_numpy()[segment_ids(bounds)]]
                pairs = _find_similar_pairs(
                    fingerprints.view(np.uint64), bounds, member_masks, max_distance
                )
                roots = _find_roots(len(fingerprints), *pairs)
                is_non_root = roots != np.arange(len(fingerprints))
                yield pa.record_batch(
                    {
                        "left": fingerprints[is_non_root],
                        "right": fingerprints[roots[is_non_root]],
                    }
                )

    # Sort the members so that a retried task produces the same edges.
    members = sort_array(collect_list("fingerprint")).alias("members")
    return (
        bucketed.groupBy("chain", "bucket")
        .agg(members)
        .mapInArrow(build_edges, "left long, right long")
    )


def _find_similar_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs in each bucket within the chain thresholds and ``max_distance``."""
    remaining = remaining_in_segment(bounds)
    indices = np.arange(len(fingerprints))
    left_indices, right_indices = [], []
    for offset in range(1, remaining.max()):
        indices = left = indices[remaining[indices] > offset]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for threshold in range(1, masks.shape[1]):
            is_candidate = (
                np.bitwise_count(diff_bits & masks[left, threshold]) <= threshold
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        left_indices.append(left)
        right_indices.append(left + offset)
    return np.concatenate(left_indices), np.concatenate(right_indices)


def _find_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, so only one edge per node is needed."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
