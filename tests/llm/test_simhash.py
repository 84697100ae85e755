"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rimcast.llm.simhash import (
    Chain,
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    make_corpus,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
    split_words,
)


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def group_by_hamming_distance(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, ((a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance)
    )


def make_near_duplicate_rows():
    rng, rows = Random(2), []
    for seed in range(6):
        words = generate_text(seed, 400).split()
        for _ in range(8):
            rows.append((rng.getrandbits(40), " ".join(words)))
            words[rng.randrange(400)] = "EDIT"
    return [
        *rows,
        (1, "Two WORDS"),
        (2, "two\nwords"),
        (3, "É"),
        (4, "é"),
        *make_edge_case_rows(),
    ]


def expected_groups(rows):
    fingerprints = [fingerprint(row[1]) for row in rows]
    groups = group_by_hamming_distance(fingerprints, 2)
    for row, row_hash in zip(rows, fingerprints):
        ids = {
            other[0]
            for other, other_hash in zip(rows, fingerprints)
            if other_hash in groups[row_hash]
        }
        yield row[0], row_hash, min(ids - {None}, default=None)


def test_groups_match_brute_force(spark):
    result = find_near_duplicate_groups(
        make_corpus(spark, make_near_duplicate_rows())
    ).collect()
    unsigned = (
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )
    assert sort_rows(unsigned) == sort_rows(expected_groups(make_near_duplicate_rows()))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_corpus(spark, make_near_duplicate_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = list(expected_groups(make_near_duplicate_rows()))
    groups = group_by_hamming_distance([value for _, value, _ in expected], 2)
    representatives = {
        groups[value]: (min_id, "theirs") for _, value, min_id in expected
    }
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "key") == sort_rows(
        representatives.values()
    )


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 1024), (2, 12), (3, 60), (1, 8), (0, 8)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, max_bucket
):
    rng, fingerprints = Random(distance), set()
    for size in (300, 40, 40, 5):
        centre, bits = rng.getrandbits(64), rng.sample(range(64), 24)
        flips = (rng.sample(bits, rng.randint(2, 6)) for _ in range(size))
        fingerprints |= {centre ^ sum(1 << bit for bit in flipped) for flipped in flips}
    table = pa.table(
        {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
    )
    result = link_similar_fingerprints(
        spark.createDataFrame(table), distance, max_bucket
    ).collect()
    edges = [(row.left % 2**64, row.right % 2**64) for row in result]
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_chains_cover_all_two_bit_differences_and_prune_dissimilar_pairs():
    def any_chain_matches(chains, diff_bits, prefix_length):
        return any(
            all(
                (diff_bits & mask).bit_count() <= n
                for n, mask in enumerate(chain.masks[:prefix_length])
            )
            for chain in chains
        )

    chains, rng = Chain((0,)).branches(2), Random(3)
    assert all(
        any_chain_matches(chains, 1 << a | 1 << b, 2)
        for a, b in combinations(range(64), 2)
    )
    random_diffs = [rng.getrandbits(64) & ~chains[0].masks[0] for _ in range(1000)]
    assert all(
        any_chain_matches(chains[:1], diff_bits, 1) for diff_bits in random_diffs
    )
    assert (
        sum(any_chain_matches(chains[:1], diff_bits, 2) for diff_bits in random_diffs)
        < 5
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).count() == 0
