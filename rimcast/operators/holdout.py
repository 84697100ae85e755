"""Deterministic random split of a sequence into training and holdout rows.

Indices 0 to n-1 are permuted as in ``numpy.random.RandomState(42).permutation(n)``, and the first
``ceil(n * share)`` are held out. A single-row sequence has no holdout. The permutation depends
only on n, so each row needs just its index and sequence length, and a sequence can stay
distributed across executors.
"""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, explode, lit, sequence
from pyspark.sql.types import BooleanType

from rimcast.sources.scratch import materialize

SEED = 42
# Longest permutation generated within a single task: takes 128 MB and about a second.
MAX_TASK_DRAW = 2**24
# Swaps per task when a longer permutation is distributed across the cluster.
BLOCK_SWAPS = 2**21


def holdout_size(n: int, share: Fraction) -> int:
    """Return how many of ``n`` rows to hold out, leaving at least one for training."""
    return min(math.ceil(n * share), n - 1)


def find_oversized_lengths(sequences: DataFrame) -> list[int]:
    """Collect the lengths ``n`` too large for a single task (at most one per ``MAX_TASK_DRAW`` rows)."""
    lengths = sequences.filter(col("n") > MAX_TASK_DRAW).select("n")
    return [row.n for row in lengths.collect()]


def mark_held_out(
    rows: DataFrame, share: Fraction, lengths: Iterable[int] = ()
) -> DataFrame:
    """Add a ``held_out`` flag based on each row's index ``idx`` and sequence length ``n``.

    ``lengths`` should list every value of ``n`` above ``MAX_TASK_DRAW``; smaller ones are ignored.
    Oversized permutations are computed with joins, so no task has to hold one in memory.
    """
    oversized_lengths = sorted({n for n in lengths if n > MAX_TASK_DRAW})
    if not oversized_lengths:
        return rows.withColumn("held_out", _draw_holdout_in_task(share))
    is_oversized = col("n").isin(oversized_lengths)
    holdout_indices = compute_holdout_indices(
        rows.sparkSession, oversized_lengths, share
    )
    oversized_rows = rows.filter(is_oversized).join(
        holdout_indices.withColumn("held_out", lit(True)), ["n", "idx"], "left"
    )
    regular_rows = rows.filter(~is_oversized).withColumn(
        "held_out", _draw_holdout_in_task(share)
    )
    return regular_rows.unionByName(oversized_rows.fillna({"held_out": False}))


def _draw_holdout_in_task(share: Fraction) -> Column:
    @arrow_udf(BooleanType())
    def is_held_out(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        rng = np.random.RandomState()

        @lru_cache(maxsize=1024)
        def build_bitmap(n: int) -> np.ndarray:
            rng.seed(SEED)
            held_out = np.zeros(n, dtype=bool)
            held_out[rng.permutation(n)[: holdout_size(n, share)]] = True
            return np.packbits(held_out, bitorder="little")

        for lengths, indices in batches:
            lengths = lengths.to_numpy()
            indices = indices.to_numpy()
            held_out = np.empty(len(indices), dtype=bool)
            for n in np.unique(lengths):
                mask = lengths == n
                held_out[mask] = (
                    build_bitmap(int(n))[indices[mask] // 8] >> (indices[mask] % 8) & 1
                )
            yield pa.array(held_out)

    return is_held_out("n", "idx")


def compute_holdout_indices(
    spark: SparkSession, lengths: Iterable[int], share: Fraction
) -> DataFrame:
    """Return holdout indices ``(n, idx)`` for any lengths, without materializing the permutations.

    Fisher-Yates swaps each index, from last to first, with a random target at or below it. The last
    write to a target therefore comes from the lowest index that selected it, and carries whatever
    value was last written to that index. Following these links from the holdout prefix ends at
    indices that were never targets. Those still had their initial values, which form the holdout set.
    """
    holdout_sizes = spark.createDataFrame(
        [(n, holdout_size(n, share)) for n in lengths], "n long, k long"
    )
    n_blocks = sum(n // BLOCK_SWAPS + 1 for n in lengths)
    blocks = materialize(_build_rng_blocks(holdout_sizes, BLOCK_SWAPS)).repartition(
        n_blocks, "n", "start"
    )
    swaps = blocks.filter("state IS NOT NULL").mapInArrow(
        _generate_swaps, "n long, place long, source long"
    )
    links = (
        swaps.filter("place < source")
        .groupBy("n", "place")
        .agg(F.min("source").alias("source"))
    )
    prefix_indices = blocks.filter("state IS NULL").select(
        "n", explode(sequence("start", col("stop") - 1)).alias("place")
    )
    chain_ends = prefix_indices.join(_resolve_chain_ends(links), ["n", "place"], "left")
    return chain_ends.select("n", coalesce("source", "place").alias("idx"))


def _draw_swap_indices(rng: np.random.RandomState, start: int, stop: int) -> np.ndarray:
    """Sample the swap targets for indices ``stop - 1`` down to ``start``."""
    return rng.randint(0, np.arange(stop, start, -1), dtype=np.int64)


def _build_rng_blocks(holdout_sizes: DataFrame, size: int) -> DataFrame:
    """Split indices into blocks, recording the initial RNG state of those after the holdout prefix.

    The RNG uses rejection sampling, so it cannot skip ahead. One task advances it sequentially in
    constant memory and snapshots its state, so that all blocks can then be sampled in parallel.
    """

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make_block(
            n: int, start: int, stop: int, state: list[int] | None
        ) -> pa.RecordBatch:
            states = pa.array([state], pa.list_(pa.int64()))
            return pa.record_batch(
                {"n": [n], "start": [start], "stop": [stop], "state": states}
            )

        for batch in batches:
            for n, k in zip(batch["n"].to_pylist(), batch["k"].to_pylist()):
                rng = np.random.RandomState(SEED)
                for stop in range(n, k, -size):
                    _, state_keys, state_pos, *_ = rng.get_state()
                    yield make_block(
                        n, max(k, stop - size), stop, [*state_keys.tolist(), state_pos]
                    )
                    _draw_swap_indices(rng, max(k, stop - size), stop)
                for start in range(0, k, size):
                    yield make_block(n, start, min(k, start + size), None)

    return holdout_sizes.mapInArrow(
        generate_blocks, "n long, start long, stop long, state array<long>"
    )


def _generate_swaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rng = np.random.RandomState()
    for batch in batches:
        for block in batch.to_pylist():
            rng.set_state(("MT19937", block["state"][:-1], block["state"][-1]))
            sources = np.arange(block["stop"], block["start"], -1) - 1
            targets = _draw_swap_indices(rng, block["start"], block["stop"])
            lengths = np.full(len(targets), block["n"])
            yield pa.record_batch({"n": lengths, "place": targets, "source": sources})


def _resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Resolve each link to the end of its chain by pointer jumping, doubling the distance per pass."""
    links = materialize(links.withColumn("moved", lit(True)))
    while not (active_links := links.filter("moved")).isEmpty():
        next_hops = links.select(
            "n", col("place").alias("source"), col("source").alias("next")
        )
        updated_links = active_links.join(next_hops, ["n", "source"], "left").select(
            "n",
            "place",
            coalesce("next", "source").alias("source"),
            col("next").isNotNull().alias("moved"),
        )
        links = materialize(links.filter("NOT moved").unionByName(updated_links))
    return links.drop("moved")
