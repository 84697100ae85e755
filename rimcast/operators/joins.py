"""Joins whose left side has skewed keys or is too large to shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 16-byte rows to broadcast, either as ids or as Bloom filter blocks.
MAX_BROADCAST_ROWS = 2**21


def lookup_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup_table`` with few rows per key, allowing AQE to handle skew.

    Spark broadcasts ``lookup_table`` if it is small enough. Otherwise AQE splits skewed partitions,
    but only when both sides read directly from a shuffle, which is not the case for a table just
    aggregated by the join key. Adding the key's hash to the join keys forces that shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys)
    return (
        rows.withColumn("_key_hash", key_hash)
        .join(lookup_table.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def with_bloom_filter_flag(
    rows: DataFrame, keys: DataFrame, on: str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` marking rows whose key may be in ``keys``, without shuffling ``rows``.

    The Bloom filter has no false negatives but a few false positives. Its size is bounded, so the
    false positive rate rises beyond roughly ten million ``keys``.
    """
    block_index = pmod(shiftright(xxhash64(on), 12), lit(MAX_BROADCAST_ROWS)).alias(
        "_cell"
    )
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({on}) >> {shift} & 63))" for shift in (0, 6)
        )
    )
    bloom_filter = broadcast(
        keys.groupBy(block_index).agg(bit_or(bitmask).alias("_bits"))
    )
    return (
        rows.select("*", block_index)
        .join(bloom_filter, "_cell", "left")
        .withColumn(name, col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask))
        .drop("_cell", "_bits")
    )


def with_membership_flag(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` to large rows, such as pages, marking those whose id is in ``ids``.

    ``ids`` must be a materialized single-column table of unique values. It is broadcast if small
    enough. Otherwise only the rows that pass its Bloom filter are shuffled.
    """
    [key], flagged_ids = ids.columns, ids.withColumn(name, lit(True))
    if ids.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(flagged_ids), key, "left").fillna({name: False})
    rows = with_bloom_filter_flag(rows, ids, key, name)
    candidates = (
        rows.filter(name)
        .drop(name)
        .join(flagged_ids, key, "left")
        .fillna({name: False})
    )
    return candidates.unionByName(rows.filter(~col(name)).withColumn(name, lit(False)))
