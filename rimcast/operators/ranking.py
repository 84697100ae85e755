"""Top-k selection, deduplication and ordered row id assignment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from rimcast.sources.scratch import materialize


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per key,
    regardless of input size.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= k
    )


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, treating null keys as equal.

    Implemented as an aggregation, so it also supports streaming DataFrames.
    """
    return _select_row_per_key(
        rows, keys, min_by(_non_key_struct(rows, keys), struct(*order_by))
    )


def last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, treating null keys as equal.

    Implemented as an aggregation, so it also supports streaming DataFrames.
    """
    return _select_row_per_key(
        rows, keys, max_by(_non_key_struct(rows, keys), struct(*order_by))
    )


def _non_key_struct(rows: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(column for column in rows.columns if column not in keys))


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    aggregated = rows.groupBy(*keys).agg(agg_expr.alias("chosen"))
    return aggregated.select(
        *(name if name in keys else f"chosen.{name}" for name in rows.columns)
    )


def find_duplicate_rows(rows: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Return all rows except the one with the lowest ``id_col`` per key. Ids must be unique.

    The anti join uses the id instead of the key to avoid skew: rows of a heavily duplicated key
    are distributed across all tasks.
    """
    first_ids = rows.groupBy(*keys).agg(F.min(id_col).alias(id_col)).select(id_col)
    return rows.join(first_ids, id_col, "left_anti")


def with_ordered_ids(
    rows: DataFrame, order_by: Sequence[str], id_col: str, distinct: bool = False
) -> DataFrame:
    """Prepend a unique id that increases with ``order_by``, breaking ties by the other columns in order.

    With ``distinct``, rows are deduplicated in the same shuffle. The ids are not consecutive and
    can change between evaluations, so materialize the result before reusing it.
    """
    order_by = [
        *order_by,
        *(column for column in rows.columns if column not in order_by),
    ]
    partitioned = rows.repartitionByRange(*order_by)
    ordered = (
        partitioned.distinct() if distinct else partitioned
    ).sortWithinPartitions(*order_by)
    return ordered.select(monotonically_increasing_id().alias(id_col), "*")


def with_consecutive_ids(
    rows: DataFrame, order_by: Sequence[str], id_col: str, first: int
) -> DataFrame:
    """Prepend consecutive ids starting at ``first``, ordered as in ``with_ordered_ids``."""
    numbered = materialize(with_ordered_ids(rows, order_by, id_col))
    # The upper bits of each id hold the partition id; the lower 33 hold the row index within it.
    partition_id = shiftright(id_col, 33).alias("_partition")
    row_index = col(id_col) % 2**33
    preceding_count = F.sum("count").over(Window.orderBy("_partition")) - col("count")
    offsets = (
        numbered.groupBy(partition_id)
        .count()
        .select("_partition", preceding_count.alias("_before"))
    )
    return (
        numbered.select("*", partition_id)
        .join(broadcast(offsets), "_partition")
        .select((first + col("_before") + row_index).alias(id_col), *rows.columns)
    )
