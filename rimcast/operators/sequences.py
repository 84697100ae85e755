"""Skew-tolerant row numbers, running totals and trailing windows per key.

A window partitioned by key sorts all of a key's rows in one task, and the game log is skewed by a
placeholder name that appears in every game. Hot keys are therefore range-partitioned into chunks
at sampled split points, the window runs per chunk, and offsets from earlier chunks are added back.
Sampling only affects load balancing: results are exact for any choice of split points.
"""

from collections.abc import Callable, Mapping, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from rimcast.operators.ranking import top_k
from rimcast.sources.scratch import materialize

# Keys with more rows than this are split. The number of split points starts at MIN_CUTS and grows
# with the square root of the row count, keeping both chunk size and chunk count small.
FREQUENT_ROWS = 2**15
MIN_CUTS = 12
# Upper bound on collected and broadcast data. The target chunk count and the number of hot keys are
# capped at half of this, so any key beyond the cap is no larger than a chunk and needs no split.
MAX_CUTS = 200_000

TrailingColumns = Callable[[WindowSpec], Mapping[str, Column]]


class KeyedSequences:
    """Rows partitioned by ``key`` in ascending ``order``, which must be unique and non-null.

    The constructor runs a count per key to detect hot keys. If there are any, ``rows`` is scanned
    again for a narrow projection of them, so it should be materialized or cheap to recompute.
    """

    def __init__(self, rows: DataFrame, key: str, order: Sequence[str]):
        self.rows = rows
        self.key = key
        self.order = list(order)
        counts = rows.groupBy(key).count().filter(col("count") > FREQUENT_ROWS)
        self._largest = counts.orderBy(desc("count")).limit(MAX_CUTS // 2).toArrow()
        self.frequent: dict[object, int] = dict(
            zip(*self._largest.to_pydict().values())
        )
        scale_factor = isqrt(sum(self.frequent.values()) // FREQUENT_ROWS)
        self._max_cuts = min(2 * MIN_CUTS * scale_factor, MAX_CUTS)
        self._cuts: DataFrame | None = None

    def frequent_rows(self) -> DataFrame:
        """Return the rows that belong to hot keys."""
        hot_keys = self.rows.sparkSession.createDataFrame(self._largest)
        return self.rows.join(broadcast(hot_keys), self.key, "left_semi")

    def numbered(
        self,
        totals: Sequence[str] = (),
        trailing_fn: TrailingColumns | None = None,
        reach: int = 0,
    ) -> DataFrame:
        """Add ``idx``, the zero-based row number within the key, and ``n``, the key's row count.

        For each column ``c`` in ``totals``, add its inclusive running total as ``c_total``.
        ``trailing_fn`` takes the ordered window and returns extra columns by name, which may read
        the order and ``totals`` columns of up to ``reach`` preceding rows. The ``piece`` column
        holds the chunk index used by ``join``.
        """
        sum_inputs = {f"{name}_total": coalesce(name, lit(0)) for name in totals}
        sum_inputs["_place"] = lit(1)
        if self.frequent:
            rows = self._by_piece(totals, sum_inputs, trailing_fn, reach)
        else:
            window = Window.partitionBy(self.key).orderBy(*self.order)
            rows = _with_window_columns(
                self.rows, window, sum_inputs, trailing_fn
            ).withColumn("piece", lit(0))
        return rows.withColumn("idx", col("_place") - 1).drop("_place")

    def join(self, numbered: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner-join numbered rows to a lookup with a few rows per key, preserving partitioning.

        Lookup rows are replicated to every chunk of their key to avoid shuffling the numbered rows.
        """
        if not self.frequent:
            return numbered.join(lookup, self.key)
        chunk_ids = sequence(lit(0), coalesce(array_size("_cuts"), lit(0)))
        replicated = lookup.join(self._cuts, self.key, "left").select(
            *lookup.columns, explode(chunk_ids).alias("piece")
        )
        return numbered.join(replicated, [self.key, "piece"])

    def _by_piece(
        self,
        totals: Sequence[str],
        sum_inputs: Mapping[str, Column],
        trailing_fn: TrailingColumns | None,
        reach: int,
    ) -> DataFrame:
        chunk_key = [self.key, "piece"]
        hot_rows = materialize(
            self.frequent_rows().select(self.key, *self.order, *totals)
        )
        self._cuts = broadcast(materialize(self._sampled_cuts(hot_rows)))
        hot_rows = self._with_pieces(hot_rows)
        rows = self._with_pieces(self.rows).withColumn("_own", lit(True))
        if reach:
            rows = rows.unionByName(
                self._lead_in(hot_rows, reach), allowMissingColumns=True
            )

        masked_inputs = {
            name: when(col("_own"), value) for name, value in sum_inputs.items()
        }
        window = Window.partitionBy(*chunk_key).orderBy(*self.order)
        chunk_results = _with_window_columns(
            rows, window, masked_inputs, trailing_fn
        ).filter("_own")

        chunk_totals = hot_rows.groupBy(*chunk_key).agg(
            *(F.sum(value).alias(name) for name, value in sum_inputs.items())
        )
        key_window = Window.partitionBy(self.key).orderBy("piece")
        preceding_frame = key_window.rowsBetween(Window.unboundedPreceding, -1)
        offset_struct = struct(
            F.sum("_place").over(_unbounded_frame(key_window)).alias("n"),
            *(F.sum(name).over(preceding_frame).alias(name) for name in sum_inputs),
        )
        # Safe to broadcast: one row per chunk, so fewer than 2 * MAX_CUTS rows.
        offsets = broadcast(
            chunk_totals.select(*chunk_key, offset_struct.alias("_carry"))
        )
        running_totals = {
            name: col(name) + coalesce(f"_carry.{name}", lit(0)) for name in sum_inputs
        }
        return (
            chunk_results.join(offsets, chunk_key, "left")
            .withColumns({**running_totals, "n": coalesce("_carry.n", "n")})
            .drop("_own", "_carry")
        )

    def _sampled_cuts(self, hot_rows: DataFrame) -> DataFrame:
        """Sample split points by hash into ``(key, _cuts)``, at most ``MAX_CUTS`` across all keys."""
        rows_per_chunk = 2 * sum(self.frequent.values()) // self._max_cuts
        row_hash = xxhash64(self.key, *self.order)
        return (
            hot_rows.filter(row_hash % rows_per_chunk == 0)
            .orderBy(row_hash, self.key, *self.order)
            .limit(self._max_cuts)
            .groupBy(self.key)
            .agg(sort_array(collect_list(struct(*self.order))).alias("_cuts"))
        )

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        """Add the chunk index ``piece``: the number of the key's split points at or before the row."""
        sort_key = struct(*self.order)
        rows = rows.join(self._cuts, self.key, "left").withColumn("piece", lit(0))
        # Unroll the binary search into one projection per bit to stay in whole-stage codegen.
        for bit in reversed(range(self._max_cuts.bit_length())):
            probe_idx = col("piece") + 2**bit
            at_or_after_split = try_element_at("_cuts", probe_idx) <= sort_key
            rows = rows.withColumn(
                "piece", when(at_or_after_split, probe_idx).otherwise(col("piece"))
            )
        return rows.drop("_cuts")

    def _lead_in(self, hot_rows: DataFrame, reach: int) -> DataFrame:
        """Replicate each chunk's last rows to later chunks whose window frames may include them.

        Only the first chunk can be empty, so at most the next ``reach`` chunks need a copy.
        """
        descending_order = [desc(column) for column in self.order]
        overlap_rows = top_k(
            hot_rows, [self.key, "piece"], descending_order, reach, "_age"
        )
        target_chunks = sequence(
            col("piece") + 1, col("piece") + reach + 1 - col("_age")
        )
        return (
            overlap_rows.withColumn("piece", explode(target_chunks))
            .withColumn("_own", lit(False))
            .drop("_age")
        )


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _with_window_columns(
    rows: DataFrame,
    window: WindowSpec,
    sum_inputs: Mapping[str, Column],
    trailing_fn: TrailingColumns | None,
) -> DataFrame:
    cumulative_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = {
        name: F.sum(value).over(cumulative_frame) for name, value in sum_inputs.items()
    }
    columns["n"] = count("*").over(_unbounded_frame(window))
    return rows.withColumns({**columns, **(trailing_fn(window) if trailing_fn else {})})
