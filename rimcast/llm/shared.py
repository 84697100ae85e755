"""Fixed-size broadcast state shared by all tasks."""

from collections.abc import Callable
from functools import reduce
from typing import Generic, TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

T = TypeVar("T")


class WorkerLocal(Generic[T]):
    """A value built lazily from broadcast arguments and cached once per Python worker."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., T], *arguments: object
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


class BloomFilter:
    """A Bloom filter over a column of 64-bit hashes, aggregated by Spark and probed by tasks.

    Uses ``8 << cell_bits`` bytes regardless of the number of hashes. Overfilling the filter raises
    the false positive rate but never causes false negatives.
    """

    _SHIFTS = (0, 6, 12)

    def __init__(self, rows: DataFrame, hash_col: str, cell_bits: int = 18):
        self._cell_shift = 64 - cell_bits
        bit_masks = (
            expr(f"shiftleft(1L, int({hash_col} >> {shift} & 63))")
            for shift in self._SHIFTS
        )
        populated_cells = (
            rows.groupBy(shiftrightunsigned(hash_col, self._cell_shift).alias("cell"))
            .agg(bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(1 << cell_bits, np.int64)
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        self._cells = rows.sparkSession.sparkContext.broadcast(cells.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cells = self._cells.value[(hashes >> self._cell_shift).view(np.int64)]
        found = reduce(
            np.bitwise_and, (cells >> (hashes >> shift & 63) for shift in self._SHIFTS)
        )
        return (found & 1).astype(bool)
