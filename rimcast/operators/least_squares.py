"""Per-group linear regression, fitted from sufficient statistics aggregated by Spark.

A least-squares fit needs only the row count, column sums and sums of products. These support
map-side aggregation, so a group of any size reaches the solver as one short array, and the solver
processes several hundred groups per batch.

Each fit is centred on the group mean to avoid catastrophic cancellation when the variance is small
relative to the mean. The solver recentres exact sums without rounding error. Groups large enough
for their sums to be rounded are centred before aggregation instead: see ``with_anchors``.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    concat,
    count,
    expr,
    lit,
    rint,
)
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from rimcast.operators.joins import lookup_join
from rimcast.sources.scratch import materialize

# Columns are summed in hundredths. Counts and minutes are then integers, whose sums are exact
# in any order, so the fit of a few nearly collinear games does not depend on the partitioning.
SCALE = 100
# Doubles represent all integers up to MAX_EXACT_SUM, enough to sum the squares of EXACT_ROWS values up to 231.
MAX_EXACT_SUM = 2**53
EXACT_ROWS = 2**24
# Limit groups per batch: the solver's matrices use far more memory than the aggregated sums.
GROUP_BATCH_SIZE = 512

FIT_SCHEMA = (
    StructType()
    .add("n_train", LongType())
    .add("intercept", DoubleType())
    .add("slopes", ArrayType(DoubleType()))
    .add("rmse", DoubleType())
)


@dataclass(frozen=True)
class LinearModel:
    """Linear model defined by a target column and feature columns, none of which may be null."""

    target: str
    features: tuple[str, ...]
    intercept: bool = True

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.features, self.target)

    def sums(self) -> Column:
        """Aggregate the sufficient statistics for ``fit`` over rows from ``with_training_terms``.

        Spark computes products shared by several models only once.
        """
        terms = ["_one", *map(_term_column_name, self.columns)]
        pairs = (sorted(pair) for pair in combinations_with_replacement(terms, 2))
        agg_exprs = [f"sum({a} * {b})" for a, b in pairs] + [
            f"max({_anchor_column_name(c)})" for c in self.columns
        ]
        return expr(f"array({', '.join(agg_exprs)})")

    def pooled(self, groups: DataFrame, key: str) -> DataFrame:
        """Return ``(key, sums)``, adding up each key's group ``sums`` after shifting to a common anchor."""
        pairs = list(combinations_with_replacement(range(len(self.columns) + 1), 2))
        moment = {pair: col("sums")[idx] for idx, pair in enumerate(pairs)}
        anchors = [col("sums")[len(pairs) + i] for i in range(len(self.columns))]
        n, groups = moment[0, 0], materialize(groups)
        means = (
            F.sum(moment[0, i] + n * a) / F.sum(n)
            for i, a in enumerate(anchors, start=1)
        )
        centres = groups.groupBy(key).agg(array(*map(rint, means)).alias("centre"))
        shift = [lit(0.0), *(a - col("centre")[i] for i, a in enumerate(anchors))]
        shifted_moments = (
            F.sum(
                moment[i, j]
                + shift[i] * moment[0, j]
                + shift[j] * (moment[0, i] + shift[i] * n)
            )
            for i, j in pairs
        )
        sums = concat(array(*shifted_moments), col("centre")).alias("sums")
        return (
            lookup_join(groups, centres, key)
            .groupBy(key, "centre")
            .agg(sums)
            .drop("centre")
        )

    def fit(self, sums: Column | str) -> Column:
        """Fit the model from ``sums`` and return a ``(n_train, intercept, slopes, rmse)`` struct.

        Rank-deficient problems use the minimum-norm solution for the slopes, so a constant
        feature has slope 0 and a group with no training rows yields all zeros.
        """
        size = len(self.columns) + 1
        intercept = self.intercept

        def solve_batch(groups: pa.Array) -> pa.Array:
            values = np.nan_to_num(groups.flatten().to_numpy(zero_copy_only=False))
            upper_indices = np.triu_indices(size)
            values, anchors = np.hsplit(
                values.reshape(len(groups), -1), [len(upper_indices[0])]
            )
            moments = np.empty((len(groups), size, size), dtype=np.longdouble)
            moments[:, *upper_indices] = moments[:, *upper_indices[::-1]] = values
            n, intercepts, slopes, rmse = _solve(moments, anchors, intercept)
            offsets = np.arange(len(groups) + 1, dtype=np.int32) * slopes.shape[1]
            slopes = pa.ListArray.from_arrays(offsets, slopes.ravel())
            return pa.StructArray.from_arrays(
                [n, intercepts / SCALE, slopes, rmse / SCALE], FIT_SCHEMA.names
            )

        @arrow_udf(FIT_SCHEMA)
        def solve_least_squares(groups: pa.Array) -> pa.Array:
            starts = range(0, len(groups), GROUP_BATCH_SIZE)
            return pa.concat_arrays(
                [solve_batch(groups.slice(start, GROUP_BATCH_SIZE)) for start in starts]
            )

        return solve_least_squares(sums)

    def predict(self, fit_col: str, values: Sequence[str] | None = None) -> Column:
        """Predict using the coefficients in ``fit_col``. ``values`` overrides the feature columns."""
        terms = (
            f"{fit_col}.slopes[{i}] * {value}"
            for i, value in enumerate(values or self.features)
        )
        return expr(" + ".join([f"{fit_col}.intercept", *terms]))


def model_columns(models: Iterable[LinearModel]) -> list[str]:
    """Return the distinct feature and target columns of the models."""
    return list(dict.fromkeys(column for model in models for column in model.columns))


def with_anchors(
    rows: DataFrame, source: DataFrame, key: str, models: Iterable[LinearModel]
) -> DataFrame:
    """Add anchor columns with the per-key means of ``source``, for keys exceeding ``EXACT_ROWS`` rows.

    ``with_training_terms`` subtracts the anchors to keep the sums small. The fit does not depend
    on the anchor, so callers may skip this step if no key in ``source`` is that large.
    """
    means = (
        rint(avg(name) * SCALE).alias(_anchor_column_name(name))
        for name in model_columns(models)
    )
    anchors = source.groupBy(key).agg(count("*").alias("_rows"), *means)
    anchors = materialize(anchors.filter(col("_rows") > EXACT_ROWS).drop("_rows"))
    return lookup_join(rows, anchors, key, "left")


def anchor_columns(rows: DataFrame) -> list[str]:
    """Return the names of any columns added by ``with_anchors``."""
    return [name for name in rows.columns if name.startswith(_anchor_column_name(""))]


def with_training_terms(
    rows: DataFrame, models: Iterable[LinearModel], is_training: str = "true"
) -> DataFrame:
    """Add the term columns aggregated by ``LinearModel.sums``, set to 0 unless ``is_training`` is true."""
    columns = model_columns(models)
    anchor_cols = anchor_columns(rows)
    anchors = {
        c: (
            f"nvl({_anchor_column_name(c)}, 0d)"
            if _anchor_column_name(c) in anchor_cols
            else "0d"
        )
        for c in columns
    }
    # In binary floating point 35.12 * 100 is slightly below 3512; rint removes that error.
    # nvl makes the terms non-nullable, which lets Spark skip about a hundred null checks per row.
    terms = (
        f"if({is_training}, nvl(rint({c} * {SCALE}e9) / 1e9 - {anchors[c]}, 0d), 0d) AS {_term_column_name(c)}"
        for c in columns
    )
    return rows.selectExpr(
        *(name for name in rows.columns if name not in anchor_cols),
        *(f"{anchors[c]} AS {_anchor_column_name(c)}" for c in columns),
        f"if({is_training}, 1d, 0d) AS _one",
        *terms,
    )


def _term_column_name(column: str) -> str:
    return f"_term_{column}"


def _anchor_column_name(column: str) -> str:
    return f"_anchor_{column}"


def _rounding_error_bound(moments: np.ndarray) -> np.ndarray:
    """Return a bound on the rounding error in each group's sums of squared features.

    Only non-integer sums, or the portion of a sum above ``MAX_EXACT_SUM``, can have been rounded.
    """
    sum_squares = np.diagonal(moments, axis1=1, axis2=2)[:, 1:-1]
    is_integral = (moments == np.rint(moments)).all(axis=(1, 2))
    inexact_total = np.maximum(
        sum_squares - MAX_EXACT_SUM * is_integral[:, None], 0
    ).sum(axis=1)
    return inexact_total * np.finfo(float).eps * np.clip(moments[:, 0, 0], 8, 1e6)


def _shift_moments(moments: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Return the moment matrices after subtracting ``by`` from the underlying columns."""
    by = np.pad(by, ((0, 0), (1, 0)))
    moments = moments - by[:, :, None] * moments[:, :1, :]
    return moments - by[:, None, :] * moments[:, :, :1]


def _solve(
    moments: np.ndarray, anchors: np.ndarray, intercept: bool
) -> tuple[np.ndarray, ...]:
    """Compute counts, intercepts, slopes and RMSEs from moment matrices of (1, features, target)."""
    counts = moments[:, 0, 0]
    error_bound = _rounding_error_bound(moments)
    n = np.maximum(counts, 1)
    centre = (anchors + np.rint(moments[:, 0, 1:] / n[:, None])) * intercept
    moments = _shift_moments(moments, centre - anchors)
    totals = moments[:, 0, 1:] * intercept
    scatter = (
        moments[:, 1:, 1:] * n[:, None, None] - totals[:, :, None] * totals[:, None, :]
    )
    gram = scatter[:, :-1, :-1]
    cross = scatter[:, :-1, -1:]

    # Pseudo-inverse: treat eigenvalues below the rounding error tolerance as zero.
    eigvals, eigvecs = np.linalg.eigh(gram.astype(float))
    tolerance = error_bound * n + 16 * np.finfo(float).eps * eigvals[:, -1]
    inv_eigvals = np.divide(
        1, eigvals, out=np.zeros_like(eigvals), where=eigvals > tolerance[:, None]
    )

    # Iterative refinement recovers the precision lost by using the normal equations.
    slopes = np.zeros_like(cross)
    for _ in range(3):
        residual = (cross - gram @ slopes).astype(float)
        slopes += eigvecs @ (
            inv_eigvals[:, :, None] * (eigvecs.swapaxes(1, 2) @ residual)
        )
    slopes, cross = slopes[:, :, 0], cross[:, :, 0]

    means = centre + totals / n[:, None]
    intercepts = means[:, -1] - (slopes * means[:, :-1]).sum(axis=1)
    rmse = np.sqrt(np.maximum(scatter[:, -1, -1] - (slopes * cross).sum(axis=1), 0)) / n
    return (
        counts.astype(np.int64),
        intercepts.astype(float),
        slopes.astype(float),
        rmse.astype(float),
    )
