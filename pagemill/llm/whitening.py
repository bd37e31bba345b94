"""PCA whitening for embeddings, with a fitted model that is independent of Spark partitioning.

Vectors are quantized to integers so that sums and products are exact. Spark aggregates their
scatter matrix, and :mod:`pagemill.llm.exact_spectrum` computes its principal components. Vectors
are deduplicated first so that a heavily duplicated text does not become a component of its own.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    forall,
    greatest,
    least,
    lit,
    posexplode,
    size,
)

from pagemill.llm.arrays import Lists, concat_ranges
from pagemill.llm.documents import pieces, with_struct_fields
from pagemill.llm.exact_spectrum import leading_eigenpairs
from pagemill.scratch import materialize_and_measure, scratch_scope

# Clamp quantized values to this magnitude so that the difference of any two fits in int64.
_MAX_QUANTIZED_VALUE = 2.0**61
# These limits keep each block's sum of digit products exactly representable in float64.
_BLOCK_ROWS, _DIGIT_BITS = 1 << 12, 20
# This many blocks can be pre-aggregated without int64 overflow, so each task emits few matrices.
_BLOCKS_PER_PARTIAL_SUM = 256


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model, in quantized units of ``1 / scale``.

    ``count`` is the number of distinct training vectors and ``sums`` holds their per-dimension sums.
    The rows of ``components`` are unit eigenvectors of their covariance matrix. ``variances`` holds
    the corresponding eigenvalues in descending order, and ``explained`` the explained variance
    ratios. ``identity_error`` is the maximum absolute difference between the measured covariance of
    the whitened vectors and the identity matrix.
    """

    scale: int
    count: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    explained: list[float]
    identity_error: float

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a ``whitened`` column, with one value per component, and a ``deviation`` column.

        ``deviation`` is the squared distance from the mean multiplied by ``count`` squared. It is an
        exact integer, or null on int64 overflow. Rows whose vector is null or contains a null or
        non-finite element are dropped. Dimensions not seen during fitting are ignored. Rows are
        transformed independently, so duplicates are kept. Existing columns with either output name
        are overwritten.
        """
        count, dim, (mean_floor, mean_remainder) = (
            self.count,
            len(self.sums),
            _split_mean(self.count, self.sums),
        )
        project = _build_projection(count, self.sums, self.components, self.variances)

        @arrow_udf("whitened ARRAY<DOUBLE>, deviation LONG")
        def whiten(vectors: pa.Array) -> pa.Array:
            matrix = _to_matrix(vectors, dim)
            whitened = project(matrix)
            lists = Lists(
                whitened.ravel(), np.arange(len(matrix) + 1) * whitened.shape[1]
            )
            columns = [
                lists.to_arrow(),
                _compute_deviations(matrix - mean_floor, mean_remainder, count),
            ]
            return pa.StructArray.from_arrays(columns, ["whitened", "deviation"])

        quantized = F.slice(_quantize(column, self.scale), 1, dim)
        return with_struct_fields(
            df.where(_is_finite_vector(column)), whiten(quantized)
        )


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    *,
    components: int | None = None,
    scale: int = 256,
) -> Whitening:
    """Fit a whitening model on the distinct quantized vectors ``floor(scale * column)``.

    All components are kept by default. Vectors that :meth:`Whitening.transform` would drop are
    excluded. Shorter vectors are zero-padded, and quantized values are clamped to a magnitude of
    2^61. Zero-variance directions cannot be whitened, so fewer than two distinct vectors produce no
    components. Components with equal variances form an arbitrary but deterministic orthonormal
    basis of their eigenspace.

    The input is scanned and shuffled once. The remaining work scales with the fourth power of the
    dimension and is distributed across tasks.
    """
    spark = df.sparkSession
    vectors_df = df.where(_is_finite_vector(column)).select(
        _quantize(column, scale).alias("vector")
    )
    with scratch_scope(spark):
        vectors_df, dim = materialize_and_measure(
            vectors_df.distinct(), F.max(size("vector"))
        )
        moments = _compute_exact_moments(vectors_df, dim or 0)
        count, sums = moments[0, 0], moments[0, 1:]
        scatter = count * moments[1:, 1:] - np.outer(sums, sums)
        num_components = len(scatter) if components is None else components
        eigenvalues, eigenvectors = leading_eigenpairs(spark, scatter, num_components)
        params = (
            count,
            sums.tolist(),
            eigenvectors,
            [float(value / count**2) for value in eigenvalues],
        )
        error = (
            _compute_whitening_error(vectors_df, len(sums), _build_projection(*params))
            if eigenvalues
            else 0.0
        )
    return Whitening(
        scale, *params, [float(value / scatter.trace()) for value in eigenvalues], error
    )


def _is_finite_vector(column: str) -> Column:
    vector = col(column).cast("array<double>")
    return forall(vector, lambda x: F.abs(x) < float("inf"))


def _quantize(column: str, scale: int) -> Column:
    def quantize_element(x: Column) -> Column:
        return floor(
            greatest(
                least(x * scale, lit(_MAX_QUANTIZED_VALUE)), lit(-_MAX_QUANTIZED_VALUE)
            )
        )

    return F.transform(col(column).cast("array<double>"), quantize_element)


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    lists = Lists.from_arrow(vectors)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[lists.owners(), concat_ranges(0, lists.sizes)] = lists.values
    return matrix


def _split_mean(count: int, sums: list[int]) -> np.ndarray:
    """Return the floor of the mean and the remainder (``count`` times its fractional part)."""
    return np.array([divmod(total, count) for total in sums], np.int64).reshape(-1, 2).T


def _compute_deviations(
    centered: np.ndarray, mean_remainder: np.ndarray, count: int
) -> pa.Array:
    """Return squared distances from the mean multiplied by ``count`` squared, or null on overflow.

    Integer arithmetic wraps silently, so a floating-point estimate is used to detect overflow.
    """
    exact = ((centered * count - mean_remainder) ** 2).sum(axis=1)
    estimate = ((centered * float(count) - mean_remainder) ** 2).sum(axis=1)
    return pa.array(exact, mask=(estimate > 1.5 * 2**63) | (exact < 0))


def _build_projection(
    count: int, sums: list[int], components: np.ndarray, variances: list[float]
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that whitens a matrix of quantized vectors.

    It subtracts the integer part of the mean first, so a large mean causes no loss of precision.
    """
    (mean_floor, mean_remainder), weights = (
        _split_mean(count, sums),
        components / np.sqrt(variances)[:, None],
    )
    # Unlike BLAS matmul, einsum rounds a row identically regardless of its position in the batch.
    return lambda matrix: np.einsum(
        "nd,kd->nk", (matrix - mean_floor) - mean_remainder / count, weights
    )


def _compute_exact_moments(vectors_df: DataFrame, dim: int) -> np.ndarray:
    """Sum the outer products ``v * v'`` as Python integers, with a 1 prepended to each vector."""

    def compute_products(matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        matrix = np.insert(matrix, 0, 1, axis=1)
        signs = np.sign(matrix).astype(float)
        magnitudes = np.abs(matrix)
        shifts = range(0, int(magnitudes.max()).bit_length(), _DIGIT_BITS)
        digits = {
            shift: signs * (magnitudes >> shift & (1 << _DIGIT_BITS) - 1)
            for shift in shifts
        }
        for shift_a, shift_b in product(digits, repeat=2):
            yield shift_a + shift_b, (digits[shift_a].T @ digits[shift_b]).astype(
                np.int64
            )

    moments = np.zeros((dim + 1) ** 2, object)
    for shift, cell, total in _sum_block_matrices(
        vectors_df, dim, compute_products, "LONG", "DECIMAL(38)"
    ):
        moments[cell] += int(total) << shift
    return moments.reshape(dim + 1, dim + 1)


def _compute_whitening_error(
    vectors_df: DataFrame, dim: int, project: Callable
) -> float:
    def compute_products(matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        whitened = np.insert(project(matrix), 0, 1.0, axis=1)
        yield whitened.shape[1], whitened.T @ whitened

    widths, _, totals = zip(
        *sorted(
            _sum_block_matrices(vectors_df, dim, compute_products, "DOUBLE", "DOUBLE")
        )
    )
    moments = np.reshape(totals, (-1, widths[0])) / totals[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _sum_block_matrices(
    vectors_df: DataFrame,
    dim: int,
    compute_terms: Callable,
    term_type: str,
    sum_type: str,
) -> Iterator[tuple]:
    """Apply ``compute_terms`` to each block of vectors and sum its matrices by key and cell."""

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in pieces(batches, column="vector"):
            for start in range(0, len(batch), _BLOCK_ROWS):
                yield _to_matrix(batch["vector"][start : start + _BLOCK_ROWS], dim)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(
            enumerate(iter_blocks(batches)),
            lambda item: item[0] // _BLOCKS_PER_PARTIAL_SUM,
        ):
            partial_sums = defaultdict(int)
            for _, block in group:
                for key, matrix in compute_terms(block):
                    partial_sums[key] += matrix
            for key, matrix in partial_sums.items():
                yield pa.record_batch({"key": [key], "cells": [matrix.ravel()]})

    totals_df = (
        vectors_df.mapInArrow(
            compute_partial_sums, f"key LONG, cells ARRAY<{term_type}>"
        )
        .select("key", posexplode("cells").alias("cell", "term"))
        .groupBy("key", "cell")
        .agg(F.sum(col("term").cast(sum_type)))
    )
    return zip(*totals_df.toArrow().to_pydict().values())
