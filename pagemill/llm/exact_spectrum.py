"""Compute the leading eigenvalues and eigenvectors from the exact characteristic polynomial.

The input is a scatter matrix of Python integers, so it is symmetric positive semidefinite. Spark
tasks compute its polynomial modulo many primes, and the results are combined using the Chinese
remainder theorem. Counting roots in exact arithmetic then gives the rank and all multiplicities
without a tolerance. Each root's eigenvectors span the null space of the shifted matrix and are
found by inverse iteration. Roots are partitioned across tasks by their rank in descending order.
All data sizes here depend only on the matrix dimension.
"""

import decimal
import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_ROOT_PRECISION_BITS = 128
_ITERATIONS = 3
_REFINEMENT_STEPS = 12


class RootInterval(NamedTuple):
    """An interval ``(low, high]`` with ``multiplicity`` eigenvalues in it and ``rank`` above it."""

    low: Fraction
    high: Fraction
    multiplicity: int
    rank: int


def leading_eigenpairs(
    spark: SparkSession, matrix: np.ndarray, count: int
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to ``count`` positive eigenvalues, largest first, and their eigenvectors.

    The eigenvectors are orthonormal rows, each signed so its largest-magnitude entry is positive.
    """
    if count < 1 or not matrix.any():
        return [], np.zeros((0, len(matrix)))
    shared_args = matrix, characteristic_polynomial(spark, matrix)
    fields = "value STRING, vector ARRAY<DOUBLE>"
    eigenpairs = _map_ranges(
        spark, _compute_eigenpairs, shared_args, min(count, len(matrix)), fields
    )[:count]
    vectors = np.linalg.qr(np.stack(eigenpairs["vector"].to_numpy()).T).Q.T
    signs = np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])
    return (
        list(map(Fraction, eigenpairs["value"].to_pylist())),
        vectors * signs[:, None],
    )


def _compute_eigenpairs(
    matrix: np.ndarray, polynomial: Sequence[int], ranks: range
) -> Iterator[dict]:
    for root in isolate_largest_roots(polynomial, ranks.stop, skip=ranks.start):
        for rank, vector in enumerate(null_space(matrix, root), start=root.rank):
            yield {"id": rank, "value": str(root.high), "vector": vector}


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Return the coefficients of ``det(x * I - matrix)``, highest degree first."""
    size = len(matrix)
    # The coefficients' absolute values sum to the product of 1 + e over all eigenvalues e.
    bound = (2 + int(matrix.trace()) // size) ** size
    primes, modulus = [], 1
    for prime in _primes_below(math.isqrt(2**63 // (size + 2))):
        primes.append(prime)
        if (modulus := modulus * prime) > 2 * bound:
            break
    crt_sum = np.zeros(size + 1, object)
    residue_table = _map_ranges(
        spark, _compute_residues, (matrix, primes), len(primes), "residues ARRAY<LONG>"
    )
    for prime, residues in zip(primes, residue_table["residues"].to_numpy()):
        cofactor = modulus // prime
        crt_sum += residues.astype(object) * (cofactor * pow(cofactor, -1, prime))
    return ((crt_sum + bound) % modulus - bound).tolist()


def _compute_residues(
    matrix: np.ndarray, primes: Sequence[int], numbers: range
) -> Iterator[dict]:
    return (
        {"id": i, "residues": polynomial_modulo(matrix, primes[i])} for i in numbers
    )


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo ``prime``.

    The prime must be small enough for a row's dot product to fit in 63 bits.
    """
    size = len(matrix)
    hessenberg = _to_hessenberg((matrix % prime).astype(np.int64), prime)
    # Row k is the polynomial of the leading k-by-k block, expanded along its last column.
    block_polys = np.zeros((size + 1, size + 1), np.int64)
    block_polys[0, -1] = 1
    subdiag_products = np.ones(size, np.int64)
    for k in range(size):
        subdiag_products[:k] = subdiag_products[:k] * hessenberg[k, k - 1] % prime
        factors = hessenberg[: k + 1, k] * subdiag_products[: k + 1] % prime
        block_polys[k + 1] = (
            np.roll(block_polys[k], -1) - factors @ block_polys[: k + 1]
        ) % prime
    return block_polys[size]


def _to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce a matrix in place to a similar upper Hessenberg matrix modulo ``prime``."""
    for k in range(1, len(matrix) - 1):
        if len(nonzero_rows := k + np.flatnonzero(matrix[k:, k - 1])):
            swap = [k, nonzero_rows[0]]
            matrix[swap] = matrix[swap[::-1]]
            matrix[:, swap] = matrix[:, swap[::-1]]
            factors = (
                matrix[k + 1 :, k - 1] * pow(int(matrix[k, k - 1]), -1, prime) % prime
            )
            submatrix = matrix[k + 1 :, k - 1 :]
            submatrix[:] = (submatrix - np.outer(factors, matrix[k, k - 1 :])) % prime
            matrix[:, k] = (matrix[:, k] + matrix[:, k + 1 :] @ factors) % prime
    return matrix


def isolate_largest_roots(
    polynomial: Sequence[int], count: int, skip: int = 0
) -> list[RootInterval]:
    """Isolate up to ``count`` of the largest positive roots in narrow intervals by bisection.

    All roots must be real and non-negative. Roots that are indistinguishable at 128-bit precision
    are treated as one repeated root. Intervals with a rank below ``skip`` are omitted, so the work
    can be partitioned across tasks by rank.
    """
    upper_bound = Fraction(1 << abs(polynomial[1]).bit_length())
    roots = []
    stack = [
        RootInterval(
            Fraction(0), upper_bound, _count_roots_above(polynomial, Fraction(0)), 0
        )
    ]
    while stack and stack[-1].rank < count:
        low, high, num_roots, rank = interval = stack.pop()
        if not num_roots or rank + num_roots <= skip:
            continue
        if (high - low) * 2**_ROOT_PRECISION_BITS <= low:
            if rank >= skip:
                roots.append(interval)
            continue
        midpoint = (low + high) / 2
        if num_roots > 1:
            num_upper = _count_roots_above(polynomial, midpoint) - rank
        else:
            # The polynomial's sign at a point gives the parity of the number of roots above it.
            num_upper = int(
                next(_taylor_terms(polynomial, midpoint)) * (-1) ** rank < 0
            )
        stack.append(
            RootInterval(low, midpoint, num_roots - num_upper, rank + num_upper)
        )
        stack.append(RootInterval(midpoint, high, num_upper, rank))
    return roots


def _count_roots_above(polynomial: Sequence[int], point: Fraction) -> int:
    """Count roots above ``point`` using Descartes' rule of signs (exact if all roots are real)."""
    signs = [term > 0 for term in _taylor_terms(polynomial, point) if term]
    return sum(left != right for left, right in pairwise(signs))


def _taylor_terms(polynomial: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the Taylor coefficients at a dyadic rational, constant first."""
    numerator = point.numerator
    shift = point.denominator.bit_length() - 1
    terms = [coefficient << shift * i for i, coefficient in enumerate(polynomial)]
    while terms:
        terms = list(accumulate(terms, lambda acc, term: acc * numerator + term))
        yield terms.pop()


def null_space(matrix: np.ndarray, root: RootInterval) -> np.ndarray:
    """Return row vectors spanning the eigenspace of a root, to the precision of its interval."""
    precision_bits = (
        2 * _ROOT_PRECISION_BITS + math.ceil(matrix.trace() / root.low).bit_length()
    )
    initial_vectors = np.random.default_rng(root.rank).normal(
        size=(len(matrix), root.multiplicity)
    )
    vectors = _by_exact_residuals(matrix, root, initial_vectors, precision_bits)
    if vectors is None:
        vectors = _in_long_decimals(matrix, root, initial_vectors, precision_bits)
    return (vectors / np.abs(vectors).max(axis=0)).T.astype(float)


def _by_exact_residuals(
    matrix: np.ndarray, root: RootInterval, start: np.ndarray, precision_bits: int
) -> np.ndarray | None:
    """Run mixed-precision inverse iteration, refining big-integer vectors with float64 corrections.

    Only the residuals need arbitrary precision, at O(n^2) cost, and they also verify the result.
    Returns None if float64 cannot separate the root from its neighbors.
    """
    to_integers, (size, num_vectors) = np.vectorize(int, [object]), start.shape
    trace, (numerator, denominator) = matrix.trace(), root.high.as_integer_ratio()
    shifted = matrix.astype(float) / float(trace) - float(root.high / trace) * np.eye(
        size
    )
    # Bordering makes the matrix nonsingular. Solving for the border is one inverse iteration step.
    border = start
    zero_block = np.zeros((num_vectors, num_vectors))
    for _ in range(2):
        try:
            inverse = np.linalg.inv(
                np.block([[shifted, border], [border.T, zero_block]])
            )
        except np.linalg.LinAlgError:
            return None
        border = np.linalg.qr(inverse[:size, size:]).Q
    vectors = to_integers(border * 2.0**64) << precision_bits
    for _ in range(_REFINEMENT_STEPS):
        residuals = matrix @ vectors - vectors * numerator // denominator
        residual_norms = np.abs(residuals).max(axis=0)
        vector_norms = np.abs(vectors).max(axis=0)
        if (residual_norms < vector_norms * 2 * size * (root.high - root.low)).all():
            return vectors
        scale = max(residual_norms) + 1
        corrections = inverse[:size, :size] @ (residuals / scale).astype(float)
        vectors = vectors - to_integers(corrections * 2.0**64) * scale // (trace << 64)
    return None


def _in_long_decimals(
    matrix: np.ndarray, root: RootInterval, start: np.ndarray, precision_bits: int
) -> np.ndarray:
    """Run inverse iteration in arbitrary-precision decimals. Works for any root, at O(n^3) cost."""
    with decimal.localcontext(prec=math.ceil(precision_bits * math.log10(2))):
        # Offset the shift from the root so the matrix is nearly singular but still invertible.
        shift = root.high + (root.high - root.low) / 3
        to_decimals = np.vectorize(decimal.Decimal, [object])
        shifted = to_decimals(matrix)
        diagonal = np.diag_indices(len(matrix))
        shifted[diagonal] -= decimal.Decimal(shift.numerator) / shift.denominator
        solve = _make_lu_solver(shifted)
        vectors = to_decimals(start)
        for _ in range(_ITERATIONS):
            vectors = solve(vectors)
            vectors /= np.abs(vectors).max(axis=0)
        return vectors


def _make_lu_solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize in place with partial pivoting; return a solver for multiple right-hand sides."""
    permutation = np.arange(len(matrix))
    for k in range(len(matrix)):
        swap = [k, k + np.abs(matrix[k:, k]).argmax()]
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = rhs[permutation]
        for k in range(len(matrix)):
            solution[k + 1 :] -= np.outer(matrix[k + 1 :, k], solution[k])
        for k in reversed(range(len(matrix))):
            solution[k] /= matrix[k, k]
            solution[:k] -= np.outer(matrix[:k, k], solution[k])
        return solution

    return solve


def _primes_below(limit: int) -> Iterator[int]:
    divisors = np.arange(2, math.isqrt(limit) + 1)
    return (
        candidate
        for candidate in range(limit - 1, limit // 2, -1)
        if (candidate % divisors).all()
    )


def _map_ranges(
    spark: SparkSession, compute: Callable, given: tuple, count: int, fields: str
) -> pa.Table:
    """Run ``compute(*given, ids)`` on Spark for each batch of ids in ``range(count)``.

    Returns the collected rows, sorted by ``id``.
    """
    broadcast_args = spark.sparkContext.broadcast(given)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first_id = batch["id"][0].as_py()
            if rows := list(
                compute(*broadcast_args.value, range(first_id, first_id + len(batch)))
            ):
                yield pa.RecordBatch.from_pylist(rows)

    ids_df = spark.range(0, count, 1, min(count, spark.sparkContext.defaultParallelism))
    result = ids_df.mapInArrow(process_partition, f"id LONG, {fields}").toArrow()
    broadcast_args.destroy()
    return result.sort_by("id")
