"""Test whitening against NumPy's eigensolver and on spectra beyond double precision."""

from fractions import Fraction

import numpy as np
import pytest

from pagemill.llm import exact_spectrum
from pagemill.llm.exact_spectrum import (
    characteristic_polynomial,
    isolate_largest_roots,
    leading_eigenpairs,
)
from pagemill.llm.jobs import whitened_embeddings
from pagemill.llm.whitening import fit_whitening
from tests.llm.corpora import read_rows, table, with_conflicting_columns


def embeddings(spark, vectors):
    return table(spark, enumerate(vectors), "vec_id LONG, embedding ARRAY<DOUBLE>")


def reference_characteristic_polynomial(matrix):
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (
            power + coefficients[-1] * np.eye(len(matrix), dtype=int).astype(object)
        )
        coefficients.append(-power.trace() // step)
    return coefficients


@pytest.mark.parametrize(
    "rows, size, bits", [(1, 1, 3), (3, 9, 1), (30, 12, 60), (20, 20, 0)]
)
def test_characteristic_polynomial_is_exact(spark, rows, size, bits):
    rng = np.random.default_rng(size)
    entries = rng.integers(-(2**bits), 2**bits + 1, (rows, size)).astype(object)
    entries[rng.random(entries.shape) < 0.8 * (bits == 0)] = 0
    scatter = entries.T @ entries
    assert characteristic_polynomial(
        spark, scatter
    ) == reference_characteristic_polynomial(scatter)


def test_root_isolation_handles_close_repeated_and_zero_roots():
    polynomial = np.ones(1, object)
    for root in (10**30 + 1, 10**30, 64, 64, 64, 1, 0, 0):
        polynomial = np.convolve(polynomial, np.array([1, -root], object))
    roots = isolate_largest_roots(polynomial.tolist(), 99)
    assert [root.multiplicity for root in roots] == [1, 1, 3, 1]
    for root, exact in zip(roots, (10**30 + 1, 10**30, 64, 1)):
        assert exact * (1 - Fraction(1, 2**127)) < root.low < exact <= root.high
    assert isolate_largest_roots(polynomial.tolist(), 3) == roots[:3]
    roots_by_rank = [
        isolate_largest_roots(polynomial.tolist(), rank + 1, skip=rank)
        for rank in range(8)
    ]
    assert sum(roots_by_rank, []) == roots


def test_eigenvectors_are_correct_when_eigenvalues_tie_in_double_precision(spark):
    orthogonal_basis = np.array([[1, 2, 2], [2, 1, -2], [2, -2, 1]], object)
    matrix = (
        orthogonal_basis.T
        @ np.diag(np.array([10**25 + 1, 10**25, 1], object))
        @ orthogonal_basis
    )
    eigenvalues, eigenvectors = leading_eigenpairs(spark, matrix, 3)
    assert [round(value / 9) for value in eigenvalues] == [10**25 + 1, 10**25, 1]
    assert np.abs(eigenvectors) == pytest.approx(
        np.abs(orthogonal_basis.astype(float)) / 3, abs=1e-15
    )


@pytest.mark.parametrize("repeats", [1, 3])
def test_exact_residual_and_high_precision_solvers_give_same_eigenspaces(
    monkeypatch, repeats
):
    entries = np.random.default_rng(3).integers(-(2**40), 2**40, (9, 6)).astype(object)
    matrix = np.kron(np.eye(repeats, dtype=int), entries.T @ entries)
    roots = isolate_largest_roots(
        reference_characteristic_polynomial(matrix), len(matrix)
    )

    def compute_projectors(disabled_solver):
        with monkeypatch.context() as patch:
            patch.setattr(exact_spectrum, disabled_solver, lambda *_: None)
            bases = [
                np.linalg.qr(exact_spectrum.null_space(matrix, root).T).Q
                for root in roots
            ]
        return np.array([basis @ basis.T for basis in bases])

    assert [root.multiplicity for root in roots] == [repeats] * 6
    expected = compute_projectors(disabled_solver="_by_exact_residuals")
    assert compute_projectors(disabled_solver="_in_long_decimals") == pytest.approx(
        expected, abs=1e-13
    )


def test_fits_all_components_of_high_dimensional_vectors_across_batches(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    vectors = np.random.default_rng(4).normal(size=(600, 128)) * np.geomspace(
        8, 0.1, 128
    )
    model = fit_whitening(embeddings(spark, vectors.tolist()))
    variances = np.linalg.eigvalsh(np.cov(np.floor(256 * vectors).T, bias=True))
    assert model.variances == pytest.approx(variances[::-1], rel=1e-10)
    assert model.identity_error < 1e-12


def test_job_matches_numpy(spark, samples):
    rows = read_rows(samples / "sf0.01", "embeddings")
    quantized = np.floor(256 * np.array([row["embedding"] for row in rows])).astype(
        np.int64
    )
    distinct = np.unique(quantized, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    deviations = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)
    result = whitened_embeddings(spark, str(samples / "sf0.01")).toPandas()
    assert len(result) == 4 * len(rows)
    assert set(result.n) == {len(distinct)} and result.identity_error.max() < 1e-12
    for component, actual in result.groupby("component"):
        actual = actual.set_index("vec_id").loc[[row["vec_id"] for row in rows]]
        variance = variances[-component]
        whitened = actual.whitened.to_numpy()
        expected = (
            (quantized - distinct.mean(axis=0))
            @ eigenvectors[:, -component]
            / np.sqrt(variance)
        )
        assert whitened * np.sign(whitened @ expected) == pytest.approx(
            expected, abs=1e-10
        )
        assert actual.explained.to_numpy() == pytest.approx(
            variance / variances.sum(), rel=1e-12
        )
        assert actual.deviation.tolist() == deviations.tolist()


def test_model_is_unaffected_by_duplicates_invalid_rows_and_partitioning(
    spark, as_if_large
):
    vectors = np.random.default_rng(1).normal(size=(40, 5)).tolist()
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan")] * 5,
        [0.0] * 8 + [float("-inf")],
    ]
    baseline = fit_whitening(embeddings(spark, vectors).coalesce(1))
    df = embeddings(spark, vectors + vectors[:1] * 30 + invalid_vectors).repartition(7)
    model = fit_whitening(with_conflicting_columns(df, "vector"))
    assert (model.count, model.variances) == (40, baseline.variances)
    assert np.array_equal(model.components, baseline.components)
    actual = sorted(
        model.transform(with_conflicting_columns(df, "Whitened", "deviation")).collect()
    )
    assert [row.vec_id for row in actual] == list(range(70))
    assert all(row.whitened == actual[0].whitened for row in actual[40:])
    whitened = np.array([row.whitened for row in actual[:40]])
    assert np.cov(whitened.T, bias=True) == pytest.approx(np.eye(5), abs=1e-12)


def test_handles_tied_variances_constant_dimensions_and_ragged_vectors(spark):
    corners = [[], [1.0], [0.0, 1.0], [1.0, 1.0, 0.0]]
    model = fit_whitening(embeddings(spark, corners), components=4)
    assert (model.variances, model.explained) == ([128.0**2] * 2, [0.5] * 2)
    assert model.identity_error < 1e-14
    actual = model.transform(embeddings(spark, corners)).collect()
    assert [row.deviation for row in actual] == [2 * 512**2] * 4


def test_large_values_do_not_lose_precision(spark):
    unscaled = np.random.default_rng(2).integers(-99, 99, (30, 3)).astype(float)
    vectors = (unscaled * [2.0**40, 1, 1] + [0, 2.0**50, 0]).tolist()
    model = fit_whitening(embeddings(spark, vectors))
    assert model.sums == [
        sum(int(256 * entry) for entry in column) for column in zip(*vectors)
    ]
    assert len(model.variances) == 3 and model.identity_error < 1e-12
    overflow_row = model.transform(embeddings(spark, [[1e300, -1e300, 0.0]])).first()
    assert overflow_row.deviation is None and np.isfinite(overflow_row.whitened).all()


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.5, 1.0]] * 3])
def test_zero_variance_input_yields_no_components(spark, tmp_path, vectors):
    embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
