"""Tests for whitening and its eigensolver against dense linear algebra on synthetic vectors."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from curbline.frames import create_small_df
from curbline.llm.jacobi_davidson import NotConverged, largest_eigenpairs, minres
from curbline.llm.queries import whitened_embeddings
from curbline.llm.whitening import Whitening, exact_deviation, fit_whitening, whiten

TOLERANCE = 50 * np.finfo(float).eps

SPECTRA = {
    "flat": np.linspace(60, 70, 300),
    "steep": 0.5 ** np.arange(200),
    "one_huge": np.append(1e8, np.linspace(1, 2, 150)),
    "ties_at_the_cut": np.repeat([5.0, 3.0, 1.0], [10, 30, 100]),
    "ties_beyond_the_subspace": np.repeat([9.0, 4.0, 1.0], 128),
    "identity": np.ones(40),
    "low_rank": np.append([3.0, 2.0, 1.0], np.zeros(100)),
    "zero": np.zeros(30),
    "just_above_the_block": np.linspace(1, 2, 21),
    "fewer_than_wanted": np.array([4.0, 1.0, 2.0]),
    "single": np.array([7.0]),
}


def make_matrix_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def make_embeddings_df(spark, vectors, element_type="double"):
    rows = [
        (i, v.tolist() if isinstance(v, np.ndarray) else v)
        for i, v in enumerate(vectors)
    ]
    return create_small_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).repartition(3)


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_largest_eigenpairs_are_accurate_to_double_precision(spectrum):
    matrix = make_matrix_with_spectrum(SPECTRA[spectrum])
    expected = np.sort(SPECTRA[spectrum])[::-1][:16]
    block_widths = []

    def multiply(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    eigenvalues, eigenvectors, residuals = largest_eigenpairs(
        multiply, len(matrix), 16, TOLERANCE
    )
    atol = 5 * TOLERANCE * expected[0]
    np.testing.assert_allclose(eigenvalues, expected, rtol=0, atol=atol)
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-13
    )
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        <= atol
    )
    assert residuals.max() <= atol and max(block_widths) <= 80


def test_rounding_error_does_not_accumulate_over_hundreds_of_iterations():
    spectrum = np.linspace(60, 70, 768)
    eigenpairs = largest_eigenpairs(
        make_matrix_with_spectrum(spectrum).dot, 768, 16, TOLERANCE, inner_steps=1
    )
    np.testing.assert_allclose(eigenpairs.values, spectrum[:-17:-1], rtol=1e-14)


def test_skips_correction_equation_for_directions_that_complete_the_basis():
    matrix = make_matrix_with_spectrum(np.linspace(60, 70, 64))
    block_widths = []

    def multiply(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    eigenpairs = largest_eigenpairs(multiply, 64, 16, TOLERANCE)
    np.testing.assert_allclose(
        eigenpairs.values, np.linspace(60, 70, 64)[:-17:-1], rtol=1e-14
    )
    assert block_widths == [20] * 9 + [4]


def test_eigensolver_raises_when_not_converged():
    with pytest.raises(NotConverged):
        largest_eigenpairs(
            make_matrix_with_spectrum(SPECTRA["flat"]).dot,
            300,
            16,
            TOLERANCE,
            max_iterations=2,
        )


@pytest.mark.parametrize("steps", [1, 2, 3, 6])
def test_minres_minimizes_residual_over_each_krylov_subspace(steps):
    matrix = make_matrix_with_spectrum(np.linspace(-1, 2, 12))
    shifts = np.array([0.1, 0.9, 0.0])
    rhs_block = np.random.default_rng(1).standard_normal((12, 3)) * [1, 5, 0]
    solutions = minres(lambda block: matrix @ block - block * shifts, rhs_block, steps)
    for solution, rhs, shift in zip(solutions.T, rhs_block.T, shifts, strict=True):
        shifted = matrix - shift * np.eye(12)
        krylov_matrix = np.transpose(
            [np.linalg.matrix_power(shifted, n) @ rhs for n in range(steps)]
        )
        expected = krylov_matrix @ np.linalg.lstsq(shifted @ krylov_matrix, rhs)[0]
        np.testing.assert_allclose(solution, expected, atol=1e-9)


def test_whitening_is_invariant_to_large_mean_offset(spark):
    centred = np.random.default_rng(2).integers(-50, 50, (400, 40)) * np.arange(
        1.0, 41.0
    )
    vectors = make_embeddings_df(spark, centred + 1e14)
    fitted = fit_whitening(vectors, 4)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(centred.T, bias=True))
    np.testing.assert_allclose(fitted.variances, eigenvalues[:-5:-1], rtol=1e-12)
    abs_cosines = np.abs(fitted.components.T @ eigenvectors[:, :-5:-1])
    np.testing.assert_allclose(abs_cosines, np.eye(4), atol=1e-11)
    assert fitted.total_variance == pytest.approx(eigenvalues.sum(), rel=1e-12)
    assert (
        fitted.identity_error < 1e-12
        and fitted.residuals.max() < 1e-13 * eigenvalues[-1]
    )

    result = np.array(
        [row.whitened for row in sorted(whiten(vectors, fitted).collect())]
    )
    expected = (
        (centred - centred.mean(axis=0)) @ fitted.components / np.sqrt(fitted.variances)
    )
    np.testing.assert_allclose(result, expected, atol=1e-11)


def test_excludes_invalid_vectors_and_zero_variance_components(spark):
    valid = [[1.0, 0.0, 5.0], [1.0, 0.0, 5.0], [0.0, 2.0, 5.0], [3.0, 3.0, 5.0]]
    invalid = [
        None,
        [],
        [1.0, None, 2.0],
        [1.0, math.nan, 2.0],
        [-math.inf, 0.0, 0.0],
        [1.0] * 9000,
    ]
    vectors = make_embeddings_df(spark, valid + invalid).withColumns(
        {name: lit("x") for name in ("vector", "whitened", "count", "a.b")}
    )
    fitted = fit_whitening(vectors)
    assert (fitted.count, fitted.components.shape) == (4, (3, 2))
    result = whiten(vectors, fitted)
    rows = [row.whitened for row in sorted(result.collect())]
    assert rows[4:] == [None] * len(invalid) and rows[0] == rows[1]
    np.testing.assert_allclose(
        np.cov(np.transpose(rows[:4]), bias=True), np.eye(2), atol=1e-12
    )
    assert result.columns == vectors.columns


@pytest.mark.parametrize("count", [0, 1, 30])
def test_reloaded_model_whitens_new_vectors_identically(spark, tmp_path, count):
    vectors = np.random.default_rng(4).standard_normal((40, 5))
    path = f"{tmp_path}/fit.json"
    with pytest.raises(FileNotFoundError):
        Whitening.load(spark, path)
    fitted = fit_whitening(make_embeddings_df(spark, vectors[:count]), 3)
    fitted.save(spark, path)
    loaded = Whitening.load(spark, path)
    holdout_df = make_embeddings_df(spark, vectors[30:])
    np.testing.assert_equal(vars(loaded), vars(fitted))
    assert sorted(whiten(holdout_df, loaded).collect()) == sorted(
        whiten(holdout_df, fitted).collect()
    )


def test_deviation_is_exact_beyond_double_precision_and_null_on_long_overflow(spark):
    values = [2**50 + offset for offset in (-(10**10), 1, 200_000_002, 10**10)]
    points = make_embeddings_df(
        spark, [*([value] for value in values), [None], [1, 2]], "long"
    )
    deviation = exact_deviation(points, fit_whitening(points), "embedding")
    actual = [row[1] for row in sorted(points.select("vec_id", deviation).collect())]
    expected = [(4 * value - sum(values)) ** 2 for value in values[1:3]]
    assert (
        actual == [None, *expected, None, None, None]
        and float(expected[0]) != expected[0]
    )


@pytest.mark.parametrize(
    "vectors", [[], [None], [[0.5, 0.25]] * 3], ids=["none", "null", "one"]
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    make_embeddings_df(spark, vectors, "float").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_matches_dense_eigendecomposition_of_distinct_quantized_vectors(
    spark, tmp_path
):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((200, 64)) / 8).astype(np.float32)
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 100, axis=0)])
    invalid = [None, [math.nan] * 64, [None] * 64, [math.inf] * 64, [3e38] * 64]
    embeddings_df = make_embeddings_df(spark, [*vectors, *invalid], "float")
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = whitened_embeddings(spark, str(tmp_path))
    dtypes = " ".join(dtype for _, dtype in result.dtypes)
    assert dtypes == "bigint int bigint bigint double double double"
    rows = result.toPandas().sort_values(["vec_id", "component"])

    quantized = np.floor(64 * vectors.astype(float)).astype(int) + 10**6
    distinct = np.unique(quantized, axis=0)
    scaled = len(distinct) * quantized - distinct.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov((distinct - 10**6).T, bias=True))
    expected = (
        scaled
        / len(distinct)
        @ eigenvectors[:, :-17:-1]
        / np.sqrt(eigenvalues[:-17:-1])
    )
    actual = rows.whitened.to_numpy().reshape(-1, 16)
    np.testing.assert_allclose(
        actual, expected * np.sign(actual[0] * expected[0]), atol=1e-10
    )
    np.testing.assert_allclose(
        rows.explained, np.tile(eigenvalues[:-17:-1] / eigenvalues.sum(), 300), 1e-12
    )
    assert rows.deviation.tolist() == np.repeat((scaled**2).sum(axis=1), 16).tolist()
    assert rows.component.tolist() == list(range(1, 17)) * 300 and set(rows.n) == {200}
    assert rows.identity_error.nunique() == 1 and rows.identity_error.max() < 1e-12
