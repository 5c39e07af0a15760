"""Test contour integration and whitening against NumPy's dense eigensolver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from navloom.llm import feast, queries
from navloom.llm.whitening import fit_whitening
from tests.comparing import assert_rows_equal, assert_scalable, collect_rows
from tests.llm.corpus import INVALID_VECTORS, embeddings

SPECTRA = {
    "even": np.linspace(1, 2, 64),
    "ten decades": np.logspace(0, -10, 40),
    "one giant": np.append(1e6, np.linspace(60, 61, 50)),
    "equal at the cut": np.repeat([9.0, 4.0, 1.0], [5, 40, 3]),
    "nearly equal": 1 + 1e-9 * np.arange(48),
    "low rank": np.append([3.0, 2.0, 2.0], np.zeros(30)),
    "one dimension": np.array([1e-30]),
}


def covariance_with_spectrum(eigenvalues, seed=0):
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return basis * eigenvalues @ basis.T, basis


def reference_whitening(matrix, n_components):
    centred = matrix - matrix.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(matrix))
    variances, axes = values[::-1][:n_components], vectors[:, ::-1][:, :n_components]
    axes = axes * [np.sign(max(axis, key=abs)) for axis in axes.T]
    return centred @ axes / np.sqrt(variances), variances / values.sum()


@pytest.mark.parametrize("rotated", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_finds_leading_eigenpairs(name, rotated):
    spectrum = SPECTRA[name]
    matrix = covariance_with_spectrum(spectrum)[0] if rotated else np.diag(spectrum)
    values, vectors = feast.leading_eigenpairs(matrix, 32)
    tolerance = 1e-13 * spectrum.max()
    assert values == pytest.approx(
        np.sort(spectrum[spectrum > 0])[::-1][:32], rel=0, abs=tolerance
    )
    assert np.abs(matrix @ vectors - vectors * values).max() < tolerance
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-7)


def test_eigenvalues_match_numpy_for_random_covariances_of_any_rank():
    rng = np.random.default_rng(3)
    for _ in range(60):
        n_features = rng.integers(1, 50)
        n_samples = rng.integers(2, 70)
        matrix = np.atleast_2d(np.cov(rng.integers(-3, 4, (n_features, n_samples))))
        expected = np.linalg.eigvalsh(matrix)[::-1][: np.linalg.matrix_rank(matrix)]
        assert feast.leading_eigenpairs(matrix, n_features)[0] == pytest.approx(
            expected, rel=1e-9
        )


def test_inertia_counts_eigenvalues_above_shift():
    spectrum = np.array([-2.0, 0.0, 0.0, 1.0, 3.0, 3.0, 3.0, 8.0])
    shifts = np.arange(-3, 9) + 0.5
    counts = feast.Inertia(covariance_with_spectrum(spectrum)[0]).above(shifts)
    assert list(counts) == [(spectrum > shift).sum() for shift in shifts]
    assert feast.Inertia(np.array([[2.0, 1.0], [1.0, 2.0]])).between(2, 4) == 1


def test_quadrature_projects_onto_eigenspace_inside_contour():
    matrix, basis = covariance_with_spectrum(np.array([1.0, 2.0, 4.9, 5.2, 9.0]))
    projector = basis[:, 2:4] @ basis[:, 2:4].T
    assert feast.project(matrix, 4, 6, np.eye(5)) == pytest.approx(projector, abs=1e-6)


def test_missed_eigenvalue_raises_error(monkeypatch):
    original_project = feast.project

    def project_without_first_axis(matrix, low, high, block):
        return (
            original_project(matrix, low, high, block)
            * (np.arange(len(matrix)) > 0)[:, None]
        )

    monkeypatch.setattr(feast, "project", project_without_first_axis)
    with pytest.raises(np.linalg.LinAlgError, match="An interval has"):
        feast.leading_eigenpairs(covariance_with_spectrum(SPECTRA["even"])[0], 3)


def test_large_mean_does_not_reduce_precision(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-9, 9, (300, 12)) @ rng.integers(-3, 4, (12, 12))
    matrix = np.vstack([matrix, [matrix[0]] * 150])
    df = embeddings(spark, enumerate((matrix + 1e9).tolist())).repartition(5)
    whitening = fit_whitening(df, n_components=7)
    expected, explained = reference_whitening(matrix, 7)
    actual = collect_rows(df.orderBy("vec_id").select(whitening.apply()))
    assert np.array(actual)[:, 0] == pytest.approx(expected, abs=1e-7)
    assert whitening.explained == pytest.approx(explained, rel=1e-12)
    assert whitening.identity_error(df) < 1e-12
    scaled_df = embeddings(spark, enumerate((2.0 * matrix + 1e9).tolist()))
    assert whitening.identity_error(scaled_df) == pytest.approx(3)


@pytest.mark.parametrize(
    "huge", [np.s_[0, 0], np.s_[0], np.s_[:, 3]], ids=["entry", "vector", "dimension"]
)
def test_extreme_outlier_does_not_mask_smaller_components(spark, huge):
    matrix = np.random.default_rng(2).normal(size=(200, 12))
    matrix[huge] *= 4e8
    matrix[1] *= 1e4
    df = embeddings(spark, enumerate(matrix.tolist()))
    whitening = fit_whitening(df, n_components=9)
    _, singular_values, axes = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    assert whitening.variances == pytest.approx(
        singular_values[:9] ** 2 / len(matrix), rel=1e-6
    )
    assert whitening.components == pytest.approx(
        feast.normalise_signs(axes[:9].T), abs=1e-5
    )
    rounding_error = np.spacing(1.0) * singular_values[0] / singular_values[8]
    assert whitening.identity_error(df) < min(16 * rounding_error, 1e-4)


def test_refinement_does_not_treat_rounding_noise_as_component(spark):
    rng = np.random.default_rng(3)
    matrix = (rng.normal(size=(300, 4)) * [1e7, 2e4, 30, 1]) @ rng.normal(size=(4, 16))
    assert (
        len(fit_whitening(embeddings(spark, enumerate(matrix.tolist()))).variances) == 4
    )


def test_ignores_invalid_vectors_and_pads_short_vectors(spark):
    valid_vectors = [[4.0, 0.0, 0.0], [-4.0], [0.0, 2.0], [0.0, -2.0], *[[]] * 4]
    df = embeddings(spark, enumerate(valid_vectors + INVALID_VECTORS))
    whitening = fit_whitening(df)
    assert (whitening.n, list(whitening.variances)) == (8, pytest.approx([4, 1]))
    actual = [vector for (vector,) in collect_rows(df.select(whitening.apply()))]
    expected = np.array([[2, 0], [-2, 0], [0, 2], [0, -2], *[[0, 0]] * 4])
    assert np.array(actual[:8]) == pytest.approx(expected)
    assert actual[8:] == [None] * len(INVALID_VECTORS)


@pytest.mark.parametrize(
    "vectors", [[], INVALID_VECTORS, [[]], [[0.1, 0.7, 1 / 3]] * 4001]
)
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    df = embeddings(spark, enumerate(vectors))
    assert not len(fit_whitening(df).variances)
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert not queries.whitened_components(spark, str(tmp_path)).collect()


def test_whitened_components_query_matches_dense_solver(spark, sample_dir):
    df = queries.read(spark, sample_dir, "embeddings").select("vec_id", "embedding")
    ids, vectors = zip(*collect_rows(df))
    matrix = np.array([[math.floor(64 * x) for x in vector] for vector in vectors])
    n, (whitened, explained) = len(ids), reference_whitening(matrix, 32)
    deviations = ((n * matrix - matrix.sum(axis=0)) ** 2).sum(axis=1).tolist()
    expected = [
        (vec_id, index + 1, n, deviation, float(value), float(explained[index]), 0.0)
        for vec_id, deviation, values in zip(ids, deviations, whitened)
        for index, value in enumerate(values)
    ]
    result_df = queries.whitened_components(spark, sample_dir)
    assert_scalable(result_df)
    assert_rows_equal(result_df, expected)
