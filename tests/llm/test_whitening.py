"""Tests for the QDWH eigensolver against NumPy, and for whitening against its definition."""

import numpy as np
import pyarrow as pa
import pytest

from railreach.llm.qdwh import leading_eigenpairs, polar_factor
from railreach.llm.whitening import WhiteningModel
from tests.llm.support import table, with_conflicting_columns
from tests.support import rows

SPECTRA = {
    "even": np.linspace(-1, 2, 64),
    "graded": 10.0 ** -np.arange(12),
    "repeated": np.repeat([3.0, 1.0, 0.0], 5),
    "clustered": 1 + 1e-9 * np.arange(20),
    "shift on an eigenvalue": np.array([1.0, 2.0, 3.0]),
    "zero": np.zeros(4),
    "single": np.array([7.0]),
}


def turned(spectrum: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2)).Q
    return basis * spectrum @ basis.T


def embeddings(spark, vectors):
    types = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
    return with_conflicting_columns(
        table(spark, enumerate(vectors), **types, whitened=pa.string())
    )


def test_polar_factor_matches_svd():
    matrix = turned(np.array([-5, -1e-6, 1e-4, 2, 300]))
    left, _, right = np.linalg.svd(matrix)
    np.testing.assert_allclose(polar_factor(matrix), left @ right, atol=1e-8)


@pytest.mark.parametrize("shape", [turned, np.diag])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name, shape):
    matrix = shape(SPECTRA[name])
    expected = np.sort(SPECTRA[name])[::-1]
    values, vectors = leading_eigenpairs(matrix, 100)
    np.testing.assert_allclose(values, expected, atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    np.testing.assert_allclose(
        leading_eigenpairs(matrix, 2)[0], expected[:2], atol=1e-12
    )


def test_whitening_handles_large_mean_and_ignores_invalid_vectors(spark):
    rng = np.random.default_rng(2)
    valid = 1e7 + rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))
    valid = np.vstack([valid, valid[:1].repeat(150, axis=0)])
    invalid = [
        None,
        [],
        [1.0, 2.0],
        *([0, 0, 0, 0, bad] for bad in (None, np.nan, np.inf, 1e300)),
    ]
    vectors_df = embeddings(spark, [*valid.tolist(), *invalid]).repartition(5)

    model = WhiteningModel.fit(vectors_df, components=3)
    actual = [
        whitened for _, whitened in rows(model.transform(vectors_df).drop("embedding"))
    ]
    variances, axes = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(valid.T, bias=True))
    )
    expected = (valid - valid.mean(axis=0)) @ axes[:, :3] / np.sqrt(variances[:3])
    signs = np.sign(expected[0] * actual[0])
    np.testing.assert_allclose(actual[:450], expected * signs, atol=1e-6)
    np.testing.assert_allclose(model.explained, variances[:3] / variances.sum())
    assert actual[450:] == [None] * len(invalid)
    assert model.identity_error(vectors_df) < 1e-7
    assert model.identity_error(
        embeddings(spark, (2 * valid).tolist())
    ) == pytest.approx(3)


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [
        ([], []),
        ([[0.1, 0.7]] * 7, [()] * 7),
        ([[0.0, 0.0, 5.0], [2.0, 4.0, 5.0]], [(-1,), (1,)]),
    ],
    ids=["no rows", "equal rows", "one direction"],
)
def test_whitening_drops_zero_variance_components(spark, vectors, expected):
    df = embeddings(spark, vectors)
    actual = rows(WhiteningModel.fit(df).transform(df))
    assert [whitened for *_, whitened in actual] == list(map(pytest.approx, expected))
