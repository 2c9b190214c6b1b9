"""Test spectrum slicing and whitening against a dense eigensolver."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from earshot.llm import queries
from earshot.llm.spectrum import count_eigenvalues_above, find_leading_eigenpairs
from earshot.llm.whitening import fit_whitening, compute_moments
from tests.llm.corpora import make_corpus_df
from tests.support import collect_dicts, collect_tuples

SPECTRA = {
    "spread": np.linspace(1, 2, 40),
    "graded": 10.0 ** -np.arange(9),
    "tied": [5, 5, 5, 2, 2, 1],
    "nearly tied": [1, 1 + 1e-7, 1 + 1e-10, 1 + 1e-13, 0.5],
    "flat": [3] * 12,
    "deficient": [4, 1, 0, 0, 0],
    "single": [7],
    "huge": [1e200, 3e199],
}


def make_embeddings_df(spark, rows):
    return make_corpus_df(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).selectExpr(
        "*",
        *(
            f"'extra' AS {name}"
            for name in ("whitened", "vector", "pos", "col", "size", "component")
        ),
    )


def dense_whitening(vectors, n_components):
    centred = vectors - vectors.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(vectors))
    top_eigenvalues = eigenvalues[::-1][:n_components]
    return (
        centred @ eigenvectors[:, ::-1][:, :n_components] / np.sqrt(top_eigenvalues),
        top_eigenvalues / eigenvalues.sum(),
    )


def assert_equal_up_to_sign(actual, expected):
    assert actual * np.sign((actual * expected).sum(axis=0)) == pytest.approx(
        expected, abs=1e-7
    )


def test_eigenvalue_count_above_shift_matches_dense_solver():
    rng = np.random.default_rng(1)
    for size in [1, 2, 3, 5, 17] * 20:
        matrix = rng.normal(size=(size, size)) * (rng.random((size, size)) < 0.7)
        matrix = matrix + matrix.T
        np.fill_diagonal(matrix, 0.25)
        eigenvalues = np.linalg.eigvalsh(matrix)
        for shift in (0.25, rng.normal(), *(eigenvalues + 1e-9)):
            if np.abs(eigenvalues - shift).min() > 1e-12:
                assert (
                    count_eigenvalues_above(matrix, shift)
                    == (eigenvalues > shift).sum()
                )
    assert [count_eigenvalues_above(np.eye(3), shift) for shift in (0.5, 1)] == [3, 0]


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("seed", range(4))
def test_eigenpairs_are_accurate_and_sorted_descending(name, seed):
    spectrum = np.array(SPECTRA[name], float)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(spectrum),) * 2))[
        0
    ]
    matrix = basis * spectrum @ basis.T if seed else np.diag(spectrum)
    eigenvalues, eigenvectors = find_leading_eigenpairs((matrix + matrix.T) / 2, 100)
    tolerance = 1e-12 * spectrum.max()
    assert eigenvalues == pytest.approx(
        sorted(spectrum[spectrum > 0], reverse=True), rel=0, abs=tolerance
    )
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        < tolerance
    )
    assert eigenvectors @ eigenvectors.T == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )


def test_whitening_skips_invalid_rows_and_is_stable_with_large_offset(scattered):
    vectors = (
        np.random.default_rng(2).integers(-500, 500, (64, 5)) * np.arange(1, 6) + 1e12
    )
    vectors[-1] = vectors[-2]
    valid_rows = [(min(i, 62), vector) for i, vector in enumerate(vectors.tolist())]
    invalid_vectors = [
        None,
        [],
        [1.0],
        *([1.0] * 4 + [value] for value in (None, np.nan, np.inf, -np.inf)),
    ]
    embeddings_df = make_embeddings_df(
        scattered, valid_rows + [(None, vector) for vector in invalid_vectors]
    )
    model = fit_whitening(embeddings_df, components=3)
    whitened_df = model.apply(embeddings_df)
    assert whitened_df.columns == embeddings_df.columns and model.moments.count == 64
    assert collect_tuples(whitened_df.where("vec_id IS NULL").select("whitened")) == [
        (None,)
    ] * len(invalid_vectors)

    expected, explained_variance_ratio = dense_whitening(vectors, 3)
    actual = collect_dicts(whitened_df.where("vec_id IS NOT NULL").orderBy("vec_id"))
    assert_equal_up_to_sign(np.array([row["whitened"] for row in actual]), expected)
    assert model.explained == pytest.approx(explained_variance_ratio)
    assert compute_moments(whitened_df, "whitened").covariance == pytest.approx(
        np.eye(3), abs=1e-12
    )
    assert queries.list_components(embeddings_df, model).count() == 64 * 3


@pytest.mark.parametrize(
    ("vectors", "rank"),
    [
        ([], 0),
        ([None], 0),
        ([[]], 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[0.0, 1, 2], [1.0, 3, 5], [2.0, 5, 8]], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, rank):
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    model = fit_whitening(embeddings_df)
    assert len(model.components) == rank
    assert queries.list_components(embeddings_df, model).count() == rank * len(vectors)


def test_report_matches_dense_whitening_on_sample_embeddings(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    expected, explained_variance_ratio = dense_whitening(
        np.array(table["embedding"].to_pylist()), 8
    )
    report = (
        queries.whitened_embeddings(spark, sample)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    assert_equal_up_to_sign(report["whitened"].to_numpy().reshape(-1, 8), expected)
    assert report["explained"].to_pylist()[:8] == pytest.approx(
        explained_variance_ratio
    )
    assert report["identity_error"].unique().to_pylist() == [
        pytest.approx(0, abs=1e-12)
    ]
