import math

import numpy as np
import pytest

from orderloom.llm import jobs
from orderloom.llm.spectral import leading_eigenpairs, polar_factor
from orderloom.llm.whitening import fit_whitening, compute_moments, whiten

SCHEMA = (
    "vec_id long, embedding array<double>, whitened string, point string, pos string"
)
SPECTRA = {
    "even": np.linspace(1, 2, 64),
    "steep": 0.5 ** np.arange(60),
    "tied": np.repeat([3.0, 2.0, 2.0 + 1e-13, 0.0, -1.0], 7),
    "one spike": np.append(1e9, np.ones(30)),
    "all equal": np.full(9, 4.0),
    "huge": np.arange(5) * 1e200,
    "zero": np.zeros(3),
    "single": np.ones(1),
}


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        [(*row, "other", "other", "other") for row in rows], SCHEMA
    ).repartition(3)


def run_whitening(spark, data_dir, rows):
    make_vectors_df(spark, rows).write.parquet(f"{data_dir}/embeddings.parquet")
    return jobs.whitened_embeddings(spark, str(data_dir))


def assert_matches_numpy_whitening(result_df, rows):
    points = (
        np.floor(64 * np.array([vector for _, vector in rows], float)).astype(np.int64)
        + 1_000_000
    )
    unique_points = np.unique(points, axis=0)
    n = len(unique_points)
    covariance = np.cov(unique_points.T, bias=True)
    variances, components = (
        array[..., ::-1][..., :16] for array in np.linalg.eigh(covariance)
    )
    pdf = result_df.toPandas().sort_values(["vec_id", "component"])
    assert pdf.vec_id.tolist() == [vec_id for vec_id, _ in rows for _ in variances]
    assert pdf.component.tolist() == list(range(1, len(variances) + 1)) * len(
        rows
    ) and set(pdf.n) == {n}
    assert (
        pdf.deviation[pdf.component == 1].tolist()
        == ((n * points - unique_points.sum(0)) ** 2).sum(1).tolist()
    )
    actual = pdf.whitened.to_numpy().reshape(len(rows), -1)
    expected = (points - unique_points.mean(axis=0)) @ components / np.sqrt(variances)
    assert actual == pytest.approx(
        expected * np.sign((actual * expected).sum(axis=0)), abs=1e-8
    )
    assert pdf.explained[: len(variances)].tolist() == pytest.approx(
        variances / np.trace(covariance), rel=1e-10
    )
    assert pdf.identity_error.nunique() == 1 and pdf.identity_error.max() < 1e-10


def test_polar_factor_matches_svd():
    left, _, right = np.linalg.svd(np.random.default_rng(1).standard_normal((40, 40)))
    factor = polar_factor(left * np.logspace(3, -4, 40) @ right)
    assert factor == pytest.approx(
        left @ right, abs=1e-8
    ) and factor.T @ factor == pytest.approx(np.eye(40), abs=1e-14)


@pytest.mark.parametrize("count", [3, 100])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name, count):
    spectrum = SPECTRA[name]
    rotation = np.linalg.qr(
        np.random.default_rng(2).standard_normal((len(spectrum),) * 2)
    ).Q
    matrix = rotation * spectrum @ rotation.T
    tolerance = 1e-13 * np.abs(spectrum).max()
    eigenvalues, eigenvectors = leading_eigenpairs((matrix + matrix.T) / 2, count)
    assert eigenvalues == pytest.approx(np.sort(spectrum)[::-1][:count], abs=tolerance)
    assert matrix @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, abs=tolerance
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )


def test_shift_equal_to_eigenvalue_is_perturbed():
    eigenvalues, _ = leading_eigenpairs(
        np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]]), 3
    )
    assert eigenvalues == pytest.approx(
        [2 + math.sqrt(2), 2, 2 - math.sqrt(2)], abs=1e-14
    )


def test_whitening_matches_numpy_on_sample_data(spark, sample_dir):
    rows = sorted(
        jobs.read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    result_df = jobs.whitened_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert_matches_numpy_whitening(result_df, rows)


def test_drops_invalid_vectors_and_deduplicates_before_fitting(spark, tmp_path):
    valid = np.random.default_rng(3).standard_normal((30, 3)).tolist()
    valid = list(enumerate(valid + valid[:1] * 20))
    invalid = [
        None,
        [],
        [1.0, 2.0],
        [1.0, None, 0.0],
        *([0.0, 0.0, value] for value in (math.nan, -math.inf, 1e30)),
    ]
    assert_matches_numpy_whitening(
        run_whitening(spark, tmp_path, valid + list(enumerate(invalid, 100))), valid
    )


def test_whitens_tied_variances_and_drops_zero_variance_components_at_large_offset(
    spark,
):
    corners = [(None, [1e9 + x, 1e9 + y, 1e9]) for x in (0, 1) for y in (0, 1)]
    vectors_df = make_vectors_df(
        spark, [*corners, *corners, (1, None), (2, [0.0] * 5000)]
    )
    model = fit_whitening(vectors_df)
    assert (model.count, model.variances.tolist()) == (8, [0.25, 0.25])
    result_df = whiten(vectors_df, model)
    assert (
        result_df.columns == vectors_df.columns
        and result_df.where("whitened IS NULL AND point = 'other'").count() == 2
    )
    assert compute_moments(result_df, "whitened").covariance == pytest.approx(np.eye(2))


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_fewer_than_two_distinct_vectors_returns_no_components(spark, tmp_path, rows):
    assert run_whitening(spark, tmp_path, rows).collect() == []
