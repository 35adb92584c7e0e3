import numpy as np
import pytest

from synthledger.llm import jobs, qdwh, whitening
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_dicts

SPECTRA = {
    "spread": lambda rng, size: rng.standard_normal(size),
    "graded": lambda rng, size: 10.0 ** -rng.integers(0, 18, size),
    "repeated": lambda rng, size: rng.integers(0, 3, size),
    "clustered": lambda rng, size: 1 + 1e-13 * rng.random(size),
    "huge": lambda rng, size: 1e100 * rng.random(size),
}


def table(spark, vectors, element_type="double"):
    return create_df(
        spark, f"vec_id long, embedding array<{element_type}>", enumerate(vectors)
    )


def make_correlated_data(rows, dimensions):
    rng = np.random.default_rng(rows)
    return rng.standard_normal((rows, dimensions)) @ rng.standard_normal(
        (dimensions, dimensions)
    )


def assert_valid_eigendecomposition(matrix, count):
    eigenvalues, eigenvectors = qdwh.top_eigenpairs(matrix, count)
    tolerance = 1e-13 * np.linalg.norm(matrix)
    assert eigenvalues == pytest.approx(
        np.linalg.eigvalsh(matrix)[::-1][:count], abs=tolerance
    )
    assert matrix @ eigenvectors == pytest.approx(
        eigenvectors * eigenvalues, abs=tolerance
    )
    assert eigenvectors.T @ eigenvectors == pytest.approx(
        np.eye(len(eigenvalues)), abs=1e-13
    )


@pytest.mark.parametrize("spectrum", SPECTRA)
@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_eigenpairs_are_accurate_to_double_precision(spectrum, size):
    rng = np.random.default_rng(size)
    basis = np.linalg.qr(rng.standard_normal((size, size))).Q
    matrix = (basis * SPECTRA[spectrum](rng, size)) @ basis.T
    for count in (size, 3):
        assert_valid_eigendecomposition((matrix + matrix.T) / 2, count)


def test_shift_equal_to_eigenvalue_is_replaced():
    assert_valid_eigendecomposition(np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]]), 3)
    assert_valid_eigendecomposition(np.zeros((3, 3)), 3)


def test_polar_factor_matches_svd():
    u, _, vt = np.linalg.svd(make_correlated_data(12, 12))
    matrix = (u * np.logspace(0, -6, 12)) @ vt
    assert qdwh.polar_factor(matrix) == pytest.approx(u @ vt, abs=1e-9)


def test_fit_is_numerically_stable_with_large_mean(spark, as_if_large):
    vectors = make_correlated_data(500, 6) + 1e9
    df = table(spark, vectors.tolist())
    model = whitening.fit(df.repartition(7))
    expected = np.linalg.eigvalsh(np.cov((vectors - 1e9).T, bias=True))[::-1]
    assert (model.count, model.variances) == (500, pytest.approx(expected, rel=1e-10))
    whitened_df = whitening.whiten(df, model)
    values = np.array([row["whitened"] for row in collect_dicts(whitened_df)])
    assert np.cov(values.T, bias=True) == pytest.approx(np.eye(6), abs=1e-10)
    assert "Exchange" not in get_physical_plan(whitened_df)


def test_identity_error_is_computed_from_input_data(spark):
    vectors = make_correlated_data(100, 4)
    model = whitening.fit(table(spark, vectors.tolist()))
    assert whitening.identity_error(table(spark, vectors.tolist()), model) < 1e-10
    assert whitening.identity_error(
        table(spark, (2 * vectors).tolist()), model
    ) == pytest.approx(3)


def test_handles_edge_case_rows(spark):
    valid_vectors = [[0.0, 0.0, 5.0], [0.0, 2.0, 5.0], [2.0, 0.0, 5.0], [2.0, 2.0, 5.0]]
    non_finite_vectors = [
        [1.0, value, 5.0] for value in (None, np.nan, np.inf, -np.inf)
    ]
    invalid_vectors = [*non_finite_vectors, None, [], [1.0], [1.0] * 100_000]
    df = table(spark, [*valid_vectors, *valid_vectors, *invalid_vectors]).selectExpr(
        "embedding", "1 AS whitened"
    )
    df = with_conflicting_columns(df)
    model = whitening.fit(df)
    assert (model.count, list(model.explained)) == (8, [0.5, 0.5])
    assert whitening.deduplicate_vectors(df).count() == 4
    actual = collect_dicts(whitening.whiten(df, model))
    assert np.abs([row["whitened"] for row in actual[:8]]) == pytest.approx(1)
    assert [(row["whitened"], row["count"]) for row in actual[8:]] == [
        (None, "count")
    ] * 8


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[3, 4]] * 3])
def test_zero_variance_yields_no_components(spark, vectors):
    assert not collect_dicts(jobs.whitening_report(table(spark, vectors, "long")))


def test_fit_rejects_too_many_dimensions(spark):
    with pytest.raises(ValueError, match="dimensions"):
        whitening.fit(table(spark, [[0.0] * (whitening.MAX_DIMENSIONS + 1)]))


def test_deviation_is_null_on_int64_overflow(spark):
    rows = collect_dicts(
        jobs.whitening_report(table(spark, [[0], [2**40], [2**41]], "long"))
    )
    assert {row["vec_id"]: row["deviation"] for row in rows} == {0: None, 1: 0, 2: None}


@pytest.mark.parametrize("entry", ["float", "long"])
def test_fit_skips_vectors_with_null_element_at_any_position(spark, entry):
    vectors_with_nulls = [[None, 1, 2], [1, None, 2], [1, 2, None], [None] * 3]
    assert (
        whitening.fit(
            table(spark, [*vectors_with_nulls, [1, 2, 3], [3, 2, 1]], entry)
        ).count
        == 2
    )


def test_job_leaves_no_intermediate_tables(spark, own_shared_dir):
    report_df = jobs.whitening_report(table(spark, [[0], [2], [2]], "long"))
    assert not list(own_shared_dir.iterdir())
    assert [row["whitened"] for row in collect_dicts(report_df)] == [-1, 1, 1]


def test_job_matches_dense_eigendecomposition(spark):
    distinct_vectors = (
        np.floor(9 * make_correlated_data(300, 20)).astype(np.int64) + 10**6
    )
    vectors = np.vstack(
        [distinct_vectors, np.repeat(distinct_vectors[:1], 150, axis=0)]
    )
    report_df = jobs.whitening_report(table(spark, [*vectors.tolist(), None], "long"))
    report_pdf = report_df.toPandas().sort_values(["vec_id", "component"])
    actual = {name: report_pdf[name].to_numpy().reshape(450, 16) for name in report_pdf}

    variances, eigenvectors = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))
    expected = (
        (vectors - distinct_vectors.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    )[:, :-17:-1]
    signs = np.sign(expected[0] * actual["whitened"][0])
    assert actual["whitened"] == pytest.approx(expected * signs, abs=1e-8)
    assert actual["explained"][-1] == pytest.approx(
        variances[:-17:-1] / variances.sum(), rel=1e-10
    )
    assert (
        actual["deviation"].T
        == ((300 * vectors - distinct_vectors.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["n"] == 300).all() and (
        actual["component"] == np.arange(1, 17)
    ).all()
    assert actual["identity_error"].max() < 1e-10
