import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_id, add_conflicting_columns
from tests.support import settings
from trialmill.llm import whitening
from trialmill.llm.spectra import Spectrum, rank_one_update
from trialmill.llm.whitening import WhiteningModel, fit_whitening, identity_error


def make_embeddings_df(spark, vectors):
    columns = {"vec_id": pa.array(range(len(vectors)), pa.int64())}
    return spark.createDataFrame(
        pa.table(columns | {"embedding": pa.array(vectors, pa.list_(pa.float64()))})
    )


def assert_eigendecomposition(eigenvalues, eigenvectors, matrix, tolerance=1e-13):
    scale = np.abs(matrix).max() or 1
    assert eigenvalues / scale == pytest.approx(
        np.linalg.eigvalsh(matrix) / scale, abs=tolerance * 10
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max()
        < tolerance
    )
    assert (
        np.abs(eigenvectors * eigenvalues @ eigenvectors.T - matrix).max()
        < tolerance * 10 * scale
    )


@pytest.mark.parametrize("seed", range(40))
def test_rank_one_update_matches_full_eigendecomposition(seed):
    rng = np.random.default_rng(seed)
    size = rng.integers(1, 40)
    spectra = [
        rng.random(size),
        rng.integers(0, 3, size) * 1.0,
        1 + rng.random(size) * 1e-13,
        10.0 ** rng.integers(-20, 3, size),
        np.zeros(size),
    ]
    scale = 10.0 ** rng.integers(-60, 60)
    eigenvalues = np.sort(spectra[seed % len(spectra)]) * scale**2
    eigenvectors = np.linalg.qr(rng.normal(size=(size, size)))[0]
    for weights in (
        np.ones(size),
        rng.integers(0, 2, size),
        10.0 ** rng.integers(-18, 4, size),
        0,
    ):
        update = eigenvectors @ (rng.normal(size=size) * weights) * scale
        matrix = eigenvectors * eigenvalues @ eigenvectors.T + np.outer(update, update)
        assert_eigendecomposition(
            *rank_one_update(eigenvalues, eigenvectors, update), matrix
        )


def test_row_updates_block_updates_and_merges_match_scatter_matrix():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(200, 12)) * np.arange(12) + np.linspace(0, 30, 200)[:, None]
    incremental = Spectrum.empty(12)
    for row in rows[:70]:
        incremental = incremental.with_rows(row[None])
    merged = incremental.merged(
        Spectrum.empty(12).with_rows(rows[70:75]).with_rows(rows[75:])
    )
    assert (merged.n, merged.mean) == (200, pytest.approx(rows.mean(axis=0)))
    assert_eigendecomposition(
        merged.values, merged.vectors, np.cov(rows.T, bias=True) * 200
    )


def test_whitening_with_large_mean_matches_direct_eigendecomposition(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(900, 10)) @ rng.normal(size=(10, 10)) + 1e7
    rows[:300] = rows[0]
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    monkeypatch.setattr(whitening, "BLOCK_BYTES", 4000)
    df = add_conflicting_columns(
        make_embeddings_df(spark, list(rows)), "vector whitened part n"
    ).repartition(5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "30"}):
        model = fit_whitening(df, n_components=4)
    centred = rows - rows[0] - (rows - rows[0]).mean(axis=0)
    variances, axes = (x[..., ::-1] for x in np.linalg.eigh(centred.T @ centred / 900))
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(10)])
    assert model.n == 900 and model.correction < 1e-8
    assert model.explained == pytest.approx(variances[:4] / variances.sum(), rel=1e-12)

    whitened_df = model.apply(df)
    actual = np.array(
        [
            row["whitened"]
            for _, row in sorted(collect_by_id(whitened_df, "vec_id").items())
        ]
    )
    assert actual == pytest.approx(
        centred @ axes[:, :4] / np.sqrt(variances[:4]), abs=1e-8
    )
    assert identity_error(whitened_df, 4) < 1e-12
    assert whitened_df.columns == df.columns


def test_incremental_fit_resumes_from_saved_model(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = (
        rng.normal(size=(200, 9)) @ rng.normal(size=(9, 9))
        + np.linspace(1e5, 1e5 + 20, 200)[:, None]
    )
    WhiteningModel.of(Spectrum.empty(0)).save(spark, tmp_path)
    # The first batch has fewer vectors than dimensions; the second has only vectors of the wrong dimension.
    for batch in (list(rows[:4]), [[1.0, 2.0]] * 9, list(rows[4:])):
        df = make_embeddings_df(spark, batch).coalesce(1)
        fit_whitening(
            df, n_components=5, earlier=WhiteningModel.load(spark, tmp_path)
        ).save(spark, tmp_path)
    model = WhiteningModel.load(spark, tmp_path)
    covariance = np.cov(rows.T, bias=True)
    assert (model.n, model.mean) == (200, pytest.approx(rows.mean(axis=0), abs=1e-9))
    assert_eigendecomposition(
        model.spectrum.values, model.spectrum.vectors, 200 * covariance, 1e-11
    )
    assert model.variances == pytest.approx(
        np.linalg.eigvalsh(covariance)[:3:-1], rel=1e-10
    )
    assert model.axes.T @ covariance @ model.axes == pytest.approx(
        np.diag(model.variances), abs=1e-8
    )


def test_ignores_invalid_vectors_and_handles_zero_or_repeated_eigenvalues(spark):
    valid_vectors = [[1, 0, 5], [-1, 0, 5], [0, 1, 5], [0, -1, 5]]
    invalid_vectors = [
        None,
        [],
        [1, None, 5],
        [np.nan, 0, 5],
        [0, -np.inf, 5],
        [1, 2],
        [1.0] * 5000,
    ]
    df = make_embeddings_df(spark, valid_vectors + invalid_vectors).coalesce(2)
    model = fit_whitening(df)
    assert (model.n, list(model.variances)) == (4, pytest.approx([0.5, 0.5]))
    actual = [
        row["whitened"]
        for _, row in sorted(collect_by_id(model.apply(df), "vec_id").items())
    ]
    assert np.cov(np.array(actual[:4]).T, bias=True) == pytest.approx(np.eye(2))
    assert actual[4:] == [None] * len(invalid_vectors)


@pytest.mark.parametrize(
    ("vectors", "expected"), [([], []), ([None], [None]), ([[0.1, 7.0]] * 3, [[]] * 3)]
)
def test_zero_variance_input_yields_no_components(spark, vectors, expected):
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<double>"
    ).coalesce(2)
    whitened_df = fit_whitening(df).apply(df)
    assert [row.whitened for row in whitened_df.collect()] == expected
    assert identity_error(whitened_df, 0) == 0
