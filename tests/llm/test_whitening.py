"""Whitening against an eigendecomposition of the covariance by NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabpredict.llm.whitening import divide, fit_whitening, whiten, whitened_entries


def table(spark, vectors, ids=None):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v])
            for i, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)


def components(vectors):
    """Variances, falling, and unit components of the distinct rows, all variances down to nothing."""
    own = np.unique(np.asarray(vectors, float), axis=0)
    own = own - own.mean(axis=0)
    variance, vectors = np.linalg.eigh(own.T @ own / len(own))
    return variance[::-1], vectors[:, ::-1].T


def test_triangular_division():
    rng = np.random.default_rng(1)
    factor, rows = np.triu(rng.normal(size=(6, 6))) + 4 * np.eye(6), rng.normal(size=(9, 6))
    assert np.allclose(divide(rows, factor) @ factor, rows)


@pytest.mark.parametrize("kind", ["plain", "scales", "dependent"])
def test_components_equal_those_of_the_covariance(spark, kind):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(400, 8)) @ rng.normal(size=(8, 8)) + 1000
    if kind == "scales":
        vectors *= 10.0 ** np.arange(-4, 4)
    if kind == "dependent":
        vectors[:, 3], vectors[:, 5] = 12, vectors[:, 0] - 2 * vectors[:, 1]
    model = fit_whitening(table(spark, np.concatenate([vectors, vectors[:50], vectors[:1].repeat(300, axis=0)])), "embedding")
    variance, expected = components(vectors)
    many = 6 if kind == "dependent" else 8
    assert model.rows == 400 and model.components.shape == (many, 8)
    assert np.allclose(model.deviations ** 2, variance[:many], rtol=1e-6 if kind == "scales" else 1e-10)
    assert np.allclose(np.abs((model.components * expected[:many]).sum(axis=1)), 1)
    white = model.apply(vectors)
    assert np.allclose(white.T @ white / 400, np.eye(many), atol=1e-8) and model.identity_error < 1e-8


def test_entries_of_odd_tables(spark):
    rng = np.random.default_rng(3)
    sound = rng.normal(size=(40, 3))
    odd = [None, [], [1, None, 2], [1, float("nan"), 2], [float("inf"), 0, 0], [1, 2], sound[0], sound[0]]
    found = whitened_entries(table(spark, [*sound, *odd]).withColumn("row", F.lit("x"))).toPandas()
    x = np.floor(64 * sound).astype(int) + 1_000_000
    deviation = ((40 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted(found.vec_id.unique()) == [*range(40), 46, 47] and set(found.groupby("vec_id").size()) == {3}
    assert set(found.n) == {40} and found.explained.drop_duplicates().sum() == pytest.approx(1)
    assert [found[found.vec_id == i].deviation.iloc[0] for i in range(40)] == deviation.tolist()
    first = found[found.vec_id == 0].sort_values("component").whitened.tolist()
    assert found[found.vec_id == 46].sort_values("component").whitened.tolist() == first


def test_tables_without_variance_or_rows(spark):
    assert whitened_entries(table(spark, [[1, 2]] * 5)).count() == 0
    assert whitened_entries(table(spark, [])).count() == 0
    assert whitened_entries(table(spark, [None, [None]])).count() == 0


def test_huge_entries_do_not_stop_the_job(spark):
    found = whitened_entries(table(spark, [[1e300, 1], [-1e300, 2], [0, 3]])).collect()
    assert len(found) == 6 and all(np.isfinite(x.whitened) for x in found)


def test_other_columns_stay(spark):
    vectors = table(spark, np.eye(3)).withColumn("whitened", F.lit(1))
    row = whiten(vectors, fit_whitening(vectors, "embedding"), "embedding").first()
    assert row.row.whitened == 1 and len(row.whitened) == 2
