"""Model operators against closed forms, NumPy and per-tree MLlib predictions, on small rows built here."""

import math

import numpy as np
import pytest
from tabpredict.operators.linear import fit_lasso_logit, fit_logit, gram, lasso_path, loess_grid


def frame(spark, cols, rows):
    return spark.createDataFrame([tuple(float(v) if v is not None else None for v in r) for r in rows],
                                 ", ".join(f"{c} double" for c in cols))


def test_lasso_one_feature_is_soft_thresholding(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(2, 3, 200)
    y = 1.5 * x + rng.normal(0, 2, 200)
    df = frame(spark, ["x", "y"], zip(x, y)).repartition(5)
    n, g = gram(df, ["x", "y"])[None]
    lam = 0.7
    _, slopes, b0, _ = lasso_path(g, n, [lam])
    z = (x - x.mean()) / x.std()
    rho = np.mean(z * (y - y.mean()))
    expect = np.sign(rho) * max(abs(rho) - lam, 0) / x.std()
    assert slopes[0][0] == pytest.approx(expect, rel=1e-9)
    assert b0[0] == pytest.approx(y.mean() - expect * x.mean(), rel=1e-9)


def test_lasso_logit_satisfies_optimality_and_intercept_only_odds(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 3))
    y = (rng.uniform(size=400) < 1 / (1 + np.exp(-(x[:, 0] - 0.5 * x[:, 1])))).astype(float)
    df = frame(spark, ["a", "b", "c", "y"], np.column_stack([x, y])).repartition(4)
    lam = 0.02
    b0, b, ok = fit_lasso_logit(df, "y", ["a", "b", "c"], lam)
    assert ok
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    p = 1 / (1 + np.exp(-(b0 + x @ b)))
    grad = z.T @ (y - p) / len(y)
    gamma = b * x.std(axis=0)
    for j in range(3):
        if gamma[j] != 0:
            assert grad[j] == pytest.approx(lam * np.sign(gamma[j]), abs=1e-5)
        else:
            assert abs(grad[j]) <= lam + 1e-6
    assert abs(np.mean(y - p)) < 1e-6
    b0_big, b_big, _ = fit_lasso_logit(df, "y", ["a", "b", "c"], 10.0)
    assert np.all(b_big == 0)
    assert b0_big == pytest.approx(math.log(y.sum() / (len(y) - y.sum())), rel=1e-6)


def test_logit_matches_newton_in_numpy_and_detects_separation(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 2))
    y = (rng.uniform(size=300) < 1 / (1 + np.exp(-(0.3 + x[:, 0] - x[:, 1])))).astype(float)
    df = frame(spark, ["a", "b", "y"], np.column_stack([x, y]))
    fit = fit_logit(df, "y", ["a", "b"])
    xx = np.column_stack([np.ones(300), x])
    beta = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-xx @ beta))
        beta += np.linalg.solve((xx * (p * (1 - p))[:, None]).T @ xx, xx.T @ (y - p))
    np.testing.assert_allclose(fit.coef, beta, rtol=1e-7)
    p = 1 / (1 + np.exp(-xx @ beta))
    se = np.sqrt(np.diag(np.linalg.inv((xx * (p * (1 - p))[:, None]).T @ xx)))
    np.testing.assert_allclose(fit.std_error, se, rtol=1e-6)
    # A level holding only negatives separates the classes: no estimate exists.
    d = (rng.uniform(size=300) < 0.2).astype(float)
    y2 = np.where(d == 1, 0.0, y)
    sep = fit_logit(frame(spark, ["a", "d", "y"], np.column_stack([x[:, 0], d, y2])), "y", ["a", "d"],
                    factor_dummies=["d"])
    assert not sep.can_fit and sep.coef is None


def test_loess_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.uniform(0, 10, 120), 1)
    y = np.sin(x) + rng.normal(0, 0.2, 120)
    df = frame(spark, ["x", "y"], zip(x, y)).repartition(3)
    got = {r["grid_index"]: r["fitted"] for r in loess_grid(df, "x", "y", span=0.5, points=9).collect()}
    q = math.floor(0.5 * len(x))
    for i, x0 in enumerate(np.linspace(x.min(), x.max(), 9)):
        d = np.abs(x - x0)
        radius = np.sort(d)[q - 1]
        w = np.where(d <= radius, (1 - (d / radius) ** 3) ** 3, 0.0)
        a = np.column_stack([np.ones_like(x), x - x0, (x - x0) ** 2])
        coef = np.linalg.solve((a * w[:, None]).T @ a, (a * w[:, None]).T @ y)
        assert got[i] == pytest.approx(coef[0], abs=1e-8)


def test_fold_paths_in_lockstep_equal_separate_fits(spark):
    from tabpredict.operators.linear import lasso_logit_paths
    rng = np.random.default_rng(6)
    x = rng.normal(size=(300, 2))
    y = (rng.uniform(size=300) < 1 / (1 + np.exp(-(x[:, 0] + 0.5)))).astype(float)
    fold = np.arange(300) % 3
    df = spark.createDataFrame([(float(a), float(b), float(c), int(f)) for (a, b), c, f in zip(x, y, fold)],
                               "a double, b double, y double, fold long").repartition(4)
    lams = [0.05, 0.01, 0.001]
    paths = lasso_logit_paths(df, "y", ["a", "b"], lams, "fold")
    for f in range(3):
        for lam, (b0, b, converged) in zip(lams, paths[f]):
            assert converged
            b0_alone, b_alone, _ = fit_lasso_logit(df.where(f"fold != {f}"), "y", ["a", "b"], lam)
            assert b0 == pytest.approx(b0_alone, abs=1e-6)
            np.testing.assert_allclose(b, b_alone, atol=1e-6)


def test_marginal_effects_match_numpy(spark):
    from tabpredict.operators.linear import marginal_effects
    rng = np.random.default_rng(7)
    n = 400
    a = rng.normal(size=n)
    g = rng.integers(0, 3, n)
    d1, d2 = (g == 1).astype(float), (g == 2).astype(float)
    eta = -0.5 + 0.8 * a + 0.6 * d1 - 0.4 * d2
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-eta))).astype(float)
    df = frame(spark, ["a", "g1", "g2", "y"], np.column_stack([a, d1, d2, y]))
    fit = fit_logit(df, "y", ["a", "g1", "g2"], factor_dummies=["g1", "g2"])
    got = dict(marginal_effects(df, fit, ["a"], {"g": ["g1", "g2"]}))
    b0, ba, b1, b2 = fit.coef
    p = 1 / (1 + np.exp(-(b0 + ba * a + b1 * d1 + b2 * d2)))
    base = 1 / (1 + np.exp(-(b0 + ba * a)))
    assert got["a"] == pytest.approx(ba * np.mean(p * (1 - p)), rel=1e-9)
    assert got["g1"] == pytest.approx(np.mean(1 / (1 + np.exp(-(b0 + ba * a + b1))) - base), rel=1e-9)
    assert got["g2"] == pytest.approx(np.mean(1 / (1 + np.exp(-(b0 + ba * a + b2))) - base), rel=1e-9)


def test_design_matrix_dummies_and_products(spark):
    from tabpredict.operators.linear import design_matrix
    df = spark.createDataFrame([(1, 2.0, "b", 1), (2, 3.0, "a", 0), (3, 4.0, "c", 1), (4, 5.0, None, 1)],
                               "id int, x double, f string, w int")
    design = design_matrix(df, ["x", "w"], {"f": ["a", "b", "c"]}, [("x", "f"), ("f", "w"), ("x", "f")],
                           keep=["id"])
    assert design.terms == ["x", "w", "fb", "fc", "x:fb", "x:fc", "fb:w", "fc:w"]
    rows = {r["id"]: r for r in design.frame.collect()}
    assert (rows[1]["fb"], rows[1]["fc"], rows[1]["x:fb"], rows[1]["fb:w"]) == (1.0, 0.0, 2.0, 1.0)
    assert (rows[2]["fb"], rows[2]["fc"], rows[2]["x:fb"]) == (0.0, 0.0, 0.0)
    assert rows[4]["fb"] is None and rows[4]["x:fc"] is None


def test_aliased_columns_match_numpy_rank():
    from tabpredict.operators.linear import aliased_columns
    rng = np.random.default_rng(8)
    x = rng.normal(size=(50, 3))
    cols = np.column_stack([np.ones(50), x[:, 0], x[:, 1], x[:, 0] + 2 * x[:, 1], np.zeros(50), x[:, 2]])
    names = ["(Intercept)", "a", "b", "a+2b", "zero", "c"]
    dropped = aliased_columns(cols.T @ cols, names)
    assert dropped == ["a+2b", "zero"]
    kept = [i for i, n in enumerate(names) if n not in dropped]
    assert np.linalg.matrix_rank(cols[:, kept]) == len(kept) == np.linalg.matrix_rank(cols)


def test_logit_folds_in_lockstep_equal_separate_fits(spark):
    from tabpredict.operators.linear import logit_by_fold
    rng = np.random.default_rng(9)
    x = rng.normal(size=(360, 2))
    d = (rng.uniform(size=360) < 0.3).astype(float)
    y = (rng.uniform(size=360) < 1 / (1 + np.exp(-(0.2 + x[:, 0] - 0.5 * d)))).astype(float)
    fold = np.arange(360) % 3
    df = spark.createDataFrame([(float(a), float(b), float(g), float(c), int(f))
                                for (a, b), g, c, f in zip(x, d, y, fold)],
                               "a double, b double, d double, y double, fold long").repartition(4)
    fits = logit_by_fold(df, "y", ["a", "b", "d"], "fold", factor_dummies=["d"])
    for f in range(3):
        alone = fit_logit(df.where(f"fold != {f}"), "y", ["a", "b", "d"], factor_dummies=["d"])
        assert fits[f].can_fit and alone.can_fit
        np.testing.assert_allclose(fits[f].coef, alone.coef, rtol=1e-8)
        np.testing.assert_allclose(fits[f].std_error, alone.std_error, rtol=1e-6)
    # Only negatives where d = 1 outside fold 0: the model of fold 0 (trained on folds 1 and 2) sees a level
    # holding one class, the others see both classes there.
    y2 = np.where((d == 1) & (fold != 0), 0.0, y)
    df2 = spark.createDataFrame([(float(a), float(g), float(c), int(f)) for (a, _), g, c, f in zip(x, d, y2, fold)],
                                "a double, d double, y double, fold long")
    sep = logit_by_fold(df2, "y", ["a", "d"], "fold", factor_dummies=["d"])
    assert not sep[0].can_fit and sep[0].coef is None
    assert sep[1].can_fit and sep[2].can_fit
