"""Evaluation operators on small scored rows built by the test, against brute force."""

import numpy as np
import pytest

from tabpredict.operators import evaluate as ev


def scored(spark, labels, scores, folds=None):
    folds = folds if folds is not None else [0] * len(labels)
    return spark.createDataFrame([(i, int(f), int(y), float(s)) for i, (y, s, f) in
                                  enumerate(zip(labels, scores, folds))],
                                 "id long, fold int, label int, score double").repartition(3)


def test_auc_counts_ties_half(spark):
    out = ev.auc(scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8]), "label", "score").first()
    assert (out["positives"], out["negatives"], out["auc"]) == (2, 2, 0.875)


def test_auc_is_null_without_both_classes(spark):
    assert ev.auc(scored(spark, [1, 1], [0.2, 0.3]), "label", "score").first()["auc"] is None


def brute_roc(y, s):
    y, s = np.asarray(y), np.asarray(s)
    cuts = np.unique(s)
    thresholds = [-np.inf] + [(a + b) / 2 for a, b in zip(cuts[:-1], cuts[1:])] + [np.inf]
    return {t: (int(((s >= t) & (y == 1)).sum()), int(((s >= t) & (y == 0)).sum())) for t in thresholds}


def test_roc_curve_matches_brute_force(spark):
    rng = np.random.default_rng(0)
    y = rng.integers(0, 2, 300)
    s = np.round(rng.uniform(size=300), 1)
    got = sorted((r["threshold"], r["tp"], r["fp"]) for r in ev.roc_curve(scored(spark, y, s), "label", "score").collect())
    want = sorted((t, tp, fp) for t, (tp, fp) in brute_roc(y, s).items())
    assert len(got) == len(want)
    for (gt, gtp, gfp), (wt, wtp, wfp) in zip(got, want):
        assert gt == pytest.approx(wt) and (gtp, gfp) == (wtp, wfp)


def test_optimal_threshold_maximises_weighted_youden(spark):
    rng = np.random.default_rng(1)
    y = rng.integers(0, 2, 200)
    s = np.clip(np.round(y * 0.3 + rng.uniform(size=200) * 0.7, 2), 0, 1)
    fp_cost, fn_cost = 1000.0, 5000.0
    row = ev.optimal_threshold(scored(spark, y, s), "label", "score", fp_cost, fn_cost).first()
    prev = y.mean()
    r = (1 - prev) / (prev * fn_cost / fp_cost)
    best = None
    for t, (tp, fp) in brute_roc(y, s).items():
        objective = tp / y.sum() + r * (1 - fp / (len(y) - y.sum()))
        if best is None or objective > best[0] + 1e-12 or (abs(objective - best[0]) <= 1e-12 and t > best[1]):
            best = (objective, t, (fp * fp_cost + (y.sum() - tp) * fn_cost) / len(y))
    assert row["threshold"] == pytest.approx(best[1])
    assert row["loss"] == pytest.approx(best[2])


def test_confusion_cells_and_expected_loss(spark):
    df = scored(spark, [0, 0, 1, 1, 1], [0.2, 0.7, 0.6, 0.4, 0.9], folds=[0, 1, 0, 1, 1])
    cells = {(r["predicted"], r["actual"]): r["n"] for r in ev.confusion_matrix(df, "label", "score", 0.5).collect()}
    assert cells == {(0, 0): 1, (1, 0): 1, (0, 1): 1, (1, 1): 2}
    loss = {r["fold"]: r["loss"] for r in ev.expected_loss(df, "label", "score", 0.5, 1000.0, 5000.0, "fold").collect()}
    assert loss["all"] == pytest.approx((1 * 1000 + 1 * 5000) / 5)
    assert loss["0"] == pytest.approx(0.0) and loss["1"] == pytest.approx((1000 + 5000) / 3)


def test_regression_metrics_by_group(spark):
    df = spark.createDataFrame([(1, 10.0, 12.0), (1, 20.0, 18.0), (2, 5.0, 5.0), (2, 7.0, 6.0)],
                               "g int, y double, p double")
    got = {r["g"]: r for r in ev.regression_metrics(df, "y", "p", by=["g"]).collect()}
    assert got[1]["rmse"] == pytest.approx(2.0) and got[1]["root_sse"] == pytest.approx(8 ** 0.5)
    assert got[2]["mae"] == pytest.approx(0.5) and got[1]["r2"] == pytest.approx(1.0)
