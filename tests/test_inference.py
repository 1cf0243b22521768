"""p-values, fit statistics and errors of effects against MLlib, closed forms and numerical derivatives."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tabpredict.operators.linear import fit_logit, fit_ols, marginal_effect_errors, marginal_effects
from tabpredict.plans.growth_models import EFFECT_FLAGS, EFFECT_NUMERIC, effects_table


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    a, b = rng.normal(size=(2, 500))
    level = rng.integers(3, size=500)
    y = 2 + 0.8 * a + 0.02 * b + rng.normal(size=500)
    label = rng.random(500) < 1 / (1 + np.exp(-(a - 0.5 + 0.7 * (level == 1))))
    data = np.column_stack([a, b, level == 1, level == 2, y, label]).astype(float).tolist()
    return spark.createDataFrame(data, "a double, b double, l1 double, l2 double, y double, label double").repartition(3).cache()


def test_least_squares_without_spare_rows_or_variance(spark):
    few = fit_ols(spark.createDataFrame([(1.0, 2.0), (2.0, 5.0)], "x double, y double"), "y", ["x"])
    assert few.std_error is None and few.p_values() == [None, None] and few.r_squared == pytest.approx(1)
    flat = fit_ols(spark.createDataFrame([(float(i), 3.0) for i in range(9)], "x double, y double"), "y", ["x"])
    assert flat.r_squared is None and flat.p_values() == [None, None]


def test_errors_of_effects_match_numerical_derivatives(rows):
    terms, dummies = ["a", "b", "l1", "l2"], {"l": ["l1", "l2"]}
    fit = fit_logit(rows, "label", terms)
    errors = marginal_effect_errors(rows, fit, ["a", "b"], dummies)
    coef, gradients = fit.coef.copy(), []
    for k in range(len(coef)):
        ends = []
        for step in (1e-5, -1e-5):
            fit.coef = coef + step * (np.arange(len(coef)) == k)
            ends.append(dict(marginal_effects(rows, fit, ["a", "b"], dummies)))
        gradients.append({t: (ends[0][t] - ends[1][t]) / 2e-5 for t in terms})
    for t in terms:
        g = np.array([x[t] for x in gradients])
        assert errors[t] == pytest.approx(math.sqrt(g @ fit.covariance @ g), rel=1e-6)


def growth_rows(spark, many=600):
    """Made-up firms of which industry 9, and then the firms with one flag, all have the same label."""
    rng = np.random.default_rng(6)
    values = rng.normal(size=(many, len(EFFECT_NUMERIC)))
    values[:, -3:] = rng.random((many, 3)) < 0.3
    industry = rng.choice([1, 2, 9], many)
    label = rng.random(many) < 1 / (1 + np.exp(-values[:, 0]))
    label[industry == 9] = True
    label[(values[:, -1] == 1) & (industry != 9)] = False
    data = [(*v, int(i), int(y)) for v, i, y in zip(values.tolist(), industry, label)]
    return spark.createDataFrame(data, ", ".join(f"{c} double" for c in EFFECT_NUMERIC) + ", ind2_cat int, label int")


def test_groups_with_a_certain_label_are_left_out(spark):
    rows = growth_rows(spark)
    table = {r.term: r for r in effects_table(rows).collect()}
    left = rows.where(f"ind2_cat <> 9 AND {EFFECT_FLAGS[-1]} = 0")
    assert table["(Intercept)"].n == left.count() and table["(Intercept)"].ame is None
    assert set(table) == {"(Intercept)", *EFFECT_NUMERIC[:-1], "ind2_cat2"}
    size = table["sales_mil_log"]
    assert size.p_value < 1e-6 and size.ame / size.ame_std_error > 4 and size.deviance < size.null_deviance


def test_effects_without_an_optimum(spark):
    rows = growth_rows(spark)
    for none in (rows.limit(0), rows.withColumn("label", F.lit(1)), rows.withColumn("label", (F.col("age") > 0).cast("int"))):
        assert [tuple(r) for r in effects_table(none).collect()] == [("(Intercept)", *[None] * 8)]
