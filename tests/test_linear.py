"""Least-squares, cross-validation and information criteria against a direct NumPy solution."""

import math
import os

import numpy as np
import pytest

from tabpredict.operators import linear


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_penalised_quadratic_settles_for_closely_related_columns():
    """At the minimum, the slope is the penalty where a coefficient is in use, and at most that elsewhere."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 50))[:, rng.integers(0, 50, 200)] + 0.01 * rng.normal(size=(3000, 200))
    x = np.hstack([np.ones((3000, 1)), (x - x.mean(axis=0)) / x.std(axis=0)])
    info, score, penalty = x.T @ x / 12000, x.T @ (rng.normal(size=3000) + x[:, 1] - x[:, 5]) / 3000, 0.05
    found = linear._penalized_quadratic(info, score, np.zeros(201), penalty, np.ones(200, bool), 1e-13)
    slope = score - info @ found
    used = np.flatnonzero(found[1:]) + 1
    assert abs(slope[0]) < 1e-9 and np.abs(slope[1:]).max() < penalty + 1e-9
    np.testing.assert_allclose(slope[used], penalty * np.sign(found[used]), atol=1e-9)


def test_aliased_columns_are_found_beside_large_amounts():
    rng = np.random.default_rng(2)
    flags, amounts = (rng.random((500, 6)) < 0.3).astype(float), rng.lognormal(12, 2, (500, 4))
    x = np.column_stack([np.ones(500), amounts, flags, flags[:, 0] + flags[:, 1], amounts[:, 0] - 2 * amounts[:, 1]])
    names = ["1", *[f"amount{i}" for i in range(4)], *[f"flag{i}" for i in range(6)], "two flags", "two amounts"]
    assert linear.aliased_columns(x.T @ x, names) == ["two flags", "two amounts"]
