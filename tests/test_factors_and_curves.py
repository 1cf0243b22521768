"""Stored factors, curves within groups, bins chosen from the data, and folds balanced by a number."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabpredict.operators.curves import quadratic_by_group, with_peak
from tabpredict.operators.factor import codebook, drop_unused_levels, factor_levels, to_factor
from tabpredict.operators.profile import chosen_bins, chosen_histograms
from tabpredict.operators.sampling import assign_folds, quantile_strata
from tabpredict.plans.price_models import lasso_fit, price_design, price_out_of_fold


def test_factors_survive_storage(spark, tmp_path):
    rows = spark.createDataFrame([("m", 1), ("f", 0), ("f", None), ("?", 1), (None, 7)], "sex string, gone int")
    coded = to_factor(to_factor(rows, "sex", ["f", "m", "x"]), "gone_f", {1: "yes", 0: "no"}, "gone")
    coded.write.parquet(str(tmp_path / "t"))
    read = spark.read.parquet(str(tmp_path / "t"))
    assert factor_levels(read, "sex") == {"f": "f", "m": "m", "x": "x"} and factor_levels(read, "gone") == {}
    assert [tuple(r) for r in codebook(read).collect()] == [
        ("sex", 0, "f", "f", 2, 2), ("sex", 1, "m", "m", 1, 2), ("sex", 2, "x", "x", 0, 2),
        ("gone_f", 0, "1", "yes", 2, 2), ("gone_f", 1, "0", "no", 1, 2)]
    assert factor_levels(drop_unused_levels(read), "sex") == {"f": "f", "m": "m"}
    assert codebook(drop_unused_levels(read.where("sex IS NULL AND gone_f IS NULL"))).count() == 0


def test_curves_match_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(16, 65, 600)
    group = rng.integers(4, size=600)
    y = 5 + group * x - 0.01 * (group + 1) * x ** 2 + rng.normal(size=600)
    rows = [(int(g), int(a), float(b)) for g, a, b in zip(group, x, y)] + [(9, 20, 1.0), (9, 30, 5.0), (8, 20, 1.0), (7, 20, None), (None, 5, 1.0)]
    rows += [(6, a, 2.5) for a in (20, 30, 40)] + [(5, a, float((a - 30) ** 2)) for a in (20, 30, 40)]
    found = {r.g: r for r in with_peak(quadratic_by_group(spark.createDataFrame(rows, "g int, x int, y double"), "x", "y", ["g"])).collect()}
    for g in range(4):
        c, b, a = np.polyfit(x[group == g], y[group == g], 2)
        assert (found[g].intercept, found[g].slope, found[g].curvature) == pytest.approx((a, b, c), rel=1e-7)
        grid = np.linspace(x[group == g].min(), x[group == g].max(), 100_001)
        assert found[g].peak_x == pytest.approx(grid[np.argmax(a + b * grid + c * grid ** 2)], abs=1e-3)
    assert found[9][2:] == found[8][2:] == found[None][2:] == (None,) * 7 and found[9].n == 2 and 7 not in found
    assert found[6].peak_x == 20 and found[6].peak_y == pytest.approx(2.5)
    assert found[5].peak_x == 20 and found[5].peak_y == pytest.approx(100)


def test_bins_are_chosen_from_range_and_number():
    assert chosen_bins(0, 100, 100) == (1, 1, 0, 10)
    assert chosen_bins(3, 96, 1000) == (10, 0, 0, 10)
    assert chosen_bins(0.1, 0.9, 16) == (2, -1, 0, 5)


def test_chosen_histograms_count_every_value(spark):
    rows = [(float(v), 7, None) for v in (0, 0, 10, 10, 11, 100)] + [(None, 7, None)]
    found = chosen_histograms(spark.createDataFrame(rows, "v double, same int, none int"), ["v", "same", "none"]).orderBy("variable", "bin").collect()
    assert tuple(found[0]) == ("same", 1, 7.0, 7.0, 7)
    own = [tuple(r)[1:] for r in found[1:]]
    assert own == [(1, 0.0, 20.0, 5), (2, 20.0, 40.0, 0), (3, 40.0, 60.0, 0), (4, 60.0, 80.0, 0), (5, 80.0, 100.0, 1)]


def test_folds_are_balanced_within_strata(spark):
    rows = spark.range(103).select("id", F.pow(F.col("id"), 2).cast("double").alias("v"))
    folded = assign_folds(quantile_strata(rows, "v"), "id", 4, 1, strata=["stratum"])
    sizes = folded.groupBy("stratum", "fold").count().toPandas().groupby("stratum")["count"]
    assert sizes.ngroups == 5 and ((sizes.max() - sizes.min()) <= 1).all()
    assert folded.where("stratum = 0").agg(F.max("v")).first()[0] < folded.where("stratum = 1").agg(F.min("v")).first()[0]


def test_prices_are_predicted_by_models_that_have_not_seen_them(spark, small_dir):
    from tabpredict.plans.listing import listing_features
    table = price_out_of_fold(spark, small_dir, k=3).cache()
    feats = listing_features(spark, small_dir)
    assert table.count() == feats.count()
    others = feats.join(table.where("fold <> 0").select("id"), "id", "left_semi")
    design = price_design(others)
    b0, coef = lasso_fit(design, 0.05)
    one = table.where("fold = 0").orderBy("id").first()
    row = price_design(feats.where(F.col("id") == one.id), design.factor_levels).frame.first()
    assert one.predicted == pytest.approx(b0 + sum(b * row[t] for t, b in coef.items()))
    alone = price_out_of_fold(spark, small_dir, k=1)
    assert alone.where("predicted IS NULL AND error IS NULL").count() == table.count()
