"""Summaries from mergeable sketches: ranks within the stated error, and merged parts equal to the whole."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabpredict.operators.profile import box_stats, numeric_summary
from tabpredict.operators.sketches import column_sketches, merged_sketches, sketch_summary

ERROR = 0.01


@pytest.fixture(scope="module")
def skewed(spark):
    """50,000 rows: a skewed column with repeats and NULLs, one with a dot in its name, and one without any value."""
    return spark.range(50_000, numPartitions=5).select(
        "id", F.when(F.col("id") % 10 != 0, F.floor(F.exp(F.col("id") % 9973 / 1000))).alias("v"),
        (-F.col("id")).alias("down.wards"), F.lit(None).cast("double").alias("none")).checkpoint()


def assert_quartiles(row, values, error=ERROR):
    ordered = np.sort(values)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        low, high = np.searchsorted(ordered, row[name], "left"), np.searchsorted(ordered, row[name], "right")
        assert high > low, "a quartile is a stored value"
        assert low / len(ordered) - error <= p <= high / len(ordered) + error


def test_quartiles_keep_the_stated_rank_error(skewed):
    got = {r["column_name"]: r for r in numeric_summary(skewed, ["v", "down.wards", "none"], exact=False, accuracy=100).collect()}
    values = skewed.select("v", "`down.wards`").toPandas()
    v = values["v"].dropna().to_numpy()
    assert (got["v"]["n"], got["v"]["missing"], got["v"]["min"], got["v"]["max"]) == (45_000, 5_000, v.min(), v.max())
    assert got["v"]["mean"] == pytest.approx(v.mean())
    assert_quartiles(got["v"], v)
    assert_quartiles(got["down.wards"], values["down.wards"].to_numpy())
    assert (got["none"]["n"], got["none"]["missing"], got["none"]["median"], got["none"]["mean"]) == (0, 50_000, None, None)


def test_sketches_of_two_parts_merge_to_that_of_the_whole(skewed):
    parts = [column_sketches(skewed.where(c), ["v", "none"], ERROR) for c in ("id < 7000", "id >= 7000")]
    merged = {r["column_name"]: r for r in sketch_summary(merged_sketches(parts[0].unionByName(parts[1]))).collect()}
    whole = {r["column_name"]: r for r in sketch_summary(column_sketches(skewed, ["v", "none"], ERROR)).collect()}
    for c in ("n", "missing", "min", "max", "mean"):
        assert merged["v"][c] == pytest.approx(whole["v"][c])
    assert_quartiles(merged["v"], skewed.select("v").toPandas()["v"].dropna().to_numpy())
    assert merged["none"]["median"] is None


def test_boxes_from_sketches(skewed):
    rows = skewed.withColumn("part", F.col("id") % 3)
    values = rows.select("part", "v").toPandas().dropna()
    for r in box_stats(rows, "v", ["part"], exact=False, accuracy=100).collect():
        v = values.loc[values["part"] == r["part"], "v"].to_numpy()
        assert_quartiles(r, v)
        reach = 1.5 * (r["q3"] - r["q1"])
        inside = v[(v >= r["q1"] - reach) & (v <= r["q3"] + reach)]
        assert (r["n"], r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (len(v), inside.min(), inside.max(), len(v) - len(inside))
