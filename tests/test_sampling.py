"""Exact sizes and key-only dependence of the sampling operators, on rows the test builds."""

import math

from pyspark.sql import functions as F

from tabpredict.operators import sampling


def _rows(spark, n, pos_every=7):
    data = [(i, 1 if i % pos_every == 0 else 0) for i in range(1, n + 1)]
    return spark.createDataFrame(data, "k long, label int")


def test_holdout_exact_and_stable_under_partitioning(spark):
    df = _rows(spark, 1003)
    a = sampling.holdout_split(df, "k", 0.2, seed=3)
    b = sampling.holdout_split(df.repartition(5).orderBy(F.rand(1)), "k", 0.2, seed=3)
    assert a.where("holdout = 1").count() == math.floor(0.2 * 1003)
    assert {r.k for r in a.where("holdout = 1").collect()} == {r.k for r in b.where("holdout = 1").collect()}


def test_holdout_adding_rows_moves_few(spark):
    small = sampling.holdout_split(_rows(spark, 500), "k", 0.2, seed=9).where("holdout = 1")
    big = sampling.holdout_split(_rows(spark, 510), "k", 0.2, seed=9).where("holdout = 1")
    kept = {r.k for r in small.collect()}
    kept_big = {r.k for r in big.collect()}
    assert len(kept - kept_big) <= 2


def test_stratified_split_counts(spark):
    df = _rows(spark, 301)
    out = sampling.stratified_split(df, "k", "label", 0.8, seed=1)
    for lab, n in [(r.label, r.c) for r in df.groupBy("label").agg(F.count("*").alias("c")).collect()]:
        got = out.where((F.col("label") == lab) & (F.col("train") == 1)).count()
        assert got == math.ceil(0.8 * n)


def test_downsample_keeps_positives_and_rounds_half_up(spark):
    df = _rows(spark, 110, pos_every=11)  # 10 positives, 100 negatives
    out = sampling.downsample_majority(df, "k", "label", 0.05, seed=2)
    assert out.where("label = 1").count() == 10
    assert out.where("label = 0").count() == 5


def test_folds_balanced_within_label(spark):
    df = _rows(spark, 97)
    out = sampling.assign_folds(df, "k", 5, seed=4, strata=["label"])
    sizes = out.groupBy("label", "fold").count().collect()
    for lab in (0, 1):
        s = [r["count"] for r in sizes if r.label == lab]
        assert max(s) - min(s) <= 1
    again = sampling.assign_folds(df.repartition(3), "k", 5, seed=4, strata=["label"])
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.select(*out.columns).collect()))
