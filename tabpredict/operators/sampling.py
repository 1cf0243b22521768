"""Reproducible sampling: exact-size holdouts, stratified splits, downsampling and folds.

A row's fate depends only on its key and a seed: rows are ranked by a seeded
64-bit hash of the key (ties broken by the key) and the first ranks are
taken. Ranks come from :func:`tabpredict.operators.ordered.exact_ranks`, so
no task ever sorts a whole table, and the sizes are exact under any
partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabpredict.functions.scalar import seeded_hash
from tabpredict.operators.ordered import exact_quantiles, exact_ranks


def _ranked(df: DataFrame, key: str, seed: int, by: Sequence[str] = ()) -> DataFrame:
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    return exact_ranks(hashed, ["_h", key], by=by, out_col="_rank").drop("_h")


def _group_sizes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))


def holdout_split(df: DataFrame, key: str, fraction: float, seed: int, out_col: str = "holdout") -> DataFrame:
    """``out_col`` = 1 for exactly floor(fraction x n) rows chosen by key and seed, 0 for the rest."""
    n = df.count()
    m = math.floor(fraction * n + 1e-9)
    ranked = _ranked(df, key, seed)
    return ranked.withColumn(out_col, (F.col("_rank") <= m).cast("int")).drop("_rank")


def stratified_split(df: DataFrame, key: str, label: str, p: float, seed: int, out_col: str = "train") -> DataFrame:
    """Within each label value with n_c rows, exactly ceil(p x n_c) rows get ``out_col`` = 1."""
    ranked = _ranked(df, key, seed, by=[label]).join(_group_sizes(df, [label]), on=label, how="inner")
    keep = F.ceil(F.col("_n") * F.lit(float(p)) - F.lit(1e-9))
    return ranked.withColumn(out_col, (F.col("_rank") <= keep).cast("int")).drop("_rank", "_n")


def downsample_majority(df: DataFrame, key: str, label: str, fraction: float, seed: int) -> DataFrame:
    """All positives, and exactly round(fraction x N) negatives (halves up) chosen by key and seed."""
    negatives = df.where(F.col(label) == 0)
    n_neg = negatives.count()
    m = math.floor(fraction * n_neg + 0.5 + 1e-9)
    kept_neg = _ranked(negatives, key, seed).where(F.col("_rank") <= m).drop("_rank")
    return df.where(F.col(label) == 1).unionByName(kept_neg)


def assign_folds(df: DataFrame, key: str, k: int, seed: int, strata: Sequence[str] = (),
                 out_col: str = "fold") -> DataFrame:
    """Folds 0..k-1 dealt in hash-rank order within each stratum, so fold sizes differ by at most one."""
    ranked = _ranked(df, key, seed, by=strata)
    return ranked.withColumn(out_col, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank")


def quantile_strata(df: DataFrame, value: str, parts: int = 5, out_col: str = "stratum") -> DataFrame:
    """Strata 0 to ``parts`` - 1 of a numeric column, cut at its exact quantiles; equal values share one.

    Folds assigned within them hold low and high values in the same shares. NULL values are in stratum 0.
    """
    cuts = exact_quantiles(df, value, [i / parts for i in range(1, parts)]).first()
    above = [F.coalesce((F.col(value) > cuts[f"q{i}"] + 1e-9).cast("int"), F.lit(0)) for i in range(parts - 1)] if cuts else []
    return df.withColumn(out_col, sum(above, F.lit(0)))
