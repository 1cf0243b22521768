"""Sampling jobs on the study samples: holdouts, stratified splits, downsampling and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabpredict.operators import sampling
from tabpredict.plans.firm import growth_sample
from tabpredict.plans.listing import apartment_sample

DEFAULT_SEED = 20240101


def holdout_split(spark: SparkSession, folder: str, fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold out exactly floor(fraction x n) apartments, chosen by listing id and seed."""
    feats = apartment_sample(spark, folder).select("id")
    return sampling.holdout_split(feats, "id", fraction, seed).select("id", "holdout")


def growth_split(spark: SparkSession, folder: str, p: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    sample = growth_sample(spark, folder)
    return sampling.stratified_split(sample, "comp_id", "label", p, seed)


def stratified_split(spark: SparkSession, folder: str, p: float = 0.8, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training and holdout rows of the growth sample with the same class shares."""
    return growth_split(spark, folder, p, seed).select("comp_id", "label", "train")


def downsample_majority(spark: SparkSession, folder: str, fraction: float = 0.05,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Every positive training firm and a seeded fraction of the negative ones."""
    train = growth_split(spark, folder).where("train = 1").select("comp_id", "label")
    return sampling.downsample_majority(train, "comp_id", "label", fraction, seed + 1)


def assign_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    """k class-stratified folds of the training firms, shared by every model."""
    train = growth_split(spark, folder).where("train = 1").select("comp_id", "label")
    return sampling.assign_folds(train, "comp_id", k, seed + 2, strata=["label"]).select("comp_id", "label", "fold")
