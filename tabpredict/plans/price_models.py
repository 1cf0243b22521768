"""Nightly price models of the apartment sample: LASSO, random forest and boosting, and their explanations.

The design (numeric features, 0/1 flags, district and property-type dummies)
is one projection of the feature table. The LASSO works from Gram matrices:
one pass builds every fold's matrix, and the whole penalty grid is solved
from them on the driver (the matrices are bounded by the design width).
Forests and boosting each grow the models of all folds and grid points together.
Explanations read the fitted forest's node table and run TreeSHAP over every
listing with ``mapInPandas``.
"""

from __future__ import annotations

import concurrent.futures as cf
import datetime as dt
import math

import numpy as np
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabpredict.operators import explain
from tabpredict.operators.boosting import Boosted, boost
from tabpredict.operators.clean import sorted_levels
from tabpredict.operators.forest import Forests, Model, grow
from tabpredict.operators.linear import INTERCEPT, Design, design_matrix, gram, lasso_path, linear_predictor
from tabpredict.operators.sampling import assign_folds, holdout_split, quantile_strata
from tabpredict.operators.trees import assemble, stored_for_fitting
from tabpredict.plans.firm import growth_sample
from tabpredict.plans.growth_models import growth_design
from tabpredict.plans.listing import (
    AMENITY_FLAGS,
    EARLIER_SCRAPE,
    LATEST_SCRAPE,
    NUMERIC_FEATURES,
    apartment_sample,
    listing_features_frame,
    scrape_rows,
    within_price_limits,
)

LABEL = "price_numeric"
FLAG_FEATURES = ["bathrooms_text_flag", "bedrooms_flag", "beds_flag"] + [name for _, name in AMENITY_FLAGS]
FACTORS = ["district", "property_type"]
# Interactions of the price LASSO in the studies: capacity by property type and by wifi, property type by wifi.
PRICE_INTERACTIONS = [("accommodates", "property_type"), ("accommodates", "wifi"), ("property_type", "wifi")]
SEED = 20240101
HOLDOUT_FRACTION = 0.2
FOLDS = 5
# LASSO penalties 0.05, 0.10, ..., 1.00.
LASSO_GRID = [round(0.05 * i, 2) for i in range(1, 21)]
DEFAULT_PENALTY = 0.05
# Forest: features tried per split and minimum rows per child; trees and depth are fixed.
FOREST_MTRY = (5, 7, 9)
FOREST_MIN_NODE = (5, 10)
# Growth ends at the minimum node size; trees have up to 30 levels.
# Grid points are compared, and forests explained, with 50 trees; forests that a study judges on other rows have 500.
FOREST_TREES, FINAL_TREES, FOREST_DEPTH = 50, 500, 30
# Boosting: 1, 3 and 4 levels hold trees of 1, 5 and 10 splits; each model is judged at every tree count; learning rate 0.1.
BOOST_DEPTHS = (1, 3, 4)
BOOST_TREES = tuple(range(200, 501, 50))
BOOST_RATE, BOOST_MIN_LEAF, BOOST_SUBSAMPLE = 0.1, 20, 0.5


# --------------------------------------------------------------------------- design

def price_design(feats: DataFrame, levels: dict | None = None, keep=("id", LABEL),
                 interactions=()) -> Design:
    """Numeric features, flags and k-1 dummies of district and property type (levels by code point),
    plus the products of the given ``interactions``.

    ``levels`` freezes the training levels for scoring another scrape; an
    unseen level then scores as the baseline.
    """
    levels = levels or {f: sorted_levels(feats, f) for f in FACTORS}
    return design_matrix(feats, NUMERIC_FEATURES + FLAG_FEATURES, levels, list(interactions), keep=list(keep))


def one_hot_design(spark: SparkSession, folder: str) -> DataFrame:
    """Both studies' designs in long form: one row per listing or firm and design column with its value.

    ``design`` is ``listing_price`` (with the products of its interaction terms) or ``firm_growth``.
    """
    price = price_design(apartment_sample(spark, folder), interactions=PRICE_INTERACTIONS)
    growth = growth_design(growth_sample(spark, folder))
    return _long_design(price, "listing_price", "id").unionByName(_long_design(growth, "firm_growth", "comp_id"))


def _long_design(design: Design, name: str, key: str) -> DataFrame:
    values = F.array(*[F.struct(F.lit(t).alias("term"), F.col(f"`{t}`").cast("double").alias("value")) for t in design.terms])
    return design.frame.select(F.lit(name).alias("design"), F.col(key).alias("id"), F.explode(values).alias("s")).select(
        "design", "id", "s.term", "s.value")


def split_sample(spark: SparkSession, folder: str, snapshot_date: str = LATEST_SCRAPE) -> DataFrame:
    """The apartment sample with an exact 20% holdout flag and 5 folds over the training rows."""
    feats = apartment_sample(spark, folder, snapshot_date)
    flagged = holdout_split(feats, "id", HOLDOUT_FRACTION, SEED)
    train = assign_folds(flagged.where("holdout = 0"), "id", FOLDS, SEED + 1)
    hold = flagged.where("holdout = 1").withColumn("fold", F.lit(-1))
    return train.unionByName(hold).checkpoint()


# --------------------------------------------------------------------------- LASSO

def lasso_fit(design: Design, lam: float) -> tuple[float, dict[str, float]]:
    n, g = gram(design.frame, design.terms + [LABEL])[None]
    _, slopes, intercepts, _ = lasso_path(g, n, [lam])
    coef = {t: float(b) for t, b in zip(design.terms, slopes[0])}
    return float(intercepts[0]), coef


def fit_lasso_price(spark: SparkSession, folder: str, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """L1 least squares of price on standardised features; one row per feature and the intercept.

    Features that are constant over the sample take no part and are listed with coefficient 0.
    """
    design = price_design(apartment_sample(spark, folder))
    b0, coef = lasso_fit(design, lam)
    return spark.createDataFrame([(INTERCEPT, b0)] + list(coef.items()), "term string, coefficient double")


def coefficient_table(spark: SparkSession, folder: str, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """The LASSO's surviving terms: non-zero coefficients ranked by absolute size (ties by name)."""
    design = price_design(apartment_sample(spark, folder))
    b0, coef = lasso_fit(design, lam)
    rows = [(t, b) for t, b in [(INTERCEPT, b0), *coef.items()] if b != 0]
    rows.sort(key=lambda r: (-abs(r[1]), r[0]))
    return spark.createDataFrame([(t, b, i + 1) for i, (t, b) in enumerate(rows)],
                                 "term string, coefficient double, rank int")


def listing_price_advice(spark: SparkSession, folder: str, snapshot_date: str = LATEST_SCRAPE,
                         lam: float = DEFAULT_PENALTY) -> DataFrame:
    """A suggested nightly price for every apartment of a scrape beside the price asked.

    The LASSO learns from the apartments whose price is within the sample's limits
    (``in_model`` = 1); all others of the same kind, with a missing or extreme price, are scored
    by it too. Districts and property types that the model never saw count as its baselines.
    """
    feats = listing_features_frame(scrape_rows(spark, folder, snapshot_date), any_price=True)
    priced = within_price_limits(F.col(LABEL))
    design = price_design(feats.where(priced))
    b0, coef = lasso_fit(design, lam)
    scored = price_design(feats, design.factor_levels).frame
    return scored.select(
        "id", F.col(LABEL).alias("asked"), F.coalesce(priced, F.lit(False)).cast("int").alias("in_model"),
        linear_predictor(list(coef), list(coef.values()), b0).alias("suggested")).withColumn(
        "ratio", F.try_divide("asked", "suggested"))


def price_out_of_fold(spark: SparkSession, folder: str, k: int = FOLDS, seed: int = SEED, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Every apartment's price beside the LASSO's prediction by the model that has not seen it.

    Folds hold equal shares of each fifth of the prices. A district or property type that the other
    folds lack counts as the baseline; with no other fold there is no prediction.
    """
    feats = assign_folds(quantile_strata(apartment_sample(spark, folder), LABEL), "id", k, seed, strata=["stratum"]).checkpoint()
    scored = feats.select("id", LABEL, "stratum", "fold", F.lit(None).cast("double").alias("predicted")).limit(0)
    for fold in sorted(r[0] for r in feats.select("fold").distinct().collect()):
        own, others = feats.where(F.col("fold") == fold), feats.where(F.col("fold") != fold)
        predicted = F.lit(None).cast("double")
        if not others.isEmpty():
            design = price_design(others)
            b0, coef = lasso_fit(design, lam)
            own = price_design(own, design.factor_levels, keep=("id", LABEL, "stratum", "fold")).frame
            predicted = linear_predictor(list(coef), list(coef.values()), b0)
        scored = scored.union(own.select("id", LABEL, "stratum", "fold", predicted.alias("predicted")))
    return scored.withColumn("error", F.col(LABEL) - F.col("predicted"))


def _sse(g: np.ndarray, b0: float, slopes: np.ndarray) -> float:
    c = np.concatenate([[-b0], -slopes, [1.0]])
    return float(max(c @ g @ c, 0.0))


def lasso_grid_search(design: Design, fold_col: str = "fold", grid=LASSO_GRID) -> tuple[list[tuple], float]:
    """Cross-validated RMSE per penalty from one pass: fold f is scored by the fit on all other folds.

    Each fold's Gram matrix of ``[1, X, y]`` gives both the training system
    (total minus the fold) and the fold's squared error of any coefficient
    vector, so no row is read twice.
    """
    per_fold = gram(design.frame, design.terms + [LABEL], group=fold_col)
    total = sum(m for _, m in per_fold.values())
    n_total = sum(n for n, _ in per_fold.values())
    errors = {lam: [] for lam in grid}
    for f, (nf, gf) in sorted(per_fold.items()):
        lams, slopes, b0s, _ = lasso_path(total - gf, n_total - nf, list(grid))
        for lam, b, b0 in zip(lams, slopes, b0s):
            errors[float(lam)].append(math.sqrt(_sse(gf, b0, b) / nf))
    rows = []
    for lam in grid:
        e = np.array(errors[lam])
        rows.append((float(lam), float(e.mean()), float(e.std(ddof=1)) if len(e) > 1 else None))
    best = min(rows, key=lambda r: (r[1], -r[0]))[0]
    return rows, best


def grid_search_lasso(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold CV of the LASSO (features, dummies and the study's interaction products) over penalties
    0.05 to 1 on the training rows; the best penalty is refitted on all of them."""
    sample = split_sample(spark, folder).where("holdout = 0")
    design = price_design(sample, keep=("id", LABEL, "fold"), interactions=PRICE_INTERACTIONS)
    rows, best = lasso_grid_search(design)
    b0, coef = lasso_fit(design, best)
    nonzero = sum(1 for b in coef.values() if b != 0)
    out = [(lam, rmse, sd, int(lam == best), nonzero if lam == best else None) for lam, rmse, sd in rows]
    return spark.createDataFrame(out, "penalty double, cv_rmse double, cv_rmse_sd double, selected int, "
                                      "nonzero int")


# --------------------------------------------------------------------------- forest and boosting

def forests(data: DataFrame, names: Sequence[str], models: Sequence[Model], trees: int = FOREST_TREES) -> Forests:
    """Forests of price; a model that leaves out a fold needs the column ``fold``."""
    return grow(data, names, LABEL, "id", models, trees, FOREST_DEPTH, SEED, "fold" if "fold" in data.columns else None)


def boosted(data: DataFrame, names: Sequence[str], models: Sequence[tuple[int, int]], trees: Sequence[int] = BOOST_TREES) -> Boosted:
    """Boosting of price for each (depth, left-out fold)."""
    return boost(data, names, LABEL, "fold", models, trees, BOOST_RATE, BOOST_MIN_LEAF, BOOST_SUBSAMPLE, SEED)


def tree_frame(sample: DataFrame, levels: dict | None = None) -> tuple[DataFrame, list[str], dict]:
    design = price_design(sample, levels, keep=[c for c in ("id", LABEL, "fold", "holdout") if c in sample.columns])
    return assemble(design.frame, design.terms), design.terms, design.factor_levels


def forest_cv(data: DataFrame, names: Sequence[str]) -> tuple[list[tuple], dict]:
    """CV RMSE of every (mtry, min node) grid point over the folds of ``data``, and the best one."""
    folds = sorted(r[0] for r in data.select("fold").distinct().collect())
    grid = [(m, n) for m in FOREST_MTRY for n in FOREST_MIN_NODE]
    scores = forests(data, names, [Model(*point, fold) for point in grid for fold in folds]).scores(data.sparkSession)
    errors = dict(scores.groupBy("model").agg(F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2)))).collect())
    rows = [(*point, float(np.mean([errors[i * len(folds) + j] for j in range(len(folds))]))) for i, point in enumerate(grid)]
    best = min(rows, key=lambda r: (r[2], r[0], r[1]))
    return rows, {"mtry": best[0], "min_node": best[1]}


def fit_forest_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the price forest over features per split and minimum node size by five-fold CV."""
    sample = split_sample(spark, folder).where("holdout = 0")
    data, names, _ = tree_frame(sample)
    data = stored_for_fitting(data)
    rows, best = forest_cv(data, names)
    data.unpersist()
    return spark.createDataFrame(
        [(m, n, r, int(m == best["mtry"] and n == best["min_node"])) for m, n, r in rows],
        "mtry int, min_node int, cv_rmse double, selected int")


def boosting_cv(data: DataFrame, names: Sequence[str]) -> tuple[list[tuple], dict]:
    """CV RMSE of every (depth, tree count), and the best one."""
    folds = sorted(r[0] for r in data.select("fold").distinct().collect())
    found = boosted(data, names, [(d, f) for d in BOOST_DEPTHS for f in folds])
    rows = [(depth, trees, float(found.errors[trees].reshape(len(BOOST_DEPTHS), -1)[i].mean()))
            for i, depth in enumerate(BOOST_DEPTHS) for trees in BOOST_TREES]
    best = min(rows, key=lambda r: (r[2], r[0], r[1]))
    found.blocks.unpersist()
    return rows, {"depth": best[0], "trees": best[1]}


def fit_boosting_price(spark: SparkSession, folder: str) -> DataFrame:
    """Tune squared-loss boosting of price over depth and tree count (rate 0.1) by five-fold CV."""
    data, names, _ = tree_frame(split_sample(spark, folder).where("holdout = 0"))
    rows, best = boosting_cv(data, names)
    return spark.createDataFrame(
        [(d, t, r, int(d == best["depth"] and t == best["trees"])) for d, t, r in rows],
        "depth int, trees int, cv_rmse double, selected int")


def fitted_forest(spark: SparkSession, folder: str, mtry: int = 7, min_node: int = 5):
    """The price forest fitted on the whole apartment sample of the latest scrape."""
    data, names, levels = tree_frame(apartment_sample(spark, folder))
    data = stored_for_fitting(data)
    return forests(data, names, [Model(mtry, min_node)]), data, names, levels


def impurity_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Impurity decrease per design feature of the fitted price forest, summing to one."""
    model, _, names, _ = fitted_forest(spark, folder)
    rows = sorted(zip(names, model.importance(len(names)).tolist()), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(n, v, i + 1) for i, (n, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def _shap_frame(spark: SparkSession, folder: str) -> DataFrame:
    model, data, names, _ = fitted_forest(spark, folder)
    return explain.shap_values(data, model.node_tables(), names, "id")


def shap_values(spark: SparkSession, folder: str) -> DataFrame:
    """TreeSHAP attribution of every listing and design feature, with baseline and prediction rows."""
    return _shap_frame(spark, folder)


def shap_importance(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ten features with the largest mean absolute attribution over all listings."""
    return explain.shap_importance(_shap_frame(spark, folder), top)


def shap_breakdown(spark: SparkSession, folder: str, top: int = 5, ids: Sequence[int] | None = None) -> DataFrame:
    """Per listing: baseline, five largest contributions, the remainder and the running total.

    ``ids`` chooses listings; only they are explained. By default all are.
    """
    model, data, names, _ = fitted_forest(spark, folder)
    chosen = data if ids is None else data.where(F.col("id").isin(*ids))
    return explain.shap_breakdown(explain.shap_values(chosen, model.node_tables(), names, "id"), "id", top)


def shap_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise TreeSHAP interaction values of every listing (non-zero pairs only)."""
    model, data, names, _ = fitted_forest(spark, folder)
    return explain.shap_interaction_values(data, model.node_tables(), names, "id")


# --------------------------------------------------------------------------- studies

def _holdout_metrics(scored: DataFrame) -> tuple[int, float, float]:
    err = F.col(LABEL) - F.col("prediction")
    r = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(err * err).alias("sse")).first()
    n, sse = r["n"], r["sse"] or 0.0
    return n, math.sqrt(sse / n) if n else None, math.sqrt(sse)


def listing_price_study(spark: SparkSession, folder: str) -> DataFrame:
    """LASSO, forest and boosting tuned by five-fold CV on 80% of the apartments, judged on the held-out 20%.

    Reports the CV RMSE of the chosen grid point, the holdout RMSE and the
    holdout root sum of squared errors.
    """
    sample = split_sample(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    train = sample.where("holdout = 0")
    hold = sample.where("holdout = 1")
    out = []
    design = price_design(train, keep=("id", LABEL, "fold"), interactions=PRICE_INTERACTIONS)
    rows, lam = lasso_grid_search(design)
    b0, coef = lasso_fit(design, lam)
    hold_design = price_design(hold, design.factor_levels, interactions=PRICE_INTERACTIONS)
    pred = linear_predictor(list(coef), list(coef.values()), b0)
    n, rmse, root_sse = _holdout_metrics(hold_design.frame.withColumn("prediction", pred))
    cv = dict((r[0], r[1]) for r in rows)[lam]
    out.append(("lasso", f"lambda={lam}", len(coef), cv, n, rmse, root_sse))

    data, names, levels = tree_frame(train)
    data = stored_for_fitting(data)
    hold_data, _, _ = tree_frame(hold, levels)
    everything = data.select("id", *names, LABEL, "fold").unionByName(hold_data.select("id", *names, LABEL, "fold"))
    # The two searches are independent Spark jobs; run them side by side so neither leaves cores idle.
    with cf.ThreadPoolExecutor(max_workers=2) as pool:
        forest_search = pool.submit(forest_cv, data, names)
        boost_search = pool.submit(boosting_cv, data, names)
        frows, best = forest_search.result()
        brows, bbest = boost_search.result()
        chosen = forests(everything, names, [Model(best["mtry"], best["min_node"], -1)], FINAL_TREES)
        forest_fit = pool.submit(chosen.scores, spark)
        boost_fit = pool.submit(boosted, everything, names, [(bbest["depth"], -1)], [bbest["trees"]])
        scored, final = forest_fit.result(), boost_fit.result()
    n, rmse, root_sse = _holdout_metrics(scored.withColumnRenamed("label", LABEL))
    fcv = [r[2] for r in frows if r[0] == best["mtry"] and r[1] == best["min_node"]][0]
    out.append(("random_forest", f"mtry={best['mtry']},min_node={best['min_node']}", len(names), fcv, n, rmse,
                root_sse))

    n, rmse, root_sse = _holdout_metrics(final.predictions(spark, 0).where("fold = -1").withColumnRenamed("label", LABEL))
    final.blocks.unpersist()
    bcv = [r[2] for r in brows if r[0] == bbest["depth"] and r[1] == bbest["trees"]][0]
    out.append(("boosting", f"depth={bbest['depth']},trees={bbest['trees']}", len(names), bcv, n, rmse, root_sse))
    data.unpersist()
    sample.unpersist()
    return spark.createDataFrame(out, "model string, params string, predictors int, cv_rmse double, "
                                      "holdout_n long, holdout_rmse double, holdout_root_sse double")


def listing_snapshot_validation(spark: SparkSession, folder: str, fit_on: str = LATEST_SCRAPE,
                                score_on: str = EARLIER_SCRAPE, lam: float = DEFAULT_PENALTY) -> DataFrame:
    """Fit LASSO, forest and boosting on one scrape and measure their error on both scrapes.

    One feature pipeline serves both: the other scrape is cleaned by the same
    rules and encoded with the training scrape's frozen levels (an unseen
    district or property type scores as the baseline).
    """
    from tabpredict.operators.evaluate import regression_metrics
    train = apartment_sample(spark, folder, fit_on).persist(StorageLevel.MEMORY_AND_DISK)
    other = listing_features_frame(scrape_rows(spark, folder, score_on))
    design = price_design(train, interactions=PRICE_INTERACTIONS)
    b0, coef = lasso_fit(design, lam)
    lasso_pred = linear_predictor(list(coef), list(coef.values()), b0)
    data, names, levels = tree_frame(train)
    data = stored_for_fitting(data)
    other_data, _, _ = tree_frame(other, levels)
    marked = lambda frame, fold: frame.select("id", *names, LABEL, F.lit(fold).alias("fold"))
    both = marked(data, 0).unionByName(marked(other_data, 1))
    scores = {"random_forest": forests(both, names, [Model(7, 5, 1)], FINAL_TREES).scores(spark, everywhere=True),
              "boosting": boosted(both, names, [(max(BOOST_DEPTHS), 1)], [max(BOOST_TREES)]).predictions(spark, 0)}
    parts = []
    for day, frame in ((fit_on, design.frame), (score_on, price_design(other, design.factor_levels, interactions=PRICE_INTERACTIONS).frame)):
        d = F.lit(dt.date.fromisoformat(day))
        parts.append(frame.select(F.lit("lasso").alias("model"), d.alias("snapshot_date"), LABEL,
                                  lasso_pred.alias("prediction")))
        parts += [found.where(F.col("fold") == int(day != fit_on)).select(
            F.lit(model).alias("model"), d.alias("snapshot_date"), F.col("label").alias(LABEL), "prediction") for model, found in scores.items()]
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return regression_metrics(scored, LABEL, "prediction", by=["model", "snapshot_date"])
