"""Models of future fast growth on the labelled firm cross-section.

The growth sample (one row per firm) is small next to the panel it comes
from, but every fit here is still a distributed job: logit and L1-logit
steps are passes that sum information matrices over partitions, the smooth
is a grouped aggregation over (row, grid point) pairs, and aliased columns
are found from one Gram matrix. Only matrices bounded by the design width
reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabpredict.functions.tails import normal_tails
from tabpredict.operators.clean import sorted_levels
from tabpredict.operators.forest import Forests, Model, grow
from tabpredict.operators.linear import (
    INTERCEPT,
    Design,
    aliased_columns,
    design_matrix,
    fit_lasso_logit,
    fit_logit,
    gram,
    lasso_logit_paths,
    linear_predictor,
    loess_grid,
    marginal_effect_errors,
    marginal_effects as marginal_effects_op,
)
from tabpredict.operators.ordered import exact_ranks
from tabpredict.plans.firm import (
    MONEY_ITEMS,
    QUALITY_FEATURES,
    SIGNED_RATIOS,
    STAFF_FEATURES,
    UNIT_RATIOS,
    deduped_panel,
    growth_predictors,
    growth_sample,
    growth_sample_frame,
    ratio_frame,
)

GROWTH_NUMERIC = ["sales_mil_log", "sales_mil_log_sq", "d1_ln_fat_mod", "profit_loss_year_pl"]
GROWTH_FACTOR = "ind2_cat"
# The penalty grid of the L1 logit: ten log-spaced values from 0.1 down to 0.0001.
LASSO_LOGIT_GRID = [10 ** (-1 - 3 * i / 9) for i in range(10)]


def growth_design(sample: DataFrame, keep=("comp_id", "label")) -> Design:
    """Numeric growth predictors plus industry dummies (levels present in the sample, first dropped)."""
    complete = sample.dropna(subset=["label", *GROWTH_NUMERIC, GROWTH_FACTOR])
    levels = {GROWTH_FACTOR: sorted_levels(complete, GROWTH_FACTOR)}
    return design_matrix(complete, GROWTH_NUMERIC, levels, keep=list(keep))


def fit_growth_logit(design: Design):
    dummies = [t for t in design.terms if t not in GROWTH_NUMERIC]
    return fit_logit(design.frame, "label", design.terms, factor_dummies=dummies)


def logit_table(spark: SparkSession, fit) -> DataFrame:
    schema = "term string, estimate double, std_error double, z_value double, can_fit int"
    if not fit.can_fit:
        return spark.createDataFrame([(t, None, None, None, 0) for t in fit.terms], schema)
    rows = [(t, float(b), float(s), float(b / s) if s > 0 else None, 1)
            for t, b, s in zip(fit.terms, fit.coef, fit.std_error)]
    return spark.createDataFrame(rows, schema)


def fit_logit_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Binomial logit of future fast growth with z statistics; estimates are NULL under separation."""
    design = growth_design(growth_sample(spark, folder))
    return logit_table(spark, fit_growth_logit(design))


def marginal_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Average marginal effects: slopes for numeric predictors, baseline contrasts for industry levels."""
    design = growth_design(growth_sample(spark, folder))
    fit = fit_growth_logit(design)
    dummies = [t for t in design.terms if t not in GROWTH_NUMERIC]
    rows = marginal_effects_op(design.frame, fit, GROWTH_NUMERIC, {GROWTH_FACTOR: dummies})
    return spark.createDataFrame(rows, "term string, ame double")


#: Predictors of the published growth logit; the last three of them are 0 or 1.
EFFECT_NUMERIC = ["sales_mil_log", "sales_mil_log_sq", "d1_ln_fat_clip", "profit_loss_year_pl", "fixed_assets_bs", "share_eq_bs",
                  "curr_liab_bs", "age", "curr_liab_bs_flag_high", "curr_liab_bs_flag_error", "foreign_management"]
EFFECT_FLAGS = EFFECT_NUMERIC[-3:]


def without_certain_groups(rows: DataFrame, factor: str, flags: Sequence[str], label: str = "label") -> DataFrame:
    """``rows`` without the levels of ``factor``, and the flagged rows of ``flags``, that all have the same label.

    No logit exists while such groups remain. Leaving one out can leave another with a single
    label, so this is repeated until none is left.
    """
    groups = F.explode(F.array(F.struct(F.lit(factor).alias("name"), F.col(factor).cast("string").alias("value")), *[
        F.struct(F.lit(f).alias("name"), F.when(F.col(f) == 1, "1").alias("value")) for f in flags]))
    while True:
        certain = (rows.select(label, groups.alias("g")).where("g.value IS NOT NULL").groupBy("g.name", "g.value")
                   .agg(F.min(label).alias("low"), F.max(label).alias("high")).where("low = high").collect())
        if not certain:
            return rows
        for group in certain:
            value = F.lit(group["value"]).cast(rows.schema[group["name"]].dataType)
            rows = rows.where(F.col(group["name"]) != value)


def effects_table(rows: DataFrame) -> DataFrame:
    """The published growth logit over rows that hold its predictors and ``label``; see :func:`growth_effects_table`."""
    spark = rows.sparkSession
    complete = rows.dropna(subset=["label", *EFFECT_NUMERIC, GROWTH_FACTOR]).select("label", *EFFECT_NUMERIC, GROWTH_FACTOR).checkpoint()
    left = without_certain_groups(complete, GROWTH_FACTOR, EFFECT_FLAGS)
    design = design_matrix(left, EFFECT_NUMERIC, {GROWTH_FACTOR: sorted_levels(left, GROWTH_FACTOR)}, keep=["label"])
    schema = ("term string, estimate double, std_error double, p_value double, ame double, ame_std_error double, n long, "
              "deviance double, null_deviance double")
    n, positive = design.frame.agg(F.count("label"), F.sum("label")).first()
    dummies = {GROWTH_FACTOR: [t for t in design.terms if t not in EFFECT_NUMERIC]}
    fit = fit_logit(design.frame, "label", design.terms, factor_dummies=dummies[GROWTH_FACTOR]) if n and 0 < positive < n else None
    if fit is None or not fit.can_fit:
        return spark.createDataFrame([(INTERCEPT, *[None] * 8)], schema)
    effects = dict(marginal_effects_op(design.frame, fit, EFFECT_NUMERIC, dummies))
    errors = marginal_effect_errors(design.frame, fit, EFFECT_NUMERIC, dummies)
    share = positive / n
    null_deviance = -2 * n * (share * math.log(share) + (1 - share) * math.log(1 - share))
    return spark.createDataFrame(
        [(t, float(b), float(s), normal_tails(b / s) if s > 0 else None, effects.get(t), errors.get(t), n, float(fit.deviance), null_deviance)
         for t, b, s in zip(fit.terms, fit.coef, fit.std_error)], schema)


def growth_effects_table(spark: SparkSession, folder: str) -> DataFrame:
    """The growth logit on twelve predictors: coefficients and average marginal effects with errors, p-values and deviance.

    Firms of an industry or with a flag that only ever occurs with one label are left out, as their
    label is certain. If there is still no finite optimum, only the intercept is listed, with NULLs.
    """
    return effects_table(growth_predictors(spark, folder))


def fit_lasso_logit_growth(spark: SparkSession, folder: str, lam: float = 0.01) -> DataFrame:
    """L1 logit of future fast growth at one penalty; every term reported, zeros included."""
    design = growth_design(growth_sample(spark, folder))
    intercept, slopes, converged = fit_lasso_logit(design.frame, "label", design.terms, lam)
    if not converged and not math.isnan(intercept):  # NaN: no firm to learn from
        raise RuntimeError("the L1 logit of fast growth did not converge")
    rows = [(INTERCEPT, intercept)] + [(t, float(b)) for t, b in zip(design.terms, slopes)]
    return spark.createDataFrame(rows, "term string, coefficient double")


#: Products of the wide design: industry with firm traits, and size with firm traits.
GROWTH_PRODUCTS = [("ind2_cat", t) for t in (
    "age", "age2", "d1_ln_fat_clip", "sales_mil_log", "ceo_age", "foreign_management", "female", "urban_m", "labor_avg_mod")] + [
    ("sales_mil_log", t) for t in ("age", "female", "profit_loss_year_pl", "foreign_management")]
PLACE_FACTORS = ["ind2_cat", "region_m", "urban_m"]
#: Columns of the predictor table that the wide design leaves out: the key, the label and amounts that others restate.
_RESTATED = {"comp_id", "label", "sales_mil", "d1_ln_fat_mod", "flag_asset_problem", "tang_assets_bs", "curr_liab_bs", *MONEY_ITEMS}


def wide_growth_design(predictors: DataFrame, keep=("comp_id", "label"), products=GROWTH_PRODUCTS) -> Design:
    """All firm predictors, dummies of industry and place, and ``products``, over the rows that have every predictor."""
    numeric = [c for c in predictors.columns if c not in _RESTATED and c not in PLACE_FACTORS and c not in keep]
    complete = predictors.dropna(subset=["label", *numeric, *PLACE_FACTORS])
    levels = {f: sorted_levels(complete, f) for f in PLACE_FACTORS}
    return design_matrix(complete, numeric, levels, products, keep=list(keep))


def logit_designs(design: Design) -> dict[str, list[str]]:
    """Terms of the logits X1 to X5, from size, growth, profit and industry alone to all terms of the wide design."""
    factors = [t for t in design.terms if ":" not in t and t.startswith(tuple(PLACE_FACTORS))]
    industry = [t for t in factors if t.startswith("ind2_cat")]
    core = ["sales_mil_log", "sales_mil_log_sq", "d1_ln_fat_clip", "profit_loss_year_pl"]
    growth = ["d1_ln_fat_clip", "d1_ln_fat_clip_sq", "flag_low_d1_ln_fat", "flag_high_d1_ln_fat"]
    ratios = [r for r in (*UNIT_RATIOS, *SIGNED_RATIOS) if r in design.terms]
    return {
        "X1": core + industry,
        "X2": [*core, "fixed_assets_bs", "share_eq_bs", "curr_liab_bs_flag_high", "curr_liab_bs_flag_error", "age",
               "foreign_management", *industry],
        "X3": ["sales_mil_log", "sales_mil_log_sq", "age", "age2", "new", *factors, "total_assets_bs", *ratios, *growth],
        "X4": [t for t in design.terms if ":" not in t],
        "X5": design.terms,
    }


def growth_lasso_selection(spark: SparkSession, folder: str, lam: float = 0.001) -> DataFrame:
    """Which of all firm predictors and their products survive the L1 penalty in the logit of future fast growth.

    One row per term and the intercept. Constant terms are not kept; without firms of
    both labels nothing can be fitted and coefficients are NULL.
    """
    design = wide_growth_design(growth_predictors(spark, folder))
    schema = "term string, coefficient double, kept int"
    if design.frame.select("label").distinct().count() < 2:
        return spark.createDataFrame([(t, None, None) for t in [INTERCEPT, *design.terms]], schema)
    intercept, slopes, converged = fit_lasso_logit(design.frame, "label", design.terms, lam, tol=1e-7)
    if not converged:
        raise RuntimeError("the L1 logit of all firm predictors did not converge")
    return spark.createDataFrame([(t, float(b), int(b != 0)) for t, b in [(INTERCEPT, intercept), *zip(design.terms, slopes)]], schema)


def growth_forecast(spark: SparkSession, folder: str, year: int = 2015, lam: float = 0.001) -> DataFrame:
    """Firms of the newest year ranked by their chance of fast growth in the next one.

    The L1 logit learns from the labelled firms of 2012. An industry it never saw counts as its
    baseline; a firm that lacks a predictor has no score and comes last.
    """
    design = growth_design(growth_sample(spark, folder))
    known = [r[0] for r in design.frame.select("label").distinct().collect()]
    firms = growth_sample_frame(deduped_panel(spark, folder), year, labelled=False)
    rows = design_matrix(firms, GROWTH_NUMERIC, design.factor_levels, keep=["comp_id"]).frame
    if len(known) == 2:
        intercept, slopes, converged = fit_lasso_logit(design.frame, "label", design.terms, lam)
        if not converged:
            raise RuntimeError("the L1 logit of fast growth did not converge")
        score = 1 / (1 + F.exp(-linear_predictor(design.terms, slopes, intercept)))
    else:
        score = F.lit(float(known[0]) if known else None).cast("double")
    complete = F.lit(True)
    for t in design.terms:
        complete = complete & F.col(f"`{t}`").isNotNull()
    scored = rows.select("comp_id", F.when(complete, score).alias("score")).checkpoint()
    order = F.coalesce(-F.col("score"), F.lit(1.0))
    return exact_ranks(scored.withColumn("_order", order), ["_order", "comp_id"]).select(
        "comp_id", "score", F.col("rank").cast("int").alias("rank"))


def loess_curve(spark: SparkSession, folder: str, span: float = 0.9, points: int = 80) -> DataFrame:
    """Local quadratic smooth of the growth label on log sales at 80 evenly spaced points."""
    return loess_grid(growth_sample(spark, folder), "sales_mil_log", "label", span, points)


# --------------------------------------------------------------------------- design checks

def ratio_design_terms() -> list[str]:
    """Ratio features and their clipping flags, in the order a model would list them."""
    terms = []
    for r in UNIT_RATIOS:
        terms += [r, f"{r}_flag_high", f"{r}_flag_error"]
    for r in SIGNED_RATIOS:
        terms += [r, f"{r}_quad", f"{r}_flag_low", f"{r}_flag_high", f"{r}_flag_zero"]
    return terms


def aliased_table(df: DataFrame, terms: list[str], tol: float = 1e-9) -> DataFrame:
    """One row per design column: position, non-NULL rows used, and whether earlier columns span it."""
    n, g = gram(df, terms)[None]
    names = [INTERCEPT] + list(terms)
    dropped = set(aliased_columns(g, names, tol))
    rows = [(i, t, int(t in dropped)) for i, t in enumerate(names)]
    out = df.sparkSession.createDataFrame(rows, "position int, term string, aliased int")
    return out.withColumn("rows_used", F.lit(n).cast("long"))


def drop_aliased(spark: SparkSession, folder: str, year: int = 2012) -> DataFrame:
    """Which ratio and flag columns of one year's firms are exact linear combinations of earlier ones.

    Flags that never fire are all zero and so aliased with nothing kept;
    flags that always fire together collapse to the first of them.
    """
    panel = deduped_panel(spark, folder).where(F.col("year") == year)
    terms = ratio_design_terms()
    frame = ratio_frame(panel).select(*[F.col(t).cast("double").alias(t) for t in terms])
    cond = F.lit(True)
    for t in terms:
        cond = cond & ~F.isnan(F.col(t)) & (F.abs(F.col(t)) < F.lit(float("inf")))
    finite = frame.where(cond)
    return aliased_table(finite, terms)


def lasso_logit_path(spark: SparkSession, folder: str) -> DataFrame:
    """Non-zero coefficient counts along the ten-point penalty grid of the L1 logit.

    Each penalty starts from the previous solution, so the path costs a few passes per penalty.
    """
    design = growth_design(growth_sample(spark, folder))
    path = lasso_logit_paths(design.frame, "label", design.terms, LASSO_LOGIT_GRID)[None]
    rows = [(float(lam), b0, int(np.count_nonzero(slopes)), ok) for lam, (b0, slopes, ok) in zip(LASSO_LOGIT_GRID, path)]
    return spark.createDataFrame(rows, "penalty double, intercept double, nonzero int, converged boolean")



# --------------------------------------------------------------------------- trees and forests

TREE_NUMERIC = ["sales_mil", "d1_ln_fat_mod", *MONEY_ITEMS, *STAFF_FEATURES, "age", "age2", "new", "ind2_cat", "urban_m",
                *QUALITY_FEATURES]
TREE_FACTORS = ["region_m"]
SEED = 20240101
# Share of the firms without fast growth that models learn from; they outnumber the others a hundred to one.
NEGATIVES_LEARNT = 0.05
FP_COST, FN_COST = 1000.0, 5000.0
# Probability forest grid: features tried per split and minimum rows per child.
PROB_FOREST_MTRY = (5, 6, 7)
PROB_FOREST_MIN_NODE = (10, 15)
# Growth ends at the minimum node size; trees have up to 30 levels.
# Grid points are compared with 100 trees; the chosen forest is grown with 500.
FOREST_TREES, FINAL_TREES, FOREST_DEPTH = 100, 500, 30
VOTE_TREES = 101
# Industry segments by pooled two-digit code: manufacturing 26 to 33, accommodation and food services 55 and 56.
# All other firms form a segment of their own.
SEGMENTS = {"manufacturing": list(range(26, 34)), "services": [55, 56]}


def tree_design(sample: DataFrame, levels: dict | None = None, keep=("comp_id", "label")):
    """Tree inputs: numeric predictors (industry and urban codes as numbers) and region dummies, as a vector."""
    from tabpredict.operators.trees import assemble, binary_label
    complete = sample.dropna(subset=["label", *TREE_NUMERIC, *TREE_FACTORS])
    levels = levels or {f: sorted_levels(complete, f) for f in TREE_FACTORS}
    design = design_matrix(complete, TREE_NUMERIC, levels, keep=[k for k in keep if k in complete.columns])
    framed = design.frame.withColumn("label", binary_label())
    return assemble(framed, design.terms), design.terms, design.factor_levels


def split_firms(sample: DataFrame, p: float = 0.8, k: int = 5) -> DataFrame:
    """Adds ``train`` (a class-stratified share ``p``), ``fold`` (k stratified folds of the training rows, else -1) and ``learnt``.

    ``learnt`` = 1 marks the rows that models are fitted on: of each fold all positives and
    a share of the negatives. All rows of a fold are scored, so thresholds see the true class shares.
    """
    from tabpredict.operators.sampling import assign_folds, stratified_split
    split = stratified_split(sample, "comp_id", "label", p, SEED).checkpoint()
    train = assign_folds(split.where("train = 1"), "comp_id", k, SEED + 2, strata=["label"]).checkpoint()
    negatives = stratified_split(train.where("label = 0"), "comp_id", "fold", NEGATIVES_LEARNT, SEED + 1, out_col="learnt")
    return (negatives.unionByName(train.where("label = 1").withColumn("learnt", F.lit(1)))
            .unionByName(split.where("train = 0").withColumns({"fold": F.lit(-1), "learnt": F.lit(0)})).checkpoint())


def negatives_kept(split: DataFrame) -> float:
    """The share of training negatives that models learn from."""
    return split.where("fold >= 0 AND label = 0").agg(F.avg("learnt")).first()[0] or 1.0


def split_growth(spark: SparkSession, folder: str) -> DataFrame:
    """The growth sample with every predictor, split for fitting, tuning and a final test."""
    return split_firms(growth_predictors(spark, folder))


# Predictors of the rule tree: size, profit or loss, foreign management.
RULE_TREE_FEATURES = ["sales_mil", "profit_loss_year", "foreign_management"]


def rule_tree(rows: DataFrame, features: list[str], min_leaf: int, cp: float, max_depth: int, kept: float = 1.0) -> DataFrame:
    """A pruned classification tree of ``label`` as rules, with rows, positive rate and class of each leaf.

    MLlib grows the tree with every child holding at least ``min_leaf`` rows;
    weakest-link pruning on misclassification risk then removes splits that
    improve the risk by less than ``cp`` times the root risk per leaf. ``kept`` is the share of
    negatives among ``rows``; rates are given for all rows.
    """
    from pyspark.ml.classification import DecisionTreeClassifier

    from tabpredict.operators.evaluate import undo_downsampling
    from tabpredict.operators.trees import (
        assemble,
        binary_label,
        node_tables,
        prune_by_complexity,
        rule_rows,
        stored_for_fitting,
    )
    spark = rows.sparkSession
    data = stored_for_fitting(assemble(rows.dropna(subset=["label", *features]).withColumn("label", binary_label()), features))
    model = DecisionTreeClassifier(labelCol="label", featuresCol="features", minInstancesPerNode=min_leaf,
                                   maxDepth=max_depth, maxBins=64, impurity="gini", seed=SEED).fit(data)
    data.unpersist()
    tree = node_tables(model, spark, value="class_share")[0]
    pruned = rule_rows(tree, features, *prune_by_complexity(tree, cp))
    return spark.createDataFrame(pruned, "node int, rule string, n long, positive_rate double, predicted int").withColumn(
        "positive_rate", undo_downsampling(F.col("positive_rate"), kept))


def fit_tree_classifier(spark: SparkSession, folder: str, min_leaf: int = 100, cp: float = 0.0028,
                        max_depth: int = 10) -> DataFrame:
    """Classification tree of future fast growth on the training firms as rules: leaves of at least 100
    firms, pruned at cp 0.0028."""
    split = split_growth(spark, folder)
    return rule_tree(split.where("learnt = 1"), RULE_TREE_FEATURES, min_leaf, cp, max_depth, negatives_kept(split))


def growth_forests(data: DataFrame, names: list[str], models: list[Model], trees: int = FOREST_TREES) -> Forests:
    """Gini forests of the growth label, learnt from the rows with ``learnt`` = 1."""
    return grow(data, names, "label", "comp_id", models, trees, FOREST_DEPTH, SEED, "fold", "learnt = 1")


def _probability(scores: DataFrame, kept: float) -> DataFrame:
    """The predicted probability of class 1 as ``score``, for models that saw the share ``kept`` of the negatives."""
    from tabpredict.operators.evaluate import undo_downsampling
    return scores.select("model", F.col("key").alias("comp_id"), "fold", "label", undo_downsampling(F.col("prediction"), kept).alias("score"))


def probability_forest_cv(train: DataFrame, names: list[str], kept: float) -> tuple[DataFrame, list[tuple], dict]:
    """Out-of-fold class-1 probabilities of the best grid point, root Brier per grid point, and the best point."""
    from tabpredict.operators.trees import stored_for_fitting
    train = stored_for_fitting(train)
    folds = sorted(r[0] for r in train.select("fold").distinct().collect())
    grid = [(m, n) for m in PROB_FOREST_MTRY for n in PROB_FOREST_MIN_NODE]
    models = [Model(*point, fold) for point in grid for fold in folds]
    oof = _probability(growth_forests(train, names, models).scores(train.sparkSession), kept).withColumn(
        "param_id", F.floor(F.col("model") / len(folds)).cast("int")).drop("model")
    per = dict(oof.groupBy("param_id").agg(F.sqrt(F.avg(F.pow(F.col("score") - F.col("label"), 2)))).collect())
    train.unpersist()
    rows = [(*point, per[i]) for i, point in enumerate(grid)]
    best_i = min(range(len(rows)), key=lambda i: (rows[i][2], i))
    return oof.where(F.col("param_id") == best_i).drop("param_id"), rows, {"mtry": rows[best_i][0], "min_node": rows[best_i][1]}


def fit_probability_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Gini forest averaging leaf class shares, tuned by five-fold CV root Brier score on training firms."""
    from tabpredict.operators.evaluate import auc
    split = split_growth(spark, folder)
    data, names, _ = tree_design(split, keep=("comp_id", "label", "fold", "learnt"))
    oof, rows, best = probability_forest_cv(data.where("fold >= 0"), names, negatives_kept(split))
    auc_value = auc(oof, "label", "score").first()["auc"]
    return spark.createDataFrame(
        [(m, n, r, int(m == best["mtry"] and n == best["min_node"]),
          auc_value if (m == best["mtry"] and n == best["min_node"]) else None) for m, n, r in rows],
        "mtry int, min_node int, cv_rmse double, selected int, cv_auc double")


def fit_vote_forest(spark: SparkSession, folder: str, trees: int = VOTE_TREES) -> DataFrame:
    """Majority-vote forest fitted on training firms; holdout confusion counts of the voted class.

    Votes weigh the classes as in the downsampled rows the trees learn from.
    """
    from tabpredict.operators.evaluate import confusion_matrix
    from tabpredict.operators.trees import stored_for_fitting, vote_predictions
    split = split_growth(spark, folder)
    data, names, _ = tree_design(split, keep=("comp_id", "label", "fold", "learnt"))
    tried = math.ceil(math.sqrt(len(names)))
    forest = growth_forests(stored_for_fitting(data.where("learnt = 1")), names, [Model(tried, 1)], trees).node_tables(classes=True)
    hold = data.where("fold < 0").select("comp_id", "label", *[F.col(f"`{n}`") for n in names])
    voted = vote_predictions(hold, forest, names, ["comp_id", "label"])
    return confusion_matrix(voted, "label", "vote_class", threshold=0.5)


def segment_models(spark: SparkSession, folder: str,
                   segments: dict[str, list[int]] | None = None) -> DataFrame:
    """For each industry segment: its own stratified split, a probability forest and the holdout loss.

    Segments are named sets of pooled industry codes, and ``other`` is every firm
    in none of them, so the rows add up to the sample. The threshold is the
    loss-minimising one on out-of-fold scores of the segment's training rows.
    Measures are NULL where the training rows hold a single class.
    """
    from tabpredict.operators import evaluate as ev
    from tabpredict.operators.trees import stored_for_fitting
    segments = segments or SEGMENTS
    named = F.lit("other")
    for name, codes in segments.items():
        named = F.when(F.col("ind2_cat").isin(*codes), F.lit(name)).otherwise(named)
    sample = growth_predictors(spark, folder).withColumn("_segment", named)
    out = []
    for name in [*segments, "other"]:
        part = sample.where(F.col("_segment") == name).drop("_segment")
        split = split_firms(part)
        info = {r["train"]: (r["n"], r["pos"]) for r in split.groupBy("train").agg(
            F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).collect()}
        rows = (name, info.get(1, (0, 0))[0], info.get(0, (0, 0))[0])
        if not info.get(1) or not info.get(0) or info[1][1] in (0, info[1][0]):
            out.append((*rows, None, None, None))
            continue
        kept = negatives_kept(split)
        keep = ("comp_id", "label", "fold", "learnt")
        data, names, levels = tree_design(split.where("train = 1"), keep=keep)
        train = stored_for_fitting(data)
        folds = sorted(r[0] for r in train.select("fold").distinct().collect())
        held = _probability(growth_forests(train, names, [Model(6, 10, f) for f in folds]).scores(spark), kept)
        best = ev.optimal_threshold(held, "label", "score", FP_COST, FN_COST).first()
        if best is None or best["threshold"] is None:
            out.append((*rows, None, None, None))
            continue
        thr = min(max(best["threshold"], 0.0), 1.0)
        hold, _, _ = tree_design(split.where("train = 0"), levels, keep=keep)
        both = stored_for_fitting(train.unionByName(hold))
        scored = _probability(growth_forests(both, names, [Model(6, 10, -1)]).scores(spark), kept)
        both.unpersist()
        train.unpersist()
        loss = ev.expected_loss(scored.withColumn("g", F.lit(0)), "label", "score", thr, FP_COST, FN_COST, "g") \
            .where("fold = 'all'").first()
        out.append((*rows, float(thr), float(loss["loss"]) if loss else None, ev.auc(scored, "label", "score").first()["auc"]))
    return spark.createDataFrame(out, "segment string, train_rows long, holdout_rows long, threshold double, "
                                      "holdout_loss double, holdout_auc double")
