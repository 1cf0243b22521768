"""Evaluation: regression errors, fold summaries, probability metrics, confusion counts, ROC, AUC, costs.

Every metric takes any scored table, so it can be checked without a fitted
model. ROC curves and AUC need running counts over the sorted scores; these
come from :func:`tabpredict.operators.ordered.running_sums`, never from a
window over a whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regression_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """n, RMSE, root sum of squared errors, MAE and squared Pearson correlation (NULL if either is constant)."""
    err = F.col(label) - F.col(pred)
    both = F.col(label).isNotNull() & F.col(pred).isNotNull()
    y, p = F.when(both, F.col(label)), F.when(both, F.col(pred))
    shared = F.covar_pop(y, p)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"), F.sqrt(F.sum(err * err)).alias("root_sse"),
        F.avg(F.abs(err)).alias("mae"), F.try_divide(shared * shared, F.var_pop(y) * F.var_pop(p)).alias("r2"))


def fold_summary(df: DataFrame, label: str, pred: str, fold: str) -> DataFrame:
    """Per-fold RMSE plus 'rms_average' (root mean of squared fold RMSE) and 'mean_average' (plain mean)."""
    err = F.col(label) - F.col(pred)
    per = df.groupBy(fold).agg(F.sqrt(F.avg(err * err)).alias("rmse")).select(
        F.col(fold).cast("string").alias("fold"), "rmse")
    avgs = per.agg(F.sqrt(F.avg(F.col("rmse") * F.col("rmse"))).alias("rms_average"),
                   F.avg("rmse").alias("mean_average"))
    rows = avgs.select(F.explode(F.array(
        F.struct(F.lit("rms_average").alias("fold"), F.col("rms_average").alias("rmse")),
        F.struct(F.lit("mean_average").alias("fold"), F.col("mean_average").alias("rmse")))).alias("s")).select("s.*")
    return per.unionByName(rows)


def undo_downsampling(score: Column, kept: float) -> Column:
    """The probability among all rows, given that of a model that saw only the share ``kept`` of the negative ones."""
    return score * kept / (score * kept + 1 - score)


def classify(score: str, threshold: float):
    """Positive (1) when the score reaches the threshold."""
    return (F.col(score) >= F.lit(float(threshold))).cast("int")


def with_overall(df: DataFrame, group: str, label: str = "all", out: str = "fold") -> DataFrame:
    """Each row once under its own group (as text) and once under ``label``: one pass yields both."""
    return df.withColumn(out, F.explode(F.array(F.col(group).cast("string"), F.lit(label))))


def probability_metrics(df: DataFrame, label: str, score: str, by: str, cut: float = 0.5) -> DataFrame:
    """Root Brier score, accuracy and Cohen's kappa per group and overall ('all')."""
    rows = with_overall(df, by)
    pred = classify(score, cut)
    y = F.col(label)
    agg = rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(F.pow(F.col(score) - y, 2))).alias("rmse"),
        F.avg((pred == y).cast("double")).alias("accuracy"),
        F.avg(pred.cast("double")).alias("_p1"), F.avg(y.cast("double")).alias("_a1"))
    pe = F.col("_p1") * F.col("_a1") + (1 - F.col("_p1")) * (1 - F.col("_a1"))
    kappa = F.when(pe != 1, (F.col("accuracy") - pe) / (1 - pe))
    return agg.select("fold", "n", "rmse", "accuracy", kappa.alias("kappa"))


def confusion_matrix(df: DataFrame, label: str, score: str, threshold: float = 0.5,
                     by: Sequence[str] = ()) -> DataFrame:
    """Counts for all four (predicted, actual) cells, empty cells as 0; the positive class is 1."""
    pred = classify(score, threshold)
    y = F.col(label)
    wide = df.groupBy(*by).agg(*[
        F.count_if((pred == p) & (y == a)).alias(f"c{p}{a}") for p in (0, 1) for a in (0, 1)])
    return wide.select(*by, F.explode(F.array(*[
        F.struct(F.lit(p).alias("predicted"), F.lit(a).alias("actual"), F.col(f"c{p}{a}").alias("n"))
        for p in (0, 1) for a in (0, 1)])).alias("s")).select(*by, "s.*")


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score (within ``by``) with its positive and negative counts."""
    y = F.col(label)
    return df.where(F.col(score).isNotNull() & y.isNotNull()).groupBy(*by, score).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))


def threshold_sweep(df: DataFrame, label: str, score: str, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts and rates at each threshold of a fixed grid (NULL rate for a zero denominator)."""
    counts = score_counts(df, label, score)
    grid = counts.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    above = F.col(score) >= F.col("threshold")
    out = grid.groupBy("threshold").agg(
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~above, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(~above, F.col("pos")).otherwise(0)).alias("fn"))
    out = out.select("threshold", *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")])
    return out.withColumns({
        "tpr": F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")),
        "fpr": F.try_divide(F.col("fp").cast("double"), F.col("fp") + F.col("tn")),
    })


def roc_curve(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC: counts at -inf, at each midpoint between consecutive distinct scores, and at +inf.

    Positive when score >= threshold. A midpoint just below distinct score s
    admits every row scoring s or more, so its counts are the class totals
    minus the running counts below s.
    """
    from tabpredict.operators.ordered import running_sums
    by = list(by)
    counts = score_counts(df, label, score, by)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")) if by else \
        counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    prefix = running_sums(counts, score, ["pos", "neg"], by=by, prev_col="_prev")
    key = by or None
    joined = prefix.join(totals, on=key, how="inner") if key else prefix.join(totals, on=F.lit(True), how="inner")
    mids = joined.where(F.col("_prev").isNotNull()).select(
        *by, ((F.col("_prev") + F.col(score)) / 2).alias("threshold"),
        (F.col("P") - F.col("pos_cum") + F.col("pos")).alias("tp"),
        (F.col("N") - F.col("neg_cum") + F.col("neg")).alias("fp"), "P", "N")
    ends = totals.select(*by, F.explode(F.array(
        F.struct(F.lit(float("-inf")).alias("threshold"), F.col("P").alias("tp"), F.col("N").alias("fp")),
        F.struct(F.lit(float("inf")).alias("threshold"), F.lit(0).cast("long").alias("tp"),
                 F.lit(0).cast("long").alias("fp")))).alias("s"), "P", "N").select(*by, "s.*", "P", "N")
    curve = mids.unionByName(ends)
    return curve.select(*by, "threshold", F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
                        F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("sensitivity"),
                        F.try_divide((F.col("N") - F.col("fp")).cast("double"), F.col("N")).alias("specificity"),
                        "P", "N")


def auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ranked correctly, ties counting half; NULL without both classes."""
    from tabpredict.operators.ordered import running_sums
    by = list(by)
    counts = score_counts(df, label, score, by)
    prefix = running_sums(counts, score, ["neg"], by=by)
    below = F.col("neg_cum") - F.col("neg")
    out = prefix.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (below + F.col("neg") / 2)).alias("_pairs"))
    value = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                   F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives")))
    return out.select(*by, F.col("positives").cast("long").alias("positives"),
                      F.col("negatives").cast("long").alias("negatives"), value.alias("auc"))


def expected_loss(df: DataFrame, label: str, score: str, threshold: float, fp_cost: float, fn_cost: float,
                  by: str) -> DataFrame:
    """n, false positives, false negatives and average cost per group and overall ('all')."""
    rows = with_overall(df, by)
    pred = classify(score, threshold)
    y = F.col(label)
    out = rows.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.count_if((pred == 1) & (y == 0)).alias("fp"),
                                   F.count_if((pred == 0) & (y == 1)).alias("fn"))
    return out.withColumn("loss", (F.col("fp") * fp_cost + F.col("fn") * fn_cost) / F.col("n"))


def cost_ratio(prevalence, fp_cost: float, fn_cost: float):
    """Weight of specificity in the weighted Youden index: (1 - prev) / (prev x fn_cost / fp_cost)."""
    return F.try_divide(1 - prevalence, prevalence * (fn_cost / fp_cost))


def optimal_threshold(df: DataFrame, label: str, score: str, fp_cost: float, fn_cost: float,
                      prevalence: float | None = None, by: Sequence[str] = ()) -> DataFrame:
    """The ROC threshold maximising sensitivity + r x specificity (ties: highest threshold), with its loss.

    ``prevalence`` defaults to the share of positives in each group.
    """
    by = list(by)
    curve = roc_curve(df, label, score, by)
    prev = F.lit(float(prevalence)) if prevalence is not None else F.col("P") / (F.col("P") + F.col("N"))
    r = cost_ratio(prev, fp_cost, fn_cost)
    scored = curve.withColumn("_obj", F.col("sensitivity") + r * F.col("specificity"))
    best = scored.groupBy(*by).agg(F.max_by(F.struct("threshold", "sensitivity", "specificity", "tp", "fp", "P", "N"),
                                            F.struct("_obj", "threshold")).alias("b"))
    fn = F.col("b.P") - F.col("b.tp")
    loss = (F.col("b.fp") * fp_cost + fn * fn_cost) / (F.col("b.P") + F.col("b.N"))
    return best.select(*by, "b.threshold", "b.sensitivity", "b.specificity", loss.alias("loss"))


def compare_cuts(df: DataFrame, label: str, score: str, fp_cost: float, fn_cost: float, tolerance: float = 1e-9) -> DataFrame:
    """Decisions and their average cost for three cuts: one half, the mean score and the loss-minimising threshold.

    Positive when the score reaches the cut or misses it by at most ``tolerance``, so that a
    mean equal to a score counts as reached. Without rows of both labels no threshold is best
    and the ``optimal`` row is NULL.
    """
    counts = score_counts(df, label, score)
    both = counts.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    mean = df.agg(F.avg(score)).first()[0]
    best = optimal_threshold(df, label, score, fp_cost, fn_cost).first()["threshold"] if both["p"] and both["n"] else None
    cells = []
    for rule, cut in (("half", 0.5), ("mean", mean), ("optimal", best)):
        above = F.col(score) >= F.lit(cut).cast("double") - tolerance
        count = lambda which, amount: F.when(F.lit(rule != "optimal" or best is not None), F.coalesce(
            F.sum(F.when(which, F.col(amount))), F.lit(0))).cast("long")
        cells.append(F.struct(F.lit(rule).alias("rule"), F.lit(cut).cast("double").alias("threshold"), count(above, "pos").alias("tp"),
                              count(above, "neg").alias("fp"), count(~above, "neg").alias("tn"), count(~above, "pos").alias("fn")))
    loss = F.try_divide(F.col("fp") * fp_cost + F.col("fn") * fn_cost, F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
    return counts.agg(F.array(*cells).alias("all")).select(F.explode("all").alias("c")).select("c.*").withColumn("loss", loss)
