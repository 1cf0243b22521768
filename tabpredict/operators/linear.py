"""Linear and logistic models fitted from distributed Gram matrices.

One pass over the rows builds ``[X y]' W [X y]`` (optionally per fold): each
partition multiplies its own Arrow batch with NumPy and Spark sums the
partial matrices by cell, so only a p x p matrix -- bounded by the number of
design columns -- reaches the driver, which solves it. Cross-validation takes
every fold's matrix from the same pass and solves "all rows minus this fold"
without reading the data again. Logistic fits repeat the pass once per
Newton step over a persisted design.

Models are returned as plain coefficient vectors with their term names; a
prediction is an ordinary Spark expression ``b0 + sum b_j x_j``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabpredict.functions.tails import t_tails
from tabpredict.operators.ordered import running_sums, value_at_position

INTERCEPT = "(Intercept)"


# --------------------------------------------------------------------------- design

@dataclass
class Design:
    """Named design columns built on a DataFrame: numeric terms, dummies and products."""

    frame: DataFrame
    terms: list[str]
    factor_levels: dict[str, list] = field(default_factory=dict)


def dummy_name(factor: str, level) -> str:
    if isinstance(level, float) and level.is_integer():
        level = int(level)
    return f"{factor}{level}"


def design_matrix(df: DataFrame, numeric: Sequence[str] = (), factors: Mapping[str, Sequence] | None = None,
                  interactions: Sequence[tuple[str, str]] = (), keep: Sequence[str] = ()) -> Design:
    """Main effects and products as double columns, with k-1 dummies per factor (first level dropped).

    ``factors`` maps a factor to its ordered levels (the first is the
    baseline). An interaction ``(a, b)`` multiplies two numeric terms, or a
    numeric term with each non-baseline dummy of a factor. Repeated terms
    appear once.
    """
    factors = dict(factors or {})
    cols: dict[str, Column] = {}
    for c in numeric:
        cols.setdefault(c, F.col(c).cast("double"))
    dummies: dict[str, list[tuple[str, object]]] = {}
    for fac, levels in factors.items():
        dummies[fac] = [(dummy_name(fac, lev), lev) for lev in list(levels)[1:]]
        for name, lev in dummies[fac]:
            cols.setdefault(name, (F.col(fac) == F.lit(lev)).cast("double"))
    for a, b in interactions:
        left = [(a, F.col(a).cast("double"))] if a not in factors else [
            (n, (F.col(a) == F.lit(v)).cast("double")) for n, v in dummies[a]]
        right = [(b, F.col(b).cast("double"))] if b not in factors else [
            (n, (F.col(b) == F.lit(v)).cast("double")) for n, v in dummies[b]]
        for ln, lc in left:
            for rn, rc in right:
                cols.setdefault(f"{ln}:{rn}", lc * rc)
    frame = df.select(*keep, *[c.alias(n) for n, c in cols.items()])
    return Design(frame, list(cols), {f: list(v) for f, v in factors.items()})


def linear_predictor(terms: Sequence[str], coef: Sequence[float], intercept: float = 0.0) -> Column:
    """``intercept`` plus the sum of coefficient x term, written as text since wide designs have hundreds of terms."""
    number = lambda b: f"double('{float(b)!r}')"
    return F.expr(" + ".join([number(intercept), *[f"{number(b)} * {_quoted(t)}" for t, b in zip(terms, coef)
                                                   if b != 0 and not math.isnan(b)]]))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _as_doubles(cols: Sequence[str]) -> list[str]:
    """Expressions that give ``cols`` as doubles named c0, c1 and so on."""
    return [f"CAST({_quoted(c)} AS DOUBLE) AS c{i}" for i, c in enumerate(cols)]


# --------------------------------------------------------------------------- Gram matrices

def gram(df: DataFrame, cols: Sequence[str], weight: Column | None = None, group: str | None = None,
         intercept: bool = True) -> dict:
    """Weighted Gram matrices of ``[1, cols...]`` (one per group when ``group`` is given).

    Returns ``{group_value: (n, G)}`` with ``G[i, j] = sum w z_i z_j`` over the
    augmented columns ``z = [1, cols...]``; the key is None without a group.
    Rows with a NULL in any column are skipped.
    """
    cols = list(cols)
    sel = [F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)]
    sel.append((weight if weight is not None else F.lit(1.0)).cast("double").alias("w"))
    sel.append((F.col(group).cast("long") if group else F.lit(0).cast("long")).alias("g"))
    names = [f"c{i}" for i in range(len(cols))]
    rows = df.select(*sel).dropna()
    q = len(cols) + (1 if intercept else 0)

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        cnt: dict[int, int] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for g, part in pdf.groupby("g", sort=False):
                z = part[names].to_numpy(dtype=float)
                if intercept:
                    z = np.hstack([np.ones((len(part), 1)), z])
                w = part["w"].to_numpy(dtype=float)
                m = (z * w[:, None]).T @ z
                key = int(g)
                acc[key] = acc.get(key, 0) + m
                cnt[key] = cnt.get(key, 0) + len(part)
        for key, m in acc.items():
            idx = np.arange(q * q)
            yield pd.DataFrame({"g": key, "i": idx, "v": m.ravel(), "n": np.where(idx == 0, cnt[key], 0)})

    parts = rows.mapInPandas(partial, "g long, i int, v double, n long")
    summed = parts.groupBy("g", "i").agg(F.sum("v").alias("v"), F.sum("n").alias("n")).collect()
    out: dict = {}
    for r in summed:
        n, m = out.setdefault(r["g"], [0, np.zeros(q * q)])
        m[r["i"]] = r["v"]
        out[r["g"]][0] = n + r["n"]
    result = {k: (int(n), m.reshape(q, q)) for k, (n, m) in out.items()}
    if not group:
        return {None: result.get(0, (0, np.zeros((q, q))))}
    return result


def aliased_columns(g: np.ndarray, names: Sequence[str], tol: float = 1e-9) -> list[str]:
    """Columns that are linear combinations of earlier ones, by an in-order rank test on X'X.

    Column j is aliased when its residual sum of squares after projecting on
    the kept earlier columns is below ``tol`` times its own sum of squares.
    """
    left = np.array(g, dtype=float)  # cross-products of what the kept columns so far leave of each column
    dropped = []
    for j, name in enumerate(names):
        if g[j, j] <= 0 or left[j, j] <= tol * g[j, j]:
            dropped.append(name)
        else:
            rest = left[j + 1:, j]
            left[j + 1:, j + 1:] -= np.outer(rest, rest) / left[j, j]
    return dropped


# --------------------------------------------------------------------------- least squares

@dataclass
class OlsFit:
    terms: list[str]
    coef: np.ndarray
    n: int
    rss: float
    std_error: np.ndarray | None = None
    aliased: list[str] = field(default_factory=list)
    total_ss: float = 0.0

    @property
    def k(self) -> int:
        return len(self.terms)

    @property
    def r_squared(self) -> float | None:
        """Share of the label's variance that the fit explains; None if the label is constant."""
        return float(1 - self.rss / self.total_ss) if self.total_ss > 0 else None

    def p_values(self) -> list[float | None]:
        """Two-sided, by the t distribution; None without error estimates, or if the label is constant."""
        if self.std_error is None or self.total_ss <= 0:
            return [None] * self.k
        return [t_tails(float(b / s), self.n - self.k) if s > 0 else None for b, s in zip(self.coef, self.std_error)]

    def prediction(self) -> Column:
        return linear_predictor(self.terms[1:], self.coef[1:], self.coef[0])


def _solve_ols(g: np.ndarray, names: list[str]) -> tuple[list[int], np.ndarray]:
    """Solve the normal equations in the augmented Gram ``[1, X, y]``; aliased columns dropped."""
    p = len(names)
    xx = g[:p, :p]
    dropped = set(aliased_columns(xx, names))
    keep = [i for i in range(p) if names[i] not in dropped]
    b = np.linalg.solve(xx[np.ix_(keep, keep)], g[keep, p])
    return keep, b


def fit_ols(df: DataFrame, label: str, terms: Sequence[str], robust: str | None = "HC1") -> OlsFit:
    """Least squares of ``label`` on an intercept and ``terms``; HC0/HC1 sandwich errors on request.

    Two passes: the Gram matrix of ``[1, X, y]`` gives the estimates; a second
    Gram weighted by squared residuals gives the sandwich ``meat``. There are no
    errors where the rows are not more than the coefficients.
    """
    terms = list(terms)
    n, g = gram(df, terms + [label])[None]
    names = [INTERCEPT] + terms
    keep, b = _solve_ols(g, names)
    kept_terms = [names[i] for i in keep]
    p = len(names)
    yy, xy, xx = g[p, p], g[keep, p], g[np.ix_(keep, keep)]
    rss = float(yy - 2 * b @ xy + b @ xx @ b)
    fit = OlsFit(kept_terms, b, n, rss, aliased=[t for t in names if t not in kept_terms])
    resid = F.col(label) - fit.prediction()
    exact = df.agg(F.sum(F.pow(resid, 2)).alias("rss"), (F.var_pop(label) * F.count(label)).alias("total"),
                   (F.min(label) < F.max(label)).alias("varies")).first()
    if exact["rss"] is not None:
        fit.rss, fit.total_ss = float(exact["rss"]), float(exact["total"]) if exact["varies"] else 0.0
    if n <= len(kept_terms):
        return fit
    if robust:
        _, meat_full = gram(df, kept_terms[1:] + [label], weight=F.pow(resid, 2))[None]
        k = len(kept_terms)
        meat = meat_full[:k, :k]
        bread = np.linalg.inv(xx)
        cov = bread @ meat @ bread
        if robust.upper() == "HC1":
            cov *= n / (n - k)
        fit.std_error = np.sqrt(np.maximum(np.diag(cov), 0))
    else:
        sigma2 = fit.rss / max(n - len(kept_terms), 1)
        fit.std_error = np.sqrt(np.diag(np.linalg.inv(xx)) * sigma2)
    return fit


def ols_table(fit: OlsFit, spark) -> DataFrame:
    errors = [None] * fit.k if fit.std_error is None else fit.std_error.tolist()
    rows = [(t, float(b), s, float(b / s) if s else None) for t, b, s in zip(fit.terms, fit.coef, errors)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t_value double")


def information_criteria(n: int, k: int, rss: float) -> dict[str, float]:
    """RMSE, AIC and BIC counting the k coefficients but not the error variance."""
    dev = n * (math.log(2 * math.pi * rss / n) + 1)
    return {"rmse": math.sqrt(rss / n), "aic": dev + 2 * k, "bic": dev + k * math.log(n)}


def cross_validated_predictions(df: DataFrame, label: str, terms: Sequence[str], fold: str,
                                keep: Sequence[str] = ()) -> tuple[DataFrame, dict]:
    """Out-of-fold least-squares predictions: each fold is scored by the fit on all other folds.

    One pass builds every fold's Gram matrix; the model without fold f solves
    ``G_total - G_f``. The predictions are one projection over the rows.
    """
    terms = list(terms)
    per_fold = gram(df, terms + [label], group=fold)
    total = sum(m for _, m in per_fold.values())
    names = [INTERCEPT] + terms
    coefs = {}
    pred = None
    for f, (_, gf) in sorted(per_fold.items()):
        keep_idx, b = _solve_ols(total - gf, names)
        kept = [names[i] for i in keep_idx]
        coefs[f] = dict(zip(kept, b))
        expr = linear_predictor(kept[1:], b[1:], b[0])
        pred = F.when(F.col(fold) == f, expr) if pred is None else pred.when(F.col(fold) == f, expr)
    out = df.select(*keep, F.col(fold).cast("int").alias(fold), F.col(label), pred.alias("prediction"))
    return out, coefs


# --------------------------------------------------------------------------- logistic regression

@dataclass
class LogitFit:
    terms: list[str]
    coef: np.ndarray | None
    std_error: np.ndarray | None
    converged: bool
    separated: bool
    iterations: int
    aliased: list[str] = field(default_factory=list)
    covariance: np.ndarray | None = None
    deviance: float | None = None

    @property
    def can_fit(self) -> bool:
        return self.converged and not self.separated and self.coef is not None

    def eta(self) -> Column:
        return linear_predictor(self.terms[1:], self.coef[1:], self.coef[0])


#: The key of a model that learns from all rows; folds of packed rows without any are 1.
_WHOLE = 0
#: Values of a partial sum that travel as one row.
_PIECE = 8192


def _packed(df: DataFrame, label: str, terms: Sequence[str], fold: str | None = None) -> DataFrame:
    """``(x, y, f)``: the terms of each row without NULLs as one array, its label and its fold.

    An iterative fit reads one column instead of one for each term, which matters with hundreds of them.
    """
    of = f"CAST({_quoted(fold)} AS LONG)" if fold else f"{_WHOLE + 1}L"
    rows = df.selectExpr(*_as_doubles(terms), f"CAST({_quoted(label)} AS DOUBLE) AS y", f"{of} AS f").dropna()
    return rows.selectExpr(f"CAST(array({', '.join(f'c{i}' for i in range(len(terms)))}) AS array<double>) AS x", "y", "f")


def _blocks(batches: Iterator[pa.RecordBatch], q: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``[1, x]`` with ``q`` columns, label and fold of each batch of packed rows."""
    for batch in batches:
        n = batch.num_rows
        if n:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(n, q - 1)
            yield np.hstack([np.ones((n, 1)), x]), batch.column(1).to_numpy(), batch.column(2).to_numpy()


def _task_sums(rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """The vectors by key that ``partial`` forms of each task's rows, added up over all tasks.

    They are cut into pieces, which tasks add up side by side; the driver receives every sum once.
    """
    def table(sums: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([k for k, _ in sums], pa.int64()), pa.array([at for _, at in sums], pa.int32()),
            pa.array(list(sums.values()), pa.list_(pa.float64()))], names=["key", "at", "part"])

    def cut(batches):
        yield table({(k, at): v[at: at + _PIECE] for k, v in partial(batches).items() for at in range(0, len(v), _PIECE)})

    def add(batches):
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for k, at, part in zip(*(batch.column(i) for i in range(3))):
                place, values = (k.as_py(), at.as_py()), part.values.to_numpy()
                sums[place] = sums[place] + values if place in sums else values
        yield table(sums)

    kind = "key long, at int, part array<double>"
    added = rows.mapInArrow(cut, kind).repartition("key", "at").mapInArrow(add, kind).toArrow().sort_by([("key", "ascending"), ("at", "ascending")])
    found: dict[int, list[np.ndarray]] = {}
    for k, part in zip(added["key"].to_pylist(), added["part"]):
        found.setdefault(k, []).append(part.values.to_numpy())
    return {k: np.concatenate(parts) for k, parts in found.items()}


def _symmetric(upper: np.ndarray, q: int) -> np.ndarray:
    """The ``q`` x ``q`` matrix whose upper triangle, row by row, is ``upper``."""
    out = np.zeros((q, q))
    out[np.triu_indices(q)] = upper
    return out + np.triu(out, 1).T


def _packed_gram(rows: DataFrame, q: int) -> dict[int, tuple[int, np.ndarray]]:
    """Row count and Gram matrix of ``[1, x]`` by fold of packed rows."""
    upper = np.triu_indices(q)

    def partial(batches):
        sums: dict[int, np.ndarray] = {}
        for x, _, f in _blocks(batches, q):
            for k in np.unique(f):
                own = x[f == k]
                sums[int(k)] = sums.get(int(k), 0) + (own.T @ own)[upper]
        return sums

    return {k: (round(v[0]), _symmetric(v, q)) for k, v in sorted(_task_sums(rows, partial).items())}


def _logit_pass(rows: DataFrame, betas: Mapping[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, float, int]]:
    """One Newton pass over packed rows for several models: information matrix, score, deviance and row count of each.

    Model k learns from the rows of all folds but k, so each row adds to every model but its own fold's.
    """
    coefs = {k: np.array(b, dtype=float) for k, b in betas.items()}
    q = len(next(iter(coefs.values())))
    upper = np.triu_indices(q)
    cells = len(upper[0])

    def partial(batches):
        sums = {k: np.zeros(cells + q + 2) for k in coefs}
        for x_all, y_all, f in _blocks(batches, q):
            for k, beta in coefs.items():
                x, y = x_all[f != k], y_all[f != k]
                eta = x @ beta
                p = 1 / (1 + np.exp(-eta))
                deviance = 2 * np.sum(y * np.logaddexp(0, -eta) + (1 - y) * np.logaddexp(0, eta))
                sums[k] += np.concatenate([((x * (p * (1 - p))[:, None]).T @ x)[upper], x.T @ (y - p), [deviance, len(y)]])
        return sums

    found = _task_sums(rows, partial)
    none = np.zeros(cells + q + 2)
    return {k: (_symmetric(v[:cells], q), v[cells:-2], float(v[-2]), round(v[-1])) for k, v in ((k, found.get(k, none)) for k in coefs)}


def single_class_levels(df: DataFrame, label: str, dummies: Sequence[str]) -> list[str]:
    """Dummy columns (and the baseline, all dummies 0) whose rows hold only one class of the label.

    Such a level separates the classes, so the logit optimum does not exist.
    One aggregation; the result is bounded by the number of levels.
    """
    dummies = list(dummies)
    y = F.col(label).cast("double")
    aggs = []
    for i, d in enumerate(dummies):
        on = F.col(f"`{d}`") == 1
        aggs += [F.count_if(on).alias(f"n{i}"), F.sum(F.when(on, y)).alias(f"p{i}")]
    base = F.lit(True)
    for d in dummies:
        base = base & (F.col(f"`{d}`") == 0)
    aggs += [F.count_if(base).alias("nb"), F.sum(F.when(base, y)).alias("pb")]
    row = df.where(y.isNotNull()).agg(*aggs).first()
    out = []
    for i, d in enumerate(dummies):
        n, p = row[f"n{i}"], row[f"p{i}"] or 0.0
        if n and (p == 0 or p == n):
            out.append(d)
    if row["nb"] and ((row["pb"] or 0.0) == 0 or row["pb"] == row["nb"]):
        out.append("(baseline)")
    return out


#: A coefficient still moves if its last Newton step shifts the linear predictor by more than this, per standard deviation.
STILL_MOVING = 0.01


def still_moving(step: np.ndarray, g: np.ndarray, n: int) -> bool:
    """Whether a Newton step is large although the deviance no longer changes: the mark of an optimum at infinity.

    ``g`` is the Gram matrix of ``[1, X]`` over ``n`` rows. Steps shrink quadratically
    towards an optimum that exists, however extreme single rows are.
    """
    mean = g[0, 1:] / n
    sd = np.sqrt(np.maximum(np.diag(g)[1:] / n - mean * mean, 0))
    return bool(max(abs(step[0] + step[1:] @ mean), np.max(np.abs(step[1:]) * sd, initial=0.0)) > STILL_MOVING)


def fit_logit(df: DataFrame, label: str, terms: Sequence[str], max_iter: int = 50, tol: float = 1e-10,
              factor_dummies: Sequence[str] = ()) -> LogitFit:
    """Binomial GLM with a logistic link by Newton-Raphson (IRLS); one distributed pass per step.

    Aliased columns are removed first (in order). The fit is reported as not
    existing when a factor level holds a single class (``factor_dummies``),
    when the iterations diverge, or when steps stay large although the deviance
    has settled (:func:`still_moving`). A step that raises the deviance is halved.
    """
    terms = list(terms)
    names = [INTERCEPT] + terms
    design = _packed(df, label, terms).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, g = _packed_gram(design, len(names)).get(_WHOLE + 1, (0, np.zeros((len(names), len(names)))))
        aliased = set(aliased_columns(g, names))
        kept = [t for t in terms if t not in aliased]
        own = [0, *[1 + terms.index(t) for t in kept]]
        g = g[np.ix_(own, own)]
        dummies = [d for d in factor_dummies if d in kept]
        if factor_dummies and single_class_levels(design.select("y", *[F.col("x")[terms.index(d)].alias(d) for d in dummies]), "y", dummies):
            return LogitFit([INTERCEPT] + kept, None, None, False, True, 0, sorted(aliased))
        beta = np.zeros(len(kept) + 1)
        step = np.zeros(len(kept) + 1)
        dev_old = math.inf
        converged = False
        separated = False
        info = None
        it = 0
        for it in range(1, max_iter + 1):
            everywhere = np.zeros(len(names))
            everywhere[own] = beta
            info, score, dev, n = _logit_pass(design, {_WHOLE: everywhere})[_WHOLE]
            info, score = info[np.ix_(own, own)], score[own]
            if n == 0:
                break
            if abs(dev_old - dev) <= tol * (abs(dev) + 0.1):
                converged = True
                separated = still_moving(step, g, rows)
                break
            if dev > dev_old:
                step = step / 2
                beta = beta - step
                continue
            try:
                step = np.linalg.solve(info, score)
            except np.linalg.LinAlgError:
                separated = True
                break
            beta = beta + step
            dev_old = dev
            if not np.all(np.isfinite(beta)) or np.max(np.abs(beta)) > 1e8:
                separated = True
                break
        if not converged or separated or info is None:
            return LogitFit([INTERCEPT] + kept, None, None, converged, True, it, sorted(aliased))
        try:
            cov = np.linalg.inv(info)
        except np.linalg.LinAlgError:
            return LogitFit([INTERCEPT] + kept, None, None, converged, True, it, sorted(aliased))
        se = np.sqrt(np.maximum(np.diag(cov), 0))
        return LogitFit([INTERCEPT] + kept, beta, se, True, False, it, sorted(aliased), cov, dev)
    finally:
        design.unpersist()


def marginal_effects(df: DataFrame, fit: LogitFit, numeric: Sequence[str],
                     factor_dummies: Mapping[str, Sequence[str]]) -> list[tuple[str, float | None]]:
    """Average marginal effects of a logit in one aggregation.

    Numeric term j: beta_j x mean p(1 - p) (a precomputed square is its own
    term). Dummy L of a factor: mean over rows of p with the row set to L minus
    p with the row set to the baseline, all else unchanged. Effects are None where the logit has no optimum.
    """
    if not fit.can_fit:
        levels = [d for dummies in factor_dummies.values() for d in dummies]
        return [(t, None) for t in [*numeric, *levels] if t in fit.terms]
    coef = dict(zip(fit.terms, fit.coef))
    eta = fit.eta()
    p = 1 / (1 + F.exp(-eta))
    aggs = [F.avg(p * (1 - p)).alias("_dens")]
    contrasts = []
    for fac, dummies in factor_dummies.items():
        present = [d for d in dummies if d in coef]
        base_eta = eta
        for d in present:
            base_eta = base_eta - F.lit(float(coef[d])) * F.col(f"`{d}`")
        p_base = 1 / (1 + F.exp(-base_eta))
        for d in present:
            p_lev = 1 / (1 + F.exp(-(base_eta + F.lit(float(coef[d])))))
            aggs.append(F.avg(p_lev - p_base).alias(f"_c{len(contrasts)}"))
            contrasts.append(d)
    row = df.agg(*aggs).first()
    out = [(t, float(coef[t]) * float(row["_dens"])) for t in numeric if t in coef]
    out += [(d, float(row[f"_c{i}"])) for i, d in enumerate(contrasts)]
    return out


def marginal_effect_errors(df: DataFrame, fit: LogitFit, numeric: Sequence[str],
                           factor_dummies: Mapping[str, Sequence[str]]) -> dict[str, float]:
    """Standard error of each average marginal effect by the delta method.

    An effect's gradient by the coefficients is an average over the rows; one
    aggregation forms all of them. With the coefficients' covariance ``V``, the error is the
    root of ``g' V g``.
    """
    place = {t: i for i, t in enumerate(fit.terms)}
    value = {t: F.lit(1.0) if t == INTERCEPT else F.col(f"`{t}`").cast("double") for t in fit.terms}
    slope = lambda p: p * (1 - p)
    chance = lambda eta: 1 / (1 + F.exp(-eta))
    own = chance(fit.eta())
    parts = {"density": slope(own), "turn": slope(own) * (1 - 2 * own)}
    levels = []
    for dummies in factor_dummies.values():
        present = [d for d in dummies if d in place]
        others = fit.eta()
        for d in present:
            others = others - float(fit.coef[place[d]]) * value[d]
        for d in present:
            parts[f"level{len(levels)}"] = slope(chance(others + float(fit.coef[place[d]])))
            parts[f"base{len(levels)}"] = slope(chance(others))
            levels.append((d, present))
    rows = df.select(*[v.alias(f"x{i}") for i, v in enumerate(value.values())], *[v.alias(k) for k, v in parts.items()])
    means = [F.avg("density").alias("density"), *[F.avg(F.col("turn") * F.col(f"x{i}")).alias(f"turn{i}") for i in range(len(place))]]
    for k, (d, present) in enumerate(levels):
        change = F.col(f"level{k}") - F.col(f"base{k}")
        for t, i in place.items():
            at = F.lit(0.0) if t in present and t != d else F.col(f"level{k}") if t == d else change * F.col(f"x{i}")
            means.append(F.avg(at).alias(f"level{k}_{i}"))
    found = rows.agg(*means).first()
    gradients = {t: float(fit.coef[place[t]]) * np.array([found[f"turn{i}"] for i in range(len(place))]) for t in numeric if t in place}
    for t in gradients:
        gradients[t][place[t]] += found["density"]
    gradients |= {d: np.array([found[f"level{k}_{i}"] for i in range(len(place))]) for k, (d, _) in enumerate(levels)}
    return {t: math.sqrt(max(g @ fit.covariance @ g, 0.0)) for t, g in gradients.items()}


# --------------------------------------------------------------------------- lasso

def _standardized_system(g: np.ndarray, n: int, ddof: int = 0):
    """Means, scales and the centred, scaled cross-products from the augmented Gram ``[1, X, y]``."""
    s = g[0, 1:] / n
    cov = g[1:, 1:] / n - np.outer(s, s)
    p = cov.shape[0] - 1
    var = np.diag(cov)[:p] * (n / (n - ddof) if ddof else 1.0)
    sd = np.sqrt(np.maximum(var, 0))
    return s[:p], sd, cov[:p, :p], cov[:p, p], s[p]


def lasso_path(g: np.ndarray, n: int, lambdas: Sequence[float], tol: float = 1e-12,
               max_iter: int = 100000) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Coordinate descent for (1/2n) sum (y - b0 - x'b)^2 + lambda sum |b_j| on standardised x.

    Works from the Gram matrix alone (covariance updates), so a whole penalty
    path costs one pass over the data. Features are standardised by mean and
    population sd; constant features get coefficient 0. Returns, per lambda,
    intercept and slopes on the original scale. A fit that does not settle raises an error.
    """
    mean, sd, cxx, cxy, ybar = _standardized_system(g, n)
    active = sd > 1e-12
    scale = np.where(active, sd, 1.0)
    r = cxx / np.outer(scale, scale)
    c = cxy / scale
    p = len(c)
    beta = np.zeros(p)
    intercepts, slopes = [], []
    for lam in lambdas:
        for _ in range(max_iter):
            delta = 0.0
            for j in range(p):
                if not active[j]:
                    continue
                rho = c[j] - r[j] @ beta + r[j, j] * beta[j]
                new = np.sign(rho) * max(abs(rho) - lam, 0.0) / r[j, j]
                delta = max(delta, abs(new - beta[j]) * math.sqrt(r[j, j]))
                beta[j] = new
            if delta < tol:
                break
        else:
            if delta > 1e-6 * max(1.0, float(np.max(np.abs(beta)))):
                raise RuntimeError(f"the LASSO with penalty {lam} did not converge in {max_iter} rounds")
        b = np.where(active, beta / scale, 0.0)
        slopes.append(b.copy())
        intercepts.append(float(ybar - mean @ b))
    return np.asarray(lambdas, dtype=float), slopes, np.asarray(intercepts), active


#: Sweeps between two direct solutions.
_SWEEPS = 10


def _settle_signs(info: np.ndarray, slope: np.ndarray, g: np.ndarray, penalty: float, free: np.ndarray) -> None:
    """Move ``g`` to the minimum over its non-zero coefficients, as far as they keep their signs; one that reaches zero stays there.

    While signs hold, the objective is quadratic, so each step to its minimum lowers it. ``slope`` is kept up to date.
    """
    for _ in range(len(free)):
        own = free[(g[free] != 0) | (free == 0)]
        sign = np.where(own == 0, 0.0, np.sign(g[own]))
        wanted = slope[own] - penalty * sign
        step = np.linalg.lstsq(info[np.ix_(own, own)], wanted, rcond=None)[0]
        if not np.isfinite(step).all() or step @ wanted <= 0:
            return
        crossing = np.where(sign * step < 0, -g[own] / np.where(step == 0, 1.0, step), np.inf)
        share = min(1.0, float(crossing.min()))
        new = np.where(crossing <= share, 0.0, g[own] + share * step)
        slope -= info[:, own] @ (new - g[own])
        g[own] = new
        if share == 1.0:
            return


def _penalized_quadratic(info: np.ndarray, score: np.ndarray, gamma0: np.ndarray, penalty: float,
                         active: np.ndarray, tol: float = 1e-13, max_iter: int = 10000) -> np.ndarray:
    """Coordinate descent for  1/2 d'I d - s'd + penalty sum_{j>0} |gamma0_j + d_j|  over the new gamma.

    ``info`` and ``score`` are the information matrix and score of the
    log-likelihood at ``gamma0`` (intercept first, unpenalised). Related columns would take thousands
    of sweeps to settle, so every few sweeps the coefficients in use are solved for directly.
    """
    g = np.where(np.concatenate([[True], active]), gamma0, 0.0)
    slope = score - info @ (g - gamma0)
    free = [j for j in range(len(g)) if info[j, j] > 0 and (j == 0 or active[j - 1])]
    for sweep in range(1, max_iter + 1):
        delta = 0.0
        for j in free:
            ijj = info[j, j]
            r = slope[j] + ijj * g[j]
            new = r / ijj if j == 0 else math.copysign(max(abs(r) - penalty, 0.0), r) / ijj
            if new != g[j]:
                delta = max(delta, abs(new - g[j]) * math.sqrt(ijj))
                slope -= info[j] * (new - g[j])
                g[j] = new
        if delta < tol:
            break
        if sweep % _SWEEPS == 0:
            _settle_signs(info, slope, g, penalty, np.array(free))
    return g


def lasso_logit_paths(df: DataFrame, label: str, terms: Sequence[str], lams: Sequence[float], fold: str | None = None,
                      max_iter: int = 100, tol: float = 1e-10) -> dict[int | None, list[tuple[float, np.ndarray, bool]]]:
    """L1-penalised logistic regressions: each minimises mean deviance / 2 + lam x sum |b_j|.

    Without ``fold`` there is one model, keyed None; with it, one for each fold, which learns
    from all other folds. Returns for each model and penalty, in order, the intercept,
    the slopes on the original scale and whether the fit converged. Folds without other rows have no model.

    Features are standardised by mean and population sd of the model's own rows (constant ones get
    0); the intercept is unpenalised. Proximal Newton: every step is one
    distributed pass for all models together, giving information matrices and scores (p x p, bounded
    by the design width); the penalised quadratic models are then solved on the
    driver by coordinate descent, with step halving if the objective rises. Each penalty starts from the solution of the one before.
    """
    q = len(terms) + 1
    rows = _packed(df, label, terms, fold).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_fold = _packed_gram(rows, q)
        everything = (sum(n for n, _ in per_fold.values()), sum(g for _, g in per_fold.values()))
        left = {f: (everything[0] - n, everything[1] - g) for f, (n, g) in per_fold.items()} if fold else {_WHOLE: everything}
        setup = {}
        for f, (n, g) in left.items():
            if n:
                mean = g[0, 1:] / n
                sd = np.sqrt(np.maximum(np.diag(g)[1:] / n - mean * mean, 0.0))
                active = sd > 1e-12 * np.maximum(1.0, np.abs(mean))
                scale = np.where(active, sd, 1.0)
                # [1, z] = [1, x] A  with  z_j = (x_j - m_j) / s_j
                a = np.eye(q)
                a[0, 1:] = -mean / scale
                a[1:, 1:] = np.diag(1.0 / scale)
                setup[f] = (a, active)
        gamma = {f: np.zeros(q) for f in setup}
        paths: dict[int | None, list[tuple[float, np.ndarray, bool]]] = {f: [] for f in setup}
        for lam in lams:
            state = {f: {"old": math.inf, "last": None, "done": False} for f in setup}
            for _ in range(max_iter):
                todo = [f for f in setup if not state[f]["done"]]
                if not todo:
                    break
                sums = _logit_pass(rows, {f: setup[f][0] @ gamma[f] for f in todo})
                for f in todo:
                    a, active = setup[f]
                    info, score, dev, m = sums[f]
                    st = state[f]
                    objective = dev / (2 * m) + lam * float(np.sum(np.abs(gamma[f][1:])))
                    if objective > st["old"] + 1e-12 * abs(st["old"]) and st["last"] is not None:
                        gamma[f] = (gamma[f] + st["last"]) / 2
                        continue
                    if abs(st["old"] - objective) <= tol * (abs(objective) + 1e-3):
                        st["done"] = True
                        continue
                    st["old"], st["last"] = objective, gamma[f]
                    gamma[f] = _penalized_quadratic(a.T @ info @ a / m, a.T @ score / m, gamma[f], lam, active, tol * 1e-3)
            for f, (a, active) in setup.items():
                beta = a @ gamma[f]
                paths[f].append((float(beta[0]), np.where(active, beta[1:], 0.0), state[f]["done"]))
        if fold:
            return paths
        return {None: paths.get(_WHOLE, [(float("nan"), np.zeros(len(terms)), False) for _ in lams])}
    finally:
        rows.unpersist()


def fit_lasso_logit(df: DataFrame, label: str, terms: Sequence[str], lam: float, max_iter: int = 100,
                    tol: float = 1e-10) -> tuple[float, np.ndarray, bool]:
    """Intercept, slopes and convergence of one L1 logit; see :func:`lasso_logit_paths`. Without rows the intercept is NaN."""
    return lasso_logit_paths(df, label, terms, [lam], None, max_iter, tol)[None][0]


def logit_by_fold(df: DataFrame, label: str, terms: Sequence[str], fold: str, factor_dummies: Sequence[str] = (),
                  max_iter: int = 50, tol: float = 1e-10) -> dict[int, LogitFit]:
    """The logit of every cross-validation fold model (trained on all other folds), all folds in lockstep.

    Same rules as :func:`fit_logit` (aliased columns dropped per fold,
    separation reported), but every Newton step is one pass over the rows
    for all fold models together.
    """
    terms = list(terms)
    names = [INTERCEPT] + terms
    rows = _packed(df, label, terms, fold).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        per_fold = _packed_gram(rows, len(names))
        total = sum(m for _, m in per_fold.values())
        keep, aliased = {}, {}
        for f, (_, gf) in per_fold.items():
            dropped = set(aliased_columns(total - gf, names))
            keep[f] = [i for i, n in enumerate(names) if n not in dropped]
            aliased[f] = sorted(dropped)
        blocked = set()
        dummies = [d for d in factor_dummies if d in terms]
        if dummies:
            y = F.col("y")
            base = F.lit(True)
            value = {d: F.col("x")[terms.index(d)] for d in dummies}
            for d in dummies:
                base = base & (value[d] == 0)
            levels = [(d, value[d] == 1) for d in dummies] + [("(baseline)", base)]
            counts = rows.groupBy("f").agg(*[x for i, (_, c) in enumerate(levels) for x in (
                F.count_if(c).alias(f"n{i}"), F.sum(F.when(c, y)).alias(f"p{i}"))]).collect()
            for f in per_fold:
                for i, (d, _) in enumerate(levels):
                    if d != "(baseline)" and names.index(d) not in keep[f]:
                        continue
                    n = sum(r[f"n{i}"] for r in counts if r["f"] != f)
                    p = sum(r[f"p{i}"] or 0.0 for r in counts if r["f"] != f)
                    if n and (p == 0 or p == n):
                        blocked.add(f)
        beta = {f: np.zeros(len(names)) for f in per_fold}
        state = {f: {"old": math.inf, "done": f in blocked, "sep": f in blocked, "conv": False, "info": None,
                     "it": 0, "step": np.zeros(len(keep[f]))} for f in per_fold}
        everyone = sum(n for n, _ in per_fold.values())
        for it in range(1, max_iter + 1):
            todo = [f for f in per_fold if not state[f]["done"]]
            if not todo:
                break
            sums = _logit_pass(rows, {f: beta[f] for f in todo})
            for f in todo:
                info, score, dev, _ = sums[f]
                st, k = state[f], keep[f]
                st["info"], st["it"] = info, it
                if abs(st["old"] - dev) <= tol * (abs(dev) + 0.1):
                    n, gf = per_fold[f]
                    st.update(done=True, conv=True, sep=still_moving(st["step"], (total - gf)[np.ix_(k, k)], everyone - n))
                    continue
                if dev > st["old"]:
                    st["step"] = st["step"] / 2
                    beta[f][k] = beta[f][k] - st["step"]
                    continue
                try:
                    step = np.linalg.solve(info[np.ix_(k, k)], score[k])
                except np.linalg.LinAlgError:
                    st.update(done=True, sep=True)
                    continue
                beta[f][k] = beta[f][k] + step
                st.update(old=dev, step=step)
                if not np.all(np.isfinite(beta[f])) or np.max(np.abs(beta[f])) > 1e8:
                    st.update(done=True, sep=True)
        fits = {}
        for f, st in state.items():
            k = keep[f]
            kept_names = [names[i] for i in k]
            if not st["conv"] or st["sep"] or st["info"] is None:
                fits[f] = LogitFit(kept_names, None, None, st["conv"], True, st["it"], aliased[f])
                continue
            try:
                cov = np.linalg.inv(st["info"][np.ix_(k, k)])
            except np.linalg.LinAlgError:
                fits[f] = LogitFit(kept_names, None, None, True, True, st["it"], aliased[f])
                continue
            fits[f] = LogitFit(kept_names, beta[f][k], np.sqrt(np.maximum(np.diag(cov), 0)), True, False, st["it"],
                               aliased[f])
        return fits
    finally:
        rows.unpersist()


# --------------------------------------------------------------------------- smoothers

def _loess_radii(cells: DataFrame, grid: Sequence[float], q: int, n: int) -> list[float]:
    """Distance from each grid point to its ``q``-th nearest row.

    ``cells`` has a row per distinct ``_x`` with its row count ``_m``. The nearest rows are neighbours in the order of x, so each
    distance comes from some stretch of ``q`` consecutive rows: the smallest possible larger distance to its two ends.
    """
    ranked = running_sums(cells.select("_x", "_m"), "_x", ["_m"]).withColumn("_end", F.col("_m_cum") - F.col("_m") + q)
    stretches = value_at_position(ranked, "_x", "_m_cum", "_end", n, "_far")
    return list(stretches.agg(*[F.min(F.greatest(F.lit(g) - F.col("_x"), F.col("_far") - F.lit(g))).alias(f"r{i}")
                                for i, g in enumerate(grid)]).first())


def loess_grid(df: DataFrame, x: str, y: str, span: float = 0.9, points: int = 80) -> DataFrame:
    """Local quadratic smooth on an even grid with tricube weights over the nearest ``span`` of rows.

    Weights depend on x alone, so rows are first reduced to one per distinct x with their count and sum of y.
    Each task then adds up the weighted moments of its x values for every grid point, and the 3 x 3 normal
    equations are solved by Cramer's rule as column expressions.
    """
    cells = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(F.col(x).cast("double").alias("_x")).agg(
        F.count(F.lit(1)).alias("_m"), F.sum(F.col(y).cast("double")).alias("_y")).persist(StorageLevel.MEMORY_AND_DISK)
    spark = df.sparkSession
    try:
        n, lo, hi = cells.agg(F.sum("_m"), F.min("_x"), F.max("_x")).first()
        if not n:
            return spark.createDataFrame([], "grid_index int, x double, fitted double")
        step = (hi - lo) / (points - 1) if points > 1 else 0.0
        grid = np.array([lo + i * step for i in range(points)])
        radii = np.array(_loess_radii(cells, grid.tolist(), min(max(1, math.floor(span * n)), n), n))

        def moments(batches):
            total = np.zeros((points, 8))
            for batch in batches:
                for part in np.array_split(batch.to_numpy(float), len(batch) // 4096 + 1):
                    u = part[:, :1] - grid
                    ratio = np.where(radii > 0, np.abs(u) / np.where(radii > 0, radii, 1.0), 0.0)
                    w = np.where(np.abs(u) <= radii, (1 - ratio ** 3) ** 3, 0.0)
                    for k in range(5):
                        total[:, k] += part[:, 1] @ (w * u ** k)
                    for k in range(3):
                        total[:, 5 + k] += part[:, 2] @ (w * u ** k)
            sums = pd.DataFrame(total, columns=names)
            sums.insert(0, "grid_index", np.arange(points, dtype=np.int32))
            yield sums

        names = [f"s{k}" for k in range(5)] + [f"t{k}" for k in range(3)]
        sums = (cells.select("_x", F.col("_m").cast("double"), "_y")
                .mapInPandas(moments, "grid_index int, " + ", ".join(f"{c} double" for c in names))
                .groupBy("grid_index").agg(*[F.sum(c).alias(c) for c in names]).collect())
    finally:
        cells.unpersist()
    mom = spark.createDataFrame(sums, "grid_index int, " + ", ".join(f"{c} double" for c in names))
    s = [F.col(f"s{k}") for k in range(5)]
    t = [F.col(f"t{k}") for k in range(3)]

    def det3(a, b, c, d, e, f_, g_, h, i):
        return a * (e * i - f_ * h) - b * (d * i - f_ * g_) + c * (d * h - e * g_)

    den = det3(s[0], s[1], s[2], s[1], s[2], s[3], s[2], s[3], s[4])
    num = det3(t[0], s[1], s[2], t[1], s[2], s[3], t[2], s[3], s[4])
    return mom.select("grid_index", (F.lit(float(lo)) + F.col("grid_index") * F.lit(float(step))).alias("x"), F.try_divide(num, den).alias("fitted"))
