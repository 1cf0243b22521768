"""Order statistics without a single-task window.

A window ordered over a whole table (or a whole group) runs in one task. The
helpers here instead cut the ordering key into ranges by approximate
quantiles, run the window inside each range, and add the totals of all
earlier ranges, which form a table bounded by the number of ranges. Inputs
are first collapsed to one row per distinct key, so a value that repeats a
billion times is a single row.

Built on them: exact running sums (ROC curves, AUC, Gini mean difference),
exact interpolated quantiles, and exact ranks for sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _default_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(4, 2 * parts)


def range_buckets(df: DataFrame, order_col: str, buckets: int | None = None, out_col: str = "_bucket",
                  accuracy: int = 10000) -> DataFrame:
    """Add ``out_col``: the index of the value range holding ``order_col``.

    Range edges are approximate quantiles (a bounded list, one small job);
    equal values always share a range. NULL keys get NULL.
    """
    b = buckets or _default_buckets(df)
    probs = [i / b for i in range(1, b)]
    row = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, max(accuracy, 4 * b))
                 .alias("edges")).first()
    edges = sorted({float(e) for e in (row["edges"] or []) if e is not None and e == e})
    splits = [float("-inf")] + [e for e in edges if e not in (float("inf"), float("-inf"))] + [float("inf")]
    tmp = f"{out_col}_src"
    with_src = df.withColumn(tmp, F.col(order_col).cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol=out_col, handleInvalid="keep")
    return bucketizer.transform(with_src).withColumn(out_col, F.col(out_col).cast("int")).drop(tmp)


def running_sums(df: DataFrame, order_col: str | Sequence[str], sum_cols: Sequence[str], by: Sequence[str] = (),
                 buckets: int | None = None, prev_col: str | None = None) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` in ascending key order within ``by``.

    ``order_col`` is one column or a list (ranges are cut on the first); the
    full key must be unique within ``by`` -- collapse repeats with a
    ``groupBy`` first. Adds ``<col>_cum`` (sum over keys <= this one) for each
    summed column and, with ``prev_col``, the previous key's first column
    (NULL for the first key). Work is spread over ``buckets`` ranges of the key;
    only the per-range totals, a table bounded by the range count, cross
    range boundaries.
    """
    by = list(by)
    keys = [order_col] if isinstance(order_col, str) else list(order_col)
    first = keys[0]
    bucketed = range_buckets(df, first, buckets)
    totals = bucketed.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sum_cols],
                                                 F.max(first).alias("_bmax"))
    w_off = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    w_lag = Window.partitionBy(*by).orderBy("_bucket")
    offsets = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_tot_{c}").over(w_off), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
        F.lag("_bmax").over(w_lag).alias("_prev_bmax"))
    joined = bucketed.join(offsets, on=[*by, "_bucket"], how="left")
    w_order = Window.partitionBy(*by, "_bucket").orderBy(*keys)
    w_in = w_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    extra = []
    if prev_col:
        extra.append(F.coalesce(F.lag(first).over(w_order), F.col("_prev_bmax")).alias(prev_col))
    return joined.select(
        *[F.col("`" + c.replace("`", "``") + "`") for c in bucketed.columns if c != "_bucket"],
        *[(F.col(f"_off_{c}") + F.sum(c).over(w_in)).alias(f"{c}_cum") for c in sum_cols],
        *extra,
    )


def exact_ranks(df: DataFrame, order_cols: Sequence[str], by: Sequence[str] = (), out_col: str = "rank",
                buckets: int | None = None) -> DataFrame:
    """1-based ranks in ascending ``order_cols`` within ``by``; the key must be unique within ``by``."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_sums(ones, list(order_cols), ["_one"], by=by, buckets=buckets)
    return ranked.withColumnRenamed("_one_cum", out_col).drop("_one")


def interpolated_position(n: Column, p: float) -> tuple[Column, Column, Column]:
    """Positions for the linearly interpolated quantile of n sorted values.

    With h = (n - 1) p + 1: the value at floor(h), the next one, and the weight.
    """
    h = (n - 1) * F.lit(float(p)) + 1
    lo = F.floor(h)
    hi = F.least(lo + 1, n)
    return lo, hi, h - lo


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Exact interpolated quantiles (R type 7) of ``value_col`` within ``by``.

    One row per group with ``n`` (non-NULL values) and one column per
    probability. No group's values are ever held in one task: values are
    counted, running counts are taken range by range, and each wanted order
    statistic is picked out by a conditional aggregate.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    whole = not by
    by = list(by) or ["_all"]
    src = df.withColumn("_all", F.lit(0)) if whole else df
    vals = src.where(F.col(value_col).isNotNull()).select(*by, F.col(value_col).cast("double").alias("_v"))
    counts = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_m"))
    sizes = counts.groupBy(*by).agg(F.sum("_m").alias("n"))
    prefix = running_sums(counts, "_v", ["_m"], by=by, buckets=buckets)
    prefix = prefix.join(sizes, on=by, how="inner")
    cum, before = F.col("_m_cum"), F.col("_m_cum") - F.col("_m")
    aggs = []
    for i, p in enumerate(probs):
        lo, hi, _ = interpolated_position(F.col("n"), p)
        aggs.append(F.max(F.when((before < lo) & (lo <= cum), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((before < hi) & (hi <= cum), F.col("_v"))).alias(f"_hi{i}"))
    picked = prefix.groupBy(*by).agg(F.first("n").alias("n"), *aggs)
    outs = []
    for i, (p, name) in enumerate(zip(probs, names)):
        _, _, frac = interpolated_position(F.col("n"), p)
        outs.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name))
    result = picked.select(*by, "n", *outs)
    return result.drop("_all") if whole else result


def value_at_position(ranked: DataFrame, value_col: str, last_col: str, wanted_col: str, n: int, out_col: str,
                      buckets: int | None = None) -> DataFrame:
    """For each row, the value that stands at position ``wanted_col`` of all ``n`` sorted values, as ``out_col``.

    ``ranked`` has a row per distinct value; ``last_col`` is the last position that the value takes. Rows
    that want a position beyond ``n`` are left out. Positions are cut into even ranges with a window in
    each; of later ranges only the smallest value is needed. Returns ``value_col`` and ``out_col``.
    """
    b = buckets or _default_buckets(ranked)
    known = ranked.select(F.col(last_col).alias("_p"), F.col(value_col).alias("_known"), F.lit(None).cast("double").alias("_asking"))
    asked = ranked.where(F.col(wanted_col) <= n).select(
        F.col(wanted_col).alias("_p"), F.lit(None).cast("double").alias("_known"), F.col(value_col).alias("_asking"))
    both = known.unionByName(asked).withColumn("_range", F.floor((F.col("_p") - 1) * b / F.lit(n)).cast("int"))
    later = Window.orderBy("_range").rowsBetween(1, Window.unboundedFollowing)
    following = both.groupBy("_range").agg(F.min("_known").alias("_low")).select("_range", F.min("_low").over(later).alias("_next"))
    within = Window.partitionBy("_range").orderBy(F.col("_p").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_here", F.min("_known").over(within)).where(F.col("_asking").isNotNull()).join(following, "_range")
    return found.select(F.col("_asking").alias(value_col), F.coalesce("_here", "_next").alias(out_col))
