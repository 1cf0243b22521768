"""Profiling: missing shares, numeric summaries, value counts, cross tabs, bins, box statistics.

Each profile is one or two aggregations. Wide profiles aggregate every column
in a single pass and then turn the one-row result into one row per column;
quantiles go through :mod:`tabpredict.operators.ordered`, so no group's values
are ever held by one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabpredict.functions.scalar import seeded_hash
from tabpredict.operators.ordered import exact_quantiles
from tabpredict.operators.sketches import column_sketches, sketch_size, sketch_summary, sketched_quantile

#: Types besides numbers whose values hash alike exactly when grouping takes them for equal.
_PLAIN_TYPES = (T.StringType(), T.BooleanType(), T.DateType(), T.TimestampType())


def _stack(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def missing_shares(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """One row per column: rows, missing (NULL) count and missing share; empty strings are values."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(f"{c}__nn") for c in cols])
    structs = []
    for c in cols:
        fields = [F.lit(c.lower()).alias("column_name"), F.col("__rows").alias("rows"),
                  (F.col("__rows") - F.col(f"{c}__nn")).alias("missing")]
        if table_name is not None:
            fields.insert(0, F.lit(table_name).alias("table_name"))
        structs.append(F.struct(*fields))
    out = _stack(wide, structs)
    return out.withColumn("missing_share", F.try_divide(F.col("missing").cast("double"), F.col("rows")))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def long_values(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
                value_col: str = "value") -> DataFrame:
    """Unpivot numeric columns to (column_name, value) as doubles, NULLs kept."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias(value_col)) for c in cols])).alias("s")
    ).select("s.*")


def numeric_summary(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 1000) -> DataFrame:
    """n, missing, min, quartiles, mean and max of each column; quartiles interpolate linearly.

    ``exact=False`` takes quartiles from sketches (rank error 1/accuracy of n) in a
    single pass, instead of exact order statistics.
    """
    if not exact:
        return sketch_summary(column_sketches(df, cols, 1 / accuracy))
    long = long_values(df, cols)
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.sum(F.col("value").isNull().cast("long")).alias("missing"),
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"))
    qs = exact_quantiles(long, "value", [0.25, 0.5, 0.75], by=["column_name"], names=["q1", "median", "q3"]).drop("n")
    out = basic.join(qs, on="column_name", how="left")
    return out.select("column_name", "n", "missing", "min", "q1", "median", "q3", "mean", "max")


def frequency_table(df: DataFrame, col: str, by: str | None = None) -> DataFrame:
    """Count and share of each non-NULL value, within groups when ``by`` is given (NULL group kept)."""
    keys = [by] if by else []
    counts = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("n"))
    if by:
        totals = counts.groupBy(by).agg(F.sum("n").alias("_t"))
        counts = counts.join(totals, on=[counts[by].eqNullSafe(totals[by])], how="inner").drop(totals[by])
    else:
        totals = counts.agg(F.sum("n").alias("_t"))
        counts = counts.join(totals.withColumn("_k", F.lit(1)), on=F.lit(True), how="inner")
    return counts.withColumn("share", F.col("n") / F.col("_t")).drop("_t", "_k")


def crosstab_counts(df: DataFrame, row: str, col: str) -> DataFrame:
    """Two-way counts over every pair of observed levels, empty cells included as 0."""
    pairs = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = pairs.groupBy(row, col).agg(F.count(F.lit(1)).alias("n"))
    row_levels = [r[0] for r in df.where(F.col(row).isNotNull()).select(row).distinct().collect()]
    col_levels = df.where(F.col(col).isNotNull()).select(col).distinct()
    grid = col_levels.withColumn(row, F.explode(F.array(*[F.lit(v) for v in row_levels]))) if row_levels \
        else col_levels.withColumn(row, F.lit(None).cast("string")).where(F.lit(False))
    out = grid.join(counts, on=[row, col], how="left")
    return out.select(row, col, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))


def range_rule_counts(df: DataFrame, rules: dict[str, dict[str, Column]]) -> DataFrame:
    """Count matching non-NULL values per (column, rule); missing and total rows alongside.

    ``rules`` maps a column to {rule_name: condition}; a NULL never matches.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c, named in rules.items():
        aggs.append(F.sum(F.col(c).isNull().cast("long")).alias(f"{c}__miss"))
        for r, cond in named.items():
            aggs.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{c}__{r}"))
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"{c}__{r}").alias("n"),
                        F.col(f"{c}__miss").alias("missing"), F.col("__rows").alias("rows"))
               for c, named in rules.items() for r in named]
    out = _stack(wide, structs)
    return out.withColumn("share", F.try_divide(F.col("n").cast("double"), F.col("rows")))


def histogram(df: DataFrame, col: str, width: float, origin: float = 0.0, by: Sequence[str] = ()) -> DataFrame:
    """Counts per right-closed bin (origin + (k-1)w, origin + k w]; empty bins are absent."""
    k = F.ceil((F.col(col) - F.lit(origin)) / F.lit(width))
    binned = df.where(F.col(col).isNotNull()).select(*by, k.alias("_k"))
    counts = binned.groupBy(*by, "_k").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*by, (F.lit(origin) + (F.col("_k") - 1) * F.lit(width)).alias("bin_lo"),
                         (F.lit(origin) + F.col("_k") * F.lit(width)).alias("bin_hi"), "n")


#: Bin widths are 1, 2, 5 or 10 times a power of ten: the first for a wanted width of at most 1.4, 2.8 or 7 times it.
_EVEN_STEPS = ((1.4, 1), (2.8, 2), (7.0, 5), (math.inf, 10))
_ON_EDGE = 1e-7


def chosen_bins(low: float, high: float, n: int) -> tuple[int, int, int, int]:
    """Even bins for ``n`` values between ``low`` and ``high``, about log2(n) + 1 in number.

    Returns ``(step, exponent, first, last)``: edges are the multiples ``first`` to ``last`` of ``step * 10^exponent``.
    """
    wanted = (high - low) / math.ceil(math.log2(n) + 1)
    exponent = math.floor(math.log10(wanted))
    step = next(s for limit, s in _EVEN_STEPS if wanted / 10.0 ** exponent <= limit)
    width = step * 10.0 ** exponent
    return step, exponent, math.floor(low / width + _ON_EDGE), math.ceil(high / width - _ON_EDGE)


def chosen_histograms(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Counts of each numeric column in even bins chosen from its range and number of values; empty bins are listed.

    A bin holds its upper end but not its lower; the first holds both. NULLs are not
    counted. A column with one value has one bin, with both ends there. Two passes serve all columns.
    """
    ranges = df.agg(*[f(c).alias(f"{name}{i}") for i, c in enumerate(cols) for name, f in (("n", F.count), ("low", F.min), ("high", F.max))]).first()
    edges, places = [], []
    for i, c in enumerate(cols):
        n, low, high = ranges[f"n{i}"], ranges[f"low{i}"], ranges[f"high{i}"]
        if not n:
            continue
        place = F.lit(1)
        if low == high:
            edges.append((c, 1, float(low), float(high)))
        else:
            step, exponent, first, last = chosen_bins(low, high, n)
            at = lambda k, step=step, e=exponent: float(k * step * 10 ** e if e >= 0 else k * step / 10 ** -e)
            edges += [(c, k - first + 1, at(k), at(k + 1)) for k in range(first, last)]
            width = step * 10.0 ** exponent
            place = F.greatest(F.ceil(F.col(c) / width - _ON_EDGE) - first, F.lit(1))
        places.append(F.struct(F.lit(c).alias("variable"), F.when(F.col(c).isNotNull(), place).cast("int").alias("bin")))
    bins = df.sparkSession.createDataFrame(edges, "variable string, bin int, bin_lo double, bin_hi double")
    if not places:
        return bins.withColumn("n", F.lit(0).cast("long"))
    counts = df.select(F.explode(F.array(*places)).alias("p")).groupBy("p.variable", "p.bin").agg(F.count(F.lit(1)).alias("n"))
    return bins.join(counts, ["variable", "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)))


def box_stats(df: DataFrame, value: str, by: Sequence[str], limits: tuple[float, float] | None = None, exact: bool = True,
              accuracy: int = 1000) -> DataFrame:
    """Quartiles, whisker ends (furthest values within 1.5 IQR) and outlier counts per group.

    Display limits remove rows before any statistic, as a plotting library does. ``exact=False`` takes
    quartiles from a sketch per group (rank error 1/accuracy); whiskers and outliers are exact for these quartiles.
    """
    rows = df.where(F.col(value).isNotNull())
    if limits is not None:
        rows = rows.where(F.col(value).between(limits[0], limits[1]))
    if exact:
        qs = exact_quantiles(rows, value, [0.25, 0.5, 0.75], by=by, names=["q1", "median", "q3"])
    else:
        sketch = F.kll_sketch_agg_double(F.col(value).cast("double"), F.lit(sketch_size(1 / accuracy)))
        qs = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), sketch.alias("_s")).select(
            *by, "n", *[sketched_quantile("_s", "n", p).alias(name) for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    qs = qs.withColumns({"_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                         "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    joined = rows.select(*by, F.col(value).cast("double").alias("_v")).join(qs, on=list(by), how="inner")
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    return joined.groupBy(*by).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"))


def row_identity(df: DataFrame, cols: Sequence[str]) -> list[Column]:
    """Short columns to group by in place of ``cols``; they agree where all of ``cols`` do, NULLs equal to each other.

    Two 64-bit hashes stand for the plain values, so a shuffle moves 16 bytes a row however wide the row is. Among a
    billion different rows the chance that any two share both hashes is about 1 in 10^20. Nested and other values stay as they are.
    """
    kinds = {f.name: f.dataType for f in df.schema}
    plain = [c for c in cols if isinstance(kinds[c], T.NumericType) or kinds[c] in _PLAIN_TYPES]
    # A hash skips NULLs: without the flags, (NULL, 1) and (1, NULL) would hash alike.
    values = [v for c in plain for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [*[seeded_hash(seed, *values).alias(f"_row_hash{seed}") for seed in (1, 2)],
            *[F.col(f"`{c}`") for c in cols if c not in plain]]


def duplicate_counts(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """rows, distinct full rows (NULLs equal), distinct keys and keys on more than one row."""
    key = list(key)
    rows = df.agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = df.select(*row_identity(df, df.columns)).distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_c"))
    keys = per_key.agg(F.count(F.lit(1)).alias("key_groups"), F.count_if(F.col("_c") > 1).alias("repeated_keys"))
    out = rows.join(distinct_rows, how="inner", on=F.lit(True)).join(keys, how="inner", on=F.lit(True))
    return out.select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows", "key_groups", "repeated_keys")


def describe_column(df: DataFrame, col: str, probs: Sequence[float] = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95),
                    extremes: int = 5) -> DataFrame:
    """n, missing, distinct, mean, Gini mean difference, tail quantiles and extreme distinct values.

    Values are first counted (one row per distinct value), then running counts
    over the sorted distinct values give every rank-based statistic: the
    quantiles, the Gini mean difference as sum x_(k) (2k - n - 1), and the
    lowest and highest distinct values.
    """
    from tabpredict.operators.ordered import interpolated_position, running_sums
    vals = df.select(F.col(col).cast("double").alias("_v"))
    counts = (vals.where(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_m"))
              .withColumn("_one", F.lit(1)))
    basic = vals.agg(F.count("_v").alias("n"), F.sum(F.col("_v").isNull().cast("long")).alias("missing"),
                     F.avg("_v").alias("mean"))
    distinct = counts.agg(F.count(F.lit(1)).alias("distinct"))
    head = basic.join(distinct, on=F.lit(True), how="inner").withColumn("_g", F.lit(0))
    prefix = running_sums(counts, "_v", ["_m", "_one"]).withColumn("_g", F.lit(0)).join(head, on="_g", how="inner")
    cum, before = F.col("_m_cum"), F.col("_m_cum") - F.col("_m")
    aggs = [F.first("n").alias("n"), F.first("missing").alias("missing"), F.first("distinct").alias("distinct"),
            F.first("mean").alias("mean"),
            F.sum(F.col("_v") * F.col("_m") * (2 * before + F.col("_m") - F.col("n"))).alias("_gsum")]
    names = []
    for i, p in enumerate(probs):
        lo, hi, _ = interpolated_position(F.col("n"), p)
        aggs.append(F.max(F.when((before < lo) & (lo <= cum), F.col("_v"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((before < hi) & (hi <= cum), F.col("_v"))).alias(f"_hi{i}"))
        names.append(f"p{int(round(p * 100)):02d}")
    aggs.append(F.sort_array(F.collect_list(F.when(F.col("_one_cum") <= extremes, F.col("_v")))).alias("lowest"))
    aggs.append(F.sort_array(F.collect_list(
        F.when(F.col("_one_cum") > F.col("distinct") - extremes, F.col("_v")))).alias("highest"))
    picked = prefix.groupBy("_g").agg(*aggs)
    outs = []
    for i, name in enumerate(names):
        _, _, frac = interpolated_position(F.col("n"), probs[i])
        outs.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name))
    gmd = F.when(F.col("n") >= 2, 2 * F.col("_gsum") / (F.col("n").cast("double") * (F.col("n") - 1)))
    result = picked.select(F.lit(col).alias("column_name"), "n", "missing", "distinct", "mean", gmd.alias("gmd"),
                           *outs, "lowest", "highest")
    empty = head.select(F.lit(col).alias("column_name"), "n", "missing", "distinct", "mean",
                        F.lit(None).cast("double").alias("gmd"),
                        *[F.lit(None).cast("double").alias(nm) for nm in names],
                        F.array().cast("array<double>").alias("lowest"),
                        F.array().cast("array<double>").alias("highest")).where(F.col("n") == 0)
    return result.unionByName(empty)
