"""Cleaning and encoding: sparse and constant columns, imputation, levels, dummies, standardisation.

Anything learned from the data (means, levels, scales) is fitted by one
aggregation whose result is bounded by the number of columns or levels, and
applied as a projection, so the same fitted values score other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fit_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Means of the non-NULL values of each column (one aggregation, one small row)."""
    row = df.agg(*[F.avg(F.col(c)).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def constant_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Columns with zero sample variance: at least two non-NULL values, all equal.

    One row per column: n, min, max and ``dropped``. A column with fewer than
    two values has undefined variance and is kept.
    """
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.min(c).cast("int").alias(f"{c}__min"),
                 F.max(c).cast("int").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    stacked = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__max").alias("max")) for c in cols])).alias("s")).select("s.*")
    return stacked.withColumn(
        "dropped", ((F.col("n") >= 2) & (F.col("min") == F.col("max"))).cast("int"))


MAX_LEVELS = 10_000


def sorted_levels(df: DataFrame, col: str, max_levels: int = MAX_LEVELS) -> list:
    """Distinct non-NULL values present, in the column type's order (numbers numerically, text by code point).

    Factor levels become design columns, so their number is bounded; the list
    reaches the driver only after that bound is checked.
    """
    levels = [r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col)
              .limit(max_levels + 1).collect()]
    if len(levels) > max_levels:
        raise ValueError(f"{col!r} has more than {max_levels} levels; it cannot be encoded as dummies")
    return levels


def level_text(col: Column, dtype: T.DataType) -> Column:
    """A level as text: integers without decimals."""
    return col.cast("long").cast("string") if isinstance(dtype, T.IntegralType) else col.cast("string")


def category_level_table(df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """One row per (factor, level) with its row count and 0-based position; position 0 is the baseline.

    Levels are the values present in ``df``, so levels unused after a filter
    disappear and the baseline can change.
    """
    from pyspark.sql import Window
    parts = []
    for fac in factors:
        dtype = df.schema[fac].dataType
        counts = df.where(F.col(fac).isNotNull()).groupBy(fac).agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.select(F.lit(fac).alias("factor"), F.col(fac).cast("double").alias("_order")
                                   if isinstance(dtype, T.NumericType) else F.lit(None).cast("double").alias("_order"),
                                   level_text(F.col(fac), dtype).alias("level"), "n"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    w = Window.partitionBy("factor").orderBy(F.col("_order").asc_nulls_last(), "level")
    return stacked.select("factor", "level", (F.row_number().over(w) - 1).cast("int").alias("position"), "n")


def fit_scales(df: DataFrame, cols: Sequence[str], ddof: int = 1) -> dict[str, tuple[float | None, float | None]]:
    """Mean and standard deviation (divisor n - ddof) of each column, in one aggregation."""
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    row = df.agg(*[F.avg(c).alias(f"{c}__m") for c in cols], *[sd(c).alias(f"{c}__s") for c in cols]).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in cols}
