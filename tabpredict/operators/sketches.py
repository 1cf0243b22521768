"""Approximate summaries that can be stored and merged: one row per column, with a KLL sketch of its values.

A sketch has a bounded size whatever the number of values. Those of separate files or days
merge to that of all their rows, so a growing table is summarised by reading new rows only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sketch_size(rank_error: float) -> int:
    """The sketch parameter k for which quantiles miss their rank by at most ``rank_error`` of all values, at 99 percent confidence.

    The error falls as 2.296 / k^0.9021; k lies between 8 and 65,535.
    """
    return min(max(math.ceil((2.296 / rank_error) ** (1 / 0.9021)), 8), 65535)


def column_sketches(df: DataFrame, cols: Sequence[str], rank_error: float = 0.001) -> DataFrame:
    """One row for each of ``cols``: its count, NULLs, extremes, sum and sketch, all from one pass over the rows."""
    size = F.lit(sketch_size(rank_error))
    columns = []
    for c in cols:
        value = F.col("`" + c.replace("`", "``") + "`").cast("double")
        columns.append(F.struct(
            F.lit(c).alias("column_name"), F.count(value).alias("n"), F.count_if(value.isNull()).alias("missing"), F.min(value).alias("min"),
            F.max(value).alias("max"), F.sum(value).alias("total"), F.kll_sketch_agg_double(value, size).alias("sketch")))
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def merged_sketches(sketches: DataFrame) -> DataFrame:
    """The sketches of several sets of rows, as :func:`column_sketches` gives them, as one row per column."""
    return sketches.groupBy("column_name").agg(
        F.sum("n").alias("n"), F.sum("missing").alias("missing"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.sum("total").alias("total"), F.kll_merge_agg_double("sketch").alias("sketch"))


def sketched_quantile(sketch: str, n: str, p: float) -> Column:
    """A stored value whose rank is close to ``p``; NULL for a sketch of no values."""
    return F.when(F.col(n) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(float(p))))


def sketch_summary(sketches: DataFrame) -> DataFrame:
    """Count, NULLs, extremes, mean and approximate quartiles of each sketched column."""
    quartiles = [sketched_quantile("sketch", "n", p).alias(name) for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]
    return sketches.select("column_name", "n", "missing", "min", *quartiles, F.try_divide("total", "n").alias("mean"), "max")
