"""Funnels: rows left after each of several filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_funnel(df: DataFrame, named_conds: Sequence[tuple[str, Column]], by: Sequence[str] = ()) -> DataFrame:
    """Rows left after each successive filter: step 0 counts all rows, step i those passing filters 1..i.

    One aggregation of conditional counts over cumulative conjunctions; an
    unknown condition fails the row.
    """
    cond = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("_s0")]
    for i, (_, c) in enumerate(named_conds, start=1):
        cond = cond & F.coalesce(c, F.lit(False))
        aggs.append(F.count_if(cond).alias(f"_s{i}"))
    wide = df.groupBy(*by).agg(*aggs)
    names = ["all"] + [n for n, _ in named_conds]
    return wide.select(*by, F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(n).alias("step_name"), F.col(f"_s{i}").alias("rows"))
        for i, n in enumerate(names)])).alias("s")).select(*by, "s.*")
