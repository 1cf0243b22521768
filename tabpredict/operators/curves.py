"""Quadratic curves within groups, from sums that Spark adds up; any number of groups is fitted in one query."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quadratic_by_group(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Least-squares curve ``intercept + slope * x + curvature * x^2`` of ``y`` for each group, with its row count ``n``.

    ``low`` and ``high`` are the ends of ``x``. Rows with a NULL ``x`` or ``y`` take no part. The rows are first reduced to
    one for each group and value of ``x``, and powers are taken of the distance from the group's mean, which keeps
    them far from collinear. With fewer than three distinct ``x`` all columns but ``n`` are NULL.
    """
    cells = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*by, F.col(x).cast("double").alias("x"))
             .agg(F.count(F.lit(1)).alias("m"), F.sum(F.col(y).cast("double")).alias("total")))
    middle = cells.groupBy(*by).agg((F.sum(F.col("x") * F.col("m")) / F.sum("m")).alias("mid"), (F.sum("total") / F.sum("m")).alias("level"))
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"g.{k}")) for k in by]
    u, left = F.col("x") - F.col("mid"), F.col("total") - F.col("m") * F.col("level")
    sums = (cells.alias("c").join(middle.alias("g"), same).groupBy(*[F.col(f"c.{k}") for k in by], "mid", "level")
            .agg(F.sum("m").alias("n"), F.count(F.lit(1)).alias("values"), F.min("x").alias("low"), F.max("x").alias("high"),
                 *[F.sum(F.col("m") * F.pow(u, p)).alias(f"s{p}") for p in (2, 3, 4)],
                 *[F.sum(left * F.pow(u, p)).alias(f"t{p}") for p in (1, 2)]))
    enough = F.col("values") >= 3
    bend = F.expr("(t2 - s3 * t1 / s2) / (s4 - s2 * s2 / n - s3 * s3 / s2)")
    solved = sums.withColumn("c2", F.when(enough, bend)).withColumn("c1", F.when(enough, F.expr("(t1 - s3 * c2) / s2")))
    solved = solved.withColumn("c0", F.col("level") - F.col("s2") * F.col("c2") / F.col("n"))
    return solved.select(*by, "n", F.expr("c0 - c1 * mid + c2 * mid * mid").alias("intercept"), F.expr("c1 - 2 * c2 * mid").alias("slope"),
                         F.col("c2").alias("curvature"), F.when(enough, F.col("low")).alias("low"), F.when(enough, F.col("high")).alias("high"))


def with_peak(curves: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Add ``peak_x``, where each curve is highest between ``low`` and ``high``, and ``peak_y``, its value there.

    Values that differ by less than ``tolerance`` of the largest are ties, which go to the lowest place.
    """
    height = lambda at: F.col("intercept") + F.col("slope") * at + F.col("curvature") * at * at
    summit = F.when(F.col("curvature") < 0, F.greatest(F.least(-F.col("slope") / (2 * F.col("curvature")), F.col("high")), F.col("low")))
    ends_and_summit = (F.col("low"), F.coalesce(summit, F.col("low")), F.col("high"))
    places = F.array_sort(F.array(*[F.struct(at.alias("at"), height(at).alias("y")) for at in ends_and_summit]))
    top = F.array_max(F.transform("places", lambda p: p["y"]))
    first = F.get(F.filter("places", lambda p: p["y"] >= F.col("top") - tolerance * F.abs(F.col("top"))), F.lit(0))
    return (curves.withColumn("places", places).withColumn("top", top).withColumn("first", first)
            .select(*curves.columns, F.col("first.at").alias("peak_x"), F.col("first.y").alias("peak_y")))
