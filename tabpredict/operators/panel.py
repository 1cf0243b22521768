"""Entity-by-period panels: de-duplication, padding to a full grid, lags, leads and labels.

All windows are ``partitionBy(entity).orderBy(time)``: a group is one
entity's periods, bounded by the number of periods, so no task ever holds more
than one entity's history. Row offsets count periods once the panel is padded
with :func:`complete_panel`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def entity_window(entity: str = "comp_id", time: str = "year") -> Window:
    return Window.partitionBy(entity).orderBy(time)


def dedupe_rows(df: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Collapse exact duplicate rows.

    When the table promises that rows sharing ``key`` are copies, pass the key:
    the shuffle then hashes a few key columns instead of every column.
    """
    return df.dropDuplicates(list(key)) if key else df.dropDuplicates()


def complete_panel(df: DataFrame, entity: str = "comp_id", time: str = "year",
                   present_col: str | None = "present") -> DataFrame:
    """Every combination of observed entities and observed periods; other columns NULL where absent.

    The rows are shuffled once, by entity: each entity's rows are gathered (as
    many as there are periods) and the periods it lacks are added next to them, so
    the result is already partitioned for windows over the entity. The distinct
    periods are a list bounded by the calendar.
    """
    periods = sorted(r[0] for r in df.select(time).distinct().collect() if r[0] is not None)
    rest = [c for c in df.columns if c not in (entity, time)]
    kinds = {f.name: f.dataType for f in df.schema}
    all_periods = F.array(*[F.lit(p) for p in periods]).cast(T.ArrayType(kinds[time]))
    own = F.filter("_rows", lambda r: r["_time"].isNotNull())
    absent = F.transform(
        F.array_except(all_periods, F.transform("_rows", lambda r: r["_time"])),
        lambda p: F.struct(p.alias("_time"), F.lit(0).alias("_present"), *[F.lit(None).cast(kinds[c]).alias(c) for c in rest]))
    gathered = df.where(F.col(entity).isNotNull()).groupBy(entity).agg(F.collect_list(F.struct(
        F.col(time).alias("_time"), F.lit(1).alias("_present"), *[F.col(c) for c in rest])).alias("_rows"))
    out = gathered.select(entity, F.explode(F.concat(own, absent)).alias("_row"))
    present = [F.col("_row._present").alias(present_col)] if present_col else []
    return out.select(entity, F.col("_row._time").alias(time), *[F.col(f"_row.{c}").alias(c) for c in rest], *present)


def _at_offset(col: str | Column, n: int, entity: str, time: str) -> Column:
    """The value exactly ``n`` periods away by the clock; NULL where the entity has no row for it."""
    return F.first(F.col(col) if isinstance(col, str) else col).over(entity_window(entity, time).rangeBetween(n, n))


def panel_lag(col: str | Column, n: int = 1, entity: str = "comp_id", time: str = "year") -> Column:
    return _at_offset(col, -n, entity, time)


def panel_lead(col: str | Column, n: int = 1, entity: str = "comp_id", time: str = "year") -> Column:
    return _at_offset(col, n, entity, time)


def panel_diff(col: str, n: int = 1, entity: str = "comp_id", time: str = "year") -> Column:
    """Within-entity difference to ``n`` periods earlier; NULL for the first periods."""
    return F.col(col) - panel_lag(col, n, entity, time)


def turnover_ratio(flow: str, stock: str, entity: str = "comp_id", time: str = "year") -> Column:
    """Flow over the mean of this and the previous period's stock, the lag taken within the entity.

    0 when this period's stock is 0; NULL when any input or the previous
    period is missing, or when the mean stock is 0.
    """
    prev = panel_lag(stock, 1, entity, time)
    avg_stock = (F.col(stock) + prev) / 2
    return F.when(F.col(stock) == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(flow).cast("double"), avg_stock))


def exit_label(activity: str, horizon: int = 2, entity: str = "comp_id", time: str = "year",
               alive_col: str = "status_alive") -> tuple[Column, Column]:
    """(alive, label): alive means activity present and positive; the label is 1 when
    alive now and not alive ``horizon`` periods later. Past the panel's end the
    label is NULL for alive rows and 0 for the others."""
    alive = F.coalesce(F.col(activity) > 0, F.lit(False)).cast("int")
    ahead = panel_lead(alive_col, horizon, entity, time)
    label = (F.when(F.col(alive_col) == 0, F.lit(0))
             .when(ahead.isNull(), F.lit(None).cast("int"))
             .otherwise((ahead == 0).cast("int")))
    return alive, label


def threshold_flag(col: str, threshold: float) -> Column:
    """1 if the value exceeds the threshold, else 0 -- also when the value is missing."""
    return F.coalesce(F.col(col) > threshold, F.lit(False)).cast("int")
