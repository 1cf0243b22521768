"""Factors: categories with declared, ordered and labelled levels that stay with the column when it is stored.

The levels are kept in the column's metadata, which Spark writes into Parquet files
and reads back, so every later job sees the same baseline, order and labels.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEY = "factor"


def to_factor(df: DataFrame, name: str, levels: Sequence | Mapping, column: str | None = None) -> DataFrame:
    """``name`` as a factor of ``column`` (by default itself): its values as text, and NULL for any undeclared value.

    ``levels`` come in order, the baseline first; a mapping gives each level its label.
    """
    labels = dict(levels) if isinstance(levels, Mapping) else {level: level for level in levels}
    texts = [str(level) for level in labels]
    value = F.col(column or name).cast("string")
    metadata = {_KEY: {"levels": texts, "labels": [str(x) for x in labels.values()]}}
    return df.withColumn(name, F.when(value.isin(texts), value).alias(name, metadata=metadata)).withMetadata(name, metadata)


def factor_levels(df: DataFrame, name: str) -> dict[str, str]:
    """Label of each level of a factor, in order; empty if the column is no factor."""
    kept = df.schema[name].metadata.get(_KEY, {})
    return dict(zip(kept.get("levels", []), kept.get("labels", [])))


def factors(df: DataFrame) -> list[str]:
    """The columns that are factors."""
    return [f.name for f in df.schema if _KEY in f.metadata]


def level_counts(df: DataFrame) -> dict[str, dict[str | None, int]]:
    """Rows of each level of every factor, and of NULL, in one pass; no more numbers than there are levels."""
    names = factors(df)
    if not names:
        return {}
    values = F.explode(F.array(*[F.struct(F.lit(n).alias("factor"), F.col(n).alias("level")) for n in names]))
    found: dict[str, dict[str | None, int]] = {n: {} for n in names}
    for row in df.select(values.alias("v")).groupBy("v.factor", "v.level").count().collect():
        found[row["factor"]][row["level"]] = row["count"]
    return found


def drop_unused_levels(df: DataFrame) -> DataFrame:
    """The same rows, with factors that only declare levels which occur."""
    for name, counts in level_counts(df).items():
        df = to_factor(df, name, {level: label for level, label in factor_levels(df, name).items() if level in counts})
    return df


def codebook(df: DataFrame) -> DataFrame:
    """Every declared level of every factor: its position from 0 (the baseline), its label, its rows, and the factor's NULLs."""
    counts = level_counts(df)
    rows = [(name, i, level, label, counts[name].get(level, 0), counts[name].get(None, 0))
            for name in counts for i, (level, label) in enumerate(factor_levels(df, name).items())]
    return df.sparkSession.createDataFrame(rows, T.StructType([
        T.StructField("factor", T.StringType()), T.StructField("position", T.IntegerType()), T.StructField("level", T.StringType()),
        T.StructField("label", T.StringType()), T.StructField("n", T.LongType()), T.StructField("missing", T.LongType())]))
