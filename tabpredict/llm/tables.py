"""Helpers for tables that a job keeps between steps."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Up to so many narrow rows a table is sent to every executor; beyond that it is joined by shuffling.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows; it must be stored already, as it is counted."""
    return F.broadcast(df) if df.count() <= rows else df


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds the working memory of a task."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_of(rows: pa.Array, column: str) -> pa.Array:
    """A column of whole rows as text; so a text travels once, within its row."""
    return pc.struct_field(rows, column).cast(pa.string())


def use_small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most ``rows`` rows at a time to Python in this session; Spark's default of 10,000 suits numbers, not long texts."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(key, str(min(rows, int(spark.conf.get(key)))))
