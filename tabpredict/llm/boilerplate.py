"""Boilerplate lines: removed when they occur on many distinct sites, not when one site repeats them.

The sites of each line are counted by HyperLogLog sketches, which Spark merges
as it aggregates, so a line that a third of all documents hold costs one sketch
per task. Only lines whose estimate lies near the threshold are counted exactly.

A line of 50 words or more hardly recurs by chance: it goes as soon as different
documents of two sites hold it. Copies of one document on several sites count as
one document, or their whole text would go.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabpredict.llm.near_duplicates import near_duplicates
from tabpredict.llm.tables import BROADCAST_ROWS, broadcast_if_small, slices

MIN_SITES = 10
LONG_WORDS = 50
SKETCH_BITS = 11
_ROWS = 2000
#: Four standard errors of a sketch with 2^11 registers; estimates this near the threshold are checked.
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _line_key(line: Column) -> Column:
    """Hash of a line without the blanks around it; NULL for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(bare != "", F.xxhash64(bare))


def spread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``(line)``: those of ``lines(line, site)`` that occur on at least ``min_sites`` distinct sites; NULL sites do not count."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    counted = (lines.where("line IS NOT NULL AND site IS NOT NULL").groupBy("line").agg(estimate.alias("sites"))
               .where(F.col("sites") >= min_sites * (1 - MARGIN) - 1).checkpoint())
    near = counted.where(F.col("sites") <= min_sites * (1 + MARGIN) + 1).select("line")
    exact = (lines.join(broadcast_if_small(near), "line").where("site IS NOT NULL").select("line", "site").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites).select("line"))
    return counted.where(F.col("sites") > min_sites * (1 + MARGIN) + 1).select("line").union(exact)


def shared_passages(docs: DataFrame, spread: DataFrame) -> DataFrame:
    """``(line)``: those of at least LONG_WORDS words that different documents of two or more sites hold.

    ``docs`` has the columns ``site`` and ``text``. Near copies are one document. Lines in ``spread`` are left out.
    """
    keyed = docs.select("site", "text", F.xxhash64("text").alias("key"))
    is_long = F.col("line").rlike(r"^\s*+(?:\S++\s++){%d}\S" % (LONG_WORDS - 1))
    passages = (keyed.where("site IS NOT NULL").select("site", "key", F.explode(F.split("text", "\n")).alias("line"))
                .where(is_long).select("site", "key", _line_key(F.col("line")).alias("line")).checkpoint())
    several = (F.min("site") != F.max("site")) & (F.min("key") != F.max("key"))
    shared = (passages.groupBy("line").agg(several.alias("several")).where("several").select("line")
              .join(broadcast_if_small(spread), "line", "left_anti").checkpoint())
    held = passages.join(broadcast_if_small(shared), "line").select("line", "key").distinct().checkpoint()
    if held.isEmpty():
        return shared
    holders = held.select("key").distinct().checkpoint()
    groups = near_duplicates(keyed.join(broadcast_if_small(holders), "key", "left_semi"), "key").select("key", "component_id").distinct()
    return (held.join(groups, "key").groupBy("line").agg((F.min("component_id") != F.max("component_id")).alias("several"))
            .where("several").select("line"))


def _cut(gone: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _ROWS):
            keys = batch.column(3)
            hit = np.isin(keys.flatten().fill_null(0).to_numpy(zero_copy_only=False), gone)
            start = np.concatenate([[0], np.cumsum(keys.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            texts, removed = batch.column(1).to_pylist(), batch.column(2).to_numpy().copy()
            for row in np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(hit)])[start])):
                own = hit[start[row]: start[row + 1]]
                texts[row] = "\n".join(line for line, out in zip(texts[row].split("\n"), own) if not out)
                removed[row] += own.sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(removed)],
                                             names=["row", "text", "n_removed"])
    return run


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source", text_col: str = "text") -> DataFrame:
    """Documents without the lines that occur on at least ``min_sites`` sites, or from 50 words on in different documents of two.

    Returns a row per input row: ``row`` (all input columns), ``text`` without
    those lines and ``n_removed``, their number. Lines are compared without the
    blanks around them; blank lines stay. A NULL text stays NULL and has no lines.
    Documents without a site lose lines but do not spread them.

    The lines to remove are sent to the tasks, BROADCAST_ROWS of them at a time, so the texts are never shuffled.
    """
    whole = F.col(text_col).cast("string")
    texts = docs.select(F.col(site_col).cast("string").alias("site"), whole.alias("text"))
    lines = texts.select("site", F.explode(F.split("text", "\n")).alias("line")).withColumn("line", _line_key(F.col("line")))
    spread = spread_lines(lines, min_sites).checkpoint()
    spread = spread.union(shared_passages(texts, spread)).checkpoint()
    found = docs.select(F.struct("*").alias("row"), whole.alias("text"), F.lit(0).cast("long").alias("n_removed"))
    schema = found.schema
    blocks = max(1, math.ceil(spread.count() / BROADCAST_ROWS))
    for block in range(blocks):
        gone = spread.where(F.pmod("line", F.lit(blocks)) == block).toArrow()["line"].to_numpy()
        keys = F.transform(F.split("text", "\n"), _line_key)
        found = found.select("row", "text", "n_removed", keys.alias("keys")).mapInArrow(_cut(gone), schema)
    return found


def boilerplate_removed(spark, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share, or from 50 words on different documents of two."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("row.doc_id", "n_removed", "text")
