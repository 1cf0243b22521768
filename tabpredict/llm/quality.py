"""Quality of documents: regularised quadratic discriminant analysis of text statistics.

Each class of labelled documents is a normal distribution over a few
transformed statistics. A class covariance is shrunk towards that of all
classes and towards its own diagonal, which keeps it invertible. A score compares
the two log densities: Mahalanobis distances by a Cholesky factor computed once
per model, log determinants and class shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabpredict.llm.tables import broadcast_if_small, slices, text_of
from tabpredict.llm.words import NON_BLANK, find_words

STATISTICS = ("length", "word_length", "letters", "capitals", "digits", "marks", "distinct", "repeated", "lines", "bars")
#: Weight of the covariance of all rows, and weight of the diagonal.
SHRINK_TO_POOLED = 0.1
SHRINK_TO_DIAGONAL = 0.05
#: Documents are kept from this score on, which spares doubtful ones.
LEAST_SCORE = 0.3
_ROWS = 500

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[65:91] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_PLAIN = NON_BLANK & ~_LETTER & ~_DIGIT
_MARK = _PLAIN.copy()
_MARK[[ord(x) for x in ".,;:'\"()-"]] = False


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text; shares are on the square-root scale, sizes on the log scale."""
    words = find_words(column, NON_BLANK)
    start = words.row_start
    counts = np.diff(start)
    byte_edges = np.concatenate([words.start, [len(words.data)]])
    row_bytes = np.concatenate([byte_edges[start[:-1]], [len(words.data)]])
    total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int32)])[row_bytes])
    size = np.maximum(np.diff(row_bytes), 1)
    solid = np.maximum(total(NON_BLANK[words.data]), 1)
    many = np.maximum(counts, 1)
    again = np.concatenate([[False], words.hash[1:] == words.hash[:-1]])
    again[start[:-1][start[:-1] < len(again)]] = False
    distinct = np.array([len(np.unique(words.hash[a:b])) for a, b in zip(start, start[1:])])
    share = lambda part, whole: np.sqrt(part / whole)
    return np.stack([
        np.log1p(counts), np.log(solid / many + 1), share(total(_LETTER[words.data]), solid),
        share(total(_CAPITAL[words.data]), solid), share(total(_DIGIT[words.data]), solid),
        share(total(_MARK[words.data]), solid), np.log1p(distinct) / np.log1p(many),
        share(np.diff(np.concatenate([[0], np.cumsum(again)])[start]), many),
        share(total(words.data == 10), size), share(total(words.data == 124), solid)], axis=1)


class Discriminant(NamedTuple):
    """Mean, inverse Cholesky factor and constant of the log density of each class."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        density = [c - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit_discriminant(count: np.ndarray, total: np.ndarray, product: np.ndarray) -> Discriminant:
    """Fit from the row count, the sum and the sum of outer products of each class.

    A class without rows takes the distribution of all rows and no share, so
    that scores go to the other class; without any rows all scores are a half.
    """
    width = total.shape[1]
    n = np.maximum(count, 1)[:, None]
    everything = max(count.sum(), 1)
    means = np.where(count[:, None] > 0, total / n, total.sum(0) / everything)
    within = product / n[:, :, None] - means[:, :, None] * means[:, None, :]
    pooled = (within * count[:, None, None]).sum(0) / everything
    within = np.where(count[:, None, None] > 1, within, pooled)
    mixed = (1 - SHRINK_TO_POOLED) * within + SHRINK_TO_POOLED * pooled
    diagonal = np.einsum("kii->ki", mixed)[:, :, None] * np.eye(width)
    mixed = (1 - SHRINK_TO_DIAGONAL) * mixed + SHRINK_TO_DIAGONAL * diagonal + 1e-4 * np.eye(width)
    factors = np.stack([np.linalg.inv(np.linalg.cholesky(x)) for x in mixed])
    log_root = np.log(np.einsum("kii->ki", factors)).sum(1)
    share = np.log((count + 0.5) / (count.sum() + 1))
    return Discriminant(means, factors, log_root + share)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of each class's row count, sum and sum of outer products that a task holds."""
    width = len(STATISTICS)
    parts = np.zeros((2, 1 + width + width * width))
    for batch in slices(batches, _ROWS):
        rows, label = text_statistics(batch.column(1)), batch.column(0).to_numpy()
        for k in (0, 1):
            own = rows[label == k]
            parts[k] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
    for k in (0, 1):
        yield pa.RecordBatch.from_arrays([pa.array(np.full(parts.shape[1], k)), pa.array(np.arange(parts.shape[1])), pa.array(parts[k])],
                                         names=["label", "part", "amount"])


def _score(model: Discriminant, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _ROWS):
            scores = model.scores(text_statistics(text_of(batch.column(0), text_col)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["row", "score"])
    return run


def held_out(id_column: Column) -> Column:
    """Whether a row belongs to the fifth of ids that no model learns from; rows without an id do not."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def known_labels(labels: DataFrame, label_col: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, label)`` of the ids to learn from: labelled 0 or 1, not both, and not held out."""
    return (labels.where(F.col(label_col).isin(0, 1) & ~held_out(F.col(id_col)) & F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"), F.max(label_col).alias("other"))
            .where("label = other").drop("other"))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> Discriminant:
    """Learn from all labelled documents outside the held-out fifth, by sums that Spark adds up."""
    known = broadcast_if_small(known_labels(labels, label_col, id_col).checkpoint())
    learnt = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(known, "id")
              .select("label", "text").mapInArrow(_sums, "label long, part long, amount double"))
    sums = learnt.groupBy("label", "part").agg(F.sum("amount"))
    width = len(STATISTICS)
    parts = np.zeros((2, 1 + width + width * width))
    for label, part, amount in sums.collect():
        parts[label, part] = amount
    return fit_discriminant(parts[:, 0], parts[:, 1: width + 1], parts[:, width + 1:].reshape(2, width, width))


def quality_scores(docs: DataFrame, model: Discriminant, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``) and ``score``, the probability that a document is of good quality.

    NULL and blank texts are scored like any other, from the statistics of an empty text.
    """
    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(_score(model, text_col), T.StructType([*rows.schema, T.StructField("score", T.DoubleType())]))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the documents that score below ``least``."""
    return quality_scores(docs, fit_quality(docs, labels)).where(F.col("score") >= least).select("row.*")


def document_quality(spark, folder: str) -> DataFrame:
    """Quality score of every document; ``predicted`` is 1 from a score of 0.3, which keeps doubtful documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = quality_scores(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
