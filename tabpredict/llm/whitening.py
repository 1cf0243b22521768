"""Whitening of embeddings: their principal components, each scaled to unit variance, by shifted Cholesky QR.

The centred vectors ``X`` are written as ``Q R`` with orthonormal columns in ``Q``.
A pass over the vectors adds up the products ``Q'Q`` of all dimensions; its
Cholesky factor makes the columns of the next ``Q`` more nearly orthonormal, and
the factors multiply up to ``R``. The first factor is shifted away from zero, so
that nearly dependent dimensions do no harm. Components and their variances are
the singular vectors and values of ``R``, which is no larger than the square of
the dimensions. ``X'X`` itself would lose half of the digits.

``Q`` is never stored: each pass derives it from the vectors by triangular solves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabpredict.llm.tables import slices

COMPONENTS = 16
#: A dimension is a combination of earlier ones if they leave this share of its variance at most.
NOTHING_LEFT = 1e-11
#: The columns of Q are orthonormal once no entry of Q'Q is further from the identity.
ORTHONORMAL = 1e-9
_ROWS = 5000


class Whitening(NamedTuple):
    """What turns a vector into its components, and how well it does so.

    ``rows`` and ``sums`` are those of the distinct vectors; ``centre`` is their
    mean in two parts, a whole one and the rest. ``explained`` holds each
    component's share of all variance.
    """

    rows: int
    sums: list
    centre: tuple[np.ndarray, np.ndarray]
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened components of each row."""
        return _centred(vectors, self.centre) @ (self.components / self.deviations[:, None]).T


def _centred(vectors: np.ndarray, centre: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    return (vectors - centre[0]) - centre[1]


def divide(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``, column after column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def gram_matrix(vectors: DataFrame, transform: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of products of each two columns of ``transform(rows)`` over all rows of the one column of ``vectors``.

    Each task adds up its own rows; Spark then adds the parts, one line of the matrix at a time.
    """
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in slices(batches, _ROWS):
            rows = transform(_matrix(batch.column(0)))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))],
                                         names=["line", "products"])

    def together(table: pa.Table) -> pa.Table:
        products = table["products"].combine_chunks().flatten().to_numpy().reshape(-1, width).sum(axis=0)
        return pa.table({"line": table["line"][:1], "products": pa.array([products.tolist()], pa.list_(pa.float64()))})

    kind = "line int, products array<double>"
    found = vectors.mapInArrow(of_task, kind).groupBy("line").applyInArrow(together, kind).toArrow()
    matrix = np.zeros((width, width))
    for line, products in zip(found["line"].to_pylist(), found["products"].to_pylist()):
        matrix[line] = products
    return matrix


def _independent(gram: np.ndarray) -> np.ndarray:
    """Positions of the dimensions that are no combinations of earlier ones."""
    left, kept = gram.copy(), []
    for j in range(len(gram)):
        if left[j, j] > NOTHING_LEFT * gram[j, j]:
            kept.append(j)
            left -= np.outer(left[:, j], left[j]) / left[j, j]
    return np.array(kept, int)


def _triangle(vectors: DataFrame, centre: tuple[np.ndarray, np.ndarray], rows: int) -> np.ndarray:
    """``R`` of the centred vectors; dimensions that combine others have no line of their own."""
    width = len(centre[0])
    first = gram_matrix(vectors, lambda x: _centred(x, centre), width)
    kept = _independent(first)
    many = len(kept)
    if not many:
        return np.zeros((0, width))
    own = first[np.ix_(kept, kept)]
    combined = np.linalg.lstsq(own, first[kept], rcond=None)[0]
    combined[:, kept] = np.eye(many)
    shift = 11 * (rows * many + many * (many + 1)) * np.finfo(float).eps / 2 * np.trace(own)
    factors = [np.linalg.cholesky(own + min(shift, 1e-6 * own.diagonal().min()) * np.eye(many)).T]

    def orthogonal(x: np.ndarray) -> np.ndarray:
        out = _centred(x, centre)[:, kept]
        for factor in factors:
            out = divide(out, factor)
        return out

    off = np.inf
    while off > ORTHONORMAL:
        gram = gram_matrix(vectors, orthogonal, many)
        off = np.abs(gram - np.eye(many)).max()
        factors.append(np.linalg.cholesky(gram).T)
    whole = combined
    for factor in factors:
        whole = factor @ whole
    return whole


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", most: int = COMPONENTS) -> Whitening | None:
    """The first ``most`` components of the distinct vectors; copies of a vector have no weight of their own.

    All vectors must have the same length and finite entries. Components without
    variance are left out, so there may be fewer. Sums of whole numbers are exact.
    Without vectors the result is None.
    """
    listed = vectors.select(F.col(vector_col).alias("vector")).distinct().checkpoint()
    rows = listed.count()
    if not rows:
        return None
    sums = [total for _, total in sorted(listed.select(F.posexplode("vector").alias("at", "entry")).groupBy("at").agg(F.sum("entry")).collect())]
    centre = (np.array([s // rows for s in sums], float), np.array([s % rows / rows for s in sums], float))
    _, scale, components = np.linalg.svd(_triangle(listed, centre, rows), full_matrices=False)
    variance = scale ** 2 / rows
    model = Whitening(rows, sums, centre, components[:most], np.sqrt(variance[:most]), variance[:most] / max(variance.sum(), 1e-300), 0.0)
    many = len(model.components)
    if not many:
        return model
    covariance = gram_matrix(listed, model.apply, many) / rows
    return model._replace(identity_error=float(np.abs(covariance - np.eye(many)).max()))


def whiten(vectors: DataFrame, model: Whitening | None, vector_col: str = "vector") -> DataFrame:
    """``row`` (all columns of ``vectors``) and ``whitened``, an array of its components, the largest variance first."""
    rows = vectors.select(F.struct("*").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _ROWS):
            if batch.num_rows:
                own = batch.column(0).field(batch.column(0).type.get_field_index(vector_col))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(model.apply(_matrix(own)).tolist(), pa.list_(pa.float64()))], names=["row", "whitened"])

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def sound_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has only finite entries and the most common length (of several, the shortest)."""
    sound = vectors.where(F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(vector_col) > 0))
    common = sound.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), "length").first()
    return sound.where(F.size(vector_col) == (common["length"] if common else 0))


def whitened_entries(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", steps: int = 64,
                     offset: int = 1_000_000) -> DataFrame:
    """Whitened components of vectors whose entries are first rounded down to whole ``steps`` of one.

    Returns a row for each vector and component: ``n`` distinct vectors, the
    ``deviation`` of the vector (squared distance from the mean, times ``n``
    squared, exact; NULL if it exceeds a long), ``whitened``, the share of
    variance ``explained``, and the ``identity_error`` of all components: how far
    their covariance is from the identity. Vectors that are NULL, empty, of
    another length than most or with NULL, NaN or infinite entries are left out;
    entries beyond 2^40 steps count as that.
    """
    edge = float(1 << 40)
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * steps, F.lit(edge)), F.lit(-edge))) + F.lit(offset).cast("long")
    rounded = sound_vectors(vectors.select(id_col, vector_col), vector_col).select(id_col, F.transform(vector_col, whole).alias("vector"))
    model = fit_whitening(rounded)
    if model is None:
        model = Whitening(0, [], (np.zeros(0), np.zeros(0)), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    square = lambda x, total: (F.lit(model.rows) * x - total).cast("decimal(19,0)") * (F.lit(model.rows) * x - total).cast("decimal(19,0)")
    squares = F.zip_with(F.col("row.vector"), F.array(*map(F.lit, model.sums)).cast("array<long>"), square)
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda total, x: (total + x).cast("decimal(38,0)"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whiten(rounded, model).select(f"row.{id_col}", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select(id_col, (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def whitened_embeddings(spark, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding, in steps of a 64th."""
    return whitened_entries(spark.read.parquet(f"{folder}/embeddings.parquet"))
