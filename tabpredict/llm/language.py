"""Language of documents: the family first, then the language within it, by linear support vector machines.

Texts are described by how often short letter sequences occur in them. Languages
whose sequences are most alike form a family. One machine for each pair of
families picks the family of a text; within it, one machine for each pair of
its languages tells the close relatives apart, from features that only have to
separate these two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabpredict.llm.quality import held_out
from tabpredict.llm.tables import slices, text_of
from tabpredict.llm.words import text_bytes

#: Letter sequences of two to four bytes are counted in so many places.
PLACES = 1 << 12
#: Documents to learn from, shared evenly between the languages.
SAMPLE_DOCUMENTS = 3000
#: A text without any letter is of no language.
UNDETERMINED = "und"
_ROWS = 100


def letter_sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A unit vector of sequence frequencies for each text, followed by a constant; and whether the text has letters."""
    letters = pc.replace_substring_regex(pc.utf8_lower(column.fill_null("")), r"[^\pL\pM]+", " ")
    letters = pc.binary_join_element_wise("", pc.utf8_trim_whitespace(letters), "", " ")
    data, offsets = text_bytes(letters)
    row = np.repeat(np.arange(len(column), dtype=np.int64) * PLACES, np.diff(offsets))
    counts = np.zeros(len(column) * PLACES)
    code = data.astype(np.uint32)
    for size in (2, 3, 4):
        code = (code[:-1] << np.uint32(8)) | data[size - 1:]
        place = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - int(math.log2(PLACES)))
        within = row[: len(code)] == row[size - 1:]
        counts += np.bincount((row[: len(code)] + place)[within], minlength=len(counts))
    vectors = np.sqrt(counts.reshape(len(column), PLACES))
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.hstack([vectors / np.maximum(length, 1), np.ones((len(column), 1))]).astype(np.float32), np.diff(offsets) > 2


def fit_machine(rows: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = 30, seed: int = 5) -> np.ndarray:
    """Weights of a linear support vector machine with hinge loss, by coordinate descent on its dual problem.

    Both classes have the same total cost, however many rows they have.
    """
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, positive.mean(), 1 - positive.mean())
    most = cost / (2 * share)
    size = (rows.astype(np.float64) ** 2).sum(axis=1)
    pull, weights = np.zeros(len(rows)), np.zeros(rows.shape[1])
    draw = np.random.default_rng(seed)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            moved = min(max(pull[i] - (sign[i] * (rows[i] @ weights) - 1) / size[i], 0.0), most[i])
            if moved != pull[i]:
                weights += (moved - pull[i]) * sign[i] * rows[i]
                pull[i] = moved
    return weights


class Contest(NamedTuple):
    """Classes and the machines between each two of them; the class with most wins is chosen."""

    names: list
    weights: np.ndarray

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position of the chosen class for each row, and the smallest margin by which it beats another.

        Ties in wins go to the class with the larger sum of margins.
        """
        many = len(self.names)
        margin = np.full((len(rows), many, many), np.inf)
        for (one, two), value in zip(combinations(range(many), 2), (rows @ self.weights.T).T):
            margin[:, one, two], margin[:, two, one] = value, -value
        others = ~np.eye(many, dtype=bool)
        wins = ((margin > 0) & others).sum(axis=2) + 0.5 * np.tanh(np.where(others, margin, 0).sum(axis=2)) / many
        chosen = wins.argmax(axis=1)
        return chosen, margin[np.arange(len(rows)), chosen].min(axis=1)


def fit_contest(names: list, rows: np.ndarray, label: np.ndarray) -> Contest:
    """Machines between the classes ``names``, which ``label`` gives by position."""
    weights = [fit_machine(rows[(label == a) | (label == b)], label[(label == a) | (label == b)] == a)
               for a, b in combinations(range(len(names)), 2)]
    return Contest(names, np.array(weights).reshape(-1, rows.shape[1]).astype(np.float32))


def families(profiles: np.ndarray) -> list[list[int]]:
    """Positions of the languages in each family: the two groups most alike are joined until about the root of their number is left."""
    alike = profiles @ profiles.T
    groups = [[i] for i in range(len(profiles))]
    while len(groups) > math.ceil(math.sqrt(len(profiles))):
        one, two = max(combinations(groups, 2), key=lambda pair: alike[np.ix_(*pair)].mean())
        groups = [g for g in groups if g is not one and g is not two] + [sorted(one + two)]
    return sorted(groups)


class LanguageModel(NamedTuple):
    """The contest between families, and one between the languages of each family."""

    family: Contest
    within: list[Contest]

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and a score: the logistic of the smallest margin on the way to it."""
        chosen, margin = self.family.decide(rows)
        language = np.empty(len(rows), object)
        for k, contest in enumerate(self.within):
            own = np.flatnonzero(chosen == k)
            if len(own):
                at, closer = contest.decide(rows[own])
                language[own] = np.array(contest.names, object)[at]
                margin[own] = np.minimum(margin[own], closer)
        return language, 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))


def fit_languages(names: list[str], rows: np.ndarray, label: np.ndarray) -> LanguageModel:
    """Group the languages into families and fit both levels."""
    mean = np.array([rows[label == k, :-1].mean(axis=0) for k in range(len(names))])
    mean -= mean.mean(axis=0)
    groups = families(mean / np.maximum(np.linalg.norm(mean, axis=1, keepdims=True), 1e-12))
    family_of = np.zeros(len(names), int)
    within = []
    for k, group in enumerate(groups):
        family_of[group] = k
        own = np.isin(label, group)
        within.append(fit_contest([names[i] for i in group], rows[own], np.searchsorted(group, label[own])))
    return LanguageModel(fit_contest([[names[i] for i in group] for group in groups], rows, family_of[label]), within)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, _ROWS):
        rows, lettered = letter_sequences(batch.column(1))
        vectors = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), vectors], names=["language", "vector"]).filter(pa.array(lettered))


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    documents: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Learn from about ``documents`` labelled texts outside the held-out fifth, as many of each language where there are enough.

    They are chosen by a hash of id and text, and repeated rows count once. Without labelled texts there is no model.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}") & ~held_out(F.col(id_col))).select(
        F.col(lang_col).cast("string").alias("language"), F.col(text_col).cast("string").alias("text"), F.xxhash64(id_col, text_col).alias("place"))
    many = known.select("language").distinct().count()
    if not many:
        return None
    first = Window.partitionBy("language").orderBy("place")
    places = (known.select("language", "place").distinct().withColumn("at", F.row_number().over(first))
              .where(F.col("at") <= math.ceil(documents / many)).select("language", "place"))
    sample = (known.join(F.broadcast(places), ["language", "place"], "left_semi").dropDuplicates(["language", "place"])
              .select("language", "text").mapInArrow(_describe, "language string, vector array<float>").toArrow())
    names = sorted(set(sample["language"].to_pylist()))
    label = np.searchsorted(names, sample["language"].to_pylist())
    rows = sample["vector"].combine_chunks().flatten().to_numpy().reshape(len(label), -1)
    return fit_languages(names, rows, label)


def _identify(model: LanguageModel | None, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _ROWS):
            rows, known = letter_sequences(text_of(batch.column(0), text_col))
            language, score = np.full(len(rows), UNDETERMINED, object), np.zeros(len(rows))
            if model and known.any():
                language[known], score[known] = model.predict(rows[known])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(language, pa.string()), pa.array(score)],
                                             names=["row", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``lang_pred`` and ``score`` (0 to 1, higher for clearer cases).

    A text that is NULL or has no letter is ``und`` with score 0, as is every text where there is no model.
    """
    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(_identify(model, text_col), T.StructType([
        *rows.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))


def document_languages(spark, folder: str) -> DataFrame:
    """Predicted language of every document, and whether it is among those that no model learns from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
