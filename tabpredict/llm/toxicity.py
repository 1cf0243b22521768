"""Toxicity of documents: a small convolutional network over hashed words, trained with NumPy.

Words are hashed into a fixed number of buckets; buckets met in at least two
training documents have an embedding, all others are zero. Filters of one to
three words slide over the whole text and each keeps its highest value, so that a
single toxic phrase counts however long the document is. Thresholds are
calibrated by language, which is recognised by a few function words of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabpredict.llm.quality import held_out, known_labels
from tabpredict.llm.tables import slices
from tabpredict.llm.words import ALPHANUMERIC, find_words

#: Labelled documents of each class that training uses at most; those with the smallest hash of their id.
TRAINING_DOCUMENTS = 3000
BUCKETS = 1 << 24
WIDTHS = (1, 2, 3)
EMBEDDING = 8
FILTERS = 8
EPOCHS = 6
#: Documents of the average toxic share that are added to each word's own when its log odds are taken.
PRIOR = 8
_GAP = max(WIDTHS) - 1
_ROWS = 500

#: Frequent function words by which a language is recognised.
FUNCTION_WORDS = {
    "de": "der die das und ist ein nicht mit für von zu den",
    "en": "the of and to is that was with for are on by",
    "es": "el los las del y una que por con para se un",
    "fr": "le les des et une est dans pour au sur du qui",
}
_LANGUAGE_HASHES = [np.sort(find_words(pa.array([words]), ALPHANUMERIC).hash) for words in FUNCTION_WORDS.values()]


class Corpus(NamedTuple):
    """Word buckets of documents one after another, where each begins, and the number of its language (or one more)."""

    buckets: np.ndarray
    start: np.ndarray
    language: np.ndarray


def read_words(column: pa.Array) -> Corpus:
    """Buckets and language of each text."""
    words = find_words(column, ALPHANUMERIC)
    votes = np.zeros((len(FUNCTION_WORDS) + 1, len(column)))
    votes[-1] = 0.5
    for k, known in enumerate(_LANGUAGE_HASHES):
        at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
        votes[k] = np.diff(np.concatenate([[0], np.cumsum(known[at] == words.hash)])[words.row_start])
    return Corpus((words.hash % np.uint64(BUCKETS)).astype(np.int64), words.row_start, votes.argmax(0))


class Network(NamedTuple):
    """Known buckets in order, an embedding for each behind a zero row, filters by width, output weights, thresholds."""

    known: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    threshold: np.ndarray

    def _layout(self, corpus: Corpus) -> tuple[np.ndarray, np.ndarray]:
        """Embedding rows of all words, with a gap of zeros after each document so that no filter spans two."""
        counts = np.diff(corpus.start)
        begin = corpus.start[:-1] + np.arange(len(counts)) * (_GAP + 1)
        rows = np.zeros(len(corpus.buckets) + len(counts) * (_GAP + 1), np.int64)
        if len(self.known) and len(corpus.buckets):
            at = np.minimum(np.searchsorted(self.known, corpus.buckets), len(self.known) - 1)
            target = np.arange(len(corpus.buckets)) + np.repeat(np.arange(len(counts)) * (_GAP + 1), counts)
            rows[target] = np.where(self.known[at] == corpus.buckets, at + 1, 0)
        return rows, begin

    def pooled(self, rows: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The highest value of each filter in each document, and all values by width."""
        if not len(begin):
            return np.zeros((0, len(WIDTHS) * FILTERS), np.float32), []
        vectors = np.concatenate([self.embedding[rows], np.zeros((_GAP, EMBEDDING), np.float32)])
        values = [sum(vectors[j: j + len(rows)] @ own[j] for j in range(width)) for width, own in zip(WIDTHS, self.filters)]
        return np.concatenate([np.maximum.reduceat(x, begin, axis=0) for x in values], axis=1) + self.bias, values

    def logits(self, corpus: Corpus) -> np.ndarray:
        best, _ = self.pooled(*self._layout(corpus))
        return np.maximum(best, 0) @ self.output[:-1] + self.output[-1]

    def scores(self, corpus: Corpus) -> np.ndarray:
        """Probability-like scores; a half is the threshold of the text's language."""
        return 1 / (1 + np.exp(-np.clip(self.logits(corpus) - self.threshold[corpus.language], -500, 500).astype(np.float64)))


def _subset(corpus: Corpus, rows: np.ndarray) -> Corpus:
    counts = np.diff(corpus.start)[rows]
    start = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(start[-1]) + np.repeat(corpus.start[rows] - start[:-1], counts)
    return Corpus(corpus.buckets[at], start, corpus.language[rows])


def _calibrate(logits: np.ndarray, label: np.ndarray) -> float | None:
    """The threshold with the fewest errors, midway between neighbouring logits; None if a class is missing."""
    if len(set(label.tolist())) < 2:
        return None
    order = np.argsort(logits, kind="stable")
    value, one = logits[order], label[order]
    wrong = np.concatenate([[0], np.cumsum(one)]) + np.concatenate([np.cumsum((1 - one)[::-1])[::-1], [0]])
    wrong = wrong[1:-1] + np.where(value[1:] > value[:-1], 0, len(label))
    best = np.flatnonzero(wrong == wrong.min())
    k = best[np.argmax((value[1:] - value[:-1])[best])]
    return float(value[k] + value[k + 1]) / 2


def train(corpus: Corpus, label: np.ndarray, seed: int = 7) -> Network:
    """Fit by Adam on the logistic loss; the first embedding dimension starts as each word's log odds of being toxic.

    Without labelled rows of both classes every score is the share of toxic rows.
    """
    draw = np.random.default_rng(seed)
    n = len(label)
    size = len(WIDTHS) * FILTERS
    owner = np.repeat(np.arange(n), np.diff(corpus.start))
    pairs = np.unique(corpus.buckets * n + owner) if n else np.zeros(0, np.int64)
    known, which, documents = np.unique(pairs // max(n, 1), return_inverse=True, return_counts=True)
    toxic = np.bincount(which, weights=label[pairs % n] if n else None, minlength=len(known))
    share = (label.sum() + 0.5) / (n + 1)
    odds = np.log((toxic + PRIOR * share) / (documents - toxic + PRIOR * (1 - share))) - np.log(share / (1 - share))
    keep = documents >= 2
    known, odds = known[keep], odds[keep]
    embedding = draw.normal(0, 0.05, (len(known) + 1, EMBEDDING)).astype(np.float32)
    embedding[1:, 0] = odds / 3
    embedding[0] = 0
    filters = [draw.normal(0, 0.1, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS]
    for own in filters:
        own[:, 0] += 0.5 / len(own)
    output = np.full(size + 1, 0.2, np.float32)
    output[-1] = np.log(share / (1 - share))
    net = Network(known, embedding, filters, np.zeros(size, np.float32), output, np.zeros(len(FUNCTION_WORDS) + 1))
    if len(set(label.tolist())) < 2:
        output[:-1] = 0
        return net
    parameters = [embedding, *filters, net.bias, output]
    first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    step = 0
    for _ in range(EPOCHS):
        order = draw.permutation(n)
        for at in range(0, n, 64):
            rows = order[at: at + 64]
            ids, begin = net._layout(_subset(corpus, rows))
            best, values = net.pooled(ids, begin)
            active = np.maximum(best, 0)
            error = (1 / (1 + np.exp(-(active @ output[:-1] + output[-1]))) - label[rows]).astype(np.float32) / len(rows)
            back = error[:, None] * output[:-1] * (best > 0)
            slopes = [np.zeros_like(p) for p in parameters]
            slopes[-1][:-1], slopes[-1][-1] = error @ active, error.sum()
            slopes[-2][:] = back.sum(0)
            end = np.append(begin[1:], len(ids))
            for k, width in enumerate(WIDTHS):
                place = np.stack([a + values[k][a:b].argmax(0) for a, b in zip(begin, end)])
                own = back[:, k * FILTERS: (k + 1) * FILTERS]
                for j in range(width):
                    word = np.where(place + j < len(ids), ids[np.minimum(place + j, len(ids) - 1)], 0)
                    slopes[1 + k][j] = np.einsum("df,dfe->ef", own, embedding[word])
                    np.add.at(slopes[0], word.ravel(), (own[:, :, None] * filters[k][j].T).reshape(-1, EMBEDDING))
            slopes[0][0] = 0
            step += 1
            for p, g, m, v in zip(parameters, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
    logits = np.concatenate([net.logits(_subset(corpus, np.arange(at, min(at + 64, n)))) for at in range(0, n, 64)])
    everywhere = _calibrate(logits, label)
    for k in range(len(net.threshold)):
        value, one = logits[corpus.language == k], label[corpus.language == k]
        own = _calibrate(value, one)
        wrong = lambda threshold: ((value >= threshold) != one).sum()
        net.threshold[k] = own if own is not None and wrong(own) < wrong(everywhere) else everywhere
    return net


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, _ROWS):
        corpus = read_words(batch.column(1))
        words = pa.ListArray.from_arrays(pa.array(corpus.start, pa.int32()), pa.array(corpus.buckets, pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column(0), words, pa.array(corpus.language, pa.int32())],
                                         names=["label", "buckets", "language"])


def _score(net: Network):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _ROWS):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(net.scores(read_words(batch.column(1))))],
                                             names=["row", "score"])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic") -> DataFrame:
    """``row`` (all columns of ``docs`` but the text) and ``score``, from 0 to 1; toxic from a half.

    The network learns from at most TRAINING_DOCUMENTS labelled documents of
    each class, whole texts, none of them from the held-out fifth of ids. NULL and
    empty texts are scored as texts without words.
    """
    known = known_labels(labels, label_col, id_col)
    order = F.xxhash64("id")
    chosen = [known.where(F.col("label") == k).orderBy(order, "id").limit(TRAINING_DOCUMENTS) for k in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))
    learnt = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
              .dropna(subset=["id"]).join(sample, "id").select("label", "text")
              .mapInArrow(_buckets, "label int, buckets array<int>, language int").toArrow())
    words = learnt["buckets"].combine_chunks()
    corpus = Corpus(words.flatten().to_numpy().astype(np.int64),
                    np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy())]).astype(np.int64),
                    learnt["language"].to_numpy())
    net = train(corpus, learnt["label"].to_numpy().astype(np.int64))
    kept = [F.col(c) for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*kept).alias("row"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_score(net), f"row {rows.schema['row'].dataType.simpleString()}, score double")


def document_toxicity(spark, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = toxicity_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
