"""Periodic runs: stretches of a text that repeat a few words or a whole passage again and again.

A run with period ``q`` is a longest possible stretch of words in which words
``q`` apart are equal, at least two periods long. It is found on the diagonal
of lag ``q``: the words, in text order, that equal the word ``q`` before them.
The text is read word by word; each earlier occurrence of a word adds one to the
match length of its lag, and a lag that stops matching gives its run at once if
it matched for long enough.

Most earlier occurrences of a word lead nowhere. A run of lag ``q`` matches at
least ``q`` words in a row, so lags from ``c`` to ``2c - 1`` only follow words
whose last ``c`` words occurred before together. Lags are taken in such octaves,
short ones first. Inside a run already found, its own multiples are left out,
since they begin and end with it. Texts without repeated passages therefore end
after three or four octaves, and a text of one word a million times over costs
no more than any other of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabpredict.llm.tables import slices, text_of
from tabpredict.llm.words import NON_BLANK, Words, find_words, mix

LEAST_WORDS = 12
_ROWS = 100


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Equal keys get equal numbers from 0 on; a key that occurs once gets -1."""
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])
    number = np.cumsum(new) - 1
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.where(np.bincount(number)[number] > 1, number, -1)
    return ranks


def _earlier(rank: np.ndarray, context: int, first_in_run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and lags of all earlier occurrences of their context, for lags from ``context`` to twice that less one."""
    words = np.flatnonzero(rank >= 0)
    words = words[np.argsort(rank[words], kind="stable")]
    base = rank[words] * len(rank)
    place = base + words
    low = np.searchsorted(place, base + np.maximum(words - 2 * context + 1, 0))
    high = np.searchsorted(place, base + np.maximum(np.minimum(words - context + 1, first_in_run[words]), 0))
    many = np.maximum(high - low, 0)
    word = np.repeat(words, many)
    step = np.arange(len(word)) - np.repeat(np.cumsum(many) - many, many)
    return word, word - words[np.repeat(low, many) + step]


def _follow(word: np.ndarray, lag: np.ndarray, context: int, least: int) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs on the diagonals of these matches, each as soon as it ends."""
    order = np.argsort(word, kind="stable")
    words, first = np.unique(word[order], return_index=True)
    lags, ends = lag[order].tolist(), [*first[1:].tolist(), len(lag)]
    matched: dict[int, int] = {}
    before = -1
    for at, lo, hi in zip([*words.tolist(), -1], [*first.tolist(), 0], [*ends, 0]):
        active = matched if at == before + 1 else {}
        now = {q: active.get(q, context - 1) + 1 for q in lags[lo:hi]}
        for q, length in matched.items():
            if (active is not matched or q not in now) and length >= max(q, least - q):
                yield before - length - q + 1, length + q, q
        matched, before = now, at


def find_runs(words: Words, least: int = LEAST_WORDS) -> np.ndarray:
    """Rows of first word, length and period of every run of at least ``least`` words, in the order of first word and period.

    Words are numbered over the whole batch; no run crosses from one text to the next.
    """
    n = len(words.hash)
    text = np.repeat(np.arange(len(words.row_start) - 1), np.diff(words.row_start))
    within = np.arange(n) - words.row_start[text]
    rank = _ranks(words.hash ^ mix(text.astype(np.uint64) + np.uint64(1)))
    found: dict[tuple[int, int], int] = {}
    context = 1
    while (rank >= 0).any():
        first_in_run = np.full(n, n)
        for (start, length), period in found.items():
            if 2 * period <= context <= length:
                first_in_run[start + context - 1: start + length] = start + context - 1
        for start, length, period in _follow(*_earlier(rank, context, first_in_run), context, least):
            found.setdefault((start, length), period)
        longer = np.flatnonzero((rank >= 0) & (within >= 2 * context - 1))
        longer = longer[rank[longer - context] >= 0]
        ranks = _ranks(rank[longer] * n + rank[longer - context])
        rank = np.full(n, -1)
        rank[longer] = ranks
        context *= 2
    runs = np.array([(start, length, period) for (start, length), period in found.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without(words: Words, dropped: np.ndarray) -> pa.Array:
    """The other words of each text, joined by single blanks."""
    text = np.repeat(np.arange(len(words.row_start) - 1), np.diff(words.row_start))
    kept = np.flatnonzero(~dropped)
    ends = words.end[kept]
    followed = np.flatnonzero(text[kept][1:] == text[kept][:-1])
    data = words.data.copy()
    data[ends[followed]] = ord(" ")
    size = ends - words.start[kept]
    size[followed] += 1
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(text[kept], weights=size, minlength=len(words.row_start) - 1))])
    return pa.LargeStringArray.from_buffers(
        len(words.row_start) - 1, pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(data[np.repeat(words.start[kept], size) + step])).cast(pa.string())


def _runs_of_rows(text_col: str, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _ROWS):
            words = find_words(text_of(batch.column(0), text_col), NON_BLANK, fold=False)
            runs = find_runs(words, least)
            edge = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
            first = np.searchsorted(runs[:, 0], words.row_start)
            start = runs[:, 0] - np.repeat(words.row_start[:-1], np.diff(first))
            listed = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(start), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(words.row_start)), listed, _without(words, np.cumsum(edge[:-1]) > 0)],
                names=["row", "n_words", "runs", "collapsed"])
    return run


def periodic_runs(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """All periodic runs of each text, and the text with every run cut down to its first period.

    Returns for each row: ``row`` (all columns of ``docs``), ``n_words``,
    ``runs`` (an array of ``start``, ``length`` and ``period``, counted in words)
    and ``collapsed`` (the remaining words, joined by single blanks). Words are
    runs of non-blank characters and differ by case. A run has at least ``least``
    words and two periods; its period is the smallest that fits. Runs may overlap.
    A NULL or blank text has no words and no runs, and collapses to an empty text.
    """
    rows = docs.select(F.struct("*").alias("row"))
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    return rows.mapInArrow(_runs_of_rows(text_col, least), T.StructType([
        *rows.schema, T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(run)),
        T.StructField("collapsed", T.StringType())]))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of runs of each text, its longest run, and digests of all runs and of the collapsed text.

    The longest run with the smallest start, then period, is named; a text without runs has NULL there.
    ``exponent_milli`` counts how often its period fits into it, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                                 (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs.select(id_col, text_col), text_col).withColumn("longest", longest).select(
        f"row.{id_col}", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
