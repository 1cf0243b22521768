"""Passages of benchmark items inside training documents: found through a full-text index, marked and cut out.

The documents are indexed, not the benchmark: each task builds a word index
(see ``word_index``) over the documents of its shard and searches it for every
run of ten words of a benchmark item. Words that no item uses cannot be part of
a match, so they break the text, and stretches shorter than the shortest phrase
are left out of the index; that changes its size, not what it finds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabpredict.llm.tables import slices, text_of
from tabpredict.llm.word_index import WordIndex
from tabpredict.llm.words import ALPHANUMERIC, find_words

WINDOW_WORDS = 10
SHARD_DOCUMENTS = 2000
#: Benchmark text searched for at once; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 2 << 20


class Phrases(NamedTuple):
    """Windows of benchmark words: known word hashes, a row of word numbers per window, and the items each occurs in."""

    vocabulary: np.ndarray
    words: np.ndarray
    length: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    names: list[str | None]


def phrases_of(names: list[str | None], texts: list[str | None]) -> Phrases | None:
    """Distinct windows of all items; None if no item has a word."""
    found = find_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    if not len(found.hash):
        return None
    vocabulary, number = np.unique(found.hash, return_inverse=True)
    rows, owner = [], []
    for item, (start, stop) in enumerate(zip(found.row_start, found.row_start[1:])):
        for at in range(start, max(stop - WINDOW_WORDS, start) + 1 if stop > start else start):
            own = number[at: min(at + WINDOW_WORDS, stop)] + 1
            rows.append(np.concatenate([np.full(WINDOW_WORDS - len(own), -1), own]))
            owner.append(item)
    windows, which = np.unique(np.array(rows, np.int32), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), np.array(owner)], 1), axis=0)
    return Phrases(vocabulary, windows, (windows > 0).sum(1), np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1)),
                   pairs[:, 1], names)


def _ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``[start, stop)`` and the range each comes from."""
    sizes = stop - start
    source = np.repeat(np.arange(len(start)), sizes)
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[source], source


def occurrences(hashes: np.ndarray, row_start: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase number of every occurrence within a row of the shard."""
    place = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    symbols = np.where(phrases.vocabulary[place] == hashes, place + 1, 0)
    known = np.concatenate([[False], symbols > 0, [False]])
    joint = known[1:-1] & known[:-2]
    joint[row_start[:-1][row_start[:-1] < len(symbols)]] = False
    starts = np.flatnonzero(known[1:-1] & ~joint)
    ends = np.flatnonzero(known[1:-1] & ~np.concatenate([joint[1:], [False]])) + 1
    long = ends - starts >= phrases.length.min()
    words, run = _ranges(starts[long], ends[long])
    if not len(words):
        return words, words
    place = np.arange(len(words)) + run
    text, back = np.zeros(int(place[-1]) + 1, np.int64), np.zeros(int(place[-1]) + 1, np.int64)
    text[place], back[place] = symbols[words], words
    index = WordIndex(text, len(phrases.vocabulary))
    rows, phrase = _ranges(*index.count(phrases.words))
    return back[index.locate(rows)], phrase


def _search(phrases: Phrases | None, names: list[str], text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, SHARD_DOCUMENTS):
            texts = text_of(batch.column(0), text_col)
            found = find_words(texts, ALPHANUMERIC)
            edges = np.zeros(len(found.hash) + 1, np.int64)
            items = [set(x) for x in batch.column(2).to_pylist()]
            for row, earlier in enumerate(batch.column(1).to_pylist()):
                np.add.at(edges, np.array(earlier[::2], int) + found.row_start[row], 1)
                np.add.at(edges, np.array(earlier[1::2], int) + found.row_start[row], -1)
            if phrases is not None and len(found.hash):
                first, phrase = occurrences(found.hash, found.row_start, phrases)
                np.add.at(edges, first, 1)
                np.add.at(edges, first + phrases.length[phrase], -1)
                row = np.searchsorted(found.row_start, first, side="right") - 1
                for r, p in np.unique(np.stack([row, phrase], 1), axis=0).tolist():
                    own = phrases.items[phrases.first_item[p]: phrases.first_item[p + 1]]
                    items[r].update(phrases.names[i] for i in own if phrases.names[i] is not None)
            hit = np.cumsum(edges)[:-1] > 0
            total = np.concatenate([[0], np.cumsum(hit)])
            hits, rest = [], []
            for row, text in enumerate(texts):
                lo, hi = found.row_start[row: row + 2]
                if total[lo] == total[hi]:
                    hits.append([])
                    rest.append(text.as_py())
                    continue
                marks = np.diff(np.concatenate([[False], hit[lo:hi], [False]]).astype(np.int8))
                spans = np.stack([np.flatnonzero(marks > 0), np.flatnonzero(marks < 0)], 1)
                hits.append(spans.ravel().tolist())
                own, at, kept = text.as_py().encode(), 0, []
                base = _row_offset(texts, row)
                for a, b in spans.tolist():
                    kept.append(own[at: found.start[lo + a] - base])
                    at = int(found.end[lo + b - 1]) - base
                rest.append(b"".join([*kept, own[at:]]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(hits, pa.list_(pa.int64())),
                 pa.array([sorted(x) for x in items], pa.list_(pa.string())), pa.array(np.diff(found.row_start), pa.int64()),
                 pa.array(total[found.row_start[1:]] - total[found.row_start[:-1]], pa.int64()), pa.array(rest, pa.string())],
                names=names)
    return run


def _row_offset(column: pa.Array, row: int) -> int:
    """Bytes of text before a row of the column."""
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)
    return int(offsets[column.offset + row]) - int(offsets[column.offset])


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text") -> DataFrame:
    """Words of ``docs`` that lie inside a benchmark passage.

    Words are runs of ASCII letters, digits and any characters beyond ASCII,
    A-Z folded. A passage is a run of ten words of an item, or all words of a
    shorter item; items without words have none. Returns a row per input row:

    - ``row``: all input columns, so that none can clash with the following;
    - ``hits``: word positions where merged passages start and end, in turn;
    - ``items``: ids of the items found, as strings in order, without NULL ids;
    - ``n_words``, ``n_hit``: words of the text and how many lie inside a passage;
    - ``rest``: the text without its passages.

    A NULL text has no words and stays NULL.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    found = docs.select(F.struct("*").alias("row"), F.array().cast("array<long>").alias("hits"),
                        F.array().cast("array<string>").alias("items"))
    schema = T.StructType([*found.schema.fields, *(T.StructField(c, T.LongType()) for c in ("n_words", "n_hit")),
                           T.StructField("rest", T.StringType())])
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        phrases = phrases_of([r["item"] for r in own], [r["text"] for r in own])
        found = found.select("row", "hits", "items").mapInArrow(_search(phrases, schema.names, text_col), schema)
        if block < blocks - 1:
            found = found.checkpoint()
    return found


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text_col``; rows and columns stay as they are."""
    found = find_passages(docs, benchmark, text_col)
    return found.select(*[F.col("rest").cast(f.dataType).alias(f.name) if f.name == text_col
                          else F.col("row").getField(f.name).alias(f.name) for f in docs.schema])


def benchmark_overlap(spark, folder: str) -> DataFrame:
    """For each document how many of its words lie in benchmark passages, and a digest of the items found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
