"""Documents as token ids packed into rows of fixed length, ready to be trained on.

Every document ends with an end-of-text token. Documents longer than a row are
cut into full rows and a rest; nothing is lost, and each piece names its
document and its place in it. Pieces are packed by best fit in decreasing order:
the longest first, each into the row whose free space is smallest but sufficient.
A segment tree over the possible amounts of free space finds that row in
``log2(length)`` steps.

Packing happens inside each task, over some thousand documents at a time, so it
needs no shuffle and the memory of a task is bounded.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tabpredict.llm.tables import slices

ROW_TOKENS = 2048
DOCUMENTS_AT_ONCE = 2000
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: The pattern by which this vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class FreeSpace:
    """Open rows by free space: a segment tree whose leaves are amounts of space and whose nodes count open rows."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _change(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._change(space, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the smallest space of at least ``need``, and that space."""
        node = need + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._change(space, -1)
        return self.rows[space].pop(), space


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Positions of the pieces in each row; every length must lie between 1 and ``capacity``."""
    free, rows = FreeSpace(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[piece])
        found = free.take(need)
        if found is None:
            rows.append([piece])
            free.add(len(rows) - 1, capacity - need)
        else:
            rows[found[0]].append(piece)
            free.add(found[0], found[1] - need)
    return rows


@lru_cache(maxsize=2)
def _encoding(vocabulary: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _pack(vocabulary: bytes, id_type: pa.DataType, capacity: int):
    schema = pa.schema([("input_ids", pa.binary()), ("position_ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
                        ("doc_ids", pa.list_(id_type)), ("doc_offsets", pa.list_(pa.int64())), ("n_tokens", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(vocabulary)
        end = encoding.n_vocab
        kind = np.uint16 if max(end, capacity) < 1 << 16 else np.uint32
        for batch in slices(batches, DOCUMENTS_AT_ONCE):
            ids, pieces, owner, offset = batch.column(0).to_pylist(), [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = np.array([*encoding.encode_ordinary(text.as_py() or ""), end], kind)
                for at in range(0, len(tokens), capacity):
                    pieces.append(tokens[at: at + capacity])
                    owner.append(ids[row])
                    offset.append(at)
            packed = []
            for members in best_fit_decreasing(np.array([len(x) for x in pieces], np.int64), capacity):
                row, position, bounds = np.full(capacity, end, kind), np.zeros(capacity, kind), [0]
                for k in members:
                    stop = bounds[-1] + len(pieces[k])
                    row[bounds[-1]: stop] = pieces[k]
                    position[bounds[-1]: stop] = np.arange(len(pieces[k]))
                    bounds.append(stop)
                packed.append((row.tobytes(), position.tobytes(), bounds, [owner[k] for k in members],
                               [offset[k] for k in members], bounds[-1]))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*packed), schema)], schema=schema)
    return run


def packed_tokens(docs: DataFrame, vocabulary: str | None = None, capacity: int = ROW_TOKENS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per packed sequence of ``capacity`` tokens.

    - ``input_ids``, ``position_ids``: little-endian integers, ``capacity`` of each, of 16 bits if the vocabulary and
      ``capacity`` fit, else 32. Positions start anew with every piece. What is left of a row holds end-of-text tokens at
      position 0.
    - ``cu_seqlens``: where pieces begin and the last one ends, as attention kernels for packed rows take it.
    - ``doc_ids``, ``doc_offsets``: each piece's document and its first token's place in it.
    - ``n_tokens``: tokens without the filling.

    ``vocabulary`` is a file of token ranks, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR names;
    it is read here and sent along with the tasks. NULL and empty texts are a
    single end-of-text token. Rows that repeat are packed as often as they come. Other columns are ignored.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        ranks = file.read()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType
    return rows.mapInArrow(
        _pack(ranks, to_arrow_type(kind), capacity),
        f"input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<{kind.simpleString()}>, "
        "doc_offsets array<long>, n_tokens int")


def packed_documents(spark, folder: str) -> DataFrame:
    """All documents as packed token rows."""
    return packed_tokens(spark.read.parquet(f"{folder}/documents.parquet"))
