"""Words of whole columns of text, found and hashed with NumPy over the UTF-8 bytes of an Arrow batch.

A batch's texts lie in one byte buffer, so words of all its rows are found in a
few vector operations; no Python object is made per word. Words are runs of the
bytes a table marks as word bytes; A-Z are folded to lower case first, unless
case matters. Bytes of characters beyond ASCII always count as word bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

#: Everything but the blank and the control characters tab to carriage return.
NON_BLANK = np.ones(256, dtype=bool)
NON_BLANK[[9, 10, 11, 12, 13, 32]] = False

#: ASCII letters and digits, and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Words(NamedTuple):
    """Words of a batch in text order: byte bounds in ``data``, a 64-bit hash each, and the first word of each row."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row_start: np.ndarray


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows and the offsets of the rows in them; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))


_STRETCH = 1 << 17
_POWERS, _INVERSE_POWERS = _powers(2 * _STRETCH, _MULTIPLIER), _powers(2 * _STRETCH, _INVERSE)


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words, as differences of one running sum."""
    begin, size = start[0], int(end[-1] - start[0])
    powers, inverse = _POWERS, _INVERSE_POWERS
    if size > len(powers):
        powers, inverse = _powers(size, _MULTIPLIER), _powers(size, _INVERSE)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(codes[data[begin: end[-1]]] * powers[:size], out=sums[1:])
    return mix((sums[end - begin] - sums[start - begin]) * inverse[start - begin] + (end - start).astype(np.uint64))


def find_words(column: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray, fold: bool = True) -> Words:
    """Words of every row, folded to lower case unless ``fold`` is off, and hashed by a polynomial over their bytes."""
    data, offsets = text_bytes(column)
    inside = word_bytes[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    before[cuts] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    hashes = np.empty(len(start), np.uint64)
    codes = _BYTE_CODES[_FOLD] if fold else _BYTE_CODES
    first = 0
    while first < len(start):  # a stretch at a time, as the sums take eight bytes for each byte of text
        last = max(first + 1, int(np.searchsorted(start, start[first] + _STRETCH)))
        hashes[first:last] = _hash_words(data, start[first:last], end[first:last], codes)
        first = last
    return Words(data, start, end, hashes, np.searchsorted(start, offsets))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a row, and the first run of each row.

    A row with fewer words, but not none, has its whole word sequence as one run.
    """
    n = len(words.hash)
    base = np.uint64(0xD6E8FEB86659FD93)
    row_start = words.row_start
    counts = np.diff(row_start)
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    out_start = np.concatenate([[0], np.cumsum(runs)])
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total[: n - k if k else n] += words.hash[k:] * np.uint64(pow(int(base), k + 1, 2**64))
    first = np.repeat(row_start[:-1] - out_start[:-1], runs) + np.arange(out_start[-1])
    hashes = total[first] if n else np.zeros(0, np.uint64)
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        own = words.hash[row_start[row]: row_start[row + 1]]
        coefficients = _powers(len(own) + 1, base)[1:]
        hashes[out_start[row]] = (own * coefficients).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(hashes), out_start
