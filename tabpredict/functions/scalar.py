"""Scalar column functions with explicit NULL, zero and infinity policies.

Spark runs with ANSI semantics: a division by zero raises and a bad cast
raises, and ``greatest``/``least`` skip NULLs. The helpers here state the
intended behaviour instead: NULL stays NULL unless a rule says otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag(cond: Column) -> Column:
    """Three-valued 0/1 flag: NULL when the condition is unknown."""
    return cond.cast("int")


def clip(col: ColumnOrName, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip to [lo, hi]; NULL stays NULL (unlike ``greatest``/``least``)."""
    c = _c(col)
    out = c
    if hi is not None:
        out = F.when(c > hi, F.lit(hi)).otherwise(out)
    if lo is not None:
        out = F.when(c < lo, F.lit(lo)).otherwise(out)
    return out


def parse_price(col: ColumnOrName) -> Column:
    """Currency text to a number: keep digits and dots only, then cast.

    ``$1,250.00`` gives 1250; a minus sign is dropped; blank, NULL and
    unparsable text (``1.2.3``) give NULL.
    """
    cleaned = F.regexp_replace(_c(col), r"[^0-9.]", "")
    return cleaned.try_cast("double")


def safe_log(col: ColumnOrName, scale: float = 1.0, negative_to: float | None = 1.0) -> Column:
    """``ln(x / scale)`` for positive x, 0 for x = 0, NULL for NULL.

    Negative values are first replaced by ``negative_to`` (when given).
    """
    c = _c(col)
    if negative_to is not None:
        c = F.when(c < 0, F.lit(float(negative_to))).otherwise(c)
    return F.when(c > 0, F.log(c / F.lit(float(scale)))).when(c == 0, F.lit(0.0))


def try_ratio(num: ColumnOrName, den: ColumnOrName, on_zero: str = "null") -> Column:
    """Ratio with a policy for a zero denominator.

    ``'zero'``: 0 whenever the denominator is 0; ``'inf'``: +/-infinity by the
    sign of the numerator, NULL for 0/0 or a NULL numerator; ``'null'``: NULL.
    """
    n, d = _c(num), _c(den)
    ratio = F.try_divide(n.cast("double"), d.cast("double"))
    if on_zero == "zero":
        return F.when(d == 0, F.lit(0.0)).otherwise(ratio)
    if on_zero == "inf":
        return (F.when((d == 0) & (n > 0), F.lit(float("inf")))
                .when((d == 0) & (n < 0), F.lit(float("-inf")))
                .when(d == 0, F.lit(None).cast("double"))
                .otherwise(ratio))
    if on_zero == "null":
        return ratio
    raise ValueError(f"unknown on_zero policy {on_zero!r}")


def recode_ranges(col: ColumnOrName, rules: Sequence[tuple[str, float, float | None, int]],
                  null_value: int | None = None) -> Column:
    """Rewrite code ranges; each rule applies to the result of the previous one.

    A rule is ``(op, a, b, new)`` with op ``'gt'`` (x > a), ``'lt'`` (x < a),
    ``'between_open'`` (a < x < b) or ``'eq'`` (x = a).
    """
    out = _c(col)
    for op, a, b, new in rules:
        if op == "gt":
            cond = out > a
        elif op == "lt":
            cond = out < a
        elif op == "between_open":
            cond = (out > a) & (out < b)
        elif op == "eq":
            cond = out == a
        else:
            raise ValueError(f"unknown rule {op!r}")
        out = F.when(cond, F.lit(new)).otherwise(out)
    if null_value is not None:
        out = F.coalesce(out, F.lit(null_value))
    return out


def keyword_flag(col: ColumnOrName, pattern: str) -> Column:
    """1 if the text contains ``pattern`` case-insensitively (also inside words); NULL text gives 0."""
    return F.coalesce(F.lower(_c(col)).contains(pattern.lower()), F.lit(False)).cast("int")


def item_count(col: ColumnOrName, sep: str = ",") -> Column:
    """Separators plus one: an empty list counts 1 and quoted separators count too."""
    c = _c(col)
    return (F.length(c) - F.length(F.regexp_replace(c, re.escape(sep), "")) + 1).cast("int")


def seeded_hash(seed: int, *cols: ColumnOrName) -> Column:
    """A 64-bit hash of the key under a seed; depends on nothing but the key and seed.

    It replaces a random number generator: samples drawn by ranking on it are
    the same under any partitioning or row order.
    """
    return F.xxhash64(F.lit(int(seed)), *[_c(c) for c in cols])
