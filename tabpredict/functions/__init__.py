"""Column -> Column helpers; all are built-in Spark expressions, so they stay in whole-stage codegen."""

from tabpredict.functions.scalar import (
    clip,
    flag,
    item_count,
    keyword_flag,
    parse_price,
    recode_ranges,
    safe_log,
    seeded_hash,
    try_ratio,
)

__all__ = ["clip", "flag", "item_count", "keyword_flag", "parse_price", "recode_ranges", "safe_log",
           "seeded_hash", "try_ratio"]
