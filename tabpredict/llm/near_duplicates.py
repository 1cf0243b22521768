"""Near-duplicate documents: one-permutation MinHash, banded buckets, star-shaped candidates, exact confirmation.

A document's set holds its distinct five-word shingles. One hash of every
shingle fills a signature: the shingle's upper bits choose a bin and each bin
keeps its smallest value; empty bins copy a full one chosen by a fixed random
sequence (optimal densification). Runs of bins form band keys, and documents
that share a key form a bucket.

A bucket of ``m`` texts gives ``m - 1`` candidates, not ``m * (m - 1) / 2``:
every member is paired with the member that shares most buckets with others.
Candidates are confirmed on the full sets. Where a bucket still holds several
components, its other members are compared with each other in blocks of bounded
size, so that no link depends on the choice of the centre. Such a comparison
returns only links that join two components.

Documents with equal sets are one text throughout, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabpredict.llm.components import components
from tabpredict.llm.tables import broadcast_if_small, slices
from tabpredict.llm.words import NON_BLANK, find_words, mix, shingles

SHINGLE_WORDS = 5
#: Bands of a signature and bins in each. From 85 percent on the longer bands miss 3 links in a million at most, but at 80 percent 6 in 10,000.
BANDS, BANDS_FROM_85 = (48, 6), (40, 8)
BLOCK_TEXTS = 1000
_ROWS = 500


def _distinct_sorted(hashes: np.ndarray) -> np.ndarray:
    ordered = np.sort(hashes)
    return ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])] if len(ordered) else ordered


def _text_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each row."""
    hashes, start = shingles(find_words(column, NON_BLANK), SHINGLE_WORDS)
    for row in range(len(column)):
        yield _distinct_sorted(hashes[start[row]: start[row + 1]])


def _identity(own: np.ndarray) -> int:
    """One 64-bit number for a set; two different sets share it once in some 10^19 pairs."""
    return int(mix(np.array([own.sum(dtype=np.uint64) + np.uint64(len(own))]))[0].astype(np.int64))


def signatures(sets: list[np.ndarray], bins: int) -> np.ndarray:
    """One row of ``bins`` minimum hashes for each set; no set may be empty."""
    values = np.zeros((len(sets), bins), np.uint64)
    full = np.zeros((len(sets), bins), bool)
    for row, own in enumerate(sets):
        bin_of = ((own >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], bin_of[1:] != bin_of[:-1]]))
        values[row, bin_of[first]] = own[first]
        full[row, bin_of[first]] = True
    rows, empty = np.nonzero(~full)
    attempt = 0
    while len(rows):
        attempt += 1
        donor = (mix((empty + bins * attempt).astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
        found = full[rows, donor]
        values[rows[found], empty[found]] = values[rows[found], donor[found]]
        rows, empty = rows[~found], empty[~found]
    return values


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each band of each signature; equal bins in the same band give equal keys."""
    rows, bins = signature.shape
    parts = signature.reshape(rows, bands, bins // bands)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (rows, bands)).copy()
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.astype(np.int64)


def _sign(bands: int, bins: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _ROWS):
            sets = list(_text_sets(batch.column(2)))
            rows = [i for i, own in enumerate(sets) if len(own)]
            keys: list[np.ndarray | None] = [None] * len(sets)
            if rows:
                for i, own in zip(rows, band_keys(signatures([sets[i] for i in rows], bands * bins), bands)):
                    keys[i] = own
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in sets], pa.int64()),
                 pa.array([_identity(x) if len(x) else None for x in sets], pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))],
                names=["id", "text_key", "n_shingles", "node", "bands"])
    return run


def _collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, _ROWS):
        found = {_identity(own): own.tobytes() for own in _text_sets(batch.column(0)) if len(own)}
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())],
                                         names=["node", "shingles"])


def _similar(common: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (sizes - common)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                one = np.frombuffer(left.as_buffer(), np.uint64)
                two = np.frombuffer(right.as_buffer(), np.uint64)
                at = np.searchsorted(one, two)
                common = int((one[np.minimum(at, len(one) - 1)] == two).sum())
                keep.append(bool(_similar(np.int64(common), np.int64(len(one) + len(two)), percent)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep))
    return run


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first position it is connected to by sets of at least ``percent`` similarity."""
    n = len(sets)
    sizes = np.array([len(x) for x in sets], np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, item, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[item] > 1
    owner, item = owner[shared], item[shared]
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    columns = np.cumsum(np.concatenate([[0], item[1:] != item[:-1]])) if len(item) else item
    common = np.zeros((n, n), np.float32)
    step = 4096
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, step):
        lo, hi = np.searchsorted(columns, [start, start + step])
        holds = np.zeros((n, step), np.float32)
        holds[owner[lo:hi], columns[lo:hi] - start] = 1
        common += holds @ holds.T
    linked = _similar(common.astype(np.int64), sizes[:, None] + sizes[None, :], percent)
    label = np.full(n, -1)
    for first in range(n):
        if label[first] < 0:
            label[first] = first
            front = np.array([first])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (label < 0))
                label[front] = first
    return label


def _joined(percent: int):
    """Links between components that similar texts of a block connect, each to the smallest one of its group."""
    def run(table: pa.Table) -> pa.Table:
        component = table["component"].to_numpy()
        known, at = np.unique(component, return_inverse=True)
        if len(known) == 1:
            return pa.table({"a": component[:0], "b": component[:0]})
        label = linked_rows([np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]], percent)
        lowest, before = np.arange(len(known)), None
        while before is None or (before != lowest).any():
            before = lowest.copy()
            of_group = np.full(len(label), len(known))
            np.minimum.at(of_group, label, lowest[at])
            np.minimum.at(lowest, at, of_group[label])
        moved = np.flatnonzero(lowest != np.arange(len(known)))
        return pa.table({"a": known[lowest[moved]], "b": known[moved]})
    return run


def _open_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``(bucket, node, component)`` of the buckets whose texts still lie in more than one component."""
    placed = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(split.where("low <> high").select("bucket"), "bucket").select("bucket", "node", "component")


def _comparable(still_open: DataFrame) -> DataFrame:
    """``(node, component, meeting)``: texts that share open buckets, directly or in steps, have the same ``meeting``.

    Whole components are tied to the one of each bucket that is in most buckets, so a
    large group of near copies needs few links, however many buckets it fills.
    """
    present = still_open.select("bucket", "component").distinct().checkpoint()
    often = present.groupBy("component").agg(F.count(F.lit(1)).alias("buckets"))
    hub = present.join(often, "component").groupBy("bucket").agg(F.max(F.struct("buckets", "component")).alias("hub"))
    links = present.join(hub, "bucket").select(F.col("hub.component").alias("a"), F.col("component").alias("b")).where("a <> b").distinct()
    meetings = components(links).select(F.col("node").alias("component"), F.col("component").alias("meeting"))
    return still_open.select("node", "component").distinct().join(meetings, "component")


def _further_links(still_open: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between components that the stars left apart although some of their texts are similar.

    Texts are compared within blocks first and then, with the components this
    leaves, between blocks. A comparison only returns what joins two components,
    so links stay fewer than texts in the first step and rare in the second.
    """
    texts = _comparable(still_open)
    blocks = texts.groupBy("meeting").agg(F.ceil(F.count(F.lit(1)) * 2 / BLOCK_TEXTS).alias("blocks"))
    texts = texts.join(blocks, "meeting").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks"))).checkpoint()
    kind = "a long, b long"
    within = texts.join(sets, "node").groupBy("meeting", "own").applyInArrow(_joined(percent), kind).checkpoint()

    merged = components(within).select(F.col("node").alias("component"), F.col("component").alias("lowest"))
    across = (texts.where("blocks > 1").join(merged, "component", "left").withColumn("component", F.coalesce("lowest", "component"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("own <> other")
              .select("meeting", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "node", "component"))
    between = across.join(sets, "node").groupBy("meeting", "one", "two").applyInArrow(_joined(percent), kind)
    return within.union(between)


def _grouped(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    """``(id, text_key, n_shingles, component)`` for each row; ``component`` is NULL for a text without words."""
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                        F.col(text_col).cast("string").alias("text"))
    id_type = keyed.schema["id"].dataType.simpleString()
    signed = keyed.mapInArrow(
        _sign(*(BANDS_FROM_85 if percent >= 85 else BANDS)), f"id {id_type}, text_key long, n_shingles long, node long, bands array<long>").checkpoint()

    in_bands = signed.where("node IS NOT NULL").select("node", "n_shingles", F.explode("bands").alias("bucket")).distinct()
    crowded = in_bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    members = in_bands.join(crowded, "bucket").checkpoint()
    weight = members.groupBy("node").agg(F.sum("texts").alias("weight"))
    weighted = members.join(weight, "node")
    centre = weighted.groupBy("bucket").agg(F.max(F.struct("weight", "node", "n_shingles")).alias("centre")).select(
        "bucket", F.col("centre.node").alias("a"), F.col("centre.n_shingles").alias("size"))
    pairs = (members.join(centre, "bucket").where("node <> a")
             .where(f"100 * least(size, n_shingles) >= {percent} * greatest(size, n_shingles)")
             .select("a", F.col("node").alias("b")).distinct().checkpoint())

    wanted = members.select("node").distinct().join(
        signed.groupBy("node").agg(F.min("text_key").alias("text_key")), "node").select("text_key").checkpoint()
    sets = (keyed.join(broadcast_if_small(wanted), "text_key", "left_semi").select("text")
            .mapInArrow(_collect_sets, "node long, shingles binary").dropDuplicates(["node"]).checkpoint())
    stars = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
             .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
             .select("a", "b", "left", "right").mapInArrow(_confirm(percent), "a long, b long").checkpoint())
    labels = components(stars)

    others = members.join(centre, "bucket").where("node <> a").select("bucket", "node")
    merged = components(_further_links(_open_members(others, labels).checkpoint(), sets, percent))
    lowest = merged.select(F.col("node").alias("component"), F.col("component").alias("lowest"))
    labels = (labels.join(lowest, "component", "left").select("node", F.coalesce("lowest", "component").alias("component"))
              .union(merged.join(labels, "node", "left_anti")))

    return signed.join(labels, "node", "left").select(
        "id", "text_key", "n_shingles", F.coalesce("component", "node").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100, directly or in steps.

    Returns a row per input row: ``id_col``, ``text_key`` (64-bit hash of the
    text), ``n_shingles``, ``component_id`` (the smallest id in the group) and
    ``kept`` (whether the row's id is that one). Words are runs of non-blank
    characters, A-Z folded. A text of fewer than five words is one shingle; a
    NULL or blank text has none and forms a group of its own. Repeated rows are
    in one group and share ``kept``. Rows without an id take their group's id
    and are kept only if no member has one. Other columns are ignored.

    Of links at exactly 80 percent about 1 in 2 million shares no bucket and is missed, and fewer above.
    """
    grouped = _grouped(docs, id_col, text_col, percent)
    smallest = (grouped.where("component IS NOT NULL").groupBy("component")
                .agg(F.min("id").alias("smallest"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows"))
    return grouped.join(smallest, "component", "left").select(
        F.col("id").alias(id_col), "text_key", "n_shingles", F.coalesce("smallest", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("smallest", "id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest id; all columns stay.

    Rows without an id come last; of several texts with the smallest id, or without any, that with the smallest hash stays.
    Of rows that repeat both id and text one stays.
    """
    grouped = _grouped(docs, id_col, text_col, percent)
    first = (grouped.where("component IS NOT NULL").groupBy("component")
             .agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("first"), F.count(F.lit(1)).alias("rows"))
             .where("rows > 1").select("component", F.col("first.id").alias("first_id"), F.col("first.text_key").alias("first_key")))
    stays = F.col("first_key").isNull() | (F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("first_key")))
    groups = grouped.join(first, "component", "left").select(F.col("id").alias("group_id"), F.col("text_key").alias("group_key"), stays.alias("kept"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"))
    same = F.col("id").eqNullSafe(F.col("group_id")) & (F.col("text_key") == F.col("group_key"))
    dropped = groups.where("NOT kept").select("group_id", "group_key").distinct().checkpoint()
    left = rows.join(broadcast_if_small(dropped), same, "left_anti")
    repeated = (groups.where("kept").groupBy("group_id", "group_key")
                .agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows").checkpoint())
    if repeated.isEmpty():
        return left.select("row.*")
    once = left.join(broadcast_if_small(repeated), same, "left_semi").dropDuplicates(["id", "text_key"])
    return left.join(broadcast_if_small(repeated), same, "left_anti").union(once).select("row.*")


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Groups of documents with 85 percent similarity: size of each shingle set, group id and whether the row stays."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85).drop("text_key")
