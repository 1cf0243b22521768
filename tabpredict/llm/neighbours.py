"""Approximate nearest neighbours by cosine: a forest of random-projection trees, then exact ranking of leaf members.

A tree halves the vectors again and again by the median along the line between
two random members, which gives leaves of equal size. For each query, one
priority queue over all trees yields the leaves in order of how little they
would have to be widened to hold it. How many leaves are searched is measured on
the sample the trees are fitted on: as many as hold the wanted share of the true
neighbours there. Evenly spread vectors need many leaves, clustered ones few.

Every vector is in a leaf of every tree. Equal vectors are one entry with their
smallest ids, so a vector that repeats without end adds nothing to a leaf.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabpredict.llm.tables import slices

#: Vectors with the smallest hashes, on which the trees are fitted and recall is measured.
SAMPLE_VECTORS = 1 << 16
TREES = 4
LEAF_VECTORS = 2000
TARGET_RECALL = 0.97
TEST_QUERIES = 300
#: A leaf's vectors and its queries are compared in parts of about this size.
PART_ROWS = 20_000


class Forest(NamedTuple):
    """Split directions and offsets by tree and node, in breadth-first order, and the number of leaves to search."""

    direction: np.ndarray
    offset: np.ndarray
    depth: int
    searched: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over the whole forest."""
        found = np.zeros((len(vectors), len(self.direction)), np.int64)
        for tree in range(len(self.direction)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                side = np.einsum("nd,nd->n", vectors, self.direction[tree, node]) > self.offset[tree, node]
                node = 2 * node + 1 + side
            found[:, tree] = node - (1 << self.depth) + 1 + (tree << self.depth)
        return found

    def nearest_leaves(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves of all trees by the largest margin that keeps the query out of them."""
        inner, found = (1 << self.depth) - 1, []
        margin = (self.direction @ query - self.offset).tolist() if inner else [[]] * len(self.direction)
        queue = [(0.0, tree, 0) for tree in range(len(self.direction))]
        while queue and len(found) < most:
            width, tree, node = heapq.heappop(queue)
            while node < inner:
                side = margin[tree][node]
                heapq.heappush(queue, (max(width, abs(side)), tree, 2 * node + (1 if side > 0 else 2)))
                node = 2 * node + (2 if side > 0 else 1)
            found.append(node - inner + (tree << self.depth))
        return found


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_forest(sample: np.ndarray, rows: int, k: int, seed: int = 11) -> Forest:
    """Trees over unit vectors of ``sample``, deep enough for ``rows`` vectors in all."""
    draw = np.random.default_rng(seed)
    depth = max(0, min(math.ceil(math.log2(max(rows, 1) / LEAF_VECTORS)), int(math.log2(max(len(sample), 1) / 32))))
    inner = (1 << depth) - 1
    direction, offset = np.zeros((TREES, inner, sample.shape[1])), np.zeros((TREES, inner))
    for tree in range(TREES):
        members = [np.arange(len(sample))]
        for node in range(inner):
            own = members[node]
            one, two = sample[draw.choice(own, 2, replace=False)]
            along = sample[own] @ (one - two)
            length = np.linalg.norm(one - two)
            direction[tree, node], offset[tree, node] = (one - two) / length, np.median(along) / length
            side = sample[own] @ direction[tree, node] > offset[tree, node]
            if min(side.sum(), (~side).sum()) < 2:
                side = np.arange(len(own)) % 2 > 0
            members += [own[~side], own[side]]
    forest = Forest(direction, offset, depth, TREES << depth)
    if not inner:
        return forest._replace(direction=direction[:1], offset=offset[:1], searched=1)
    leaf = forest.leaves(sample)
    needed = []
    for query in draw.choice(len(sample), min(TEST_QUERIES, len(sample)), replace=False):
        near = sample @ sample[query]
        near[query] = -2
        place = np.empty(TREES << depth, np.int64)
        place[forest.nearest_leaves(sample[query], len(place))] = np.arange(len(place))
        needed.append(place[leaf[np.argpartition(-near, k)[:k]]].min(axis=1))
    return forest._replace(searched=int(np.quantile(np.concatenate(needed), TARGET_RECALL)) + 1)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _place(forest: Forest, as_queries: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            if batch.num_rows:
                unit = _unit(_matrix(batch.column(1)))
                leaf = ([forest.nearest_leaves(x, forest.searched) for x in unit] if as_queries else forest.leaves(unit).tolist())
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(leaf, pa.list_(pa.int64()))],
                                                 names=[batch.schema.names[0], "vector", "leaves"])
    return run


def _rank(k: int):
    def run(entries: pa.Table, queries: pa.Table) -> pa.Table:
        query_key, entry, score = [], [], []
        ids = entries["ids"].cast(pa.list_(entries["ids"].type.value_type))
        if entries.num_rows and queries.num_rows:
            vectors, wanted = _matrix(entries["vector"]), _matrix(queries["vector"])
            norms, unit = np.sqrt((vectors * vectors).sum(1)), _unit(vectors)
            keys, take = queries["key"].to_numpy(), min(k, len(vectors))
            for start in range(0, len(wanted), 512):
                own = wanted[start: start + 512]
                best = np.argpartition(-(_unit(own) @ unit.T), take - 1, axis=1)[:, :take]
                exact = (own[:, None, :] * vectors[best]).sum(2) / (np.sqrt((own * own).sum(1))[:, None] * norms[best])
                query_key.append(np.repeat(keys[start: start + 512], take))
                entry.append(best.ravel())
                score.append(exact.ravel())
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return pa.table({"query": pa.array(join(query_key, np.int64), pa.int64()),
                         "ids": ids.take(pa.array(join(entry, np.int64), pa.int64())),
                         "score": pa.array(join(score, np.float64), pa.float64())})
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows found for each row that ``is_query`` selects.

    ``score`` is the cosine in double precision; ties go to the smaller id. Rows
    without an id, and vectors that are NULL, all zero, hold NULL, NaN or infinite
    components, or differ in length from most others, take no part. Repeated rows
    count once. Where there are at most ``k`` other rows, all are returned.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    whole = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = (vectors.where(F.col(id_col).isNotNull() & whole & F.exists(vector_col, lambda x: x != 0))
             .select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asked")))
    common = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    sound = sound.where(F.size("vector") == (common["length"] if common else 0)).distinct().withColumn("key", F.xxhash64("vector"))
    first = Window.partitionBy("key").orderBy("id")
    entries = (sound.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
               .groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("vector").alias("vector")).checkpoint())
    asked = sound.where("asked").select("id", "key", "vector")
    rows = entries.count()
    sample = entries.select("vector").orderBy(F.xxhash64("key"), "key").limit(SAMPLE_VECTORS).toArrow()["vector"]
    forest = fit_forest(_unit(_matrix(sample)) if rows else np.zeros((0, 1)), rows, k)

    placed = "vector array<double>, leaves array<long>"
    in_leaves = entries.select("ids", "vector").mapInArrow(_place(forest, False), f"ids array<{kind}>, {placed}")
    wanted = (asked.dropDuplicates(["key"]).select("key", "vector")
              .mapInArrow(_place(forest, True), f"key long, {placed}").checkpoint())
    leaves = len(forest.direction) << forest.depth
    entry_parts = math.ceil(max(rows * len(forest.direction) / leaves / PART_ROWS, 1))
    query_parts = math.ceil(max(wanted.count() * forest.searched / leaves / PART_ROWS, 1))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    in_leaves = (in_leaves.withColumn("leaf", F.explode("leaves")).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(entry_parts)).cast("int"))
                 .withColumn("share", every(query_parts)).select("leaf", "part", "share", "ids", "vector"))
    wanted = (wanted.withColumn("leaf", F.explode("leaves")).withColumn("share", F.pmod("key", F.lit(query_parts)).cast("int"))
              .withColumn("part", every(entry_parts)).select("leaf", "part", "share", "key", "vector"))
    by = ["leaf", "part", "share"]
    found = (in_leaves.groupBy(*by).cogroup(wanted.groupBy(*by))
             .applyInArrow(_rank(k + 1), f"query long, ids array<{kind}>, score double"))
    best = found.groupBy("query").agg(F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("far"), "ids"))), 1, k + 1)
                                      .alias("near"))
    each = F.flatten(F.transform("near", lambda n: F.transform(n["ids"], lambda i: F.struct(n["far"].alias("far"), i.alias("id")))))
    others = F.slice(F.sort_array(F.filter(each, lambda x: x["id"] != F.col("id"))), 1, k)
    return (asked.select("id", F.col("key").alias("query")).distinct().join(best, "query")
            .select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), (-F.col("hit.far")).alias("score")))


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
