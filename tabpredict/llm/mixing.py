"""Mixing sources to target weights: exact quotas of document blocks, dealt to output shards by a splitting tree.

Documents of a source fall into blocks by hash. A source's quota is the number
of blocks whose words reach its target: whole passes over all blocks, then
blocks in a random but repeatable order, the last of which gives single documents.

The quotas of all sources are then halved again and again until there is one
vector of quotas per shard. Each half is a draw without replacement from what
its parent holds (a multivariate hypergeometric draw), so every shard is a fair
sample of the mix while the sums stay exact. A shard takes the next blocks of each
source's order, so no draw of a block is used twice, and shuffles its documents.

Everything is built from DataFrame functions and repeatable hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabpredict.llm.tables import broadcast_if_small

#: Mixed size as a share of all words, and the most often a document may be repeated.
MIX_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_DOCUMENTS = 1000
#: Input documents for each output shard, about.
SHARD_DOCUMENTS = 4000
WORD = r"[^\x20\x09-\x0D]+"

#: Splits the quotas of one node: each of its blocks goes left with probability (places left) / (blocks left).
HALF = """
aggregate(sequence(0, size(quota) - 1),
  named_struct('need', total div 2, 'left', total, 'taken', cast(array() as array<long>)),
  (outer_sum, i) -> aggregate(
    if(quota[i] > 0, sequence(cast(1 as long), quota[i]), cast(array() as array<long>)),
    named_struct('need', outer_sum.need, 'left', outer_sum.left, 'taken', outer_sum.taken, 'own', cast(0 as long)),
    (s, j) -> if(pmod(xxhash64({seed}, node, i, j), 1048576) / 1048576D * s.left < s.need,
      named_struct('need', s.need - 1, 'left', s.left - 1, 'taken', s.taken, 'own', s.own + 1),
      named_struct('need', s.need, 'left', s.left - 1, 'taken', s.taken, 'own', s.own)),
    s -> named_struct('need', s.need, 'left', s.left, 'taken', array_append(s.taken, s.own))),
  s -> s.taken)
"""


def source_targets(sources: DataFrame, share: float = MIX_SHARE, most: float = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to ``sources(source, weight, source_size)``: words by weight, at most ``most`` times the size.

    What sources above their limit cannot take is shared among the others by
    weight. In order of limit per weight, the level up to which the open sources are
    filled rises as long as sources hit their limit, so its highest value is the
    final one. The table has a row per source.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(float(most))
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * F.lit(float(share)) - before) / weights_left
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(limit, F.col("level") * F.col("weight"))).drop("level"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """``(shard, quota)``: the array ``quota`` of the one row of ``quotas`` split among a power of two of shards."""
    nodes = quotas.select(F.lit(1).cast("long").alias("node"), "quota")
    for _ in range(int(math.log2(shards))):
        nodes = (nodes.withColumn("total", F.aggregate("quota", F.lit(0).cast("long"), lambda a, x: a + x))
                 .withColumn("half", F.expr(HALF.format(seed=seed)))
                 .withColumn("side", F.explode(F.array(F.lit(0), F.lit(1))))
                 .select((F.col("node") * 2 + F.col("side")).alias("node"),
                         F.when(F.col("side") == 0, F.col("half"))
                         .otherwise(F.zip_with("quota", "half", lambda q, h: q - h)).alias("quota")))
    return nodes.select((F.col("node") - shards).alias("shard"), "quota")


def shard_count(documents: int) -> int:
    """The power of two that gives shards of at most SHARD_DOCUMENTS input documents."""
    return 1 << math.ceil(math.log2(max(documents / SHARD_DOCUMENTS, 1)))


def mixing_plan(docs: DataFrame, weights: DataFrame, share: float = MIX_SHARE, shards: int | None = None, seed: int = 17,
                source_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide how often each document is taken and into which shards.

    ``weights(source, weight)`` has a positive weight for each source, a NULL source
    included; sources it lacks are not taken. ``shards`` is a power of two, by default as many as ``shard_count`` gives. Returns a row per input row: ``row`` (all
    columns but the text), ``key`` (hash of id and text), ``size`` in words, ``source_size``, ``target`` of the source,
    ``taken`` (words taken, repeats counted) and ``shards`` (the shard of each copy). Rows that repeat id and text
    share their fate. A NULL text has no words; texts without words are taken as often as their block.
    The words taken miss a source's target by less than one short document.
    """
    kept = [F.col(c) for c in docs.columns if c != text_col]
    documents = docs.count()
    blocks_each = max(1, math.ceil(documents / BLOCK_DOCUMENTS))
    rows = docs.select(
        F.struct(*kept).alias("row"), F.col(source_col).cast("string").alias("source"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("key"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(blocks_each))).checkpoint()
    blocks = rows.groupBy("source", "block").agg(F.sum("size").alias("words")).checkpoint()

    named = weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight"))
    sources = (blocks.groupBy("source").agg(F.sum("words").alias("source_size"), F.count(F.lit(1)).alias("blocks"))
               .join(named, F.col("source").eqNullSafe(F.col("named"))).drop("named"))
    sources = (source_targets(sources, share)
               .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size"))).checkpoint())

    order = Window.partitionBy("source").orderBy(F.xxhash64("block", "source", F.lit(seed + 1)), "block")
    of_source = sources.select(F.col("source").alias("named"), "passes", "rest", "blocks")
    ordered = (blocks.join(of_source, F.col("source").eqNullSafe(F.col("named"))).drop("named")
               .withColumn("place", F.row_number().over(order) - 1)
               .withColumn("room", F.col("rest") - F.sum("words").over(order) + F.col("words"))
               .withColumn("extra", (F.col("room") > 0).cast("long"))
               .withColumn("partly", (F.col("room") > 0) & (F.col("room") < F.col("words"))).checkpoint())

    cut = ordered.where("partly").select(F.col("source").alias("named"), F.col("block").alias("of"), "room")
    fits = F.aggregate(
        F.array_sort(F.collect_list(F.struct(F.xxhash64("key", F.lit(seed + 2)).alias("order"), "key", "size"))),
        F.struct(F.first("room").cast("long").alias("room"), F.array().cast("array<long>").alias("keys")),
        lambda s, x: F.when(x["size"] <= s["room"], F.struct((s["room"] - x["size"]).alias("room"),
                                                            F.array_append(s["keys"], x["key"]).alias("keys"))).otherwise(s),
        lambda s: s["keys"])
    chosen = (rows.join(broadcast_if_small(cut), F.col("source").eqNullSafe(F.col("named")) & (F.col("block") == F.col("of")))
              .groupBy("named", "of", "key").agg(F.sum("size").alias("size"), F.first("room").alias("room"))
              .groupBy("named", "of").agg(fits.alias("chosen")))

    quota = ordered.groupBy("source").agg((F.first("passes") * F.first("blocks") + F.sum("extra")).cast("long").alias("quota"))
    listed = quota.agg(F.array_sort(F.collect_list(F.struct(F.xxhash64("source").alias("order"), "source", "quota"))).alias("all"))
    spread = split_quotas(listed.select(F.col("all.quota").alias("quota")), shards or shard_count(documents), seed + 3)
    names = listed.select(F.posexplode("all").alias("at", "own")).select("at", F.col("own.source").alias("named"))
    each = spread.select("shard", F.posexplode("quota").alias("at", "blocks")).where("blocks > 0")
    end = F.sum("blocks").over(Window.partitionBy("at").orderBy("shard"))
    dealt = (each.withColumn("end", end).withColumn("draw", F.explode(F.sequence(F.col("end") - F.col("blocks"), F.col("end") - 1)))
             .join(names, "at").select("named", F.col("draw").alias("dealt"), "shard"))
    draws = ordered.where("passes + extra > 0").select(
        "source", "block", "partly", "passes", F.explode(F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("passes") + F.col("extra") - 1),
            lambda p: p * F.col("blocks") + F.col("place"))).alias("draw"))
    placed = (draws.join(dealt, F.col("source").eqNullSafe(F.col("named")) & (F.col("draw") == F.col("dealt")))
              .groupBy("source", "block").agg(F.first("partly").alias("partly"), F.first("passes").alias("passes"),
                                              F.transform(F.array_sort(F.collect_list(F.struct("draw", "shard"))),
                                                          lambda x: x["shard"]).alias("into")))
    decided = placed.join(chosen, F.col("source").eqNullSafe(F.col("named")) & (F.col("block") == F.col("of")), "left").select(
        F.col("source").alias("named"), F.col("block").alias("of"), "partly", "passes", "into", "chosen").checkpoint()

    found = (rows.join(broadcast_if_small(decided, 100_000), F.col("source").eqNullSafe(F.col("named")) & (F.col("block") == F.col("of")), "left")
             .drop("named", "of")
             .join(broadcast_if_small(sources.select(F.col("source").alias("named"), "source_size", "target")),
                   F.col("source").eqNullSafe(F.col("named")), "left"))
    left_out = F.col("partly") & ~F.array_contains("chosen", F.col("key"))
    into = F.when(left_out, F.slice("into", F.lit(1), F.col("passes").cast("int"))).otherwise(F.col("into"))
    return (found.withColumn("shards", F.coalesce(into, F.array().cast("array<long>")))
            .select("row", "key", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards"))


def alternating_weights(docs: DataFrame, source_col: str = "source", cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """``(source, weight)``: the weights of ``cycle`` in turn, for sources in code point order with NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (docs.select(F.col(source_col).cast("string").alias("source")).distinct()
            .withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))))


def mixed_documents(docs: DataFrame, weights: DataFrame, shards: int | None = None, id_col: str = "doc_id",
                    text_col: str = "text", seed: int = 17) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is taken, shard by shard and shuffled within each."""
    shards = shards or shard_count(docs.count())
    plan = mixing_plan(docs, weights, shards=shards, id_col=id_col, text_col=text_col, seed=seed)
    copies = (plan.where(F.size("shards") > 0).select(F.col(f"row.{id_col}").alias("_id"), F.col("key").alias("_key"), "shards")
              .dropDuplicates(["_key"]))
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    return (docs.select(F.struct("*").alias("row"), key.alias("_own")).join(copies, F.col("_own") == F.col("_key"))
            .select("row", "_key", F.posexplode("shards").alias("_copy", "_shard"))
            .repartition(shards, "_shard").sortWithinPartitions("_shard", F.xxhash64("_key", "_copy", F.lit(seed)))
            .select("row.*"))


def source_mix(spark, folder: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mixing_plan(docs, alternating_weights(docs)).select(
        "row.doc_id", "size", "source_size", "target", "taken", "shards")
