"""From raw documents to packed training rows.

Each stage takes the documents its predecessor kept and returns those it keeps,
with the columns of ``documents``; the last returns packed token rows. Between
stages the documents are written as Parquet and read again, so a stage starts
from stored data and a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabpredict.llm.decontamination import remove_passages
from tabpredict.llm.mixing import alternating_weights, mixed_documents
from tabpredict.llm.near_duplicates import drop_near_duplicates
from tabpredict.llm.packing import packed_tokens
from tabpredict.llm.quality import keep_good
from tabpredict.llm.tables import use_small_batches
from tabpredict.session import remove_scratch, scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    use_small_batches(spark)
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; ``n_chars`` follows the text."""
    use_small_batches(spark)
    cleaned = remove_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, shuffled."""
    return mixed_documents(docs, alternating_weights(docs))


def token_rows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as packed rows of token ids."""
    use_small_batches(spark)
    return packed_tokens(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("source mix", mixed_sources),
    ("token rows", token_rows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; the packed rows stay below the checkpoint folder."""
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for _, stage in STAGES:
        folder = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if before:
            remove_scratch(spark, before)
        before = folder
    return docs
