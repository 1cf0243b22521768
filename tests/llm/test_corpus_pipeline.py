"""The pipeline from documents to packed rows: each stage on documents with further columns, odd rows and no rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

NAMES = ("_key", "_id", "_rows", "row", "id", "score", "label", "source_size", "n_words", "text_key", "tokens")


def through_all_stages(spark, docs, folder):
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept.append((name, docs))
    return dict(kept)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_further_columns_pass_every_stage(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in NAMES:
        docs = docs.withColumn(name, F.lit(1))
    kept = through_all_stages(spark, docs, folder)
    good, distinct, clean, mixed, packed = kept.values()
    for stage in (good, distinct, clean, mixed):
        assert stage.columns == docs.columns and stage.where("_key = 1 AND _id = 1 AND _rows = 1").count() == stage.count()
    assert docs.count() >= good.count() > distinct.count() == clean.count() > 0
    ids = lambda d: {x[0] for x in d.select("doc_id").distinct().collect()}
    assert ids(mixed) <= ids(clean) <= ids(docs) and packed.count() > 0


def test_empty_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    assert all(stage.count() == 0 for stage in through_all_stages(spark, docs, small_dir).values())
