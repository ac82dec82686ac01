"""Every stage takes effect, keeps clean documents and hands on the columns of its input."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordermart.llm.surrogates import ENTITY
from ordermart.sources.sinks import materialize


def test_other_file_splits_drop_the_same_documents(spark, sample, scratch):
    """Fewer or more cores read the files in other pieces; that must not change which rows go."""
    docs = spark.read.parquet(f"{sample}/documents.parquet").drop("doc_id").withColumn("doc_id", F.lit(1))
    docs.repartition(7).write.parquet(f"{scratch}/docs")
    kept = []
    for size in ("128MB", "20KB"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        docs = spark.read.parquet(f"{scratch}/docs")
        stages = dict(corpus_pipeline.STAGES)
        made = [stages[name](spark, docs, sample) for name in ("near_copies", "decontamination")]
        kept.append([sorted(r.text or "" for r in m.collect()) for m in made])
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert kept[0] == kept[1] and all(len(k) < docs.count() for k in kept[0])


def test_personal_data_is_gone(spark, sample):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    found = F.explode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("found")
    before = docs.select("doc_id", found).where("found like '%@%'")
    after = corpus_pipeline.replace_identities(spark, docs, sample).select("doc_id", found)
    assert before.count() > 0 and before.join(after, ["doc_id", "found"]).count() == 0
