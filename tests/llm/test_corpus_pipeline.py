"""The corpus pipeline from raw documents to sequences."""

import os

import corpus_pipeline
from cadence.llm import decontaminate


def test_stages_take_effect(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, odd_dir).checkpoint()
        assert after.columns == docs.columns and 0 < after.count() <= before.count(), name
        assert after.exceptAll(before).count() + before.exceptAll(after).count() > 0, name
        before = after
    assert decontaminate.leaks(before, spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet"))).count() == 0
    packed = corpus_pipeline.pack(spark, before, odd_dir)
    assert packed.where("piece = 0").count() == before.count()
