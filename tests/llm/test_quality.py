"""Held-out accuracy of the quality classifier, on given labels and on texts made up for the test."""

import os

from pyspark.sql import functions as F

from cadence.llm import jobs, quality


def test_held_out_accuracy(spark, sf_dir):
    base = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    scored = jobs.document_quality(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("held_out")
    good, right = scored.agg(F.avg("quality"), F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()
    assert right > 0.97 > good


def test_odd_rows(spark, documents):
    texts = ["calm words in a row"] * 30 + ["BUY!! NOW!!"] * 30 + [None, "", "word " * 100_000]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i < 30)) for i in range(60)] + [(None, 1), (7, None), (999, 0)], "doc_id long, quality int")
    scores = [r[0] for r in docs.select(quality.quality_scores(docs, quality.fitted(docs, labels))).collect()]
    assert min(scores[:30]) > 0.5 > max(scores[30:60]) and all(0 <= s <= 1 for s in scores)
    assert quality.good_documents(docs, labels.limit(0)).count() == len(texts)
    assert quality.good_documents(docs.limit(0), labels).count() == 0
    assert quality.good_documents(docs, labels).columns == docs.columns
