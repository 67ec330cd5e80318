"""Held-out accuracy on labelled documents, and odd rows."""

import os

from pyspark.sql import functions as F

from tallyspark.llm import toxicity
from tallyspark.tables import load


def test_held_out_accuracy(spark, sf_mid):
    folder = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    scores = toxicity.score_toxicity_job(spark, folder)
    tested = scores.where("held_out").join(load(spark, folder, "labels"), "doc_id").select("toxic", "predicted", "score").collect()
    right = sum(r.toxic == r.predicted for r in tested) / len(tested)
    caught = [r.predicted for r in tested if r.toxic]
    assert len(tested) > 500 and right >= 0.97 and sum(caught) >= 0.8 * len(caught), (right, caught)
    assert scores.count() == load(spark, folder, "documents").count()


def test_odd_rows(spark, make_docs):
    docs = make_docs([(1, None), (2, ""), (3, "a" * 100_000), (None, "idiot"), (4, "fine"), (4, "fine")])
    labels = spark.createDataFrame([(1, 0), (3, 1), (9, 1), (None, 1), (2, None)], "doc_id long, toxic int")
    for known in (labels, labels.where("toxic = 1"), labels.where("false")):
        scored = toxicity.learn_toxicity(docs, known).score(docs.withColumn("score", F.lit("x"))).collect()
        assert len(scored) == 6 and all(0 <= r.score <= 1 for r in scored)
        assert scored[0].score == scored[1].score
