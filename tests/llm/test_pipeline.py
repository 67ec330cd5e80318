"""The stages in order, over given and over odd documents."""

from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.tables import load


def stages(spark, folder):
    docs = load(spark, folder, "documents")
    yield "documents", docs
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        yield name, docs


def test_stages_keep_columns_and_only_remove(spark, sf_small):
    seen = dict(stages(spark, sf_small))
    counts = {name: docs.count() for name, docs in seen.items()}
    columns = seen["documents"].columns
    assert all(docs.columns == columns for name, docs in seen.items() if name != "source mixing")
    assert counts["documents"] >= counts["toxicity"] > counts["near duplicates"] == counts["benchmark decontamination"] == counts["personal data"]
    assert set(columns) < set(seen["source mixing"].columns) and seen["source mixing"].count() > 0
    assert seen["personal data"].where("text RLIKE '@mail[0-9]+[.]example[.]com'").count() == 0


def test_odd_documents(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_extra_columns_and_rows_without_an_id_come_through(spark, sf_small):
    extra = {c: F.lit("own") for c in ("toxicity", "hits", "items", "n_words", "replaced", "component_id", "kept", "label", "size", "target")}
    whole = load(spark, sf_small, "documents").limit(40)
    unnamed = whole.limit(1).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.lit("Plain words that no other text has, in a row without an id.")})
    docs = corpus_pipeline.stored(whole.unionByName(unnamed).withColumns(extra), "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_small), "stage")
        assert docs.columns == columns + ["copies"] * (name == "source mixing"), name
        assert docs.where(" OR ".join(f"{c} <> 'own'" for c in extra)).count() == 0 < docs.count()
        if name != "source mixing":
            assert docs.where("doc_id IS NULL").count() == 1, name


def test_equal_rows_count_once_and_no_rows_stay_none(spark, sf_small):
    whole = load(spark, sf_small, "documents")
    text = "Plain words that no other text has, in rows that are there twice."
    ids = spark.createDataFrame([(-5,), (-5,), (None,), (None,)], "new_id long")
    twice = whole.limit(1).crossJoin(ids).withColumns({"doc_id": F.col("new_id"), "text": F.lit(text)}).drop("new_id")
    docs = corpus_pipeline.stored(whole.limit(30).unionByName(twice.where("doc_id IS NULL")).unionByName(twice.where("doc_id = -5").withColumn("text", F.lit(text * 3))), "documents")
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf_small)
    assert kept.columns == docs.columns and kept.where("doc_id IS NULL").count() == kept.where("doc_id = -5").count() == 1
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, whole.limit(0), sf_small).count() == 0
