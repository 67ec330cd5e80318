"""From raw documents to a training mix.

Each stage takes all documents that the one before kept, as written Parquet, and its
decisions take effect there: `run` applies them in order to the table `documents`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.decontamination import find_benchmark_passages, without_words
from tallyspark.llm.near_duplicates import near_duplicates
from tallyspark.llm.source_mixing import mix_sources
from tallyspark.llm.storage import stored
from tallyspark.llm.surrogates import replace_personal_data, session_key
from tallyspark.llm.toxicity import learn_toxicity
from tallyspark.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likelier harmless than toxic, as the labelled ones among them tell."""
    model = learn_toxicity(docs, load(spark, sf_dir, "labels"))
    return _apart(docs, lambda own: model.score(own, "toxicity").where("toxicity < 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies, and one of rows equal in id and text."""
    docs = _once(docs)
    return docs.join(near_duplicates(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; other words stay as they are.

    The marks are written first: marking and cutting in one task would keep two Python
    workers for each core.
    """
    benchmark = load(spark, sf_dir, "benchmark")
    return _counted(_apart(docs, lambda own: without_words(stored(find_benchmark_passages(own, benchmark), "benchmark-passages"))))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    key = session_key(spark)
    return _counted(_apart(docs, lambda own: replace_personal_data(own, key)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, and how many copies of each (in place of a column `copies`)."""
    taken = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("taken_copies"))
    own = docs.drop("copies", "taken_id", "taken_copies")
    return own.join(taken, F.col("doc_id").eqNullSafe(F.col("taken_id"))).select(*own.columns, F.col("taken_copies").alias("copies"))


def _once(docs: DataFrame) -> DataFrame:
    """One row of those that share an id, or have none, and share a text; only such rows are moved."""
    repeated = stored(docs.groupBy(F.col("doc_id").alias("same_id"), F.xxhash64("text").alias("same_text")).count().where("count > 1"), "repeated-rows")
    if repeated.isEmpty():
        return docs
    own = docs.toDF(*[c if c in ("doc_id", "text") else f"own_column_{i}" for i, c in enumerate(docs.columns)])
    same = F.col("doc_id").eqNullSafe(F.col("same_id")) & (F.xxhash64("text") == F.col("same_text"))
    kept = own.join(repeated, same, "left_anti").unionByName(own.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
    return stored(kept.toDF(*docs.columns), "single-rows")


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def _apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What `work` makes of the rows, whose other columns can't clash with those that it adds."""
    names = [c if c in ("doc_id", "text") else f"own_column_{i}" for i, c in enumerate(docs.columns)]
    return work(docs.toDF(*names)).select(names).toDF(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal data", hide_personal_data),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
