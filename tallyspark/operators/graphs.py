"""Families of ledger documents connected through shared schedule numbers.

Each document points to a smaller one of its family, at first to itself.  A round
finds the least pointer among the documents of each schedule number, hands it to
these documents and to those that they point to, and lets every pointer skip one
step.  Chains shrink by a factor from round to round, so the number of rounds grows
with the logarithm of the longest chain; they go on until no pointer changes.  The
aggregates are partial, so a schedule shared by a large share of the lines costs one
combined row per task.  Every round is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.columns import document_key
from tallyspark.session import ensure_checkpoint_dir


def document_edges(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct non-empty documents, and distinct (document, schedule) edges."""
    keyed = ledger.select(document_key().alias("document"), F.trim("schedule_number").alias("schedule"))
    keyed = keyed.filter(F.col("document") != "")
    nodes = keyed.select("document").distinct()
    edges = keyed.filter(F.col("schedule").isNotNull()).distinct()
    return nodes, edges


def connected_documents(ledger: DataFrame) -> DataFrame:
    spark = ledger.sparkSession
    ensure_checkpoint_dir(spark)
    nodes, edges = document_edges(ledger)
    edges = edges.checkpoint()
    labels = nodes.withColumn("family", F.col("document")).checkpoint()
    changed = 1
    while changed:
        least = edges.join(labels, "document").groupBy("schedule").agg(F.min("family").alias("_least"))
        offered = edges.join(least, "schedule").groupBy("document").agg(F.min("_least").alias("_least"))
        to_heads = offered.join(labels, "document").select(F.col("family").alias("document"), "_least")
        best = offered.unionByName(to_heads).groupBy("document").agg(F.min("_least").alias("_least"))
        moved = labels.join(best, "document", "left").select(
            "document", F.least("family", "_least").alias("family"), F.col("family").alias("_before"))
        heads = moved.select(F.col("document").alias("family"), F.col("family").alias("_next"))
        moved = moved.join(heads, "family").select("document", F.col("_next").alias("family"), "_before").checkpoint()
        changed = moved.filter("family <> _before").count()
        labels = moved.select("document", "family")
    sizes = labels.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return labels.join(sizes, "family").select("document", "family", "family_size")


def document_link_components_job(spark: SparkSession, root: str) -> DataFrame:
    return connected_documents(tables.load(spark, root, tables.LEDGER_LINES))
