"""Writes that can be repeated after a failure without doubling or losing rows.

Two kinds: rows are appended only if the target doesn't have their key yet, and an
updated table goes to a new folder while readers keep the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder ``path``, in whatever store it lies."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def append_missing(rows: DataFrame, path: str, keys: list[str], partition_by: str | None = None) -> int:
    """Append the rows whose ``keys`` the table in ``path`` doesn't have; returns how many.

    A write that stopped half-way is completed by repeating it.  Rows of one partition
    value are gathered into few files; adaptive execution splits large values.  A key
    belongs to one partition, so only the partitions that ``rows`` fall into are read.
    """
    spark = rows.sparkSession
    if path_exists(spark, path):
        columns = list(dict.fromkeys([*keys, *([partition_by] if partition_by else [])]))
        there = spark.read.schema(rows.select(*columns).schema).parquet(path)
        if partition_by:
            values = [r[0] for r in rows.select(partition_by).distinct().collect()]
            there = there.filter(F.col(partition_by).isin([v for v in values if v is not None]) | (F.col(partition_by).isNull() & F.lit(None in values)))
        there = there.select(*[F.col(k).alias(f"_there_{k}") for k in keys])
        rows = rows.join(there, [F.col(k).eqNullSafe(F.col(f"_there_{k}")) for k in keys], "left_anti")
    written = Observation()
    rows = rows.hint("rebalance", partition_by) if partition_by else rows
    writer = rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("append")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return written.get["rows"]


def write_updated(table: DataFrame, changed: DataFrame, key: str, out_path: str) -> DataFrame:
    """Write ``table`` with the values of ``changed`` to the new folder ``out_path`` and return it.

    ``changed`` has the column ``key`` and any others of the table's columns; rows and
    columns that it lacks stay as they are.
    """
    values = [c for c in table.columns if c in changed.columns and c != key]
    new = changed.dropDuplicates([key]).select(F.col(key).alias("_key"), F.struct(*values).alias("_new"))
    kinds = dict(table.dtypes)
    joined = table.join(new, F.col(key) == F.col("_key"), "left")
    updated = joined.select(*[F.when(F.col("_key").isNotNull(), F.col("_new")[c].cast(kinds[c])).otherwise(F.col(c)).alias(c)
                              if c in values else F.col(c) for c in table.columns])
    updated.write.mode("errorifexists").parquet(out_path)
    return table.sparkSession.read.schema(table.schema).parquet(out_path)
