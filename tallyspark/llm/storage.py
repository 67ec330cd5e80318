"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tallyspark.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder below `spark.checkpoint.dir` and read it again.

    What follows starts from the files, so a lost executor costs its own tasks only.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
