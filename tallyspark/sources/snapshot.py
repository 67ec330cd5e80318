"""Full-refresh snapshots that never leave readers an empty or partial table.

A refresh is written as a new version folder below the snapshot folder.  Only
after the write has finished and the version holds at least one row does a
new pointer file switch readers to it (written hidden, then renamed to a name
later than every earlier pointer; readers follow the newest).  An empty refresh keeps the old version and reports warning 1; a
failure while building keeps it and reports 2.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables

PUBLISHED = 0
EMPTY_KEPT_OLD = 1
FAILED_KEPT_OLD = 2
POINTER = "_CURRENT"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def current_version(spark: SparkSession, snapshot_dir: str) -> str | None:
    """The version named by the newest pointer file, or None before the first publish."""
    fs, base, jvm = _hadoop_fs(spark, snapshot_dir)
    if not fs.exists(base):
        return None
    pointers = sorted(st.getPath().getName() for st in fs.listStatus(base)
                      if st.isFile() and st.getPath().getName().startswith(POINTER + "."))
    if not pointers:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(base, pointers[-1]))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def read_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    version = current_version(spark, snapshot_dir)
    if version is None:
        raise FileNotFoundError(f"no published snapshot in {snapshot_dir}")
    return spark.read.parquet(os.path.join(snapshot_dir, version))


def _point_to(spark: SparkSession, snapshot_dir: str, version: str) -> None:
    """Publish ``version``: write a hidden file, then rename it to a new, later pointer name."""
    fs, base, jvm = _hadoop_fs(spark, snapshot_dir)
    tmp = jvm.org.apache.hadoop.fs.Path(base, f".{POINTER}.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    stamp = f"{time.time_ns():020d}"
    fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(base, f"{POINTER}.{stamp}.{uuid.uuid4().hex[:8]}"))


def publish_snapshot(spark: SparkSession, new: DataFrame, snapshot_dir: str) -> int:
    """Write ``new`` as a version and publish it if it has rows; returns 0, 1 or 2."""
    version = f"v={uuid.uuid4().hex}"
    try:
        new.write.mode("errorifexists").parquet(os.path.join(snapshot_dir, version))
        written = spark.read.parquet(os.path.join(snapshot_dir, version))
        if written.limit(1).count() == 0:
            return EMPTY_KEPT_OLD
    except Exception:
        return FAILED_KEPT_OLD
    _point_to(spark, snapshot_dir, version)
    return PUBLISHED


def publish_tables(spark: SparkSession, new: dict[str, DataFrame], snapshot_dir: str) -> int:
    """Write all tables of ``new`` as one version and publish them together; returns 0, 1 or 2.

    One pointer names the version of them all, so readers never see a table from this refresh
    beside one from the last.  If a write fails, or all tables are empty, the old version stays.
    """
    version = f"v={uuid.uuid4().hex}"
    folders = {name: os.path.join(snapshot_dir, version, name) for name in new}
    try:
        for name, table in new.items():
            table.write.mode("errorifexists").parquet(folders[name])
        if all(spark.read.parquet(folder).isEmpty() for folder in folders.values()):
            return EMPTY_KEPT_OLD
    except Exception:
        return FAILED_KEPT_OLD
    _point_to(spark, snapshot_dir, version)
    return PUBLISHED


def read_tables(spark: SparkSession, snapshot_dir: str, names: list[str]) -> dict[str, DataFrame]:
    """The tables ``names`` of one published version; the pointer is read once for all of them."""
    version = current_version(spark, snapshot_dir)
    if version is None:
        raise FileNotFoundError(f"no published tables in {snapshot_dir}")
    return {name: spark.read.parquet(os.path.join(snapshot_dir, version, name)) for name in names}


def replace_snapshot(old: DataFrame, new: DataFrame, has_rows: bool) -> DataFrame:
    """The rows readers see after a refresh, with the refresh status on every row."""
    if has_rows:
        return new.withColumn("status", F.lit(PUBLISHED))
    return old.withColumn("status", F.lit(EMPTY_KEPT_OLD))


def refresh_rows(spark: SparkSession, old: DataFrame, build) -> DataFrame:
    """Build the new version with ``build(old)``; an empty or failing build keeps ``old``."""
    try:
        new = build(old)
        has_rows = new.limit(1).count() > 0
    except Exception:
        return old.withColumn("status", F.lit(FAILED_KEPT_OLD))
    return replace_snapshot(old, new, has_rows)


PERIOD_COLUMNS = ("period_name", "period_year", "start_date", "end_date", "closing_status")


def replace_snapshot_job(spark: SparkSession, root: str, status: str = "O") -> DataFrame:
    """Refresh the period table to the periods with ``closing_status`` equal to ``status``."""
    old = tables.load(spark, root, tables.FISCAL_PERIODS).select(*PERIOD_COLUMNS)
    return refresh_rows(spark, old, lambda o: o.filter(F.col("closing_status") == status))


REPLACE_SNAPSHOT_SQL = """
select period_name, period_year, start_date, end_date, closing_status,
  case when (select count(*) from fiscal_periods where closing_status = 'O') > 0 then 0 else 1 end as status
from fiscal_periods
where closing_status = 'O' or (select count(*) from fiscal_periods where closing_status = 'O') = 0
"""
