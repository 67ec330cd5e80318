"""Structured Streaming jobs over arriving ledger, staging and card-change rows.

Every stream keeps its progress in a checkpoint folder, so a restart resumes
after the last committed micro-batch.  Two sink patterns give exactly-once
results:

* Appends (the feed loader) go through Spark's file sink, whose metadata log
  records which files each batch committed; a replayed batch writes nothing
  twice.
* Running totals (balances, error counts, file verdicts) are stateful
  aggregates in update mode.  Each micro-batch writes its changed rows to its
  own ``batch_id=N/attempt=...`` folder (a replay adds an identical attempt);
  readers take the row of the highest batch per key.  State lives in the state store (the
  RocksDB provider keeps large key sets off the JVM heap).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark import tables
from tallyspark.functions.columns import MONEY_SUM
from tallyspark.operators import balances, validate
from tallyspark.session import scratch_path
from tallyspark.sources import fixed_width

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in folder ``path``; a single file is streamed from its folder."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(fs_path).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


# ---------------------------------------------------------------- sinks

#: Name of compacted tables, hidden from readers of the micro-batches.
COMPACTED = "_compacted-"
COMPACT_EVERY = 100


def _batch_writer(out_path: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch writes the same rows again into a new attempt folder;
        # readers take one row per key, so a replay changes nothing.
        batch.write.mode("errorifexists").parquet(
            os.path.join(out_path, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}"))
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            compact(batch.sparkSession, out_path, keys)
    return write


def start_update_stream(df: DataFrame, out_path: str, checkpoint: str, keys: list[str], available_now: bool = True,
                        name: str | None = None) -> StreamingQuery:
    """Run a stateful aggregate in update mode, each micro-batch's changed rows in its own folder.

    Every COMPACT_EVERY micro-batches, the current row of each of ``keys`` is written anew.
    """
    w = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(out_path, keys))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _newest_compaction(spark: SparkSession, out_path: str) -> tuple[str, int] | None:
    """Path and last micro-batch of the newest finished compaction, if there is one."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(out_path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = fs.globStatus(jvm.org.apache.hadoop.fs.Path(base, f"{COMPACTED}*/_SUCCESS")) or []
    found = [(int(s.getPath().getParent().getName().split("-")[1]), s.getPath().getParent().toString()) for s in done]
    return max(found)[::-1] if found else None


def latest_rows(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """Current value per key: the row written by the highest micro-batch."""
    rows = spark.read.parquet(out_path)
    compaction = _newest_compaction(spark, out_path)
    if compaction:
        before, last = compaction
        rows = rows.filter(F.col("batch_id") > last).unionByName(spark.read.parquet(before).withColumns(
            {"batch_id": F.lit(last), "attempt": F.lit("")}))
    values = [c for c in rows.columns if c not in keys and c not in ("batch_id", "attempt")]
    g = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct("batch_id", "attempt")).alias("_v"))
    return g.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, out_path: str, keys: list[str]) -> None:
    """Write the current rows as one table, so that readers skip the micro-batches before it.

    To be called while the stream is stopped, or by its own writer.  The folders of earlier
    micro-batches stay; nothing reads them any more.
    """
    last = spark.read.parquet(out_path).agg(F.max("batch_id")).first()[0]
    latest_rows(spark, out_path, keys).write.mode("errorifexists").parquet(
        os.path.join(out_path, f"{COMPACTED}{last}-{uuid.uuid4().hex}"))


def start_append_stream(df: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                        partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    w = df.writeStream.outputMode("append").format("parquet").option("path", out_path) \
        .option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# ---------------------------------------------------------------- streams

def balance_totals_stream(ledger_stream: DataFrame) -> DataFrame:
    """Running net and line count of live lines per balance key, batch and tcode (lines taken as read)."""
    return balances.net_balances(ledger_stream)


BALANCE_KEYS = ["document", "can_fy", "can", "object_class", "batch_number", "tcode"]


def card_error_counts_stream(change_stream: DataFrame) -> DataFrame:
    """Distinct changes per day and status, with how many carry a message; copies sent twice count once."""
    unique = change_stream.dropDuplicates(["change_id"])
    return unique.groupBy(F.to_date("creation_date").alias("day"), "record_status").agg(
        F.count(F.lit(1)).alias("changes"), F.count("error_message").alias("with_message"))


CARD_COUNT_KEYS = ["day", "record_status"]


def ledger_feed_stream(landing_stream: DataFrame) -> DataFrame:
    return fixed_width.load_ledger_details(landing_stream).select(*fixed_width.DETAIL_COLUMNS)


def billing_file_checks_stream(controls_stream: DataFrame, details_stream: DataFrame) -> DataFrame:
    """Per staged file: control and detail totals so far, whether it is complete, and its verdict.

    A file is complete once its header and trailer have arrived and the detail
    count has reached the trailer's line count.  Until then ``error_code`` is NULL and
    ``pending_code`` tells what would fail.  Files that never get a header or trailer
    stay open until ``close_files`` ends the intake.
    """
    c = controls_stream.filter(F.col("record_status") == "N").select(
        "file_name", F.col("hdr_ftr"), F.col("batch_number"), F.col("lines_total"), F.col("lines_total_amount"), F.lit(True).alias("_control"),
        F.lit(None).cast("decimal(18,2)").alias("amount"), F.lit(None).cast("string").alias("expenditure_item_date"))
    d = details_stream.filter(F.col("record_status") == "N").select(
        "file_name", F.lit(None).cast("int").alias("hdr_ftr"), F.lit(None).cast("string").alias("batch_number"),
        F.lit(None).cast("bigint").alias("lines_total"), F.lit(None).cast("decimal(18,2)").alias("lines_total_amount"), F.lit(False).alias("_control"),
        "amount", "expenditure_item_date")
    is_hdr, is_trl, is_det = F.col("hdr_ftr") == 1, F.col("hdr_ftr") == 4, ~F.col("_control")
    expected = F.split_part(F.col("file_name"), F.lit("_"), F.lit(2))
    g = c.unionByName(d).groupBy("file_name").agg(
        F.count_if(is_hdr).alias("headers"), F.count_if(is_trl).alias("trailers"),
        F.count_if("_control").alias("controls"),
        F.max(F.when(is_hdr, F.col("batch_number"))).alias("header_batch"),
        F.max(F.when(is_trl, F.col("batch_number"))).alias("trailer_batch"),
        F.max(F.when(is_trl, F.col("lines_total"))).alias("trailer_count"),
        F.max(F.when(is_trl, F.col("lines_total_amount"))).alias("trailer_amount"),
        F.bool_or(is_hdr & F.col("batch_number").isNotNull() & (F.col("batch_number") != expected)).alias("header_batch_unexpected"),
        F.count_if(is_det).alias("detail_count"),
        F.coalesce(F.sum(F.when(is_det, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("detail_amount"),
        F.bool_or(is_det & (F.trim("expenditure_item_date") == validate.SENTINEL_DATE)).alias("has_sentinel"))
    complete = (F.col("headers") >= 1) & (F.col("trailers") >= 1) & (F.col("detail_count") >= F.coalesce("trailer_count", F.lit(0)))
    g = g.select("file_name", "detail_count", "detail_amount", complete.alias("complete"), validate.first_failed_check().alias("pending_code"))
    return g.withColumn("error_code", F.when(F.col("complete"), F.col("pending_code")))


def close_files(verdicts: DataFrame) -> DataFrame:
    """Final verdicts once no more records will come: files still open fail by what they lack."""
    return verdicts.withColumn("error_code", F.col("pending_code")).drop("pending_code")


FILE_CHECK_KEYS = ["file_name"]


# ---------------------------------------------------------------- jobs

def _run_dir(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_balance_monitor_job(spark: SparkSession, root: str) -> DataFrame:
    use_rocksdb_state(spark)
    run = _run_dir(spark, "balance-monitor")
    src = read_stream(spark, tables.table_path(root, tables.LEDGER_LINES))
    q = start_update_stream(balance_totals_stream(src), os.path.join(run, "totals"), os.path.join(run, "checkpoint"), BALANCE_KEYS)
    run_to_end(q)
    return latest_rows(spark, os.path.join(run, "totals"), BALANCE_KEYS)


def stream_card_error_counts_job(spark: SparkSession, root: str) -> DataFrame:
    use_rocksdb_state(spark)
    run = _run_dir(spark, "card-error-counts")
    src = read_stream(spark, tables.table_path(root, tables.CARD_CHANGES))
    q = start_update_stream(card_error_counts_stream(src), os.path.join(run, "counts"), os.path.join(run, "checkpoint"), CARD_COUNT_KEYS)
    run_to_end(q)
    return latest_rows(spark, os.path.join(run, "counts"), CARD_COUNT_KEYS)


def stream_ledger_feed_job(spark: SparkSession, root: str) -> DataFrame:
    run = _run_dir(spark, "ledger-feed")
    src = read_stream(spark, tables.table_path(root, tables.LANDING_LINES))
    q = start_append_stream(ledger_feed_stream(src), os.path.join(run, "details"), os.path.join(run, "checkpoint"))
    run_to_end(q)
    return spark.read.parquet(os.path.join(run, "details"))


def stream_billing_file_checks_job(spark: SparkSession, root: str) -> DataFrame:
    use_rocksdb_state(spark)
    run = _run_dir(spark, "file-checks")
    controls = read_stream(spark, tables.table_path(root, tables.STAGE_CONTROLS))
    details = read_stream(spark, tables.table_path(root, tables.STAGE_DETAILS))
    q = start_update_stream(billing_file_checks_stream(controls, details), os.path.join(run, "verdicts"),
                            os.path.join(run, "checkpoint"), FILE_CHECK_KEYS)
    run_to_end(q)
    return close_files(latest_rows(spark, os.path.join(run, "verdicts"), FILE_CHECK_KEYS))


STREAM_CARD_ERROR_COUNTS_SQL = """
with u as (select distinct change_id, creation_date, record_status, error_message from card_changes)
select cast(creation_date as date) as day, record_status, count(*) as changes, count(error_message) as with_message
from u group by 1, 2
"""
