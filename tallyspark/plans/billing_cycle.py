"""The whole billing run: file checks, promotion, gates, line and balance checks, funds check, offsets, events, posting, archive, summary.

Each stage's output is written as a Parquet table below the run folder, in a folder named by a
fingerprint of the inputs and the date.  A stage whose table is complete (``_SUCCESS``
present) is read back instead of recomputed, so a run that stopped part-way restarts from its
last finished stage, while one with changed inputs or another date starts anew.  The written
tables also cut the lineage between stages, so a lost executor recomputes at most one stage.

Offsets join the lines of the run and are posted with them.  The table ``archive`` holds all
lines of the run as they ended, but for those held back, ready to be appended to the ledger's
archive.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.numbering import number_by_key
from tallyspark.operators import balances, funds, line_checks, lookups, posting, validate
from tallyspark.session import scratch_path
from tallyspark.sources import staging

HELD_CODE = "UNPROCESSED"


def _finished_attempt(spark: SparkSession, path: str) -> str | None:
    """A finished attempt folder (one holding ``_SUCCESS``) below ``path``, if any."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return None
    for status in sorted(fs.listStatus(base), key=lambda s: s.getPath().getName()):
        if status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            return status.getPath().toString()
    return None


def stage(spark: SparkSession, run_dir: str, name: str, build) -> DataFrame:
    """The stage's table: a finished attempt when one exists, else a new attempt written now.

    Attempts never replace each other, so nothing written earlier is removed.
    """
    path = os.path.join(run_dir, name)
    done = _finished_attempt(spark, path)
    if done is None:
        done = os.path.join(path, f"attempt-{uuid.uuid4().hex}")
        build().write.mode("errorifexists").parquet(done)
    return spark.read.parquet(done)


def input_fingerprint(inputs: list[DataFrame], *settings: object) -> str:
    """A name that changes with any file behind ``inputs``, any row of an input without files, or a setting."""
    parts = []
    for place, table in enumerate(inputs):
        try:
            marks = table.select(F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("_mark")).distinct()
        except AnalysisException:
            marks = table.select(F.xxhash64(*table.columns).alias("_mark"))
        parts.append(marks.agg(F.lit(place).alias("place"), F.count("_mark").alias("marks"), F.sum(F.col("_mark").cast("decimal(38,0)")).alias("total")))
    found = sorted(map(tuple, reduce(DataFrame.unionByName, parts).collect()))
    return hashlib.sha256(json.dumps([found, settings], default=str).encode()).hexdigest()[:24]


def _as_interface(promoted: DataFrame, ledger: DataFrame) -> DataFrame:
    """Promoted staging rows in the ledger's layout, with new detail ids after the current maximum."""
    top = ledger.agg(F.coalesce(F.max("detail_id"), F.lit(0)).alias("_top"))
    numbered = number_by_key(promoted, [], "record_id", "_seq")
    rows = numbered.crossJoin(top).withColumn("detail_id", F.col("_top") + F.col("_seq")).withColumns({
        "line_number": F.col("line_number").cast("int"), "can_fy": F.col("can_fy").cast("bigint"),
        "suspense_code": F.col("suspense_attribute"), "tier": F.lit("INTERFACE"),
        "last_update_date": F.current_timestamp().cast("timestamp_ntz")})
    for c, dtype in ledger.dtypes:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast(dtype))
    return rows.select(*ledger.columns)


def hold_back(lines: DataFrame, gate: DataFrame) -> DataFrame:
    """New lines with the status that the gate gives their file: N to go on, E or U to stop here."""
    held = gate.filter("line_status <> 'N'").select("file_name", "line_status", F.coalesce("line_error_code", F.lit(HELD_CODE)).alias("_held"))
    return lines.join(held, "file_name", "left").withColumns({
        "record_status": F.coalesce("line_status", "record_status"), "error_code": F.coalesce("_held", "error_code")}).select(*lines.columns)


def fail_lines(lines: DataFrame, failures: DataFrame) -> DataFrame:
    """New lines with a ``code`` in ``failures`` (by detail_id) become E with that code."""
    codes = failures.filter("code IS NOT NULL").select("detail_id", F.col("code").alias("_code"))
    hit = F.col("_code").isNotNull() & (F.col("record_status") == "N")
    return lines.join(codes, "detail_id", "left").withColumn("_hit", hit).withColumns({
        "record_status": F.when(F.col("_hit"), "E").otherwise(F.col("record_status")),
        "error_code": F.when(F.col("_hit"), F.col("_code")).otherwise(F.col("error_code"))}).select(*lines.columns)


def run_folder(t: tables.Tables, run_dir: str, as_of=lookups.DEFAULT_AS_OF, *others: DataFrame | None) -> str:
    """Where the stages of a run over these inputs lie."""
    given = [other for other in others if other is not None]
    inputs = [t.stage_controls, t.stage_details, t.ledger_lines, t.project_tasks, t.ref_values, t.fiscal_periods, *given]
    return os.path.join(run_dir, input_fingerprint(inputs, as_of, [other is None for other in others]))


def run_billing_cycle(spark: SparkSession, t: tables.Tables, run_dir: str, as_of=lookups.DEFAULT_AS_OF, budgets: DataFrame | None = None,
                      results: DataFrame | None = None, failed_transfers: DataFrame | None = None) -> DataFrame:
    """Run all stages and return one row per file: its counts, outcome and header status.

    ``budgets`` (can, can_fy, available) are what new spending may use; without them no funds
    are checked.  ``results`` (event_id, result_code) and ``failed_transfers`` (file_name,
    batch_number, message) come from the accounting engine; events without a result count
    as posted.
    """
    run_dir = run_folder(t, run_dir, as_of, budgets, results, failed_transfers)
    ledger = t.ledger_lines
    history = ledger.filter(F.col("tier") == "ARCHIVE")
    current = ledger.filter(F.col("tier") == "INTERFACE")

    files = stage(spark, run_dir, "file_checks", lambda: validate.validate_files(t.stage_controls, t.stage_details))
    stage(spark, run_dir, "quarantine",
          lambda: staging.quarantine_invalid_files(t.stage_controls, t.stage_details, t.ref_values))
    promoted = stage(spark, run_dir, "promoted",
                     lambda: _as_interface(staging.promote_staged_details(t.stage_controls, t.stage_details,
                                                                          t.project_tasks), ledger))
    work = current.filter(F.col("record_status") == "N").unionByName(promoted)
    others = current.filter(F.col("record_status") != "N")

    # Found while the lines are new: posting needs the periods after statuses have changed.
    gate = stage(spark, run_dir, "gate", lambda: line_checks.gate_batches(work, t.fiscal_periods, t.ref_values, as_of))

    gated = stage(spark, run_dir, "gated", lambda: hold_back(work, gate))

    def checked_lines() -> DataFrame:
        v = line_checks.validate_lines(gated.filter("record_status = 'N'"), t.project_tasks, t.ref_values, t.fiscal_periods, as_of)
        v = v.withColumn("record_status", F.when(F.col("record_status") == "V", "N").otherwise(F.col("record_status")))
        return v.select(*ledger.columns).unionByName(gated.filter("record_status <> 'N'"))

    lines = stage(spark, run_dir, "line_checks", checked_lines)

    # Each file sees the ledger and itself, so the files of a run don't fund each other.
    totals = stage(spark, run_dir, "balance_totals", lambda: balances.file_totals(history.unionByName(others), lines))

    # Later checks read the lines several times; with the failures written, none repeats the rules.
    def broken_rules() -> DataFrame:
        rules = [
            balances.check_obligation_exists(lines, t.ref_values, t.fiscal_periods, totals),
            balances.check_obligation_balance(lines, t.ref_values, totals),
            balances.check_receivable_balance(lines, t.ref_values, totals),
            balances.check_suspense_nets_zero(lines, totals),
            balances.check_reversal_limit(lines, totals),
            balances.check_deobligation(lines, totals),
            balances.check_receivable_reversal(lines, totals),
        ]
        found = reduce(DataFrame.unionByName, [r.filter(F.col("code").isNotNull()).select("detail_id", F.lit(order).alias("_o"), "code")
                                               for order, r in enumerate(rules)])
        return found.groupBy("detail_id").agg(F.min_by("code", "_o").alias("code"))

    failures = stage(spark, run_dir, "rule_failures", broken_rules)

    def document_checked() -> DataFrame:
        out = validate.cascade_document_errors(fail_lines(lines, failures))
        return fail_lines(out, balances.check_document_balanced(out))

    documents = stage(spark, run_dir, "document_checks", document_checked)

    def funded() -> DataFrame:
        out = documents
        if budgets is not None:
            overspent = stage(spark, run_dir, "funds_failures", lambda: line_checks.check_funds(documents, budgets).filter("code IS NOT NULL").select("detail_id", "code"))
            out = validate.cascade_document_errors(fail_lines(documents, overspent))
        return out.withColumn("record_status", F.when(F.col("record_status") == "N", "V").otherwise(F.col("record_status"))).select(*ledger.columns)

    checked = stage(spark, run_dir, "checked", funded)

    offsets = stage(spark, run_dir, "offsets", lambda: posting.generate_offset_reversals(
        history.unionByName(others).unionByName(checked), t.ref_values)
        .join(checked.select(F.col("detail_id").alias("source_detail_id")), "source_detail_id", "left_semi"))
    complete = stage(spark, run_dir, "with_offsets", lambda: checked.unionByName(posting.offset_lines(offsets, checked, ledger)))

    def posted() -> DataFrame:
        events = posting.create_accounting_events(complete, t.fiscal_periods, as_of, gate).select("detail_id", F.col("event_id").alias("_event"))
        periods = gate.select("file_name", F.col("posting_date").alias("_date"), F.col("period_name").alias("_period"))
        valid = F.col("record_status") == "V"
        new = {"event_id": "_event", "posting_date": "_date", "period_name": "_period"}
        stamped = complete.join(events, "detail_id", "left").join(periods, "file_name", "left").select(
            *[F.when(valid, F.col(new[c])).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in ledger.columns])
        answers = results if results is not None else spark.createDataFrame([], "event_id string, result_code string")
        transfers = failed_transfers if failed_transfers is not None else spark.createDataFrame([], "file_name string, batch_number string, message string")
        return posting.apply_posting_results(stamped, answers, transfers)

    final = stage(spark, run_dir, "posted", posted)
    stage(spark, run_dir, "archive", lambda: final.filter("record_status <> 'U'").join(history.select("detail_id"), "detail_id", "left_anti")
          .select(*ledger.columns).withColumn("tier", F.lit("ARCHIVE")))
    summary = posting.summarize_runs(final.unionByName(others)).join(
        files.select("file_name", F.col("error_code").alias("file_error_code")), "file_name", "left").join(
        gate.filter("header_status = 'U'").select("file_name", "header_status"), "file_name", "left")
    header = F.coalesce("header_status", F.when(F.col("outcome") == posting.OUTCOME_ALL_POSTED, "P").otherwise("E"))
    counts = offsets.groupBy().count().withColumnRenamed("count", "offsets_generated")
    return summary.crossJoin(counts).select("file_name", "total", "processed", "errored", "rejected", "outcome",
                                            "file_error_code", "offsets_generated", header.alias("header_status"))


def run_billing_cycle_job(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """A run over all files, with the budgets of all funds."""
    run = run_dir or scratch_path(spark, f"billing-run-{uuid.uuid4().hex}")
    t = tables.Tables(spark, root)
    return run_billing_cycle(spark, t, run, budgets=funds.available_budgets(t.funds))
