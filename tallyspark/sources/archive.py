"""Archiving interface lines: a whole finished run, or lines chosen by status or document.

Each job returns what it moves; the ``write_*`` sinks append the moved lines
to the archive partitioned by file and write the remaining interface lines to
a new folder.  Lines already present in the archive (by ``detail_id``) are
never appended again, so rerunning a move adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.columns import document_key
from tallyspark.operators import posting
from tallyspark.sources.sinks import append_missing

NEVER_MOVED = "U"


def interface_lines(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("tier") == "INTERFACE")


def archive_run(ledger: DataFrame) -> DataFrame:
    """Per file with interface lines: lines moved, and header status P only when the run posted every line."""
    moved = interface_lines(ledger).groupBy("file_name").agg(F.count(F.lit(1)).alias("archived_lines"))
    outcome = posting.summarize_runs(ledger).select("file_name", "outcome")
    out = moved.join(outcome, "file_name", "left")
    status = F.when(F.col("outcome") == posting.OUTCOME_ALL_POSTED, F.lit("P")).otherwise(F.lit("E"))
    return out.select("file_name", "archived_lines", status.alias("header_status"))


def select_for_archive(ledger: DataFrame, status: str | None = "R", document: str | None = None,
                       fiscal_year: int | None = None) -> DataFrame:
    """Interface lines picked by status, or by (document, fiscal year); U lines are never picked."""
    lines = interface_lines(ledger)
    cond = F.col("record_status") != NEVER_MOVED
    if document is not None:
        cond = cond & (document_key() == document) & (F.col("can_fy") == F.lit(fiscal_year))
    else:
        cond = cond & (F.col("record_status") == status)
    return lines.filter(cond)


def archive_selected(ledger: DataFrame, status: str | None = "R", document: str | None = None,
                     fiscal_year: int | None = None) -> DataFrame:
    """The lines moved, each with whether its file has no interface line left except U lines."""
    moved = select_for_archive(ledger, status, document, fiscal_year)
    left = (interface_lines(ledger).join(moved.select("detail_id"), "detail_id", "left_anti")
            .filter(F.col("record_status") != NEVER_MOVED)
            .select("file_name").distinct().withColumn("_kept", F.lit(True)))
    out = moved.join(left, "file_name", "left")
    return out.select("detail_id", "file_name", F.col("_kept").isNull().alias("file_emptied"))


def _append_new(moved: DataFrame, archive_path: str) -> None:
    append_missing(moved.withColumn("tier", F.lit("ARCHIVE")), archive_path, ["detail_id"], "file_name")


def write_archive_run(ledger: DataFrame, archive_path: str, interface_out: str) -> DataFrame:
    """Move every interface line to the archive; the new interface folder is empty of them."""
    moved = interface_lines(ledger)
    _append_new(moved, archive_path)
    moved.limit(0).write.mode("errorifexists").parquet(interface_out)
    return archive_run(ledger)


def write_archive_selected(ledger: DataFrame, archive_path: str, interface_out: str, headers: DataFrame,
                           headers_archive: str, status: str | None = "R", document: str | None = None,
                           fiscal_year: int | None = None) -> DataFrame:
    """Move the selected lines, and the headers of files they empty, to their archives."""
    result = archive_selected(ledger, status, document, fiscal_year)
    moved = select_for_archive(ledger, status, document, fiscal_year)
    _append_new(moved, archive_path)
    interface_lines(ledger).join(moved.select("detail_id"), "detail_id", "left_anti") \
        .select(*ledger.columns).write.mode("errorifexists").parquet(interface_out)
    emptied = result.filter("file_emptied").select("file_name").distinct()
    append_missing(headers.join(emptied, "file_name", "left_semi"), headers_archive, ["file_name"])
    return result


# ---------------------------------------------------------------- jobs

def archive_run_job(spark: SparkSession, root: str) -> DataFrame:
    return archive_run(tables.load(spark, root, tables.LEDGER_LINES))


def archive_selected_job(spark: SparkSession, root: str, status: str = "R") -> DataFrame:
    return archive_selected(tables.load(spark, root, tables.LEDGER_LINES), status)


# ---------------------------------------------------------------- reference SQL

ARCHIVE_RUN_SQL = """
with s as (
  select file_name, case when count(*) filter (where record_status = 'P') = count(*) then 'P' else 'E' end as header_status
  from ledger_lines group by file_name)
select l.file_name, count(*) as archived_lines, max(s.header_status) as header_status
from ledger_lines l join s using (file_name)
where l.tier = 'INTERFACE' group by l.file_name
"""

ARCHIVE_SELECTED_SQL = """
select m.detail_id, m.file_name,
  not exists (select 1 from ledger_lines o where o.tier = 'INTERFACE' and o.file_name = m.file_name
              and o.record_status <> 'U' and o.record_status <> 'R') as file_emptied
from ledger_lines m
where m.tier = 'INTERFACE' and m.record_status = 'R'
"""
