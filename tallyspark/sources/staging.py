"""Staging to interface: promoting good files and quarantining bad ones.

Promotion types and trims the staged detail strings, numbers each file's
lines by record id (chunked, see :mod:`tallyspark.functions.numbering`),
takes the batch from the file's header and derives the charged fiscal year.
Quarantine moves every staged row of a failing file to an error archive with
the file's code.  Both return DataFrames; the ``write_*`` sinks append the
results and rewrite staging without the moved files, always into new folders,
so a rerun over the rewritten staging finds nothing left to move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.columns import MONEY, blank_to_null, char_at, digits_as_int, parse_mmddyyyy
from tallyspark.functions.numbering import number_by_key
from tallyspark.operators import derive, validate
from tallyspark.sources.sinks import append_missing

PROMOTED_COLUMNS = ("record_id", "file_name", "line_number", "batch_number", "accounting_date", "tcode",
                    "reverse_code", "document_ref", "document_number", "can", "can_fy", "task_number",
                    "object_class", "amount", "expenditure_item_date", "suspense_attribute", "record_status")
TEXT_COLUMNS = ("tcode", "reverse_code", "document_ref", "document_number", "can", "orig_fy",
                "task_number", "object_class", "schedule_number", "suspense_code")


def royalty_tasks(projects: DataFrame) -> DataFrame:
    """(CAN, task number) pairs of approved projects whose account is a royalty fund.

    Royalty: account character 11 above 1 and characters 7-10 a year no later than 2019.
    """
    a = F.col("account_string")
    duration = F.when(char_at(a, 11).rlike("^[0-9]$"), char_at(a, 11).cast("int"))
    year = digits_as_int(F.substring(a, 7, 4), 4)
    return (projects.filter((F.upper(F.col("project_status")) == "APPROVED") & (duration > 1) & (year <= 2019))
            .select(F.col("project_name").alias("can"), "task_number").distinct()
            .withColumn("_royalty", F.lit(True)))


def charge_year(task_number: str = "task_number", orig_fy: str = "orig_fy",
                reverse_code: str = "reverse_code", royalty: str = "_royalty") -> F.Column:
    """First four task characters as the year; a royalty reversal uses 2010 + the one-digit original year."""
    task_year = digits_as_int(F.substring(F.col(task_number), 1, 4), 4)
    legacy = F.when(F.col(orig_fy).rlike("^[0-9]$"), F.lit(2010) + F.col(orig_fy).cast("int"))
    is_royalty_reversal = (F.col(reverse_code) == "2") & F.coalesce(F.col(royalty), F.lit(False))
    return F.when(is_royalty_reversal, legacy).otherwise(task_year).cast("int")


def promote_staged_details(controls: DataFrame, details: DataFrame, projects: DataFrame) -> DataFrame:
    checked = validate.validate_files(controls, details)
    passing = checked.filter(F.col("error_code").isNull()).select(
        "file_name", F.col("header_batch").alias("batch_number"))
    # Whole files pass or fail, so lines can be numbered before the joins.
    new = number_by_key(details.filter(F.col("record_status") == "N").drop("batch_number"), ["file_name"], "record_id", "line_number")
    typed = new.select(
        "record_id", "file_name", F.col("line_number").cast("int").alias("line_number"),
        *[blank_to_null(c).alias(c) for c in TEXT_COLUMNS],
        F.col("amount").cast(MONEY).alias("amount"),
        parse_mmddyyyy("accounting_date").alias("accounting_date"),
        parse_mmddyyyy("expenditure_item_date").alias("expenditure_item_date"))
    promoted = typed.join(passing, "file_name", "inner")
    promoted = promoted.join(royalty_tasks(projects), ["can", "task_number"], "left")
    promoted = promoted.withColumn("can_fy", charge_year()).withColumn("suspense_attribute", F.col("suspense_code"))
    return promoted.withColumn("record_status", F.lit("N")).select(*PROMOTED_COLUMNS)


def quarantine_invalid_files(controls: DataFrame, details: DataFrame, ref_values: DataFrame) -> DataFrame:
    """Every staged row (controls and details, any status) of a file that fails validation or lacks controls."""
    checked = validate.validate_files(controls, details).filter(F.col("error_code").isNotNull())
    orphans = validate.find_orphan_details(controls, details).select(
        "file_name", "detail_count", F.lit(None).cast("decimal(28,2)").alias("detail_amount"), "error_code",
        F.lit(None).cast("string").alias("header_batch"), F.lit(None).cast("string").alias("trailer_batch"),
        F.lit(None).cast("bigint").alias("trailer_count"), F.lit(None).cast(MONEY).alias("trailer_amount"))
    failing = checked.select(*orphans.columns).unionByName(orphans)
    catalog = derive.message_catalog(ref_values)
    failing = failing.join(catalog, "error_code", "left").withColumn(
        "error_message", derive.fill_tokens(F.col("message_template")))
    failing = failing.select("file_name", "error_code", "error_message")
    rows = (controls.select(F.lit("CONTROL").alias("record_kind"), "record_id", "file_name")
            .unionByName(details.select(F.lit("DETAIL").alias("record_kind"), "record_id", "file_name")))
    out = rows.join(failing, "file_name", "inner")
    return out.select("record_kind", "record_id", "file_name", F.lit("E").alias("record_status"),
                      "error_code", "error_message")


def write_quarantine(controls: DataFrame, details: DataFrame, ref_values: DataFrame,
                     archive_path: str, controls_out: str, details_out: str) -> int:
    """Append quarantined rows to the error archive and write staging without the archived rows.

    The new staging folders are written once and become the staging tables of
    the next run.  A repeated call archives only what the archive lacks.
    Returns the number of newly archived rows.
    """
    count = append_missing(quarantine_invalid_files(controls, details, ref_values), archive_path,
                           ["record_kind", "record_id"], "record_kind")
    archived = controls.sparkSession.read.schema("record_id long, record_kind string").parquet(archive_path)
    for staged, kind, out in ((controls, "CONTROL", controls_out), (details, "DETAIL", details_out)):
        gone = archived.filter(F.col("record_kind") == kind).select("record_id")
        staged.join(gone, "record_id", "left_anti").select(*staged.columns).write.mode("errorifexists").parquet(out)
    return count


def write_promotion(controls: DataFrame, details: DataFrame, projects: DataFrame,
                    interface_path: str, details_out: str) -> int:
    """Append promoted lines to the interface table and write staging details without them.

    A repeated call appends only lines that the interface table lacks.  Returns the
    number of newly promoted lines.
    """
    count = append_missing(promote_staged_details(controls, details, projects), interface_path, ["record_id"], "file_name")
    done = details.sparkSession.read.schema("record_id long").parquet(interface_path)
    details.join(done, "record_id", "left_anti").select(*details.columns).write.mode("errorifexists").parquet(details_out)
    return count


# ---------------------------------------------------------------- jobs

def promote_staged_details_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return promote_staged_details(t.stage_controls, t.stage_details, t.project_tasks)


def quarantine_invalid_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return quarantine_invalid_files(t.stage_controls, t.stage_details, t.ref_values)


# ---------------------------------------------------------------- reference SQL

PROMOTE_STAGED_DETAILS_SQL = """
with c as (
  select file_name,
         count(*) filter (where hdr_ftr = 1) as headers, count(*) as controls,
         max(batch_number) filter (where hdr_ftr = 1) as hb,
         max(batch_number) filter (where hdr_ftr = 4) as tb,
         max(lines_total) filter (where hdr_ftr = 4) as tcnt,
         max(lines_total_amount) filter (where hdr_ftr = 4) as tamt,
         bool_or(hdr_ftr = 1 and batch_number is not null
                 and batch_number <> split_part(file_name, '_', 2)) as hb_bad
  from stage_controls where record_status = 'N' group by file_name),
d as (
  select file_name, count(*) as n, sum(amount) as amt,
         bool_or(trim(expenditure_item_date) = '01001900') as sentinel
  from stage_details where record_status = 'N' group by file_name),
ok as (
  select c.file_name, c.hb from c left join d using (file_name)
  where not (c.headers = 0 or c.controls > 2 or c.controls = 1 or coalesce(c.hb_bad, false)
    or coalesce(d.n, 0) = 0 or c.tcnt is null or c.tcnt <= 0 or c.tcnt <> coalesce(d.n, 0)
    or coalesce(d.amt, 0) <= 0 or c.tamt is null or c.tamt <= 0 or c.tamt <> coalesce(d.amt, 0)
    or c.hb is null or c.tb is null or c.hb <> c.tb or coalesce(d.sentinel, false))),
roy as (
  select distinct project_name, task_number from project_tasks
  where upper(project_status) = 'APPROVED'
    and regexp_full_match(substr(account_string, 11, 1), '[0-9]') and cast(substr(account_string, 11, 1) as int) > 1
    and regexp_full_match(substr(account_string, 7, 4), '[0-9]{4}') and cast(substr(account_string, 7, 4) as int) <= 2019),
s as (
  select s.record_id, s.file_name, ok.hb as batch_number,
    case when regexp_full_match(trim(s.accounting_date), '[0-9]{8}')
         then try_strptime(trim(s.accounting_date), '%m%d%Y')::date end as accounting_date,
    nullif(trim(s.tcode), '') as tcode, nullif(trim(s.reverse_code), '') as reverse_code,
    nullif(trim(s.document_ref), '') as document_ref, nullif(trim(s.document_number), '') as document_number,
    nullif(trim(s.can), '') as can, nullif(trim(s.orig_fy), '') as orig_fy,
    nullif(trim(s.task_number), '') as task_number, nullif(trim(s.object_class), '') as object_class,
    s.amount,
    case when regexp_full_match(trim(s.expenditure_item_date), '[0-9]{8}')
         then try_strptime(trim(s.expenditure_item_date), '%m%d%Y')::date end as expenditure_item_date,
    nullif(trim(s.suspense_code), '') as suspense_attribute
  from stage_details s join ok on ok.file_name = s.file_name
  where s.record_status = 'N')
select s.record_id, s.file_name,
  cast(row_number() over (partition by s.file_name order by s.record_id) as int) as line_number,
  s.batch_number, s.accounting_date, s.tcode, s.reverse_code, s.document_ref, s.document_number, s.can,
  cast(case when s.reverse_code = '2' and roy.project_name is not null then
         case when regexp_full_match(s.orig_fy, '[0-9]') then 2010 + cast(s.orig_fy as int) end
       when regexp_full_match(substr(s.task_number, 1, 4), '[0-9]{4}') then cast(substr(s.task_number, 1, 4) as int)
  end as int) as can_fy,
  s.task_number, s.object_class, s.amount, s.expenditure_item_date, s.suspense_attribute, 'N' as record_status
from s left join roy on roy.project_name = s.can and roy.task_number = s.task_number
"""

QUARANTINE_INVALID_FILES_SQL = """
with c as (
  select file_name,
         count(*) filter (where hdr_ftr = 1) as headers, count(*) as controls,
         max(batch_number) filter (where hdr_ftr = 1) as hb,
         max(batch_number) filter (where hdr_ftr = 4) as tb,
         max(lines_total) filter (where hdr_ftr = 4) as tcnt,
         max(lines_total_amount) filter (where hdr_ftr = 4) as tamt,
         bool_or(hdr_ftr = 1 and batch_number is not null
                 and batch_number <> split_part(file_name, '_', 2)) as hb_bad
  from stage_controls where record_status = 'N' group by file_name),
d as (
  select file_name, count(*) as n, sum(amount) as amt,
         bool_or(trim(expenditure_item_date) = '01001900') as sentinel
  from stage_details where record_status = 'N' group by file_name),
v as (
  select c.file_name, case when headers = 0 then 'BAT005' when controls > 2 then 'BAT009'
       when controls = 1 then 'BAT006' when coalesce(hb_bad, false) then 'BAT003'
       when coalesce(d.n, 0) = 0 then 'BAT010' when tcnt is null or tcnt <= 0 then 'BAT011'
       when tcnt <> coalesce(d.n, 0) then 'BAT001' when coalesce(d.amt, 0) <= 0 then 'BAT012'
       when tamt is null or tamt <= 0 then 'BAT013' when tamt <> coalesce(d.amt, 0) then 'BAT002'
       when hb is null or tb is null or hb <> tb then 'BAT004' when coalesce(d.sentinel, false) then 'BAT015'
       end as error_code
  from c left join d using (file_name)),
o as (
  select distinct file_name, 'BAT014' as error_code from stage_details d
  where record_status = 'N' and not exists (
    select 1 from stage_controls c where c.file_name = d.file_name and c.record_status = 'N')),
f as (select * from v where error_code is not null union all select * from o),
r as (
  select 'CONTROL' as record_kind, record_id, file_name from stage_controls
  union all select 'DETAIL', record_id, file_name from stage_details)
select r.record_kind, r.record_id, r.file_name, 'E' as record_status, f.error_code
from r join f using (file_name)
"""
