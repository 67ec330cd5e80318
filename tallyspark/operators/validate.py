"""File-level and line-level validation of billing feeds.

``validate_files`` reconciles each staged file's header and trailer with its
detail lines and reports the first failed check.  The work is two per-file
aggregates (controls and details) joined on the file name, so the detail scan
is a single pass with map-side partial aggregation whatever the file sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.columns import MONEY_SUM, document_key, is_live

# File checks in the order they are applied; the first failure is reported.
FILE_CHECK_ORDER = (
    "BAT005",  # no header record
    "BAT009",  # more than two control records
    "BAT006",  # exactly one control record
    "BAT003",  # header batch differs from the batch named in the file name
    "BAT010",  # no detail lines
    "BAT011",  # trailer line count missing or not positive
    "BAT001",  # trailer line count differs from the detail count
    "BAT012",  # detail amount total not positive
    "BAT013",  # trailer amount missing or not positive
    "BAT002",  # trailer amount differs from the detail total
    "BAT004",  # header and trailer batch differ, or either is missing
    "BAT015",  # an expenditure date holds the sentinel 01001900
)
ORPHAN_CODE = "BAT014"
SENTINEL_DATE = "01001900"


def file_control_totals(controls: DataFrame) -> DataFrame:
    """One row per file with new control records: header and trailer values and counts."""
    new = controls.filter(F.col("record_status") == "N")
    is_hdr = F.col("hdr_ftr") == 1
    is_trl = F.col("hdr_ftr") == 4
    expected = F.split_part(F.col("file_name"), F.lit("_"), F.lit(2))
    return (
        new.groupBy("file_name")
        .agg(
            F.count_if(is_hdr).alias("headers"),
            F.count_if(is_trl).alias("trailers"),
            F.count(F.lit(1)).alias("controls"),
            F.max(F.when(is_hdr, F.col("batch_number"))).alias("header_batch"),
            F.max(F.when(is_trl, F.col("batch_number"))).alias("trailer_batch"),
            F.max(F.when(is_trl, F.col("lines_total"))).alias("trailer_count"),
            F.max(F.when(is_trl, F.col("lines_total_amount"))).alias("trailer_amount"),
            F.bool_or(is_hdr & F.col("batch_number").isNotNull()
                      & (F.col("batch_number") != expected)).alias("header_batch_unexpected"),
        )
        .withColumn("expected_batch", expected)
    )


def file_detail_totals(details: DataFrame) -> DataFrame:
    """One row per file with new detail lines: count, plain amount total, sentinel flag."""
    new = details.filter(F.col("record_status") == "N")
    return new.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("detail_count"),
        F.sum("amount").cast(MONEY_SUM).alias("detail_amount_raw"),
        F.bool_or(F.trim(F.col("expenditure_item_date")) == SENTINEL_DATE).alias("has_sentinel"),
    )


def first_failed_check() -> Column:
    """The first of FILE_CHECK_ORDER that fails, from a file's control and detail totals."""
    hb, tb = F.col("header_batch"), F.col("trailer_batch")
    tcount, tamount = F.col("trailer_count"), F.col("trailer_amount")
    fails = {
        "BAT005": F.col("headers") == 0,
        "BAT009": F.col("controls") > 2,
        "BAT006": F.col("controls") == 1,
        "BAT003": F.col("header_batch_unexpected"),
        "BAT010": F.col("detail_count") == 0,
        "BAT011": tcount.isNull() | (tcount <= 0),
        "BAT001": tcount != F.col("detail_count"),
        "BAT012": F.col("detail_amount") <= 0,
        "BAT013": tamount.isNull() | (tamount <= 0),
        "BAT002": tamount != F.col("detail_amount"),
        "BAT004": hb.isNull() | tb.isNull() | (hb != tb),
        "BAT015": F.col("has_sentinel"),
    }
    return F.coalesce(*[F.when(fails[code], F.lit(code)) for code in FILE_CHECK_ORDER])


def validate_files(controls: DataFrame, details: DataFrame) -> DataFrame:
    """Check every file that has new control records; ``error_code`` is the first failure or NULL.

    Returns file_name, detail_count, detail_amount, error_code plus the header
    and trailer values used to fill message templates.
    """
    c = file_control_totals(controls)
    d = file_detail_totals(details)
    j = c.join(d, "file_name", "left")
    count = F.coalesce(F.col("detail_count"), F.lit(0)).cast("bigint")
    amount = F.coalesce(F.col("detail_amount_raw"), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)
    j = j.withColumn("detail_count", count).withColumn("detail_amount", amount)
    return j.withColumn("error_code", first_failed_check()).select(
        "file_name", "detail_count", "detail_amount", "error_code",
        "header_batch", "trailer_batch", "trailer_count", "trailer_amount", "expected_batch",
    )


def find_orphan_details(controls: DataFrame, details: DataFrame) -> DataFrame:
    """Files with new detail lines but no new control record, flagged BAT014."""
    new_controls = controls.filter(F.col("record_status") == "N").select("file_name")
    return (
        details.filter(F.col("record_status") == "N")
        .join(new_controls, "file_name", "left_anti")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("detail_count"))
        .withColumn("error_code", F.lit(ORPHAN_CODE))
    )


def cascade_document_errors(lines: DataFrame) -> DataFrame:
    """Fail all live lines of a (file, batch, document, FY) group once one of its lines failed.

    The failed groups are found by an aggregate (partial aggregation absorbs a
    hot document) and joined back, rather than by a window that would put a
    whole group in one task.
    """
    doc = document_key()
    keyed = lines.withColumn("_document", doc)
    cascades = (F.col("_document") != "") & F.col("can_fy").isNotNull()
    keys = ["file_name", "batch_number", "_document", "can_fy"]
    failed = (
        keyed.filter(cascades & (F.col("record_status") == "E"))
        .select(*keys).distinct().withColumn("_group_failed", F.lit(True))
    )
    j = keyed.join(failed, [keyed[k].eqNullSafe(failed[k]) for k in keys], "left") \
        .select(keyed["*"], failed["_group_failed"])
    hit = F.coalesce(F.col("_group_failed"), F.lit(False)) & is_live()
    return j.withColumn("_hit", hit).withColumns({
        "record_status": F.when(F.col("_hit"), F.lit("E")).otherwise(F.col("record_status")),
        "error_code": F.when(F.col("_hit"), F.lit(None).cast("string")).otherwise(F.col("error_code")),
        "error_message": F.when(F.col("_hit"), F.lit("TXN018")).otherwise(F.col("error_message")),
    }).drop("_document", "_group_failed", "_hit")


# ---------------------------------------------------------------- jobs

def validate_billing_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return validate_files(t.stage_controls, t.stage_details).select(
        "file_name", "detail_count", "detail_amount", "error_code")


def find_orphan_details_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return find_orphan_details(t.stage_controls, t.stage_details)


def cascade_document_errors_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    lines = t.ledger_lines.filter(F.col("tier") == "INTERFACE")
    return cascade_document_errors(lines).select(
        "detail_id", "record_status", "error_code", "error_message")


# ---------------------------------------------------------------- reference SQL

VALIDATE_BILLING_FILES_SQL = """
with c as (
  select file_name,
         count(*) filter (where hdr_ftr = 1) as headers,
         count(*) as controls,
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
j as (
  select c.*, coalesce(d.n, 0) as detail_count,
         cast(coalesce(d.amt, 0) as decimal(28,2)) as detail_amount,
         coalesce(d.sentinel, false) as sentinel
  from c left join d using (file_name))
select file_name, detail_count, detail_amount,
  case when headers = 0 then 'BAT005'
       when controls > 2 then 'BAT009'
       when controls = 1 then 'BAT006'
       when coalesce(hb_bad, false) then 'BAT003'
       when detail_count = 0 then 'BAT010'
       when tcnt is null or tcnt <= 0 then 'BAT011'
       when tcnt <> detail_count then 'BAT001'
       when detail_amount <= 0 then 'BAT012'
       when tamt is null or tamt <= 0 then 'BAT013'
       when tamt <> detail_amount then 'BAT002'
       when hb is null or tb is null or hb <> tb then 'BAT004'
       when sentinel then 'BAT015'
  end as error_code
from j
"""

FIND_ORPHAN_DETAILS_SQL = """
select file_name, count(*) as detail_count, 'BAT014' as error_code
from stage_details d
where record_status = 'N'
  and not exists (select 1 from stage_controls c
                  where c.file_name = d.file_name and c.record_status = 'N')
group by file_name
"""

CASCADE_DOCUMENT_ERRORS_SQL = """
with l as (
  select *, trim(coalesce(document_ref, '') || coalesce(document_number, '')) as doc
  from ledger_lines where tier = 'INTERFACE'),
f as (
  select distinct file_name, batch_number, doc, can_fy from l
  where record_status = 'E' and doc <> '' and can_fy is not null)
select l.detail_id,
  case when f.doc is not null and l.record_status in ('N','V','P') then 'E' else l.record_status end as record_status,
  case when f.doc is not null and l.record_status in ('N','V','P') then null else l.error_code end as error_code,
  case when f.doc is not null and l.record_status in ('N','V','P') then 'TXN018' else l.error_message end as error_message
from l left join f
  on l.file_name is not distinct from f.file_name
 and l.batch_number is not distinct from f.batch_number
 and l.doc = f.doc and l.can_fy = f.can_fy
"""
