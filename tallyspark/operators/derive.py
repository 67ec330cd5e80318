"""Table-wide derivations: legacy fiscal years, account segments, filled messages.

Each derivation is a projection (plus small reference joins), so it runs in a
single map stage over the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.columns import fiscal_year
from tallyspark.operators import lookups, validate


def expand_digit_year(digit: str | Column, on_date: str | Column) -> Column:
    """The one year in [FY-5, FY+4] of ``on_date`` ending in ``digit``; NULL unless a single digit."""
    d = F.trim(F.col(digit) if isinstance(digit, str) else digit)
    f = fiscal_year(on_date)
    year = f - 5 + F.pmod(d.cast("int") - f + 5, F.lit(10))
    return F.when(d.rlike("^[0-9]$"), year.cast("int"))


def expand_fiscal_year(grants: DataFrame) -> DataFrame:
    return grants.filter(F.col("tier") == "LEGACY").select(
        "record_id", "fy_digit", "parm_date", expand_digit_year("fy_digit", "parm_date").alias("fiscal_year"))


def account_segment(account: str | Column, n: int) -> Column:
    """Segment ``n`` of a dot-separated account string, empty positions counted, trimmed; NULL if empty."""
    a = F.col(account) if isinstance(account, str) else account
    seg = F.trim(F.split_part(a, F.lit("."), F.lit(n)))
    return F.when(seg != "", seg)


def describe_account_segment(projects: DataFrame, ref_values: DataFrame) -> DataFrame:
    """One row per project: the ICD code of account segment 4 and its unique description."""
    per_project = projects.groupBy("project_id").agg(
        F.max("project_name").alias("project_name"), F.max("account_string").alias("account_string"))
    coded = per_project.withColumn("icd_code", account_segment("account_string", 4))
    icd = (lookups.lookup_rows(ref_values, "ICD").groupBy(F.col("lookup_code").alias("icd_code"))
           .agg(F.count(F.lit(1)).alias("_n"), F.max("meaning").alias("_meaning")))
    out = coded.join(icd, "icd_code", "left")
    return out.select("project_id", "project_name", "icd_code",
                      F.when(F.col("_n") == 1, F.col("_meaning")).alias("icd_description"))


# Placeholders of file-level messages and the file values that fill them.
FILE_MESSAGE_TOKENS = (
    ("&FILE_NAME", "file_name"),
    ("&DETAIL_CNT", "detail_count"),
    ("&DETAIL_AMT", "detail_amount"),
    ("&TRAILER_CNT", "trailer_count"),
    ("&TRAILER_AMT", "trailer_amount"),
    ("&BATCH_NUMBER", "header_batch"),
    ("&HDR_BATCH", "header_batch"),
    ("&TRL_BATCH", "trailer_batch"),
)


def message_catalog(ref_values: DataFrame) -> DataFrame:
    """Enabled validation messages, one text per code (the lowest text when a code repeats)."""
    return (lookups.lookup_rows(ref_values, "VALIDATION_MESSAGE")
            .filter(F.col("enabled_flag").isNull() | (F.col("enabled_flag") == "Y"))
            .groupBy(F.col("lookup_code").alias("error_code"))
            .agg(F.min("description").alias("message_template")))


def fill_tokens(template: Column, tokens=FILE_MESSAGE_TOKENS) -> Column:
    out = template
    for token, column in tokens:
        out = F.replace(out, F.lit(token), F.coalesce(F.col(column).cast("string"), F.lit("")))
    return out


def file_error_messages(controls: DataFrame, details: DataFrame, ref_values: DataFrame) -> DataFrame:
    failed = validate.validate_files(controls, details).filter(F.col("error_code").isNotNull())
    out = failed.join(message_catalog(ref_values), "error_code", "left")
    return out.select("file_name", "error_code", "message_template",
                      fill_tokens(F.col("message_template")).alias("error_message"),
                      F.lit("E").alias("record_status"))


# ---------------------------------------------------------------- jobs

def expand_fiscal_year_job(spark: SparkSession, root: str) -> DataFrame:
    return expand_fiscal_year(tables.load(spark, root, tables.GRANT_TXNS))


def describe_account_segment_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return describe_account_segment(t.project_tasks, t.ref_values)


def file_error_messages_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return file_error_messages(t.stage_controls, t.stage_details, t.ref_values)


# ---------------------------------------------------------------- reference SQL

EXPAND_FISCAL_YEAR_SQL = """
select record_id, fy_digit, parm_date,
  case when regexp_full_match(trim(fy_digit), '[0-9]') and parm_date is not null then
    cast(year(parm_date + interval 3 month) - 5
         + (((cast(trim(fy_digit) as int) - year(parm_date + interval 3 month) + 5) % 10) + 10) % 10 as int)
  end as fiscal_year
from grant_txns where tier = 'LEGACY'
"""

DESCRIBE_ACCOUNT_SEGMENT_SQL = """
with p as (
  select project_id, max(project_name) as project_name, max(account_string) as account_string
  from project_tasks group by project_id),
c as (select *, nullif(trim(split_part(account_string, '.', 4)), '') as icd_code from p),
i as (select lookup_code, count(*) as n, max(meaning) as meaning from ref_values where lookup_type = 'ICD' group by 1)
select c.project_id, c.project_name, c.icd_code, case when i.n = 1 then i.meaning end as icd_description
from c left join i on i.lookup_code = c.icd_code
"""

FILE_ERROR_MESSAGES_SQL = """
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
j as (
  select c.*, coalesce(d.n, 0) as detail_count, cast(coalesce(d.amt, 0) as decimal(28,2)) as detail_amount,
         coalesce(d.sentinel, false) as sentinel
  from c left join d using (file_name)),
v as (
  select *, case when headers = 0 then 'BAT005' when controls > 2 then 'BAT009'
       when controls = 1 then 'BAT006' when coalesce(hb_bad, false) then 'BAT003'
       when detail_count = 0 then 'BAT010' when tcnt is null or tcnt <= 0 then 'BAT011'
       when tcnt <> detail_count then 'BAT001' when detail_amount <= 0 then 'BAT012'
       when tamt is null or tamt <= 0 then 'BAT013' when tamt <> detail_amount then 'BAT002'
       when hb is null or tb is null or hb <> tb then 'BAT004' when sentinel then 'BAT015' end as error_code
  from j),
m as (
  select lookup_code, min(description) as t from ref_values
  where lookup_type = 'VALIDATION_MESSAGE' and (enabled_flag = 'Y' or enabled_flag is null) group by 1)
select v.file_name, v.error_code, m.t as message_template,
  replace(replace(replace(replace(replace(replace(replace(replace(m.t,
    '&FILE_NAME', v.file_name), '&DETAIL_CNT', cast(v.detail_count as varchar)),
    '&DETAIL_AMT', cast(v.detail_amount as varchar)), '&TRAILER_CNT', coalesce(cast(v.tcnt as varchar), '')),
    '&TRAILER_AMT', coalesce(cast(v.tamt as varchar), '')), '&BATCH_NUMBER', coalesce(v.hb, '')),
    '&HDR_BATCH', coalesce(v.hb, '')), '&TRL_BATCH', coalesce(v.tb, '')) as error_message,
  'E' as record_status
from v left join m on m.lookup_code = v.error_code
where v.error_code is not null
"""
