"""Ledger, card and grant reports.

Reports aggregate first and rank or window only over the aggregates, whose
size is bounded by the number of groups (CANs, years, batches, days), never by
the number of lines.  A CAN holding a large share of the lines therefore costs
one pre-aggregated row per group, not one oversized task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.columns import MONEY_SUM, document_key, fiscal_year, signed_amount
from tallyspark.operators import derive

OBLIGATIONS = ("050", "059")
DISBURSEMENTS = ("181", "191")
FISCAL_MONTHS = ("oct", "nov", "dec", "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep")
CALENDAR_MONTH = {name: (i + 9) % 12 + 1 for i, name in enumerate(FISCAL_MONTHS)}


def posted(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("record_status") == "P").withColumn("signed", signed_amount())


def ledger_balance_rollup(ledger: DataFrame) -> DataFrame:
    """Posted net and line count per (can, can_fy, tcode), with CAN-year, CAN and grand subtotals."""
    g = posted(ledger).rollup("can", "can_fy", "tcode").agg(
        F.sum("signed").cast(MONEY_SUM).alias("net"), F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return g.select("can", "can_fy", "tcode", level.cast("int").alias("level"), "net", "lines")


def obligation_trend_by_year(ledger: DataFrame) -> DataFrame:
    per_year = (posted(ledger).filter((F.col("tcode") == "050") & F.col("can_fy").isNotNull())
                .groupBy("can", "can_fy").agg(F.sum("signed").cast(MONEY_SUM).alias("net")))
    w = Window.partitionBy("can").orderBy("can_fy")
    out = per_year.withColumn("prior_fy", F.lag("can_fy").over(w)).withColumn("prior_net", F.lag("net").over(w))
    return out.withColumn("change", (F.col("net") - F.col("prior_net")).cast("decimal(29,2)")).select(
        "can", "can_fy", "net", "prior_fy", "prior_net", "change")


def open_obligation_aging(ledger: DataFrame, as_of: str = "2024-09-30", dormant_days: int = 365) -> DataFrame:
    """Documents whose posted obligations and disbursements differ, and how long they have been still.

    Lines after ``as_of`` or without an accounting date don't count; a document that is
    disbursed beyond its obligation has a negative open amount.
    """
    day = F.lit(as_of).cast("date")
    lines = ledger.filter((F.col("record_status") == "P") & F.col("tcode").isin(*OBLIGATIONS, *DISBURSEMENTS)
                          & (F.col("accounting_date") <= day))

    def total(tcodes: tuple[str, ...]) -> Column:
        return F.coalesce(F.sum(F.when(F.col("tcode").isin(*tcodes), signed_amount())), F.lit(0)).cast(MONEY_SUM)

    out = lines.groupBy(document_key().alias("document"), "can", "can_fy").agg(
        total(OBLIGATIONS).alias("obligated"), total(DISBURSEMENTS).alias("disbursed"),
        F.max("accounting_date").alias("last_activity"))
    age = F.datediff(day, "last_activity")
    return out.withColumn("open_amount", (F.col("obligated") - F.col("disbursed")).cast(MONEY_SUM)).filter("open_amount <> 0").select(
        "document", "can", "can_fy", "obligated", "disbursed", "open_amount", "last_activity",
        age.alias("age_days"), (age > dormant_days).alias("dormant"))


def error_code_frequency(ledger: DataFrame) -> DataFrame:
    counts = (ledger.filter(F.col("record_status") == "E")
              .groupBy("batch_number", "error_code").agg(F.count(F.lit(1)).alias("failures")))
    per_batch = counts.groupBy("batch_number").agg(F.sum("failures").alias("_batch_failures"))
    out = counts.join(per_batch, counts["batch_number"].eqNullSafe(per_batch["batch_number"])) \
        .select(counts["*"], per_batch["_batch_failures"])
    return out.withColumn("share", (F.col("failures") / F.col("_batch_failures")).cast("double")).drop("_batch_failures")


def daily_posting_volume(ledger: DataFrame) -> DataFrame:
    daily = (posted(ledger).filter(F.col("posting_date").isNotNull())
             .groupBy("posting_date", "batch_number")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("signed").cast(MONEY_SUM).alias("net"))
             .withColumn("fiscal_year", fiscal_year("posting_date")))
    w = (Window.partitionBy("batch_number", "fiscal_year").orderBy("posting_date")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_net", F.sum("net").over(w).cast("decimal(38,2)")).select(
        "posting_date", "batch_number", "fiscal_year", "lines", "net", "running_net")


def top_cans_by_activity(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` CANs with the most posted lines per fiscal year (a top-k report)."""
    counts = (posted(ledger).filter(F.col("can").isNotNull() & F.col("can_fy").isNotNull())
              .groupBy("can_fy", "can").agg(F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy("can_fy").orderBy(F.col("lines").desc(), F.col("can").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("can_fy", "rank", "can", "lines")


DUPLICATE_FIELDS = ("document", "can", "can_fy", "object_class", "tcode", "reverse_code", "amount",
                    "accounting_date", "schedule_number")


def duplicate_ledger_lines(ledger: DataFrame) -> DataFrame:
    """Groups of two or more lines equal in every business field (NULL equal to NULL)."""
    keyed = ledger.withColumn("document", document_key())
    return (keyed.groupBy(*DUPLICATE_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("detail_id").alias("first_detail_id"),
                 F.count_distinct("file_name").alias("files"))
            .filter(F.col("copies") >= 2)
            .select("first_detail_id", "copies", "files"))


def late_arrival_report(ledger: DataFrame, days: int = 90) -> DataFrame:
    lag = F.datediff(F.to_date("last_update_date"), F.col("accounting_date"))
    return ledger.groupBy("batch_number", "can_fy").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(lag > days, F.lit(False))).alias("late"),
        F.max(lag).cast("int").alias("max_lag_days"))


def card_spend_by_month(txns: DataFrame) -> DataFrame:
    """Card spend per program and fiscal year with one column per fiscal month."""
    m = F.month("txn_date")
    sums = [F.coalesce(F.sum(F.when(m == CALENDAR_MONTH[name], F.col("amount"))),
                       F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias(name) for name in FISCAL_MONTHS]
    g = txns.groupBy("program_id", fiscal_year("txn_date").cast("int").alias("fiscal_year")).agg(*sums)
    total = sum((F.col(name) for name in FISCAL_MONTHS[1:]), F.col(FISCAL_MONTHS[0]))
    return g.withColumn("total", total.cast(MONEY_SUM))


DOCUMENT_TYPES = (("040", "Commitment"), ("050", "Obligation"), ("059", "Obligation"))


def grants_reconciliation(grants: DataFrame, projects: DataFrame, ref_values: DataFrame) -> DataFrame:
    """One row per reported grant transaction, history, interface errors and legacy batch 85 conformed."""
    tier = F.col("tier")
    hist = (tier == "HIST") & (F.col("record_status") == "P")
    err = (tier == "INT") & (F.col("record_status") == "E")
    legacy = (tier == "LEGACY") & (F.col("batch") == "85")
    g = grants.filter(hist | err | legacy)
    posted_hist = F.col("je_header_id").isNotNull() & F.col("gl_posted_date").isNotNull() & (F.col("award_amount") != 0)
    is_legacy = F.col("tier") == "LEGACY"
    is_err = F.col("tier") == "INT"
    status = (F.when(is_err, "Error")
              .when(is_legacy, F.when(F.col("gl_posted_date").isNotNull(), "Posted").otherwise("Unposted"))
              .otherwise(F.when(posted_hist, "Posted").otherwise("Unposted")))
    doc_type = F.lit(None).cast("string")
    for code, name in reversed(DOCUMENT_TYPES):
        doc_type = F.when(F.col("transaction_code") == code, name).otherwise(doc_type)
    doc_type = F.when(is_legacy, "Obligation").otherwise(doc_type)
    icd = derive.describe_account_segment(projects, ref_values)
    one_project = (icd.groupBy(F.col("project_name").alias("can"))
                   .agg(F.count(F.lit(1)).alias("_np"), F.max("icd_description").alias("_icd")))
    g = g.join(one_project, "can", "left")
    fy = F.when(is_legacy, derive.expand_digit_year("fy_digit", "parm_date")).otherwise(F.col("fy"))
    g = g.withColumn("doc_status", status)
    return g.select(
        "record_id", "grant_number", fy.cast("int").alias("fiscal_year"), "can",
        F.when(F.col("_np") == 1, F.col("_icd")).alias("icd"),
        "object_class", F.col("award_amount").alias("amount"), "transaction_code",
        doc_type.alias("doc_type"), "doc_status",
        F.when(F.col("doc_status") == "Posted", F.to_date("gl_posted_date")).alias("gl_post_date"),
        F.when(is_legacy, F.col("parm_date")).otherwise(F.to_date("accounting_date")).alias("received_date"),
        F.when(is_err, F.col("error_code")).alias("error_code"),
        F.when(is_err, F.col("error_message")).alias("error_message"))


# ---------------------------------------------------------------- jobs

def ledger_balance_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    return ledger_balance_rollup(tables.load(spark, root, tables.LEDGER_LINES))


def obligation_trend_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return obligation_trend_by_year(tables.load(spark, root, tables.LEDGER_LINES))


def error_code_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    return error_code_frequency(tables.load(spark, root, tables.LEDGER_LINES))


def daily_posting_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_posting_volume(tables.load(spark, root, tables.LEDGER_LINES))


def top_cans_by_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return top_cans_by_activity(tables.load(spark, root, tables.LEDGER_LINES))


def duplicate_ledger_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_ledger_lines(tables.load(spark, root, tables.LEDGER_LINES))


def late_arrival_report_job(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    return late_arrival_report(tables.load(spark, root, tables.LEDGER_LINES), days)


def card_spend_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return card_spend_by_month(tables.load(spark, root, tables.CARD_TXNS))


def grants_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return grants_reconciliation(t.grant_txns, t.project_tasks, t.ref_values)


# ---------------------------------------------------------------- reference SQL

_SIGNED = "case when reverse_code = '2' then -amount else amount end"

LEDGER_BALANCE_ROLLUP_SQL = f"""
select can, can_fy, tcode,
  case grouping(can, can_fy, tcode) when 0 then 0 when 1 then 1 when 3 then 2 else 3 end as level,
  cast(sum({_SIGNED}) as decimal(28,2)) as net, count(*) as lines
from ledger_lines where record_status = 'P'
group by rollup (can, can_fy, tcode)
"""

OBLIGATION_TREND_BY_YEAR_SQL = f"""
with y as (
  select can, can_fy, cast(sum({_SIGNED}) as decimal(28,2)) as net
  from ledger_lines where record_status = 'P' and tcode = '050' and can_fy is not null group by 1, 2)
select can, can_fy, net,
  lag(can_fy) over (partition by can order by can_fy) as prior_fy,
  lag(net) over (partition by can order by can_fy) as prior_net,
  cast(net - lag(net) over (partition by can order by can_fy) as decimal(29,2)) as change
from y
"""

ERROR_CODE_FREQUENCY_SQL = """
select batch_number, error_code, count(*) as failures,
  count(*) / sum(count(*)) over (partition by batch_number) as share
from ledger_lines where record_status = 'E' group by 1, 2
"""

DAILY_POSTING_VOLUME_SQL = f"""
with d as (
  select posting_date, batch_number, cast(year(posting_date + interval 3 month) as int) as fiscal_year,
    count(*) as lines, cast(sum({_SIGNED}) as decimal(28,2)) as net
  from ledger_lines where record_status = 'P' and posting_date is not null group by 1, 2, 3)
select *, cast(sum(net) over (partition by batch_number, fiscal_year order by posting_date
                              range between unbounded preceding and current row) as decimal(38,2)) as running_net
from d
"""

TOP_CANS_BY_ACTIVITY_SQL = """
with c as (
  select can_fy, can, count(*) as lines from ledger_lines
  where record_status = 'P' and can is not null and can_fy is not null group by 1, 2),
r as (select *, cast(row_number() over (partition by can_fy order by lines desc, can) as int) as rank from c)
select can_fy, rank, can, lines from r where rank <= 10
"""

DUPLICATE_LEDGER_LINES_SQL = """
select min(detail_id) as first_detail_id, count(*) as copies, count(distinct file_name) as files
from ledger_lines
group by trim(coalesce(document_ref, '') || coalesce(document_number, '')), can, can_fy, object_class,
  tcode, reverse_code, amount, accounting_date, schedule_number
having count(*) >= 2
"""

LATE_ARRIVAL_REPORT_SQL = """
select batch_number, can_fy, count(*) as lines,
  count(*) filter (where cast(last_update_date as date) - accounting_date > 90) as late,
  cast(max(cast(last_update_date as date) - accounting_date) as int) as max_lag_days
from ledger_lines group by 1, 2
"""

CARD_SPEND_BY_MONTH_SQL = "select program_id, cast(year(txn_date + interval 3 month) as int) as fiscal_year, " + ", ".join(
    f"cast(coalesce(sum(amount) filter (where month(txn_date) = {CALENDAR_MONTH[n]}), 0) as decimal(28,2)) as {n}"
    for n in FISCAL_MONTHS) + ", cast(sum(amount) as decimal(28,2)) as total from card_txns group by 1, 2"

GRANTS_RECONCILIATION_SQL = """
with p as (
  select project_id, max(project_name) as project_name, max(account_string) as account_string
  from project_tasks group by project_id),
i as (select lookup_code, count(*) as n, max(meaning) as meaning from ref_values where lookup_type = 'ICD' group by 1),
d as (
  select p.project_name, case when i.n = 1 then i.meaning end as icd
  from p left join i on i.lookup_code = nullif(trim(split_part(p.account_string, '.', 4)), '')),
one as (select project_name, count(*) as n, max(icd) as icd from d group by 1),
g as (
  select *,
    case when tier = 'INT' then 'Error'
         when tier = 'LEGACY' then case when gl_posted_date is not null then 'Posted' else 'Unposted' end
         when je_header_id is not null and gl_posted_date is not null and award_amount <> 0 then 'Posted'
         else 'Unposted' end as doc_status
  from grant_txns
  where (tier = 'HIST' and record_status = 'P') or (tier = 'INT' and record_status = 'E')
     or (tier = 'LEGACY' and batch = '85'))
select g.record_id, g.grant_number,
  cast(case when g.tier = 'LEGACY' then
    case when regexp_full_match(trim(g.fy_digit), '[0-9]') then
      year(g.parm_date + interval 3 month) - 5
      + (((cast(trim(g.fy_digit) as int) - year(g.parm_date + interval 3 month) + 5) % 10) + 10) % 10 end
    else g.fy end as int) as fiscal_year,
  g.can, case when one.n = 1 then one.icd end as icd, g.object_class, g.award_amount as amount,
  g.transaction_code,
  case when g.tier = 'LEGACY' then 'Obligation' when g.transaction_code = '040' then 'Commitment'
       when g.transaction_code in ('050', '059') then 'Obligation' end as doc_type,
  g.doc_status,
  case when g.doc_status = 'Posted' then cast(g.gl_posted_date as date) end as gl_post_date,
  case when g.tier = 'LEGACY' then g.parm_date else cast(g.accounting_date as date) end as received_date,
  case when g.tier = 'INT' then g.error_code end as error_code,
  case when g.tier = 'INT' then g.error_message end as error_message
from g left join one on one.project_name = g.can
"""


def open_obligation_aging_job(spark: SparkSession, root: str) -> DataFrame:
    return open_obligation_aging(tables.load(spark, root, tables.LEDGER_LINES))


OPEN_OBLIGATION_AGING_SQL = """
with lines as (
  select trim(coalesce(document_ref, '') || coalesce(document_number, '')) as document, can, can_fy, tcode, accounting_date,
         case when reverse_code = '2' then -amount else amount end as signed
  from ledger_lines
  where record_status = 'P' and tcode in ('050', '059', '181', '191') and accounting_date <= date '2024-09-30'),
sums as (
  select document, can, can_fy, coalesce(sum(signed) filter (tcode in ('050', '059')), 0) as obligated,
         coalesce(sum(signed) filter (tcode in ('181', '191')), 0) as disbursed, max(accounting_date) as last_activity
  from lines group by all)
select document, can, can_fy, obligated::decimal(28,2) as obligated, disbursed::decimal(28,2) as disbursed,
       (obligated - disbursed)::decimal(28,2) as open_amount, last_activity,
       date_diff('day', last_activity, date '2024-09-30')::int as age_days,
       date_diff('day', last_activity, date '2024-09-30') > 365 as dormant
from sums where obligated <> disbursed
"""
