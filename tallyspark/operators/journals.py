"""General ledger journals: comparing them with the ledger lines behind them, posting, balances and ledger corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.columns import MONEY_SUM
from tallyspark.sources.snapshot import publish_snapshot, publish_tables

PRIMARY_LEDGER = 1
POSTED, UNPOSTED = "P", "U"


def _total(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0)).cast(MONEY_SUM)


def journal_lines(journals: DataFrame) -> DataFrame:
    """One row per journal line, with the journal's header and period."""
    return journals.select("je_header_id", "period_name", F.explode("lines").alias("line")).select("je_header_id", "period_name", "line.*")


# ---------------------------------------------------------------- comparison with the ledger

def reconcile_ledger_to_journals(ledger: DataFrame, journals: DataFrame) -> DataFrame:
    """Accounting events whose posted ledger lines and journal lines disagree, with the first reason that applies.

    Both sides are totals per event before they meet, so an event with very many lines costs
    one row.  Lines without an event are left out.
    """
    lines = ledger.filter((F.col("record_status") == "P") & F.col("event_id").isNotNull()).groupBy("event_id").agg(
        _total("amount").alias("ledger_amount"), F.lit(True).alias("_in_ledger"))
    entries = journals.select(F.explode("lines").alias("line")).filter("line.event_id IS NOT NULL").groupBy("line.event_id").agg(
        _total("line.debit").alias("debit"), _total("line.credit").alias("credit"), F.lit(True).alias("_in_journals"))
    both = lines.join(entries, "event_id", "full").fillna(False, ["_in_ledger", "_in_journals"])
    amounts = [F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("ledger_amount", "debit", "credit")]
    reason = (F.when(~F.col("_in_journals"), "NO JOURNAL").when(~F.col("_in_ledger"), "NO LEDGER LINES")
              .when(F.col("debit") != F.col("credit"), "UNBALANCED").when(F.col("debit") != F.col("ledger_amount"), "AMOUNT"))
    return both.select("event_id", *amounts, reason.alias("reason")).filter("reason IS NOT NULL")


# ---------------------------------------------------------------- trial balance

def _numbered_periods(periods: DataFrame) -> DataFrame:
    """Periods that aren't adjustments, numbered in order of their start; the calendar is one small array."""
    ordered = F.array_sort(F.collect_list(F.struct("start_date", "period_name")))
    return periods.filter("adjustment_flag = 'N'").agg(ordered.alias("_all")).select(F.posexplode("_all").alias("_period", "_row")).select(
        "_period", F.col("_row.period_name").alias("period_name"))


def _posted_lines(journals: DataFrame, ledger: int) -> DataFrame:
    return journal_lines(journals.filter((F.col("status") == POSTED) & (F.col("ledger_id") == ledger)))


def trial_balance(journals: DataFrame, periods: DataFrame, ledger: int = PRIMARY_LEDGER) -> DataFrame:
    """Opening balance, activity and closing balance of each account in each period of one ledger.

    Accounts have a row for every period from their first activity to the last period in which
    any account has some.  Lines whose journal names no such period are left out;
    `lines_without_period` reports them.  An account's totals per period are one short
    array, so quiet periods and running balances need neither a join nor a window.
    """
    numbered = _numbered_periods(periods)
    activity = _posted_lines(journals, ledger).join(numbered, "period_name").groupBy("account_string", "_period").agg(
        _total("debit").alias("debits"), _total("credit").alias("credits"))
    accounts = activity.groupBy("account_string").agg(F.min("_period").alias("_first"), F.collect_list(F.struct("_period", "debits", "credits")).alias("_activity"))
    rows = accounts.crossJoin(activity.agg(F.max("_period").alias("_last"))).select(
        "account_string", "_activity", F.explode(F.sequence("_first", "_last")).alias("_period"))

    def sum_where(kept, value) -> Column:
        return F.aggregate(F.filter("_activity", kept), F.lit(0).cast(MONEY_SUM), lambda total, entry: (total + value(entry)).cast(MONEY_SUM))

    now = F.col("_period")
    rows = rows.select("account_string", "_period",
                       sum_where(lambda e: e["_period"] < now, lambda e: e["debits"] - e["credits"]).alias("opening"),
                       sum_where(lambda e: e["_period"] == now, lambda e: e["debits"]).alias("debits"),
                       sum_where(lambda e: e["_period"] == now, lambda e: e["credits"]).alias("credits"))
    closing = (F.col("opening") + F.col("debits") - F.col("credits")).cast(MONEY_SUM)
    return rows.join(numbered, "_period").select("account_string", "period_name", "opening", "debits", "credits", closing.alias("closing"))


def lines_without_period(journals: DataFrame, periods: DataFrame, ledger: int = PRIMARY_LEDGER) -> DataFrame:
    """Posted lines that the trial balance leaves out: their number and sums by the period that their journal names."""
    return _posted_lines(journals, ledger).join(_numbered_periods(periods), "period_name", "left_anti").groupBy("period_name").agg(
        F.count(F.lit(1)).alias("lines"), _total("debit").alias("debits"), _total("credit").alias("credits"))


def write_trial_balance(journals: DataFrame, periods: DataFrame, folder: str, ledger: int = PRIMARY_LEDGER) -> int:
    """Publish the tables `balance` and `left_out` together; returns the status of `publish_tables`."""
    return publish_tables(journals.sparkSession, {"balance": trial_balance(journals, periods, ledger),
                                                  "left_out": lines_without_period(journals, periods, ledger)}, folder)


# ---------------------------------------------------------------- posting

def post_journals(journals: DataFrame, periods: DataFrame, ledger: int = PRIMARY_LEDGER) -> DataFrame:
    """Each unposted journal with the first reason against posting it, and its status after the run.

    A batch posts as a whole: one journal with a reason holds back all of its batch.
    """
    opened = periods.filter("closing_status = 'O'").select("period_name").distinct().withColumn("_open", F.lit(True))
    unposted = journals.filter(F.col("status") == UNPOSTED).join(opened, "period_name", "left")

    def total(side: str) -> Column:
        return F.aggregate("lines", F.lit(0).cast(MONEY_SUM), lambda t, line: (t + F.coalesce(line[side], F.lit(0))).cast(MONEY_SUM))

    def elsewhere(c: Column) -> Column:
        return ~c.eqNullSafe(F.lit(ledger))

    reason = (F.when(elsewhere(F.col("ledger_id")) | F.exists("lines", lambda line: elsewhere(line["ledger_id"])), "LEDGER")
              .when(F.col("_open").isNull(), "PERIOD").when(F.size("lines") == 0, "NO LINES").when(total("debit") != total("credit"), "UNBALANCED"))
    found = unposted.select("je_header_id", "je_batch_id", reason.alias("reason"))
    held = found.filter("reason IS NOT NULL").select("je_batch_id").distinct().withColumn("_held", F.lit(True))
    return found.join(held, "je_batch_id", "left").select("je_header_id", "je_batch_id", "reason", F.when(F.col("_held"), UNPOSTED).otherwise(POSTED).alias("status"))


def write_posted_journals(journals: DataFrame, periods: DataFrame, folder: str, posted_at: dt.datetime, ledger: int = PRIMARY_LEDGER) -> int:
    """Publish the journals with all batches posted that can be, stamped `posted_at`.

    Readers see the new version as a whole or not at all, so no batch is ever partly posted.
    A run over the published journals finds nothing more to post.
    """
    posted = post_journals(journals, periods, ledger).filter(F.col("status") == POSTED).select("je_header_id", F.lit(True).alias("_posts"))
    new = {"status": F.lit(POSTED), "posted_date": F.lit(posted_at)}
    kinds = dict(journals.dtypes)
    updated = journals.join(posted, "je_header_id", "left").select(
        *[F.when(F.col("_posts"), new[c].cast(kinds[c])).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in journals.columns])
    return publish_snapshot(journals.sparkSession, updated, folder)


# ---------------------------------------------------------------- ledger corrections

def ledger_fixes(journals: DataFrame) -> DataFrame:
    """Requests to correct the ledger of a batch, one row per batch (je_batch_id, fix_ledger_id and the expected counts).

    Requests for one batch that differ name no ledger, so that none of them is carried out.
    """
    asked = F.struct("fix_ledger_id", "expected_headers", "expected_lines")
    per_batch = journals.filter("fix_ledger_id IS NOT NULL").groupBy("je_batch_id").agg(F.min(asked).alias("_one"), F.max(asked).alias("_other"))
    return per_batch.select("je_batch_id", F.when(F.col("_one").eqNullSafe(F.col("_other")), F.col("_one")).alias("_one")).select("je_batch_id", "_one.*")


def fix_journal_ledger(headers: DataFrame, lines: DataFrame, fixes: DataFrame) -> DataFrame:
    """For each requested batch, how many headers and lines it has, and whether its ledger is corrected.

    ``headers`` has je_header_id and je_batch_id, ``lines`` has je_header_id.  A fix applies only
    if both counts are those that its requester expects.
    """
    asked = headers.join(fixes.select("je_batch_id"), "je_batch_id", "left_semi").select("je_batch_id", "je_header_id")
    per_header = lines.join(asked, "je_header_id", "left_semi").groupBy("je_header_id").agg(F.count(F.lit(1)).alias("lines"))
    counts = asked.join(per_header, "je_header_id", "left").groupBy("je_batch_id").agg(
        F.count(F.lit(1)).alias("headers"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"))
    out = fixes.join(counts, "je_batch_id", "left").fillna(0, ["headers", "lines"])
    fits = F.col("fix_ledger_id").isNotNull() & (F.col("headers") == F.col("expected_headers")) & (F.col("lines") == F.col("expected_lines"))
    out = out.withColumn("applied", F.coalesce(fits, F.lit(False)))
    changed = [F.when(F.col("applied"), F.col(c)).otherwise(0).alias(f"{c}_changed") for c in ("headers", "lines")]
    return out.select("je_batch_id", "fix_ledger_id", "expected_headers", "expected_lines", "headers", "lines", *changed, "applied")


def corrected_journals(headers: DataFrame, lines: DataFrame, fixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with the ledger id of all batches whose fix applies; every other row as it is."""
    ledgers = fix_journal_ledger(headers, lines, fixes).filter("applied").select("je_batch_id", F.col("fix_ledger_id").alias("_ledger"))
    per_header = headers.select("je_header_id", "je_batch_id").join(ledgers, "je_batch_id").select("je_header_id", "_ledger")

    def corrected(table: DataFrame, fixed: DataFrame, key: str) -> DataFrame:
        ledger = F.coalesce("_ledger", "ledger_id").alias("ledger_id")
        return table.join(fixed, key, "left").select(*[ledger if c == "ledger_id" else F.col(c) for c in table.columns])

    return corrected(headers, ledgers, "je_batch_id"), corrected(lines, per_header, "je_header_id")


def write_journal_ledger_fix(headers: DataFrame, lines: DataFrame, fixes: DataFrame, folder: str) -> int:
    """Publish the corrected tables `headers` and `lines` together, so that no reader sees one without the other."""
    new_headers, new_lines = corrected_journals(headers, lines, fixes)
    return publish_tables(headers.sparkSession, {"headers": new_headers, "lines": new_lines}, folder)


# ---------------------------------------------------------------- jobs

def reconcile_ledger_to_journals_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return reconcile_ledger_to_journals(t.ledger_lines, t.journals)


def trial_balance_job(spark: SparkSession, root: str, ledger: int = PRIMARY_LEDGER) -> DataFrame:
    t = tables.Tables(spark, root)
    return trial_balance(t.journals, t.fiscal_periods, ledger)


def post_journals_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return post_journals(t.journals, t.fiscal_periods)


def fix_journal_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    journals = tables.load(spark, root, tables.JOURNALS)
    return fix_journal_ledger(journals.drop("lines"), journal_lines(journals), ledger_fixes(journals))


# ---------------------------------------------------------------- reference SQL

RECONCILE_LEDGER_TO_JOURNALS_SQL = """
with l as (select event_id, sum(coalesce(amount, 0)) as a from ledger_lines where record_status = 'P' and event_id is not null group by 1),
x as (select unnest(lines) as e from journals),
j as (select e.event_id as event_id, sum(coalesce(e.debit, 0)) as d, sum(coalesce(e.credit, 0)) as c from x where e.event_id is not null group by 1),
b as (
  select coalesce(l.event_id, j.event_id) as event_id, coalesce(a, 0) as ledger_amount, coalesce(d, 0) as debit, coalesce(c, 0) as credit,
    case when j.event_id is null then 'NO JOURNAL' when l.event_id is null then 'NO LEDGER LINES'
         when d <> c then 'UNBALANCED' when d <> a then 'AMOUNT' end as reason
  from l full join j on l.event_id = j.event_id)
select * from b where reason is not null
"""

TRIAL_BALANCE_SQL = """
with p as (select period_name, row_number() over (order by start_date, period_name) as n from fiscal_periods where adjustment_flag = 'N'),
x as (select period_name, unnest(lines) as e from journals where status = 'P' and ledger_id = 1),
a as (select e.account_string as account_string, n, sum(coalesce(e.debit, 0)) as d, sum(coalesce(e.credit, 0)) as c from x join p using (period_name) group by 1, 2),
f as (select account_string, min(n) as first from a group by 1),
g as (select f.account_string, p.n, p.period_name from f join p on p.n >= f.first and p.n <= (select max(n) from a)),
r as (
  select g.account_string, g.period_name, coalesce(a.d, 0) as debits, coalesce(a.c, 0) as credits,
    sum(coalesce(a.d, 0) - coalesce(a.c, 0)) over (partition by g.account_string order by g.n) as closing
  from g left join a on a.account_string is not distinct from g.account_string and a.n = g.n)
select account_string, period_name, closing - debits + credits as opening, debits, credits, closing from r
"""

POST_JOURNALS_SQL = """
with u as (
  select je_header_id, je_batch_id,
    case when ledger_id is distinct from 1 or len(list_filter(lines, lambda x: x.ledger_id is distinct from 1)) > 0 then 'LEDGER'
         when period_name is null or period_name not in (select period_name from fiscal_periods where closing_status = 'O') then 'PERIOD'
         when len(lines) = 0 then 'NO LINES'
         when coalesce(list_sum(list_transform(lines, lambda x: coalesce(x.debit, 0))), 0)
           <> coalesce(list_sum(list_transform(lines, lambda x: coalesce(x.credit, 0))), 0) then 'UNBALANCED' end as reason
  from journals where status = 'U')
select je_header_id, je_batch_id, reason,
  case when count(reason) over (partition by je_batch_id) = 0 then 'P' else 'U' end as status
from u
"""

FIX_JOURNAL_LEDGER_SQL = """
with r as (
  select je_batch_id, count(distinct (fix_ledger_id, expected_headers, expected_lines)) as kinds,
    min(fix_ledger_id) as l, min(expected_headers) as eh, min(expected_lines) as el
  from journals where fix_ledger_id is not null group by 1),
b as (select je_batch_id, count(*) as headers, sum(len(lines)) as lines from journals group by 1),
m as (
  select r.je_batch_id, case when kinds = 1 then l end as fix_ledger_id, case when kinds = 1 then eh end as expected_headers,
    case when kinds = 1 then el end as expected_lines, headers, lines, coalesce(kinds = 1 and headers = eh and lines = el, false) as applied
  from r join b using (je_batch_id))
select *, case when applied then headers else 0 end as headers_changed, case when applied then lines else 0 end as lines_changed from m
"""
