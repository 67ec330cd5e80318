"""Budgets of funds against what was committed, obligated and paid, and which obligations payments use up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.columns import MONEY, MONEY_SUM, document_key, signed_amount

COMMITMENTS = ("040",)
OBLIGATIONS = ("050", "059")
DISBURSEMENTS = ("181", "191")


def budget_entries(funds: DataFrame) -> DataFrame:
    """All budget entries of all funds: can, can_fy and available."""
    return funds.select(F.explode("budgets").alias("entry")).select("entry.can", "entry.can_fy", "entry.available")


def available_budgets(funds: DataFrame) -> DataFrame:
    """What all entries of a CAN and fiscal year make available together."""
    return budget_entries(funds).groupBy("can", "can_fy").agg(F.coalesce(F.sum("available"), F.lit(0)).cast(MONEY_SUM).alias("available"))


def status_of_funds(funds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Budget, commitments, obligations and disbursements per CAN and fiscal year, and what remains.

    Entries and posted lines are stacked and summed once, so pairs that only one side has
    appear, NULLs group with NULLs, and a busy CAN is summed in part before the shuffle.
    """
    used = {"committed": COMMITMENTS, "obligated": OBLIGATIONS, "disbursed": DISBURSEMENTS}
    tcodes = [t for codes in used.values() for t in codes]
    lines = ledger.filter((F.col("record_status") == "P") & F.col("tcode").isin(tcodes)).select(
        "can", "can_fy", *[F.when(F.col("tcode").isin(*codes), signed_amount()).alias(name) for name, codes in used.items()])
    both = budget_entries(funds).withColumnRenamed("available", "budget").unionByName(lines, allowMissingColumns=True)
    sums = both.groupBy("can", "can_fy").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("budget", *used)])
    return sums.withColumns({
        "remaining": (F.col("budget") - F.col("obligated")).cast(MONEY_SUM), "unpaid": (F.col("obligated") - F.col("disbursed")).cast(MONEY_SUM),
        "overspent": F.col("budget") < F.col("obligated")})


def allocate_disbursements(ledger: DataFrame) -> DataFrame:
    """Which obligation lines each disbursement pays, oldest first, within a document, CAN and fiscal year.

    Obligations and disbursements are laid end to end on one scale each.  Every end on either
    scale closes a stretch that belongs to one obligation and one disbursement, so one pass
    over the ends in descending order gives all pairs; lines are never joined with each other.
    What is left of a source has a NULL use_id, what a use lacks a NULL source_id.
    """
    amount = F.when(F.col("tcode").isin(*DISBURSEMENTS), -signed_amount()).otherwise(signed_amount())
    group = ["document", "can", "can_fy"]
    lines = ledger.filter((F.col("record_status") == "P") & F.col("tcode").isin(*OBLIGATIONS, *DISBURSEMENTS)).select(
        document_key().alias("document"), "can", "can_fy", "accounting_date", "detail_id", amount.alias("_value")).filter("_value <> 0")
    lines = lines.withColumn("_source", F.col("_value") > 0).repartition(*group)
    oldest_first = Window.partitionBy(*group, "_source").orderBy(F.asc_nulls_last("accounting_date"), "detail_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = lines.withColumn("_end", F.sum(F.abs("_value")).over(oldest_first).cast(MONEY_SUM))
    downwards = Window.partitionBy(*group).orderBy(F.desc("_end"), "_source")

    def covering(side: Column) -> Column:
        """The line of one side whose end is the next at or above this one."""
        return F.last(F.when(side, F.col("detail_id")), ignorenulls=True).over(downwards.rowsBetween(Window.unboundedPreceding, 0))

    below = F.coalesce(F.lead("_end").over(downwards), F.lit(0))
    return ends.select(covering(F.col("_source")).alias("source_id"), covering(~F.col("_source")).alias("use_id"),
                       (F.col("_end") - below).cast(MONEY).alias("amount")).filter("amount > 0")


# ---------------------------------------------------------------- jobs

def status_of_funds_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return status_of_funds(t.funds, t.ledger_lines)


def allocate_disbursements_job(spark: SparkSession, root: str) -> DataFrame:
    return allocate_disbursements(tables.load(spark, root, tables.LEDGER_LINES))


# ---------------------------------------------------------------- reference SQL

STATUS_OF_FUNDS_SQL = """
with b as (
  select e.can as can, e.can_fy as can_fy, sum(coalesce(e.available, 0)) as budget
  from (select unnest(budgets) as e from funds) group by 1, 2),
l as (
  select can, can_fy, coalesce(sum(s) filter (where tcode = '040'), 0) as committed,
    coalesce(sum(s) filter (where tcode in ('050', '059')), 0) as obligated, coalesce(sum(s) filter (where tcode in ('181', '191')), 0) as disbursed
  from (select *, case when reverse_code = '2' then -amount else amount end as s from ledger_lines
        where record_status = 'P' and tcode in ('040', '050', '059', '181', '191')) group by 1, 2),
k as (select can, can_fy from b union select can, can_fy from l),
j as (
  select k.can, k.can_fy, coalesce(budget, 0) as budget, coalesce(committed, 0) as committed, coalesce(obligated, 0) as obligated, coalesce(disbursed, 0) as disbursed
  from k left join b on k.can is not distinct from b.can and k.can_fy is not distinct from b.can_fy
         left join l on k.can is not distinct from l.can and k.can_fy is not distinct from l.can_fy)
select *, budget - obligated as remaining, obligated - disbursed as unpaid, budget - obligated < 0 as overspent from j
"""

# Each pair of lines is compared here: their stretches overlap by what one pays of the other.
ALLOCATE_DISBURSEMENTS_SQL = """
with v as (
  select detail_id, trim(coalesce(document_ref, '') || coalesce(document_number, '')) as d, can, can_fy, accounting_date,
    amount * (case when tcode in ('050', '059') then 1 else -1 end) * (case when reverse_code = '2' then -1 else 1 end) as value
  from ledger_lines where record_status = 'P' and tcode in ('050', '059', '181', '191') and amount <> 0),
e as (select *, value > 0 as source, sum(abs(value)) over (partition by d, can, can_fy, value > 0 order by accounting_date nulls last, detail_id) as hi from v),
x as (select *, hi - abs(value) as lo from e),
p as (
  select s.detail_id as source_id, u.detail_id as use_id, least(s.hi, u.hi) - greatest(s.lo, u.lo) as amount
  from x s join x u on s.source and not u.source and s.d = u.d and s.can is not distinct from u.can and s.can_fy is not distinct from u.can_fy
    and least(s.hi, u.hi) > greatest(s.lo, u.lo)),
r as (
  select detail_id, source, abs(value) - coalesce((select sum(amount) from p where p.source_id = detail_id or p.use_id = detail_id), 0) as rest from x)
select * from p
union all select case when source then detail_id end, case when not source then detail_id end, rest from r where rest > 0
"""
