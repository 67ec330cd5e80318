"""Accounting strings of billing lines and the ids of their account combinations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.operators.lookups import DEFAULT_AS_OF

SEGMENT_MARK = "."
# Segments that a line sets in its project's account, by position.
FUND, YEAR, OBJECT_CLASS, LEDGER_ACCOUNT = 1, 2, 10, 11
UNKNOWN_COMBINATION = "No account combination exists for the line"


def fund_for_year(fund: Column, fiscal_year: Column) -> Column:
    """A fund's year is in characters 7-10; funds whose character 11 is above 1 keep theirs."""
    lasting = F.coalesce(F.substring(fund, 11, 1).try_cast("int") > 1, F.lit(False))
    return F.when(lasting, fund).otherwise(F.trim(F.concat(F.substring(fund, 1, 6), fiscal_year, F.substring(fund, 11, 1 << 20))))


def build_accounts(lines: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct (can, can_fy, object_class, ledger_account) of ``lines``, each with its ``account``.

    The account of the CAN's project takes the line's year, object class and ledger account;
    lines without a column ``ledger_account`` keep the project's.  The account is NULL if the
    CAN has none or several, if it has too few segments, or if the line lacks a value for it.
    """
    if "ledger_account" not in lines.columns:
        lines = lines.withColumn("ledger_account", F.lit(None).cast("string"))
    asked = lines.select("can", F.col("can_fy").cast("string").alias("can_fy"), "object_class", "ledger_account").distinct()
    per_can = projects.groupBy(F.col("project_name").alias("can")).agg(
        F.when(F.min("account_string") == F.max("account_string"), F.min("account_string")).alias("_account"))
    parts = F.split("_account", r"\.")
    new = {FUND: fund_for_year(parts[0], F.col("can_fy")), YEAR: F.col("can_fy"), OBJECT_CLASS: F.col("object_class"),
           LEDGER_ACCOUNT: F.coalesce("ledger_account", F.get(parts, F.lit(LEDGER_ACCOUNT - 1)))}
    account = F.concat_ws(SEGMENT_MARK, *[new.get(i, F.get(parts, F.lit(i - 1))) for i in range(1, LEDGER_ACCOUNT + 1)],
                          F.slice(parts, LEDGER_ACCOUNT + 1, F.greatest(F.size(parts) - LEDGER_ACCOUNT, F.lit(0))))
    whole = (F.size(parts) >= LEDGER_ACCOUNT) & F.col("can_fy").isNotNull() & F.col("object_class").isNotNull()
    return asked.join(per_can, "can", "left").select(*asked.columns, F.when(whole, account).alias("account"))


def build_account_combination(lines: DataFrame, projects: DataFrame, combinations: DataFrame) -> DataFrame:
    """Add account, combination_id and combination_error to ``lines``.

    ``combinations`` has account and combination_id.  A line whose account isn't among them
    has the error; so has one for which no account can be built.
    """
    ids = combinations.groupBy("account").agg(F.min("combination_id").alias("combination_id"))
    keys = ["can", "can_fy", "object_class"] + ["ledger_account"] * ("ledger_account" in lines.columns)
    found = build_accounts(lines, projects).join(ids, "account", "left").select(
        *[F.col(k).alias(f"_{k}") for k in keys], "account", "combination_id")
    same = [F.col(k).cast("string").eqNullSafe(F.col(f"_{k}")) for k in keys]
    return lines.join(found, same, "left").select(
        *lines.columns, "account", "combination_id", F.when(F.col("combination_id").isNull(), UNKNOWN_COMBINATION).alias("combination_error"))


# ---------------------------------------------------------------- budget rules

# Ledger accounts that obligations and payments post to.
POSTING_ACCOUNTS = ("4801", "4902")
# Segments that budget rules may set, by position.
RULED_SEGMENTS = (2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 13, 14)


def budget_rules(funds: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The one rule in force for each fund and ledger account: its id, and a map of segment position to value.

    Only values of type N are in the map.  Where several rules are in force there is none to
    follow, whatever fund row they stand on.
    """
    day = F.lit(as_of).cast("date")
    rule = F.explode("rules").alias("rule")
    in_force = (F.col("rule.enabled_flag") == "Y") & (F.col("rule.start_date") <= day) & (F.col("rule.end_date").isNull() | (F.col("rule.end_date") >= day))
    values = F.map_from_entries(F.array_compact(F.array(*[
        F.when(F.col(f"rule.segment{i}_type") == "N", F.struct(F.lit(i), F.coalesce(f"rule.segment{i}", F.lit("")))) for i in RULED_SEGMENTS])))
    found = funds.select("fund_value", rule).filter(in_force).select("fund_value", "rule.ledger_account", F.struct(F.col("rule.rule_id"), values.alias("values")).alias("_rule"))
    return (found.groupBy("fund_value", "ledger_account").agg(F.count(F.lit(1)).alias("_rules"), F.first("_rule").alias("_rule"))
            .filter("_rules = 1").select("fund_value", "ledger_account", "_rule.*"))


def override_budget_segments(accounts: DataFrame, funds: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add ``ruled_account`` and the ``rule_id`` behind it to rows with an ``account``.

    Fund (segment 1) and ledger account (segment 11) choose the rule.  Its values of type N
    replace the account's own, a missing one by an empty segment; without exactly one rule the
    account stays as it is, with a NULL rule_id.
    """
    parts = F.split("account", r"\.")
    keyed = accounts.withColumns({"_fund": parts[0], "_ledger": F.get(parts, F.lit(LEDGER_ACCOUNT - 1))})
    joined = keyed.join(budget_rules(funds, as_of), (F.col("_fund") == F.col("fund_value")) & (F.col("_ledger") == F.col("ledger_account")), "left")
    ruled = F.array_join(F.transform(parts, lambda part, i: F.coalesce(F.element_at("values", i + 1), part)), SEGMENT_MARK)
    return joined.select(*accounts.columns, F.when(F.col("rule_id").isNull(), F.col("account")).otherwise(ruled).alias("ruled_account"), "rule_id")


def override_budget_segments_job(spark: SparkSession, root: str) -> DataFrame:
    """The accounts that each task posts to, with the budget rules of its fund applied."""
    t = tables.Tables(spark, root)
    posting = F.transform(F.split("account_string", r"\."), lambda part, i: F.when(i == LEDGER_ACCOUNT - 1, F.col("ledger_account")).otherwise(part))
    tasks = t.project_tasks.withColumn("ledger_account", F.explode(F.array(*map(F.lit, POSTING_ACCOUNTS))))
    return override_budget_segments(tasks.select("task_id", F.array_join(posting, SEGMENT_MARK).alias("account")), t.funds)


OVERRIDE_BUDGET_SEGMENTS_SQL = """
with r as (
  select fund_value, x from (select fund_value, unnest(rules) as x from funds)
  where x.enabled_flag = 'Y' and x.start_date <= date '2024-09-30' and coalesce(x.end_date, date '9999-12-31') >= date '2024-09-30'),
o as (select fund_value, x.ledger_account as ledger_account, any_value(x) as x from r group by 1, 2 having count(*) = 1),
a as (select unnest(['4801', '4902']) as a),
s as (select task_id, a, string_split(account_string, '.') as p from project_tasks, a),
t as (select task_id, p[:10] || case when len(p) > 10 then [a] || p[12:] else [] end as p from s),
j as (select t.*, o.x from t left join o on p[1] = o.fund_value and p[11] = o.ledger_account)
select task_id, array_to_string(p, '.') as account, x.rule_id as rule_id, case when x is null then array_to_string(p, '.') else array_to_string(list_filter([
  p[1],
  %s], lambda s: s is not null), '.') end as ruled_account
from j
""" % ",\n  ".join("p[11]" if i == LEDGER_ACCOUNT else f"case when p[{i}] is not null and x.segment{i}_type = 'N' then coalesce(x.segment{i}, '') else p[{i}] end"
                   for i in range(2, 15))
