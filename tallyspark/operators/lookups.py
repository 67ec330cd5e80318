"""Lookups of ledger lines against effective-dated reference data.

Reference tables (``ref_values``, ``fiscal_periods``, ``project_tasks``) are
small and do not grow with the ledger.  Each lookup first reduces the lines to
their distinct lookup keys (a tcode and a date, a CAN and a task), resolves
those keys against the reference rows, and equi-joins the answers back.  The
distinct step is partially aggregated on the map side, the resolution works on
a table bounded by the calendar and the code lists, and the join back is a
plain equi-join the planner can broadcast; no line-level shuffle or range join
over the big table is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.columns import char_at, fiscal_year

DEFAULT_AS_OF = dt.date(2024, 6, 15)
DEFAULT_ROLE = "BILLING_OPS"


def _as_date(value) -> F.Column:
    return F.lit(value).cast("date")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL, keeping the left side's key columns."""
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    others = [right[c] for c in right.columns if c not in keys]
    return left.join(right, cond, how).select(left["*"], *others)


def lookup_rows(ref_values: DataFrame, lookup_type: str) -> DataFrame:
    return ref_values.filter(F.col("lookup_type") == lookup_type)


# ---------------------------------------------------------------- tcodes

def effective_tcodes(ref_values: DataFrame) -> DataFrame:
    """Enabled TCODE definitions with their validity interval and attributes."""
    return (
        lookup_rows(ref_values, "TCODE")
        .filter(F.col("enabled_flag").isNull() | (F.col("enabled_flag") == "Y"))
        .select(F.col("lookup_code").alias("tcode"), "start_date", "end_date",
                F.col("attribute1").alias("check_balance"),
                F.col("attribute5").alias("parent_tcode"),
                F.col("attribute6").alias("offset_tcode"))
    )


def resolve_tcodes(keys: DataFrame, ref_values: DataFrame) -> DataFrame:
    """For distinct (tcode, accounting_date) keys: the single effective definition, if exactly one."""
    defs = effective_tcodes(ref_values)
    d = F.col("accounting_date")
    in_effect = ((defs["start_date"].isNull() | (defs["start_date"] <= d))
                 & (defs["end_date"].isNull() | (d <= defs["end_date"])))
    cand = keys.join(defs, (keys["tcode"] == defs["tcode"]) & in_effect, "left").select(
        keys["tcode"], keys["accounting_date"], defs["tcode"].alias("_hit"),
        "check_balance", "parent_tcode", "offset_tcode")
    agg = cand.groupBy("tcode", "accounting_date").agg(
        F.count("_hit").alias("_n"),
        F.max("check_balance").alias("check_balance"),
        F.max("parent_tcode").alias("parent_tcode"),
        F.max("offset_tcode").alias("offset_tcode"),
    )
    found = F.col("_n") == 1
    return agg.select(
        "tcode", "accounting_date", found.alias("found"),
        *[F.when(found, F.col(c)).alias(c) for c in ("check_balance", "parent_tcode", "offset_tcode")])


def effective_tcode_lookup(lines: DataFrame, ref_values: DataFrame) -> DataFrame:
    """Adds found, check_balance, parent_tcode and offset_tcode to each line."""
    keys = lines.select("tcode", "accounting_date").distinct()
    resolved = resolve_tcodes(keys, ref_values)
    out = _null_safe_join(lines, resolved, ["tcode", "accounting_date"])
    return out.withColumn("found", F.coalesce(F.col("found"), F.lit(False)))


MAPPED_BY = ("legacy_tcode", "fund_type", "object_class", "ier", "batch_number")


def transaction_code_rules(ref_values: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mapping rules in force on ``as_of``; a NULL object class, IER or batch stands for any."""
    day = F.lit(as_of).cast("date")
    return (lookup_rows(ref_values, "TCODE_RULE")
            .filter((F.coalesce("enabled_flag", F.lit("Y")) == "Y") & (F.coalesce("start_date", day) <= day)
                    & (F.coalesce("end_date", day) >= day))
            .select(F.col("lookup_code").alias("rule_id"), F.col("attribute6").alias("tcode"),
                    *[F.col(f"attribute{i}").alias(f"_{c}") for i, c in enumerate(MAPPED_BY, 1)]))


def map_transaction_code(requests: DataFrame, ref_values: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add the new ``tcode`` and the ``rule_id`` it comes from; both are NULL where no rule fits.

    Legacy code and fund type must agree.  Among the rules that fit, the one that names more
    of object class, batch and IER wins; then one with an object class, one with a batch, a
    whole object class before its first two characters, and the lowest rule id.
    """
    asked = requests.select(*MAPPED_BY).distinct()
    rules = transaction_code_rules(ref_values, as_of)
    whole = F.col("_object_class") == F.col("object_class")
    fits = ((F.col("_object_class").isNull() | whole | (F.col("_object_class") == F.substring("object_class", 1, 2)))
            & (F.col("_ier").isNull() | (F.col("_ier") == F.col("ier")))
            & (F.col("_batch_number").isNull() | (F.col("_batch_number") == F.col("batch_number"))))
    by_class, by_batch, by_ier = (F.col(c).isNotNull().cast("int") for c in ("_object_class", "_batch_number", "_ier"))
    order = F.struct(-(by_class + by_batch + by_ier), -by_class, -by_batch, -F.coalesce(whole, F.lit(False)).cast("int"),
                     F.col("rule_id").try_cast("bigint"), "rule_id")
    found = (asked.join(rules, (F.col("legacy_tcode") == F.col("_legacy_tcode")) & (F.col("fund_type") == F.col("_fund_type")) & fits)
             .groupBy(*MAPPED_BY).agg(F.min_by(F.struct("tcode", "rule_id"), order).alias("_found")))
    found = found.select(*[F.col(c).alias(f"_{c}") for c in MAPPED_BY], "_found")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in MAPPED_BY]
    return requests.join(found, same, "left").select(*requests.columns, "_found.tcode", "_found.rule_id")


# ---------------------------------------------------------------- periods

def assign_period_year(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """new_fy: the largest period year whose period contains the expenditure date, else can_fy."""
    days = lines.select("expenditure_item_date").distinct().filter(F.col("expenditure_item_date").isNotNull())
    p = periods.select("start_date", "end_date", "period_year")
    d = days["expenditure_item_date"]
    years = (days.join(p, (p["start_date"] <= d) & (d <= p["end_date"]), "inner")
             .groupBy("expenditure_item_date").agg(F.max("period_year").cast("bigint").alias("_period_fy")))
    out = lines.join(years, "expenditure_item_date", "left")
    return out.withColumn("new_fy", F.coalesce(F.col("_period_fy"), F.col("can_fy").cast("bigint"))).drop("_period_fy")


def open_periods(periods: DataFrame) -> DataFrame:
    return periods.filter((F.col("closing_status") == "O") & (F.col("adjustment_flag") == "N"))


def assign_open_period(lines: DataFrame, periods: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per file of new interface lines: latest accounting date, first open period from that month, posting date."""
    as_of_c = _as_date(as_of)
    new = lines.filter((F.col("tier") == "INTERFACE") & (F.col("record_status") == "N"))
    per_file = new.groupBy("file_name").agg(F.max("accounting_date").alias("_latest"))
    per_file = per_file.withColumn("latest_date", F.coalesce(F.col("_latest"), as_of_c)).drop("_latest") \
        .withColumn("_month", F.trunc("latest_date", "month"))
    months = per_file.select("_month").distinct()
    op = open_periods(periods).select("period_name", "start_date")
    first = (months.join(op, op["start_date"] >= months["_month"], "inner")
             .groupBy("_month")
             .agg(F.min_by(F.struct("start_date", "period_name"),
                           F.struct("start_date", "period_name")).alias("_p")))
    out = per_file.join(first, "_month", "left")
    start = F.col("_p.start_date")
    return out.select(
        "file_name", "latest_date", F.col("_p.period_name").alias("period_name"),
        F.when(start.isNotNull(), F.greatest(as_of_c, start)).alias("posting_date"))


# ---------------------------------------------------------------- projects and tasks

def valid_projects(projects: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = _as_date(as_of)
    return projects.filter(
        (F.upper(F.col("project_status")) == "APPROVED")
        & (F.col("enabled_flag") == "Y")
        & (F.coalesce(F.col("template_flag"), F.lit("N")) != "Y")
        & (F.col("project_start_date") <= a)
        & (F.col("project_completion_date").isNull() | (F.col("project_completion_date") >= a)))


def resolve_project_task(lines: DataFrame, projects: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Adds code, project_id, task_id and organization_id to each line."""
    vp = valid_projects(projects, as_of)
    per_can = vp.groupBy(F.col("project_name").alias("can")).agg(
        F.count_distinct("project_id").alias("_projects"),
        F.min("project_id").alias("_project_id"),
        F.min("organization_id").alias("_organization_id"))
    keys = lines.select("can", "task_number", "expenditure_item_date").distinct()
    k = keys.join(per_can, "can", "left")
    tasks = projects.select(F.col("project_id").alias("_tp"), F.col("task_number").alias("_tn"),
                            "task_id", "task_start_date", "task_completion_date")
    d = k["expenditure_item_date"]
    j = k.join(tasks, (k["_project_id"] == tasks["_tp"]) & (k["task_number"] == tasks["_tn"]), "left")
    covers = (F.col("task_start_date") <= d) & (F.col("task_completion_date").isNull() | (F.col("task_completion_date") >= d))
    res = j.groupBy(k["can"], k["task_number"], k["expenditure_item_date"]).agg(
        F.max(k["_projects"]).alias("_projects"),
        F.max(k["_project_id"]).alias("_project_id"),
        F.max(k["_organization_id"]).alias("_organization_id"),
        F.count("task_id").alias("_tasks"),
        F.min(F.when(covers, F.col("task_id"))).alias("_covering_task"))
    code = (F.when(F.col("can").isNull(), "TXN008")
            .when(F.coalesce(F.col("_projects"), F.lit(0)) != 1, "TXN009")
            .when(F.col("task_number").isNull(), "TXN033")
            .when(F.col("_tasks") == 0, "TXN034")
            .when(F.col("_covering_task").isNull(), "TXN037"))
    project_ok = F.col("can").isNotNull() & (F.coalesce(F.col("_projects"), F.lit(0)) == 1)
    res = res.select(
        "can", "task_number", "expenditure_item_date", code.alias("code"),
        F.when(project_ok, F.col("_project_id")).alias("project_id"),
        F.when(code.isNull(), F.col("_covering_task")).alias("task_id"),
        F.when(project_ok, F.col("_organization_id")).alias("organization_id"))
    return _null_safe_join(lines, res, ["can", "task_number", "expenditure_item_date"])


def active_expenditure_types(ref_values: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    a = _as_date(as_of)
    return (lookup_rows(ref_values, "EXPENDITURE_TYPE")
            .filter((F.col("start_date").isNull() | (F.col("start_date") <= a))
                    & (F.col("end_date").isNull() | (F.col("end_date") >= a)))
            .select("lookup_code").distinct())


def resolve_expenditure_type(lines: DataFrame, ref_values: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """matches: active types whose first five characters equal the object class; TXN006/TXN007 codes."""
    per_prefix = (active_expenditure_types(ref_values, as_of)
                  .groupBy(F.substring("lookup_code", 1, 5).alias("object_class"))
                  .agg(F.count(F.lit(1)).alias("_m")))
    out = lines.join(per_prefix, "object_class", "left")
    matches = F.coalesce(F.col("_m"), F.lit(0)).cast("bigint")
    code = F.when(F.col("object_class").isNull(), "TXN006").when(matches != 1, "TXN007")
    return out.withColumn("matches", matches).withColumn("code", code).drop("_m")


# ---------------------------------------------------------------- funds

def fund_values(ref_values: DataFrame) -> DataFrame:
    """The fund value set: fund, fund type, cancellation date (YYYY-MM-DD text, else NULL)."""
    text = F.trim(F.col("attribute2"))
    date = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))
    return lookup_rows(ref_values, "FUND").select(
        F.col("lookup_code").alias("fund_value"), F.col("attribute1").alias("fund_type"),
        date.alias("cancellation_date"), "enabled_flag")


def fund_status(lines: DataFrame, projects: DataFrame, ref_values: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """fund_key and status CANCELED when the fund was cancelled before 30 September of the as-of FY."""
    cutoff = F.make_date(fiscal_year(_as_date(as_of)), F.lit(9), F.lit(30))
    pairs = projects.select("project_name", "account_string").distinct()
    per_can = pairs.groupBy(F.col("project_name").alias("can")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("account_string").alias("_acct"))
    keys = lines.select("can", "can_fy").distinct().join(per_can, "can", "left")
    fund13 = F.substring("_acct", 1, 13)
    spliced = F.concat(F.substring(fund13, 1, 6), F.lpad(F.col("can_fy").cast("string"), 4, "0"),
                       F.substring(fund13, 11, 3))
    key = F.when(F.col("_n") == 1, F.when(char_at(fund13, 11).isin("0", "1"), spliced).otherwise(fund13))
    keys = keys.withColumn("fund_key", key)
    funds = fund_values(ref_values).groupBy("fund_value").agg(
        F.min("cancellation_date").alias("_cancel"))
    res = keys.join(funds, keys["fund_key"] == funds["fund_value"], "left").select(
        "can", "can_fy", "fund_key",
        F.when(F.col("_cancel") < cutoff, F.lit("CANCELED")).alias("status"))
    return _null_safe_join(lines, res, ["can", "can_fy"])


def check_fund_exists(lines: DataFrame, projects: DataFrame, ref_values: DataFrame, keep_all: bool = False) -> DataFrame:
    """missing/TXN038 for lines whose CAN and task year match no fund value.

    Lines of CANs without accounts are left out, or have NULL with ``keep_all``.
    """
    accts = projects.filter(F.col("account_string").isNotNull()).select(
        F.col("project_name").alias("can"), "account_string").distinct()
    keys = lines.select("can", F.substring("task_number", 1, 4).alias("_year")).distinct()
    k = keys.join(accts, "can", "inner")
    a = F.col("account_string")
    wildcard = F.substring(a, 1, 6) == "080566"
    k = k.withColumn("_exact", F.when(~wildcard, F.concat(F.substring(a, 1, 6), F.col("_year"), F.substring(a, 11, 3)))) \
         .withColumn("_masked", F.when(wildcard, F.concat(F.substring(a, 1, 6), F.col("_year"), F.substring(a, 12, 2))))
    codes = lookup_rows(ref_values, "FUND").select("lookup_code").filter(F.length("lookup_code") >= 13)
    exact = codes.select(F.substring("lookup_code", 1, 13).alias("_exact")).distinct().withColumn("_e", F.lit(True))
    masked = codes.select(F.concat(F.substring("lookup_code", 1, 10), F.substring("lookup_code", 12, 2)).alias("_masked")) \
        .distinct().withColumn("_w", F.lit(True))
    k = k.join(exact, "_exact", "left").join(masked, "_masked", "left")
    res = k.groupBy("can", "_year").agg(
        F.bool_or(F.coalesce(F.col("_e"), F.col("_w"), F.lit(False))).alias("_found"))
    out = lines.withColumn("_year", F.substring("task_number", 1, 4))
    out = _null_safe_join(out, res, ["can", "_year"], "left" if keep_all else "inner")
    missing = ~F.col("_found")
    return out.withColumn("missing", missing).withColumn("code", F.when(missing, "TXN038")).drop("_year", "_found")


# ---------------------------------------------------------------- error policies

def resolve_error_policy(lines: DataFrame, ref_values: DataFrame, role: str = DEFAULT_ROLE) -> DataFrame:
    """Per failed line: the policy of the first matching tier and its reject/hold flags."""
    failures = lines.filter((F.col("record_status") == "E") & F.col("error_code").isNotNull())
    pol = lookup_rows(ref_values, "ERROR_POLICY").filter(F.col("enabled_flag") == "Y").select(
        F.col("lookup_code").alias("policy_code"), F.col("attribute1").alias("_role"),
        F.col("attribute2").alias("_batch"), F.col("attribute3").alias("_code"),
        (F.col("attribute4") == "Y").alias("_fr"), (F.col("attribute5") == "Y").alias("_hold"),
        (F.col("attribute6") == "Y").alias("_rej"))
    keys = failures.select("batch_number", "error_code").distinct()
    tier1 = pol.filter(F.col("_role") == role).withColumn("_tier", F.lit(1))
    tier2 = pol.filter(F.col("_role").isNull()).withColumn("_tier", F.lit(2))
    tier3 = pol.filter(F.col("_role").isNull() & (F.col("_batch") == "DT")).withColumn("_tier", F.lit(3))
    matches = []
    for tier in (tier1, tier2):
        matches.append(keys.join(tier, (keys["batch_number"] == tier["_batch"]) & (keys["error_code"] == tier["_code"])))
    matches.append(keys.join(tier3, keys["error_code"] == tier3["_code"]))
    cols = ["batch_number", "error_code", "_tier", "policy_code", "_fr", "_hold", "_rej"]
    allm = matches[0].select(*cols).unionByName(matches[1].select(*cols)).unionByName(matches[2].select(*cols))
    best = allm.groupBy("batch_number", "error_code").agg(
        F.min_by(F.struct("policy_code", "_fr", "_hold", "_rej"), F.struct("_tier", "policy_code")).alias("_p"))
    best = best.select("batch_number", "error_code", F.col("_p.policy_code").alias("policy_code"),
                       F.coalesce(F.col("_p._fr"), F.lit(False)).alias("file_reject"),
                       F.coalesce(F.col("_p._hold"), F.lit(False)).alias("hold"),
                       F.coalesce(F.col("_p._rej"), F.lit(False)).alias("reject_line"))
    out = _null_safe_join(failures, best, ["batch_number", "error_code"])
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(False)) for c in ("file_reject", "hold", "reject_line")})
    per_file = out.groupBy("file_name").agg(F.bool_or("file_reject").alias("file_rejected"))
    return out.join(per_file, "file_name", "left")


# ---------------------------------------------------------------- jobs

def effective_tcode_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return effective_tcode_lookup(t.ledger_lines, t.ref_values).select(
        "detail_id", "tcode", "found", "check_balance", "parent_tcode", "offset_tcode")


def assign_period_year_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return assign_period_year(t.ledger_lines, t.fiscal_periods).select(
        "detail_id", "expenditure_item_date", "can_fy", "new_fy")


def assign_open_period_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = tables.Tables(spark, root)
    return assign_open_period(t.ledger_lines, t.fiscal_periods, as_of)


def resolve_project_task_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = tables.Tables(spark, root)
    lines = t.ledger_lines.filter(F.col("tier") == "INTERFACE")
    return resolve_project_task(lines, t.project_tasks, as_of).select(
        "detail_id", "code", "project_id", "task_id", "organization_id")


def resolve_expenditure_type_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = tables.Tables(spark, root)
    return resolve_expenditure_type(t.ledger_lines, t.ref_values, as_of).select(
        "detail_id", "object_class", "matches", "code")


def fund_status_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = tables.Tables(spark, root)
    return fund_status(t.ledger_lines, t.project_tasks, t.ref_values, as_of).select(
        "detail_id", "fund_key", "status")


def check_fund_exists_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return check_fund_exists(t.ledger_lines, t.project_tasks, t.ref_values).select(
        "detail_id", "missing", "code")


def select_fund_types_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return fund_values(t.ref_values)


def resolve_error_policy_job(spark: SparkSession, root: str, role: str = DEFAULT_ROLE) -> DataFrame:
    t = tables.Tables(spark, root)
    return resolve_error_policy(t.ledger_lines, t.ref_values, role).select(
        "detail_id", "error_code", "policy_code", "file_reject", "hold", "reject_line", "file_rejected")


# ---------------------------------------------------------------- reference SQL

EFFECTIVE_TCODE_LOOKUP_SQL = """
with c as (
  select l.detail_id, r.attribute1, r.attribute5, r.attribute6
  from ledger_lines l join ref_values r
    on r.lookup_type = 'TCODE' and r.lookup_code = l.tcode
   and (r.enabled_flag = 'Y' or r.enabled_flag is null)
   and (r.start_date is null or r.start_date <= l.accounting_date)
   and (r.end_date is null or l.accounting_date <= r.end_date)),
g as (select detail_id, count(*) as n, max(attribute1) a1, max(attribute5) a5, max(attribute6) a6
      from c group by detail_id)
select l.detail_id, l.tcode, coalesce(g.n = 1, false) as found,
  case when g.n = 1 then g.a1 end as check_balance,
  case when g.n = 1 then g.a5 end as parent_tcode,
  case when g.n = 1 then g.a6 end as offset_tcode
from ledger_lines l left join g using (detail_id)
"""

ASSIGN_PERIOD_YEAR_SQL = """
select l.detail_id, l.expenditure_item_date, l.can_fy,
  coalesce((select max(p.period_year) from fiscal_periods p
            where p.start_date <= l.expenditure_item_date and l.expenditure_item_date <= p.end_date),
           l.can_fy)::bigint as new_fy
from ledger_lines l
"""

ASSIGN_OPEN_PERIOD_SQL = """
with f as (
  select file_name, coalesce(max(accounting_date), date '2024-06-15') as latest_date
  from ledger_lines where tier = 'INTERFACE' and record_status = 'N' group by file_name),
p as (
  select f.file_name, f.latest_date, arg_min(p.period_name, (p.start_date, p.period_name)) as period_name,
         min(p.start_date) as start_date
  from f left join fiscal_periods p
    on p.closing_status = 'O' and p.adjustment_flag = 'N' and p.start_date >= date_trunc('month', f.latest_date)
  group by f.file_name, f.latest_date)
select file_name, latest_date, period_name,
  case when start_date is not null then greatest(date '2024-06-15', start_date) end as posting_date
from p
"""

RESOLVE_PROJECT_TASK_SQL = """
with vp as (
  select project_name, count(distinct project_id) as n, min(project_id) as pid, min(organization_id) as org
  from project_tasks
  where upper(project_status) = 'APPROVED' and enabled_flag = 'Y' and coalesce(template_flag, 'N') <> 'Y'
    and project_start_date <= date '2024-06-15'
    and (project_completion_date is null or project_completion_date >= date '2024-06-15')
  group by project_name),
l as (
  select l.detail_id, l.can, l.task_number, l.expenditure_item_date, vp.n, vp.pid, vp.org,
    (select count(*) from project_tasks t where t.project_id = vp.pid and t.task_number = l.task_number) as tasks,
    (select min(t.task_id) from project_tasks t where t.project_id = vp.pid and t.task_number = l.task_number
       and t.task_start_date <= l.expenditure_item_date
       and (t.task_completion_date is null or t.task_completion_date >= l.expenditure_item_date)) as cover
  from ledger_lines l left join vp on vp.project_name = l.can
  where l.tier = 'INTERFACE'),
c as (
  select *, case when can is null then 'TXN008'
                 when coalesce(n, 0) <> 1 then 'TXN009'
                 when task_number is null then 'TXN033'
                 when tasks = 0 then 'TXN034'
                 when cover is null then 'TXN037' end as code
  from l)
select detail_id, code,
  case when can is not null and n = 1 then pid end as project_id,
  case when code is null then cover end as task_id,
  case when can is not null and n = 1 then org end as organization_id
from c
"""

RESOLVE_EXPENDITURE_TYPE_SQL = """
with t as (
  select distinct lookup_code from ref_values
  where lookup_type = 'EXPENDITURE_TYPE'
    and (start_date is null or start_date <= date '2024-06-15')
    and (end_date is null or end_date >= date '2024-06-15')),
m as (
  select l.detail_id, l.object_class,
    (select count(*) from t where substr(t.lookup_code, 1, 5) = l.object_class) as matches
  from ledger_lines l)
select detail_id, object_class, matches,
  case when object_class is null then 'TXN006' when matches <> 1 then 'TXN007' end as code
from m
"""

FUND_STATUS_SQL = """
with pairs as (select distinct project_name, account_string from project_tasks),
pc as (select project_name, count(*) as n, max(account_string) as acct from pairs group by project_name),
k as (
  select l.detail_id, l.can_fy, pc.n, substr(pc.acct, 1, 13) as f13
  from ledger_lines l left join pc on pc.project_name = l.can),
kk as (
  select detail_id,
    case when n = 1 then
      case when substr(f13, 11, 1) in ('0', '1')
           then substr(f13, 1, 6) || lpad(cast(can_fy as varchar), 4, '0') || substr(f13, 11, 3)
           else f13 end end as fund_key
  from k),
f as (
  select lookup_code,
    min(case when regexp_full_match(trim(attribute2), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             then try_strptime(trim(attribute2), '%Y-%m-%d')::date end) as cancel
  from ref_values where lookup_type = 'FUND' group by lookup_code)
select kk.detail_id, kk.fund_key,
  case when f.cancel < date '2024-09-30' then 'CANCELED' end as status
from kk left join f on f.lookup_code = kk.fund_key
"""

CHECK_FUND_EXISTS_SQL = """
with a as (select distinct project_name, account_string from project_tasks where account_string is not null),
p as (
  select l.detail_id, a.account_string as acct, substr(l.task_number, 1, 4) as yr
  from ledger_lines l join a on a.project_name = l.can),
m as (
  select detail_id,
    bool_or(exists (
      select 1 from ref_values r where r.lookup_type = 'FUND'
        and case when substr(acct, 1, 6) = '080566'
                 then r.lookup_code like substr(acct, 1, 6) || yr || '_' || substr(acct, 12, 2) || '%'
                 else starts_with(r.lookup_code, substr(acct, 1, 6) || yr || substr(acct, 11, 3)) end
        and length(r.lookup_code) >= 13)) as found
  from p group by detail_id)
select detail_id, not coalesce(found, false) as missing,
  case when not coalesce(found, false) then 'TXN038' end as code
from m
"""

SELECT_FUND_TYPES_SQL = """
select lookup_code as fund_value, attribute1 as fund_type,
  case when regexp_full_match(trim(attribute2), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       then try_strptime(trim(attribute2), '%Y-%m-%d')::date end as cancellation_date,
  enabled_flag
from ref_values where lookup_type = 'FUND'
"""

RESOLVE_ERROR_POLICY_SQL = """
with f as (select * from ledger_lines where record_status = 'E' and error_code is not null),
p as (select * from ref_values where lookup_type = 'ERROR_POLICY' and enabled_flag = 'Y'),
m as (
  select f.detail_id, p.lookup_code, p.attribute4, p.attribute5, p.attribute6,
    case when p.attribute1 = 'BILLING_OPS' and p.attribute2 = f.batch_number then 1
         when p.attribute1 is null and p.attribute2 = f.batch_number then 2
         when p.attribute1 is null and p.attribute2 = 'DT' then 3 end as tier
  from f join p on p.attribute3 = f.error_code),
b as (
  select detail_id, arg_min(struct_pack(c := lookup_code, a4 := attribute4, a5 := attribute5, a6 := attribute6),
                            (tier, lookup_code)) as pol
  from m where tier is not null group by detail_id),
r as (
  select f.detail_id, f.file_name, f.error_code, b.pol.c as policy_code,
    coalesce(b.pol.a4 = 'Y', false) as file_reject,
    coalesce(b.pol.a5 = 'Y', false) as hold,
    coalesce(b.pol.a6 = 'Y', false) as reject_line
  from f left join b using (detail_id))
select detail_id, error_code, policy_code, file_reject, hold, reject_line,
  bool_or(file_reject) over (partition by file_name) as file_rejected
from r
"""
