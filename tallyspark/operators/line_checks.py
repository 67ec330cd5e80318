"""Line validation, batch gating and the funds check, composed from the lookups.

``validate_lines`` applies the field rules in a fixed order and keeps every
failure: within one field group only the first failing rule is reported, but
failures of different groups accumulate.  Each reference rule comes from a
lookup that resolves distinct keys and joins the answer back, so the whole
validation is a chain of equi-joins to small resolved tables plus one
projection building the array of codes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.columns import MONEY_SUM, document_key, fiscal_year
from tallyspark.functions.numbering import running_sum_by_key
from tallyspark.operators import derive, funds, lookups

DEFAULT_AS_OF = lookups.DEFAULT_AS_OF
# Codes that pass straight to V once the line checks pass.
IMMEDIATE_TCODES = ("050", "132", "133", "139")
IMMEDIATE_BATCH = "3Z"
# Texts for codes the message catalog does not carry.
FALLBACK_MESSAGES = {
    "TXN038": "Fund value does not exist for the CAN and fiscal year",
    "TXN039": "Suspense document does not net to zero",
    "BAT015": "Expenditure date holds the sentinel 01001900",
    "TXN030": "No open accounting period for the batch",
}


# Placeholders of line-level messages and the line values that fill them.
LINE_MESSAGE_TOKENS = (
    ("&CAN", "can"), ("&FY", "can_fy"), ("&OC", "object_class"), ("&TCODE", "tcode"),
    ("&REV", "reverse_code"), ("&TASK", "task_number"), ("&DOC", "_document"),
)


def _first(*rules: tuple[str, Column]) -> Column:
    """The code of the first rule that holds, else NULL."""
    out = F.lit(None).cast("string")
    for code, cond in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(code)).otherwise(out)
    return out


def validate_lines(lines: DataFrame, projects: DataFrame, ref_values: DataFrame, periods: DataFrame,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Adds ``codes`` (every failure in rule order), ``error_code``, ``error_message`` and the new status."""
    a = F.lit(as_of).cast("date")
    today_period = periods.filter((F.col("start_date") <= a) & (F.col("end_date") >= a)).agg(
        (F.count(F.lit(1)) > 0).alias("_has_period"))
    l = lines.crossJoin(today_period)
    l = lookups.fund_status(l, projects, ref_values, as_of).withColumnRenamed("status", "_fund_status") \
        .drop("fund_key")
    l = lookups.resolve_expenditure_type(l, ref_values, as_of).withColumnRenamed("code", "_oc_code") \
        .drop("matches")
    l = lookups.resolve_project_task(l.drop("project_id", "task_id", "organization_id"), projects, as_of) \
        .withColumnRenamed("code", "_pt_code")
    l = lookups.check_fund_exists(l, projects, ref_values, keep_all=True).withColumnRenamed("missing", "_fund_missing").drop("code")
    l = lookups.effective_tcode_lookup(l, ref_values).withColumnRenamed("found", "_tcode_found") \
        .drop("check_balance", "parent_tcode", "offset_tcode")
    this_fy = fiscal_year(a)
    pt = F.col("_pt_code")
    groups = [
        _first(("TXN035", F.col("expenditure_item_date").isNull())),
        _first(("TXN001", F.col("document_number").isNull() | (F.trim("document_number") == ""))),
        _first(("TXN002", F.col("can_fy").isNull()), ("TXN005", ~F.col("_has_period")),
               ("TXN003", F.col("_fund_status") == "CANCELED"), ("TXN004", F.col("can_fy") > this_fy)),
        _first(("TXN006", F.col("object_class").isNull()), ("TXN007", F.col("_oc_code") == "TXN007")),
        _first(("TXN008", pt == "TXN008"), ("TXN009", pt == "TXN009")),
        _first(("TXN038", F.col("_fund_missing"))),
        _first(("TXN033", F.col("task_number").isNull()), ("TXN037", pt == "TXN037"), ("TXN034", pt == "TXN034")),
        _first(("TXN010", F.col("tcode").isNull()), ("TXN011", ~F.col("_tcode_found"))),
        _first(("TXN012", F.col("reverse_code").isNull()), ("TXN013", ~F.col("reverse_code").isin("1", "2"))),
    ]
    l = l.withColumn("codes", F.array_compact(F.array(*groups)))
    catalog = derive.message_catalog(ref_values)
    texts = {r: F.lit(t) for r, t in FALLBACK_MESSAGES.items()}
    fallback = F.create_map(*[x for k, v in texts.items() for x in (F.lit(k), v)])
    # One row with the texts of all codes, a list that doesn't grow with the lines; only failed lines meet it.
    texts_by_code = catalog.agg(F.map_from_entries(F.collect_list(F.struct("error_code", "message_template"))).alias("_cat"), F.lit(True).alias("_needed"))
    l = l.join(F.broadcast(texts_by_code), (F.size("codes") > 0) == F.col("_needed"), "left")
    l = l.withColumn("_document", document_key())
    msg = F.transform("codes", lambda c: F.coalesce(F.element_at(F.col("_cat"), c), F.element_at(fallback, c), c))
    text = derive.fill_tokens(F.array_join(msg, "; "), LINE_MESSAGE_TOKENS)
    failed = F.size("codes") > 0
    immediate = F.col("tcode").isin(*IMMEDIATE_TCODES) | (F.col("batch_number") == IMMEDIATE_BATCH)
    status = F.when(failed, F.lit("E")).when(immediate, F.lit("V")).otherwise(F.lit("N"))
    return l.withColumns({
        "error_code": F.when(failed, F.col("codes")[0]),
        "error_message": F.when(failed, text),
        "record_status": status,
    }).drop("_cat", "_needed", "_document", "_has_period", "_fund_status", "_oc_code", "_pt_code", "_fund_missing", "_tcode_found")


def gate_batches(lines: DataFrame, periods: DataFrame, ref_values: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per file of new interface lines: held back when setup is missing.

    No open period: the file's new lines become E (TXN030) and its header U.
    A batch without an enabled batch category: header and new lines become U.
    """
    period = lookups.assign_open_period(lines, periods, as_of).select("file_name", "period_name", "posting_date")
    cats = (lookups.lookup_rows(ref_values, "BATCH_CATEGORY")
            .filter(F.col("enabled_flag").isNull() | (F.col("enabled_flag") == "Y"))
            .select(F.col("lookup_code").alias("batch_number")).distinct().withColumn("_has_category", F.lit(True)))
    new = lines.filter((F.col("tier") == "INTERFACE") & (F.col("record_status") == "N"))
    files = new.groupBy("file_name").agg(F.max("batch_number").alias("batch_number"),
                                         F.count(F.lit(1)).alias("new_lines"))
    g = files.join(period, "file_name", "left").join(cats, "batch_number", "left")
    no_period = F.col("period_name").isNull()
    no_setup = F.col("_has_category").isNull()
    return g.select(
        "file_name", "batch_number", "new_lines", "period_name", "posting_date",
        F.when(no_period | no_setup, F.lit("U")).otherwise(F.lit("N")).alias("header_status"),
        F.when(no_period, F.lit("E")).when(no_setup, F.lit("U")).otherwise(F.lit("N")).alias("line_status"),
        F.when(no_period, F.lit("TXN030")).alias("line_error_code"))


FUNDS_TCODES = ("181", "191")


def check_funds(ledger: DataFrame, budgets: DataFrame, tcodes=FUNDS_TCODES) -> DataFrame:
    """Fail documents whose new spending, accumulated in line order, exceeds the budget of its CAN and FY.

    Demand is the running total of new non-reversal lines with a listed tcode
    per (CAN, FY) in ``detail_id`` order; a line fails when the total passes
    the available budget (no budget row means nothing is available), and one
    failing line fails its whole document.
    """
    new = ledger.filter((F.col("tier") == "INTERFACE") & (F.col("record_status") == "N")
                        & F.col("tcode").isin(*tcodes) & (F.coalesce(F.col("reverse_code"), F.lit("")) != "2"))
    demand = running_sum_by_key(new.withColumn("_amt", F.col("amount").cast(MONEY_SUM)), ["can", "can_fy"],
                                "detail_id", "_amt", "cumulative_demand")
    b = budgets.select(F.col("can").alias("_b_can"), F.col("can_fy").alias("_b_fy"), "available")
    j = demand.join(b, demand["can"].eqNullSafe(b["_b_can"]) & demand["can_fy"].eqNullSafe(b["_b_fy"]), "left") \
        .drop("_b_can", "_b_fy")
    j = j.withColumn("_over", F.col("cumulative_demand") > F.coalesce(F.col("available"), F.lit(0)))
    j = j.withColumn("document", document_key())
    docs = j.groupBy("file_name", "batch_number", "document").agg(F.bool_or("_over").alias("_doc_fails"))
    keys = ["file_name", "batch_number", "document"]
    d = docs.select(*[F.col(k).alias(f"_d_{k}") for k in keys], "_doc_fails")
    out = j.join(d, [j[k].eqNullSafe(d[f"_d_{k}"]) for k in keys], "left")
    return out.select("detail_id", "can", "can_fy", "document", "amount", "cumulative_demand", "available",
                      F.when(F.col("_doc_fails"), F.lit("FUNDS")).alias("code"))


# ---------------------------------------------------------------- jobs

def validate_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    lines = t.ledger_lines.filter(F.col("tier") == "INTERFACE")
    return validate_lines(lines, t.project_tasks, t.ref_values, t.fiscal_periods).select(
        "detail_id", "codes", "error_code", "error_message", "record_status")


def gate_batches_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return gate_batches(t.ledger_lines, t.fiscal_periods, t.ref_values)


def check_funds_budget_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return check_funds(t.ledger_lines, funds.available_budgets(t.funds))
