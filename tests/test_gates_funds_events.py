"""Hand-worked cases: batches held back, budgets used up in line order, events of validated lines."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.operators import line_checks, posting

AS_OF = dt.date(2024, 6, 15)


def _lines(spark, rows):
    """Rows (id, file, batch, document, tcode, amount, status, accounting date)."""
    return spark.createDataFrame([(*r[:5], Decimal(r[5]), *r[6:]) for r in rows],
                                 "detail_id long, file_name string, batch_number string, document_number string, tcode string, amount decimal(18,2), "
                                 "record_status string, accounting_date date").withColumns({
        "tier": F.lit("INTERFACE"), "reverse_code": F.lit("1"), "document_ref": F.lit("D"), "can": F.lit("C"), "can_fy": F.lit(2024),
        "event_id": F.lit(None).cast("string"), "posting_date": F.lit(None).cast("date")})


def _periods(spark):
    return spark.createDataFrame([("MAY", dt.date(2024, 5, 1), "C", "N"), ("JUN", dt.date(2024, 6, 1), "O", "N"), ("JUL", dt.date(2024, 7, 1), "O", "N")],
                                 "period_name string, start_date date, closing_status string, adjustment_flag string")


def test_batches_wait_for_a_period_and_a_category(spark):
    june, august = dt.date(2024, 6, 3), dt.date(2024, 8, 3)
    lines = _lines(spark, [(1, "ok", "A", "1", "050", 1, "N", june), (2, "late", "A", "1", "050", 1, "N", august), (3, "unknown", "B", "1", "050", 1, "N", june),
                           (4, "disabled", "C", "1", "050", 1, "N", june), (5, "done", "A", "1", "050", 1, "P", june)])
    categories = spark.createDataFrame([("BATCH_CATEGORY", "A", None), ("BATCH_CATEGORY", "C", "N"), ("OTHER", "B", "Y")],
                                       "lookup_type string, lookup_code string, enabled_flag string")
    got = {r.file_name: (r.header_status, r.line_status, r.line_error_code, r.posting_date)
           for r in line_checks.gate_batches(lines, _periods(spark), categories, AS_OF).collect()}
    assert got == {"ok": ("N", "N", None, AS_OF), "late": ("U", "E", "TXN030", None), "unknown": ("U", "U", None, AS_OF), "disabled": ("U", "U", None, AS_OF)}


def test_spending_over_budget_fails_its_whole_document(spark):
    day = dt.date(2024, 6, 3)
    lines = _lines(spark, [(1, "f", "A", "1", "181", 60, "N", day), (2, "f", "A", "2", "181", 30, "N", day), (3, "f", "A", "3", "181", 10, "N", day),
                           (4, "f", "A", "2", "191", 1, "N", day), (5, "f", "A", "9", "050", 500, "N", day)])
    budget = spark.createDataFrame([("C", 2024, Decimal(100))], "can string, can_fy int, available decimal(18,2)")
    got = {r.detail_id: (r.cumulative_demand, r.code) for r in line_checks.check_funds(lines, budget).collect()}
    assert got == {1: (60, None), 2: (90, "FUNDS"), 3: (100, None), 4: (101, "FUNDS")}
    assert {r.code for r in line_checks.check_funds(lines, budget.limit(0)).collect()} == {"FUNDS"}


def test_lines_of_one_document_and_day_share_an_event(spark):
    day = dt.date(2024, 6, 3)
    lines = _lines(spark, [(1, "f", "A", "1", "050", 1, "V", day), (2, "g", "A", "1", "181", 1, "V", day), (3, "f", "A", "2", "050", 1, "V", day),
                           (4, "f", "B", "1", "050", 1, "V", day), (5, "f", "A", "1", "050", 1, "N", day), (6, "g", "A", "1", "050", 1, "N", dt.date(2024, 7, 3))])
    rows = posting.create_accounting_events(lines, _periods(spark), AS_OF).collect()
    event = {r.detail_id: r.event_id for r in rows}
    assert set(event) == {1, 2, 3, 4} and {r.event_count for r in rows} == {4}  # file g posts in July
    assert {r.detail_id: r.posting_date for r in rows} == {1: AS_OF, 2: dt.date(2024, 7, 1), 3: AS_OF, 4: AS_OF}
    same = lines.withColumn("file_name", F.lit("f")).filter("detail_id < 6")
    event = {r.detail_id: r.event_id for r in posting.create_accounting_events(same, _periods(spark), AS_OF).collect()}
    assert event[1] == event[2] and len(set(event.values())) == 3
