"""Hand-worked cases for the accounting rules, on small made-up rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.functions.numbering import number_by_key, running_sum_by_key
from tallyspark.operators import  derive, posting, validate

LEDGER_SCHEMA = ("detail_id long, file_name string, batch_number string, tcode string, reverse_code string, "
                 "document_ref string, document_number string, can string, can_fy long, object_class string, "
                 "amount decimal(18,2), record_status string, tier string, accounting_date date")


def _ledger(spark, rows):
    """Rows (id, batch, tcode, reverse, amount, status, tier) on one made-up balance key."""
    full = [(i, "F1", b, t, r, "OBL", "D1", "1234567", 2024, "25101", Decimal(a), s, tier, dt.date(2024, 1, 10))
            for i, b, t, r, a, s, tier in rows]
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def _codes(df):
    return {r.detail_id: r.code for r in df.collect()}


TCODES = [("TCODE", "050", "Y", None, None, "Y", None, None), ("TCODE", "181", "Y", None, None, "Y", None, None)]
TCODE_SCHEMA = ("lookup_type string, lookup_code string, enabled_flag string, start_date date, end_date date, "
                "attribute1 string, attribute5 string, attribute6 string")


def test_over_disbursement_fails_both_lines_after_cascade(spark):
    ledger = _ledger(spark, [(1, "B7", "050", "1", "100", "P", "ARCHIVE"),
                             (2, "B7", "181", "1", "60", "N", "INTERFACE"),
                             (3, "B7", "181", "1", "60", "E", "INTERFACE")])
    ledger = ledger.withColumns({"error_code": F.lit(None).cast("string"), "error_message": F.lit(None).cast("string")})
    out = validate.cascade_document_errors(ledger.filter("tier = 'INTERFACE'"))
    assert {r.detail_id: r.record_status for r in out.collect()} == {2: "E", 3: "E"}


def test_run_outcomes(spark):
    rows = []
    for f, statuses in (("a", "PP"), ("b", "PE"), ("c", "EE"), ("d", "PR")):
        rows += [(f, s) for s in statuses]
    df = spark.createDataFrame(rows, "file_name string, record_status string").withColumn("batch_number", F.lit("B7"))
    got = {r.file_name: r.outcome for r in posting.summarize_runs(df).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 2}


def test_file_checks_first_failure(spark):
    det = spark.createDataFrame(
        [(1, "NFE_B7_1.txt", Decimal("60"), "01012024", "N"), (2, "NFE_B7_1.txt", Decimal("40"), "01012024", "N")],
        "record_id long, file_name string, amount decimal(18,2), expenditure_item_date string, record_status string")
    def controls(count, amount):
        return spark.createDataFrame(
            [("NFE_B7_1.txt", 1, "B7", None, None, "N"), ("NFE_B7_1.txt", 4, "B7", count, Decimal(amount), "N")],
            "file_name string, hdr_ftr int, batch_number string, lines_total long, lines_total_amount decimal(18,2), "
            "record_status string")
    assert validate.validate_files(controls(2, "100"), det).first().error_code is None
    assert validate.validate_files(controls(3, "90"), det).first().error_code == "BAT001"
    header_only = controls(2, "100").filter("hdr_ftr = 1")
    trailer_only = controls(2, "100").filter("hdr_ftr = 4")
    assert validate.validate_files(header_only, det).first().error_code == "BAT006"
    assert validate.validate_files(trailer_only, det).first().error_code == "BAT005"


def test_one_digit_years(spark):
    df = spark.createDataFrame([(d, dt.date(2023, 10, 1)) for d in "4893"] + [("x", dt.date(2023, 10, 1))],
                               "fy_digit string, parm_date date")
    got = [r.y for r in df.select(derive.expand_digit_year("fy_digit", "parm_date").alias("y")).collect()]
    assert got == [2024, 2028, 2019, 2023, None]


INVOICE_SCHEMA = ("distribution_id long, invoice_id long, invoice_num string, source string, invoice_amount decimal(18,2), "
                  "amount_paid decimal(18,2), exclusive_payment_flag string, line_number int, amount decimal(18,2), "
                  "quantity_invoiced decimal(18,4), unit_price decimal(18,2), po_distribution_id long, "
                  "line_location_id long, shipment_closed_code string, quantity_ordered decimal(18,4), "
                  "quantity_billed decimal(18,4), reversal_flag string, parent_reversal_id long, description string, "
                  "accounting_date date, period_name string")
HOLD_SCHEMA = "hold_id long, invoice_id long, line_location_id long, hold_code string, release_code string"


def _line(dist, inv, line, amount, loc, closed="OPEN", inv_amount="100", billed="1", ordered="1"):
    return (dist, inv, f"INV{inv}", "PCARD_FINAL", Decimal(inv_amount), None, "Y", line, Decimal(amount),
            Decimal("1"), Decimal(amount), 500 + dist, loc, closed, Decimal(ordered), Decimal(billed), None, None,
            "made-up line", dt.date(2024, 1, 5), "JAN-24")


def test_chunked_numbering_and_sums_match_plain_windows(spark):
    # Made-up rows: one very large group and a few small ones, ids spread over many chunks.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 7 == 0, F.lit("small")).otherwise(F.lit("big")).alias("g"),
        (F.col("id") * 3 + 1).alias("k"), (F.col("id") % 11).cast("decimal(18,2)").alias("v"))
    numbered = {(r.g, r.k): r.n for r in number_by_key(df, ["g"], "k", "n", chunk_width=64).collect()}
    sums = {(r.g, r.k): r.s for r in running_sum_by_key(df, ["g"], "k", "v", "s", chunk_width=64).collect()}
    rows = sorted(df.collect(), key=lambda r: (r.g, r.k))
    count, total, prev = 0, Decimal(0), None
    for r in rows:
        if r.g != prev:
            count, total, prev = 0, Decimal(0), r.g
        count += 1
        total += r.v
        assert numbered[(r.g, r.k)] == count and sums[(r.g, r.k)] == total
