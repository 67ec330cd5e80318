"""Journals: counts before a ledger changes, tables published together, and posting that ends."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.operators import journals
from tallyspark.sources import snapshot


def _tables(spark, fixes):
    headers = spark.createDataFrame([(1, 10, -1), (2, 10, -1), (3, 11, -1), (4, 12, 1)], "je_header_id long, je_batch_id long, ledger_id long")
    lines = spark.createDataFrame([(1, 101, -1), (1, 102, None), (2, 103, -1), (3, 104, -1), (4, 105, 1)], "je_header_id long, je_line_id long, ledger_id long")
    return headers, lines, spark.createDataFrame(fixes, "je_batch_id long, fix_ledger_id long, expected_headers long, expected_lines long")


def test_fix_needs_the_expected_counts(spark, scratch):
    headers, lines, fixes = _tables(spark, [(10, 1, 2, 3), (11, 1, 1, 2), (12, None, 1, 1), (99, 1, 1, 1)])
    report = {r.je_batch_id: (r.headers, r.lines, r.headers_changed, r.lines_changed, r.applied)
              for r in journals.fix_journal_ledger(headers, lines, fixes).collect()}
    assert report == {10: (2, 3, 2, 3, True), 11: (1, 1, 0, 0, False), 12: (1, 1, 0, 0, False), 99: (0, 0, 0, 0, False)}
    assert journals.write_journal_ledger_fix(headers, lines, fixes, scratch + "/gl") == snapshot.PUBLISHED
    published = snapshot.read_tables(spark, scratch + "/gl", ["headers", "lines"])
    assert {r.je_header_id: r.ledger_id for r in published["headers"].collect()} == {1: 1, 2: 1, 3: -1, 4: 1}
    assert {r.je_line_id: r.ledger_id for r in published["lines"].collect()} == {101: 1, 102: 1, 103: 1, 104: -1, 105: 1}


def test_failure_between_the_writes_changes_neither_table(spark, scratch):
    folder = scratch + "/gl"
    headers, lines, fixes = _tables(spark, [(10, 1, 2, 3)])
    assert snapshot.publish_tables(spark, {"headers": headers, "lines": lines}, folder) == snapshot.PUBLISHED
    broken = lines.withColumn("je_line_id", F.when(F.col("je_line_id") == 105, F.raise_error(F.lit("disk lost")).cast("long")).otherwise(F.col("je_line_id")))
    new_headers, _ = journals.corrected_journals(headers, lines, fixes)
    assert snapshot.publish_tables(spark, {"headers": new_headers, "lines": broken}, folder) == snapshot.FAILED_KEPT_OLD
    kept = snapshot.read_tables(spark, folder, ["headers", "lines"])
    assert kept["headers"].filter("ledger_id = -1").count() == 3 and kept["lines"].filter("ledger_id = -1").count() == 3
    assert snapshot.publish_tables(spark, {"headers": headers.limit(0), "lines": lines.limit(0)}, folder) == snapshot.EMPTY_KEPT_OLD


def _journal(header, batch, status="U", period="OCT-23", ledger=1, amounts=((5, None), (None, 5))):
    lines = [(i, i, ledger, "E1", "a.b", *[None if x is None else Decimal(x) for x in a]) for i, a in enumerate(amounts)]
    return header, batch, ledger, period, status, None, lines


JOURNALS = ("je_header_id long, je_batch_id long, ledger_id long, period_name string, status string, posted_date timestamp_ntz, "
            "lines array<struct<je_line_id long, line_number int, ledger_id long, event_id string, account_string string, debit decimal(18,2), credit decimal(18,2)>>")
PERIODS = "period_name string, start_date date, closing_status string, adjustment_flag string"


def test_posting_whole_batches_once(spark, scratch):
    periods = spark.createDataFrame([("OCT-23", dt.date(2023, 10, 1), "O", "N"), ("SEP-23", dt.date(2023, 9, 1), "C", "N")], PERIODS)
    table = spark.createDataFrame([
        _journal(1, 1), _journal(2, 1), _journal(3, 2), _journal(4, 2, amounts=((5, None), (None, 4))), _journal(5, 3, period="SEP-23"),
        _journal(6, 4, ledger=-1), _journal(7, 5, amounts=()), _journal(8, 6, period=None), _journal(9, 3, "P")], JOURNALS)
    got = {r.je_header_id: (r.reason, r.status) for r in journals.post_journals(table, periods).collect()}
    assert got == {1: (None, "P"), 2: (None, "P"), 3: (None, "U"), 4: ("UNBALANCED", "U"), 5: ("PERIOD", "U"), 6: ("LEDGER", "U"),
                   7: ("NO LINES", "U"), 8: ("PERIOD", "U")}
    folder, now = scratch + "/journals", dt.datetime(2023, 10, 5, 12)
    assert journals.write_posted_journals(table, periods, folder, now) == snapshot.PUBLISHED
    after = snapshot.read_snapshot(spark, folder)
    assert {r.je_header_id for r in after.filter(F.col("posted_date") == F.lit(now)).collect()} == {1, 2}
    assert after.count() == 9 and journals.post_journals(after, periods).filter("status = 'P'").count() == 0


def test_trial_balance_reports_what_it_leaves_out(spark, scratch):
    periods = spark.createDataFrame([(p, dt.date(2023, m, 1), "O", a) for p, m, a in (("JAN", 1, "N"), ("FEB", 2, "N"), ("MAR", 3, "N"), ("ADJ", 3, "Y"))], PERIODS)
    table = spark.createDataFrame([_journal(1, 1, "P", "JAN"), _journal(2, 1, "P", "MAR", amounts=((7, 1),)), _journal(3, 1, "P", "ADJ"), _journal(4, 1, "P", None)], JOURNALS)
    folder = scratch + "/balance"
    assert journals.write_trial_balance(table, periods, folder) == snapshot.PUBLISHED
    made = snapshot.read_tables(spark, folder, ["balance", "left_out"])
    rows = {r.period_name: tuple(map(int, r[2:])) for r in made["balance"].collect()}
    assert rows == {"JAN": (0, 5, 5, 0), "FEB": (0, 0, 0, 0), "MAR": (0, 7, 1, 6)}
    assert {(r.period_name, r.lines) for r in made["left_out"].collect()} == {("ADJ", 2), (None, 2)}
