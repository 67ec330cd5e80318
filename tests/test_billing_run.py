"""Every line check on a line of its own, and whole billing runs over small tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tallyspark.operators import line_checks
from tallyspark.plans import billing_cycle

from billing_tables import AS_OF, billing_tables, line

LINE_CHECKS = [
    ({}, []), ({"expenditure_item_date": None}, ["TXN035", "TXN037"]), ({"document_number": " "}, ["TXN001"]), ({"can_fy": None}, ["TXN002"]),
    ({"can_fy": 2023, "task_number": "2023.001"}, ["TXN003"]), ({"can_fy": 2025}, ["TXN004"]), ({"object_class": None}, ["TXN006"]),
    ({"object_class": "999"}, ["TXN007"]), ({"can": None}, ["TXN008"]), ({"can": "NO"}, ["TXN009"]), ({"can": "C2"}, ["TXN038"]),
    ({"task_number": None}, ["TXN038", "TXN033"]), ({"task_number": "2024.009"}, ["TXN034"]), ({"expenditure_item_date": dt.date(2022, 1, 1)}, ["TXN037"]),
    ({"tcode": None}, ["TXN010"]), ({"tcode": "XXX"}, ["TXN011"]), ({"reverse_code": None}, ["TXN012"]), ({"reverse_code": "3"}, ["TXN013"]),
]


def test_each_check_finds_its_line(spark, sf_small):
    t = billing_tables(spark, sf_small, [line(i, "1", 5, **changes) for i, (changes, _) in enumerate(LINE_CHECKS)])
    got = {r.detail_id: r for r in line_checks.validate_lines(t.ledger_lines, t.project_tasks, t.ref_values, t.fiscal_periods, AS_OF).collect()}
    for i, (_, codes) in enumerate(LINE_CHECKS):
        assert (got[i].codes, got[i].error_code, got[i].record_status == "E") == (codes, codes[0] if codes else None, bool(codes))
    no_period = line_checks.validate_lines(t.ledger_lines.filter("detail_id = 0"), t.project_tasks, t.ref_values, t.fiscal_periods.limit(0), AS_OF).first()
    assert no_period.codes == ["TXN005"]


@pytest.fixture()
def billing(spark, sf_small):
    paid = dict(file_name="paid", tcode="181")
    return billing_tables(spark, sf_small, [
        line(1, "1", 100), line(2, "2", 50), line(3, "1", 7, file_name="held", batch_number="XX"),
        line(4, "5", 90, tier="ARCHIVE", record_status="P"), line(5, "6", 90, tier="ARCHIVE", record_status="P"), line(6, "5", 60, **paid), line(7, "6", 60, **paid)])


def _lines(spark, t, folder, *others):
    posted = billing_cycle.stage(spark, billing_cycle.run_folder(t, folder, AS_OF, *others), "posted", None)
    return {r.detail_id: r for r in posted.collect()}


def test_gates_budgets_and_results_decide_how_a_run_ends(spark, billing, scratch):
    budgets = spark.createDataFrame([("C1", 2024, Decimal(100))], "can string, can_fy long, available decimal(18,2)")
    files = {r.file_name: r for r in billing_cycle.run_billing_cycle(spark, billing, scratch, AS_OF, budgets).collect()}
    assert (files["clean"].processed, files["clean"].outcome, files["clean"].header_status) == (2, 0, "P")
    assert files["held"].header_status == "U" and (files["paid"].processed, files["paid"].errored) == (1, 1)
    lines = _lines(spark, billing, scratch, budgets, None, None)
    assert {i: (r.record_status, r.error_message or r.error_code) for i, r in lines.items()} == {
        1: ("P", None), 2: ("P", None), 3: ("U", "UNPROCESSED"), 6: ("P", None), 7: ("E", "FUNDS")}
    assert lines[1].period_name == "JUN-24" and lines[1].posting_date == AS_OF

    results = spark.createDataFrame([(lines[1].event_id, "XLA_ERROR"), (lines[2].event_id, "SUCCESS")], "event_id string, result_code string")
    transfers = spark.createDataFrame([("paid", "Q1", "no ledger")], "file_name string, batch_number string, message string")
    billing_cycle.run_billing_cycle(spark, billing, scratch, AS_OF, None, results, transfers).collect()
    after = _lines(spark, billing, scratch, None, results, transfers)
    assert {i: r.record_status for i, r in after.items()} == {1: "E", 2: "P", 3: "U", 6: "E", 7: "E"}


def test_restart_reuses_stages_only_for_the_same_inputs(spark, billing, scratch):
    built = []

    def run(day, budgets=None):
        folder = billing_cycle.run_folder(billing, scratch, day, budgets)
        return billing_cycle.stage(spark, folder, "lines", lambda: built.append(folder) or billing.ledger_lines).count()

    assert run(AS_OF) == run(AS_OF) == 7 and len(built) == 1
    run(AS_OF + dt.timedelta(1))
    run(AS_OF, billing.ledger_lines.limit(0))
    assert len(set(built)) == 3
    billing.ledger_lines = billing.ledger_lines.filter("detail_id <> 2")
    assert run(AS_OF) == 6 and len(set(built)) == 4
    files = billing.ledger_lines.sparkSession.read.parquet(*[os.path.join(folder, "lines") + "/*" for folder in built[:2]])
    assert billing_cycle.input_fingerprint([files]) == billing_cycle.input_fingerprint([files]) != billing_cycle.input_fingerprint([files], AS_OF)
