"""Budget rules, rejected card invoice lines, vendor addresses and payments, on small cases worked by hand."""

import datetime as dt
from decimal import Decimal

from tallyspark.operators import accounts, awards, card_interface, funds

DAY = dt.date(2024, 1, 1)


def _rule(rule_id, ledger_account="4801", enabled="Y", start=DAY, end=None, **segments):
    row = {"rule_id": rule_id, "ledger_account": ledger_account, "enabled_flag": enabled, "start_date": start, "end_date": end}
    for i in accounts.RULED_SEGMENTS:
        row[f"segment{i}"], row[f"segment{i}_type"] = segments.get(f"s{i}", ("no", "Y"))
    return row


RULES = "array<struct<rule_id long, ledger_account string, enabled_flag string, start_date date, end_date date, " + ", ".join(
    f"segment{i} string, segment{i}_type string" for i in accounts.RULED_SEGMENTS) + ">>"


def test_only_a_single_rule_overrides_segments(spark):
    table = spark.createDataFrame([
        ("ONE", [_rule(1, s2=("new", "N"), s14=("end", "N"), s5=(None, "N"), s6=("x", None)), _rule(2, enabled="N"), _rule(3, enabled=None),
                 _rule(4, end=dt.date(2024, 2, 1)), _rule(5, start=dt.date(2025, 1, 1)), _rule(6, "4902", s2=("other", "N"))]),
        ("TWO", [_rule(7, s2=("a", "N"))]), ("TWO", [_rule(8, s2=("b", "N"))]), ("NONE", [])], f"fund_value string, rules {RULES}")
    names = ["ONE", "TWO", "NONE", "ELSEWHERE"]
    lines = spark.createDataFrame([(f"{n}.2.3.4.5.6.7.8.9.10.4801.12.13.14",) for n in names] + [("ONE.2",), (None,)], "account string")
    got = {r.account: (r.ruled_account, r.rule_id) for r in accounts.override_budget_segments(lines, table).collect()}
    assert got.pop("ONE.2.3.4.5.6.7.8.9.10.4801.12.13.14") == ("ONE.new.3.4..6.7.8.9.10.4801.12.13.end", 1)
    assert len(got) == 5 and all(new == (old, None) for old, new in got.items())


def test_repair_copies_only_what_all_of_an_order_agrees_on(spark, scratch):
    fields = "project_id long, task_id long, expenditure_type string, expenditure_item_date date, organization_id long"
    orders = spark.createDataFrame([
        ("AGREES", [(1, 7, 70, "T", DAY, 5), (2, 7, 70, "T", DAY, 5)]), ("DIFFERS", [(3, 7, 70, "T", DAY, 5), (4, 7, 71, "T", DAY, 5)]),
        ("UNCHARGED", [(5, None, None, None, None, None)]), (None, [(6, 8, 80, "T", DAY, 5)])],
        f"po_number string, distributions array<struct<po_distribution_id long, {fields}>>")
    bad, old = [card_interface.SHIPMENT_REJECTION], (1, 1, "old", None, None)
    lines = spark.createDataFrame([
        (1, 1, "PCARD_FINAL", None, "AGREES", *old, bad), (2, 1, "PCARD_FINAL", None, "DIFFERS", *old, []), (3, 1, "PCARD_FINAL", None, "UNKNOWN", *old, []),
        (4, 1, "PCARD_FINAL", None, "UNCHARGED", *old, []), (5, 1, "PCARD_FINAL", None, None, *old, bad), (6, 2, "PCARD_FINAL", "PROCESSED", "AGREES", *old, bad),
        (7, 3, "OTHER", None, "AGREES", *old, bad), (8, 4, "PCARD_CREDIT", "REJECTED", "AGREES", *old, ["INVALID PO NUM"])],
        f"invoice_line_id long, invoice_id long, source string, invoice_status string, po_number string, {fields}, reject_codes array<string>")
    got = {r.invoice_line_id: (r.repair, r.po_number, r.project_id, r.task_id) for r in card_interface.repair_rejected_lines(lines, orders).collect()}
    assert got == {1: ("REPAIRED", None, 7, 70), 2: ("ORDER DISAGREES", "DIFFERS", 1, 1), 3: ("NO ORDER", "UNKNOWN", 1, 1), 4: ("NO PROJECT", "UNCHARGED", None, None)}
    after = {r.invoice_line_id: (r.po_number, r.project_id) for r in card_interface.write_repaired_lines(lines, orders, scratch + "/lines").collect()}
    assert after[1] == (None, 7) and after[6] == ("AGREES", 1) and len(after) == 8


def test_vendor_site_is_the_address_of_the_award_type(spark):
    versions = spark.createDataFrame([("a", 1, "224"), ("b", 1, "225"), ("c", 1, None), ("d", 1, "224")], "award_key string, version int, award_type string")
    addresses = spark.createDataFrame([(k, 1, t, f"{k}{t}") for k, t in (("a", "123"), ("a", "114"), ("b", "123"), ("b", "114"), ("c", "114"), ("d", "114"))],
                                      "award_key string, version int, address_type string, site string")
    assert {r.vendor_site for r in awards.with_vendor_sites(versions, addresses).collect()} == {"a123", "b114", "c114"}


def test_payments_use_up_the_oldest_obligations(spark):
    def line(i, tcode, amount, document, day=DAY, reverse=None):
        return i, "P", tcode, reverse, document, None, "C", 2024, day, Decimal(amount)
    ledger = spark.createDataFrame([
        line(1, "050", 100, "A"), line(2, "059", 50, "A"), line(3, "181", 120, "A"), line(4, "050", 10, "B", None), line(5, "050", 20, "B"), line(6, "191", 25, "B"),
        line(7, "181", 40, "B"), line(8, "181", 5, "D"), line(9, "050", 5, "D", None, "2"), line(10, "181", 7, "D", None, "2"), line(11, "050", 0, "D")],
        "detail_id long, record_status string, tcode string, reverse_code string, document_ref string, document_number string, can string, can_fy long, "
        "accounting_date date, amount decimal(18,2)")
    got = {(r.source_id, r.use_id, int(r.amount)) for r in funds.allocate_disbursements(ledger).collect()}
    assert got == {(1, 3, 100), (2, 3, 20), (2, None, 30), (5, 6, 20), (4, 6, 5), (4, 7, 5), (None, 7, 35), (10, 8, 5), (10, 9, 2), (None, 9, 3)}
