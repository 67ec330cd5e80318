"""Hand-worked cases: accounting strings, funds failures, award keys, vendor changes, item prices."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.operators import accounts, awards, items, posting


def test_accounts_take_year_class_and_ledger_account_of_the_line(spark):
    projects = spark.createDataFrame([
        ("A", "0753182016581.2016.80.10.212.8630.0000.51.000.25104.6282.00.0000.000000"), ("B", "0805662021105.2021.1.2.3.4.5.6.7.8.9"),
        ("C", "x.2021"), ("D", "1.2.3.4.5.6.7.8.9.10.11"), ("D", "2.2.3.4.5.6.7.8.9.10.11")], "project_name string, account_string string")
    lines = spark.createDataFrame([(1, "A", 2024, "25101", None), (2, "B", 2024, "25101", "4801"), (3, "C", 2024, "25101", None), (4, "D", 2024, "25101", None),
                                   (5, "A", None, "25101", None), (6, None, 2024, None, None)],
                                  "detail_id long, can string, can_fy long, object_class string, ledger_account string")
    first = "0753182016581.2024.80.10.212.8630.0000.51.000.25101.6282.00.0000.000000"
    combinations = spark.createDataFrame([(first, 7)], "account string, combination_id long")
    got = {r.detail_id: (r.account, r.combination_id, r.combination_error is None)
           for r in accounts.build_account_combination(lines, projects, combinations).collect()}
    assert got == {1: (first, 7, True), 2: ("0805662024105.2024.1.2.3.4.5.6.7.25101.4801", None, False), **{i: (None, None, False) for i in (3, 4, 5, 6)}}


def test_failed_packets_fail_their_lines(spark, sf_small):
    # Line 8 shares event and number with line 1, but was checked in another packet.
    lines = spark.createDataFrame([(i, 2 if i == 8 else 1, "e", i % 7 or 7, "V", None, "before" if i == 1 else None) for i in range(1, 9)],
                                  "detail_id long, packet_id long, event_id string, line_number int, record_status string, error_code string, error_message string")
    one = Decimal(1)
    packets = spark.createDataFrame([
        ("e", 1, "F10", None, "A", one), ("e", 1, "F02", None, "A", one), ("e", 1, "F02", None, "A", one), ("e", 2, "F06", None, "A", one),
        ("e", 3, "F02", "t", "A", one), ("e", 4, "F02", None, "E", one), ("e", 5, "F02", None, "A", Decimal(0)), ("e", 6, "P01", None, "A", one),
        ("e", 7, "F99", None, "A", one)],
        "event_id string, line_number int, result_code string, template_id string, actual_flag string, entered_dr decimal(18,2)").withColumn("packet_id", F.lit(1))
    texts = spark.createDataFrame([("F02", "no budget"), ("F10", "over budget"), ("F06", "x"), ("P01", "x")], "result_code string, description string")
    got = posting.attach_funds_failures(lines, packets, texts, tables.load(spark, sf_small, tables.REF_VALUES)).collect()
    failed = [r for r in got if r.record_status == "E"]
    assert len(got) == 8 and [r.detail_id for r in failed] == [1]
    assert (failed[0].funds_check_code, failed[0].funds_check_message) == ("F02; F10", "no budget; over budget")
    assert failed[0].error_message.startswith("before; ")


def test_order_keys_follow_type_and_prefix(spark):
    cases = [("225", "HHSN1234567-89", "HHSN0001", "p", "1234567890001"), ("225", "75A123456--99", " 75B0001 ", "p", "123456990001"),
             ("225", "HHSN123--45--789", "75B0001", "p", "123457890001"), ("225", "other", "75B0001", "p", awards.INVALID_NUMBERS),
             ("222", "c", "HHSN55", None, "55"), ("224", "HHSN66", "o", None, "66"), ("221", "HHSN77", "o", None, "HHSN77")]
    rows = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "id int, award_type string, contract_number string, order_number string, parent_key string, want string")
    assert [(r.id, r.order_key) for r in awards.normalize_award_keys(rows).orderBy("id").collect()] == [(i, c[4]) for i, c in enumerate(cases)]


def test_vendor_changes_pair_current_and_superseded_versions(spark):
    def version(award, n, status, vendor, reason="V", officer="u1"):
        return (award, n, status, "500", reason, "224", f"HHSN{award}", None, None, vendor, "s" + vendor, officer, None)
    rows = [version("a", 1, "5", "v1"), version("a", 2, "5", "v2"), version("a", 3, "1", "v3"), version("b", 1, "5", "v1"), version("b", 2, "1", "v2", "K"),
            version("c", 1, "1", "v1"), version("d", 1, "5", "v1"), version("d", 2, "1", "v2", officer="u2"), version("e", 1, "5", "v1"),
            version("e", 2, "1", "v2"), version("e", 3, "2", "v3")]
    versions = spark.createDataFrame(rows, "award_key string, version int, status string, document_type string, reason string, award_type string, "
                                     "contract_number string, order_number string, parent_key string, vendor_number string, vendor_site string, "
                                     "officer_id string, buyer_id string")
    users = spark.createDataFrame([("u1", "Ann", None, "BA"), ("u2", "Bo", None, "B")], "user_id string, name string, email string, action string")
    got = awards.award_vendor_changes(versions, users).collect()
    assert [(r.award_key, r.order_key, r.from_vendor, r.to_vendor, r.to_site, r.officer_name) for r in got] == [("a", "a", "v2", "v3", "sv3", "Ann")]


def test_item_prices_hold_on_the_day(spark):
    day, early = dt.date(2024, 6, 1), dt.datetime(2024, 1, 1)
    late = dt.datetime(2024, 5, 1)
    made = spark.createDataFrame([(1, 7, "Active", early), (2, 7, "Active", early), (3, 7, "OBSOLETE", early), (4, 8, "Active", early)],
                                 "item_id long, organization_id int, status string, last_update_date timestamp") \
        .withColumns({"item_number": F.lit("n"), "description": F.lit("d")})
    prices = spark.createDataFrame([
        (1, Decimal(5), dt.date(2024, 1, 1), None, early), (1, Decimal(6), dt.date(2024, 3, 1), None, early), (1, Decimal(7), dt.date(2024, 4, 1), dt.date(2024, 5, 1), late),
        (1, Decimal(8), dt.date(2024, 7, 1), None, early)], "item_id long, price decimal(18,2), start_date date, end_date date, last_update_date timestamp")
    got = {r.item_id: (r.sale_price, r.last_change) for r in items.item_prices(made, prices, 7, day).collect()}
    assert got == {1: (Decimal(6), late), 2: (None, None)}
