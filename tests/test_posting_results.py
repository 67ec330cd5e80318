"""Hand-worked cases: posting results, mapped transaction codes, requisitions and balancing lines."""

import datetime as dt

from tallyspark import tables
from tallyspark.operators import lookups, posting


def test_results_decide_the_status_of_validated_lines(spark):
    rows = [(1, "f", "A", "e1", "V", None), (2, "f", "A", "e2", "V", "before"), (3, "f", "A", "e3", "V", None), (4, "f", "A", "e2", "R", None),
            (5, "g", None, "e4", "V", None), (6, "g", None, "e4", "U", None), (7, "f", "A", None, "V", None)]
    lines = spark.createDataFrame([(*r, None, "INTERFACE") for r in rows], "detail_id long, file_name string, batch_number string, "
                                  "event_id string, record_status string, error_message string, error_code string, tier string")
    results = spark.createDataFrame([("e1", "SUCCESS"), ("e2", "XLA_ERROR"), ("e2", "SUCCESS"), ("e3", "PARTIAL"), ("e4", "SUCCESS")],
                                    "event_id string, result_code string")
    transfers = spark.createDataFrame([("g", None, "no ledger")], "file_name string, batch_number string, message string")
    got = {r.detail_id: (r.record_status, r.error_message) for r in posting.apply_posting_results(lines, results, transfers).collect()}
    assert got == {1: ("P", None), 2: ("E", "before; No accounting could be derived for the event"), 3: ("E", "Funds check failed: PARTIAL"),
                   4: ("R", None), 5: ("E", "no ledger"), 6: ("U", None), 7: ("P", None)}


def test_the_most_specific_rule_maps_a_code(spark, sf_small):
    # From the strongest to the weakest: each fits the request without the rules before it.
    rules = [("25101", "A", "GR"), ("25", "A", "GR"), ("25101", None, "GR"), ("25", None, "GR"), ("25101", "A", None), ("25", "A", None),
             (None, "A", "GR"), ("25101", None, None), ("25", None, None), (None, None, "GR"), (None, "A", None), (None, None, None)]
    schema = tables.load(spark, sf_small, tables.REF_VALUES).schema
    made = [{"lookup_type": "TCODE_RULE", "lookup_code": str(100 - i), "attribute1": "D1", "attribute2": "ANNUAL", "attribute3": oc,
             "attribute4": ier, "attribute5": batch, "attribute6": f"T{i}"} for i, (oc, ier, batch) in enumerate(rules)]
    full = [tuple(r.get(f.name) for f in schema) for r in made]
    asked = spark.createDataFrame([("D1", "ANNUAL", "25101", "A", "GR"), ("D1", "ANNUAL", None, None, None), ("D9", "ANNUAL", "25101", "A", "GR")],
                                  ", ".join(f"{c} string" for c in lookups.MAPPED_BY))
    for i in (0, 1, 3, 4, 6, 7, 9, 10, 11):
        got = {(r.legacy_tcode, r.ier): r.tcode for r in lookups.map_transaction_code(asked, spark.createDataFrame(full[i:], schema)).collect()}
        assert got == {("D1", "A"): f"T{i}", ("D1", None): "T11", ("D9", "A"): None}


def test_offsets_become_lines_of_the_file_they_offset(spark, sf_mid):
    t = tables.Tables(spark, sf_mid)
    lines = t.ledger_lines.filter("tier = 'INTERFACE'")
    offsets = posting.generate_offset_reversals(t.ledger_lines, t.ref_values)
    added = posting.offset_lines(offsets, lines, t.ledger_lines)
    top = t.ledger_lines.agg({"detail_id": "max"}).first()[0]
    ids = sorted(r.detail_id for r in added.select("detail_id").collect())
    assert added.schema.names == lines.schema.names
    assert ids == list(range(top + 1, top + 1 + offsets.count())) and ids
    assert added.filter("suspense_code IS NOT NULL OR reverse_code <> '2' OR file_name IS NULL").count() == 0
