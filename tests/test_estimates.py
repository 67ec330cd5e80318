"""Estimates against exact answers, document families against a union-find, and model outputs."""

import math
import os

import pyarrow.parquet as pq

from tallyspark import tables
from tallyspark.operators import graphs

from billing_tables import line, rows


def _union_find_families(root):
    rows = pq.read_table(os.path.join(root, "ledger_lines.parquet"),
                         columns=["document_ref", "document_number", "schedule_number"]).to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_doc = {}
    for r in rows:
        doc = ((r["document_ref"] or "") + (r["document_number"] or "")).strip(" ")
        if not doc:
            continue
        parent.setdefault(doc, doc)
        s = r["schedule_number"].strip(" ") if r["schedule_number"] is not None else None
        if s is None:
            continue
        if s in first_doc:
            a, b = find(doc), find(first_doc[s])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_doc[s] = doc
    fam = {d: find(d) for d in parent}
    size = {}
    for f in fam.values():
        size[f] = size.get(f, 0) + 1
    return {d: (f, size[f]) for d, f in fam.items()}


def test_document_families_match_union_find(spark, odd_dir):
    got = {r.document: (r.family, r.family_size) for r in graphs.document_link_components_job(spark, odd_dir).collect()}
    assert got == _union_find_families(odd_dir)


def test_document_families_on_a_chain(spark):
    # Made-up lines: A-B share schedule 1, B-C share 2, C-D share 3; E stands alone.
    rows = [("A", "1"), ("B", "1"), ("B", "2"), ("C", "2"), ("C", "3"), ("D", "3"), ("E", None), ("E", " 9 ")]
    df = spark.createDataFrame([(None, d, s) for d, s in rows],
                               "document_ref string, document_number string, schedule_number string")
    got = {r.document: (r.family, r.family_size) for r in graphs.connected_documents(df).collect()}
    assert got == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4), "E": ("E", 1)}


def _made_ledger(spark, root):
    # Made-up lines: 1 and 5 are copies in different files, 3 and 4 copies without a document or code.
    blank = dict(document_ref=None, tcode=None, tier="ARCHIVE")
    return rows(spark, root, tables.LEDGER_LINES, [
        line(1, "A", 10, tier="ARCHIVE", record_status="R"), line(2, "A", 20, tcode="181"), line(3, None, 5, **blank), line(4, None, 5, **blank),
        line(5, "A", 10, file_name="other")])
