"""Feed loaders against a plain-Python reading of the same bytes, and the writing sinks."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.sources import archive, fixed_width, reference, snapshot, staging

LAYOUT = fixed_width.PAYMENT_LAYOUT


def _python_payments(root):
    rows = pq.read_table(os.path.join(root, "landing_lines.parquet")).to_pylist()
    out = []
    for r in rows:
        if not r["file_name"].startswith("achpay_") or r["line_no"] == 1:
            continue
        data = r["record"].removesuffix("\r").encode("utf-8")
        rec = {}
        for name, (s, e) in LAYOUT.items():
            text = data[s - 1:e].decode("utf-8", errors="replace").strip(" ")
            rec[name] = text or None
        d = rec["pay_date"]
        if d is not None:
            try:
                ok = len(d) == 6 and d.isdigit() and dt.date(2000 + int(d[4:]), int(d[:2]), int(d[2:4]))
            except ValueError:
                ok = False
            rec["pay_date"] = d[:4] + "20" + d[4:] if ok else None
        out.append((r["file_name"], r["line_no"], rec["num_1099"], rec["pay_date"], rec["name"],
                    rec["routing_number"], rec["account_number"], rec["account_type"]))
    return sorted(out, key=lambda x: (x[0], x[1]))


def _spark_payments(spark, root):
    df = fixed_width.load_payment_feed_job(spark, root)
    assert set(r[0] for r in df.select("record_status", "payment_type").distinct().collect()) <= {"U"}
    cols = ["file_name", "line_no", "num_1099", "pay_date", "name", "routing_number", "account_number", "account_type"]
    return sorted([tuple(r) for r in df.select(*cols).collect()], key=lambda x: (x[0], x[1]))


def test_payment_feed_matches_byte_slicing(spark, sf_mid, odd_dir):
    for root in (sf_mid, odd_dir):
        assert _spark_payments(spark, root) == _python_payments(root)


def test_duplicate_payments_counts(spark, sf_mid):
    rows = _python_payments(sf_mid)
    groups = {}
    for r in rows:
        groups.setdefault((r[5], r[6], r[3], r[2]), []).append(r[0])
    want = {k: (len(v), len(set(v))) for k, v in groups.items() if len(v) >= 2}
    got = {(r.routing_number, r.account_number, r.pay_date, r.num_1099): (r.copies, r.files)
           for r in fixed_width.duplicate_payments_job(spark, sf_mid).collect()}
    assert got == want


def test_ledger_feed_row_count_law(spark, odd_dir):
    landing = tables.load(spark, odd_dir, tables.LANDING_LINES)
    n = landing.filter(F.col("file_name").startswith("glfeed_")
                       & F.regexp_replace("record", "\r$", "").startswith("2")).count()
    assert fixed_width.load_ledger_feed_job(spark, odd_dir).count() == n


def test_read_landing_files_numbers_lines(spark, scratch):
    path = os.path.join(scratch, "glfeed_x.dat")
    with open(path, "w") as f:
        for i in range(1, 51):
            f.write(f"2{i:08d}\n")
    df = fixed_width.read_landing_files(spark, path)
    got = sorted((r.line_no, r.record) for r in df.collect())
    assert got == [(i, f"2{i:08d}") for i in range(1, 51)]


def test_upsert_is_idempotent(spark, sf_mid):
    ref = tables.load(spark, sf_mid, tables.REF_VALUES)
    once = reference.upsert_reference_values(None, ref)
    twice = reference.upsert_reference_values(once, ref)
    cols = list(reference.RESULT_COLUMNS)
    a = sorted(tuple(r) for r in once.select(*cols).collect())
    b = sorted(tuple(r) for r in twice.select(*cols).collect())
    assert a == b
    keys = ref.select(*reference.KEY).distinct().count()
    assert once.count() == keys
    latest = {(r.lookup_type, r.lookup_code): r.m for r in
              ref.groupBy(*reference.KEY).agg(F.max("last_update_date").alias("m")).collect()}
    for r in once.select("lookup_type", "lookup_code", "last_update_date").collect():
        assert r.last_update_date == latest[(r.lookup_type, r.lookup_code)]


def test_snapshot_publish_keeps_old_on_empty(spark, scratch):
    target = os.path.join(scratch, "periods")
    first = spark.createDataFrame([("JAN-24", 1), ("FEB-24", 2)], "period_name string, n int")
    assert snapshot.publish_snapshot(spark, first, target) == snapshot.PUBLISHED
    assert snapshot.publish_snapshot(spark, first.limit(0), target) == snapshot.EMPTY_KEPT_OLD
    assert sorted(r.period_name for r in snapshot.read_snapshot(spark, target).collect()) == ["FEB-24", "JAN-24"]
    second = spark.createDataFrame([("MAR-24", 3)], "period_name string, n int")
    assert snapshot.publish_snapshot(spark, second, target) == snapshot.PUBLISHED
    assert [r.period_name for r in snapshot.read_snapshot(spark, target).collect()] == ["MAR-24"]


def test_snapshot_refresh_failure_keeps_old(spark, sf_small):
    old = tables.load(spark, sf_small, tables.FISCAL_PERIODS).select(*snapshot.PERIOD_COLUMNS)

    def broken(o):
        raise RuntimeError("refresh source unavailable")

    out = snapshot.refresh_rows(spark, old, broken)
    assert out.count() == old.count()
    assert {r.status for r in out.select("status").distinct().collect()} == {snapshot.FAILED_KEPT_OLD}
    empty = snapshot.replace_snapshot_job(spark, sf_small, status="no such status")
    assert empty.count() == old.count()


def test_quarantine_rerun_moves_nothing(spark, sf_small, scratch):
    t = tables.Tables(spark, sf_small)
    arch = os.path.join(scratch, "error_archive")
    c_out, d_out = os.path.join(scratch, "controls"), os.path.join(scratch, "details")
    n = staging.write_quarantine(t.stage_controls, t.stage_details, t.ref_values, arch, c_out, d_out)
    assert n > 0
    c2, d2 = spark.read.parquet(c_out), spark.read.parquet(d_out)
    assert staging.quarantine_invalid_files(c2, d2, t.ref_values).count() == 0
    assert spark.read.parquet(arch).count() == n


def test_archive_run_never_appends_twice(spark, sf_small, scratch):
    ledger = tables.load(spark, sf_small, tables.LEDGER_LINES)
    arch = os.path.join(scratch, "archive")
    archive.write_archive_run(ledger, arch, os.path.join(scratch, "iface1"))
    first = spark.read.parquet(arch).count()
    archive.write_archive_run(ledger, arch, os.path.join(scratch, "iface2"))
    assert spark.read.parquet(arch).count() == first
    assert first == ledger.filter(F.col("tier") == "INTERFACE").count()
