"""Hand-worked cases: long document chains, missing codes, and lines that a billing run posts."""

from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.operators import graphs, line_checks, lookups
from tallyspark.plans import billing_cycle


def test_a_chain_of_a_thousand_documents_is_one_family(spark):
    order = [(i * 617) % 1000 for i in range(1000)]
    rows = [("D", f"{d:04}", f"s{i + k}") for i, d in enumerate(order) for k in (0, 1)] + [("D", "alone", None)]
    ledger = spark.createDataFrame(rows, "document_ref string, document_number string, schedule_number string")
    sizes = {r.family: r.family_size for r in graphs.connected_documents(ledger).collect()}
    assert sorted(sizes.values()) == [1, 1000]


def test_a_line_without_can_and_task_has_both_codes(spark, sf_small):
    t = tables.Tables(spark, sf_small)
    line = t.ledger_lines.limit(1).withColumns({"can": F.lit(None).cast("string"), "task_number": F.lit(None).cast("string")})
    codes = line_checks.validate_lines(line, t.project_tasks, t.ref_values, t.fiscal_periods).first()["codes"]
    assert "TXN008" in codes and "TXN033" in codes


def test_a_run_posts_its_validated_lines(spark, sf_small, scratch):
    t = tables.Tables(spark, sf_small)
    billing_cycle.run_billing_cycle(spark, t, scratch).collect()
    folder = billing_cycle.run_folder(t, scratch, lookups.DEFAULT_AS_OF, None, None, None)
    kept = billing_cycle.stage(spark, folder, "posted", None)
    periods = billing_cycle.stage(spark, folder, "gate", None)
    checked = billing_cycle.stage(spark, folder, "with_offsets", None)
    due = checked.filter("record_status = 'V'").join(periods.filter("posting_date IS NOT NULL"), "file_name", "left_semi").count()
    posted = kept.filter("record_status = 'P'")
    assert due == posted.count() > 0
    archived = billing_cycle.stage(spark, folder, "archive", None)
    assert archived.count() == kept.filter("record_status <> 'U'").count() and archived.filter("tier <> 'ARCHIVE'").count() == 0
    assert posted.filter("event_id IS NULL OR posting_date IS NULL OR period_name IS NULL").count() == 0
