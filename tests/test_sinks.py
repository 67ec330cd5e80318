"""Writes repeated after a failure add nothing twice, and updated tables go to new folders."""

import os

from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.operators import posting
from tallyspark.sources import archive, fixed_width, sinks, staging


def test_a_repeated_append_completes_a_partial_one(spark, scratch):
    path = os.path.join(scratch, "lines")
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4)], "file string, id long")
    assert sinks.append_missing(rows.filter("id < 3"), path, ["id"], "file") == 2
    assert sinks.append_missing(rows, path, ["id"], "file") == 2
    assert sinks.append_missing(rows, path, ["id"], "file") == 0
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]


def test_promotion_leaves_each_detail_in_one_place(spark, sf_small, scratch):
    t = tables.Tables(spark, sf_small)
    lines = os.path.join(scratch, "lines")
    args = (t.stage_controls, t.stage_details, t.project_tasks, lines)
    promoted = staging.write_promotion(*args, os.path.join(scratch, "details1"))
    assert staging.write_promotion(*args, os.path.join(scratch, "details2")) == 0 < promoted
    left = spark.read.parquet(os.path.join(scratch, "details2"))
    assert left.schema.names == t.stage_details.schema.names
    assert left.count() + promoted == t.stage_details.count() and spark.read.parquet(lines).count() == promoted


def test_feeds_are_staged_once(spark, sf_small, scratch):
    landing = tables.load(spark, sf_small, tables.LANDING_LINES)
    payments, controls, details = (os.path.join(scratch, n) for n in ("payments", "controls", "details"))
    assert fixed_width.write_payment_staging(landing, payments) == fixed_width.load_payments(landing).count() > 0
    assert fixed_width.write_payment_staging(landing, payments) == 0
    assert min(fixed_width.write_ledger_staging(landing, controls, details)) > 0
    assert fixed_width.write_ledger_staging(landing, controls, details) == (0, 0)


def test_headers_follow_their_lines(spark, scratch):
    lines = spark.createDataFrame([(1, "new", "E", "INTERFACE"), (2, "held", "U", "INTERFACE"), (3, "posted", "P", "ARCHIVE"), (4, "mixed", "U", "INTERFACE"),
                                   (5, "mixed", "P", "INTERFACE")], "detail_id long, file_name string, record_status string, tier string") \
        .withColumns({"error_code": F.lit("x"), "error_message": F.lit("x")})
    headers = spark.createDataFrame([("new", "E"), ("held", "N"), ("posted", "P"), ("mixed", "P")], "file_name string, record_status string")
    out = os.path.join(scratch, "headers")
    posting.write_reprocess(lines, headers, os.path.join(scratch, "lines"), out)
    assert {tuple(r) for r in spark.read.parquet(out).collect()} == {("new", "N"), ("held", "U"), ("posted", "P"), ("mixed", "P")}


def test_appends_read_only_the_partitions_they_touch(spark, scratch):
    path = os.path.join(scratch, "archive")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, file string")
    assert sinks.append_missing(rows, path, ["id"], "file") == 3
    with open(next(os.path.join(d, f) for d, _, files in os.walk(path) for f in files if "file=b" in d and f.endswith(".parquet")), "wb") as damaged:
        damaged.write(b"not readable")  # so that reading this partition would fail
    more = spark.createDataFrame([(1, "a"), (3, None), (4, "a")], "id int, file string")
    assert sinks.append_missing(more, path, ["id"], "file") == 1


def test_selected_lines_move_with_the_headers_they_empty(spark, scratch):
    lines = spark.createDataFrame([(1, "a", "R"), (2, "b", "R"), (3, "b", "N"), (4, "a", "U")], "detail_id long, file_name string, record_status string") \
        .withColumn("tier", F.lit("INTERFACE"))
    headers = spark.createDataFrame([("a",), ("b",)], "file_name string")
    arch, moved_headers = os.path.join(scratch, "archive"), os.path.join(scratch, "headers")
    for n in "12":
        archive.write_archive_selected(lines, arch, os.path.join(scratch, f"left{n}"), headers, moved_headers)
        assert sorted(r.detail_id for r in spark.read.parquet(arch).collect()) == [1, 2]
        assert [r.file_name for r in spark.read.parquet(moved_headers).collect()] == ["a"]
        assert sorted(r.detail_id for r in spark.read.parquet(os.path.join(scratch, f"left{n}")).collect()) == [3, 4]
