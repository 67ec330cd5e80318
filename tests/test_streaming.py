"""Streams fed in pieces, stopped and restarted from their checkpoints, end equal to the batch jobs."""

import decimal
import os

import pyarrow.parquet as pq

from tallyspark import tables
from tallyspark.sources import fixed_width
from tallyspark.streaming import monitors

from helpers import duck_connection, duck_rows, spark_rows, assert_same_rows


def _split(root, table, out_dir, pieces, order_by=None):
    """Write a table as ``pieces`` Parquet files (rows shuffled by a key) to ``out_dir``; returns their paths."""
    t = pq.read_table(os.path.join(root, f"{table}.parquet"))
    if order_by:
        t = t.sort_by([(order_by, "descending")])
    n = t.num_rows
    os.makedirs(out_dir, exist_ok=True)
    paths = []
    for i in range(pieces):
        part = t.slice(i * n // pieces, (i + 1) * n // pieces - i * n // pieces)
        p = os.path.join(out_dir, f"part-{i:03d}.parquet")
        paths.append((p, part))
    return paths


def _land(paths, upto):
    for p, part in paths[:upto]:
        if not os.path.exists(p):
            pq.write_table(part, p)


def test_ledger_feed_stream_restarts_without_loss_or_repeat(spark, sf_mid, scratch):
    src = os.path.join(scratch, "landing")
    pieces = _split(sf_mid, "landing_lines", src, 4, order_by="line_no")
    out, ckpt = os.path.join(scratch, "details"), os.path.join(scratch, "ckpt")
    _land(pieces, 2)
    q = monitors.start_append_stream(monitors.ledger_feed_stream(monitors.read_stream(spark, src, 1)), out, ckpt)
    monitors.run_to_end(q)
    _land(pieces, 4)
    q = monitors.start_append_stream(monitors.ledger_feed_stream(monitors.read_stream(spark, src, 1)), out, ckpt)
    monitors.run_to_end(q)
    q = monitors.start_append_stream(monitors.ledger_feed_stream(monitors.read_stream(spark, src, 1)), out, ckpt)
    monitors.run_to_end(q)
    got = spark.read.parquet(out)
    want = fixed_width.load_ledger_feed_job(spark, sf_mid)
    cols = list(fixed_width.DETAIL_COLUMNS)
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0


def test_card_error_counts_dedupe_across_restarts(spark, odd_dir, scratch):
    src = os.path.join(scratch, "changes")
    pieces = _split(odd_dir, "card_changes", src, 3, order_by="creation_date")
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    for upto in (2, 3):
        _land(pieces, upto)
        stream = monitors.card_error_counts_stream(monitors.read_stream(spark, src, 1))
        monitors.run_to_end(monitors.start_update_stream(stream, out, ckpt, monitors.CARD_COUNT_KEYS))
        if upto == 2:  # later rows add to the compacted ones
            monitors.compact(spark, out, monitors.CARD_COUNT_KEYS)
    got = monitors.latest_rows(spark, out, monitors.CARD_COUNT_KEYS)
    cols = ["day", "record_status", "changes", "with_message"]
    con = duck_connection(odd_dir)
    assert_same_rows(spark_rows(got, cols), duck_rows(con, monitors.STREAM_CARD_ERROR_COUNTS_SQL, cols), cols)


def test_file_checks_stream_matches_batch(spark, odd_dir):
    got = monitors.stream_billing_file_checks_job(spark, odd_dir)
    from tallyspark.operators import validate
    want = validate.validate_billing_files_job(spark, odd_dir)
    cols = ["file_name", "detail_count", "detail_amount", "error_code"]
    with_controls = got.join(want.select("file_name"), "file_name", "left_semi")
    assert_same_rows(spark_rows(with_controls, cols), spark_rows(want, cols), cols)


def test_a_file_has_no_verdict_before_it_is_complete(spark, scratch):
    control = ("file_name string, hdr_ftr int, batch_number string, lines_total long, lines_total_amount decimal(18,2), record_status string")
    detail = "file_name string, amount decimal(18,2), expenditure_item_date string, record_status string"
    ten = decimal.Decimal(10)
    headers = [("NFE_CD_1.dat", 1, "CD", None, None, "N"), ("NFE_CD_2.dat", 1, "CD", None, None, "N")]
    trailers = [("NFE_CD_1.dat", 4, "CD", 2, ten, "N")]
    folders = [os.path.join(scratch, n) for n in ("controls", "details")]
    out, ckpt = os.path.join(scratch, "verdicts"), os.path.join(scratch, "ckpt")
    seen = []
    for controls, details in ((headers, [("NFE_CD_1.dat", ten, "06012024", "N")]), (trailers, [("NFE_CD_1.dat", ten, "06012024", "N")])):
        for rows, schema, folder in ((controls, control, folders[0]), (details, detail, folders[1])):
            spark.createDataFrame(rows, schema).write.mode("append").parquet(folder)
        stream = monitors.billing_file_checks_stream(*[monitors.read_stream(spark, f) for f in folders])
        monitors.run_to_end(monitors.start_update_stream(stream, out, ckpt, monitors.FILE_CHECK_KEYS))
        seen.append(monitors.latest_rows(spark, out, monitors.FILE_CHECK_KEYS))
        seen[-1] = {r.file_name[7]: (r.complete, r.error_code) for r in seen[-1].collect()}
    assert seen == [{"1": (False, None), "2": (False, None)}, {"1": (True, "BAT002"), "2": (False, None)}]
    final = monitors.close_files(monitors.latest_rows(spark, out, monitors.FILE_CHECK_KEYS))
    assert {r.file_name[7]: r.error_code for r in final.collect()} == {"1": "BAT002", "2": "BAT006"}
