"""Round trip of pages through WARC files."""

import base64
import gzip
import hashlib
from pathlib import Path

from tallyspark.llm import web_archive as warc


def test_round_trip(spark, scratch):
    # Payloads made up for the test; some hold what separates records.
    payloads = {1: "a", 2: None, 3: "", 4: "é" * 500, 5: "a", 6: "x\r\n\r\nWARC/1.1\r\ny\r\n\r\nWARC/1.1\r\n", 7: "\r\n\r\n", 8: "end\r\n", 9: "é" * 500,
                10: "a", 11: "\r\n\r\n\r\nWARC/1.1\r\n" * 40, 12: "\r" * 300 + "\n", 13: "<html>\x00</html>"}
    pages = spark.createDataFrame([(i, f"http://h/{i} x\r\n", t, "x") for i, t in payloads.items()], "page_id long, url string, html string, digest string")
    for least, chunk in ((0, 64), (2, 1 << 20)):
        path = f"{scratch}/{chunk}"
        warc.write_archive(pages, path, least, chunk)
        got = {r.page_id: tuple(r)[1:] for r in warc.page_records(warc.read_chunks(spark, path)).collect()}
        expected = {}
        for i, text in payloads.items():
            raw = (text or "").encode()
            last = max(k for k, t in payloads.items() if (t or "") == (text or ""))
            revisit = last != i and len(raw) >= least
            expected[i] = (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "revisit" if revisit else "response", last if revisit else None)
        assert got == expected
        chunks = warc.read_chunks(spark, path).where("type <> 'revisit'").orderBy("page_id", "number").collect()
        assert all(len(c.payload) <= chunk for c in chunks)
        assert b"".join(bytes(c.payload) for c in chunks if c.page_id == 11).decode() == payloads[11]
        for file in Path(path).glob("part-*"):
            raw = gzip.decompress(file.read_bytes())
            assert not raw or raw.startswith(b"WARC/1.1\r\n") and raw.endswith(b"\r\n\r\n")


def test_pages_that_share_an_id(spark, scratch):
    rows = [(1, "ab"), (1, "cd"), (1, "cd"), (2, "cd"), (None, "ab")]
    pages = spark.createDataFrame([(i, "http://h/", t) for i, t in rows], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/shared")
    got = warc.page_records(warc.read_chunks(spark, f"{scratch}/shared")).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to or 0) for r in got) == [(1, "response", 0), (1, "revisit", 2), (1, "revisit", 2), (2, "response", 0)]


def test_no_pages(spark, scratch):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.page_records(warc.read_chunks(spark, f"{scratch}/none")).collect() == []
