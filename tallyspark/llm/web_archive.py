"""Web pages as WARC archives, written and read as tables of record chunks.

A record longer than `chunk` bytes is a row for each segment: the first record and
its continuations, as the WARC format has them.  Digests advance from chunk to chunk,
so no task holds a second copy of a large page.  A page whose payload another one has
too is a revisit of it, without payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.session import scratch_path
from tallyspark.tables import load

CHUNK_BYTES = 4 << 20
BREAK, FIRST = "\r\n\r\n", "WARC/1.1\r\n"
#: Between two records in an archive; no segment holds it, for one ends inside each.
BETWEEN = BREAK + FIRST
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _chunks(payload: bytes, size: int) -> Iterator[bytes]:
    """Cut between characters, at `size` bytes at most, and inside each BETWEEN."""
    between, inside, lo, found = BETWEEN.encode(), len(BREAK) + 4, 0, payload.find(BETWEEN.encode())
    while True:
        # A header's end and the start of a segment may make one up, too.
        early = (BREAK.encode() + payload[lo:lo + len(between)]).find(between)
        hi = min(len(payload), lo + size)
        if early >= 0:
            hi = min(hi, lo + early - len(BREAK) + inside)
        if found >= 0:
            hi = min(hi, found + inside)
        while lo < hi < len(payload) and payload[hi] & 0xC0 == 0x80:
            hi -= 1
        yield payload[lo:hi]
        if hi >= len(payload):
            return
        lo = hi
        if 0 <= found < lo:
            found = payload.find(between, lo)


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def payload_digests(pages: DataFrame, chunk: int = CHUNK_BYTES) -> DataFrame:
    """Size and SHA-1 (in base32, and in hex as `sha1`) of each page's html in UTF-8; null counts as empty."""
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, hexes = [], [], []
            for html in batch["html"]:
                digest, size = hashlib.sha1(), 0
                for part in _chunks(html.as_buffer().to_pybytes() if html.is_valid else b"", chunk):
                    digest.update(part)
                    size += len(part)
                sizes.append(size)
                names.append(_base32(digest))
                hexes.append(digest.hexdigest())
            yield pa.record_batch({"page_id": batch["page_id"], "payload_bytes": pa.array(sizes, pa.int64()), "payload_digest": pa.array(names, pa.string()),
                                   "sha1": pa.array(hexes, pa.string())})
    return pages.select("page_id", "html").mapInArrow(digests, "page_id long, payload_bytes long, payload_digest string, sha1 string")


def _header(*fields: tuple[str, object]) -> str:
    return FIRST + "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None) + "\r\n"


def _records(chunk: int, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def one(page: int, url: str, html: bytes, size: int, digest: str, refers: int | None) -> Iterator[str]:
        url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or None
        common = [("WARC-Date", date), ("WARC-Target-URI", url)]
        whole = [("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Payload-Length", size)]
        if refers is not None:
            yield _header(("WARC-Type", "revisit"), ("WARC-Record-ID", f"<urn:page:{page}>"), *common, ("WARC-Profile", SAME_PAYLOAD),
                          ("WARC-Refers-To", f"<urn:page:{refers}>"), *whole, ("Content-Length", 0))
            return
        done = 0
        for number, part in enumerate(_chunks(html, chunk), 1):
            done += len(part)
            segment = [("WARC-Segment-Number", number if number > 1 or done < len(html) else None),
                       ("WARC-Segment-Total-Length", done if number > 1 and done == len(html) else None)]
            head = ([("WARC-Type", "response"), ("WARC-Record-ID", f"<urn:page:{page}>"), *common, *whole, ("Content-Type", "text/html")] if number == 1 else
                    [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:page:{page}:{number}>"), *common, ("WARC-Segment-Origin-ID", f"<urn:page:{page}>")])
            yield _header(*head, *segment, ("Content-Length", len(part))) + part.decode()

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = [], 0
            for k in range(len(batch)):
                html = batch["html"][k]
                values = (batch[c][k].as_py() for c in ("payload_bytes", "payload_digest", "refers_to"))
                for record in one(batch["page_id"][k].as_py(), batch["url"][k].as_py(), html.as_buffer().to_pybytes() if html.is_valid else b"", *values):
                    out.append(record)
                    held += len(record)
                    if held >= CHUNK_BYTES:
                        yield pa.record_batch({"value": pa.array(out, pa.string())})
                        out, held = [], 0
            yield pa.record_batch({"value": pa.array(out, pa.string())})
    return records


def write_archive(pages: DataFrame, path: str, least_shared: int = 0, chunk: int = CHUNK_BYTES, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write pages (page_id, url, html) as compressed WARC files into the new folder `path`.

    Of the pages with equal payloads of `least_shared` bytes or more, that with the
    largest page_id is written in full, and the others as revisits of it.  Pages without
    an id are left out; of rows that share an id and a payload, each is written.
    """
    pages = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    digests = stored(payload_digests(pages, chunk), "digests")
    last = digests.where(F.col("payload_bytes") >= least_shared).groupBy("payload_digest", "payload_bytes").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
    known = digests.distinct().join(last.drop("n"), ["payload_digest", "payload_bytes"], "left").withColumn("refers_to", F.when(F.col("last") != F.col("page_id"), F.col("last")))
    # The digest finds the right row where pages share an id.
    rows = pages.withColumn("sha1", F.sha1(F.coalesce("html", F.lit("")))).join(known.drop("last"), ["page_id", "sha1"])
    (rows.select("page_id", "url", "html", "payload_bytes", "payload_digest", "refers_to").mapInArrow(_records(chunk, date), "value string")
     .write.option("lineSep", BREAK).option("compression", "gzip").text(path))


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of an archive: page_id, number, last, type, refers_to, size, digest and payload."""
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in batch["value"]:
                raw = record.as_buffer().to_pybytes()
                head, _, rest = raw.partition(BREAK.encode())
                fields = dict(line.split(": ", 1) for line in head.decode().removeprefix(FIRST).split("\r\n") if ": " in line)
                if not fields:
                    continue
                number = int(fields.get("WARC-Segment-Number", 1))
                page = fields["WARC-Segment-Origin-ID" if number > 1 else "WARC-Record-ID"]
                refers = fields.get("WARC-Refers-To")
                last = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
                rows.append((int(page[10:-1]), number, last, fields["WARC-Type"], refers and int(refers[10:-1]), int(fields.get("WARC-Payload-Length", 0)),
                             fields.get("WARC-Payload-Digest", "sha1:")[5:], rest[:int(fields["Content-Length"])]))
            yield pa.record_batch([pa.array(c, k.type) for c, k in zip(zip(*rows) if rows else [[]] * len(_CHUNKS), _CHUNKS)], schema=_CHUNKS)
    return spark.read.option("lineSep", BETWEEN).text(path).mapInArrow(
        parsed, "page_id long, number int, last boolean, type string, refers_to long, size long, digest string, payload binary")


_CHUNKS = pa.schema([("page_id", pa.int64()), ("number", pa.int32()), ("last", pa.bool_()), ("type", pa.string()), ("refers_to", pa.int64()),
                     ("size", pa.int64()), ("digest", pa.string()), ("payload", pa.binary())])


def page_records(chunks: DataFrame) -> DataFrame:
    """One row for each page of a chunk table: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest of a response are taken from its payload, chunk after chunk; a
    revisit has those of the payload that it stands for.
    """
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, size = hashlib.sha1(), 0
        for batch in batches:
            rows = []
            for page, number, last, kind, refers, claimed, name, payload in zip(*(batch[c].to_pylist() if c != "payload" else batch[c] for c in _CHUNKS.names)):
                if kind == "revisit":
                    rows.append((page, claimed, name, kind, refers))
                    continue
                if number == 1:
                    digest, size = hashlib.sha1(), 0
                digest.update(payload.as_buffer())
                size += len(payload.as_buffer())
                if last:
                    rows.append((page, size, _base32(digest), "response", None))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 5, kinds)], names=names)

    kinds, names = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    # Segments of a record follow each other in its archive, which one task reads in order.
    return chunks.mapInArrow(digested, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all `pages` as WARC records, read the archives back and describe each page's record."""
    path = scratch_path(spark, f"archive-{uuid.uuid4().hex}")
    write_archive(load(spark, root, "pages"), path)
    return page_records(read_chunks(spark, path))
