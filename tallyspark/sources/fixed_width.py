"""Fixed-width feed loading: multi-record ledger feeds and bank payment feeds.

Landed files arrive as one row per line (``file_name``, ``line_no``,
``record``), or as text files read with :func:`read_landing_files`.  Layouts
are plain data: a field name mapped to 1-based inclusive byte positions.
Slicing works on the UTF-8 bytes of each line (a two-byte letter shifts
nothing after it) and a slice that splits a character is repaired with the
replacement character.  Everything is a projection, so a load is one map
stage, split across as many tasks as the input has file blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.columns import MONEY
from tallyspark.functions.numbering import number_rows
from tallyspark.sources.sinks import append_missing

LEDGER_FEED_PREFIX = "glfeed_"
PAYMENT_FEED_PREFIX = "achpay_"

# Ledger feed layouts by record type (byte 1): field -> (first byte, last byte).
BATCH_HEADER_LAYOUT = {
    "accounting_date": (7, 14), "batch_number": (15, 16), "control_number": (17, 22),
    "agency_code": (42, 42), "accounting_point": (43, 44),
}
DETAIL_LAYOUT = {
    "accounting_date": (2, 9), "tcode": (10, 12), "reverse_code": (13, 13), "modifier_code": (14, 14),
    "document_ref": (15, 17), "document_number": (18, 37), "oth_document_ref": (38, 40),
    "oth_document_number": (41, 60), "geo_code": (61, 61), "can_fy": (62, 65), "agency_code": (66, 66),
    "accounting_point": (67, 68), "can": (66, 72), "object_class": (75, 79), "amount": (80, 94),
    "primary_ein": (95, 106), "secondary_ein": (107, 118), "control_number": (119, 124),
    "schedule_number": (119, 124), "debit_account": (132, 135), "credit_account": (136, 139),
    "permanent_code": (140, 140), "fund_code": (141, 141), "gl_sub_acct_code": (142, 142),
    "acct_law_code": (143, 143), "award_begin_date": (144, 151), "award_end_date": (152, 159),
    "reserved_code": (160, 160), "reserved_future": (161, 161),
}
TRAILER_LAYOUT = {
    "accounting_date": (7, 14), "batch_number": (15, 16), "lines_total": (17, 24),
    "agency_code": (42, 42), "accounting_point": (43, 44), "lines_total_amount": (54, 70),
}
# Bank payment records (no type byte; each file's first line is a header).
PAYMENT_LAYOUT = {
    "num_1099": (10, 18), "pay_date": (27, 32), "name": (58, 75), "routing_number": (1323, 1331),
    "account_number": (1332, 1348), "account_type": (1349, 1349),
}

DETAIL_COLUMNS = ("file_name", "line_no", "accounting_date", "tcode", "reverse_code", "document_ref",
                  "document_number", "can_fy", "can", "object_class", "amount", "schedule_number",
                  "record_status")
PAYMENT_COLUMNS = ("file_name", "line_no", "num_1099", "pay_date", "name", "routing_number",
                   "account_number", "account_type", "record_status", "payment_type")


def read_landing_files(spark: SparkSession, path: str) -> DataFrame:
    """Read landed text files into (file_name, line_no, record).

    Line numbers follow the byte order of each file: the file's lines are
    ordered by their block offset, then by their position within the block.
    """
    lines = (spark.read.text(path)
             .select(F.col("_metadata.file_name").alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_pos"),
                     F.col("value").alias("record")))
    numbered = number_rows(lines, ["file_name"], "_block", ["_pos"], "line_no").withColumn("line_no", F.col("line_no").cast("int"))
    return numbered.select("file_name", F.col("line_no").cast("bigint"), "record")


def strip_carriage_return(record: str | Column = "record") -> Column:
    r = F.col(record) if isinstance(record, str) else record
    return F.regexp_replace(r, "\r$", "")


def byte_field(data: Column, start: int, end: int) -> Column:
    """Bytes ``start``..``end`` of binary ``data`` as text: trimmed, blank as NULL, past the end NULL."""
    text = F.make_valid_utf8(F.substring(data, start, end - start + 1).cast("string"))
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def slice_layout(df: DataFrame, layout: dict[str, tuple[int, int]], record: str = "record",
                 keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    data = F.encode(strip_carriage_return(record), "UTF-8")
    return df.select(*keep, *[byte_field(data, s, e).alias(n) for n, (s, e) in layout.items()])


def record_type(record: str = "record") -> Column:
    return F.substring(strip_carriage_return(record), 1, 1)


def _all_digits_int(c: Column) -> Column:
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def ledger_feed_lines(landing: DataFrame) -> DataFrame:
    return landing.filter(F.col("file_name").startswith(LEDGER_FEED_PREFIX))


def load_ledger_details(landing: DataFrame) -> DataFrame:
    """Typed detail rows (record type 2) of every ledger feed file; repeated lines stay repeated."""
    d = ledger_feed_lines(landing).filter(record_type() == "2")
    sliced = slice_layout(d, DETAIL_LAYOUT)
    return sliced.select(
        "file_name", "line_no", "accounting_date", "tcode", "reverse_code", "document_ref",
        "document_number", _all_digits_int(F.col("can_fy")).alias("can_fy"), "can", "object_class",
        F.col("amount").try_cast(MONEY).alias("amount"), "schedule_number",
        F.lit("N").alias("record_status"))


def load_ledger_controls(landing: DataFrame) -> DataFrame:
    """Batch header (1) and trailer (4) records of ledger feeds in one control table."""
    c = ledger_feed_lines(landing)
    rt = record_type()
    headers = slice_layout(c.filter(rt == "1"), BATCH_HEADER_LAYOUT).select(
        "file_name", "line_no", F.lit(1).alias("hdr_ftr"), "accounting_date", "batch_number",
        "control_number", "agency_code", "accounting_point",
        F.lit(None).cast("bigint").alias("lines_total"), F.lit(None).cast(MONEY).alias("lines_total_amount"))
    trailers = slice_layout(c.filter(rt == "4"), TRAILER_LAYOUT).select(
        "file_name", "line_no", F.lit(4).alias("hdr_ftr"), "accounting_date", "batch_number",
        F.lit(None).cast("string").alias("control_number"), "agency_code", "accounting_point",
        _all_digits_int(F.col("lines_total")).cast("bigint").alias("lines_total"),
        F.col("lines_total_amount").try_cast(MONEY).alias("lines_total_amount"))
    return headers.unionByName(trailers).withColumn("record_status", F.lit("N"))


def _stage(rows: DataFrame, path: str, load_time: Column | None) -> int:
    stamp = load_time if load_time is not None else F.current_timestamp()
    return append_missing(rows.withColumn("load_date", stamp), path, ["file_name", "line_no"], "file_name")


def write_ledger_staging(landing: DataFrame, controls_path: str, details_path: str,
                         load_time: Column | None = None) -> tuple[int, int]:
    """Append control and detail staging rows, each stamped with its load time; lines already staged are skipped."""
    return (_stage(load_ledger_controls(landing), controls_path, load_time),
            _stage(load_ledger_details(landing), details_path, load_time))


def widen_pay_date(text: Column) -> Column:
    """MMDDYY with years 2000-2099 as MMDDYYYY text; impossible or blank dates are NULL."""
    full = F.concat(F.substring(text, 1, 4), F.lit("20"), F.substring(text, 5, 2))
    valid = text.rlike("^[0-9]{6}$") & F.try_to_timestamp(full, F.lit("MMddyyyy")).isNotNull()
    return F.when(valid, full)


def load_payments(landing: DataFrame) -> DataFrame:
    """Payment rows of every bank feed file, header line skipped, repeats kept."""
    p = landing.filter(F.col("file_name").startswith(PAYMENT_FEED_PREFIX) & (F.col("line_no") != 1))
    sliced = slice_layout(p, PAYMENT_LAYOUT)
    return sliced.select(
        "file_name", "line_no", "num_1099", widen_pay_date(F.col("pay_date")).alias("pay_date"), "name",
        "routing_number", "account_number", "account_type",
        F.lit("U").alias("record_status"), F.lit("O").alias("payment_type"))


def write_payment_staging(landing: DataFrame, path: str, load_time: Column | None = None) -> int:
    """Append payment rows to their staging table; lines already staged are skipped."""
    return _stage(load_payments(landing), path, load_time)


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Payments seen two or more times with the same payee account, date and 1099 number."""
    keys = ["routing_number", "account_number", "pay_date", "num_1099"]
    return (payments.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
            .filter(F.col("copies") >= 2))


# ---------------------------------------------------------------- jobs

def load_ledger_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return load_ledger_details(tables.load(spark, root, tables.LANDING_LINES)).select(*DETAIL_COLUMNS)


def load_payment_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return load_payments(tables.load(spark, root, tables.LANDING_LINES)).select(*PAYMENT_COLUMNS)


def duplicate_payments_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_payments(load_payments(tables.load(spark, root, tables.LANDING_LINES)))


# ---------------------------------------------------------------- reference SQL
#
# Ledger feed lines are plain ASCII, where byte and character positions agree,
# so the SQL slices characters.

def _f(start: int, end: int) -> str:
    return f"nullif(trim(substr(regexp_replace(record, '\\r$', ''), {start}, {end - start + 1})), '')"


LOAD_LEDGER_FEED_SQL = f"""
select file_name, line_no,
  {_f(2, 9)} as accounting_date, {_f(10, 12)} as tcode, {_f(13, 13)} as reverse_code,
  {_f(15, 17)} as document_ref, {_f(18, 37)} as document_number,
  case when regexp_full_match({_f(62, 65)}, '[0-9]+') then cast({_f(62, 65)} as int) end as can_fy,
  {_f(66, 72)} as can, {_f(75, 79)} as object_class,
  try_cast({_f(80, 94)} as decimal(18,2)) as amount, {_f(119, 124)} as schedule_number,
  'N' as record_status
from landing_lines
where starts_with(file_name, 'glfeed_') and substr(regexp_replace(record, '\\r$', ''), 1, 1) = '2'
"""
