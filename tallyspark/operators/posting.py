"""Posting and the run lifecycle: offsets, events, posting results, rejects, resets and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.functions.columns import document_key, is_live
from tallyspark.functions.numbering import number_by_key
from tallyspark.operators import derive, lookups
from tallyspark.sources.sinks import write_updated

OUTCOME_ALL_POSTED = 0
OUTCOME_PARTIAL = 1
OUTCOME_FAILED = 2


# ---------------------------------------------------------------- summaries

def summarize_runs(lines: DataFrame) -> DataFrame:
    """Per file: total, posted, errored and rejected counts and the run outcome (0, 1 or 2)."""
    s = F.col("record_status")
    g = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(s == "P").alias("processed"),
        F.count_if(s == "E").alias("errored"), F.count_if(s == "R").alias("rejected"),
        F.max("batch_number").alias("batch_number"))
    outcome = (F.when(F.col("processed") == F.col("total"), OUTCOME_ALL_POSTED)
               .when((F.col("processed") > 0) & (F.col("errored") > 0), OUTCOME_PARTIAL)
               .otherwise(OUTCOME_FAILED))
    return g.withColumn("outcome", outcome.cast("int"))


OUTCOME_TEXT = {0: "processed successfully", 1: "processed with errors", 2: "failed"}


def build_notification_outbox(lines: DataFrame, ref_values: DataFrame) -> DataFrame:
    """One row per (file, recipient) with the file's outcome, in place of sending mail."""
    summary = summarize_runs(lines)
    lists = lookups.lookup_rows(ref_values, "RECIPIENTS").select(
        F.col("lookup_code").alias("batch_number"), "description")
    addresses = (lists.select("batch_number", F.explode(F.split(F.col("description"), ",")).alias("_a"))
                 .select("batch_number", F.trim("_a").alias("recipient"))
                 .filter(F.col("recipient") != "").distinct())
    out = summary.join(addresses, "batch_number", "inner")
    text = F.lit(None).cast("string")
    for code, words in OUTCOME_TEXT.items():
        text = F.when(F.col("outcome") == code, F.lit(words)).otherwise(text)
    message = F.format_string("Billing file %s %s (outcome %d): %d lines, %d posted, %d errored, %d rejected",
                              F.col("file_name"), text, F.col("outcome"), F.col("total"),
                              F.col("processed"), F.col("errored"), F.col("rejected"))
    return out.select("file_name", "recipient", "outcome", "total", "errored", message.alias("message")).distinct()


# ---------------------------------------------------------------- resets and rejects

def reprocess_error_lines(lines: DataFrame) -> DataFrame:
    """Interface lines in error go back to N with their errors cleared; every other row is kept."""
    hit = (F.col("tier") == "INTERFACE") & (F.col("record_status") == "E")
    return lines.withColumn("_hit", hit).withColumns({
        "record_status": F.when(F.col("_hit"), F.lit("N")).otherwise(F.col("record_status")),
        "error_code": F.when(F.col("_hit"), F.lit(None).cast("string")).otherwise(F.col("error_code")),
        "error_message": F.when(F.col("_hit"), F.lit(None).cast("string")).otherwise(F.col("error_message")),
    }).drop("_hit")


def reset_batch_headers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep file headers in step with their interface lines after a reset.

    A header becomes N when its file has new lines, and U when all its lines are held.
    Headers of other files, such as posted ones, stay as they are.
    """
    s = F.col("record_status")
    states = (lines.filter(F.col("tier") == "INTERFACE").groupBy(F.col("file_name").alias("_file"))
              .agg(F.when(F.bool_or(s == "N"), "N").when(F.bool_and(s == "U"), "U").alias("_state")))
    kept = [F.coalesce("_state", s).alias(c) if c == "record_status" else F.col(c) for c in headers.columns]
    return headers.join(states, F.col("file_name") == F.col("_file"), "left").select(*kept)


def write_reprocess(lines: DataFrame, headers: DataFrame, lines_out: str, headers_out: str) -> None:
    """Write the reset interface table and its headers to new folders."""
    reset = reprocess_error_lines(lines)
    reset.write.mode("errorifexists").parquet(lines_out)
    reset_batch_headers(headers, reset).write.mode("errorifexists").parquet(headers_out)


def reject_documents(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Set R/REJECT on interface lines whose (file, batch, document) is requested; NULL keys match NULL."""
    keys = ["file_name", "batch_number", "document"]
    req = requests.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
    l = lines.withColumn("document", document_key())
    j = l.join(req, [l[k].eqNullSafe(req[f"_r_{k}"]) for k in keys], "left_semi")
    return j.withColumns({
        "record_status": F.lit("R"), "error_code": F.lit("REJECT"),
        "error_message": F.lit("Document rejected by error policy"),
    })


def write_rejects(lines: DataFrame, requests: DataFrame, out_path: str) -> DataFrame:
    """Write the interface table with the requested documents rejected to a new folder."""
    rejected = reject_documents(lines, requests).select("detail_id", "record_status", "error_code", "error_message")
    return write_updated(lines, rejected, "detail_id", out_path)


def reject_requests(lines: DataFrame, ref_values: DataFrame, role: str = lookups.DEFAULT_ROLE) -> DataFrame:
    pol = lookups.resolve_error_policy(lines, ref_values, role).filter(F.col("reject_line"))
    return pol.withColumn("document", document_key()).select("file_name", "batch_number", "document")


# ---------------------------------------------------------------- events

def create_accounting_events(lines: DataFrame, periods: DataFrame, as_of=lookups.DEFAULT_AS_OF,
                             file_periods: DataFrame | None = None) -> DataFrame:
    """One deterministic event id per (batch, document, posting date) among validated interface lines.

    Posting dates come from each file's new lines, or from ``file_periods`` where a run
    has found them before the lines changed status.
    """
    interface = lines.filter(F.col("tier") == "INTERFACE")
    if file_periods is None:
        file_periods = lookups.assign_open_period(lines, periods, as_of)
    posting = file_periods.select("file_name", "posting_date")
    v = interface.filter(F.col("record_status") == "V").drop("posting_date", "event_id") \
        .join(posting, "file_name", "left") \
        .withColumn("document", document_key())
    group = F.struct("batch_number", "document", "posting_date")
    v = v.withColumn("event_id", F.concat(F.lit("EV"), F.sha2(F.to_json(group), 256)))
    count = v.agg(F.count_distinct(F.col("event_id")).alias("event_count"))
    return v.crossJoin(count)


# ---------------------------------------------------------------- posting results

POSTING_SUCCESS = "SUCCESS"
ACCOUNTING_ERROR = "XLA_ERROR"


def apply_posting_results(lines: DataFrame, results: DataFrame, failed_transfers: DataFrame) -> DataFrame:
    """Turn the results of posting into the final statuses of validated interface lines.

    ``results`` has event_id and result_code; ``failed_transfers`` has file_name,
    batch_number and message.  Lines of an event with any result but SUCCESS, and lines of a
    batch whose transfer failed, become E with the reasons after their earlier message; the
    other validated lines become P.  All other lines stay as they are.
    """
    code = F.col("result_code")
    worst = (results.filter(code.isNull() | (code != POSTING_SUCCESS)).groupBy("event_id")
             .agg(F.max(F.coalesce(code, F.lit(""))).alias("_result"), F.bool_or(code == ACCOUNTING_ERROR).alias("_accounting")))
    worst = worst.select("event_id", F.when(F.col("_accounting"), F.lit("No accounting could be derived for the event"))
                         .otherwise(F.concat(F.lit("Funds check failed: "), F.col("_result"))).alias("_event_error"))
    transfers = failed_transfers.groupBy(F.col("file_name").alias("_file"), F.col("batch_number").alias("_batch")).agg(
        F.coalesce(F.min("message"), F.lit("Transfer to the ledger failed")).alias("_transfer_error"))
    out = lines.join(worst, "event_id", "left").join(
        transfers, (F.col("file_name") == F.col("_file")) & F.col("batch_number").eqNullSafe(F.col("_batch")), "left")
    open_line = (F.col("tier") == "INTERFACE") & (F.col("record_status") == "V")
    failed = F.col("_event_error").isNotNull() | F.col("_transfer_error").isNotNull()
    failed = open_line & failed
    return out.select(*lines.columns, "_event_error", "_transfer_error", failed.alias("_failed"), open_line.alias("_open")).withColumns({
        "record_status": F.when(F.col("_failed"), "E").when(F.col("_open"), "P").otherwise(F.col("record_status")),
        "error_code": F.when(F.col("_failed"), "ERROR").otherwise(F.col("error_code")),
        "error_message": F.when(F.col("_failed"), F.concat_ws("; ", "error_message", "_event_error", "_transfer_error"))
        .otherwise(F.col("error_message")),
    }).select(*lines.columns)


FUNDS_CODE_IGNORED = "F06"
FUNDS_MESSAGE_CODE = "TXN029"


def attach_funds_failures(lines: DataFrame, packets: DataFrame, result_texts: DataFrame, ref_values: DataFrame) -> DataFrame:
    """Fail lines whose funds-check packets failed, with all codes and texts in order of the codes.

    ``packets`` has packet_id, event_id, line_number, result_code, template_id, actual_flag and
    entered_dr; ``lines`` name their packet, too.  ``result_texts`` has result_code and description.  Packets of budget templates, of
    encumbrances and without a debit don't count, nor do codes without a text.  Adds
    funds_check_code and funds_check_message.
    """
    failed = packets.filter(F.col("result_code").startswith("F") & (F.col("result_code") != FUNDS_CODE_IGNORED)
                            & F.col("template_id").isNull() & (F.col("actual_flag") != "E") & (F.col("entered_dr") != 0))
    texts = result_texts.filter(F.col("description").isNotNull()).groupBy("result_code").agg(F.min("description").alias("description"))
    found = (failed.join(texts, "result_code").groupBy(F.col("packet_id").alias("_packet"), F.col("event_id").alias("_event"), F.col("line_number").alias("_line"))
             .agg(F.sort_array(F.collect_set(F.struct("result_code", "description"))).alias("_found")))
    message = derive.message_catalog(ref_values).filter(F.col("error_code") == FUNDS_MESSAGE_CODE).agg(
        F.coalesce(F.max("message_template"), F.lit("Funds check failed")).alias("_message"))
    hit = F.col("_found").isNotNull()
    same = (F.col("packet_id") == F.col("_packet")) & (F.col("event_id") == F.col("_event")) & (F.col("line_number") == F.col("_line"))
    out = lines.join(found, same, "left").crossJoin(message)
    changed = {"record_status": F.lit("E"), "error_code": F.lit("ERROR"), "error_message": F.concat_ws("; ", "error_message", "_message")}
    return out.select(
        *[F.when(hit, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in lines.columns],
        F.when(hit, F.array_join("_found.result_code", "; ")).alias("funds_check_code"),
        F.when(hit, F.array_join("_found.description", "; ")).alias("funds_check_message"))


# ---------------------------------------------------------------- offsets

def generate_offset_reversals(ledger: DataFrame, ref_values: DataFrame) -> DataFrame:
    """For each validated suspense-C line, the reversal of the lowest other live line with its offset tcode."""
    src = ledger.filter((F.col("tier") == "INTERFACE") & (F.col("record_status") == "V")
                        & (F.col("suspense_code") == "C"))
    src = lookups.effective_tcode_lookup(src, ref_values).filter(F.col("offset_tcode").isNotNull())
    src = src.withColumn("_sched", F.trim("schedule_number"))
    accounting = F.struct("detail_id", "tcode", "can", "can_fy", "object_class")
    live = ledger.filter(is_live()).select(F.trim("schedule_number").alias("_sched"), "tcode", accounting.alias("_line")).filter("_sched IS NOT NULL")
    wanted = src.select("_sched", F.col("offset_tcode").alias("tcode")).distinct()
    # A line never offsets itself, so the two lowest candidates are enough for all lines of a schedule.
    found = live.join(wanted, ["_sched", "tcode"], "left_semi")
    first = found.groupBy("_sched", "tcode").agg(F.min("_line").alias("_first"))
    second = found.join(first, ["_sched", "tcode"]).filter(F.col("_line.detail_id") > F.col("_first.detail_id")).groupBy("_sched", "tcode").agg(F.min("_line").alias("_second"))
    picks = first.join(second, ["_sched", "tcode"], "left").withColumnsRenamed({"_sched": "_of_sched", "tcode": "_of_tcode"})
    out = src.join(picks, (F.col("_sched") == F.col("_of_sched")) & (F.col("offset_tcode") == F.col("_of_tcode")))
    match = F.when(F.col("_first.detail_id") != F.col("detail_id"), F.col("_first")).otherwise(F.col("_second"))
    return out.select(F.col("detail_id").alias("source_detail_id"), match.alias("_match"), "document_ref", "document_number", "amount").filter(
        "_match IS NOT NULL").select("source_detail_id", F.col("_match.detail_id").alias("matched_detail_id"), "_match.tcode", "_match.can", "_match.can_fy",
                                     "_match.object_class", "document_ref", "document_number", "amount", F.lit("2").alias("reverse_code"), F.lit("V").alias("record_status"))


def offset_lines(offsets: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Offsets of ``lines`` as new lines in their layout, with ids after all of ``ledger`` and ``lines``.

    File, batch and dates come from the line that is offset.  An offset has no suspense
    code, so that it is never offset itself.
    """
    own = [c for c in offsets.columns if c not in ("source_detail_id", "matched_detail_id")]
    unset = ("suspense_code", "error_code", "error_message", "event_id", "posting_date", "period_name")
    source = lines.dropDuplicates(["detail_id"]).select(
        F.col("detail_id").alias("source_detail_id"), *[c for c in lines.columns if c not in own and c != "detail_id"])
    top = ledger.select("detail_id").unionByName(lines.select("detail_id")).agg(F.max("detail_id").alias("_top"))
    rows = number_by_key(offsets.join(source, "source_detail_id"), [], "source_detail_id", "_seq").crossJoin(top)
    rows = rows.withColumn("detail_id", F.col("_top") + F.col("_seq"))
    return rows.select(*[(F.lit(None) if c in unset else F.col(c)).cast(dtype).alias(c) for c, dtype in lines.dtypes])


# ---------------------------------------------------------------- jobs

def summarize_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return summarize_runs(tables.load(spark, root, tables.LEDGER_LINES)).select(
        "file_name", "total", "processed", "errored", "rejected", "outcome")


def build_notification_outbox_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return build_notification_outbox(t.ledger_lines, t.ref_values)


def reprocess_error_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return reprocess_error_lines(tables.load(spark, root, tables.LEDGER_LINES)).select(
        "detail_id", "file_name", "record_status", "error_code", "error_message")


def reject_documents_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    lines = t.ledger_lines
    interface = lines.filter(F.col("tier") == "INTERFACE")
    return reject_documents(interface, reject_requests(lines, t.ref_values)).select(
        "detail_id", "record_status", "error_code")


def create_accounting_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return create_accounting_events(t.ledger_lines, t.fiscal_periods).select(
        "detail_id", "event_id", "posting_date", "event_count")


def generate_offset_reversals_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return generate_offset_reversals(t.ledger_lines, t.ref_values)


# ---------------------------------------------------------------- reference SQL

SUMMARIZE_RUNS_SQL = """
select file_name, count(*) as total,
  count(*) filter (where record_status = 'P') as processed,
  count(*) filter (where record_status = 'E') as errored,
  count(*) filter (where record_status = 'R') as rejected,
  cast(case when count(*) filter (where record_status = 'P') = count(*) then 0
       when count(*) filter (where record_status = 'P') > 0 and count(*) filter (where record_status = 'E') > 0 then 1
       else 2 end as int) as outcome
from ledger_lines group by file_name
"""

REPROCESS_ERROR_LINES_SQL = """
select detail_id, file_name,
  case when tier = 'INTERFACE' and record_status = 'E' then 'N' else record_status end as record_status,
  case when tier = 'INTERFACE' and record_status = 'E' then null else error_code end as error_code,
  case when tier = 'INTERFACE' and record_status = 'E' then null else error_message end as error_message
from ledger_lines
"""

GENERATE_OFFSET_REVERSALS_SQL = """
with s as (
  select l.*, (select max(r.attribute6) from ref_values r
               where r.lookup_type = 'TCODE' and r.lookup_code = l.tcode
                 and (r.enabled_flag = 'Y' or r.enabled_flag is null)
                 and (r.start_date is null or r.start_date <= l.accounting_date)
                 and (r.end_date is null or l.accounting_date <= r.end_date)
               having count(*) = 1) as offset_tcode
  from ledger_lines l
  where tier = 'INTERFACE' and record_status = 'V' and suspense_code = 'C'),
m as (
  select s.detail_id as source_detail_id,
    (select min(o.detail_id) from ledger_lines o
     where o.record_status in ('N', 'V', 'P') and trim(o.schedule_number) = trim(s.schedule_number)
       and o.tcode = s.offset_tcode and o.detail_id <> s.detail_id) as matched_detail_id,
    s.document_ref, s.document_number, s.amount
  from s where s.offset_tcode is not null)
select m.source_detail_id, m.matched_detail_id, o.tcode, o.can, o.can_fy, o.object_class,
  m.document_ref, m.document_number, m.amount, '2' as reverse_code, 'V' as record_status
from m join ledger_lines o on o.detail_id = m.matched_detail_id
"""

BUILD_NOTIFICATION_OUTBOX_SQL = """
with s as (
  select file_name, max(batch_number) as batch_number, count(*) as total,
    count(*) filter (where record_status = 'E') as errored,
    cast(case when count(*) filter (where record_status = 'P') = count(*) then 0
         when count(*) filter (where record_status = 'P') > 0 and count(*) filter (where record_status = 'E') > 0 then 1
         else 2 end as int) as outcome
  from ledger_lines group by file_name),
r as (
  select distinct lookup_code, trim(unnest(string_split(description, ','))) as recipient
  from ref_values where lookup_type = 'RECIPIENTS')
select distinct s.file_name, r.recipient, s.outcome, s.total, s.errored
from s join r on r.lookup_code = s.batch_number
where r.recipient <> ''
"""

REJECT_DOCUMENTS_SQL = """
with f as (select * from ledger_lines where record_status = 'E' and error_code is not null),
p as (select * from ref_values where lookup_type = 'ERROR_POLICY' and enabled_flag = 'Y'),
m as (
  select f.detail_id, p.lookup_code, p.attribute6,
    case when p.attribute1 = 'BILLING_OPS' and p.attribute2 = f.batch_number then 1
         when p.attribute1 is null and p.attribute2 = f.batch_number then 2
         when p.attribute1 is null and p.attribute2 = 'DT' then 3 end as tier
  from f join p on p.attribute3 = f.error_code),
b as (select detail_id, arg_min(struct_pack(a6 := attribute6), (tier, lookup_code)).a6 as a6
      from m where tier is not null group by 1),
req as (
  select distinct f.file_name, f.batch_number, trim(coalesce(f.document_ref, '') || coalesce(f.document_number, '')) as doc
  from f join b using (detail_id) where b.a6 = 'Y')
select l.detail_id, 'R' as record_status, 'REJECT' as error_code
from ledger_lines l
where l.tier = 'INTERFACE' and exists (
  select 1 from req where req.file_name = l.file_name and req.batch_number is not distinct from l.batch_number
    and req.doc = trim(coalesce(l.document_ref, '') || coalesce(l.document_number, '')))
"""
