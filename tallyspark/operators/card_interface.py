"""Repairing card invoice lines that the invoice import rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.sources.sinks import write_updated

CARD_SOURCES = ("PCARD_PARTIAL", "PCARD_FINAL", "PCARD_CREDIT")
IMPORTED = "PROCESSED"
SHIPMENT_REJECTION = "INVALID SHIPMENT TYPE"
PROJECT_FIELDS = ("project_id", "task_id", "expenditure_type", "expenditure_item_date", "organization_id")


def order_projects(awards: DataFrame) -> DataFrame:
    """Per order, the project fields that all of its distributions agree on, and whether they do.

    The least and the greatest set of fields are equal exactly if there is only one, so an
    order with very many distributions is reduced before the shuffle.
    """
    fields = F.struct(*[F.col(f"_line.{c}").alias(c) for c in PROJECT_FIELDS])
    orders = awards.filter("po_number IS NOT NULL").select("po_number", F.explode("distributions").alias("_line")).groupBy("po_number").agg(
        F.min(fields).alias("_least"), F.max(fields).alias("_most"))
    agrees = F.col("_least").eqNullSafe(F.col("_most"))
    return orders.select("po_number", agrees.alias("agrees"), F.when(agrees, F.col("_least")).alias("fields"))


def repair_rejected_lines(lines: DataFrame, awards: DataFrame) -> DataFrame:
    """Give lines of rejected card invoices the project of their order, and unlink those that have one then.

    An invoice counts if it isn't imported yet and any of its lines was rejected for its
    shipment type; then all its lines with an order number do.  Returns these lines as they
    are after the repair, with its outcome: REPAIRED (project copied, order number cleared),
    NO PROJECT (the order names none, so the number stays), or NO ORDER and ORDER DISAGREES,
    where the line keeps all it had.
    """
    waiting = lines.filter(F.col("source").isin(*CARD_SOURCES) & (F.coalesce("invoice_status", F.lit("")) != IMPORTED))
    rejected = waiting.filter(F.array_contains("reject_codes", SHIPMENT_REJECTION)).select("invoice_id").distinct()
    asked = waiting.filter("po_number IS NOT NULL").join(rejected, "invoice_id", "left_semi")
    outcome = (F.when(F.col("agrees").isNull(), "NO ORDER").when(~F.col("agrees"), "ORDER DISAGREES")
               .when(F.col("fields.project_id").isNull(), "NO PROJECT").otherwise("REPAIRED"))
    found = asked.join(order_projects(awards), "po_number", "left").withColumn("repair", outcome)
    copied = F.col("repair").isin("REPAIRED", "NO PROJECT")
    new = {c: F.when(copied, F.col("fields")[c]).otherwise(F.col(c)) for c in PROJECT_FIELDS}
    new["po_number"] = F.when(F.col("repair") != "REPAIRED", F.col("po_number"))
    return found.select(*[new.get(c, F.col(c)).alias(c) for c in lines.columns], "repair")


def write_repaired_lines(lines: DataFrame, awards: DataFrame, out_path: str) -> DataFrame:
    """Write the interface table with the repaired lines to a new folder."""
    return write_updated(lines, repair_rejected_lines(lines, awards).select("invoice_line_id", "po_number", *PROJECT_FIELDS), "invoice_line_id", out_path)


def repair_rejected_lines_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return repair_rejected_lines(t.card_interface_lines, t.award_headers).select("invoice_line_id", "invoice_id", "po_number", *PROJECT_FIELDS, "repair")


REPAIR_REJECTED_LINES_SQL = """
with w as (select * from card_interface_lines where source in ('PCARD_PARTIAL', 'PCARD_FINAL', 'PCARD_CREDIT') and coalesce(invoice_status, 'x') <> 'PROCESSED'),
d as (select distinct po_number, x.project_id, x.task_id, x.expenditure_type, x.expenditure_item_date, x.organization_id
      from (select po_number, unnest(distributions) as x from award_headers) where po_number is not null),
o as (select po_number, count(*) as sets, any_value(struct_pack(p := project_id, t := task_id, e := expenditure_type, i := expenditure_item_date, g := organization_id)) as f from d group by 1),
j as (
  select w.*, f, case when sets is null then 'NO ORDER' when sets > 1 then 'ORDER DISAGREES' when f.p is null then 'NO PROJECT' else 'REPAIRED' end as repair
  from w left join o using (po_number)
  where po_number is not null and invoice_id in (select invoice_id from w where list_contains(reject_codes, 'INVALID SHIPMENT TYPE')))
select invoice_line_id, invoice_id, case when repair = 'REPAIRED' then null else po_number end as po_number,
  case when repair in ('REPAIRED', 'NO PROJECT') then f.p else project_id end as project_id,
  case when repair in ('REPAIRED', 'NO PROJECT') then f.t else task_id end as task_id,
  case when repair in ('REPAIRED', 'NO PROJECT') then f.e else expenditure_type end as expenditure_type,
  case when repair in ('REPAIRED', 'NO PROJECT') then f.i else expenditure_item_date end as expenditure_item_date,
  case when repair in ('REPAIRED', 'NO PROJECT') then f.g else organization_id end as organization_id, repair
from j
"""
