"""Whole card invoice adjustment for a period, each step reading the previous step's table.

Reverse and rebook held distributions, add balancing variance lines to the
updated invoices, cap billed quantities on held shipments, and clear the
exclusive-payment flag; the result lists every added or changed row with the
step that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables
from tallyspark.operators import cards


def card_invoice_adjustment(lines: DataFrame, holds: DataFrame, period: str | None = None) -> DataFrame:
    if period is not None:
        in_period = lines.filter(F.col("period_name") == period)
        held = holds.join(in_period.select("invoice_id").distinct(), "invoice_id", "left_semi")
    else:
        held = holds
    rebooked = cards.reverse_and_rebook(lines, held)
    after_rebook = cards.apply_reverse_and_rebook(lines, rebooked)
    variance = cards.balance_invoice_variance(after_rebook, holds)
    balanced = cards.apply_variance(after_rebook, variance)
    caps = cards.cap_billed_quantity(balanced, holds)
    flags = cards.clear_exclusive_payment(balanced)
    cols = ["step", "invoice_id", "line_number", "amount", "detail"]
    a = rebooked.select(F.lower("kind").alias("step"), "invoice_id", "line_number", "amount",
                        F.concat(F.lit("from distribution "), F.col("original_distribution_id").cast("string")).alias("detail"))
    b = variance.select(F.lit("variance").alias("step"), "invoice_id", "line_number",
                        F.col("amount").cast("decimal(18,2)").alias("amount"),
                        F.concat(F.lower("direction"), F.lit(" from distribution "), F.col("copied_from").cast("string")).alias("detail"))
    c = caps.join(balanced.select("line_location_id", "invoice_id").distinct(), "line_location_id").select(
        F.lit("quantity_cap").alias("step"), "invoice_id", F.lit(None).cast("int").alias("line_number"),
        F.lit(None).cast("decimal(18,2)").alias("amount"),
        F.concat(F.lit("shipment "), F.col("line_location_id").cast("string"), F.lit(" billed "),
                 F.col("quantity_billed").cast("string")).alias("detail"))
    d = flags.select(F.lit("exclusive_payment").alias("step"), "invoice_id", F.lit(None).cast("int").alias("line_number"),
                     F.lit(None).cast("decimal(18,2)").alias("amount"), F.lit("flag cleared").alias("detail"))
    return a.select(*cols).unionByName(b.select(*cols)).unionByName(c.select(*cols)).unionByName(d.select(*cols))


def card_invoice_adjustment_job(spark: SparkSession, root: str) -> DataFrame:
    t = tables.Tables(spark, root)
    return card_invoice_adjustment(t.ap_invoice_lines, t.ap_holds)
