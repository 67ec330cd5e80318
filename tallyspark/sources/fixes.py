"""Guarded data fixes: change selected rows only when the selection has the expected size.

``guarded_update`` keeps a backup of the selected rows, applies the changes,
and commits only when the number of selected rows equals what the operator
expected; otherwise nothing changes.  The count is computed inside the plan
(one aggregate joined to every row), so the decision needs no driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables

UNMATCH_PHRASE = "Set to Unmatched by reconciliation run for trx_id"


def guarded_update(df: DataFrame, selected: Column, changes: dict[str, Column], expected: int | Column) -> DataFrame:
    """The selected rows with ``changes`` applied when their count equals ``expected``; ``applied`` tells which."""
    sel = df.filter(selected)
    count = sel.agg(F.count(F.lit(1)).alias("_selected"))
    exp = expected if isinstance(expected, Column) else F.lit(expected)
    out = sel.crossJoin(count).withColumn("applied", F.col("_selected") == exp)
    out = out.withColumns({c: F.when(F.col("applied"), v).otherwise(F.col(c)) for c, v in changes.items()})
    return out.drop("_selected")


def named_transactions(txns: DataFrame) -> DataFrame:
    """Transaction ids named in 'Set to Unmatched by reconciliation run for trx_id N' history entries."""
    entry = F.explode("action_reasons").alias("_entry")
    pattern = "^" + UNMATCH_PHRASE + r" ([0-9]+)"
    return (txns.select(entry)
            .select(F.regexp_extract("_entry", pattern, 1).alias("_id"))
            .filter(F.col("_id") != "")
            .select(F.col("_id").cast("bigint").alias("named_id")))


def clear_credit_disputes(txns: DataFrame, target: int | None = None, expected: int = 1) -> DataFrame:
    """Clear dispute links on credits whose history names ``target`` (default: the smallest named id)."""
    if target is None:
        t = named_transactions(txns).agg(F.min("named_id").alias("_t"))
    else:
        t = txns.sparkSession.range(1).select(F.lit(target).cast("bigint").alias("_t"))
    credits = txns.filter(F.col("transaction_type") == "CREDIT").crossJoin(t)
    prefix = F.concat(F.lit(UNMATCH_PHRASE + " "), F.col("_t").cast("string"))
    names_t = F.exists("action_reasons", lambda e: e.startswith(prefix))
    marked = credits.withColumn("_sel", F.coalesce(names_t, F.lit(False))).drop("_t")
    changes = {"dispute_txn_id": F.lit(None).cast("bigint"), "clear_disp_cr_flag": F.lit("N")}
    return guarded_update(marked, F.col("_sel"), changes, expected).drop("_sel")


def write_credit_dispute_fix(txns: DataFrame, backup_path: str, out_path: str,
                             target: int | None = None, expected: int = 1) -> DataFrame:
    """Back up the selected rows, then write the transaction table with the fix applied (or unchanged)."""
    result = clear_credit_disputes(txns, target, expected)
    ids = result.select("transaction_id")
    txns.join(ids, "transaction_id", "left_semi").write.mode("append").parquet(backup_path)
    fixed = result.filter("applied").select("transaction_id", "dispute_txn_id", "clear_disp_cr_flag")
    keep = txns.join(fixed.select("transaction_id"), "transaction_id", "left_anti")
    changed = txns.join(fixed.select("transaction_id"), "transaction_id", "left_semi") \
        .drop("dispute_txn_id", "clear_disp_cr_flag").join(fixed, "transaction_id")
    keep.unionByName(changed).write.mode("errorifexists").parquet(out_path)
    return result


def clear_credit_disputes_job(spark: SparkSession, root: str) -> DataFrame:
    return clear_credit_disputes(tables.load(spark, root, tables.CARD_TXNS)).select(
        "transaction_id", "dispute_txn_id", "clear_disp_cr_flag", "applied")


CLEAR_CREDIT_DISPUTES_SQL = """
with n as (
  select min(cast(regexp_extract(e, '^Set to Unmatched by reconciliation run for trx_id ([0-9]+)', 1) as bigint)) as t
  from (select unnest(action_reasons) as e from card_txns)
  where regexp_extract(e, '^Set to Unmatched by reconciliation run for trx_id ([0-9]+)', 1) <> ''),
s as (
  select c.* from card_txns c, n
  where c.transaction_type = 'CREDIT'
    and len(list_filter(c.action_reasons, lambda x: starts_with(x, 'Set to Unmatched by reconciliation run for trx_id ' || cast(n.t as varchar)))) > 0),
k as (select count(*) as k from s)
select s.transaction_id,
  case when k.k = 1 then null else s.dispute_txn_id end as dispute_txn_id,
  case when k.k = 1 then 'N' else s.clear_disp_cr_flag end as clear_disp_cr_flag,
  k.k = 1 as applied
from s, k
"""
