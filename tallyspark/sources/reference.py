"""Reference values loaded as a keyed upsert.

Rows are keyed by (lookup_type, lookup_code).  Merging keeps, per key, the row
with the latest ``last_update_date``; merging the same rows again therefore
yields the same table.  The merge is one aggregate on the key (partially
aggregated, so a key loaded many times costs no skewed task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import tables

KEY = ("lookup_type", "lookup_code")
VALUE_COLUMNS = ("meaning", "description", "enabled_flag", "start_date", "end_date",
                 *[f"attribute{i}" for i in range(1, 16)], "last_update_date")
RESULT_COLUMNS = ("lookup_type", "lookup_code", "meaning", "description", "enabled_flag", "start_date",
                  "end_date", "last_update_date")


def latest_per_key(rows: DataFrame) -> DataFrame:
    values = [c for c in VALUE_COLUMNS if c in rows.columns]
    order = F.struct(F.coalesce(F.col("last_update_date"), F.lit("0001-01-01").cast("timestamp_ntz")),
                     *[F.col(c) for c in values])
    g = rows.groupBy(*KEY).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return g.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in values])


def upsert_reference_values(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` into ``current``: one row per key, the latest version wins."""
    rows = incoming if current is None else current.unionByName(incoming, allowMissingColumns=True)
    return latest_per_key(rows)


def upsert_reference_values_job(spark: SparkSession, root: str) -> DataFrame:
    incoming = tables.load(spark, root, tables.REF_VALUES)
    return upsert_reference_values(None, incoming).select(*RESULT_COLUMNS)


UPSERT_REFERENCE_VALUES_SQL = """
select lookup_type, lookup_code, count(*) as versions, max(last_update_date) as last_update_date
from ref_values group by 1, 2
"""
