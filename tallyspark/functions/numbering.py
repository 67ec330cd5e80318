"""Numbering rows within large groups without putting a whole group in one task.

A window ``row_number() over (partition by file order by id)`` sends every row
of a file to one task; a file holding a third of the data would then run on a
single core.  Here each group is cut into chunks that are bounded in size (a
range of a unique ordering key, or an input split), rows are numbered inside
their chunk, and each chunk is shifted by the number of rows in the chunks
before it.  The chunk counts are a small aggregate (one row per chunk), so the
prefix sum over them is cheap, and the per-chunk windows run in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_WIDTH = 1 << 20


def number_rows(df: DataFrame, group_cols: list[str], chunk_col: str, order_cols: list[str],
                out_col: str = "row_number") -> DataFrame:
    """Number rows 1..n within ``group_cols`` in order of (``chunk_col``, ``order_cols``)."""
    counts = df.groupBy(*group_cols, chunk_col).agg(F.count(F.lit(1)).alias("_chunk_rows"))
    before = Window.partitionBy(*group_cols).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_chunk_rows").over(before), F.lit(0))) \
        .drop("_chunk_rows")
    inner = Window.partitionBy(*group_cols, chunk_col).orderBy(*order_cols)
    numbered = df.withColumn("_in_chunk", F.row_number().over(inner))
    out = numbered.join(offsets, [*group_cols, chunk_col], "inner")
    return out.withColumn(out_col, F.col("_offset") + F.col("_in_chunk")) \
        .drop("_offset", "_in_chunk")


def number_by_key(df: DataFrame, group_cols: list[str], key_col: str, out_col: str = "row_number",
                  chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Number rows within groups by a unique integer key; chunks are ranges of ``chunk_width`` keys."""
    chunked = df.withColumn("_chunk", F.floor(F.col(key_col) / F.lit(chunk_width)))
    return number_rows(chunked, group_cols, "_chunk", [key_col], out_col).drop("_chunk")


def running_sum_by_key(df: DataFrame, group_cols: list[str], key_col: str, value_col: str,
                       out_col: str = "running_total", chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Cumulative sum of ``value_col`` within groups in order of a unique integer key, chunked.

    Each chunk of ``chunk_width`` keys sums its rows with a window; the chunk
    totals (one row per chunk) give each chunk's starting offset.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(key_col) / F.lit(chunk_width)))
    totals = chunked.groupBy(*group_cols, "_chunk").agg(F.sum(value_col).alias("_chunk_total"))
    before = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group_cols, "_chunk"]
    offsets = totals.withColumn("_offset", F.sum("_chunk_total").over(before)).select(
        *[F.col(c).alias(f"_o_{c}") for c in keys], "_offset")
    inner = (Window.partitionBy(*group_cols, "_chunk").orderBy(key_col)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    summed = chunked.withColumn("_in_chunk", F.sum(value_col).over(inner))
    out = summed.join(offsets, [summed[c].eqNullSafe(offsets[f"_o_{c}"]) for c in keys], "inner") \
        .drop(*[f"_o_{c}" for c in keys])
    total = F.col("_in_chunk") + F.coalesce(F.col("_offset"), F.lit(0))
    return out.withColumn(out_col, total).drop("_chunk", "_in_chunk", "_offset")
