"""Mixing document sources to target weights by weighted fair queueing.

Every source offers its documents in shuffled order, and once more after that.  An
offer finishes at a virtual time: the words its source has offered so far, divided
by the source's target.  Offers are taken by finish time until the total budget is
used, so all sources advance in step with their targets.

Running totals are taken in two steps, over slots and within them; no task needs a
whole source, and only the slot that holds the budget's end is looked at in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.tables import load

#: Weights of the sources in order, over and over.
WEIGHTS = (5, 2, 1)
#: Words of the mix, and the most of one source, for each word there is.
SHARE, MOST = 1.5, 2
SLOT_ROWS = 20_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Words wanted from each source: (source, source_size, target).

    `sizes` has source and size.  Targets share `share` times all words by weight, but
    none is above MOST times its source; what that leaves is shared again by weight.  The
    windows are over one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    # The sources that reach their limit first are those with the least limit for their weight.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    full = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full), F.lit(0))) / F.sum("weight").over(rest)
    return (sources.withColumn("weight", weight).withColumn("limit", MOST * F.col("source_size"))
            .withColumn("level", level)
            # It rises from source to source while they are full, and falls from the first that isn't.
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def _finish_times(docs: DataFrame, seed: int) -> DataFrame:
    """Adds `served`: the words of the source up to and with each document, in shuffled order."""
    slots = docs.count() // SLOT_ROWS + 1
    order = F.xxhash64(F.lit(seed), "doc_id")
    docs = docs.withColumn("order", order).withColumn("slot", F.pmod(F.shiftright("order", 32), F.lit(slots)))
    sums = docs.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    before = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("of"), F.col("slot").alias("at"), F.coalesce(F.sum("slot_size").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("source", "slot").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (docs.withColumn("inside", F.sum("size").over(inside))
            .join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at")))
            .withColumn("served", F.col("before") + F.col("inside")).drop("of", "at", "before", "inside", "order", "slot"))


def _last_finish(offers: DataFrame, budget: float, rows: int) -> float:
    """The latest finish time up to which all offers fit in the budget."""
    slots = rows // SLOT_ROWS + 1
    slotted = offers.withColumn("slot", F.floor(F.least("finish", F.lit(4.0)) * slots))
    running = (slotted.groupBy("slot").agg(F.sum("size").alias("size"))
               .withColumn("sum", F.sum("size").over(Window.orderBy("slot"))).where(F.col("sum") > budget).orderBy("slot").first())
    if running is None:
        return float("inf")
    inside = slotted.where(F.col("slot") == running["slot"]).groupBy("finish").agg(F.sum("size").alias("size"))
    fits = inside.withColumn("sum", F.sum("size").over(Window.orderBy("finish")) + (running["sum"] - running["size"])).where(F.col("sum") <= budget)
    last = fits.agg(F.max("finish")).first()[0]
    return running["slot"] / slots * (1 - 1e-15) if last is None else last


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies, taken.

    Size counts the words between blanks, tabs and line breaks; a null text has none.
    `copies` is 0 to MOST, and `taken` the words these copies have.  The same rows and
    seed give the same mix.  Documents without words are never taken.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", words.alias("size")), "sizes")
    targets = stored(source_targets(sized, weights, share), "targets")
    wanted = targets.select(F.col("source").alias("of"), "source_size", "target")
    served = stored(_finish_times(sized, seed).join(wanted, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "offers")
    finish = [(F.col("served") + F.col("source_size") * k) / F.col("target") for k in range(MOST)]
    offers = served.where("size > 0").select("size", F.explode(F.array(*finish)).alias("finish"))
    budget, rows = targets.agg(F.sum("target")).first()[0] or 0.0, MOST * served.count()
    # Sums of doubles may miss the budget by a rounding.
    last = _last_finish(offers, budget * (1 + 1e-12), rows)
    copies = sum((F.when((F.col("size") > 0) & (f <= last), 1).otherwise(0) for f in finish), F.lit(0))
    return (served.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "taken"))


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all `documents` takes from each, with its source's target."""
    return mix_sources(load(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")
