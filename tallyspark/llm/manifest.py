"""A Merkle manifest of documents: one root digest proves every row, and a proof checks a row alone.

Each row is a leaf.  The leaves of a language ascend by id and are hashed in runs of eight
until one digest, the language's subroot, is left; the subroots make the root in the same way.

Leaves are never sorted.  The ids of a language are a bitmap, kept as its non-empty 64-bit
words with the number of ids before each (a popcount directory).  The rank of an id, found
from its word, is the leaf's place in the tree.  Leaves are then gathered into arrays of
512 slots, of which a task makes three levels at once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.numbering import number_rows
from tallyspark.llm.storage import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 8
LEVELS = 3
SLOTS = RUN ** LEVELS
#: Bits of a word's number that one level of the directory resolves.
DIRECTORY_BITS = 20


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of the fields: `-` for a null, else the byte count, `:` and the value."""
    texts = [F.col(c).cast("string") for c in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _leaves(docs: DataFrame) -> DataFrame:
    """doc_id, lang and leaf of each row, and its tree, part, word and bit in the bitmaps.

    Null is the first tree.  Rows without an id are the first part of a tree, where the start
    of their digest stands for one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", leaf_digest().alias("leaf"))
    key = F.coalesce("doc_id", F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long"))
    return rows.select("*", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.isnotnull("doc_id").alias("part"),
                       F.shiftright(key, 6).alias("word"), key.bitwiseAND(F.lit(63)).cast("int").alias("bit"))


def _directory(counts: DataFrame, levels: int = 2) -> DataFrame:
    """Add `before`, the ids of the tree in earlier words, and `total` to rows of tree, part, word and n.

    Words are counted by the upper bits of their number first, so that no window holds more
    than 2**20 of them, however thinly ids are spread.
    """
    if not levels:
        tree = Window.partitionBy("tree")
        earlier = F.sum("n").over(tree.orderBy("part", "word").rowsBetween(Window.unboundedPreceding, -1))
        return counts.withColumns({"before": F.coalesce(earlier, F.lit(0)), "total": F.sum("n").over(tree)})
    counts = counts.withColumn("above", F.shiftright("word", DIRECTORY_BITS))
    above = _directory(counts.groupBy("tree", "part", F.col("above").alias("word")).agg(F.sum("n").alias("n")), levels - 1)
    group = Window.partitionBy("tree", "part", "above").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    return (counts.withColumn("within", F.coalesce(F.sum("n").over(group), F.lit(0)))
            .join(above.select("tree", "part", F.col("word").alias("above"), "before", "total"), ["tree", "part", "above"])
            .withColumn("before", F.col("before") + F.col("within")).drop("above", "within"))


def _ranked(leaves: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add the rank in its tree to each row, null for ids that the bitmaps don't hold, and the tree's total."""
    there = F.expr("getbit(bits, bit) = 1")
    lower = F.bit_count(F.expr("bits & ~shiftleft(-1L, bit)"))
    return leaves.join(bitmaps, ["tree", "part", "word"], "left").withColumn("rank", F.when(there, F.col("before") + lower)).drop(
        "part", "word", "bit", "bits", "n", "before")


def _hashed_runs(nodes: str) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * RUN + 1, RUN), ""), 256))


def _path() -> Column:
    """The siblings left and right of a slot (column `rank`) on each level of its block."""
    steps = []
    for level in range(LEVELS):
        at = F.floor(F.col("rank") % SLOTS / RUN ** level).cast("int")
        left, right = F.slice(f"level{level}", at - at % RUN + 1, at % RUN), F.slice(f"level{level}", at + 2, RUN - 1 - at % RUN)
        steps.append(F.when(F.isnotnull(f"level{level + 1}"), F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))))
    return F.array_compact(F.array(*steps))


def _blocks(nodes: DataFrame, largest: int) -> DataFrame:
    """Blocks of slots over nodes (tree, total, rank, digest), with all levels up to the tree's top.

    Returns tree, block, level0 to level3 (null above a tree's only node), path (the siblings
    from the block's own root up) and top.  `largest` is the highest total.
    """
    slots = F.array_sort(F.collect_list(F.struct("rank", "digest"))).getField("digest")
    blocks = nodes.groupBy("tree", "total", F.floor(F.col("rank") / SLOTS).alias("block")).agg(slots.alias("level0"))
    for level in range(LEVELS):
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("total") > RUN ** level, _hashed_runs(f"level{level}")))
    blocks = stored(blocks.withColumn("digest", F.coalesce(*[F.get(f"level{level}", F.lit(0)) for level in range(LEVELS, -1, -1)])), "manifest-blocks")
    if largest <= SLOTS:
        return blocks.withColumns({"path": F.slice(_path_of_none(), 1, 0), "top": F.col("digest")}).drop("total", "digest")
    roots = blocks.select("tree", F.ceil(F.col("total") / SLOTS).alias("total"), F.col("block").alias("rank"), "digest")
    above = _proved(roots, _blocks(roots, -(-largest // SLOTS))).select("tree", F.col("rank").alias("block"), "path", "top")
    return blocks.drop("total", "digest").join(above, ["tree", "block"])


def _path_of_none() -> Column:
    return F.array(F.struct(F.lit("").alias("left"), F.lit("").alias("right")))


def _proved(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add to nodes (tree, rank) the digest in their slot, the path from it to the top, and the top."""
    levels = [f"level{level}" for level in range(LEVELS + 1)]
    joined = nodes.withColumn("block", F.floor(F.col("rank") / SLOTS)).join(blocks.withColumnRenamed("path", "upper"), ["tree", "block"], "left")
    return joined.withColumns({"slot": F.get("level0", (F.col("rank") % SLOTS).cast("int")), "path": F.concat(_path(), "upper")}).drop("block", "upper", *levels)


@dataclass
class Manifest:
    """Bitmaps of the ids and blocks of digests; small beside the documents."""

    bitmaps: DataFrame
    blocks: DataFrame

    def verify(self, docs: DataFrame) -> DataFrame:
        """Check rows against the manifest, each by its own proof.

        Returns doc_id, lang, leaf, subroot, root and proof_sha256 (the digest of all siblings)
        as the manifest has them, folded_root (made from the row as it is now and those
        siblings) and verified.  A row that the manifest doesn't know has nulls and isn't
        verified.
        """
        now = _leaves(docs).withColumnRenamed("leaf", "now")
        rows = _proved(_ranked(now, self.bitmaps), self.blocks)
        folded = F.aggregate("path", F.col("now"), lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))
        siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
        return rows.withColumn("folded_root", folded).select(
            "doc_id", "lang", F.col("slot").alias("leaf"), "subroot", F.col("top").alias("root"), F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
            F.coalesce(F.col("folded_root") == F.col("top"), F.lit(False)).alias("verified"))


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of documents (doc_id, source, lang, n_chars, text); other columns are ignored.

    Any field may be null.  An id stands for one row of a language: equal rows share a leaf, and
    of different rows the one with the least digest is the leaf, so that the others don't
    verify.  Rows without an id come first in their language, ordered by digest, equal ones
    as one leaf.  An empty table has a manifest that knows no row.
    """
    leaves = stored(_leaves(docs), "manifest-leaves")
    words = leaves.groupBy("tree", "part", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    bitmaps = stored(_directory(stored(words.withColumn("n", F.bit_count("bits").cast("long")), "manifest-words")), "manifest-bitmaps")
    nodes = _ranked(leaves, bitmaps).groupBy("tree", "total", "rank").agg(F.min("leaf").alias("digest"))
    blocks = _blocks(nodes, bitmaps.agg(F.max("total")).first()[0] or 0)
    trees = number_rows(blocks.groupBy("tree").agg(F.first("top").alias("digest")).withColumn("start", F.substring("tree", 1, 3)), [], "start", ["tree"], "place")
    trees = stored(trees.select("tree", "digest", (F.col("place") - 1).alias("rank")), "manifest-trees")
    count = trees.count()
    subroots = trees.select(F.lit("").alias("tree"), F.lit(count).alias("total"), "rank", "digest")
    tops = _proved(trees.select(F.col("tree").alias("lang_tree"), F.lit("").alias("tree"), "rank"), _blocks(subroots, count))
    tops = tops.select(F.col("lang_tree").alias("tree"), F.col("path").alias("last"), F.col("top").alias("root"))
    whole = blocks.withColumnRenamed("top", "subroot").join(tops, "tree").withColumn("path", F.concat("path", "last")).drop("last")
    return Manifest(bitmaps, stored(whole.withColumnRenamed("root", "top"), "manifest"))
