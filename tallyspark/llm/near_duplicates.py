"""Near copies among documents: minhash, banding, verification, components.

Texts with equal shingle sets form one class, and only its least document goes on.
Minima of universal hash functions over a set make its signature; documents that
agree on all minima of a band share a bucket.

1. Each member of a bucket is compared with the bucket's least document, on the full
   sets.  That settles groups of copies with as many comparisons as members.
2. Members of one bucket that this left apart are compared by signature, and on the
   full sets where the signatures agree well enough.

Buckets travel in blocks of bounded size; pairs are compared inside tasks, and only
links that join two groups leave them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.shingles import Minima, shingle_sets
from tallyspark.llm.storage import stored
from tallyspark.tables import load

SIMILAR_PERCENT = 75
#: A pair at the threshold shares no bucket with a chance of 7e-8.
BANDS, BAND_ROWS = 30, 3
#: Minima in a signature, and the share that must agree.  A pair at the threshold falls below it with a chance under 1e-9.
SIGNATURE, ALIKE = 384, 0.6
#: Members of a bucket that are compared in one go.
BLOCK = 2048
#: Pairs of one document that are joined with its set in one task, about.
PAIRS = 256


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    minima = Minima(SIGNATURE)
    weights = np.random.default_rng(2).integers(0, 1 << 63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)
    number = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        for lo, hashes, rows in shingle_sets(batch["text"]):
            count = len(rows) - 1
            n = np.diff(rows)
            some = np.flatnonzero(n)
            signs = np.array([minima.of(hashes[rows[i]:rows[i + 1]]) for i in some], dtype=np.uint32).reshape(-1, SIGNATURE)
            banded = signs[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            keys = ((banded + np.uint64(1)) * weights).sum(axis=2) * np.uint64(0x9E3779B97F4A7C15)
            keys = ((keys >> np.uint64(5)) << np.uint64(5)) | number  # each band has buckets of its own
            digests = [np.zeros(count, np.uint64), np.zeros(count, np.uint64)]
            if len(some):
                digests[0][some] = np.add.reduceat(hashes, rows[some])
                digests[1][some] = np.add.reduceat(hashes * hashes, rows[some])
            full = np.zeros(count + 1, np.int32)
            full[1:] = np.cumsum(n > 0)
            yield pa.record_batch({
                "doc_id": batch["doc_id"].slice(lo, count), "n_shingles": n,
                "set1": digests[0].view(np.int64), "set2": digests[1].view(np.int64),
                "sign": pa.array([s.tobytes() for s in signs.astype(np.uint8)], pa.binary()).take(
                    pa.array(full[:-1], mask=n == 0)),
                "buckets": pa.ListArray.from_arrays(pa.array(full * BANDS), pa.array(keys.reshape(-1).view(np.int64)))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, hashes, rows in shingle_sets(batch["text"]):
            yield pa.record_batch({"id": batch["doc_id"].slice(lo, len(rows) - 1),
                                   "shingles": pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(hashes.view(np.int64)))})


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (u, v) whose full sets are similar enough.

    `part` splits the pairs of one u, so that a large group meets copies of its set in many tasks.
    """
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "uv")
    parts = pairs.select("u", "part").distinct().join(left, "u")
    both = pairs.join(parts, ["u", "part"]).join(right, "v").withColumn("common", F.size(F.array_intersect("u_set", "v_set")))
    return both.where(100 * F.col("common") >= SIMILAR_PERCENT * (F.size("u_set") + F.size("v_set") - F.col("common"))).select("u", "v")


def _alike(shingles: np.ndarray, rows: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Those of the other sets that are similar enough to set i."""
    own, found = shingles[rows[i]:rows[i + 1]], []
    for lo in range(0, len(others), 256):
        part = others[lo:lo + 256]
        sizes = rows[part + 1] - rows[part]
        values = np.concatenate([shingles[rows[j]:rows[j + 1]] for j in part])
        there = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
        common = np.add.reduceat(there.astype(np.int64), np.cumsum(sizes) - sizes)
        found.append(part[100 * common >= SIMILAR_PERCENT * (len(own) + sizes - common)])
    return np.concatenate(found) if found else others


def _links(members: pa.Table) -> pa.Table:
    """Links between members of a bucket that nothing joined so far; each pair is compared in its first bucket only."""
    members = members.sort_by([("bucket", "ascending"), ("unit", "ascending"), ("id", "ascending")])
    bucket, unit, ids, near, block = (members[c].to_numpy() for c in ("bucket", "unit", "id", "near", "block"))
    signs = np.frombuffer(b"".join(members["sign"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)
    # Whole keys say which buckets a pair shares: bytes of minima may agree where the minima don't.
    keys = members["buckets"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    sets = members["shingles"].combine_chunks()
    shingles, rows = sets.flatten().to_numpy().view(np.uint64), np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy(), dtype=np.int64)])
    edges = np.flatnonzero((bucket[1:] != bucket[:-1]) | (unit[1:] != unit[:-1])) + 1
    us, vs = [], []
    for lo, hi in zip([0, *edges], [*edges, len(ids)]):
        band = int(bucket[lo]) & 31
        across = block[lo:hi].min() != block[lo:hi].max()
        group = near[lo:hi].copy()
        for i in range(lo, hi - 1):
            rest = np.flatnonzero(group[i + 1 - lo:] != group[i - lo]) + i + 1
            if across:  # pairs within a block have a unit of their own
                rest = rest[block[rest] != block[i]]
            if not len(rest):
                continue
            rest = rest[np.count_nonzero(signs[rest] == signs[i], axis=1) >= ALIKE * SIGNATURE]
            rest = rest[~(keys[rest, :band] == keys[i, :band]).any(axis=1)]
            for j in _alike(shingles, rows, i, rest):
                if group[j - lo] != group[i - lo]:
                    group[group == group[j - lo]] = group[i - lo]
                    us.append(ids[i])
                    vs.append(ids[j])
    return pa.table({"u": np.array(us, np.int64), "v": np.array(vs, np.int64)})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of five-word shingles are similar by 0.75 or more.

    Returns doc_id, n_shingles, component_id (the least doc_id that links lead to) and
    kept (whether that is the document itself), one row for each input row.  A text with
    no words, or null, is linked with nothing.  Rows that share an id count as one
    document.  Rows without an id keep apart: their component is null, and they are kept.
    """
    features = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _features, "doc_id long, n_shingles long, set1 long, set2 long, sign binary, buckets array<long>"), "signatures")
    known = features.where("n_shingles > 0 AND doc_id IS NOT NULL")
    key = ["set1", "set2", "n_shingles"]
    # Written first, so that the join reads two plain tables and can split a class with very many copies.
    classes = stored(known.groupBy(*key).agg(F.min("doc_id").alias("first"), F.count("*").alias("size")).where("size > 1").drop("size"), "classes")
    copies = known.select("doc_id", *key).join(classes, key).where("doc_id <> first").select("doc_id", "first")
    apart = known.join(copies, "doc_id", "left_anti")

    placed = apart.select(F.col("doc_id").alias("id"), F.explode("buckets").alias("bucket")).distinct()
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("head")).where("size > 1")
    members = stored(placed.join(shared, "bucket"), "buckets")
    sets = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                  .mapInArrow(_sets, "id long, shingles array<long>"), "shingles")
    heads = members.where("id <> head").groupBy(F.col("head").alias("u"), F.col("id").alias("v")).agg(F.max("size").alias("size"))
    part = F.pmod(F.xxhash64("v"), F.ceil(F.col("size") / PAIRS))
    to_head = stored(_linked(heads.select("u", "v", part.alias("part")), sets), "links")

    near = to_head.groupBy(F.col("v").alias("id")).agg(F.min("u").alias("near"))
    told = members.join(near, "id", "left").withColumn("near", F.coalesce("near", "id"))
    mixed = told.groupBy("bucket").agg(F.min("near").alias("low"), F.max("near").alias("high")).where("low <> high")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    mine, other = F.col("block"), F.col("other")
    units = (told.join(mixed.select("bucket"), "bucket").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("unit", F.least(mine, other) * blocks + F.greatest(mine, other))
             .join(apart.select(F.col("doc_id").alias("id"), "sign", "buckets"), "id")
             .join(sets.where("size(shingles) > 0"), "id")
             .withColumn("bin", F.pmod(F.xxhash64("bucket", "unit"), F.lit(max(64, members.count() // 4096)))))
    others = (units.select("bin", "bucket", "unit", "id", "near", "block", "sign", "buckets", "shingles").groupBy("bin")
              .applyInArrow(_links, "u long, v long"))
    links = to_head.union(others).union(copies.select("first", "doc_id"))
    found = connected_components(links)
    own = F.coalesce("component", "doc_id")
    return features.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies in `documents`, and the document of each that stays."""
    return near_duplicates(load(spark, root, "documents"))
