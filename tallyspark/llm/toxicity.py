"""Toxicity of texts by a linear classifier over character n-grams.

Whether an n-gram occurs in a text counts, not how often.  Its feature has the value
of its naive Bayes log-count ratio: how much likelier texts with label 1 hold it.  The
counts, the ratios and the logistic regression over them come from labelled rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.sequences import byte_hashes, lower_ascii, row_slices
from tallyspark.llm.storage import stored
from tallyspark.tables import load

GRAMS = (5, 7, 9)
#: N-grams share this many numbers.
BINS = 1 << 20
#: N-grams with the surest ratios become features.
FEATURES = 2000
#: Labelled texts to learn from, at most; beyond, a sample by id is taken.
MAX_TEXTS = 20_000
LEAST_TEXTS = 5

#: ASCII characters other than letters and digits count as blanks.
PLAIN = np.array([b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256)], dtype=np.uint8)


def _grams(column: pa.Array, number: np.ndarray | None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, rows, features) with each feature of a text once.

    `number` has the feature of each bin, or -1; without it, bins are the features.
    """
    for lo, hi, data, rows in row_slices(column):
        hashes = byte_hashes(PLAIN[lower_ascii(data)])
        found = []
        for size in GRAMS:
            bins = (hashes.all_of(size) >> np.uint64(44)).astype(np.int32)
            at = np.arange(len(bins)) if number is None else np.flatnonzero(number[bins] >= 0)
            row = np.searchsorted(rows, at, side="right") - 1
            inside = at + size <= rows[row + 1]
            bins = bins[at[inside]]
            found.append(row[inside] * BINS + (bins if number is None else number[bins]))
        pairs = np.unique(np.concatenate(found))
        yield lo, hi, pairs // BINS, pairs % BINS


def _with_grams(number: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def with_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, row, feature in _grams(batch["text"], number):
                offsets = np.searchsorted(row, np.arange(hi - lo + 1)).astype(np.int32)
                yield pa.record_batch({"label": batch["label"].slice(lo, hi - lo), "grams": pa.ListArray.from_arrays(pa.array(offsets), pa.array(feature.astype(np.int32)))})
    return with_grams


class ToxicityModel:
    """Weights by bin, and the intercept."""

    def __init__(self, bins: np.ndarray, weights: np.ndarray, intercept: float):
        self.bins, self.weights, self.intercept = bins, weights, intercept

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add the likelihood of label 1, from 0 to 1; a null text scores as an empty one."""
        model = docs.sparkSession.sparkContext.broadcast((self.bins, self.weights, self.intercept))
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != name)

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bins, weights, intercept = model.value
            number = np.full(BINS, -1, np.int32)
            number[bins] = np.arange(len(bins))
            for batch in batches:
                for lo, hi, row, feature in _grams(batch["text"], number):
                    total = intercept + np.bincount(row, weights[feature], minlength=hi - lo)
                    part = batch.slice(lo, hi - lo)
                    yield pa.record_batch([*part.columns, 1 / (1 + np.exp(-np.clip(total, -500, 500)))], names=[*part.schema.names, name])

        return docs.drop(name).mapInArrow(scored, f"{fields}, `{name}` double")


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Learn from the texts of `docs` that `labels` (doc_id, toxic) marks 0 or 1.

    About `max_texts` of them are used at most, chosen by a hash of the id.  Without
    texts of both kinds, or n-grams that LEAST_TEXTS of them share, every score is the
    share of label 1 (0.5 without labels).
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
    size, toxic = known.agg(F.count("*"), F.sum("label")).first()
    share = min(max((toxic or 0) / size, 1e-6), 1 - 1e-6) if size else 0.5
    constant = ToxicityModel(np.zeros(0, np.int32), np.zeros(0), float(np.log(share / (1 - share))))
    if not toxic or toxic == size:
        return constant
    if size > max_texts:
        known = known.where(F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(size)) < max_texts)
    # At most about max_texts pairs of numbers.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "label"), "labelled")
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return constant
    counts = (texts.mapInArrow(_with_grams(None), "label double, grams array<int>")
              .select("label", F.explode("grams").alias("bin")).groupBy("bin")
              .agg(F.sum("label").alias("ones"), F.sum(1 - F.col("label")).alias("zeros"))
              .where(F.col("ones") + F.col("zeros") >= LEAST_TEXTS))
    ratio = F.log((F.col("ones") + 0.5) / (sizes[1.0] + 1.0)) - F.log((F.col("zeros") + 0.5) / (sizes[0.0] + 1.0))
    error = F.sqrt(1 / (F.col("ones") + 0.5) + 1 / (F.col("zeros") + 0.5))
    best = (counts.select("bin", ratio.alias("ratio"), F.abs(ratio / error).alias("sure"))
            .orderBy(F.desc("sure"), "bin").limit(FEATURES).collect())
    if not best:
        return constant
    bins, ratios = np.array([r["bin"] for r in best], np.int32), np.array([r["ratio"] for r in best])
    number = np.full(BINS, -1, np.int32)
    number[bins] = np.arange(len(bins))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, row, feature in _grams(batch["text"], number):
                for start in range(0, hi - lo, 512):
                    here = (row >= start) & (row < start + 512)
                    dense = np.zeros((min(512, hi - lo - start), len(ratios)), np.float32)
                    dense[row[here] - start, feature[here]] = ratios[feature[here]]
                    yield pa.record_batch({"label": batch["label"].slice(lo + start, len(dense)), "values": pa.ListArray.from_arrays(
                        pa.array(np.arange(len(dense) + 1, dtype=np.int32) * len(ratios)), pa.array(dense.reshape(-1)))})

    rows = stored(texts.mapInArrow(vectors, "label double, values array<float>"), "features")
    fit = LogisticRegression(maxIter=60, regParam=0.0002, standardization=False).fit(
        rows.select("label", array_to_vector("values").alias("features")))
    return ToxicityModel(bins, fit.coefficients.toArray() * ratios, fit.intercept)


def held_out() -> Column:
    """Whether a document is kept from learning, to measure how right scores are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all `documents`; those with held_out have no part in learning."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    model = learn_toxicity(docs, load(spark, root, "labels").where(~held_out()))
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
