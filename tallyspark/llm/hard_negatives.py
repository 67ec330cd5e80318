"""Hard negatives: for an anchor and a row like it, near rows of another label.

Rows are dealt into shards that hold each dimension as a column.  An anchor reads the
columns in descending order of its own components' size.  What the unread columns can still
add lies between sums of their least and greatest values, so after each few columns the
bitmap of candidates loses the rows that can't be in the result any more; the last ones
have exact scores (a branch-and-bound scan of vertically stored vectors).

Each row moves to its shard once.  Anchors are a stated set, far fewer than the rows, and
travel to every shard twice: first for their positives, then with the score windows that
these set for the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

SHARD_ROWS = 1 << 15
#: Columns that are read between two looks at the bounds.
COLUMNS_AT_ONCE = 8


def _kth(values: np.ndarray, k: int):
    """The k-th greatest value; no bound if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


class Shard:
    """Rows by dimension, in order of id."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)
        self.widest = int(max(abs(self.low).max(), abs(self.high).max()))

    def scan(self, anchor: np.ndarray, alive: np.ndarray, shrink: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the bitmap `alive` that `shrink` keeps to the end, and their products with the anchor.

        `shrink(low, high)` says which candidates may stay, given bounds of their products.
        """
        # Doubles are exact and fast up to 2**53; beyond, Python's integers are exact.
        exact = np.float64 if self.widest * int(abs(anchor).max()) * len(anchor) < 1 << 53 else object
        anchor, alive = anchor.astype(exact), alive.copy()
        order = np.argsort(-abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high]), axis=0)[:, order]
        rest = np.zeros((2, len(anchor) + 1), exact)
        rest[:, :-1] = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
        scores = np.zeros(int(alive.sum()), exact)
        for first in range(0, len(anchor), COLUMNS_AT_ONCE):
            read = order[first:first + COLUMNS_AT_ONCE]
            scores = scores + anchor[read] @ self.columns[read][:, alive].astype(exact)
            low, high = rest[:, min(first + COLUMNS_AT_ONCE, len(anchor))]
            keep = shrink(scores + low, scores + high)
            alive[alive] = keep
            scores = scores[keep]
        return np.flatnonzero(alive), scores

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int]]:
        """(id, score) of the k highest scores, ties to the smaller id."""
        return [(int(self.ids[rows[i]]), int(scores[i])) for i in np.lexsort((rows, -scores))[:k]]

    def positives(self, own: int, label, anchor: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best other rows of the anchor's label."""
        return self.best(*self.scan(anchor, (self.labels == label) & (self.ids != own), lambda low, high: high >= _kth(low, k)), k)

    def negatives(self, label, anchor: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each window of scores, both ends included, the k best rows of other labels in it."""
        def shrink(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            keep = np.zeros(len(low), bool)
            for least, most in windows:
                sure = low[(low >= least) & (high <= most)]
                keep |= (high >= max(least, _kth(sure, k))) & (low <= most)
            return keep

        rows, scores = self.scan(anchor, self.labels != label, shrink)
        inside = [(scores >= least) & (scores <= most) for least, most in windows]
        return [self.best(rows[i], scores[i], k) for i in inside]


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _searched(k: int, share: tuple[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def answers(shard: Shard, anchors: pa.RecordBatch) -> Iterator[tuple[int, int | None, int, int]]:
        for own, label, scores, anchor in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), anchors["scores"].to_pylist(), _matrix(anchors)):
            if scores is None:
                yield from ((own, None, *found) for found in shard.positives(own, label, anchor, k))
            else:
                windows = [(-(-share[0] * s // share[1]), s) for s in scores]
                for score, found in zip(scores, shard.negatives(label, anchor, windows, k)):
                    yield from ((own, score, *row) for row in found)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Of each vector length, a shard's rows come first and then the anchors.
        rows, shard, now = [], None, None
        for whole in batches:
            kind = np.stack([whole["length"].to_numpy(), whole["asks"].to_numpy(zero_copy_only=False)])
            cuts = [0, *np.flatnonzero((kind[:, 1:] != kind[:, :-1]).any(axis=0)) + 1, whole.num_rows]
            for lo, hi in zip(cuts, cuts[1:]):
                if lo == hi:
                    continue
                batch, (length, asks) = whole.slice(lo, hi - lo), kind[:, lo]
                if not asks:
                    if length != now:
                        rows, shard, now = [], None, length
                    rows.append((batch["id"].to_numpy(), batch["label"].to_numpy(zero_copy_only=False), _matrix(batch)))
                elif length == now:
                    shard = shard or Shard(*map(np.concatenate, zip(*rows)))
                    found = list(zip(*answers(shard, batch))) or [[]] * 4
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in found], names=["anchor_id", "window", "id", "score"])
    return searched


def whole_steps(vector: str, steps: int = 256) -> Column:
    """Components as whole numbers of steps of 1/`steps`, null for a vector with a component that is null or not finite."""
    usable = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(steps * x.cast("double"))))


def hard_negatives(vectors: DataFrame, is_anchor: Column, k: int = 5, share: tuple[int, int] = (80, 100)) -> DataFrame:
    """For each anchor and each of its positives, the k best rows of other labels that score nearly as high.

    `vectors` has id, label and vector (whole numbers); a score is the product with the anchor
    and must fit 64 bits.
    Positives are the anchor's k best other rows of its label.  Negatives score at most as high
    as the positive, and at least `share` of that (a fraction).  Ties go to the smaller id; fewer
    than k are all returned.  Returns anchor_id, positive_id, rank from 1, negative_id,
    positive_score and negative_score.

    Rows without an id, label or vector, or with a null or no component, take no part.  Vectors
    of another length than an anchor's are no candidates for it.  Rows that share an id are
    candidates each, but not for their own id; as an anchor, the least label and vector count.
    """
    usable = vectors.select(F.col("id").cast("long").alias("id"), "label", F.col("vector").cast("array<long>").alias("vector")).where(
        "id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)").withColumn("length", F.size("vector"))
    usable = stored(usable, "labelled-vectors")
    shards = usable.count() // SHARD_ROWS + 1
    rows = usable.withColumns({"scores": F.lit(None).cast("array<long>"), "asks": F.lit(False), "shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")})
    anchors = usable.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector", "length")).alias("own")).select("id", "own.*")

    def search(asked: DataFrame) -> DataFrame:
        everywhere = asked.withColumns({"asks": F.lit(True), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
        placed = rows.unionByName(everywhere).repartitionById(shards, "shard").sortWithinPartitions("length", "asks").drop("shard")
        found = placed.mapInArrow(_searched(k, share), "anchor_id long, window long, id long, score long")
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    positives = stored(search(anchors.withColumn("scores", F.lit(None).cast("array<long>"))).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("window")), "positives")
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("window").alias("scores"))
    negatives = search(anchors.join(windows, "id"))
    return positives.join(negatives, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("window").alias("positive_score"), F.col("score").alias("negative_score"))
