"""Benchmark passages in training documents, found with an FM-index for each shard.

A shard is a slice of a task's documents.  It is indexed by words, and the windows of
all benchmark items are searched in it backwards, all at once.  Words that no item has
cannot be in a passage: only stretches of benchmark words that are long enough for a
window enter the index.

The benchmark travels to the tasks in portions of bounded size, each searched in a
pass of its own whose marks are written before the next portion is fetched; documents
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.fm_index import FMIndex
from tallyspark.llm.sequences import byte_hashes, lower_ascii, row_slices, strings, word_bounds
from tallyspark.llm.storage import stored
from tallyspark.tables import load

WINDOW_WORDS = 10
#: Bytes of benchmark text in one portion.
PORTION_BYTES = 32 << 20
SHARD_BYTES = 2 << 20

#: Bytes of words: digits, letters and all that isn't ASCII.
LETTERS = np.array([48 <= b < 58 or 97 <= b < 123 or b >= 128 for b in range(256)])


def _runs(n: np.ndarray) -> np.ndarray:
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


class Windows:
    """Distinct windows of benchmark items, in numbers of their sorted words."""

    def __init__(self, texts: list[str], window: int):
        data, rows = next(iter((d, r) for _, _, d, r in row_slices(pa.array(texts, pa.string()), 1 << 62)))
        data = lower_ascii(data)
        start, end, first = word_bounds(data, rows, LETTERS)
        self.words, symbols = np.unique(byte_hashes(data).of(start, end), return_inverse=True)
        size = np.diff(first)
        n = np.where(size >= window, size - window + 1, np.minimum(size, 1))
        item = np.repeat(np.arange(len(n)), n)
        length = np.minimum(size[item], window)
        last = first[item] + _runs(n) + length - 1
        back = np.arange(window - 1, -1, -1)
        phrases = np.where(back < length[:, None], symbols[np.maximum(last[:, None] - back, 0)], -1)
        self.phrases, phrase = np.unique(phrases, axis=0, return_inverse=True)
        self.lengths = (self.phrases >= 0).sum(axis=1)
        # The items of each phrase, one after the other.
        pairs = np.unique(np.stack([phrase.reshape(-1), item]), axis=1)
        self.items, self.item_start = pairs[1], np.searchsorted(pairs[0], np.arange(len(self.phrases) + 1))

    def search(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, first word) of all occurrences within rows."""
        if not len(words) or not len(self.phrases):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        symbol = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[symbol] == words
        head = np.zeros(len(words) + 1, dtype=bool)
        head[first] = True
        begins = np.flatnonzero(known & (head[:-1] | ~np.concatenate([[False], known[:-1]])))
        ends = np.flatnonzero(known & (head[1:] | ~np.concatenate([known[1:], [False]]) | (np.arange(len(words)) == len(words) - 1))) + 1
        long = ends - begins >= self.lengths.min()
        begins, sizes = begins[long], (ends - begins)[long]
        if not len(begins):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.repeat(begins, sizes + 1) + _runs(sizes + 1)
        gap = np.cumsum(sizes + 1) - 1  # one symbol that no phrase has between the stretches
        text = symbol[np.minimum(place, len(words) - 1)]
        text[gap] = len(self.words)
        phrase, at = FMIndex(text, len(self.words)).search(self.phrases, self.lengths)
        return phrase, place[at]


def _marked(portion, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the hits of one portion to `spans` (word ranges) and `items`."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts = portion.value
        windows, ids = Windows(texts, window), pa.array(ids, pa.string())
        known = np.array([i is not None for i in ids.to_pylist()], dtype=bool)
        for batch in batches:
            for lo, hi, data, rows in row_slices(batch["text"], SHARD_BYTES):
                data = lower_ascii(data)
                start, end, first = word_bounds(data, rows, LETTERS)
                phrase, at = windows.search(byte_hashes(data).of(start, end), first)
                edges = np.zeros(len(start) + 1, np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + windows.lengths[phrase], -1)
                hit = np.cumsum(edges[:-1]) > 0
                row = np.searchsorted(first, at, side="right") - 1
                n = np.diff(windows.item_start)[phrase]
                pairs = np.unique(np.stack([np.repeat(row, n), windows.items[np.repeat(windows.item_start[phrase], n) + _runs(n)]]), axis=1)
                pairs = pairs[:, known[pairs[1]]]
                found = pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs[0], np.arange(hi - lo + 1)).astype(np.int32)), ids.take(pa.array(pairs[1])))
                hits = np.flatnonzero(hit)
                places = pa.ListArray.from_arrays(pa.array(np.searchsorted(hits, first).astype(np.int32)),
                                                  pa.array((hits - first[np.searchsorted(first, hits, side="right") - 1]).astype(np.int32)))
                part = batch.slice(lo, hi - lo)
                yield pa.record_batch([*part.columns, pa.array(np.diff(first)), places, found],
                                      names=[*part.schema.names, "_words", "_hits", "_items"])
    return marked


def _portions(benchmark: DataFrame) -> Iterator[tuple[tuple[list[str | None], list[str]], bool]]:
    """Ids and texts of the items, some PORTION_BYTES at a time, and whether more follow; one portion at least."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if size >= PORTION_BYTES:
            yield (ids, texts), True
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text.encode())
    yield (ids or [None], texts or [""]), False


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Mark the words of documents that lie in passages of benchmark items.

    Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.  A
    passage is `window` consecutive words of an item, or a whole item that has fewer.
    Returns the columns of `docs`, which must have text, and n_words, hits (numbers of
    the words in passages, from 0) and items (ids of the items whose passages occur, as
    strings); columns of these names are replaced.  A null text has no words.  Items without
    words occur nowhere; passages of items without an id are marked, but `items` can't name them.
    """
    docs = docs.drop("n_words", "hits", "items", "_words", "_hits", "_items")
    own = docs.schema
    out = docs.select("*", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for portion, more in _portions(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(portion)
        del portion
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema)
        out = out.mapInArrow(_marked(shared, window), f"{kinds}, _words long, _hits array<int>, _items array<string>")
        out = out.select(*own.names, F.col("_words").alias("n_words"), F.array_union("hits", "_hits").alias("hits"), F.array_union("items", "_items").alias("items"))
        if more:  # written, so that the portion can go before the next one comes
            out = stored(out, "benchmark-marks")
            shared.destroy()
    return out


def without_words(docs: DataFrame, hits: str = "hits") -> DataFrame:
    """Cut the words numbered in `hits` out of `text`, with what stands between two of them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, data, rows in row_slices(batch["text"], SHARD_BYTES):
                part = batch.slice(lo, hi - lo)
                start, end, first = word_bounds(lower_ascii(data), rows, LETTERS)
                listed = part[hits].fill_null([]) if part[hits].null_count else part[hits]
                n = np.asarray(listed.value_lengths())
                word = np.repeat(first[:-1], n) + np.asarray(listed.flatten())
                gone = np.zeros(len(start) + 1, dtype=bool)
                gone[word] = True
                head = np.zeros(len(start) + 1, dtype=bool)
                head[first] = True
                joined = gone[1:] & gone[:-1] & ~head[1:]
                stop = np.where(joined[:len(end)], np.append(start[1:], 0)[:len(end)], end)
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, start[gone[:-1]], 1)
                np.add.at(edges, stop[gone[:-1]], -1)
                keep = np.cumsum(edges[:-1]) == 0
                text = strings(data[keep], np.concatenate([[0], np.cumsum(keep)])[rows], pa.string())
                if part["text"].null_count:
                    text = pa.compute.if_else(part["text"].is_null(), None, text)
                yield part.set_column(part.schema.get_field_index("text"), "text", text)
    return docs.mapInArrow(cut, docs.schema)


def find_benchmark_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items these come from."""
    docs = load(spark, root, "documents").select("doc_id", "text")
    ids = F.concat_ws(",", F.sort_array("items"))
    return find_benchmark_passages(docs, load(spark, root, "benchmark")).select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(ids.cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
