"""Documents as token sequences of one length, with little padding.

Texts become token ids and are cut into pieces of at most a sequence's length.  The number
of pieces of each length is all that packing needs: lengths are placed longest first, each
into the shortest packs that are open (shortest-pack-first).  Packs of equal filling are
placed together, so this takes the same time for any number of documents.  Each placement
says which pieces of a length, counted in a fixed order, go to which sequences; a join by
length and rank brings it back to the pieces.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.numbering import number_rows
from tallyspark.llm.sequences import lower_ascii, row_slices, strings, word_bounds
from tallyspark.llm.storage import stored
from tallyspark.tables import load

SEQUENCE_TOKENS = 2048
#: Follows each document.
END_ID = 1
#: Bytes of text that are worked on at a time.
TEXT_BYTES = 1 << 22
#: A worker forgets the ids of known strings beyond this number.
KNOWN_STRINGS = 1 << 20
#: Pieces of one length that a task puts in order.
RANKED_ROWS = 1 << 17

OTHER = 4


def _kinds() -> np.ndarray:
    """Kind of each byte: blank, letter, digit, mark, or other (not ASCII, and the apostrophe)."""
    kinds = np.full(256, OTHER, np.uint8)
    for kind, spans in enumerate(([(9, 13), (32, 32)], [(65, 90), (97, 122)], [(48, 57)], [(33, 38), (40, 47), (58, 64), (91, 96), (123, 126)])):
        for first, last in spans:
            kinds[first:last + 1] = kind
    return kinds


KINDS = _kinds()


def joined(flat: np.ndarray, at: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists `items` of a flat list column one after the other, and where each ends (0 first)."""
    sizes = at[items + 1] - at[items]
    ends = np.zeros(len(items) + 1, np.int64)
    np.cumsum(sizes, out=ends[1:])
    return flat[np.arange(ends[-1]) + np.repeat(at[items] - ends[:-1], sizes)], ends


class WordTokenizer:
    """Token ids of texts, for tokenizers that ignore case and join nothing across blanks,
    nor letters, digits and marks with each other.

    Only strings that are new to this worker are given to the tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # names of control tokens in a text are text
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _numbers(self, texts: list[str]) -> np.ndarray:
        """The number of each string in `flat` and `at`."""
        if len(self.known) > KNOWN_STRINGS:
            self._forget()
        new = [t for t in texts if t not in self.known]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        ends = np.cumsum([len(ids) for ids in found], dtype=np.int64)
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.int32, ends[-1] if len(ends) else 0)])
        self.at = np.concatenate([self.at, self.at[-1] + ends])
        return np.fromiter(map(self.known.__getitem__, texts), np.int64, len(texts))

    def encode(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts that `rows` cuts out of UTF-8 bytes, and where each text's ids end (0 first)."""
        start, end, first = word_bounds(data, rows, KINDS > 0)
        # Words and the gaps between them take turns, so that no byte is copied.
        cuts = np.zeros(2 * len(start) + 1, np.int64)
        cuts[:-1:2], cuts[1::2] = start, end
        cuts[-1] = len(data)
        words = strings(data, cuts, pa.string()).dictionary_encode()
        text = words.dictionary
        _, _, letters, at = next(row_slices(text, 1 << 62), (0, 0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
        kind = KINDS[letters]
        differ = (kind[1:] != kind[:-1]) & (kind[1:] != OTHER) & (kind[:-1] != OTHER)
        inner = np.zeros(len(letters) + 1, bool)
        inner[1:-1] = differ
        inner[at] = True
        cuts = np.flatnonzero(inner)
        parts = strings(lower_ascii(letters), cuts, pa.string()).dictionary_encode()
        numbers = self._numbers(parts.dictionary.to_pylist())[parts.indices.to_numpy()]
        ids, ends = joined(self.flat, self.at, numbers)
        word_at = ends[np.searchsorted(cuts, at)]
        ids, ends = joined(ids, word_at, words.indices.to_numpy()[0:2 * len(start):2].astype(np.int64))
        return ids, ends[first]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _shorter(data: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in parts that end before a blank."""
    lo = 0
    while len(data) - lo > TEXT_BYTES:
        hi = lo + TEXT_BYTES
        while hi < len(data) and KINDS[data[hi]]:
            hi += 1
        yield data[lo:hi]
        lo = hi
    yield data[lo:]


def _cut(path: str, size: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        for batch in batches:
            for lo, hi, data, rows in row_slices(batch["text"], TEXT_BYTES):
                if hi - lo == 1:
                    ids = np.concatenate([tokenizer.encode(part, np.array([0, len(part)]))[0] for part in _shorter(data)])
                    at = np.array([0, len(ids)])
                else:
                    ids, at = tokenizer.encode(data, rows)
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                tokens = np.diff(at)
                count = -(-tokens // size)
                row = np.repeat(np.arange(hi - lo), count)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * size
                begin = at[row] + start
                yield pa.record_batch([
                    batch["doc_id"].take(pa.array(lo + row)), pa.array(start, pa.int64()), pa.array(np.minimum(size, tokens[row] - start), pa.int64()),
                    strings(ids.view(np.uint8), np.append(begin, len(ids)) * 4, pa.binary()), pa.array(tokens[row], pa.int64())],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"])
    return cut


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of documents (doc_id, text), each followed by `end_id`, in pieces of at most `size`.

    `tokenizer` is the path of a tokenizer file on every executor.  Returns doc_id, start (the
    document's ids before the piece), length, ids (unsigned 32-bit, little endian) and
    doc_tokens.  A null text is empty.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _cut(tokenizer, size, end_id), "doc_id long, start long, length long, ids binary, doc_tokens long")


def shortest_packs_first(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Place `counts` pieces of each length into sequences of `size`.

    Returns (length, first piece, end piece, first sequence, offset): pieces of a length, counted
    from 0, go to as many consecutive sequences, each at that offset.
    """
    packs, placed, sequences = [], [], 0  # packs: (filling, first sequence, number)
    for length in sorted(counts, reverse=True):
        done = 0
        while done < counts[length]:
            left = counts[length] - done
            if packs and packs[0][0] + length <= size:
                filled, first, there = heapq.heappop(packs)
                if there > left:
                    heapq.heappush(packs, (filled, first + left, there - left))
                there = min(there, left)
            else:
                filled, first, there = 0, sequences, left
                sequences += there
            placed.append((length, done, done + there, first, filled))
            if filled + length < size:
                heapq.heappush(packs, (filled + length, first, there))
            done += there
    return placed


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, start, length of 1 to `size`); other columns stay.

    Pieces of a sequence follow each other from offset 0 without gaps.  Rows may be equal or
    lack an id; each gets a place of its own.
    """
    pieces = stored(pieces, "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    placed = pieces.sparkSession.createDataFrame(shortest_packs_first(counts, size), "piece_length long, first long, end long, sequence long, offset long")
    chunks = sum(counts.values()) // RANKED_ROWS + 1
    order = F.xxhash64(*pieces.columns)
    dealt = pieces.withColumns({"chunk_": F.pmod(order, F.lit(chunks)), "order_": order})
    ranked = number_rows(dealt, ["length"], "chunk_", ["order_"], "rank_")
    here = (F.col("length") == F.col("piece_length")) & (F.col("rank_") > F.col("first")) & (F.col("rank_") <= F.col("end"))
    return ranked.join(placed, here).select(*pieces.columns, (F.col("sequence") + F.col("rank_") - 1 - F.col("first")).alias("sequence_id"), "offset")


def pack_documents_job(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of `documents` lies in the packed sequences, with a checksum of its ids."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_documents(load(spark, root, "documents"), path)
    return pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
