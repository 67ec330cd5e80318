"""Removal of repeated byte strings by a depth-limited radix sort of suffixes.

Suffixes need ordering only through their first `length` bytes: suffixes that are
still equal then are exactly the repeated windows.  The sort goes from the most
significant digit to the least, and a group of one drops out at once.  Digits are
long stretches of bytes, ordered by their hashes, since only equality counts.
Neighbouring suffixes are sorted as one while a stretch that all of them hold
decides; single suffixes are told apart only in groups that are still mixed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.repeats import Units, pick_anchors, remove_repeats
from tallyspark.llm.sequences import byte_hashes
from tallyspark.tables import load

#: Bytes whose hash ranks a place as common start of a first digit.
GRAM = 16


class ByteStrings:
    """Windows of `length` bytes; a first digit has over half of them."""

    margin = 0

    def __init__(self, length: int = 400):
        if length < 2 * GRAM:
            raise ValueError(f"a window must have {2 * GRAM} bytes at least")
        self.length, self.widths = length, (length // 2, max(2, round((length // 2) ** 0.5)), 1)

    def read(self, data: np.ndarray, rows: np.ndarray) -> Units:
        hashes = byte_hashes(data)
        rank = np.full(len(data), 2**64 - 1, dtype=np.uint64)
        grams = hashes.all_of(GRAM)
        rank[:len(grams)] = grams

        def keep(kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return data[kept], np.concatenate([[0], np.cumsum(kept)])[rows]

        return Units(rows, hashes, pick_anchors(rank, self.margin, self.widths[0], self.length), keep)


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that a string of `length` bytes covers which also starts anywhere else.

    All copies go, the first one too.  See `repeats.remove_repeats` for the columns
    and odd rows; `kept` is binary, since a cut may fall inside a character.
    """
    return remove_repeats(docs, ByteStrings(length), keep_first=False, binary=True)


def remove_repeated_strings_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, bytes and runs removed as parts of repeated 400-byte strings, digest of the rest."""
    return remove_repeated_strings(load(spark, root, "documents")).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
