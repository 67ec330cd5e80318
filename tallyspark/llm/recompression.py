"""Removal of repeated word sequences, grouped by recompression and found by range hashes.

Recompression rewrites a sequence in rounds: a run of one symbol becomes a new
symbol, then chosen pairs of neighbours become one.  A new symbol's name is a
hash of what it stands for, so all tasks give equal strings equal names without
a shared dictionary.  Whether two neighbours merge depends on them alone; the
symbols inside two equal windows are therefore the same, whatever surrounds
them.  Each window is filed under the least-named border of high-level symbols
in its middle (its anchor).  The symbols only say which windows go together: what
is counted over the corpus, and tells repeats, are hashes of the word ranges that
these windows share and span (see `repeats`).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.repeats import Units, pick_anchors, remove_repeats
from tallyspark.llm.sequences import RangeHash, blank_separated, byte_hashes, mix, word_bounds
from tallyspark.tables import load

#: Words on either side of a border that decide whether it is there, and its name.
CONTEXT = 5
NO_BORDER = np.uint64(2**64 - 1)


def border_names(words: np.ndarray) -> np.ndarray:
    """After two rounds, the name of the symbol border before each word, or NO_BORDER.

    Each round merges runs of equal symbols and then each pair whose left name is
    odd and right name even.  Runs of three words or more are named alike and stay
    apart, which keeps the context of a border within CONTEXT words.
    """
    pad, n = CONTEXT + 3, len(words)
    w = np.zeros(n + 2 * pad, dtype=np.uint64)
    w[pad:pad + n] = words

    def after(x: np.ndarray, k: int) -> np.ndarray:
        return np.roll(x, -k)

    same = w == after(w, -1)
    # A run by its word and its length up to 3, as seen from its start and from its end.
    to_right = 1 + after(same, 1).astype(np.uint64) + (after(same, 1) & after(same, 2))
    to_left = 1 + after(same, -1).astype(np.uint64) + (after(same, -1) & after(same, -2))
    right, left = mix(w + to_right), mix(after(w, -1) + to_left)
    short = (to_right < 3) & (to_left < 3)
    one = np.uint64(1)
    merged = ~same & short & (left & one == one) & (right & one == 0)
    # The second round's symbols on both sides of a border: one run, or two merged ones.
    far, near = (np.where(to_right == 2, after(x, 2), after(x, 1)) for x in (merged, right))
    right2 = np.where(far & (to_right < 3), mix(right * np.uint64(3) + near), right)
    far, near = (np.where(to_left == 2, after(x, -2), after(x, -1)) for x in (merged, left))
    left2 = np.where(far & (to_left < 3), mix(near * np.uint64(3) + left), left)
    two = np.uint64(2)
    merged |= (left2 == right2) | (short & (left2 & two == two) & (right2 & two == 0))
    return np.where(same | merged, NO_BORDER, mix(left2 * np.uint64(5) + right2))[pad:pad + n]


class WordSequences:
    """Windows of `length` words, separated by blanks, tabs and line breaks."""

    margin = CONTEXT

    def __init__(self, length: int = 20):
        if length < 2 * CONTEXT + 1:
            raise ValueError(f"a window must have {2 * CONTEXT + 1} words at least")
        self.length, self.widths = length, (length - 2 * CONTEXT + 1, 1)
        self.letters = blank_separated()

    def read(self, data: np.ndarray, rows: np.ndarray) -> Units:
        start, end, first = word_bounds(data, rows, self.letters)
        words = byte_hashes(data).of(start, end)

        def keep(kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The kept words of each row, joined by one blank."""
            chosen = np.flatnonzero(kept)
            edges = np.zeros(len(data) + 1, dtype=np.int8)
            edges[start[chosen]] += 1
            edges[end[chosen]] -= 1
            mask = np.cumsum(edges[:-1], dtype=np.int8) > 0
            row = np.searchsorted(first, chosen, side="right")
            joint = end[chosen[:-1]][row[1:] == row[:-1]]
            out = data.copy()
            out[joint], mask[joint] = 0x20, True
            return out[mask], np.concatenate([[0], np.cumsum(mask)])[rows]

        return Units(first, RangeHash(words), pick_anchors(border_names(words), self.margin, self.widths[0], self.length), keep)


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word that a window of `length` words covers which also starts earlier.

    Earlier means a smaller doc_id, or the same document and a smaller start.  See
    `repeats.remove_repeats` for the columns and odd rows; `kept` has the words left,
    joined by one blank.
    """
    return remove_repeats(docs, WordSequences(length), keep_first=True)


def remove_repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words removed as later copies of a 20-word passage, digest of the rest."""
    return remove_repeated_passages(load(spark, root, "documents")).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
