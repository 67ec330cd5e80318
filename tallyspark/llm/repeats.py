"""Windows of fixed length that occur more than once in a whole corpus.

A corpus has about as many windows as units (words or bytes), too many to
shuffle.  Consecutive windows therefore travel together: every window picks an
*anchor* inside itself by its own content, so equal windows pick the same place,
and the windows that share an anchor form one item.  An item has two keys: the
units that all its windows contain (`core`) and the whole stretch they span
(`span`).

Cores are counted over the corpus.  A core met once ends the search for all
windows of its item.  If every item with a core also has the same span, all their
windows are repeats.  Only where one core has several spans are the items split
into smaller ones for the next pass, down to single windows.

Documents are dealt into blocks of bounded size.  A block sends each key once,
with its count and first place, so a passage that a third of all documents hold
reaches the task of its key as one row for each block.  Answers go back to the
block, which has the texts.  Nothing is collected or broadcast.

A unit scheme (see `recompression` and `suffix_order`) says what units and
anchors are.  It has `length` (units of a window), `margin` (the first place in a
window where its anchor may be), `widths` (the most windows in an item, for each
pass; the first is also the number of places where an anchor may be) and
`read(bytes, rows) -> Units`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.sequences import RangeHash, row_slices, strings

BLOCK_BYTES = 8 << 20
#: Windows whose anchors are picked in one go.
PIECE = 1 << 20
#: Orders a missing document id before all others.
NO_ID = -(1 << 63)

FOUND = "block int, core long, key long, mixed boolean, n long, doc long, at long"


@dataclass
class Units:
    """Units of a slice: `rows` has each row's first unit, `anchors` each window's anchor."""

    rows: np.ndarray
    hashes: RangeHash
    anchors: np.ndarray
    keep: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass
class Items:
    """Runs of `n` windows from `first` on that share an anchor; all of them hold `origin`."""

    first: np.ndarray
    n: np.ndarray
    row: np.ndarray
    origin: np.ndarray
    core: np.ndarray
    span: np.ndarray


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Least of x[i:i + width] for each i with a full window."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def pick_anchors(rank: np.ndarray, margin: int, reach: int, length: int, piece: int = PIECE) -> np.ndarray:
    """For each window of `length` units, where from `margin` on the rank is least (first if tied).

    Windows are taken `piece` at a time, so that a place within a piece fits beside the rank.
    """
    count = max(0, len(rank) - length + 1)
    low = np.uint64((1 << 28) - 1)
    place = np.arange(min(piece, count) + reach - 1, dtype=np.uint64)
    out = np.empty(count, np.int64)
    for lo in range(0, count, piece):
        hi = min(lo + piece, count)
        tagged = rank[lo + margin:hi + margin + reach - 1] & ~low
        tagged |= place[:len(tagged)]
        out[lo:hi] = (sliding_min(tagged, reach) & low).astype(np.int64) + lo + margin
    return out


def keyed(units: Units, length: int, width: int, first, n, row, origin, part) -> Items:
    """Items of windows that start `part * width` to `(part + 1) * width - 1` units before their origin."""
    last = origin - part * width
    return Items(first, n, row, origin, units.hashes.of(last, last - width + 1 + length),
                 units.hashes.of(first, first + n - 1 + length) + n.astype(np.uint64))


def items_of(units: Units, scheme) -> Items:
    """Items of all windows that lie within one row."""
    count = len(units.anchors)
    sizes = np.diff(units.rows)
    row = np.repeat(np.arange(len(sizes)), sizes)[:count]
    inside = np.arange(count) + scheme.length <= units.rows[row + 1]
    start = inside.copy()
    start[1:] &= (units.anchors[1:] != units.anchors[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(start)
    total = np.concatenate([[0], np.cumsum(inside)])
    n = np.diff(total[np.concatenate([first, [count]])]) if len(first) else np.zeros(0, np.int64)
    return keyed(units, scheme.length, scheme.widths[0], first, n, row[first], units.anchors[first] - scheme.margin, 0)


def _runs(n: np.ndarray) -> np.ndarray:
    """0 .. n - 1 for each n, one after the other."""
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)


def split(units: Units, x: Items, chosen: np.ndarray, length: int, width: int) -> Items:
    """Items of up to `width` windows in place of the chosen ones."""
    x = Items(*(getattr(x, f)[chosen] for f in Items.__dataclass_fields__))
    nearest, farthest = (x.origin - x.first - x.n + 1) // width, (x.origin - x.first) // width
    parts = farthest - nearest + 1
    of = np.repeat(np.arange(len(parts)), parts)
    part = nearest[of] + _runs(parts)
    origin, row = x.origin[of], x.row[of]
    first = np.maximum(x.first[of], origin - (part + 1) * width + 1)
    end = np.minimum((x.first + x.n)[of], origin - part * width + 1)
    return keyed(units, length, width, first, end - first, row, origin, part)


def _slices(texts: pa.Table, scheme) -> Iterator[tuple[int, np.ndarray, Units, Items]]:
    """(first row, document ids, units, items) for each slice of a block."""
    ids = texts["doc_id"].fill_null(NO_ID).to_numpy()
    for lo, hi, data, rows in row_slices(texts["text"]):
        units = scheme.read(data, rows)
        yield lo, ids[lo:hi], units, items_of(units, scheme)


def _summed(block: int, core, key, doc, at) -> pa.Table:
    """One row for each core (or core and key, if `key` tells windows apart)."""
    order = np.lexsort((at, doc, core))
    core, key, doc, at = core[order], key[order], doc[order], at[order]
    new = np.ones(len(core), dtype=bool)
    new[1:] = core[1:] != core[:-1]
    first = np.flatnonzero(new)
    if not len(first):
        return pa.Table.from_batches([], schema=_FOUND_ARROW)
    least, most = np.minimum.reduceat(key, first), np.maximum.reduceat(key, first)
    n = np.diff(np.concatenate([first, [len(core)]]))
    return pa.table([np.full(len(first), block, np.int32), core[first].view(np.int64), least.view(np.int64), least != most,
                     n, doc[first], at[first]], schema=_FOUND_ARROW)


_FOUND_ARROW = pa.schema([("block", pa.int32()), ("core", pa.int64()), ("key", pa.int64()), ("mixed", pa.bool_()),
                          ("n", pa.int64()), ("doc", pa.int64()), ("at", pa.int64())])


def _joined(parts: list[tuple], width: int) -> list[np.ndarray]:
    kinds = [np.uint64, np.uint64, np.int64, np.int64]
    return [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0, kinds[i]) for i in range(width)]


def _keys(ids, units: Units, x: Items) -> tuple:
    return x.core, x.span, ids[x.row], x.first - units.rows[x.row]


def _cores(scheme) -> Callable[[pa.Table], pa.Table]:
    def cores(texts: pa.Table) -> pa.Table:
        parts = [_keys(ids, units, x) for _, ids, units, x in _slices(texts, scheme)]
        return _summed(texts["block"][0].as_py(), *_joined(parts, 4))
    return cores


class _Answers:
    """What came back to a block from pass `depth`, by core."""

    def __init__(self, found: pa.Table, depth: int):
        found = found.filter(pa.array(found["depth"].to_numpy() == depth))
        core = found["core"].to_numpy().view(np.uint64)
        order = np.argsort(core)
        self.core = core[order]
        self.mixed, self.doc, self.at = (found[c].to_numpy()[order] for c in ("mixed", "doc", "at"))

    def sort_out(self, ids, units: Units, x: Items, keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
        """Items whose windows are all repeats (not the first ones with `keep_first`), and items to split."""
        if not len(self.core) or not len(x.core):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.core, x.core), len(self.core) - 1)
        there, mixed = self.core[at] == x.core, self.mixed[at]
        whole = there & ~mixed
        if keep_first:
            whole &= (self.doc[at] != ids[x.row]) | (self.at[at] != x.first - units.rows[x.row])
        return np.flatnonzero(whole), np.flatnonzero(there & mixed)


def _refined(scheme, depth: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Pass `depth`: the items that the passes before left mixed, split."""
    def refined(texts: pa.Table, found: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.Table.from_batches([], schema=_FOUND_ARROW)
        answers, parts = [_Answers(found, d) for d in range(depth)], []
        for _, ids, units, x in _slices(texts, scheme):
            for before, width in zip(answers, scheme.widths[1:]):
                x = split(units, x, before.sort_out(ids, units, x, False)[1], scheme.length, width)
            parts.append(_keys(ids, units, x))
        return _summed(texts["block"][0].as_py(), *_joined(parts, 4))
    return refined


def _cleaned(scheme, keep_first: bool, kind: pa.DataType) -> Callable[[pa.Table, pa.Table], pa.Table]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_units", pa.int64()), ("n_removed", pa.int64()),
                        ("n_spans", pa.int64()), ("kept", kind)])

    def cleaned(texts: pa.Table, found: pa.Table) -> pa.Table:
        answers, out = [_Answers(found, d) for d in range(len(scheme.widths))], []
        for lo, ids, units, x in _slices(texts, scheme) if texts.num_rows else ():
            total = int(units.rows[-1])
            edges = np.zeros(total + 1, np.int64)
            for depth, before in enumerate(answers):
                whole, mixed = before.sort_out(ids, units, x, keep_first)
                np.add.at(edges, x.first[whole], 1)
                np.add.at(edges, (x.first + x.n)[whole] - 1 + scheme.length, -1)
                if depth + 1 < len(answers):
                    x = split(units, x, mixed, scheme.length, scheme.widths[depth + 1])
            gone = np.cumsum(edges[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = units.rows[:-1][np.diff(units.rows) > 0]
            begins[heads] = gone[heads]
            sums = [np.diff(np.concatenate([[0], np.cumsum(flags)])[units.rows]) for flags in (gone, begins)]
            data, rows = units.keep(~gone)
            out.append(pa.record_batch([texts["doc_id"].combine_chunks().slice(lo, len(ids)),
                                        np.diff(units.rows), *sums, strings(data, rows, kind)], schema=schema))
        return pa.Table.from_batches(out, schema=schema)
    return cleaned


def in_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Deal documents into blocks of about `size` bytes of text, by a hash of their id, or of the text without one."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return docs.select(F.pmod(dealt, F.lit(total // size + 1)).cast("int").alias("block"),
                       F.col("doc_id").cast("long").alias("doc_id"), "text")


def _over_corpus(found: DataFrame, depth: int) -> DataFrame:
    """Cores met more than once, for each block that has them, with their first place."""
    same = Window.partitionBy("core")
    return (found.select("block", "core", (F.max("mixed").over(same) | (F.min("key").over(same) != F.max("key").over(same))).alias("mixed"),
                         F.sum("n").over(same).alias("n"), F.min(F.struct("doc", "at")).over(same).alias("first"))
            .where("n > 1")
            .select("block", F.lit(depth).alias("depth"), "core", "mixed", "first.doc", "first.at"))


def remove_repeats(docs: DataFrame, scheme, keep_first: bool, binary: bool = False) -> DataFrame:
    """Texts without the units that repeated windows cover.

    With `keep_first`, the first occurrence of a window (least doc_id, then least
    start) stays.  Windows are judged on the input.  Returns doc_id, n_units,
    n_removed, n_spans (runs removed) and kept, one row for each input row.  A
    null text counts as empty.  Rows that share an id count as different texts,
    but a window at the same place in both isn't later than itself.  A task holds one
    text whole, with arrays of about 80 bytes for each of its bytes.
    """
    kind = pa.binary() if binary else pa.string()
    texts = in_blocks(docs, BLOCK_BYTES).groupBy("block")
    answers = _over_corpus(texts.applyInArrow(_cores(scheme), FOUND), 0)
    for depth in range(1, len(scheme.widths)):
        refined = texts.cogroup(answers.groupBy("block")).applyInArrow(_refined(scheme, depth), FOUND)
        answers = answers.unionByName(_over_corpus(refined, depth))
    return texts.cogroup(answers.groupBy("block")).applyInArrow(
        _cleaned(scheme, keep_first, kind),
        f"doc_id long, n_units long, n_removed long, n_spans long, kept {'binary' if binary else 'string'}")
