"""Repeated passages and strings against a search of every window."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tallyspark.llm import recompression, repeats, suffix_order


def covered(sequences, length, keep_first):
    """Per row, the places that a repeated window covers; sequences: (doc_id, units)."""
    places = defaultdict(list)
    for k, (doc, units) in enumerate(sequences):
        for i in range(len(units) - length + 1):
            places[tuple(units[i:i + length])].append((doc, i, k))
    out = [set() for _ in sequences]
    for found in places.values():
        first = min(found)[:2]
        for doc, i, k in found:
            if (doc, i) != first if keep_first else len(found) > 1:
                out[k].update(range(i, i + length))
    return out


def made_up_texts():
    """Random words with shared passages, runs, periods and edits, made up for the test."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    shared = [" ".join(rng.choices(words, k=rng.choice((19, 20, 21, 45, 90)))) for _ in range(12)]
    texts = []
    for _ in range(160):
        parts = []
        for _ in range(rng.randint(0, 5)):
            part = rng.choice(shared) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(1, 60)))
            if rng.random() < 0.3:
                cut = part.split(" ")
                cut[rng.randrange(len(cut))] = "édit"
                part = "\t ".join(cut)
            parts.append(part)
        texts.append(rng.choice(("\n", " ", "  ")).join(parts))
    texts += [None, "", " \n ", "a " * 70, "a " * 25 + "b", "a b " * 40, "x y z " * 21, texts[3], texts[3], "long" * 3000]
    return [(3 * i % 171, t) for i, t in enumerate(texts)]


@pytest.fixture(params=[repeats.BLOCK_BYTES, 9000], ids=["one block", "many blocks"])
def blocks(request, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", request.param)


def test_repeated_passages_match_a_full_search(make_docs, blocks):
    rows = made_up_texts()
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    gone = covered(words, 20, keep_first=True)
    expected = sorted((i, len(w), len(g), " ".join(x for k, x in enumerate(w) if k not in g)) for (i, w), g in zip(words, gone))
    got = recompression.remove_repeated_passages(make_docs(rows)).collect()
    assert sorted((r.doc_id, r.n_units, r.n_removed, r.kept) for r in got) == expected
    assert sum(r.n_removed for r in got) > 1000


def test_repeated_strings_match_a_full_search(make_docs, blocks):
    rows = made_up_texts()
    raw = [(i, (t or "").encode()) for i, t in rows]
    for length in (400, 64):
        gone = covered(raw, length, keep_first=False)
        expected = sorted((i, len(b), len(g), sum(k - 1 not in g for k in g), bytes(x for k, x in enumerate(b) if k not in g))
                          for (i, b), g in zip(raw, gone))
        got = suffix_order.remove_repeated_strings(make_docs(rows), length).collect()
        assert sorted((r.doc_id, r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected


def test_anchors_of_a_long_text_are_picked_piece_by_piece():
    rank = np.random.default_rng(5).integers(0, 40, 500, dtype=np.uint64) << np.uint64(40)
    for margin, reach, length in ((5, 11, 20), (0, 50, 100)):
        expected = [i + margin + int(np.argmin(rank[i + margin:i + margin + reach])) for i in range(len(rank) - length + 1)]
        for piece in (1, 7, 64, repeats.PIECE):
            assert repeats.pick_anchors(rank, margin, reach, length, piece).tolist() == expected
    assert not len(repeats.pick_anchors(rank[:19], 5, 11, 20))


def test_no_rows_and_missing_ids(make_docs):
    assert recompression.remove_repeated_passages(make_docs([])).collect() == []
    text = " ".join(f"w{i}" for i in range(30))
    got = recompression.remove_repeated_passages(make_docs([(None, text), (1, text)])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 30)]
