"""Packed token sequences: whole documents, right ids, no gaps and little padding."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tallyspark.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_whole_documents(spark, make_docs, monkeypatch):
    monkeypatch.setattr(packing, "TEXT_BYTES", 3000)
    monkeypatch.setattr(packing, "KNOWN_STRINGS", 500)
    monkeypatch.setattr(packing, "RANKED_ROWS", 50)
    rng = random.Random(5)
    odd = ["it's", "IT'LL&&", "a1b22", "É́tat,", "≠x", "<|endoftext|>", "—&", "x" * 400, " ", "日本語", "ΑΣ", "!!'re"]
    texts = [None, "", " \n", "same text", "same text", "long " * 9000]
    texts += [rng.choice([" ", "\n", "\t\x0b", " "]).join(rng.choice(odd) for _ in range(rng.randrange(300))) for _ in range(200)]
    packed = packing.pack_pieces(packing.cut_documents(make_docs(list(enumerate(texts))), VOCABULARY, 256), 256).collect()

    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id].append((r.start, r.doc_tokens, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts):
        expected, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [1], 0
        for start, tokens, ids in sorted(pieces.pop(doc_id)):
            assert (start, tokens, ids) == (at, len(expected), expected[at:at + len(ids)])
            at += len(ids)
        assert at == len(expected)
    assert not pieces
    for held in sequences.values():
        ends = [0]
        for offset, length in sorted(held):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert len(sequences) * 256 <= 1.03 * sum(r.length for r in packed) + 256


def test_placements():
    rng = np.random.default_rng(2)
    counts = {int(n): int(c) for n, c in zip(rng.permutation(np.arange(1, 101))[:60], rng.integers(1, 10 ** 9, 60))}
    placed = packing.shortest_packs_first(counts, 100)
    assert all(offset + length <= 100 for length, *_, offset in placed)
    for length, count in counts.items():
        spans = sorted((first, end) for n, first, end, *_ in placed if n == length)
        assert [a for a, _ in spans] == [0, *[b for _, b in spans[:-1]]] and spans[-1][1] == count
    assert packing.shortest_packs_first({}, 100) == []


def test_equal_rows_and_no_rows(spark, make_docs):
    rows = packing.pack_pieces(packing.cut_documents(make_docs([(1, "a b")] * 900 + [(None, "c")] * 3), VOCABULARY)).collect()
    places = {(r.sequence_id, r.offset) for r in rows}
    assert len(rows) == len(places) == 903
    assert packing.pack_pieces(packing.cut_documents(make_docs([]), VOCABULARY)).collect() == []
