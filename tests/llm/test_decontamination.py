"""Benchmark passages against a search of every window."""

import random
import re

import numpy as np

from tallyspark.llm import decontamination, fm_index


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_index_finds_all_occurrences():
    rng = np.random.default_rng(5)
    for size, letters in ((1, 1), (40, 1), (300, 2), (500, 7)):
        text = rng.integers(0, letters, size)
        phrases, lengths = [], []
        for length in (1, 2, 3, 5):
            for at in rng.integers(0, size, 6):
                phrase = text[at:at + length]
                phrases.append([-1] * (5 - len(phrase)) + list(phrase))
                lengths.append(len(phrase))
        phrases, lengths = np.array(phrases), np.array(lengths)
        got = sorted(zip(*map(list, fm_index.FMIndex(text, letters - 1).search(phrases, lengths))))
        assert got == [(k, i) for k, (p, n) in enumerate(zip(phrases, lengths))
                       for i in range(size - n + 1) if (text[i:i + n] == p[5 - n:]).all()]


def test_passages_match_a_full_search(spark, make_docs, monkeypatch):
    monkeypatch.setattr(decontamination, "PORTION_BYTES", 900)
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "x-1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice((3, 9, 10, 11, 30))))) for i in range(40)]
    items += [(100, None), (101, "..."), (102, ""), (103, items[5][1]), (None, "w1"), (None, "only here")]
    docs = []
    for i in range(150):
        parts = [" ".join(rng.choices(vocabulary + ["zz"], k=rng.randrange(30))) for _ in range(3)]
        parts.insert(rng.randrange(3), (rng.choice(items)[1] or "").upper().replace("É", "é"))
        docs.append((i, rng.choice((" ", ", ", "\n")).join(parts)))
    docs += [(500, None), (501, ""), (502, "!?"), (503, items[0][1]), (504, "zz only here zz")]
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).update([str(item)] if item is not None else [])
    expected = {}
    for i, text in docs:
        w, hits, found = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hits.update(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        expected[i] = (len(w), sorted(hits), sorted(found))
    table = spark.createDataFrame(items, "item_id long, text string")
    marked = decontamination.find_benchmark_passages(make_docs(docs), table)
    assert {r.doc_id: (r.n_words, sorted(r.hits), sorted(r["items"])) for r in marked.collect()} == expected
    left = {r.doc_id: r.text for r in decontamination.without_words(marked).collect()}
    assert {i: words(t) for i, t in left.items()} == {
        i: [x for k, x in enumerate(words(t)) if k not in set(expected[i][1])] for i, t in docs}
    assert left[500] is None


def test_one_portion_is_held_at_a_time(spark, make_docs, monkeypatch):
    monkeypatch.setattr(decontamination, "PORTION_BYTES", 1)
    steps, portions, write = [], decontamination._portions, decontamination.stored

    def fetched(benchmark):
        for portion in portions(benchmark):
            steps.append("fetch")
            yield portion

    monkeypatch.setattr(decontamination, "_portions", fetched)
    monkeypatch.setattr(decontamination, "stored", lambda *a: steps.append("write") or write(*a))
    items = spark.createDataFrame([(1, "a b"), (2, "c"), (3, "d")], "item_id long, text string")
    marked = decontamination.find_benchmark_passages(make_docs([(1, "a b x d")]), items).collect()
    assert steps == ["fetch", "write", "fetch", "write", "fetch"]
    assert [(sorted(r.hits), sorted(r["items"])) for r in marked] == [([0, 1, 3], ["1", "3"])]


def test_no_items(spark, make_docs):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[3:] for r in decontamination.find_benchmark_passages(make_docs([(1, "a b")]), empty).collect()] == [(2, [], [])]
