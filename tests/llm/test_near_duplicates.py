"""Near-copy groups against all pairs compared, and components against a union-find."""

import random
import re

import numpy as np
import pyarrow as pa

from tallyspark.llm import components, near_duplicates


def groups(nodes, edges):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    return {n: top(n) for n in nodes}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_match_all_pairs(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng = random.Random(3)
    rows = []
    for base in range(12):  # words and edits made up for the test
        words = [f"W{rng.randrange(500)}é" for _ in range(rng.choice((3, 5, 8, 60, 120, 200)))]
        for _ in range(20):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            rows.append(" ".join(copy))
    rows += [None, "", " \t", "", "same words", "Same  WORDS", rows[30], rows[30].upper().replace("É", "é")]
    rng.shuffle(rows)
    docs = [(i * 7 % 1009, t) for i, t in enumerate(rows)]
    sets = {i: shingles(t) for i, t in docs}
    edges = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = groups(sets, edges)
    got = near_duplicates.near_duplicates(make_docs(docs)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}
    assert len(got) == len(docs)


def test_pairs_are_compared_in_the_first_bucket_they_share():
    """Minima that agree in their last bytes only don't make a shared bucket."""
    bands = near_duplicates.BANDS
    keys = np.arange(2 * bands).reshape(2, bands) * 32 + np.arange(bands)
    keys[1, [4, 9]] = keys[0, [4, 9]]
    pairs = {}
    for band in (4, 9):
        members = pa.table({"bucket": [int(keys[0, band])] * 2, "unit": [0, 0], "id": [1, 2], "near": [1, 2], "block": [0, 0],
                            "sign": [bytes(near_duplicates.SIGNATURE)] * 2, "buckets": keys.tolist(),
                            "shingles": pa.array([[3, 5, 8, 9], [3, 5, 8]], pa.list_(pa.int64()))})
        pairs[band] = near_duplicates._links(members).to_pylist()
    assert pairs == {4: [{"u": 1, "v": 2}], 9: []}


def test_no_documents(make_docs):
    assert near_duplicates.near_duplicates(make_docs([])).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    rng = random.Random(1)
    names = rng.sample(range(10**6), 700)
    edges = list(zip(names[:300], names[1:301])) + [(names[400], n) for n in names[401:600]] + [(5 * 10**6, 5 * 10**6)]
    got = components.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    nodes = {n for e in edges for n in e}
    assert {r.node: r.component for r in got} == groups(nodes, edges)
