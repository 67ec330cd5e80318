"""Targets by repeated sharing, and how near the mix comes to them."""

import random
from collections import defaultdict

from tallyspark.llm import source_mixing


def shared_out(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] >= 2 * sizes[s]}
        if not over:
            return target | share
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return target


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "SLOT_ROWS", 100)
    rng = random.Random(2)
    names = ["big"] * 400 + ["b", "c", "é", "Z", None, "few"] * 90 + ["one"]
    rows = [(i, " ".join(["w"] * rng.randrange(60)) if rng.random() < 0.97 else None, s, "x") for i, s in enumerate(names)]
    rows += [rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")
    got = source_mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken == r.copies * r.size <= 2 * r.size
    expected = shared_out(sizes)
    assert all(abs(target[s] - expected[s]) < 1e-6 * max(1, expected[s]) for s in sizes)
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes), (taken, target)
    assert all(r.source_size == sizes[r.source] for r in got)
    again = source_mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_targets_of_many_sources(spark):
    for seed in range(4):
        rng = random.Random(seed)
        sizes = {f"s{i:02}": rng.randrange(1, 5000) for i in range(17)}
        got = source_mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        expected = shared_out(sizes)
        assert all(abs(r.target - expected[r.source]) < 1e-6 * expected[r.source] for r in got) and len(got) == 17


def test_nothing_to_mix(spark):
    kinds = "doc_id long, text string, source string"
    assert source_mixing.mix_sources(spark.createDataFrame([], kinds)).collect() == []
    only = source_mixing.mix_sources(spark.createDataFrame([(1, None, None)], kinds)).collect()
    assert [(r.size, r.target, r.taken) for r in only] == [(0, 0.0, 0)]
