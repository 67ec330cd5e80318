"""Highest products against all products."""

import numpy as np

from pyspark.sql import functions as F
from tallyspark.llm import metric_search


def test_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(metric_search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 90, (9, 6))
    vectors = [[int(x) for x in centres[i % 9] + rng.normal(0, 12, 6)] for i in range(900)]
    vectors += [vectors[0]] * 150 + [[0] * 6] * 80 + [None, [1, None, 2, 3, 4, 5], [], [7, 8], [9, 9]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "id long, vector array<long>, shard string")
    got = {}
    for r in metric_search.highest_products(table, F.col("id") % 13 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    usable = {i: np.array(v) for i, v in enumerate(vectors) if v and None not in v}
    for i in (i for i in usable if i % 13 == 0):
        scores = sorted((-int(v @ usable[i]), j) for j, v in usable.items() if j != i and len(v) == len(usable[i]))[:5]
        assert got.pop(i, {}) == {k: (j, -s) for k, (s, j) in enumerate(scores, 1)}
    assert not got


def test_no_vectors(spark):
    table = spark.createDataFrame([], "id long, vector array<long>")
    assert metric_search.highest_products(table, F.col("id") >= 0).collect() == []
