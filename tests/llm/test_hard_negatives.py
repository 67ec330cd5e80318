"""Hard negatives against a search of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from tallyspark.llm import hard_negatives as mining


def plain(rows, anchors):
    found = set()
    for own in anchors:
        label, vector = rows[own]
        scores = [(-int(np.dot(vector, v)), i, other) for i, (other, v) in rows.items() if i != own and len(v) == len(vector)]
        for positive, positive_id, _ in sorted(s for s in scores if s[2] == label)[:5]:
            near = sorted(s for s in scores if s[2] != label and -80 * positive <= -100 * s[0] <= -100 * positive)[:5]
            found |= {(own, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(near, 1)}
    return found


def test_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(mining, "SHARD_ROWS", 300)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 90, (6, 20))
    vectors = [[int(x) for x in centres[i % 6] + rng.normal(0, 60, 20)] for i in range(900)]
    vectors += [vectors[0]] * 60 + [[0] * 20] * 30 + [[3, 4], [3, 5], [3, 4], [2, 4]] * 4 + [[1 << 29, i] for i in range(9)]
    labels = [int(x) for x in rng.integers(0, 4, len(vectors))]
    usable = {i: (label, [int(x) for x in v]) for i, (label, v) in enumerate(zip(labels, vectors))}
    bad = [(5000, None, [1, 2]), (5001, 1, None), (5002, 1, []), (5003, 1, [1, None]), (None, 1, [3, 4])]
    table = spark.createDataFrame([(i, label, v, "x") for i, (label, v) in usable.items()] + [(*r, "x") for r in bad],
                                  "id long, label int, vector array<long>, shard string")
    got = mining.hard_negatives(table, F.col("id") % 9 == 0).collect()
    expected = plain({i: (label, np.array(v, dtype=object)) for i, (label, v) in usable.items()}, [i for i in usable if i % 9 == 0])
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_components_and_no_rows(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("-inf")],), ([None, 1.0],), (None,), ([],)]
    steps = spark.createDataFrame(rows, "v array<float>").select(mining.whole_steps("v").alias("s")).collect()
    assert [r.s for r in steps] == [[128, -1], None, None, None, None, []]
    table = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert mining.hard_negatives(table, F.col("id") >= 0).collect() == []
